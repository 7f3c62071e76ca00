"""Line parsing for pipe-delimited dump files.

A field that starts with a double quote is quoted: inner quotes are escaped by doubling, and the
field must end at its closing quote. Any other quote, and every backslash, is a literal character.
Spark's CSV reader silently repairs malformed quoting and skips blank lines, so it cannot be used
to audit every input line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallgap.functions.text import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^|]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields with their quotes intact, or return null if quoting is malformed."""
    terminated_line = F.concat(line, F.lit("|"))
    return F.when(~line.contains('"'), F.split(line, r"\|")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN})\|)*+\z"),
        F.regexp_extract_all(terminated_line, F.lit(rf"({_FIELD_PATTERN})\|"), 1),
    )


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field from `split_fields`, or null if it is empty."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))

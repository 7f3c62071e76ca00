"""String helpers for normalizing names, parsing numbers and formatting currency."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallgap.rules import UNKNOWN_YEAR


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-space character. Null input returns null."""
    return F.trim(text) != ""


def tidy_name(name: Column) -> Column:
    """Trim, collapse repeated spaces and uppercase the name. Return null if the result is empty."""
    return null_if_empty(F.upper(F.regexp_replace(F.trim(name), " {2,}", " ")))


def remove_separators(name: Column) -> Column:
    """Remove spaces and hyphens so that 'ZK-137' and 'ZK 137' compare equal."""
    return F.replace(F.replace(name, F.lit(" ")), F.lit("-"))


def extract_digits(name: Column) -> Column:
    """Return the ASCII digits in the name, in order."""
    return F.regexp_replace(name, "[^0-9]", "")


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a long. Return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def spreadsheet_count(text: Column) -> Column:
    """Parse like `whole_number`, but allow the trailing '.0' that spreadsheet exports add."""
    return null_if_empty(
        F.regexp_extract(text, r"\A([0-9]{1,18})(?:\.0)?\z", 1)
    ).try_cast("long")


def exact_model_year(text: Column) -> Column:
    """Parse exactly four ASCII digits as a year. Return null for other input or `UNKNOWN_YEAR`."""
    return F.when(
        text.rlike(r"\A[0-9]{4}\z") & (text != UNKNOWN_YEAR), text.try_cast("int")
    )


def tidy_model_year(text: Column) -> Column:
    """Parse like `exact_model_year`, but allow surrounding spaces and a trailing '.0'."""
    digits = F.regexp_extract(
        text, rf"\A *(?!{UNKNOWN_YEAR})([0-9]{{4}})(?:\.0)? *\z", 1
    )
    return null_if_empty(digits).try_cast("int")


def dollars(amount: Column) -> Column:
    """Format a whole-dollar amount like '$1,234,567', never abbreviating large values."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def extract_words(text: Column) -> Column:
    """Tokenize the text into runs of letters, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)

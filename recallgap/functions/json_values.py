"""Strict JSON parsing, independent of input size and session settings.

Spark's parser only reads values as strings, which preserves numeric precision and never fails on a
type mismatch. To retain type information, strings and nulls are tagged before parsing. A *tagged
value* is one of:

    SQL null     if the field is absent,
    null'        if it is the JSON null,
    'text        if it is the string "text", and
    its JSON     otherwise, such as 12, true or an array containing tagged strings.

The parser also ignores anything after the first JSON value. The input is therefore wrapped in an
envelope with a trailing sentinel, which is only reached if the entire input is valid. The envelope
key and sentinel are random, so input cannot forge them. For duplicate keys, the last value wins.
"""

import secrets
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = "'"
_TAGGED_NULL = f"null{_TAG}"
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
# Regex (pattern, replacement) pairs that add and remove the tags in JSON text.
_TAG_REPLACEMENT = rf'(?s)"{_STRING_CONTENT_PATTERN}"?|(null)(?!\s*+:)', f'"$2{_TAG}$1"'
_UNTAG_REPLACEMENT = rf'("){_TAG}{_STRING_CONTENT_PATTERN}"|"(null){_TAG}"', "$1$2$1$3"
_SENTINEL = f"secret_{secrets.token_hex(12)}"
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "unreadable",
}


def _build_fields_ddl(names: Iterable[str], data_type: str = "string") -> str:
    return ", ".join(f"`{_TAG}{name}`: {data_type}" for name in names)


def _parse_strict(
    text: Column, data_type: str, sentinel_json: str, get_sentinel: Callable
) -> Column:
    """Parse `text` as `data_type`, or return null unless all of it is valid JSON of that type.

    `sentinel_json` is JSON of the same type, from which `get_sentinel` extracts the sentinel.
    """
    tagged = F.regexp_replace(text, *_TAG_REPLACEMENT)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), tagged, F.lit(f",{sentinel_json}]}}")
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<{data_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(envelope: Column) -> Column:
        pair = envelope[_SENTINEL]
        is_valid = envelope["unreadable"].isNull() & (
            get_sentinel(F.get(pair, 1)) == _SENTINEL
        )
        return F.when(is_valid, F.get(pair, 0))

    # Use a higher-order function so the optimizer does not repeat the parse for each reference.
    return F.transform(F.array(parsed), unwrap)[0]


def parse_object(
    text: Column, names: Iterable[str], data_type: str = "string"
) -> Column:
    """Parse `text` into a struct for `get_member`, or null unless it is one valid JSON object.

    The named members are tagged values. With `data_type` 'array<string>' they are arrays of tagged
    values, and an object with a named member of any other type is treated as malformed.
    """
    schema = f"struct<{_build_fields_ddl(names, data_type)}, seal: string>"
    return _parse_strict(
        text, schema, f'{{"seal":"{_SENTINEL}"}}', lambda sentinel: sentinel["seal"]
    )


def as_object(value: Column, names: Iterable[str]) -> Column:
    """Parse a tagged value into a struct for `get_member`, or null if it is not an object."""
    return F.when(
        value.startswith("{"),
        F.from_json(value, f"struct<{_build_fields_ddl(names)}>", _STRICT_JSON_OPTIONS),
    )


def get_member(parsed: Column, name: str) -> Column:
    """Return a member of a parsed object. `name` must have been requested when parsing."""
    return parsed[f"{_TAG}{name}"]


def parse_text_list(text: Column) -> Column:
    """Return a JSON array's strings and numbers as text, or null unless `text` is one valid array."""
    values = _parse_strict(
        text, "array<string>", f'["{_SENTINEL}"]', lambda sentinel: F.get(sentinel, 0)
    )
    strings_and_numbers = F.filter(
        values, lambda value: value.substr(1, 1).isin(_TAG, "-", *string.digits)
    )
    return F.transform(strings_and_numbers, lambda value: json_text(value))


def json_text(value: Column, absent: str | None = None) -> Column:
    """Convert a tagged value to text: `absent` if it is missing, null if it is the JSON null."""
    return (
        F.when(value.startswith(_TAG), F.substr(value, F.lit(2)))
        .when(value.isNull(), F.lit(absent))
        .when(value != _TAGGED_NULL, F.regexp_replace(value, *_UNTAG_REPLACEMENT))
    )


def json_integer(value: Column, absent: int | None = None) -> Column:
    """Convert a tagged value to a long: `absent` if it is missing, null if it is not an integer."""
    return F.when(value.isNull(), F.lit(absent).cast("long")).otherwise(
        value.try_cast("long")
    )


def json_flag(value: Column) -> Column:
    """Return 'Y' if a tagged value is the JSON boolean true, otherwise 'N'."""
    return F.when(value == "true", "Y").otherwise("N")

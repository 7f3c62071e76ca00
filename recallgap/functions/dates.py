"""Strict parsing of the date strings in complaints and recalls."""

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE_FORMAT = "yyyyMMdd"
DATE_FORMATS = (COMPACT_DATE_FORMAT, "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss")

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    """Parse a date string that exactly matches a fixed-width format, or return null.

    Casting the rearranged fields is faster than `try_to_date` and, unlike it, does not depend
    on the session's time zone or parser policy.
    """
    regex = re.sub(
        "|".join(_DATE_FIELD_PATTERNS),
        lambda m: _DATE_FIELD_PATTERNS[m[0]],
        re.escape(fmt),
    )
    fields = [
        text.substr(fmt.index(name) + 1, len(name)) for name in ("yyyy", "MM", "dd")
    ]
    matches_format = (F.octet_length(text) == len(fmt.encode())) & text.rlike(
        rf"\A{regex}\z"
    )
    return F.when(matches_format, F.concat_ws("-", *fields).try_cast("date"))


def parse_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date with the first format that fully matches, or return null if it is invalid."""
    return F.coalesce(*(_parse_date_with_format(F.col(column), fmt) for fmt in formats))


def detect_date_format(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that `parse_date` uses for the value, or null if it cannot be parsed."""
    return F.coalesce(
        *(
            F.when(_parse_date_with_format(F.col(column), fmt).isNotNull(), fmt)
            for fmt in formats
        )
    )


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return to_naive_utc(datetime.now(timezone.utc)).replace(microsecond=0)


def utc_literal(dt: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal, independent of the system and session time zones."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")

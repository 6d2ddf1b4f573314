"""Calendar days and hours in UTC, and lenient day parsing.

Truncation goes through epoch seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_SLASH_DAY = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )


def parse_day(text: Column) -> Column:
    """Date from ``YYYY-MM-DD`` or ``YYYY/M/D`` text; null for anything else,
    impossible calendar dates included."""

    def build(pattern: str) -> Column:
        y = F.regexp_extract(text, pattern, 1)
        m = F.lpad(F.regexp_extract(text, pattern, 2), 2, "0")
        d = F.lpad(F.regexp_extract(text, pattern, 3), 2, "0")
        return F.concat_ws("-", y, m, d).try_cast("date")

    return (
        F.when(F.coalesce(text.rlike(_ISO_DAY), F.lit(False)), build(_ISO_DAY))
        .when(F.coalesce(text.rlike(_SLASH_DAY), F.lit(False)), build(_SLASH_DAY))
    )

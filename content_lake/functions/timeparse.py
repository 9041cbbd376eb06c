"""ISO-8601 instants, UTC calendar days and date keys.

All builders here are independent of the session and host time zone: text is
parsed with its explicit offset (no offset means UTC) and calendar days are
derived from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, T, time, optional fraction of 1 to 6 digits, then Z, +hh:mm, -hh:mm or nothing
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
_SPARK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_MICROS_PER_DAY = 86_400_000_000


def try_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; NULL, empty or unparseable text gives NULL."""
    with_offset = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN),
        F.try_to_timestamp(with_offset, F.lit(_SPARK_FORMAT)),
    )


def strict_iso_instant(text: Column, what: str = "updated_at") -> Column:
    """Parse ISO-8601 text; NULL or empty gives NULL, any other bad text fails the job."""
    parsed = try_iso_instant(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text)).cast("timestamp")
        )
    )


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def month_text(day: Column) -> Column:
    """yyyy-MM text of a date; NULL stays NULL."""
    return F.date_format(day, "yyyy-MM")


def date_key(day: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")

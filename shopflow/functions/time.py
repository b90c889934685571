"""Time column expressions that do not depend on the session time zone.

Dates are derived with integer arithmetic on epoch values, and ``yyyy-MM-dd HH:mm:ss`` texts
are read as UTC from their parts, so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_YEAR_OF_365_DAYS = 365 * MS_PER_DAY
# 0001-01-01 and the last millisecond of 9999-12-31
FIRST_MS, LAST_MS = -719_162 * MS_PER_DAY, 2_932_897 * MS_PER_DAY - 1

# A datetime text with two-digit fields: yyyy-MM-dd HH:mm:ss
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; null outside the years 1 to 9999.

    Some devices send microseconds or nanoseconds: such a value has no date, and stops no job.
    """
    return F.date_from_unix_date(F.floor(_calendar_ms(ms) / F.lit(MS_PER_DAY)).cast("int"))


def _calendar_ms(ms: Column) -> Column:
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def event_time(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond value; null outside the years 1 to 9999."""
    return F.timestamp_millis(_calendar_ms(ms))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def _day_ms(date_text: Column) -> Column:
    day = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY)


def datetime_text_to_ms(text: Column) -> Column:
    """Epoch ms of a strict ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null if not a real time."""
    ok = F.regexp_like(text, F.lit(DATETIME_PATTERN))
    seconds = (F.substring(text, 12, 2).cast("bigint") * 3600
               + F.substring(text, 15, 2).cast("bigint") * 60
               + F.substring(text, 18, 2).cast("bigint"))
    return F.when(ok, _day_ms(F.substring(text, 1, 10)) + seconds * 1000)


def date_or_datetime_to_ms(text: Column) -> Column:
    """Epoch ms of ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss``, read as UTC; else null."""
    return F.when(F.regexp_like(text, F.lit(DATE_PATTERN)), _day_ms(text)).otherwise(
        datetime_text_to_ms(text))


def whole_years_between(from_ms: Column, to_ms: Column) -> Column:
    """Whole 365-day years from ``from_ms`` to ``to_ms``, truncated toward zero."""
    return ((to_ms - from_ms) / F.lit(MS_PER_YEAR_OF_365_DAYS)).cast("bigint").cast("int")

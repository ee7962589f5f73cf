"""Time derivations that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Days since 1970 of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def utc_date_from_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; null outside the years 1 to 9999."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).cast("int"))


def utc_hour2_from_millis(ms: Column) -> Column:
    """UTC hour of epoch milliseconds as two digits, '00' to '23'."""
    hour = F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_from_millis(millis(ts))


def utc_hour(ts: Column) -> Column:
    """UTC hour of a timestamp as an integer 0..23."""
    return F.pmod(F.floor(millis(ts) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour2(ts: Column) -> Column:
    """UTC hour of a timestamp as two digits."""
    return utc_hour2_from_millis(millis(ts))


def parse_utc_datetime(s: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; null if unreadable."""
    return F.try_to_timestamp(F.concat(s, F.lit("Z")),
                              F.lit(DATETIME_PATTERN + "X"))


def parse_date(s: Column) -> Column:
    """Parse 'yyyy-MM-dd' text as a date; null if unreadable."""
    return F.try_to_date(s, "yyyy-MM-dd")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              ts.cast("timestamp_ntz"))


def zone_wall_clock(ts: Column, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone),
                              ts.cast("timestamp_ntz"))


def format_utc_datetime(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of an instant in UTC."""
    return F.date_format(utc_wall_clock(ts), DATETIME_PATTERN)


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    start = F.floor(F.unix_micros(ts) / micros) * micros
    return F.timestamp_micros(start + micros)

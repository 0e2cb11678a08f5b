"""Date and time bucketing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def decade_of(year: Column) -> Column:
    """Return the first year of the decade, or null for a null year."""
    return (F.floor(year / 10) * 10).cast("int")


def periods_since_epoch(timestamp: Column, period_micros: int) -> Column:
    """Return the number of periods since the Unix epoch, rounded down; negative before 1970."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return periods_since_epoch(timestamp, MICROS_PER_HOUR)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")

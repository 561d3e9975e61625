"""UTC time arithmetic, independent of the session time zone. Durations are in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 2024-01-01 00:00 UTC, the time axis origin for all linear trend fits.
TREND_ORIGIN = 1_704_067_200 * SECOND

_ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor division that stays exact beyond 2**53."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, period_micros))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return (F.pmod(F.unix_micros(timestamp), DAY) / HOUR).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. ``2024-07-08T23:05:00Z``."""
    json_array = F.to_json(
        F.array(timestamp), {"timeZone": "UTC", "timestampFormat": _ISO_SECONDS_FORMAT}
    )
    return F.get_json_object(json_array, "$[0]")


def month_start(timestamp: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(F.trunc(utc_date(timestamp), "month")) * DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def days_since_trend_origin(timestamp: Column | str) -> Column:
    """Return fractional days since ``TREND_ORIGIN``."""
    return (F.unix_micros(timestamp) - TREND_ORIGIN) / DAY


def from_epoch_ns(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return F.timestamp_micros(floor_div(nanos, 1000))


def to_epoch_ns(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch nanoseconds, or null on 64-bit overflow."""
    return F.try_multiply(F.unix_micros(timestamp), F.lit(1000))


def nanos_between(start_ns: Column, end: Column | str) -> Column:
    """Return the nanoseconds from epoch time ``start_ns`` to timestamp ``end``, as a double.

    Epoch nanoseconds lose precision in a double and extreme clock skew can overflow a long, so
    whole microseconds are subtracted first.
    """
    micros = F.unix_micros(end) - F.call_function("div", start_ns, F.lit(1000))
    return micros * 1000.0 - start_ns % 1000

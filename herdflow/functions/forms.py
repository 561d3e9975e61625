"""Strict parsing of tenant-supplied text into numbers and timestamps. Invalid input yields null.

Spark's casts trim whitespace and accept values such as ``NaN``, ``1f`` or a bare year, so every
cast here is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdflow.functions.clock import to_epoch_ns

MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_YEAR_1970_TO_2200 = r"(?:19[7-9]\d|2[01]\d\d|2200)"
_ISO_TIME = rf"\A{_YEAR_1970_TO_2200}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_ISO_WITHOUT_ZONE = _ISO_TIME + r"\z"
_ISO_WITH_ZONE = _ISO_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"
_MONTH_FIRST = rf"\A[A-Z][a-z][a-z] \d\d {_YEAR_1970_TO_2200} \d\d:\d\d:\d\d\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number with optional sign, fraction and exponent that is finite in ``data_type``."""
    number = text.try_cast(data_type)
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: Column) -> Column:
    """``2024-07-08 23:05:10`` in ISO 8601's usual spellings, or ``Jul 08 2024 23:05:10``.

    A time without an offset is in UTC.
    """
    month = F.find_in_set(text.substr(1, 3), F.lit(MONTHS))
    iso_text = F.format_string(
        "%s-%02d-%s %sZ",
        text.substr(8, 4),
        month,
        text.substr(5, 2),
        text.substr(13, 8),
    )
    text_with_zone = (
        F.when(text.rlike(_ISO_WITHOUT_ZONE), F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_WITH_ZONE), text)
        .when(text.rlike(_MONTH_FIRST), iso_text)
    )
    return text_with_zone.try_cast("timestamp")


def parse_epoch_ns(text: Column) -> Column:
    """Parse an integer or timestamp string into epoch nanoseconds."""
    return F.coalesce(parse_integer(text), to_epoch_ns(parse_timestamp(text)))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))

"""Range validation for sensor measures."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive bounds of plausible values, in degrees Celsius, percent, mg and hPa.
VALID_RANGES = {
    "temperature": (-30, 40),
    "humidity": (0, 100),
    "acceleration": (-1500, 1500),
    "pressure": (500, 1500),
}


def _is_in_valid_range(measure: str) -> Column:
    low, high = VALID_RANGES[measure]
    return F.expr(f"{measure} > {low} AND {measure} < {high}")


def in_range() -> Column:
    """True if all measures are in range. Supports Parquet predicate pushdown and may be null."""
    return reduce(and_, map(_is_in_valid_range, VALID_RANGES))


def out_of_range() -> Column:
    """True if any measure is null, NaN, or on or beyond a bound. Never null."""
    return ~in_range().eqNullSafe(True)


def failed_measures() -> Column:
    """Return the names of the measures that are out of range."""
    names = [
        F.when(_is_in_valid_range(name), "").otherwise(name) for name in VALID_RANGES
    ]
    return F.array_remove(F.array(*names), "")


def finite_or_null(measure: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(measure) if isinstance(measure, str) else measure
    return F.when(F.abs(value) < float("inf"), value)

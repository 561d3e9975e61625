"""Filter and validate typed sensor readings."""

from pyspark.sql import DataFrame

from herdflow.functions.clock import HOUR, period_index
from herdflow.functions.ranges import failed_measures, in_range, out_of_range
from herdflow.operators.skew import assign_bucket_segments
from herdflow.schemas import DEVICE_KEY

ARRIVAL_ORDER = ["arrived_at", "reading_id"]


def filter_identified_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null device ID and timestamp."""
    return readings.where("dev_id IS NOT NULL AND readable_time IS NOT NULL")


def usable(readings: DataFrame) -> DataFrame:
    """Return readings with a device ID, a timestamp and all measures in range."""
    return filter_identified_readings(readings).where(in_range())


def bucket_by_arrival(readings: DataFrame) -> DataFrame:
    """Segment readings by arrival hour for per-device running aggregates in ``ARRIVAL_ORDER``."""
    return assign_bucket_segments(
        readings, DEVICE_KEY, ARRIVAL_ORDER, period_index("arrived_at", HOUR)
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.na.drop("any")


def flag_out_of_range(readings: DataFrame) -> DataFrame:
    """Add an ``out_of_range`` flag (0 or 1) and the names of the ``failed_measures``."""
    return readings.withColumns(
        {
            "out_of_range": out_of_range().cast("int"),
            "failed_measures": failed_measures(),
        }
    )

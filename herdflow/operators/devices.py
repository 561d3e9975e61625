"""Current device status, battery maintenance and animal movement detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.clock import DAY, SECOND, micros_between
from herdflow.functions.ranges import in_range, out_of_range
from herdflow.operators.keyed import last_per_key
from herdflow.operators.readings import filter_identified_readings, usable
from herdflow.operators.trends import BATTERY_CUT_OFF_MV, days_until_cut_off
from herdflow.operators.windows import aggregate_device_windows
from herdflow.schemas import DEVICE_KEY

SILENCE_THRESHOLD = 14 * DAY
MAINTENANCE_HORIZON_DAYS = 30

RESTING_MG = 1012
MOVEMENT_THRESHOLD_MG = 20
BOUT_GAP_SECONDS = 30


def get_latest_device_status(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time and the ``status`` derived from it."""
    status = (
        F.when(out_of_range(), "faulty")
        .when(F.col("battery") < BATTERY_CUT_OFF_MV, "low_battery")
        .otherwise("ok")
    )
    order_by = ["readable_time", "arrived_at", "reading_id"]
    latest = last_per_key(
        filter_identified_readings(readings).select(
            *DEVICE_KEY, *order_by, "battery", status.alias("status")
        ),
        DEVICE_KEY,
        order_by,
        F.count("*").alias("readings"),
        F.max("arrived_at").alias("last_heard_at"),
    )
    return latest.select(
        *DEVICE_KEY, "readable_time", "battery", "readings", "last_heard_at", "status"
    )


def mark_silent(statuses: DataFrame) -> DataFrame:
    """Mark devices silent if last seen over ``SILENCE_THRESHOLD`` before the platform's latest arrival."""
    latest_arrival = statuses.select(F.max("last_heard_at")).scalar()
    is_silent = micros_between("last_heard_at", latest_arrival) > SILENCE_THRESHOLD
    return statuses.withColumn(
        "status", F.when(is_silent, "silent").otherwise(F.col("status"))
    )


def build_maintenance_list(
    live_readings: DataFrame, drain_rates: DataFrame
) -> DataFrame:
    """Estimate each device's remaining battery life from its latest streamed level and drain rate."""
    order_by = ["readable_time", "arrived_at", "msg_id"]
    battery_levels = live_readings.where(in_range()).select(
        *DEVICE_KEY, *order_by, "battery"
    )
    is_depleted = F.col("battery") <= BATTERY_CUT_OFF_MV
    days_left = F.when(is_depleted, 0.0).otherwise(days_until_cut_off("battery"))
    return (
        last_per_key(battery_levels, DEVICE_KEY, order_by)
        .join(drain_rates, DEVICE_KEY, "left")
        .select(
            *DEVICE_KEY,
            "readable_time",
            "battery",
            "slope_per_day",
            days_left.alias("days_left")
        )
        .withColumn(
            "due", (F.col("days_left") <= MAINTENANCE_HORIZON_DAYS).eqNullSafe(True)
        )
    )


def aggregate_movement_buckets(readings: DataFrame) -> DataFrame:
    """Aggregate readings that show movement into per-device time buckets of ``BOUT_GAP_SECONDS``.

    All readings in a bucket belong to the same bout, regardless of arrival order. Unlike a session
    window, this doesn't shuffle all of a device's readings to one task.
    """
    deviation = F.abs(F.col("acceleration").cast("double") - RESTING_MG)
    return aggregate_device_windows(
        usable(readings).where(deviation > MOVEMENT_THRESHOLD_MG),
        F.min("readable_time").alias("first_at"),
        F.max("readable_time").alias("last_at"),
        F.count("*").alias("readings"),
        F.max(deviation).alias("peak_deviation"),
        seconds=BOUT_GAP_SECONDS,
    ).drop("window_end")


def movement_bouts(slots: DataFrame) -> DataFrame:
    """Sessionize the output of ``aggregate_movement_buckets`` into movement bouts.

    A device has at most 2,880 buckets per day, which limits the size of its window partition.
    """
    device_window = Window.partitionBy(DEVICE_KEY).orderBy("window_start")
    gap_micros = micros_between(F.lag("last_at").over(device_window), "first_at")
    continues_bout = (gap_micros <= BOUT_GAP_SECONDS * SECOND).eqNullSafe(True)
    return (
        slots.withColumn("opens_at", F.when(~continues_bout, F.col("first_at")))
        .withColumn("bout_start", F.max("opens_at").over(device_window))
        .groupBy(*DEVICE_KEY, "bout_start")
        .agg(
            F.max("last_at").alias("bout_end"),
            F.sum("readings").alias("readings"),
            F.max("peak_deviation").alias("peak_deviation"),
        )
    )

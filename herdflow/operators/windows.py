"""Event-time window aggregations.

All accept batch or streaming readings. Each uses partial aggregation before the shuffle and
groups by window as well as device, so a hot device is distributed across one key per window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import MINUTE, micros_between, nanos_between, period_start
from herdflow.functions.ranges import finite_or_null, in_range, out_of_range
from herdflow.operators.readings import filter_identified_readings, usable
from herdflow.schemas import DEVICE_KEY, WINDOW_MEASURES, WINDOW_METRICS

DEVICE_WINDOW_KEY = [*DEVICE_KEY, "window_start"]
WINDOW_REPORT_SCHEMA = ", ".join(
    ["tenant_id string, dev_id string, window_start timestamp, window_end timestamp"]
    + [f"{name} {data_type}" for name, data_type in WINDOW_METRICS.items()]
)
WINDOW_SECONDS = 60
ALLOWED_LATENESS = MINUTE


def aggregate_device_windows(
    readings: DataFrame,
    *metrics: Column,
    seconds: int = WINDOW_SECONDS,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate per device over half-open windows ``[window_start, window_end)``."""
    window = F.window(
        "readable_time", f"{seconds} seconds", f"{slide or seconds} seconds"
    )
    grouped = readings.groupBy(*DEVICE_KEY, window).agg(*metrics)
    return grouped.select(
        *DEVICE_KEY,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *grouped.columns[len(DEVICE_KEY) + 1 :],
    )


def window_metrics(
    readings: DataFrame, *extra_metrics: Column, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute window reports: means of finite values, counts, mean latency and readings per second.

    Latency is measured from a reading's ``time_ns`` to its ``arrived_at``.
    """
    return aggregate_device_windows(
        filter_identified_readings(readings),
        *[F.avg(finite_or_null(name)).alias(name) for name in WINDOW_MEASURES],
        F.count("*").alias("total_output_rows"),
        F.count_if(out_of_range()).alias("out_of_range_count"),
        F.avg(nanos_between(F.col("time_ns"), "arrived_at")).alias(
            "processing_time_ns"
        ),
        (F.count("*") / seconds).alias("throughput_row_s"),
        *extra_metrics,
        seconds=seconds,
    )


def compute_clean_window_metrics(
    readings: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute window means over in-range readings.

    Out-of-range readings count only towards ``out_of_range_count`` and throughput.
    """
    is_valid = F.col("good")
    return aggregate_device_windows(
        filter_identified_readings(readings).withColumn("good", ~out_of_range()),
        *[F.avg(F.when(is_valid, F.col(name))).alias(name) for name in WINDOW_MEASURES],
        F.count_if(is_valid).alias("total_output_rows"),
        F.count_if(~is_valid).alias("out_of_range_count"),
        (F.count("*") / seconds).alias("throughput_row_s"),
        seconds=seconds,
    ).drop("window_end")


def sliding_stats(
    readings: DataFrame, seconds: int = 300, slide: int = 60
) -> DataFrame:
    """Compute the sliding-window mean, minimum and maximum of temperature and humidity."""
    stats = [
        agg_func(F.col(measure).cast("double")).alias(f"{name}_{measure}")
        for measure in ("temperature", "humidity")
        for name, agg_func in (("mean", F.avg), ("min", F.min), ("max", F.max))
    ]
    reading_count = F.count("*").alias("readings")
    return aggregate_device_windows(
        usable(readings), reading_count, *stats, seconds=seconds, slide=slide
    )


def compute_fleet_partials(readings: DataFrame) -> DataFrame:
    """Compute per-device partial aggregates for ``fleet_stats``, including null device ids."""
    return aggregate_device_windows(
        readings.where(in_range()),
        F.count("*").alias("readings"),
        F.sum("temperature").alias("temperature"),
        F.sum("humidity").alias("humidity"),
    )


def fleet_stats(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into exact device counts and overall means per tenant and minute."""
    reading_count = F.sum("readings")
    return partials.groupBy("tenant_id", "window_start").agg(
        reading_count.alias("readings"),
        F.count("dev_id").alias("devices"),
        (F.sum("temperature") / reading_count).alias("temperature"),
        (F.sum("humidity") / reading_count).alias("humidity"),
    )


def acceleration_range() -> Column:
    """Return an aggregate that measures animal movement as maximum minus minimum acceleration."""
    acceleration = F.col("acceleration").cast("double")
    return (F.max(acceleration) - F.min(acceleration)).alias("acceleration_range")


def is_on_time() -> Column:
    """Check that a reading arrived at or after its event time and before its window closed.

    A one-minute window closes ``ALLOWED_LATENESS`` after it ends. Unlike a watermark, this check
    depends only on the reading, not on micro-batch boundaries.
    """
    arrival_offset_us = micros_between(
        period_start("readable_time", MINUTE), "arrived_at"
    )
    return (F.col("readable_time") <= F.col("arrived_at")) & (
        arrival_offset_us < MINUTE + ALLOWED_LATENESS
    )


def with_lateness_watermark(readings: DataFrame) -> DataFrame:
    """Add an ``ALLOWED_LATENESS`` watermark so a stream can finalize windows and evict state."""
    return readings.withWatermark("readable_time", f"{ALLOWED_LATENESS} microseconds")

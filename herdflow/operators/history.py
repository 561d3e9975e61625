"""Long-term summaries of readings and of stored window reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.aggregates import total
from herdflow.functions.clock import DAY, HOUR, month_start, period_start, utc_date
from herdflow.functions.ranges import VALID_RANGES, in_range, out_of_range
from herdflow.operators.quantiles import compute_medians
from herdflow.operators.readings import (
    drop_incomplete,
    filter_identified_readings,
    usable,
)
from herdflow.operators.skew import materialize_if_large
from herdflow.schemas import DEVICE_KEY, WINDOW_MEASURES

MIN_PEERS = 3
PEER_TOLERANCE_CELSIUS = 2


def compute_rollups(readings: DataFrame) -> DataFrame:
    """Aggregate readings per device and hour, then roll the hours up into days and months."""
    valid_values = {
        name: F.when(F.col("good"), F.col(name))
        for name in (*WINDOW_MEASURES, "battery")
    }
    hourly = (
        filter_identified_readings(readings)
        .withColumn("good", ~out_of_range())
        .groupBy(*DEVICE_KEY, period_start("readable_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("good").alias("good"),
            *[F.sum(valid_values[name]).alias(name) for name in WINDOW_MEASURES],
            F.min(valid_values["temperature"]).alias("coldest"),
            F.max(valid_values["temperature"]).alias("warmest"),
            F.min(valid_values["battery"]).alias("battery"),
        )
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": period_start("hour", DAY),
        "month": month_start("hour"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        hourly.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy(*DEVICE_KEY, "grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("readings") - F.sum("good")).alias("out_of_range_count"),
            *[
                F.try_divide(F.sum(m), F.sum("good")).alias(f"mean_{m}")
                for m in WINDOW_MEASURES
            ],
            F.min("coldest").cast("double").alias("min_temperature"),
            F.max("warmest").cast("double").alias("max_temperature"),
            F.min("battery").alias("min_battery"),
        )
    )


def standardize(readings: DataFrame) -> DataFrame:
    """Compute per-device z-scores for each measure of the complete, in-range readings.

    Moments are computed per device and day, merged, and joined back on device and day. Including
    the day in the join key spreads a hot device across partitions.
    """
    device_day_key = [*DEVICE_KEY, "day"]
    valid_readings = (
        drop_incomplete(readings)
        .where(in_range())
        .withColumn("day", utc_date("readable_time"))
    )
    aggregates = {"mean": F.avg, "variance": F.var_pop, "min": F.min, "max": F.max}
    daily = valid_readings.groupBy(device_day_key).agg(
        F.count("*").alias("n"),
        *[
            agg_fn(m).alias(f"{m}_{name}")
            for m in VALID_RANGES
            for name, agg_fn in aggregates.items()
        ],
    )
    device_window = Window.partitionBy(DEVICE_KEY)
    n = F.col("n")
    total_count = F.sum(n).over(device_window)
    device_means = {
        f"{m}_centre": F.sum(n * F.col(f"{m}_mean")).over(device_window) / total_count
        for m in VALID_RANGES
    }

    def compute_stddev(m: str) -> Column:
        sum_of_squares = F.sum(
            n * F.expr(f"{m}_variance + pow({m}_mean - {m}_centre, 2)")
        ).over(device_window)
        has_variance = F.min(f"{m}_min").over(device_window) < F.max(f"{m}_max").over(
            device_window
        )
        return F.when(has_variance, F.sqrt(sum_of_squares / (total_count - 1))).alias(
            f"{m}_scale"
        )

    stats = daily.withColumns(device_means).select(
        *device_day_key, *device_means, *map(compute_stddev, VALID_RANGES)
    )
    z_scores = [f"({m} - {m}_centre) / {m}_scale AS {m}_z" for m in VALID_RANGES]
    return valid_readings.join(stats, device_day_key).selectExpr(
        "reading_id", *DEVICE_KEY, "readable_time", *z_scores
    )


def compare_with_peers(readings: DataFrame) -> DataFrame:
    """Compare each device's hourly mean temperature with the exact median of its tenant's devices."""
    tenant_hour_key = ["tenant_id", "hour_start"]
    hourly = (
        usable(readings)
        .groupBy(*DEVICE_KEY, period_start("readable_time", HOUR).alias("hour_start"))
        .agg(F.avg("temperature").alias("temperature"))
    )
    hourly = materialize_if_large(hourly, "hours")
    exceeds_tolerance = (
        F.abs(F.col("temperature") - F.col("median")) > PEER_TOLERANCE_CELSIUS
    )
    return hourly.join(
        compute_medians(hourly, tenant_hour_key, "temperature"), tenant_hour_key
    ).select(
        *hourly.columns,
        F.col("count").alias("devices"),
        F.col("median").alias("median_temperature"),
        ((F.col("count") >= MIN_PEERS) & exceeds_tolerance).alias("stands_out"),
    )


def compute_seasonal_profile(reports: DataFrame) -> DataFrame:
    """Average window reports per device and calendar month, weighted by reading count."""
    weight = F.col("total_output_rows")
    weighted_means = [
        (F.sum(F.col(m) * weight) / F.sum(F.when(F.isnotnull(m), weight))).alias(m)
        for m in WINDOW_MEASURES
    ]
    return (
        reports.where(weight > 0)
        .groupBy(*DEVICE_KEY, F.month(utc_date("window_start")).alias("month_no"))
        .agg(
            F.count("*").alias("windows"),
            F.sum(weight).alias("readings"),
            *weighted_means,
            (total("out_of_range_count") / F.sum(weight)).alias("out_of_range_share"),
        )
    )

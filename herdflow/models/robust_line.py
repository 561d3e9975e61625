"""Battery drain trends fitted with Huber loss for robustness to outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import IterationCheckpoint, materialize
from herdflow.functions.clock import days_since_trend_origin
from herdflow.models.robust_line_tasks import (
    HUBER_DELTA_MV,
    CONVERGENCE_TOLERANCE_MV,
    fit_shard,
)
from herdflow.operators.readings import filter_identified_readings
from herdflow.operators.skew import skew_join, spread
from herdflow.operators.trends import has_min_history
from herdflow.schemas import DEVICE_KEY

SHARD_ROWS = 250_000

_FIT_SCHEMA = """
    tenant_id string, dev_id string, readings bigint, slope_per_day double, intercept double,
    mean_loss double"""


def fit_robust_battery_trends(
    readings: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Fit a linear battery trend per device with enough history, including faulty readings.

    A device with up to ``shard_rows`` readings is fitted in a single task. A larger one is split
    into random shards of that size. The mean of the shard fits gives a close initial estimate,
    which is then refined by aggregating over all of the device's readings.
    """
    points = filter_identified_readings(readings).where(F.isnotnull("battery"))
    points = points.withColumn("day", days_since_trend_origin("readable_time"))
    device_stats = points.groupBy(DEVICE_KEY).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"),
        F.avg("day").alias("middle_day"),
        (F.max("day") - F.min("day")).alias("span_days"),
        has_min_history("readable_time").alias("enough"),
    )
    devices = materialize(device_stats, "devices")
    if devices.where("shards > 1").isEmpty():
        fits = _fit_shards(points.withColumn("shard", F.lit(0)))
        return fits.join(devices.where("enough"), DEVICE_KEY, "left_semi")

    hot_devices = materialize(devices.where("shards > 1"), "crowded-devices")
    joined = skew_join(points, hot_devices, DEVICE_KEY, ["reading_id"], "left")
    shard_fits = _fit_shards(
        joined.withColumn("shard", F.pmod(F.xxhash64("reading_id"), "shards"))
    )
    fits = materialize(
        shard_fits.join(devices.where("enough"), DEVICE_KEY), "shard-lines"
    )
    initial_fits = (
        fits.where("shards > 1")
        .groupBy(*DEVICE_KEY, "middle_day", "span_days")
        .agg(
            F.avg("slope_per_day").alias("slope_per_day"),
            F.avg("intercept").alias("intercept"),
        )
    )
    refined = _refine_fits(points, materialize(initial_fits, "lines"))
    return (
        fits.where("shards = 1")
        .select(shard_fits.columns)
        .union(refined.select(shard_fits.columns))
    )


def _fit_shards(readings: DataFrame) -> DataFrame:
    shard_key = [*DEVICE_KEY, "shard"]
    points = spread(readings.select(*shard_key, "day", "battery"), *shard_key)
    return points.groupBy(shard_key).applyInArrow(fit_shard, _FIT_SCHEMA)


def _refine_fits(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Refine the fits by iteratively reweighted least squares, one aggregation per iteration.

    Stops when no fitted line moves by more than ``CONVERGENCE_TOLERANCE_MV``.
    """
    centred_day = F.col("day") - F.col("middle_day")
    residual = F.expr("battery - intercept - slope_per_day * day")
    weight = HUBER_DELTA_MV / F.greatest(F.abs(residual), F.lit(HUBER_DELTA_MV))
    clipped_residual = weight * residual
    mean_day = F.sum(weight * centred_day) / F.sum(weight)
    level_delta = F.sum(clipped_residual) / F.sum(weight)
    slope_delta = (
        F.sum(clipped_residual * centred_day) - mean_day * F.sum(clipped_residual)
    ) / (
        F.sum(weight * centred_day * centred_day)
        - mean_day * F.sum(weight * centred_day)
    )
    aggregates = [
        F.count("*").alias("readings"),
        F.avg(clipped_residual * (residual - clipped_residual / 2)).alias("mean_loss"),
        (F.col("slope_per_day") + slope_delta).alias("next_slope"),
        (
            F.col("intercept")
            + level_delta
            - slope_delta * (mean_day + F.col("middle_day"))
        ).alias("next_intercept"),
        (F.abs(level_delta) + F.abs(slope_delta) * F.col("span_days")).alias("moved"),
    ]
    checkpoint = IterationCheckpoint("lines")
    while True:
        fitted = (
            skew_join(points, fits, DEVICE_KEY, ["reading_id"])
            .groupBy(fits.columns)
            .agg(*aggregates)
        )
        fitted = checkpoint.advance(fitted)
        if fitted.where(F.col("moved") > CONVERGENCE_TOLERANCE_MV).isEmpty():
            return fitted
        updates = {
            "slope_per_day": F.col("next_slope"),
            "intercept": F.col("next_intercept"),
        }
        fits = fitted.withColumns(updates).select(fits.columns)

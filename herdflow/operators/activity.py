"""Animal activity metrics based on steps, the intervals between consecutive readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.clock import (
    MINUTE,
    floor_div,
    micros_between,
    utc_date,
    utc_hour,
)
from herdflow.operators.readings import usable
from herdflow.operators.skew import with_rank
from herdflow.schemas import DEVICE_KEY

MAX_STEP_INTERVAL = MINUTE
ACTIVE_CHANGE_MG = 20
SEGMENT_DURATION = 15 * MINUTE

MIN_PHASE_DAYS = 2
SPLIT_TOLERANCE = 1e-12


def steps(readings: DataFrame) -> DataFrame:
    """Return usable readings within ``MAX_STEP_INTERVAL`` of the previous one, adding ``active``.

    Readings are deduplicated by device and time, keeping the highest ``reading_id``. The window is
    partitioned by time segment as well as device to avoid skew from hot devices. Each segment also
    includes the last minute of the previous one, so its first reading can find its predecessor.
    """
    measures = ("acceleration", "temperature", "humidity", "pressure")
    deduplicated = (
        usable(readings)
        .groupBy(*DEVICE_KEY, "readable_time")
        .agg(
            *[
                F.max_by(name, "reading_id").cast("double").alias(name)
                for name in measures
            ]
        )
    )
    micros = F.unix_micros("readable_time")
    primary_segment = floor_div(micros, SEGMENT_DURATION)
    segments = F.explode(
        F.sequence(
            primary_segment, floor_div(micros + MAX_STEP_INTERVAL, SEGMENT_DURATION)
        )
    )
    segment_window = Window.partitionBy("stretch", *DEVICE_KEY).orderBy("readable_time")
    acceleration_change = F.abs(
        F.col("acceleration") - F.lag("acceleration").over(segment_window)
    )
    lagged = deduplicated.withColumn("stretch", segments).withColumns(
        {
            "pause": micros_between(
                F.lag("readable_time").over(segment_window), "readable_time"
            ),
            "active": acceleration_change > ACTIVE_CHANGE_MG,
        }
    )
    is_step = (F.col("stretch") == primary_segment) & (
        F.col("pause") <= MAX_STEP_INTERVAL
    )
    return lagged.where(is_step).drop("stretch", "pause")


def count_steps(
    steps: DataFrame, *group_cols: Column, also: tuple[Column, ...] = ()
) -> DataFrame:
    """Compute ``steps``, ``active_steps`` and ``active_share`` per device and ``group_cols``."""
    total_steps = F.count("*")
    active_steps = F.count_if("active")
    return steps.groupBy(*DEVICE_KEY, *group_cols).agg(
        total_steps.alias("steps"),
        active_steps.alias("active_steps"),
        (active_steps / total_steps).alias("active_share"),
        *also,
    )


def count_daily_steps(steps: DataFrame) -> DataFrame:
    return count_steps(steps, utc_date("readable_time").alias("activity_date"))


def compute_daily_profile(steps: DataFrame) -> DataFrame:
    """Compute each animal's active percentage and peak hour (earliest on ties) per UTC day."""
    hourly = count_steps(
        steps,
        utc_date("readable_time").alias("activity_date"),
        utc_hour("readable_time").alias("hour"),
    )
    active = F.col("active_steps")
    return hourly.groupBy(*DEVICE_KEY, "activity_date").agg(
        F.sum("steps").alias("steps"),
        F.sum(active).alias("active_steps"),
        (100 * F.sum(active) / F.sum("steps")).alias("active_pct"),
        F.max_by("hour", F.when(active > 0, active * 24 - F.col("hour"))).alias(
            "top_hour"
        ),
    )


def assign_activity_groups(steps: DataFrame, num_groups: int = 3) -> DataFrame:
    """Rank each tenant's animals by activity and split them into ntiles, larger groups first."""
    ranked = with_rank(count_steps(steps), ["tenant_id"], ["active_share", "dev_id"])
    base_size = floor_div(F.col("ranked"), num_groups)
    remainder = F.col("ranked") % num_groups
    boundaries = [
        base_size * i + F.least(remainder, F.lit(i)) for i in range(1, num_groups)
    ]
    group = sum(
        ((F.col("rank") > boundary).cast("int") for boundary in boundaries), F.lit(1)
    )
    return ranked.select(
        *DEVICE_KEY,
        "steps",
        "active_share",
        F.col("rank").cast("int").alias("activity_rank"),
        group.alias("activity_group"),
        (group == 1).alias("watch"),
    )


def compute_weekly_wellbeing(steps: DataFrame) -> DataFrame:
    """Compute weekly activity and environment means, flagging activity below half its baseline."""
    week = F.trunc(utc_date("readable_time"), "week").alias("week_start")
    environment_means = tuple(
        F.avg(name).alias(name) for name in ("temperature", "humidity")
    )
    preceding_weeks = (
        Window.partitionBy(DEVICE_KEY)
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = F.sum("active_steps").over(preceding_weeks) / F.sum("steps").over(
        preceding_weeks
    )
    return (
        count_steps(steps, week, also=environment_means)
        .withColumn("usual_share", baseline)
        .withColumn(
            "activity_drop", F.expr("active_share < usual_share / 2").eqNullSafe(True)
        )
        .drop("active_steps")
    )


def detect_change_points(steps: DataFrame) -> DataFrame:
    """Find the least-squares change point in the mean of each animal's daily activity.

    Running sums score all candidate splits in one pass, since minimizing squared error is the same
    as maximizing the explained sum of squares. The windows hold only one row per device and day.
    """
    device_window = Window.partitionBy(DEVICE_KEY)
    preceding_days = device_window.orderBy("activity_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    share_sum = F.sum("active_share")
    running_sums = count_daily_steps(steps).withColumns(
        {
            "days": F.count("*").over(device_window),
            "days_before": F.count("*").over(preceding_days),
            "days_after": F.count("*").over(device_window)
            - F.count("*").over(preceding_days),
            "sum_before": share_sum.over(preceding_days),
            "sum_after": share_sum.over(device_window) - share_sum.over(preceding_days),
        }
    )
    splits = running_sums.where(
        F.least("days_before", "days_after") >= MIN_PHASE_DAYS
    ).selectExpr(
        *DEVICE_KEY,
        "days",
        "activity_date AS change_date",
        "sum_before / days_before AS share_before",
        "sum_after / days_after AS share_after",
        "sum_before * sum_before / days_before + sum_after * sum_after / days_after AS explained",
    )
    gap_to_best = F.max("explained").over(device_window) - F.col("explained")
    best_splits = splits.withColumn("behind", gap_to_best).where(
        F.col("behind") <= SPLIT_TOLERANCE
    )
    output_cols = ("days", "change_date", "share_before", "share_after")
    return best_splits.groupBy(DEVICE_KEY).agg(
        *[F.min_by(c, "change_date").alias(c) for c in output_cols]
    )

"""Linear regression over device histories. Each fit is a single mergeable aggregation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import DAY, micros_between, days_since_trend_origin
from herdflow.functions.ranges import in_range
from herdflow.operators.readings import usable
from herdflow.schemas import DEVICE_KEY, WINDOW_MEASURES

MIN_HISTORY_SPAN = DAY
BATTERY_CUT_OFF_MV = 2500


def has_min_history(time_col: str) -> Column:
    """Return an aggregate that is true if a group spans at least ``MIN_HISTORY_SPAN``."""
    return micros_between(F.min(time_col), F.max(time_col)) >= MIN_HISTORY_SPAN


def linear_fit_aggregates(
    measure: str, time_col: str = "readable_time"
) -> dict[str, Column]:
    """Return aggregates for a least-squares fit of ``measure`` on ``days_since_trend_origin``.

    All are null if the history is too short. A constant measure has slope 0 and a null ``r2``.
    """
    x = days_since_trend_origin(time_col)
    y = F.col(measure).cast("double")
    can_fit = has_min_history(time_col)
    has_variance = F.min(y) < F.max(y)
    slope = F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    intercept = F.when(has_variance, F.avg(y) - slope * F.avg(x)).otherwise(F.min(y))
    return {
        "slope_per_day": F.when(can_fit, slope),
        "intercept": F.when(can_fit, intercept),
        "r2": F.when(
            can_fit & has_variance,
            F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y)),
        ),
    }


def fit_reading_trends(
    readings: DataFrame, measures: list[str] = WINDOW_MEASURES
) -> DataFrame:
    """Fit a linear trend to the usable readings for each device and measure."""
    return _aggregate_per_measure(
        usable(readings),
        measures,
        lambda name: {"readings": F.count("*"), **linear_fit_aggregates(name)},
    )


def filter_consistent_reports(reports: DataFrame) -> DataFrame:
    """Keep window reports with all means non-null and in range, and no out-of-range readings."""
    return reports.where(in_range() & (F.col("out_of_range_count") == 0))


def fit_report_trends(reports: DataFrame) -> DataFrame:
    """Fit a linear trend to window means per device and measure, in standard deviations per day.

    Standardizing the values divides the slope by their standard deviation and leaves ``r2``
    unchanged, so no second pass is needed.
    """

    def build_standardized_aggregates(measure: str) -> dict[str, Column]:
        fit = linear_fit_aggregates(measure, "window_start")
        has_variance = F.min(measure) < F.max(measure)
        stddev = F.when(has_variance, F.stddev_samp(measure)).when(
            F.count("*") > 1, 0.0
        )
        return {
            "windows": F.count("*"),
            "mean_value": F.avg(measure),
            "stddev_value": stddev,
            "slope_per_day": F.try_divide(fit["slope_per_day"], stddev),
            "r2": fit["r2"],
        }

    return _aggregate_per_measure(
        reports, WINDOW_MEASURES, build_standardized_aggregates
    )


def days_until_cut_off(battery_col: str) -> Column:
    """Return the days until cut-off voltage at ``slope_per_day``, or null if not draining."""
    slope = F.col("slope_per_day")
    return F.when(
        slope < 0, (BATTERY_CUT_OFF_MV - F.col(battery_col).cast("double")) / slope
    )


def forecast_battery_life(readings: DataFrame) -> DataFrame:
    """Estimate each device's battery drain rate, level and days remaining as of ``last_seen``."""
    fit = linear_fit_aggregates("battery")
    last_seen = F.max("readable_time")
    fitted_level = fit["intercept"] + fit["slope_per_day"] * days_since_trend_origin(
        last_seen
    )
    battery_trends = (
        usable(readings)
        .where(F.isnotnull("battery"))
        .groupBy(DEVICE_KEY)
        .agg(
            F.count("*").alias("readings"),
            last_seen.alias("last_seen"),
            fit["slope_per_day"].alias("slope_per_day"),
            fitted_level.alias("fitted_battery"),
        )
    )
    return battery_trends.withColumn("days_left", days_until_cut_off("fitted_battery"))


def _aggregate_per_measure(
    df: DataFrame,
    measures: list[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate all measures in one pass, then unpivot to one row per device and measure."""
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *[expr.alias(name) for name, expr in build_aggregates(measure).items()],
        )
        for measure in measures
    ]
    wide = df.groupBy(DEVICE_KEY).agg(F.array(*measure_structs).alias("results"))
    return wide.select(*DEVICE_KEY, F.inline_outer("results"))

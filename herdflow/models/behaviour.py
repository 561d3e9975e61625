"""K-means clustering of animal activity profiles and behaviour states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.functions.clock import utc_hour
from herdflow.functions.ranges import finite_or_null
from herdflow.models.k_means import k_means
from herdflow.operators.readings import usable
from herdflow.operators.windows import DEVICE_WINDOW_KEY, aggregate_device_windows
from herdflow.schemas import DEVICE_KEY

DAYTIME_HOURS = (6, 17)
AXES = ("acceleration_x", "acceleration_y", "acceleration_z")
STATES = ("resting", "stirring", "walking")
MIN_READINGS = 3


def cluster_by_activity(steps: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Cluster animals across all tenants by their day and night fractions of active steps."""
    is_daytime = utc_hour("readable_time").between(*DAYTIME_HOURS)
    is_active = F.col("active").cast("int")
    activity_shares = steps.groupBy(DEVICE_KEY).agg(
        F.avg(F.when(is_daytime, is_active)).alias("day_share"),
        F.avg(F.when(~is_daytime, is_active)).alias("night_share"),
    )
    points = materialize(activity_shares.dropna(), "activity")
    features = ["day_share", "night_share"]
    return k_means(
        points, features, num_clusters, lambda point: point[0], tolerance=0.004
    ).select(
        *points.columns,
        "cluster_no",
        F.col("centre")[0].alias("centre_day"),
        F.col("centre")[1].alias("centre_night"),
    )


def label_behaviour_states(readings: DataFrame) -> DataFrame:
    """Label each animal's one-minute windows with one of the ``STATES``.

    The features are the per-axis standard deviations within a window, which don't depend on how the
    tag was fitted. Windows from all animals are clustered on a log scale, and the clusters are
    labelled from least to most active. Windows with too few readings are labelled ``unknown``.
    """
    clean_readings = usable(readings).withColumns(
        {axis: finite_or_null(axis) for axis in AXES}
    )
    stddevs = {f"spread_{axis[-1]}": F.stddev_pop(axis) for axis in AXES}
    minute_stats = aggregate_device_windows(
        clean_readings.dropna(subset=AXES),
        F.count("*").alias("readings"),
        *[stddev.alias(name) for name, stddev in stddevs.items()],
    )
    features = {f"log_{name}": F.log1p(name) for name in stddevs}
    minute_stats = materialize(minute_stats.withColumns(features), "minutes")
    has_min_readings = F.col("readings") >= MIN_READINGS
    clustered = k_means(
        minute_stats.where(has_min_readings),
        list(features),
        len(STATES),
        sum,
        tolerance=0.02,
    )
    state = F.coalesce(
        F.element_at(F.lit(list(STATES)), F.col("cluster_no")), F.lit("unknown")
    )
    return clustered.unionByName(
        minute_stats.where(~has_min_readings), allowMissingColumns=True
    ).select(
        *DEVICE_WINDOW_KEY,
        "readings",
        *stddevs,
        F.col("cluster_no").alias("state_no"),
        state.alias("state"),
    )

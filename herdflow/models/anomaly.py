"""Per-minute device anomaly scores relative to each tenant's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.models.matrices import cell_name, cells, sweep
from herdflow.operators.readings import usable
from herdflow.operators.skew import skew_join
from herdflow.operators.windows import DEVICE_WINDOW_KEY, aggregate_device_windows
from herdflow.schemas import WINDOW_MEASURES

MIN_TRAINING_MINUTES = 30
MIN_DETERMINANT = 1e-6
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

_NUM_MEASURES = len(WINDOW_MEASURES)


def compute_anomaly_scores(readings: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance of each minute's means from the tenant baseline.

    The score is null if the tenant has too few minutes, or constant or nearly collinear measures.
    """
    # Apply the join's implied null filter up front, so both sides share one scan and shuffle.
    tenant_readings = usable(readings).where(F.isnotnull("tenant_id"))
    minute_means = aggregate_device_windows(
        tenant_readings, *[F.avg(m).alias(m) for m in WINDOW_MEASURES]
    )
    z_scores = [
        f"(({m} - mean_{i}) / deviation_{i})" for i, m in enumerate(WINDOW_MEASURES)
    ]
    terms = [
        f"{1 if i == j else 2} * {cell_name(i, j)} * {z_scores[i]} * {z_scores[j]}"
        for i, j in cells(_NUM_MEASURES)
    ]
    return (
        skew_join(
            minute_means,
            _fit_baseline_models(minute_means),
            ["tenant_id"],
            DEVICE_WINDOW_KEY,
            "left",
        )
        .select(*DEVICE_WINDOW_KEY, (-F.expr(" + ".join(terms))).alias("score"))
        .withColumn("abnormal", (F.col("score") > ANOMALY_THRESHOLD).eqNullSafe(True))
    )


def _fit_baseline_models(minute_means: DataFrame) -> DataFrame:
    """Compute each tenant's means, standard deviations and negated inverse correlation matrix."""
    measures = WINDOW_MEASURES
    all_nonconstant = F.least(*[F.max(m) - F.min(m) for m in measures]) > 0
    moments = minute_means.groupBy("tenant_id").agg(
        (all_nonconstant & (F.count("*") >= MIN_TRAINING_MINUTES)).alias("enough"),
        *[F.avg(m).alias(f"mean_{i}") for i, m in enumerate(measures)],
        *[
            F.covar_samp(measures[i], measures[j]).alias(cell_name(i, j))
            for i, j in cells(_NUM_MEASURES)
        ],
    )
    stddevs = {f"deviation_{i}": F.sqrt(cell_name(i, i)) for i in range(_NUM_MEASURES)}
    correlations = {
        cell_name(i, j): F.expr(
            f"try_divide({cell_name(i, j)}, deviation_{i} * deviation_{j})"
        )
        for i, j in cells(_NUM_MEASURES)
    }
    standardized = (
        moments.where("enough").withColumns(stddevs).withColumns(correlations)
    )
    return sweep(standardized, _NUM_MEASURES, _NUM_MEASURES).where(
        F.col("determinant") >= MIN_DETERMINANT
    )

"""Effects of environmental conditions on animal activity."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.clock import HOUR, period_index
from herdflow.operators.activity import count_steps
from herdflow.schemas import DEVICE_KEY

ENVIRONMENT_MEASURES = ["temperature", "humidity", "pressure"]
MIN_POINTS = 30
# A variance or correlation matrix determinant below this leaves the effects unidentifiable.
MIN_SPREAD = 1e-6

_ACTIVITY_COLUMN = "active_share"


def estimate_environment_effects(steps: DataFrame) -> DataFrame:
    """Regress activity on ``ENVIRONMENT_MEASURES`` per tenant, returning coefficients and ``r2``.

    Each observation is one device-hour. Values are centred on their device's mean, so only
    within-animal variation is used. The least-squares fit needs only their cross-product sums.
    """
    variables = [*ENVIRONMENT_MEASURES, _ACTIVITY_COLUMN]
    means = tuple(F.avg(name).alias(name) for name in ENVIRONMENT_MEASURES)
    hourly = count_steps(
        steps, period_index("readable_time", HOUR).alias("hour"), also=means
    )
    device_window = Window.partitionBy(DEVICE_KEY)
    centred = hourly.select(
        "tenant_id",
        (F.col("hour") == F.min("hour").over(device_window)).alias("is_first"),
        *[
            (F.col(name) - F.avg(name).over(device_window)).alias(name)
            for name in variables
        ],
    )
    pairs = combinations_with_replacement(sorted(variables), 2)
    sums = centred.groupBy("tenant_id").agg(
        F.count_if("is_first").alias("devices"),
        F.count("*").alias("points"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs],
    )

    sum_squares = [_cross_product_column(name, name) for name in variables]
    determinant = _determinant(ENVIRONMENT_MEASURES)
    is_identifiable = (
        (F.col("points") >= MIN_POINTS)
        & (F.least(*sum_squares) >= MIN_SPREAD * (F.col("points") - 1))
        & (determinant >= MIN_SPREAD * sum_squares[0] * sum_squares[1] * sum_squares[2])
    )
    # Solve the normal equations by Cramer's rule, substituting activity for each measure in turn.
    effects = {
        f"{name}_effect": _determinant(
            [_ACTIVITY_COLUMN if n == name else n for n in ENVIRONMENT_MEASURES]
        )
        / F.when(is_identifiable, determinant)
        for name in ENVIRONMENT_MEASURES
    }
    explained_ss = sum(
        F.col(f"{name}_effect") * _cross_product_column(name, _ACTIVITY_COLUMN)
        for name in ENVIRONMENT_MEASURES
    )
    r2 = F.try_divide(explained_ss, sum_squares[-1]).alias("r2")
    return sums.withColumns(effects).select(
        "tenant_id", "devices", "points", *effects, r2
    )


def _cross_product_column(a: str, b: str) -> Column:
    return F.col("_".join(sorted([a, b])))


def _determinant(columns: list[str]) -> Column:
    rows = (
        [_cross_product_column(row, column) for column in columns]
        for row in ENVIRONMENT_MEASURES
    )
    (a, b, c), (d, e, f), (g, h, i) = rows
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

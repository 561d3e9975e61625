"""Risk models for device failure and animal illness, trained on labels from keepers."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.functions.clock import days_since_trend_origin
from herdflow.functions.ranges import out_of_range
from herdflow.operators.activity import count_daily_steps, steps
from herdflow.operators.skew import (
    assign_bucket_segments,
    with_rank,
    with_preceding_sum,
)
from herdflow.operators.trends import BATTERY_CUT_OFF_MV
from herdflow.schemas import DEVICE_KEY
from herdflow.session import run_concurrently

NUM_FOLDS = 5
MIN_SAMPLES_PER_CLASS = 2
REGULARIZATION = 0.01
DEFAULT_RISK = 0.5

MAX_RESERVE_MV = 250
MAX_DRAIN_MV_PER_DAY = 20
RECENT_DAYS = 45


@dataclass(frozen=True)
class RiskResult:
    """``scores`` has each device's label and ``risk``; ``quality`` is one row of metrics."""

    scores: DataFrame
    quality: DataFrame


def build_failure_features(readings: DataFrame) -> DataFrame:
    """Compute each device's used battery reserve, drain rate and share of faulty readings."""
    battery = F.when(~out_of_range(), F.col("battery").cast("double"))
    day = F.when(battery.isNotNull(), days_since_trend_origin("readable_time"))
    reserve = F.max_by(battery, F.struct(day, battery)) - BATTERY_CUT_OFF_MV
    drain_rate = F.when(F.max(day) - F.min(day) >= 1, -F.regr_slope(battery, day))
    by_device = readings.where(F.isnotnull("dev_id")).groupBy(DEVICE_KEY)
    return by_device.agg(
        _clamp(1 - reserve / MAX_RESERVE_MV, 0, 2).alias("reserve_used"),
        _clamp(drain_rate, 0, MAX_DRAIN_MV_PER_DAY).alias("drain"),
        F.avg(out_of_range().cast("int")).alias("fault_share"),
    )


def build_wellbeing_features(readings: DataFrame) -> DataFrame:
    """Compute each device's recent log-odds of activity and the change from earlier days."""
    last_day = F.max("activity_date").over(Window.partitionBy(DEVICE_KEY))
    daily = count_daily_steps(steps(readings)).withColumn(
        "recent", F.datediff(last_day, "activity_date") < RECENT_DAYS
    )

    def log_odds(condition: Column) -> Column:
        active = F.sum(F.when(condition, F.col("active_steps")))
        return F.log(
            (active + 1) / (F.sum(F.when(condition, F.col("steps"))) - active + 1)
        )

    recent = log_odds(F.col("recent"))
    earlier = log_odds(~F.col("recent"))
    activity = daily.groupBy(DEVICE_KEY).agg(
        recent.alias("lately"), (recent - earlier).alias("change")
    )
    devices = readings.where(F.isnotnull("dev_id")).select(DEVICE_KEY).distinct()
    return devices.join(activity, DEVICE_KEY, "left").fillna(0.0)


def cross_validate_risk_model(
    features: DataFrame, labels: DataFrame, label_col: str
) -> RiskResult:
    """Score every device with out-of-fold logistic regression predictions.

    Devices are assigned to folds, and each fold is scored by a model trained on the others. All
    scores are therefore held out, and ``quality`` estimates performance on unseen devices.
    """
    feature_cols = [name for name in features.columns if name not in DEVICE_KEY]
    # Round off floating-point noise from summation order to keep folds and risks deterministic.
    dataset = (
        features.withColumns({name: F.round(name, 6) for name in feature_cols})
        .withColumn("fold", F.pmod(F.xxhash64(*feature_cols), NUM_FOLDS))
        .join(labels.select(*DEVICE_KEY, label_col), DEVICE_KEY, "left")
    )
    dataset = materialize(dataset, "features")
    labelled = dataset.where(F.isnotnull(label_col))
    class_counts = labelled.groupBy("fold", label_col).count().collect()
    examples = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled
    )
    examples = examples.withColumn("label", F.col(label_col).cast("double"))

    def score_fold(fold: int) -> Column:
        train_counts = [row for row in class_counts if row.fold != fold]
        class_sizes = [
            sum(row["count"] for row in train_counts if row[label_col] == c)
            for c in (False, True)
        ]
        if min(class_sizes) < MIN_SAMPLES_PER_CLASS:
            return F.lit(DEFAULT_RISK)
        estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
        model = estimator.fit(examples.where(F.col("fold") != fold))
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

    fold_risks = run_concurrently(
        dataset.sparkSession, *[partial(score_fold, fold) for fold in range(NUM_FOLDS)]
    )
    risk = F.round(F.array(*fold_risks)[F.col("fold")], 6)
    scores = dataset.select(*DEVICE_KEY, label_col, risk.alias("risk"))
    return RiskResult(scores, evaluate_risk_scores(scores, label_col))


def evaluate_risk_scores(scores: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the class counts and exact ROC AUC for the labelled devices."""
    counts_by_risk = (
        scores.where(F.isnotnull(label_col))
        .groupBy("risk")
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    counts_by_risk = assign_bucket_segments(
        counts_by_risk, [], ["risk"], F.floor(F.col("risk") * 1000)
    )
    cumulative = with_preceding_sum(
        counts_by_risk, "lower", F.col("negatives"), [], ["risk"]
    )
    return cumulative.selectExpr(
        f"'{label_col}' AS label",
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        """try_divide(sum(positives * (lower + negatives / 2)),
                      double(sum(positives)) * sum(negatives)) AS held_out_auc""",
    )


def with_risk_rank(scores: DataFrame) -> DataFrame:
    """Rank each tenant's devices by descending risk, starting at 1."""
    ranked = with_rank(scores, ["tenant_id"], [F.desc("risk"), "dev_id"])
    return ranked.select(*scores.columns, F.col("rank").cast("int").alias("watch_rank"))


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Nulls become ``low``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))

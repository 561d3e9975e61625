"""Machine learning plans over sensor readings, device labels and the ingest log."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.folders import Folder
from herdflow.models import anomaly, behaviour, forecast, load_time, risk, robust_line
from herdflow.operators.activity import steps
from herdflow.operators.ingest_log import timed_files
from herdflow.plans._shared import readings
from herdflow.sources.logs import BatchLog
from herdflow.sources.tables import read_table


def activity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group all animals into three clusters by daytime and nighttime activity."""
    return behaviour.cluster_by_activity(steps(readings(spark, tables)))


def behaviour_states(spark: SparkSession, tables: str) -> DataFrame:
    """Infer behaviour states from the acceleration axes and assign one per animal and minute."""
    return behaviour.label_behaviour_states(readings(spark, tables))


def robust_battery_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an outlier-robust battery drain trend to each device's readings."""
    return robust_line.fit_robust_battery_trends(readings(spark, tables))


def predict_device_failure(spark: SparkSession, tables: str) -> DataFrame:
    """Train on past failures and predict each device's near-term failure probability."""
    return _score_and_report_risks(
        spark, tables, risk.build_failure_features(readings(spark, tables)), "failed"
    )


def detect_unwell_animals(spark: SparkSession, tables: str) -> DataFrame:
    """Train on keeper-provided labels and rank animals by predicted probability of illness."""
    features = risk.build_wellbeing_features(readings(spark, tables))
    return risk.with_risk_rank(
        _score_and_report_risks(spark, tables, features, "unwell")
    )


def window_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an anomaly score for each one-minute window against a per-tenant baseline."""
    return anomaly.compute_anomaly_scores(readings(spark, tables))


def forecast_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Return forecast and actual hourly temperatures per device from June 2024 onward."""
    return forecast.forecast_temperature(readings(spark, tables))


def predict_load_time(spark: SparkSession, tables: str) -> DataFrame:
    """Predict load times for files from May 2024 onward to help identify slow loads."""
    return load_time.predict_load_time(
        timed_files(read_table(spark, tables, "file_reports"))
    )


def _score_and_report_risks(
    spark: SparkSession, tables: str, features: DataFrame, label: str
) -> DataFrame:
    """Return device risk scores and write evaluation metrics for held-out devices to a report."""
    cv_result = risk.cross_validate_risk_model(
        features, read_table(spark, tables, "device_labels"), label
    )
    metrics_log = BatchLog(
        Folder.fresh(spark, f"{label}-model-quality"), cv_result.quality.schema, "json"
    )
    metrics_log.append(cv_result.quality, "0")
    return cv_result.scores

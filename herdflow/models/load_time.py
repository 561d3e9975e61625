"""File load time prediction."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.operators.quantiles import compute_medians
from herdflow.operators.skew import skew_join, materialize_if_large

PREDICTION_START = datetime(2024, 5, 1, tzinfo=UTC)
MIN_FILES_PER_TYPE = 5
DEFAULT_BYTES_PER_SECOND = 30_000.0
SLOW_FACTOR = 2

# Sentinel for all file types. It can't collide with a real extension, which never contains a dot.
_ANY_TYPE = "."


def predict_load_time(
    files: DataFrame, start: datetime = PREDICTION_START
) -> DataFrame:
    """Predict load times for the ``timed_files`` from ``start`` on, based on earlier loads.

    Throughput depends on the file type. The median rate is used so that the slow loads this is
    meant to detect don't inflate the prediction. Rare or unseen types fall back to the median
    rate across all files.
    """
    files = materialize_if_large(files, "timed-files")
    is_training = F.col("started_at") < F.lit(start)
    rates = files.where(is_training).select(
        F.explode(F.array("extension", F.lit(_ANY_TYPE))).alias("extension"),
        (F.col("file_size") / F.col("load_s")).alias("rate_bs"),
    )
    medians = materialize(
        compute_medians(rates, ["extension"], "rate_bs"), "load-rates"
    )
    overall_rate = (
        medians.where(F.col("extension") == _ANY_TYPE).select(F.max("median")).scalar()
    )
    type_rate = F.when(F.col("count") >= MIN_FILES_PER_TYPE, F.col("median"))
    predicted = F.col("file_size") / F.coalesce(
        type_rate, overall_rate, F.lit(DEFAULT_BYTES_PER_SECOND)
    )
    return skew_join(
        files.where(~is_training), medians, ["extension"], ["file_name"], "left"
    ).select(
        "file_name",
        "file_size",
        F.col("load_s").alias("actual_s"),
        predicted.alias("predicted_s"),
        (F.col("load_s") > SLOW_FACTOR * predicted).alias("slower_than_expected"),
    )

"""Score the windows of ML-enabled tenants with a caller-supplied model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.names import RESULT_TOPIC_SUFFIX, topic_name
from herdflow.functions.text_formats import to_json_payload
from herdflow.models.scoring import Model, heat_stress, with_scores
from herdflow.operators.readings import usable
from herdflow.operators.reports import window_key
from herdflow.operators.skew import skew_join
from herdflow.operators.windows import (
    DEVICE_WINDOW_KEY,
    acceleration_range,
    aggregate_device_windows,
)
from herdflow.sources.topics import Topics, get_latest_messages
from herdflow.streaming.live_tables import LiveTable
from herdflow.streaming.runner import add_arrival_metadata


class WindowScoring(LiveTable):
    """Scores each updated one-minute window and publishes the score to its tenant's result topic."""

    def __init__(
        self,
        readings: DataFrame,
        profiles: DataFrame,
        folder: Folder,
        result_topics: Topics,
        model: Model = heat_stress,
    ):
        ml_tenants = profiles.where("ml_enabled").select("tenant_id")
        window_features = aggregate_device_windows(
            skew_join(usable(readings), ml_tenants, ["tenant_id"], ["reading_id"]),
            F.avg("temperature").alias("temperature"),
            F.avg("humidity").alias("humidity"),
            acceleration_range(),
        )
        super().__init__(
            folder,
            window_features.drop("window_end"),
            DEVICE_WINDOW_KEY,
            self._with_last_scores,
        )
        self._results = result_topics
        self._model = model

    def _write(self, updated_windows: DataFrame, batch: str) -> None:
        super()._write(updated_windows, batch)
        messages = with_scores(self.changes.read(batch), self._model).select(
            topic_name(RESULT_TOPIC_SUFFIX).alias("topic"),
            window_key(),
            to_json_payload("dev_id", "window_start", "score").alias("payload"),
        )
        self._results.publish(add_arrival_metadata(messages, batch), batch)

    def _with_last_scores(self, windows: DataFrame) -> DataFrame:
        score = F.from_json(F.col("payload").cast("string"), "score double")["score"]
        latest_scores = get_latest_messages(
            self._results.read().withColumn("score", score).drop("payload")
        )
        keyed_windows = windows.select(
            "*", topic_name(RESULT_TOPIC_SUFFIX).alias("topic"), window_key()
        )
        scored_windows = keyed_windows.join(latest_scores, ["topic", "msg_key"], "left")
        return scored_windows.select(*windows.columns, "score", "topic")

"""Message topics backed by Kafka or by a folder.

Both backends expose the same columns: ``topic``, ``msg_key``, ``payload``, ``arrived_at`` and
``msg_id``. Messages with the same topic and key are ordered by
(``arrived_at``, ``msg_id``).
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.keyed import last_per_key
from herdflow.session import get_parallelism
from herdflow.sources.logs import BatchLog, OrderedBatchLog

MESSAGE_SCHEMA = (
    "topic string, msg_key string, payload binary, arrived_at timestamp, msg_id bigint"
)
MESSAGE_ORDER = ["arrived_at", "msg_id"]
MAX_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topics(Protocol):
    def publish(self, messages: DataFrame, batch_id: str) -> None:
        """Publish each message to the topic in its ``topic`` column."""

    def read(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        """Read all available messages from the given topics, or from all topics by default."""

    def subscribe(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but return a stream with a bounded micro-batch size."""


class FolderTopics:
    """Topics stored in one shared folder. Publishing is idempotent per batch.

    With ``in_order``, subscribers receive a batch in arrival order even if it spans several
    micro-batches. This adds a shuffle on publish, but watermarked windows depend on it.
    """

    def __init__(self, folder: Folder, in_order: bool = False):
        self._log = (
            OrderedBatchLog(folder, MESSAGE_SCHEMA, MESSAGE_ORDER)
            if in_order
            else BatchLog(folder, MESSAGE_SCHEMA)
        )

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        self._log.append(messages, batch_id)

    def read(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        return _filter_by_topics(self._log.read(), topic_names)

    def subscribe(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        return _filter_by_topics(self._log.stream(), topic_names)


class KafkaTopics:
    """Kafka topics whose names end in ``suffix``. Requires Spark's Kafka connector.

    Spark's Kafka sink is at-least-once, so retrying a batch may produce duplicates. The
    broker sets ``arrived_at`` and ``msg_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        suffix: str = "",
        **options: str,
    ):
        self._spark = spark
        self._every_topic = {"subscribePattern": f".*{suffix}"}
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        to_kafka(messages).write.format("kafka").options(**self._options).save()

    def read(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        return self._load(self._spark.read, topic_names)

    def subscribe(self, topic_names: Sequence[str] | None = None) -> DataFrame:
        max_offsets = get_parallelism(self._spark) * MAX_BATCH_MESSAGES_PER_CORE
        return self._load(
            self._spark.readStream.option("maxOffsetsPerTrigger", max_offsets),
            topic_names,
        )

    def _load(self, reader, topic_names: Sequence[str] | None) -> DataFrame:
        subscription = (
            self._every_topic
            if topic_names is None
            else {"subscribe": ",".join(topic_names)}
        )
        return from_kafka(
            reader.format("kafka").options(**self._options, **subscription).load()
        )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per topic and key, as log compaction would."""
    return last_per_key(messages, ["topic", "msg_key"], MESSAGE_ORDER)


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
        F.col("offset").alias("msg_id"),
    )


def _filter_by_topics(
    messages: DataFrame, topic_names: Sequence[str] | None
) -> DataFrame:
    return (
        messages
        if topic_names is None
        else messages.where(F.col("topic").isin(list(topic_names)))
    )

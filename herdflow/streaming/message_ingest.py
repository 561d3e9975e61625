"""Streaming ingestion that routes messages to tenant tables and records write metrics."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.aggregates import total
from herdflow.operators.load_times import with_load_times
from herdflow.operators.messages import parse_message_records, filter_valid_records
from herdflow.schemas import DATASETS, Dataset
from herdflow.session import cached
from herdflow.sources.logs import BatchLog
from herdflow.sources.tenant_store import TenantStore
from herdflow.streaming.runner import Queries, start_foreach_batch

WRITE_METRICS_SCHEMA = """
    topic string, tenant_id string, dataset string, messages bigint, payload_bytes bigint,
    ingested bigint, rejected bigint, unrouted bigint, last_received_at timestamp,
    started_at timestamp, ended_at timestamp"""

_ROUTE_COLUMNS = ["topic", "tenant_id", "dataset"]
_COUNT_COLUMNS = ["messages", "payload_bytes", "ingested", "rejected", "unrouted"]


class TopicConsumer:
    """Upserts valid messages, quarantines invalid ones, and logs sizes and write times per topic.

    If ``dataset`` is set, only the topics of that dataset's tenants are processed. Otherwise, all
    tenants are processed and unrouted messages are quarantined. The ``write_log`` callback receives
    each batch's stored messages, enriched by ``with_load_times``, and the batch ID.
    """

    def __init__(
        self,
        folder: Folder,
        store: TenantStore,
        dataset: Dataset | None = None,
        write_log: Callable[[DataFrame, str], object] | None = None,
    ):
        self.writes = BatchLog(folder / "writes", WRITE_METRICS_SCHEMA)
        self._checkpoint = folder / "checkpoint"
        self._store = store
        self._datasets = (dataset,) if dataset else DATASETS
        self._keep_unrouted = dataset is None
        self._write_log = write_log

    def start(
        self, messages: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        return start_foreach_batch(
            messages, self._checkpoint, partial(self._load, profiles), every
        )

    def totals(self) -> DataFrame:
        """Return each topic's message counts by outcome and the row count of its tenant's table."""
        topic_totals = (
            self.writes.read()
            .groupBy(_ROUTE_COLUMNS)
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        return topic_totals.join(self._store.sizes(), "tenant_id", "left").select(
            *_ROUTE_COLUMNS,
            *_COUNT_COLUMNS,
            F.zeroifnull("rows_stored").alias("rows_stored"),
            "last_received_at",
        )

    def _load(self, profiles: DataFrame, messages: DataFrame, batch_id: str) -> None:
        started_at = datetime.now(UTC)
        parsed_df = parse_message_records(
            messages, profiles, *self._datasets, keep_unrouted=self._keep_unrouted
        )
        with cached(parsed_df) as records:
            self._store.load(records, batch_id, *self._datasets)
            ended_at = datetime.now(UTC)
            timing_columns = {
                "started_at": F.lit(started_at),
                "ended_at": F.lit(ended_at),
            }
            self.writes.append(
                _aggregate_by_topic(records).withColumns(timing_columns), batch_id
            )
            if self._write_log:
                valid_records = filter_valid_records(records).withColumn(
                    "rows_ingested", F.lit(1).cast("long")
                )
                timed_records = with_load_times(
                    valid_records, F.col("size_bytes"), started_at, ended_at
                )
                self._write_log(timed_records, batch_id)


def _aggregate_by_topic(records: DataFrame) -> DataFrame:
    reason = F.col("reject_reason")
    return records.groupBy(_ROUTE_COLUMNS).agg(
        F.count("*").alias("messages"),
        total("size_bytes").alias("payload_bytes"),
        F.count_if(reason.isNull()).alias("ingested"),
        F.count_if(reason != "unrouted").alias("rejected"),
        F.count_if(reason == "unrouted").alias("unrouted"),
        F.max(F.when(reason.isNull(), F.col("arrived_at"))).alias("last_received_at"),
    )

"""File and message ingestion with per-item throughput metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.load_times import LOAD_TIME_COLUMNS
from herdflow.operators.skew import materialize_if_large, with_rank
from herdflow.sources.logs import SnapshotTable, TenantPartitionedLog
from herdflow.sources.staging import Staging
from herdflow.sources.tenant_store import TenantStore
from herdflow.streaming.message_ingest import TopicConsumer
from herdflow.streaming.runner import Queries, start_stages
from herdflow.streaming.staged_files import StagingManager

MESSAGE_REPORT_SCHEMA = """
    msg_id bigint, tenant_id string, arrived_at timestamp, size_bytes bigint, rows_ingested bigint,
    started_at timestamp, ended_at timestamp, ingest_time double, ingest_rate_bs double,
    ingest_rate_rs double"""
STATUS_SCHEMA = "tenant_id string, mean_ingest_time double, last_size_bytes bigint, last_rate_bs double"


class InstrumentedIngest:
    """Runs the staging manager and topic consumer on a shared store, recording per-item metrics."""

    def __init__(self, folder: Folder, staging: Staging):
        self.store = TenantStore(folder / "store")
        self.status = SnapshotTable(folder / "status", STATUS_SCHEMA)
        self._reports = TenantPartitionedLog(
            folder / "message-reports", MESSAGE_REPORT_SCHEMA, compacting=True
        )
        self._manager = StagingManager(folder / "manager", staging, self.store)
        self._consumer = TopicConsumer(
            folder / "consumer", self.store, None, self._reports.append
        )

    def start(
        self, messages: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        return start_stages(
            every,
            lambda: self._manager.start(profiles, every),
            lambda: self._consumer.start(messages, profiles, every),
        )

    def reports(self) -> DataFrame:
        """Return metrics for each ingested file and message, ranked by arrival per tenant and feed."""
        ranked = with_rank(
            materialize_if_large(self._items(), "items"),
            ["tenant_id", "feed"],
            ["at", "item_id"],
        )
        item_columns = [
            "feed",
            "item_id",
            "tenant_id",
            F.col("rank").alias("arrival_no"),
        ]
        return ranked.select(
            *item_columns, "size_bytes", "rows_ingested", *LOAD_TIME_COLUMNS
        )

    def write_status(self) -> None:
        """Write each tenant's mean ingest time per item and its latest message's size and rate."""
        message_order = F.when(F.col("feed") == "message", F.struct("at", "item_id"))
        by_tenant = self._items().groupBy("tenant_id")
        self.status.write(
            by_tenant.agg(
                F.avg("ingest_time").alias("mean_ingest_time"),
                F.max_by("size_bytes", message_order).alias("last_size_bytes"),
                F.max_by("ingest_rate_bs", message_order).alias("last_rate_bs"),
            )
        )

    def _items(self) -> DataFrame:
        common_columns = ["tenant_id", "rows_ingested", *LOAD_TIME_COLUMNS]
        loaded_reports = self._manager.reports.read().where("outcome = 'loaded'")
        files = loaded_reports.select(
            F.lit("file"), "upload_id", "receive_ns", "file_size", *common_columns
        )
        messages = self._reports.read().select(
            F.lit("message"),
            "msg_id",
            F.unix_micros("arrived_at"),
            "size_bytes",
            *common_columns
        )
        return files.union(messages).toDF(
            "feed", "item_id", "at", "size_bytes", *common_columns
        )

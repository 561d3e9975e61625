"""Monitoring jobs that consume the streaming ingestion write log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.clock import to_epoch_ns
from herdflow.operators.load_times import standalone_end_time
from herdflow.operators.monitor import (
    STATUS_SCHEMA,
    update_status,
    compute_minute_rates,
)
from herdflow.operators.skew import with_rank
from herdflow.schemas import TABLE_SCHEMAS
from herdflow.session import cached
from herdflow.sources.logs import BatchLog, OrderedBatchLog, SnapshotTable
from herdflow.streaming.deliveries import Deduplicator, SeenKeyStore
from herdflow.streaming.live_tables import LiveTable
from herdflow.streaming.runner import Queries, start_foreach_batch, start_stages


class WriteLog(OrderedBatchLog):
    """Logs one row per stored message, with a duration prorated from its batch's write time."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder, TABLE_SCHEMAS["message_writes"], ["started_at", "write_id"]
        )

    def add(self, messages: DataFrame, batch_id: str) -> None:
        """Append messages, setting ``write_id`` to the batch start in nanoseconds plus arrival rank."""
        write_columns = {
            "ended_at": standalone_end_time(),
            "write_id": to_epoch_ns("started_at"),
        }
        writes = messages.withColumns(write_columns).select(
            *self.schema.names, "source_id"
        )
        ranked = with_rank(writes, ["started_at"], ["received_at", "source_id"])
        self.append(
            ranked.withColumn("write_id", F.col("write_id") + F.col("rank")), batch_id
        )


class TenantMonitor:
    """Maintains each tenant's ``status`` from a stream of writes ordered by start time."""

    def __init__(self, folder: Folder):
        self.status = SnapshotTable(folder / "status", STATUS_SCHEMA)
        self._seen = SeenKeyStore(folder / "seen", {"write_id": F.col("write_id")})
        self._checkpoint = folder / "checkpoint"

    def start(self, writes: DataFrame, every: str | None = None) -> Queries:
        return start_foreach_batch(writes, self._checkpoint, self._advance, every)

    def _advance(self, batch_df: DataFrame, batch_id: str) -> None:
        with self._seen.first_deliveries(batch_df, batch_id) as deduplicated_df, cached(
            deduplicated_df
        ) as writes:
            self.status.write(
                update_status(self.status.read(before=batch_id), writes), batch_id
            )


class RateAlerts(LiveTable):
    """Tracks each tenant's per-minute rate and alerts the manager when it is too high or too low."""

    def __init__(self, writes: DataFrame, profiles: DataFrame, folder: Folder):
        self._writes = writes
        key = {"write_id": F.col("write_id")}
        self._distinct = Deduplicator(
            folder / "distinct", TABLE_SCHEMAS["message_writes"], key
        )
        rates = compute_minute_rates(self._distinct.passed.stream(), profiles)
        super().__init__(folder, rates, ["tenant_id", "window_start"])
        self.notices = BatchLog(folder / "notices", rates.schema, "json")

    def start(self, every: str | None = None) -> Queries:
        deduplicate = partial(self._distinct.start, self._writes, every)
        return start_stages(every, deduplicate, partial(super().start, every))

    def _write(self, updates: DataFrame, batch_id: str) -> None:
        super()._write(updates, batch_id)
        self.notices.append(
            self.changes.read(batch_id).where("too_fast OR too_slow"), batch_id
        )

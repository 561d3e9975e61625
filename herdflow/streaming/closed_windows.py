"""Windowed streaming jobs with a one-minute event-time watermark."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdflow.folders import Folder
from herdflow.functions.clock import utc_date
from herdflow.functions.ranges import finite_or_null
from herdflow.operators.readings import filter_identified_readings
from herdflow.operators.windows import (
    DEVICE_WINDOW_KEY,
    WINDOW_REPORT_SCHEMA,
    with_lateness_watermark,
    is_on_time,
    aggregate_device_windows,
    window_metrics,
)
from herdflow.session import cached
from herdflow.sources.logs import BatchLog
from herdflow.streaming.live_tables import LiveTable
from herdflow.streaming.runner import Queries, get_query_for_batch, start_foreach_batch

DROP_METRICS_SCHEMA = (
    "batch_no bigint, watermark timestamp, dropped_windows bigint, open_windows bigint"
)


class LateDataWindows(LiveTable):
    """Computes row count and mean temperature per device and minute, dropping late readings.

    Future-dated readings are ignored so that one fast clock cannot close every window.
    ``drops`` records how many closed windows received readings in each batch. Spark reports this
    only after a batch completes, so each entry is written during the next batch.
    """

    def __init__(self, readings: DataFrame, folder: Folder):
        valid_readings = filter_identified_readings(readings).where(
            "readable_time <= arrived_at"
        )
        minute_stats = aggregate_device_windows(
            with_lateness_watermark(valid_readings),
            F.count("*").alias("total_output_rows"),
            F.avg(finite_or_null("temperature")).alias("temperature"),
        )
        super().__init__(folder, minute_stats, DEVICE_WINDOW_KEY)
        self.drops = BatchLog(folder / "drops", DROP_METRICS_SCHEMA, "json")
        self._logging = Lock()

    def run(self, every: str | None = None) -> None:
        """Run until the query terminates, logging drop metrics even if no further batch runs."""
        (query,) = self.start(every)
        try:
            while not query.awaitTermination(10):
                with self._logging:
                    self._log_drops(query)
        finally:
            query.stop()
            self._log_drops(query)

    def _write(self, updates: DataFrame, batch_id: str) -> None:
        with self._logging:
            self._log_drops(get_query_for_batch(self.drops.folder.spark, batch_id))
        super()._write(updates, batch_id)

    def _log_drops(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            batch_id = f"{progress.batchId:010d}"
            if progress.numInputRows and not self.drops.has(batch_id):
                state_metrics = progress.stateOperators[0]
                values = (
                    progress.batchId,
                    progress.eventTime["watermark"],
                    state_metrics.numRowsDroppedByWatermark,
                    state_metrics.numRowsTotal,
                )
                metric_columns = [
                    F.lit(value).cast(field.dataType).alias(field.name)
                    for field, value in zip(self.drops.schema, values)
                ]
                self.drops.append(
                    self.drops.folder.spark.range(0, 1, 1, 1).select(metric_columns),
                    batch_id,
                )


class WindowHistory:
    """Appends each finalized window report exactly once to a table partitioned by ``window_date``."""

    def __init__(self, folder: Folder):
        partition_columns = {"window_date": utc_date("window_start")}
        self._table = BatchLog(
            folder / "table", WINDOW_REPORT_SCHEMA, partition_by=partition_columns
        )
        self._checkpoint = folder / "checkpoint"

    def start(self, readings: DataFrame, every: str | None = None) -> Queries:
        reports = window_metrics(
            with_lateness_watermark(
                filter_identified_readings(readings).where(is_on_time())
            )
        )
        return start_foreach_batch(reports, self._checkpoint, self._store, every)

    def read(self) -> DataFrame:
        reports = self._table.labelled().drop("batch")
        return reports.withColumn("window_date", F.col("window_date").cast("date"))

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df) as reports:
            self._table.append(reports, batch_id)

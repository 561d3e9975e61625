"""Streaming analytics jobs that aggregate sensor tenants' topic messages into window reports."""

from collections import deque
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.messages import parse_message_records, filter_valid_records
from herdflow.operators.reports import encode_reports
from herdflow.operators.windows import (
    WINDOW_REPORT_SCHEMA,
    WINDOW_SECONDS,
    with_lateness_watermark,
    is_on_time,
    window_metrics,
)
from herdflow.schemas import SENSOR
from herdflow.session import cached, run_concurrently
from herdflow.sources.logs import OrderedBatchLog, SnapshotTable
from herdflow.sources.tenant_store import Quarantine
from herdflow.sources.topics import Topics
from herdflow.streaming.runner import (
    Queries,
    get_query_for_batch,
    add_arrival_metadata,
    start_foreach_batch,
    start_stages,
)

READING_SCHEMA = """
    tenant_id string, dev_id string, readable_time timestamp, time_ns bigint, arrived_at timestamp,
    temperature float, acceleration float, humidity float, pressure float"""

DECODE_TRIGGER_INTERVAL = "5 seconds"


class ReadingFeed:
    """Decodes sensor messages into the ``readings`` log and quarantines invalid records.

    A streaming query has a single sink, so without this upstream stage a window job would have to
    read and parse every message again to populate its quarantine. With ``in_order``, input that is
    ordered by arrival time keeps that order downstream.
    """

    def __init__(self, folder: Folder, in_order: bool = False):
        sort_columns = ["arrived_at", "time_ns"] if in_order else []
        self.readings = OrderedBatchLog(
            folder / "readings", READING_SCHEMA, sort_columns
        )
        self.quarantine = Quarantine(folder / "quarantine")
        self._checkpoint = folder / "decoder-checkpoint"
        self._written: deque[tuple[str, Folder]] = deque()

    def start(
        self, messages: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        required_columns = dict.fromkeys(
            self.readings.schema.names + self.quarantine.schema.names
        )
        records = parse_message_records(messages, profiles, SENSOR).select(
            *required_columns
        )
        return start_foreach_batch(records, self._checkpoint, self._sort_out, every)

    def follow(self) -> DataFrame:
        """Return the readings stream for a single query, which must call ``trim`` in every batch."""
        readings_with_path = self.readings.stream().withColumn(
            "file", F.col("_metadata.file_path")
        )
        latest_batch = F.regexp_extract(F.max("file"), "batch=([^/]+)/[^/]+$", 1).alias(
            "batch"
        )
        return readings_with_path.observe("reached", latest_batch).drop("file")

    def trim(self, batch: str) -> None:
        """Delete readings written by this instance that the query running ``batch`` has consumed."""
        progress = get_query_for_batch(self.readings.folder.spark, batch).lastProgress
        read_position = progress.observedMetrics.get("reached") if progress else None
        while (
            read_position
            and self._written
            and self._written[0][0] < (read_position.batch or "")
        ):
            self._written.popleft()[1].remove()

    def _sort_out(self, decoded: DataFrame, batch: str) -> None:
        with cached(decoded) as records:
            batch_folder, _ = run_concurrently(
                records.sparkSession,
                partial(self.readings.append, filter_valid_records(records), batch),
                partial(self.quarantine.add, records, batch),
            )
        if batch_folder:
            self._written.append((batch, batch_folder))


class FullReport:
    """Emits all window reports on each trigger (complete mode), including arbitrarily late data.

    State and output grow without bound; use ``ReportPublisher`` for a job that runs indefinitely.
    Jobs with different folders and topics can run concurrently.
    """

    def __init__(self, folder: Folder, console: bool = False):
        self.feed = ReadingFeed(folder)
        self.reports = SnapshotTable(folder / "reports", WINDOW_REPORT_SCHEMA)
        self._checkpoint = folder / "checkpoint"
        self._console = console

    def start(
        self,
        messages: DataFrame,
        profiles: DataFrame,
        window_seconds: int = WINDOW_SECONDS,
        every: str | None = "60 seconds",
    ) -> Queries:
        reports = window_metrics(self.feed.follow(), seconds=window_seconds)
        return start_stages(
            every,
            lambda: self.feed.start(
                messages, profiles, every and DECODE_TRIGGER_INTERVAL
            ),
            lambda: start_foreach_batch(
                reports, self._checkpoint, self._emit, every, "complete"
            ),
        )

    def _emit(self, reports: DataFrame, batch: str) -> None:
        self.reports.write(reports, batch)
        self.feed.trim(batch)
        if self._console:
            self.reports.read().show(truncate=False)


class ReportPublisher:
    """Publishes each updated window to its tenant's report topic.

    With ``limit_lateness``, late readings are dropped and state for closed windows is evicted. This
    requires messages to be ordered by arrival time.
    """

    def __init__(self, folder: Folder, topics: Topics, limit_lateness: bool = True):
        self.feed = ReadingFeed(folder, in_order=limit_lateness)
        self._checkpoint = folder / "checkpoint"
        self._topics = topics
        self._limit_lateness = limit_lateness

    def start(
        self, messages: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        readings = self.feed.follow()
        if self._limit_lateness:
            readings = with_lateness_watermark(readings.where(is_on_time()))
        reports = encode_reports(window_metrics(readings))
        return start_stages(
            every,
            lambda: self.feed.start(
                messages, profiles, every and DECODE_TRIGGER_INTERVAL
            ),
            lambda: start_foreach_batch(
                reports, self._checkpoint, self._publish, every, "update"
            ),
        )

    def _publish(self, reports: DataFrame, batch: str) -> None:
        self._topics.publish(add_arrival_metadata(reports, batch), batch)
        self.feed.trim(batch)

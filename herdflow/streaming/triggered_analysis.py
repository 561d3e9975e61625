"""Trigger historical trend analysis for a device when its live readings become critical."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.alerts import find_critical_minutes
from herdflow.operators.skew import skew_join
from herdflow.operators.trends import fit_reading_trends
from herdflow.schemas import DEVICE_KEY
from herdflow.sources.logs import BatchLog
from herdflow.streaming.runner import Queries, start_foreach_batch

# Up to this many device IDs are also pushed down as a filter, so the scan can skip most history.
MAX_IDS_IN_FILTER = 200

_DEVICE_SCHEMA = "tenant_id string, dev_id string"
_TREND_SCHEMA = "history_readings bigint, slope_per_day double, r2 double"


class TriggeredAnalysis:
    """Records critical one-minute windows and fits each affected device's temperature trend once."""

    def __init__(self, folder: Folder):
        self.events = BatchLog(
            folder / "events",
            f"{_DEVICE_SCHEMA}, window_start timestamp, faults bigint",
        )
        self.requests = BatchLog(folder / "requests", _DEVICE_SCHEMA)
        self.results = BatchLog(
            folder / "results", f"{_DEVICE_SCHEMA}, {_TREND_SCHEMA}"
        )
        self.notices = BatchLog(
            folder / "notices", f"{_DEVICE_SCHEMA}, completed_at timestamp", "json"
        )
        self._checkpoint = folder / "checkpoint"

    def start(
        self, live_readings: DataFrame, history: DataFrame, every: str | None = None
    ) -> Queries:
        critical_windows = find_critical_minutes(live_readings)
        process_batch = partial(self._analyse, history)
        return start_foreach_batch(
            critical_windows, self._checkpoint, process_batch, every, "update"
        )

    def read(self) -> DataFrame:
        """Return each affected device's critical window count, first critical time and trend."""
        affected_devices = (
            self.events.read()
            .groupBy(DEVICE_KEY)
            .agg(
                F.count_distinct("window_start").alias("critical_windows"),
                F.min("window_start").alias("first_critical_at"),
            )
        )
        return affected_devices.join(self.results.read(), DEVICE_KEY)

    def _analyse(
        self, history: DataFrame, critical_windows: DataFrame, batch: str
    ) -> None:
        self.events.append(critical_windows, batch)
        affected_devices = self.events.read(batch).select(DEVICE_KEY).distinct()
        self.requests.append(
            affected_devices.join(self.requests.read(), DEVICE_KEY, "left_anti"), batch
        )
        new_devices = self.requests.read(batch)
        device_ids = [
            device.dev_id for device in new_devices.take(MAX_IDS_IN_FILTER + 1)
        ]
        if not device_ids:
            return
        if len(device_ids) <= MAX_IDS_IN_FILTER:
            history = history.where(F.col("dev_id").isin(device_ids))
        trends = fit_reading_trends(
            skew_join(history, new_devices, DEVICE_KEY, ["reading_id"]), ["temperature"]
        )
        results = new_devices.join(trends, DEVICE_KEY, "left")
        self.results.append(
            results.withColumn("history_readings", F.zeroifnull("readings")), batch
        )
        self.notices.append(
            new_devices.withColumn("completed_at", F.current_timestamp()), batch
        )

"""Streaming alerts for temperature spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.alerts import (
    get_latest_fresh_readings,
    detect_temperature_spikes,
)
from herdflow.operators.readings import usable
from herdflow.schemas import DEVICE_KEY
from herdflow.sources.logs import BatchLog
from herdflow.streaming.runner import Queries, start_foreach_batch

_READING_SCHEMA = (
    "reading_id bigint, tenant_id string, dev_id string, readable_time timestamp"
)
_ALERT_SCHEMA = (
    f"{_READING_SCHEMA}, temperature double, previous_temperature double, jump double"
)
_LATEST_READING_SCHEMA = f"{_READING_SCHEMA}, arrived_at timestamp, temperature float"


class _LatestReadingLog(BatchLog):
    """Stores the latest reading per device and batch. Compaction keeps the latest per device."""

    def __init__(self, folder: Folder):
        super().__init__(folder, _LATEST_READING_SCHEMA, compacting=True)

    def before(self, batch_id: str) -> DataFrame:
        """Return the latest fresh reading from earlier batches for each device in the given batch.

        ``batch_id`` must be the most recent batch.
        """
        previous_readings = self.labelled().where(F.col("batch") != batch_id)
        return self._compacted(
            previous_readings.join(
                self.read(batch_id).select(*DEVICE_KEY), DEVICE_KEY, "semi"
            )
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return get_latest_fresh_readings(df.drop("batch"))


class SpikeDetector:
    """Compares each fresh reading with the previous one. Micro-batches must be in arrival order.

    The latest readings are stored in a log, with each batch appending one row per device it contains.
    This avoids keyed streaming state, which would send all readings for a hot key through one task.
    """

    def __init__(self, folder: Folder):
        self.alerts = BatchLog(folder / "alerts", _ALERT_SCHEMA)
        self._last = _LatestReadingLog(folder / "last")
        self._checkpoint = folder / "checkpoint"

    def start(self, readings: DataFrame, every: str | None = None) -> Queries:
        valid_readings = usable(readings).select(self._last.schema.names)
        return start_foreach_batch(
            valid_readings, self._checkpoint, self._compare, every
        )

    def _compare(self, batch_df: DataFrame, batch_id: str) -> None:
        self._last.append(get_latest_fresh_readings(batch_df), batch_id)
        readings = batch_df.unionByName(self._last.before(batch_id))
        self.alerts.append(detect_temperature_spikes(readings), batch_id)

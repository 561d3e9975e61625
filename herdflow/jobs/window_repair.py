"""Repair stored window reports with late-arriving readings that the stream dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder, materialize
from herdflow.functions.clock import MINUTE, period_index
from herdflow.operators.readings import filter_identified_readings
from herdflow.operators.windows import (
    DEVICE_WINDOW_KEY,
    WINDOW_REPORT_SCHEMA,
    is_on_time,
    window_metrics,
)
from herdflow.schemas import DEVICE_KEY
from herdflow.session import fits_broadcast_threshold
from herdflow.sources.logs import UpsertLog


class WindowTable:
    """Window reports by device and minute. ``rows_added`` counts the readings a repair added."""

    def __init__(self, folder: Folder):
        self._log = UpsertLog(
            folder, f"{WINDOW_REPORT_SCHEMA}, rows_added bigint", DEVICE_WINDOW_KEY
        )

    def store_timely(self, readings: DataFrame) -> None:
        """Write reports from on-time readings only, as a stream with bounded lateness would."""
        self._upsert(self._reports(readings.where(is_on_time())))

    def repair(self, readings: DataFrame) -> DataFrame:
        """Recompute the windows that have late readings and return the upserted reports.

        Other windows are not rewritten, and the repair is idempotent.
        """
        batch_id = self._upsert(
            self._reports(get_readings_for_repair(readings)).where("rows_added > 0")
        )
        rows_before = F.col("total_output_rows") - F.col("rows_added")
        repaired = self._log.read(batch_id)
        return repaired.select(
            *repaired.drop("rows_added").columns,
            rows_before.alias("rows_before"),
            "rows_added",
            F.when(rows_before == 0, "inserted").otherwise("updated").alias("change"),
        )

    def read(self) -> DataFrame:
        return self._log.current().drop("rows_added")

    def _upsert(self, reports: DataFrame) -> str:
        batch_id = self._log.next_label()
        self._log.append(reports, batch_id)
        return batch_id

    @staticmethod
    def _reports(readings: DataFrame) -> DataFrame:
        return window_metrics(readings, F.count_if(~is_on_time()).alias("rows_added"))


def get_readings_for_repair(readings: DataFrame) -> DataFrame:
    """Return all readings in windows with late data, pruning other readings where it is cheap.

    The time range filter is pushed down to the scan, and the window keys are broadcast if they
    fit. Otherwise the join is skipped, as shuffling the readings costs more than aggregating them.
    """
    minute = period_index("readable_time", MINUTE)
    window_key = F.xxhash64(*DEVICE_KEY, minute)
    late_readings = filter_identified_readings(readings).where(~is_on_time())
    stale_windows = materialize(
        late_readings.select(window_key, minute).toDF("window", "minute").distinct(),
        "missed",
    )
    time_range = stale_windows.select(
        F.min("minute") * MINUTE, (F.max("minute") + 1) * MINUTE
    ).first()
    start, end = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in time_range
    )
    readings_in_range = readings.where(
        (F.col("readable_time") >= start) & (F.col("readable_time") < end)
    )
    if fits_broadcast_threshold(stale_windows):
        return readings_in_range.join(
            stale_windows, window_key == stale_windows["window"], "semi"
        )
    return readings_in_range

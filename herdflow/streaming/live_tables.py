"""Tables maintained incrementally by streaming aggregations.

Late readings are never dropped, so state grows with the number of windows. To bound it, apply
``with_lateness_watermark`` or a custom watermark to the readings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from herdflow.folders import Folder, materialize
from herdflow.operators import alerts, devices, windows
from herdflow.operators.trends import forecast_battery_life
from herdflow.operators.windows import DEVICE_WINDOW_KEY
from herdflow.schemas import DEVICE_KEY
from herdflow.sources.logs import UpsertLog
from herdflow.streaming.runner import Queries, start_foreach_batch


class LiveTable:
    """Upserts the rows updated by each micro-batch and applies the ``view`` transform on read."""

    def __init__(
        self,
        folder: Folder,
        aggregated_df: DataFrame,
        key: Sequence[str],
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.changes = UpsertLog(folder / "table", aggregated_df.schema, key)
        self._checkpoint = folder / "checkpoint"
        self._aggregate = aggregated_df
        self._view = view

    def start(self, every: str | None = None) -> Queries:
        return start_foreach_batch(
            self._aggregate, self._checkpoint, self._write, every, "update"
        )

    def read(self) -> DataFrame:
        return self._view(self.changes.current())

    def _write(self, updates: DataFrame, batch_id: str) -> None:
        self.changes.append(updates, batch_id)


def window_metrics(readings: DataFrame, folder: Folder) -> LiveTable:
    return LiveTable(folder, windows.window_metrics(readings), DEVICE_WINDOW_KEY)


def sliding_stats(readings: DataFrame, folder: Folder) -> LiveTable:
    return LiveTable(folder, windows.sliding_stats(readings), DEVICE_WINDOW_KEY)


def fleet_stats(readings: DataFrame, folder: Folder) -> LiveTable:
    return LiveTable(
        folder,
        windows.compute_fleet_partials(readings),
        DEVICE_WINDOW_KEY,
        windows.fleet_stats,
    )


def surroundings_alerts(
    readings: DataFrame, profiles: DataFrame, folder: Folder
) -> LiveTable:
    limit_checks = alerts.check_environment_limits(readings, profiles)
    return LiveTable(
        folder, limit_checks, DEVICE_WINDOW_KEY, alerts.surroundings_alerts
    )


def stillness_alerts(readings: DataFrame, folder: Folder) -> LiveTable:
    inactivity_checks = alerts.check_inactivity(readings)
    return LiveTable(
        folder, inactivity_checks, DEVICE_WINDOW_KEY, alerts.stillness_alerts
    )


def movement_bouts(readings: DataFrame, folder: Folder) -> LiveTable:
    buckets = devices.aggregate_movement_buckets(readings)
    return LiveTable(folder, buckets, DEVICE_WINDOW_KEY, devices.movement_bouts)


def device_status(readings: DataFrame, folder: Folder) -> LiveTable:
    return LiveTable(
        folder,
        devices.get_latest_device_status(readings),
        DEVICE_KEY,
        devices.mark_silent,
    )


def maintenance_list(
    live_readings: DataFrame, history: DataFrame, folder: Folder
) -> LiveTable:
    """Build the maintenance list, fitting battery drain to ``history`` once, not per micro-batch."""
    drain_rates = materialize(
        forecast_battery_life(history).select(*DEVICE_KEY, "slope_per_day"), "drains"
    )
    return LiveTable(
        folder, devices.build_maintenance_list(live_readings, drain_rates), DEVICE_KEY
    )

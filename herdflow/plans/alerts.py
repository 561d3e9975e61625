"""Plans for streaming alerts and status updates for animal keepers."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.folders import Folder
from herdflow.operators.messages import sensor_readings
from herdflow.plans._shared import (
    READINGS_SQL,
    await_stream_table,
    profiles,
    readings,
    replay,
)
from herdflow.schemas import DEVICE_KEY, WINDOW_MEASURES
from herdflow.sources.tables import stream_table
from herdflow.sources.topics import FolderTopics
from herdflow.streaming import live_tables
from herdflow.streaming.runner import await_queries
from herdflow.streaming.spikes import SpikeDetector
from herdflow.streaming.triggered_analysis import TriggeredAnalysis
from herdflow.streaming.window_scoring import WindowScoring


def environment_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when one-minute mean temperature, humidity or pressure breaches a tenant threshold."""
    folder = Folder.fresh(spark, "surroundings")
    tenant_profiles = profiles(spark, tables)
    return await_stream_table(
        live_tables.surroundings_alerts(
            _stream_sensor_readings(spark, tables), tenant_profiles, folder
        )
    )


ENVIRONMENT_ALERTS_SQL = f"""{READINGS_SQL},
    means AS (
        SELECT tenant_id, dev_id, minute_start AS window_start, measure, avg(y) AS mean_value,
            count(*) AS readings
        FROM (UNPIVOT usable ON temperature, humidity, pressure INTO NAME measure VALUE y)
        GROUP BY ALL),
    limits AS (
        SELECT tenant_id, split_part(setting, '_', 1) AS measure,
            split_part(setting, '_', 2) AS side, limit_value
        FROM (UNPIVOT (SELECT tenant_id, alert_limits.* FROM tenant_profiles)
              ON COLUMNS('_low|_high') INTO NAME setting VALUE limit_value))
    SELECT tenant_id, dev_id, window_start, measure, side, mean_value, limit_value, readings
    FROM means JOIN limits USING (tenant_id, measure)
    WHERE if(side = 'low', mean_value < limit_value, mean_value > limit_value)"""


def low_activity_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when an animal shows almost no movement over a five-minute window."""
    folder = Folder.fresh(spark, "stillness")
    return await_stream_table(
        live_tables.stillness_alerts(_stream_sensor_readings(spark, tables), folder)
    )


LOW_ACTIVITY_ALERTS_SQL = f"""{READINGS_SQL}
    SELECT tenant_id, dev_id, time_bucket(INTERVAL 5 MINUTE, readable_time) AS window_start,
        count(*) AS readings, max(acceleration)::DOUBLE - min(acceleration) AS acceleration_range
    FROM usable GROUP BY ALL HAVING count(*) >= 12 AND acceleration_range < 20"""


def stream_spike_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert on a temperature spike as soon as the reading arrives."""
    job = SpikeDetector(Folder.fresh(spark, "spikes"))
    required_cols = [
        "reading_id",
        *DEVICE_KEY,
        "readable_time",
        "arrived_at",
        *WINDOW_MEASURES,
    ]
    replay(readings(spark, tables).select(required_cols), "arrived_at", job.start)
    return job.alerts.read()


SPIKE_ALERTS_SQL = f"""{READINGS_SQL},
    fresh AS (
        FROM usable QUALIFY coalesce(readable_time > max(readable_time) OVER (
            PARTITION BY tenant_id, dev_id ORDER BY arrived_at, reading_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT reading_id, tenant_id, dev_id, readable_time, f.temperature::DOUBLE AS temperature,
        lag(f.temperature::DOUBLE) OVER timeline AS previous_temperature,
        f.temperature - previous_temperature AS jump
    FROM fresh f WINDOW timeline AS (PARTITION BY tenant_id, dev_id ORDER BY readable_time)
    QUALIFY abs(jump) > 2 AND readable_time - lag(readable_time) OVER timeline <= INTERVAL 60 SECOND
"""


def stream_movement_bouts(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each animal's movement into bouts with a start, end and peak intensity."""
    folder = Folder.fresh(spark, "bouts")
    return await_stream_table(
        live_tables.movement_bouts(_stream_sensor_readings(spark, tables), folder)
    )


MOVEMENT_BOUTS_SQL = f"""{READINGS_SQL},
    moving AS (
        SELECT *, abs(acceleration::DOUBLE - 1012) AS deviation,
            coalesce(readable_time - lag(readable_time) OVER (
                PARTITION BY tenant_id, dev_id ORDER BY readable_time
            ) > INTERVAL 30 SECOND, true) AS opens
        FROM usable WHERE deviation > 20),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (
            PARTITION BY tenant_id, dev_id ORDER BY readable_time) AS bout_no
        FROM moving)
    SELECT tenant_id, dev_id, min(readable_time) AS bout_start, max(readable_time) AS bout_end,
        count(*) AS readings, max(deviation) AS peak_deviation
    FROM numbered GROUP BY tenant_id, dev_id, bout_no"""


def stream_device_status(spark: SparkSession, tables: str) -> DataFrame:
    """Track each device's latest reading and status: silent, faulty, low battery or ok."""
    folder = Folder.fresh(spark, "device-status")
    return await_stream_table(
        live_tables.device_status(_stream_sensor_readings(spark, tables), folder)
    )


DEVICE_STATUS_SQL = f"""{READINGS_SQL}
    SELECT tenant_id, dev_id, readable_time, battery, count(*) OVER device AS readings,
        max(arrived_at) OVER device AS last_heard_at,
        CASE WHEN max(arrived_at) OVER () - last_heard_at > INTERVAL 14 DAY THEN 'silent'
             WHEN NOT ok THEN 'faulty' WHEN battery < 2500 THEN 'low_battery' ELSE 'ok'
        END AS status
    FROM identified WINDOW device AS (PARTITION BY tenant_id, dev_id)
    QUALIFY row_number() OVER (
        device ORDER BY readable_time DESC, arrived_at DESC, reading_id DESC) = 1"""


def alert_triggered_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a temperature trend for each device whose stream shows a burst of faulty readings."""
    job = TriggeredAnalysis(Folder.fresh(spark, "triggered-analysis"))
    await_queries(
        job.start(_stream_topic_readings(spark, tables), readings(spark, tables))
    )
    return job.read()


def stream_maintenance_watch(spark: SparkSession, tables: str) -> DataFrame:
    """Track devices soon due for maintenance, using live battery levels and past drain rates."""
    folder = Folder.fresh(spark, "maintenance")
    history = readings(spark, tables)
    return await_stream_table(
        live_tables.maintenance_list(
            _stream_topic_readings(spark, tables), history, folder
        )
    )


def score_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Score ML-enabled tenants' one-minute windows, publish the scores and join them back."""
    folder = Folder.fresh(spark, "scoring")
    tenant_profiles = profiles(spark, tables)
    result_topics = FolderTopics(folder / "result-topics")
    return await_stream_table(
        WindowScoring(
            _stream_sensor_readings(spark, tables),
            tenant_profiles,
            folder,
            result_topics,
        )
    )


SCORE_WINDOWS_SQL = f"""{READINGS_SQL},
    minutes AS (
        SELECT tenant_id, dev_id, minute_start AS window_start, avg(temperature) AS temperature,
            avg(humidity) AS humidity,
            max(acceleration)::DOUBLE - min(acceleration) AS acceleration_range
        FROM usable JOIN tenant_profiles USING (tenant_id) WHERE ml_enabled GROUP BY ALL)
    SELECT *,
        1 / (1 + exp(-(0.3 * (temperature - 27) + 0.02 * (humidity - 40)
                       - 0.01 * acceleration_range))) AS score,
        tenant_id || '_ml_result' AS topic
    FROM minutes"""


def _stream_sensor_readings(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "sensor_readings")


def _stream_topic_readings(spark: SparkSession, tables: str) -> DataFrame:
    return sensor_readings(
        stream_table(spark, tables, "topic_messages"), profiles(spark, tables)
    )

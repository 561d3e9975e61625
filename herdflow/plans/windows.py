"""Batch and streaming window aggregation plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.jobs.window_repair import WindowTable
from herdflow.operators import reports, windows
from herdflow.plans._shared import (
    READINGS_SQL,
    await_stream_table,
    profiles,
    readings,
    replay,
    report_messages,
)
from herdflow.schemas import DEVICE_KEY, WINDOW_MEASURES, WINDOW_METRICS
from herdflow.sources.logs import BatchLog
from herdflow.sources.replay import StreamReplayer
from herdflow.sources.tables import read_table, stream_table
from herdflow.sources.topics import FolderTopics, get_latest_messages
from herdflow.streaming import live_tables
from herdflow.streaming.closed_windows import LateDataWindows, WindowHistory
from herdflow.streaming.runner import await_queries
from herdflow.streaming.services import AnalyticsService
from herdflow.streaming.window_reports import FullReport, ReportPublisher

_DEVICE_TIME_COLUMNS = [*DEVICE_KEY, "readable_time", "arrived_at"]
_REPORT_INPUT_COLUMNS = [*_DEVICE_TIME_COLUMNS, "time_ns", *WINDOW_MEASURES]

_REPORT_SQL = """
    tenant_id, dev_id, minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end,
    avg(r.temperature) FILTER (isfinite(r.temperature)) AS temperature,
    avg(r.acceleration) FILTER (isfinite(r.acceleration)) AS acceleration,
    avg(r.humidity) FILTER (isfinite(r.humidity)) AS humidity,
    avg(r.pressure) FILTER (isfinite(r.pressure)) AS pressure,
    count(*) AS total_output_rows, count(*) FILTER (NOT ok) AS out_of_range_count,
    avg(latency_ns) AS processing_time_ns, count(*) / 60 AS throughput_row_s"""

_ON_TIME_SQL = (
    "(readable_time <= arrived_at AND arrived_at < minute_start + INTERVAL 2 MINUTE)"
)


def device_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute means, counts, latency and throughput per device and minute from stored readings."""
    return windows.window_metrics(readings(spark, tables))


DEVICE_WINDOW_METRICS_SQL = (
    f"{READINGS_SQL} SELECT {_REPORT_SQL} FROM identified r GROUP BY ALL"
)


def stream_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``device_window_metrics`` on a stream that is stopped midway and resumed."""
    folder = Folder.fresh(spark, "resumed-windows")
    source = StreamReplayer(
        readings(spark, tables).select(_REPORT_INPUT_COLUMNS), "arrived_at", folder
    )
    table = live_tables.window_metrics(source.stream, folder)
    for _ in source.deliveries():
        await_queries(table.start())
    return table.read()


def clean_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute window metrics, counting out-of-range readings but excluding them from the means."""
    return windows.compute_clean_window_metrics(readings(spark, tables))


CLEAN_WINDOW_METRICS_SQL = f"""{READINGS_SQL}
    SELECT tenant_id, dev_id, minute_start AS window_start,
        avg(temperature) FILTER (ok) AS temperature, avg(acceleration) FILTER (ok) AS acceleration,
        avg(humidity) FILTER (ok) AS humidity, avg(pressure) FILTER (ok) AS pressure,
        count(*) FILTER (ok) AS total_output_rows, count(*) FILTER (NOT ok) AS out_of_range_count,
        count(*) / 60 AS throughput_row_s
    FROM identified GROUP BY ALL"""


def sliding_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain each device's mean, minimum and maximum temperature and humidity.

    Uses five-minute windows that slide every minute.
    """
    stream = stream_table(spark, tables, "sensor_readings")
    return await_stream_table(
        live_tables.sliding_stats(stream, Folder.fresh(spark, "sliding-stats"))
    )


SLIDING_WINDOW_STATS_SQL = f"""{READINGS_SQL},
    placed AS (
        SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM usable)
    SELECT tenant_id, dev_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        count(*) AS readings, avg(temperature) AS mean_temperature,
        min(temperature)::DOUBLE AS min_temperature, max(temperature)::DOUBLE AS max_temperature,
        avg(humidity) AS mean_humidity, min(humidity)::DOUBLE AS min_humidity,
        max(humidity)::DOUBLE AS max_humidity
    FROM placed GROUP BY ALL"""


def fleet_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the mean temperature and humidity per minute across each tenant's devices."""
    stream = stream_table(spark, tables, "sensor_readings")
    return await_stream_table(
        live_tables.fleet_stats(stream, Folder.fresh(spark, "fleet-stats"))
    )


FLEET_WINDOW_STATS_SQL = f"""{READINGS_SQL}
    SELECT tenant_id, minute_start AS window_start, count(*) AS readings,
        count(DISTINCT dev_id) AS devices, avg(temperature) AS temperature,
        avg(humidity) AS humidity
    FROM readings WHERE ok AND readable_time IS NOT NULL GROUP BY ALL"""


def stream_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Decode streaming sensor messages and maintain a window report per device and minute."""
    job = FullReport(Folder.fresh(spark, "window-metrics"))
    messages = stream_table(spark, tables, "topic_messages")
    await_queries(job.start(messages, profiles(spark, tables), every=None))
    return job.reports.read()


def emit_full_report(spark: SparkSession, tables: str, triggers: int = 5) -> DataFrame:
    """Emit a snapshot of all five-minute reports at ``triggers`` evenly spaced arrival times."""
    folder = Folder.fresh(spark, "full-reports")
    tenant_profiles = profiles(spark, tables)
    messages = read_table(spark, tables, "topic_messages")
    arrival_us = F.unix_micros("arrived_at")
    start_us, end_us = messages.select(
        F.zeroifnull(F.min(arrival_us)), F.zeroifnull(F.max(arrival_us))
    ).first()
    cutoffs_us = [
        start_us + (end_us - start_us) * (trigger_no + 1) // triggers
        for trigger_no in range(triggers)
    ]
    source = StreamReplayer(messages, "arrived_at", folder, 1, cutoffs_us)
    job = FullReport(folder)
    snapshot_log = BatchLog(
        folder / "emitted", f"trigger_no bigint, {windows.WINDOW_REPORT_SCHEMA}"
    )
    for trigger_no, cutoff_us in enumerate(cutoffs_us):
        for _ in source.deliveries(until=cutoff_us):
            await_queries(job.start(source.stream, tenant_profiles, 300, every=None))
        snapshot_log.append(
            job.reports.read().withColumn("trigger_no", F.lit(trigger_no).cast("long")),
            str(trigger_no),
        )
    return snapshot_log.read()


def publish_report_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Publish window updates from on-time readings and return the latest message per window."""
    folder = Folder.fresh(spark, "report-updates")
    tenant_profiles = profiles(spark, tables)
    topics = FolderTopics(folder / "report-topics")
    publisher = ReportPublisher(folder, topics)
    messages = read_table(spark, tables, "topic_messages")
    replay(
        messages, "arrived_at", lambda stream: publisher.start(stream, tenant_profiles)
    )
    latest_reports = reports.decode_reports(get_latest_messages(topics.read()))
    return latest_reports.select(
        "topic", "msg_key", *WINDOW_METRICS, F.col("payload").cast("string")
    )


def read_tenant_reports(
    spark: SparkSession, tables: str, tenant_id: str | None = None
) -> DataFrame:
    """Return the latest version of each published window report for one or all known tenants."""
    messages = report_messages(spark, tables)
    return reports.get_latest_reports(messages, profiles(spark, tables), tenant_id)


def posts_to_tenant_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run posts through admission, topics and window aggregation to produce tenant reports."""
    service = AnalyticsService(Folder.fresh(spark, "analytics"))
    tenant_profiles = profiles(spark, tables)
    posts = read_table(spark, tables, "stream_posts")
    replay(posts, "received_at", lambda stream: service.start(stream, tenant_profiles))
    return service.reports(tenant_profiles)


def stream_late_data(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate one-minute windows with one minute of allowed lateness; drop and log later data."""
    folder = Folder.fresh(spark, "late-data")
    temperatures = readings(spark, tables).select(*_DEVICE_TIME_COLUMNS, "temperature")
    source = StreamReplayer(temperatures, "arrived_at", folder, deliveries=3)
    job = LateDataWindows(source.stream, folder)
    for _ in source.deliveries():
        job.run()
    return job.read()


def window_history(spark: SparkSession, tables: str) -> DataFrame:
    """Append each finalized streaming window exactly once to a date-partitioned history table."""
    job = WindowHistory(Folder.fresh(spark, "window-history"))
    replay(
        readings(spark, tables).select(_REPORT_INPUT_COLUMNS), "arrived_at", job.start
    )
    return job.read()


WINDOW_HISTORY_SQL = f"""{READINGS_SQL},
    counted AS (FROM identified WHERE {_ON_TIME_SQL})
    SELECT {_REPORT_SQL}, minute_start::DATE AS window_date FROM counted r
    WHERE minute_start + INTERVAL 2 MINUTE <= (SELECT max(readable_time) FROM counted)
    GROUP BY ALL"""


def late_window_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Store window reports for on-time readings, then backfill windows with missed readings."""
    table = WindowTable(Folder.fresh(spark, "window-repair"))
    table.store_timely(readings(spark, tables))
    return table.repair(readings(spark, tables))


LATE_WINDOW_BACKFILL_SQL = f"""{READINGS_SQL},
    repaired AS (
        SELECT {_REPORT_SQL}, count(*) FILTER {_ON_TIME_SQL} AS rows_before,
            count(*) FILTER (NOT {_ON_TIME_SQL}) AS rows_added
        FROM identified r GROUP BY ALL)
    SELECT *, if(rows_before = 0, 'inserted', 'updated') AS change
    FROM repaired WHERE rows_added > 0"""

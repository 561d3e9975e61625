"""Ingestion performance monitoring plans."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.folders import Folder
from herdflow.functions.names import staged_name_parts
from herdflow.jobs import bookkeeping
from herdflow.operators import ingest_log, monitor
from herdflow.operators.receipts import read_receipts
from herdflow.plans._shared import (
    LOADS_SQL,
    STAGED_NAME_SQL,
    await_stream_table,
    profiles,
    replay,
    stage_known_tenant_uploads,
    to_utc_sql,
)
from herdflow.sources.tables import read_table, stream_table
from herdflow.streaming.measured_ingest import InstrumentedIngest
from herdflow.streaming.monitors import RateAlerts, TenantMonitor
from herdflow.streaming.runner import await_queries


def parse_staged_name(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the receive time, tenant and extension from each logged file name, where present."""
    file_names = _read_file_reports(spark, tables).select("file_name").distinct()
    return file_names.withColumns(staged_name_parts("file_name"))


PARSE_STAGED_NAME_SQL = f"""
    SELECT DISTINCT file_name, receive_ns, tenant_id, extension
    FROM (SELECT DISTINCT file_name FROM file_reports)
    LEFT JOIN ({STAGED_NAME_SQL}) USING (file_name)"""


def measured_ingest_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all files and messages and report the measured duration and throughput of each."""
    folder = Folder.fresh(spark, "measured-ingest")
    ingest = InstrumentedIngest(
        folder, stage_known_tenant_uploads(spark, tables, folder)
    )
    await_queries(
        ingest.start(
            stream_table(spark, tables, "topic_messages"), profiles(spark, tables)
        )
    )
    ingest.write_status()
    return ingest.reports()


def write_ingest_log(spark: SparkSession, tables: str) -> DataFrame:
    """Append each file load attempt to its tenant's JSON log and read the logs back."""
    folder = Folder.fresh(spark, "ingest-log")
    return bookkeeping.log_attempts(_read_file_reports(spark, tables), folder)


WRITE_INGEST_LOG_SQL = f"""
    SELECT DISTINCT * REPLACE ({to_utc_sql("started_at")}, {to_utc_sql("ended_at")}) FROM ({STAGED_NAME_SQL})"""


def scan_keyed_json(spark: SparkSession, tables: str) -> DataFrame:
    """Combine the receipts from all snapshots of the tenants' receipt files into one table."""
    snapshots = read_table(spark, tables, "receipt_files")
    return bookkeeping.collect_receipts(snapshots, Folder.fresh(spark, "receipts"))


def ingest_timings(spark: SparkSession, tables: str) -> DataFrame:
    """Join each receipt to its loader report and log the queue delay, load time and throughput."""
    receipts = read_receipts(read_table(spark, tables, "receipt_files"))
    folder = Folder.fresh(spark, "timings")
    return bookkeeping.log_timings(receipts, _read_file_reports(spark, tables), folder)


def files_in_flight(spark: SparkSession, tables: str) -> DataFrame:
    """Count a tenant's in-flight files at each file arrival and flag counts above its limit."""
    return ingest_log.count_files_in_flight(
        _read_file_reports(spark, tables), profiles(spark, tables)
    )


FILES_IN_FLIGHT_SQL = f"""{LOADS_SQL},
    counted AS (
        SELECT file_name, tenant_id, receive_ns,
            (SELECT count(*) FROM files held
             WHERE held.tenant_id = f.tenant_id AND held.receive_ns <= f.receive_ns
                AND coalesce(epoch_us(held.ended_at) * 1000 > f.receive_ns, true)) AS in_flight
        FROM files f)
    SELECT counted.*, coalesce(in_flight > max_files_number, false) AS over_cap
    FROM counted LEFT JOIN tenant_profiles USING (tenant_id)"""


def platform_ingest_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up file load statistics by tenant and file type, by tenant, and platform-wide."""
    return ingest_log.compute_platform_stats(_read_file_reports(spark, tables))


PLATFORM_INGEST_STATS_SQL = f"""{LOADS_SQL},
    marked AS (SELECT *, load_s > 0 AND file_size IS NOT NULL AS timed FROM files)
    SELECT CASE grouping(tenant_id, extension) WHEN 0 THEN 'extension' WHEN 1 THEN 'tenant'
                ELSE 'platform' END AS scope,
        tenant_id, extension, count(*) AS files, count(*) - count(ended_at) AS unfinished,
        coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
        coalesce(sum(m.rows_total), 0)::BIGINT AS rows_total,
        coalesce(sum(m.rows_ingested), 0)::BIGINT AS rows_ingested,
        (coalesce(sum(m.rows_total), 0) - coalesce(sum(m.rows_ingested), 0))::BIGINT AS rows_failed,
        coalesce(sum(load_s) FILTER (timed), 0) AS ingest_seconds,
        sum(file_size) FILTER (timed) / sum(load_s) FILTER (timed) AS ingest_rate_bs
    FROM marked m GROUP BY ROLLUP (tenant_id, extension)"""


def ingest_bottlenecks(spark: SparkSession, tables: str) -> DataFrame:
    """Find files with a long queue delay or throughput far below the median for their type."""
    return ingest_log.find_bottlenecks(_read_file_reports(spark, tables))


INGEST_BOTTLENECKS_SQL = f"""{LOADS_SQL},
    rated AS (
        SELECT file_name, tenant_id, extension,
            (epoch_us(started_at) * 1000 - receive_ns) / 1e9 AS wait_s, load_s,
            file_size / load_s AS rate_bs,
            median(file_size / load_s) OVER (PARTITION BY extension) AS median_rate_bs
        FROM files WHERE file_size > 0 AND load_s > 0)
    SELECT *, CASE WHEN wait_s <= 60 THEN 'loader' WHEN rate_bs < median_rate_bs / 2 THEN 'both'
                   ELSE 'queue' END AS cause
    FROM rated WHERE rate_bs < median_rate_bs / 2 OR wait_s > 60"""


def smoothed_ingest_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each tenant's exponentially smoothed idle time between messages at every write."""
    return monitor.compute_smoothed_gaps(
        read_table(spark, tables, "message_writes").distinct()
    )


_GAPS_SQL = f"""{LOADS_SQL},
    gaps AS (
        SELECT *, coalesce(epoch_us(received_at) - lag(epoch_us(ended_at)) OVER (
            PARTITION BY tenant_id ORDER BY started_at, write_id), 0) / 1e6 AS gap_s
        FROM writes WHERE ended_at IS NOT NULL),
    smoothed AS (
        SELECT *, list_reduce(
            list(gap_s) OVER (PARTITION BY tenant_id ORDER BY started_at, write_id),
            lambda so_far, gap: (so_far + gap) / 2) AS smoothed_gap_s
        FROM gaps)"""

SMOOTHED_INGEST_GAP_SQL = f"""{_GAPS_SQL}
    SELECT write_id, tenant_id, gap_s, smoothed_gap_s FROM smoothed"""


def stream_tenant_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the write log to track each tenant's totals, latest write and smoothed idle time."""
    job = TenantMonitor(Folder.fresh(spark, "tenant-monitor"))
    replay(read_table(spark, tables, "message_writes"), "started_at", job.start)
    return job.status.read()


TENANT_STATUS_SQL = f"""{_GAPS_SQL},
    last_writes AS (
        FROM smoothed QUALIFY row_number() OVER (
            PARTITION BY tenant_id ORDER BY started_at DESC, write_id DESC) = 1),
    totals AS (
        SELECT tenant_id, count(*) AS received_messages, count(ended_at) AS ingested_messages,
            coalesce(sum(size_bytes) FILTER (ended_at IS NOT NULL), 0)::BIGINT AS ingested_bytes
        FROM writes GROUP BY tenant_id)
    SELECT totals.*, received_at AS last_received_at, ended_at AS last_ended_at,
        size_bytes AS last_size_bytes,
        CASE WHEN write_us > 0 THEN size_bytes / (write_us / 1e6) END AS last_rate_bs,
        coalesce(smoothed_gap_s, 0) AS smoothed_gap_s
    FROM totals LEFT JOIN last_writes USING (tenant_id)"""


def tenant_last_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tenant's message totals and latest completed write from the stored log."""
    return monitor.compute_ingest_totals(
        read_table(spark, tables, "message_writes").distinct()
    )


TENANT_LAST_INGEST_SQL = f"SELECT * EXCLUDE (smoothed_gap_s) FROM ({TENANT_STATUS_SQL})"


def ingest_rate_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Report ingest rates per tenant and minute, flagging rate limit violations and slow writes."""
    writes = stream_table(spark, tables, "message_writes")
    return await_stream_table(
        RateAlerts(writes, profiles(spark, tables), Folder.fresh(spark, "rates"))
    )


INGEST_RATE_ALERTS_SQL = f"""{LOADS_SQL},
    rates AS (
        SELECT tenant_id, date_trunc('minute', received_at) AS window_start, count(*) AS messages,
            count(*) - count(ended_at) AS failed,
            coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, total_bytes / 60 AS rate_bs,
            avg(write_us) FILTER (write_us >= 0) / 1e6 AS mean_write_s
        FROM writes GROUP BY tenant_id, window_start)
    SELECT rates.*, coalesce(rate_bs > max_ingest_speed_bs, false) AS too_fast,
        coalesce(mean_write_s > 0.05, false) AS too_slow
    FROM rates LEFT JOIN tenant_profiles USING (tenant_id)"""


def _read_file_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "file_reports")

"""Plans for tenant limits, usage metering and dataset metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.jobs import bookkeeping
from herdflow.operators import accounts, admission, concurrency, ingest_log
from herdflow.plans._shared import LOADS_SQL, profiles
from herdflow.sources.tables import read_table


def attach_tenant_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Join each upload to its tenant's limits and flag whether the tenant is known."""
    uploads = read_table(spark, tables, "uploads")
    return admission.join_profile(uploads, profiles(spark, tables), "upload_id").select(
        "upload_id",
        "tenant_id",
        "known",
        "max_files_number",
        "max_file_size",
        "max_memory_size",
    )


ATTACH_TENANT_PROFILE_SQL = """
    SELECT upload_id, u.tenant_id, p.tenant_id IS NOT NULL AS known,
        max_files_number, max_file_size, max_memory_size
    FROM uploads u LEFT JOIN tenant_profiles p ON u.tenant_id = p.tenant_id"""


def app_concurrency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each app's peak concurrency, busy time and longest idle gap for capacity planning."""
    return concurrency.compute_app_concurrency(read_table(spark, tables, "invocations"))


APP_CONCURRENCY_SQL = r"""
    WITH texts AS (
        SELECT tenant_id, app,
            regexp_extract(COLUMNS('^(end_timestamp|duration)$'),
                '^[ \t\r\n]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1)
        FROM invocations),
    calls AS (
        SELECT tenant_id, app,
            CASE WHEN try_cast(end_timestamp AS DOUBLE) BETWEEN 0 AND 1e9
                THEN (try_cast(end_timestamp AS DECIMAL(30, 6)) * 1000000)::BIGINT END AS ends,
            CASE WHEN try_cast(duration AS DOUBLE) BETWEEN 0 AND 1e9
                THEN (try_cast(duration AS DECIMAL(30, 6)) * 1000000)::BIGINT END AS lasts,
            ends IS NOT NULL AND lasts > 0 AS timed
        FROM texts),
    events AS (
        SELECT tenant_id, app, unnest([ends - lasts, ends]) AS instant, unnest([1, -1]) AS step
        FROM calls WHERE timed),
    swept AS (
        SELECT tenant_id, app, instant, sum(sum(step)) OVER timeline AS running,
            lead(instant, 1, instant) OVER timeline - instant AS lapse
        FROM events GROUP BY tenant_id, app, instant
        WINDOW timeline AS (PARTITION BY tenant_id, app ORDER BY instant))
    FROM (SELECT tenant_id, app, count(*) AS calls, count(*) FILTER (timed) AS timed_calls
          FROM calls GROUP BY ALL)
    LEFT JOIN (
        SELECT tenant_id, app, max(running)::BIGINT AS peak_calls,
            first(instant ORDER BY running DESC, instant) / 1e6 AS peak_at_s,
            sum(lapse) FILTER (running > 0) / 1e6 AS busy_s,
            max(lapse) FILTER (running = 0) / 1e6 AS longest_idle_s
        FROM swept GROUP BY ALL) USING (tenant_id, app)"""


def screen_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Run stateless validation on each upload; uploads that pass have a null verdict."""
    uploads = read_table(spark, tables, "uploads")
    prevalidated = admission.with_http_status(
        admission.prevalidate_uploads(uploads, profiles(spark, tables))
    )
    return prevalidated.select(
        F.col("request_id").alias("upload_id"), "tenant_id", "verdict", "status"
    )


SCREEN_REQUESTS_SQL = """
    SELECT upload_id, u.tenant_id,
        CASE WHEN u.tenant_id IS NULL OR file_name IS NULL OR content IS NULL THEN 'missing_field'
             WHEN p.tenant_id IS NULL THEN 'unknown_tenant'
             WHEN list_contains(file_type, string_split(file_name, '.')[-1]) IS NOT TRUE
                 THEN 'type_not_allowed'
             WHEN strlen(content) > max_file_size THEN 'too_large' END AS verdict,
        CASE WHEN verdict = 'missing_field' THEN 400 WHEN verdict = 'unknown_tenant' THEN 403
             WHEN verdict IS NOT NULL THEN 405 END AS status
    FROM uploads u LEFT JOIN tenant_profiles p ON u.tenant_id = p.tenant_id"""


def unknown_tenants(spark: SparkSession, tables: str) -> DataFrame:
    """List tenant IDs that send data but have no profile, with their traffic per channel."""
    messages = read_table(spark, tables, "topic_messages")
    return accounts.find_unknown_tenants(
        *_read_requests(spark, tables), messages, profiles(spark, tables)
    )


UNKNOWN_TENANTS_SQL = """
    SELECT tenant_id, count(upload_id) AS upload_count, count(post_id) AS post_count,
        count(msg_id) AS message_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT tenant_id, upload_id, strlen(content) AS size_bytes FROM uploads
          UNION ALL BY NAME
          SELECT tenant_id, post_id, octet_length(payload) AS size_bytes FROM stream_posts
          UNION ALL BY NAME
          SELECT left(topic, -5) AS tenant_id, msg_id, octet_length(payload) AS size_bytes
          FROM topic_messages WHERE ends_with(topic, '_data'))
    ANTI JOIN tenant_profiles USING (tenant_id)
    WHERE tenant_id IS NOT NULL GROUP BY tenant_id"""


def message_size(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize post sizes and JSON key counts per tenant, comparing sizes with its limit."""
    posts = read_table(spark, tables, "stream_posts")
    return accounts.summarize_message_sizes(posts, profiles(spark, tables))


def tenant_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Save and return accepted requests and remaining quota per tenant, for files and messages."""
    folder = Folder.fresh(spark, "usage")
    return bookkeeping.finalize_tenant_usage(
        *_read_requests(spark, tables), profiles(spark, tables), folder
    )


def refusal_log(spark: SparkSession, tables: str) -> DataFrame:
    """Log rejected uploads and posts and summarize them by tenant, hour and reason."""
    folder = Folder.fresh(spark, "refusals")
    rejections = bookkeeping.log_rejected_requests(
        *_read_requests(spark, tables), profiles(spark, tables), folder
    )
    return accounts.summarize_rejections(rejections)


def tenant_daily_metering(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate ingested files and messages per tenant and day for usage-based billing."""
    return ingest_log.compute_daily_usage(_read_loads(spark, tables))


TENANT_DAILY_METERING_SQL = f"""{LOADS_SQL},
    daily AS (
        SELECT tenant_id, ended_at::DATE AS usage_date, count(file_name) AS files,
            coalesce(sum(file_size), 0)::BIGINT AS file_bytes,
            coalesce(sum(rows_ingested), 0)::BIGINT AS file_rows, count(write_id) AS messages,
            coalesce(sum(size_bytes), 0)::BIGINT AS message_bytes
        FROM (FROM files UNION ALL BY NAME FROM writes) WHERE ended_at IS NOT NULL GROUP BY ALL)
    SELECT *, sum(file_bytes + message_bytes) OVER (
        PARTITION BY tenant_id, date_trunc('month', usage_date) ORDER BY usage_date
    )::BIGINT AS month_to_date_bytes
    FROM daily"""


def dataset_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Build a dataset catalogue with ingest times, size and quality per tenant and source."""
    return ingest_log.build_dataset_catalogue(
        _read_loads(spark, tables), profiles(spark, tables)
    )


DATASET_METADATA_SQL = f"""{LOADS_SQL},
    all_loads AS (
        SELECT tenant_id, extension AS source, ended_at, file_size AS size_bytes,
            rows_total AS sent, rows_ingested AS taken FROM files
        UNION ALL
        SELECT tenant_id, 'stream', ended_at, size_bytes, 1, (ended_at IS NOT NULL)::INT
        FROM writes)
    SELECT tenant_id, source, dataset, count(*) AS loads, count(*) - count(ended_at) AS unfinished,
        min(ended_at) AS first_ingest_at, max(ended_at) AS last_ingest_at,
        coalesce(sum(size_bytes) FILTER (ended_at IS NOT NULL), 0)::BIGINT AS total_bytes,
        coalesce(sum(sent), 0)::BIGINT AS rows_total,
        coalesce(sum(taken), 0)::BIGINT AS rows_ingested,
        coalesce(sum(taken), 0) / nullif(sum(sent), 0) AS quality
    FROM all_loads LEFT JOIN tenant_profiles USING (tenant_id) GROUP BY ALL"""


def _read_requests(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "uploads"), read_table(
        spark, tables, "stream_posts"
    )


def _read_loads(spark: SparkSession, tables: str) -> DataFrame:
    reports = read_table(spark, tables, "file_reports")
    return ingest_log.all_loads(reports, read_table(spark, tables, "message_writes"))

"""Data quality checks and reports for tenant data."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.folders import Folder
from herdflow.operators import delivery, record_quality
from herdflow.operators import readings as checks
from herdflow.operators.files import parse_upload_records
from herdflow.operators.messages import parse_message_records
from herdflow.plans._shared import READINGS_SQL, profiles, readings, to_utc_sql
from herdflow.schemas import DATASETS, DEVICE_KEY, SENSOR
from herdflow.sources.tables import read_table, stream_table
from herdflow.sources.topics import FolderTopics
from herdflow.streaming.runner import await_queries
from herdflow.streaming.schema_guard import SchemaValidator


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Drop readings with a null or NaN in any column."""
    return checks.drop_incomplete(readings(spark, tables))


DROP_INCOMPLETE_SQL = f"""
    SELECT reading_id, tenant_id, dev_id, {to_utc_sql("readable_time")}, time_ns, acceleration,
        acceleration_x, acceleration_y, acceleration_z, battery, humidity, pressure, temperature,
        {to_utc_sql("arrived_at")}
    FROM (FROM sensor_readings WHERE COLUMNS(*) IS NOT NULL)
    WHERE NOT isnan(COLUMNS('acceleration|humidity|pressure|temperature'))"""


def flag_out_of_range(spark: SparkSession, tables: str) -> DataFrame:
    """Flag readings outside the valid sensor ranges and list the measures that failed."""
    flagged = checks.flag_out_of_range(readings(spark, tables))
    return flagged.select("reading_id", *DEVICE_KEY, "out_of_range", "failed_measures")


FLAG_OUT_OF_RANGE_SQL = f"""{READINGS_SQL}
    SELECT reading_id, tenant_id, dev_id, (NOT ok)::INT AS out_of_range,
        if(temperature > -30 AND temperature < 40, [], ['temperature'])
        || if(humidity > 0 AND humidity < 100, [], ['humidity'])
        || if(abs(acceleration) < 1500, [], ['acceleration'])
        || if(pressure > 500 AND pressure < 1500, [], ['pressure']) AS failed_measures
    FROM readings"""


def error_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage of unusable sensor messages per tenant and minute."""
    messages = read_table(spark, tables, "topic_messages")
    return record_quality.compute_error_rates(
        parse_message_records(messages, profiles(spark, tables), SENSOR)
    )


def reject_root_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Count rejected file lines and messages by tenant, feed, reason and field."""
    tenant_profiles = profiles(spark, tables)
    return record_quality.summarize_reject_reasons(
        parse_upload_records(
            read_table(spark, tables, "uploads"), tenant_profiles, *DATASETS
        ),
        parse_message_records(
            read_table(spark, tables, "topic_messages"), tenant_profiles, *DATASETS
        ),
    )


def schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each sensor message's schema, then forward it or publish an error to its tenant."""
    folder = Folder.fresh(spark, "schema-guard")
    validator = SchemaValidator(
        folder, FolderTopics(folder / "passed"), FolderTopics(folder / "errors")
    )
    await_queries(
        validator.start(
            stream_table(spark, tables, "topic_messages"), profiles(spark, tables)
        )
    )
    return validator.checks.read()


def schema_versions(spark: SparkSession, tables: str) -> DataFrame:
    """List each tenant's message schema versions and how they differ from its usual schema."""
    return record_quality.find_schema_versions(
        read_table(spark, tables, "topic_messages")
    )


def event_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact event-to-arrival latency statistics per tenant and day."""
    return delivery.compute_daily_latency(readings(spark, tables))


EVENT_LATENCY_SQL = f"""{READINGS_SQL}
    SELECT tenant_id, arrived_at::DATE AS arrival_date, count(*) AS readings,
        count(*) FILTER (latency_ns < 0) AS clock_ahead,
        count(*) FILTER (latency_ns > 60000000000) AS over_a_minute,
        min(latency_ns) AS min_ns, max(latency_ns) AS max_ns, avg(latency_ns) AS mean_ns,
        list_sort(list(latency_ns))[(count(*) * 50 + 99) // 100] AS median_ns,
        list_sort(list(latency_ns))[(count(*) * 95 + 99) // 100] AS p95_ns
    FROM readings WHERE latency_ns IS NOT NULL GROUP BY ALL"""


def out_of_order_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute out-of-order arrival statistics per device to help choose a watermark delay."""
    return delivery.compute_out_of_order_stats(readings(spark, tables))


OUT_OF_ORDER_REPORT_SQL = f"""{READINGS_SQL},
    lagged AS (
        SELECT *, greatest(0, max(epoch_us(readable_time)) OVER (
            PARTITION BY tenant_id, dev_id ORDER BY arrived_at, reading_id
        ) - epoch_us(readable_time)) / 1e6 AS lag_s
        FROM identified)
    SELECT tenant_id, dev_id, count(*) AS readings, count(*) FILTER (lag_s > 0) AS out_of_order,
        count(*) FILTER (lag_s > 60) AS beyond_allowance, max(lag_s) AS max_lag_s,
        count(*) FILTER (readable_time > arrived_at) AS clock_ahead
    FROM lagged GROUP BY ALL"""


def missing_data_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps between each device's usable readings and classify them as silent or faulty."""
    return delivery.find_data_gaps(readings(spark, tables))


MISSING_DATA_GAPS_SQL = f"""{READINGS_SQL},
    pauses AS (
        SELECT tenant_id, dev_id, readable_time AS gap_start,
            lead(readable_time) OVER (
                PARTITION BY tenant_id, dev_id ORDER BY readable_time) AS gap_end,
            (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
        FROM usable),
    gaps AS (
        SELECT *, floor(gap_s / 5)::BIGINT - 1 AS expected_readings,
            (SELECT count(*) FROM identified r
             WHERE r.tenant_id = p.tenant_id AND r.dev_id = p.dev_id
                AND r.readable_time > gap_start AND r.readable_time < gap_end) AS faulty_readings
        FROM pauses p WHERE gap_s > 60)
    SELECT *, if(faulty_readings > 0, 'faulty', 'silent') AS cause FROM gaps"""

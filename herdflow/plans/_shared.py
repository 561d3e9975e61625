"""Helpers and SQL fragments shared across plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.files import with_file_metadata, with_dataset
from herdflow.schemas import DATASETS
from herdflow.sources.replay import StreamReplayer
from herdflow.sources.staging import Staging
from herdflow.sources.tables import read_table
from herdflow.streaming.live_tables import LiveTable
from herdflow.streaming.runner import Queries, await_queries
from herdflow.streaming.tenant_datasets import TenantDatasets


def profiles(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "tenant_profiles")


def readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sensor_readings")


def report_messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "report_messages").withColumnRenamed(
        "pub_id", "msg_id"
    )


def tenant_datasets(spark: SparkSession, tables: str) -> TenantDatasets:
    """Create empty tables for the tenant-supplied loaders."""
    loaders = read_table(spark, tables, "tenant_loaders")
    return TenantDatasets(
        Folder.fresh(spark, "tenant-datasets"), loaders, profiles(spark, tables)
    )


def stage_known_tenant_uploads(
    spark: SparkSession, tables: str, folder: Folder
) -> Staging:
    """Stage known tenants' uploads of the built-in file types, ignoring tenant limits."""
    file_types = [file_type for dataset in DATASETS for file_type in dataset.file_types]
    uploads = with_file_metadata(read_table(spark, tables, "uploads"))
    supported_uploads = uploads.where(
        F.col("extension").isin(file_types) & F.isnotnull("content")
    )
    staging = Staging(folder / "staging")
    staging.put(with_dataset(supported_uploads, profiles(spark, tables)))
    return staging


def await_stream_table(table: LiveTable) -> DataFrame:
    """Run the table's stream until all available input is processed, then read the table."""
    await_queries(table.start())
    return table.read()


def replay(
    df: DataFrame, arrival_col: str, start_job: Callable[[DataFrame], Queries]
) -> None:
    """Replay stored rows as a stream in arrival order, restarting the job for each batch."""
    source = StreamReplayer(df, arrival_col, Folder.fresh(df.sparkSession, "replay"))
    for _ in source.deliveries():
        await_queries(start_job(source.stream))


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a column to a timezone-naive UTC timestamp of the same name."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


READINGS_SQL = f"""
    WITH readings AS (
        SELECT * REPLACE ({to_utc_sql("readable_time")}, {to_utc_sql("arrived_at")}),
            coalesce(temperature > -30 AND temperature < 40 AND humidity > 0 AND humidity < 100
                AND abs(acceleration) < 1500 AND pressure > 500 AND pressure < 1500, false) AS ok,
            epoch_us(arrived_at) * 1000 - time_ns AS latency_ns,
            date_trunc('minute', make_timestamp(epoch_us(readable_time))) AS minute_start,
            (epoch_us(readable_time) - 1704067200000000) / 86400e6 AS day_no
        FROM sensor_readings),
    identified AS (FROM readings WHERE dev_id IS NOT NULL AND readable_time IS NOT NULL),
    usable AS (FROM identified WHERE ok)"""

STAGED_NAME_SQL = r"""
    SELECT * EXCLUDE (parts), try_cast(parts.receive_ns AS BIGINT) AS receive_ns,
        parts.tenant_id AS tenant_id, parts.extension AS extension
    FROM (SELECT *, regexp_extract(file_name, '(?s)^([0-9]+)_(.+)\.([^.]+)$',
                                   ['receive_ns', 'tenant_id', 'extension']) AS parts
          FROM file_reports)
    WHERE try_cast(parts.receive_ns AS BIGINT) IS NOT NULL"""

LOADS_SQL = f"""
    WITH files AS (
        SELECT * REPLACE ({to_utc_sql("started_at")}, {to_utc_sql("ended_at")}),
            (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS load_s
        FROM ({STAGED_NAME_SQL})
        QUALIFY row_number() OVER (
            PARTITION BY file_name ORDER BY started_at DESC, report_id DESC) = 1),
    writes AS (
        SELECT DISTINCT * REPLACE ({to_utc_sql("received_at")}, {to_utc_sql("started_at")}, {to_utc_sql("ended_at")}),
            epoch_us(ended_at) - epoch_us(started_at) AS write_us
        FROM message_writes)"""

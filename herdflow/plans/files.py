"""Plans for tenant file ingestion."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder, materialize
from herdflow.functions.clock import from_epoch_ns
from herdflow.functions.names import extension, staged_name
from herdflow.jobs.file_ingest import FileIngest
from herdflow.jobs.loaders import load_uploads
from herdflow.jobs.producer import publish_files, read_published_lines
from herdflow.jobs.upload_endpoint import UploadEndpoint
from herdflow.operators.files import (
    with_file_metadata,
    parse_upload_records,
    with_dataset,
    with_row_counts,
)
from herdflow.operators.load_times import with_load_times
from herdflow.operators.wrangling import strict_wrangling
from herdflow.plans._shared import profiles, stage_known_tenant_uploads, tenant_datasets
from herdflow.schemas import DATASETS, SENSOR, TRACE, Dataset
from herdflow.sources.staging import Staging
from herdflow.sources.tables import read_table
from herdflow.sources.tenant_store import TenantStore
from herdflow.sources.topics import FolderTopics
from herdflow.streaming.runner import await_queries
from herdflow.streaming.staged_files import StagingManager

_FILE_REPORT_COLUMNS = [
    "outcome",
    "file_size",
    "rows_total",
    "rows_ingested",
    "rows_failed",
]


def stamp_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Return each upload's receive time, extension, size and staged file name."""
    return with_file_metadata(read_table(spark, tables, "uploads")).select(
        "upload_id",
        "tenant_id",
        from_epoch_ns(F.col("receive_ns")).alias("received_at"),
        "extension",
        "file_size",
        staged_name().alias("staged_name"),
    )


STAMP_ARRIVAL_SQL = """
    SELECT upload_id, tenant_id,
        make_timestamp(receive_ns // 1000 - (receive_ns % 1000 < 0)::INT) AS received_at,
        string_split(file_name, '.')[-1] AS extension, strlen(content) AS file_size,
        receive_ns || '_' || tenant_id || '.' || extension AS staged_name
    FROM uploads"""


def admit_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each upload against its tenant's limits, then stage and log the accepted files."""
    folder = Folder.fresh(spark, "admit-uploads")
    endpoint = UploadEndpoint(folder, Staging(folder / "staging"))
    return endpoint.admit(read_table(spark, tables, "uploads"), profiles(spark, tables))


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse sensor CSV rows using each file's header, with a reject reason for invalid rows."""
    return _scan_uploads(spark, tables, SENSOR, "csv")


def scan_delimited_text(spark: SparkSession, tables: str) -> DataFrame:
    """Parse trace text rows into four fields, with a reject reason for invalid rows."""
    return _scan_uploads(spark, tables, TRACE, "txt")


def load_sensor_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert readings from CSV uploads into tenant tables and return the stored rows."""
    return _load_uploads(spark, tables, SENSOR, "csv")


def load_sensor_json_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert readings from JSON Lines uploads into tenant tables and return the stored rows."""
    return _load_uploads(spark, tables, SENSOR, "json")


def load_trace_text(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert calls from text uploads into tenant trace tables and return the stored rows."""
    return _load_uploads(spark, tables, TRACE, "txt")


def file_ingest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report valid and failed row counts and timings for known tenants' uploads.

    The parsed records are not stored.
    """
    uploads = read_table(spark, tables, "uploads").where(F.isnotnull("content"))
    tenant_profiles = profiles(spark, tables)
    records = parse_upload_records(
        uploads, tenant_profiles, *DATASETS
    ).withColumnRenamed("source_id", "upload_id")
    files = with_row_counts(
        with_dataset(with_file_metadata(uploads), tenant_profiles),
        records,
        "upload_id",
        *DATASETS,
    )
    report_cols = ["upload_id", "tenant_id", "extension", *_FILE_REPORT_COLUMNS]
    started_at = datetime.now(UTC)
    reports = materialize(files.select(report_cols), "file-reports")
    decoded_bytes = F.when(F.col("outcome") == "loaded", F.col("file_size"))
    timed_reports = with_load_times(
        reports, decoded_bytes, started_at, datetime.now(UTC)
    )
    return timed_reports.drop("started_at", "ended_at")


def tenant_batch_wrangling(spark: SparkSession, tables: str) -> DataFrame:
    """Load each upload with its tenant's loader for that file type and return totals per loader."""
    datasets = tenant_datasets(spark, tables)
    datasets.load_files(read_table(spark, tables, "uploads"), "0")
    return datasets.totals().drop("messages", "stored_from_messages")


def strict_batch_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load each upload through its tenant's wrangler and return the stored row counts."""
    tenant_profiles = profiles(spark, tables)
    store = TenantStore(
        Folder.fresh(spark, "wrangled-files"), strict_wrangling(tenant_profiles)
    )
    load_uploads(
        read_table(spark, tables, "uploads"),
        tenant_profiles,
        store,
        "uploads",
        *DATASETS,
    )
    return store.sizes()


def stream_staged_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stage known tenants' uploads, then load, report on and remove them via ``StagingManager``."""
    folder = Folder.fresh(spark, "staged-files")
    tenant_profiles = profiles(spark, tables)
    staging = stage_known_tenant_uploads(spark, tables, folder)
    manager = StagingManager(folder, staging, TenantStore(folder / "store"))
    await_queries(manager.start(tenant_profiles))
    staged_name_col = F.col("file_name").alias("staged_name")
    return manager.reports.read().select(
        "upload_id", staged_name_col, "tenant_id", "extension", *_FILE_REPORT_COLUMNS
    )


def batch_ingest_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Validate, stage, load and report on all uploads; return reconciliation totals per tenant."""
    tenant_profiles = profiles(spark, tables)
    ingest = FileIngest(Folder.fresh(spark, "file-ingest"))
    ingest.run(read_table(spark, tables, "uploads"), tenant_profiles)
    return ingest.totals(tenant_profiles)


def csv_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each complete row of sensor CSV uploads as a message, and read the messages back."""
    topics = FolderTopics(Folder.fresh(spark, "data-topics"))
    publish_files(
        with_file_metadata(_read_uploads_of_type(spark, tables, "csv")),
        profiles(spark, tables),
        topics,
    )
    return read_published_lines(topics)


def _read_uploads_of_type(
    spark: SparkSession, tables: str, *file_types: str
) -> DataFrame:
    return read_table(spark, tables, "uploads").where(
        extension("file_name").isin(*file_types)
    )


def _scan_uploads(
    spark: SparkSession, tables: str, dataset: Dataset, file_type: str
) -> DataFrame:
    uploads = _read_uploads_of_type(spark, tables, file_type)
    return parse_upload_records(uploads, profiles(spark, tables), dataset).select(
        F.col("source_id").alias("upload_id"),
        "line_no",
        "tenant_id",
        "reject_reason",
        "reject_field",
        *dataset.columns,
    )


def _load_uploads(
    spark: SparkSession, tables: str, dataset: Dataset, file_type: str
) -> DataFrame:
    store = TenantStore(Folder.fresh(spark, f"load-{file_type}"))
    uploads = _read_uploads_of_type(spark, tables, file_type)
    single_format_dataset = replace(dataset, file_types=(file_type,))
    load_uploads(
        uploads, profiles(spark, tables), store, "uploads", single_format_dataset
    )
    upload_id = F.col("source_id").alias("upload_id")
    return store.read(dataset).select(
        "tenant_id", *dataset.columns, upload_id, "line_no"
    )

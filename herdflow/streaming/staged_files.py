"""Batch ingestion of files that land in the staging folder."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import FILE_LISTING_SCHEMA, Folder
from herdflow.functions.aggregates import total
from herdflow.functions.clock import nanos_between
from herdflow.operators.files import (
    file_lineage_columns,
    read_file_lines,
    has_loader,
    parse_line_records,
    with_dataset,
    with_row_counts,
)
from herdflow.operators.load_times import standalone_end_time, with_load_times
from herdflow.schemas import DATASETS
from herdflow.session import cached
from herdflow.sources.logs import BatchLog, TenantPartitionedLog
from herdflow.sources.raw_files import split_large_files
from herdflow.sources.staging import Staging
from herdflow.sources.tables import batch_bytes
from herdflow.sources.tenant_store import TenantStore
from herdflow.streaming.runner import Queries, start_periodic_job

FILE_REPORT_SCHEMA = """
    upload_id bigint, file_name string, tenant_id string, extension string, receive_ns bigint,
    outcome string, file_size bigint, rows_total bigint, rows_ingested bigint, rows_failed bigint,
    started_at timestamp, ended_at timestamp, ingest_time double, ingest_rate_bs double,
    ingest_rate_rs double, manager_process_time double, total_process_time double,
    staged_path string"""


class StagingManager:
    """Ingests each staged file with its tenant's loader, writes a report, and cleans up the file.

    Files in a micro-batch are loaded together, so they share its start and end times, with the
    duration prorated by file size. Files without a loader, such as those with unrecognized names,
    are quarantined, with large files split across multiple rows.

    Executors list and read the folder, and a table tracks which batch claimed each file. Spark's
    file source would instead process and retain all paths on the driver, and skip empty files.
    """

    def __init__(self, folder: Folder, staging: Staging, store: TenantStore):
        self.reports = TenantPartitionedLog(
            folder / "reports", FILE_REPORT_SCHEMA, "json", compacting=True
        )
        self._taken = BatchLog(
            folder / "taken-files", FILE_LISTING_SCHEMA, compacting=True
        )
        self._checkpoint = folder / "ticks"
        self._staging = staging
        self._store = store

    def start(
        self, profiles: DataFrame, every: str | None = None, archive: str | None = None
    ) -> Queries:
        """Poll the staging folder. If this run didn't create it, cleanup requires an ``archive``."""
        return start_periodic_job(
            self._checkpoint, partial(self._work_off, profiles, archive), every
        )

    def file_reports(self) -> DataFrame:
        """Return all file reports in the schema expected by the ingest log analyses."""
        return self.reports.read().select(
            F.xxhash64("upload_id", "file_name", "started_at").alias("report_id"),
            "file_name",
            "file_size",
            "started_at",
            standalone_end_time().alias("ended_at"),
            "rows_total",
            "rows_ingested",
        )

    def _work_off(
        self, profiles: DataFrame, archive: str | None, batch_id: str
    ) -> None:
        """Load and clean up new files, splitting a backlog into chunks sized for the cluster."""
        if not (self._taken.has(batch_id) or self._take_new_files(batch_id)):
            return
        claimed_files = self._taken.read(batch_id)
        spark = profiles.sparkSession
        num_chunks = 1 + claimed_files.select(total("length")).first()[
            0
        ] // batch_bytes(spark)
        for chunk_no in range(num_chunks):
            files = self._staging.described(
                claimed_files.where(F.pmod(F.xxhash64("path"), num_chunks) == chunk_no)
            )
            if not self.reports.has(chunk_id := f"{batch_id}-{chunk_no}"):
                self._load(with_dataset(files, profiles, "left"), chunk_id)
            if archive:
                self._staging.archive(files, Folder(spark, archive) / batch_id)
            else:
                self._staging.clear(files)

    def _take_new_files(self, batch_id: str) -> bool:
        """Assign unclaimed files to this batch so that a replay processes the same files."""
        claimed_files = self._taken.read()
        if not self._taken.batches():
            # Fall back to the reports for files loaded before the tracking table existed.
            claimed_files = self.reports.read().select(
                F.col("staged_path").alias("path")
            )
        with cached(
            self._staging.folder.files().join(claimed_files, "path", "left_anti")
        ) as new_files:
            return bool(new_files.count() and self._taken.append(new_files, batch_id))

    def _load(self, file_metadata: DataFrame, batch_id: str) -> None:
        started_at = datetime.now(UTC)
        with cached(self._staging.with_content(file_metadata)) as files:
            parts = split_large_files(files)
            lines = read_file_lines(parts.drop("path"), *DATASETS)
            with cached(parse_line_records(lines, *DATASETS)) as records:
                self._store.load(
                    records,
                    batch_id,
                    *DATASETS,
                    refused=_reject_unsupported_files(parts),
                )
                files_with_counts = with_row_counts(
                    files, records, "staged_path", *DATASETS
                )
                self.reports.append(
                    _add_timing_metrics(
                        files_with_counts, started_at, datetime.now(UTC)
                    ),
                    batch_id,
                )


def _reject_unsupported_files(parts: DataFrame) -> DataFrame:
    reject_columns = {
        "reject_reason": F.lit("no_loader"),
        "reject_field": F.lit(""),
        "payload": F.col("content"),
    }
    start_line = F.when(F.col("lines_before") > 0, F.col("lines_before") + 1)
    return parts.where(~has_loader(*DATASETS)).withColumns(
        file_lineage_columns(start_line) | reject_columns
    )


def _add_timing_metrics(
    files: DataFrame, started_at: datetime, ended_at: datetime
) -> DataFrame:
    receive_ns = F.col("receive_ns")
    loaded_bytes = F.when(has_loader(*DATASETS), F.col("file_size"))
    return with_load_times(files, loaded_bytes, started_at, ended_at).withColumns(
        {
            "manager_process_time": nanos_between(receive_ns, "started_at") / 1e9,
            "total_process_time": nanos_between(receive_ns, "ended_at") / 1e9,
        }
    )

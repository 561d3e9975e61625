"""Accounting jobs that record receipts, timings, usage and rejected requests."""

from pyspark.sql import DataFrame

from herdflow.folders import Folder
from herdflow.operators import accounts, ingest_log
from herdflow.operators.admission import is_accepted
from herdflow.operators.receipts import read_receipts, find_malformed_copies
from herdflow.sources.keyed_json import write_keyed_json
from herdflow.sources.logs import BatchLog, TenantPartitionedLog


def collect_receipts(
    copies: DataFrame, folder: Folder, batch_id: str = "0"
) -> DataFrame:
    """Parse receipts from saved copies of receipt files, quarantining malformed copies."""
    BatchLog(folder / "quarantine", copies.schema).append(
        find_malformed_copies(copies), batch_id
    )
    return read_receipts(copies)


def log_attempts(reports: DataFrame, folder: Folder, batch_id: str = "0") -> DataFrame:
    """Deduplicate load attempts for staged files and append them to a per-tenant JSON log."""
    attempts = ingest_log.with_name_parts(reports.distinct())
    return _append_and_read_batch(
        attempts,
        TenantPartitionedLog(folder / "attempts", attempts.schema, "json"),
        batch_id,
    )


def log_timings(
    receipts: DataFrame, reports: DataFrame, folder: Folder, batch_id: str = "0"
) -> DataFrame:
    """Merge receipts with their reports and append them to a per-tenant JSON log."""
    timings = ingest_log.compute_ingest_timings(receipts, reports)
    return _append_and_read_batch(
        timings,
        TenantPartitionedLog(folder / "timings", timings.schema, "json"),
        batch_id,
    )


def log_rejected_requests(
    uploads: DataFrame,
    posts: DataFrame,
    profiles: DataFrame,
    folder: Folder,
    batch_id: str = "0",
) -> DataFrame:
    """Log every request rejected by either endpoint."""
    rejected_df = accounts.admit_all_requests(uploads, posts, profiles).where(
        ~is_accepted()
    )
    return _append_and_read_batch(
        rejected_df, BatchLog(folder / "refusals", rejected_df.schema), batch_id
    )


def finalize_tenant_usage(
    uploads: DataFrame,
    posts: DataFrame,
    profiles: DataFrame,
    folder: Folder,
    batch_id: str = "0",
) -> DataFrame:
    """Compute per-tenant usage and save each channel's counters as JSON keyed by tenant."""
    decisions = accounts.admit_all_requests(uploads, posts, profiles)
    decisions = _append_and_read_batch(
        decisions, BatchLog(folder / "verdicts", decisions.schema), batch_id
    )
    usage = accounts.usage(decisions, profiles)
    usage = _append_and_read_batch(
        usage, BatchLog(folder / "usage", usage.schema), batch_id
    )
    write_keyed_json(
        accounts.build_closing_counters(usage),
        "tenant_id",
        folder / "counters",
        batch_id,
    )
    return usage


def _append_and_read_batch(df: DataFrame, log: BatchLog, batch_id: str) -> DataFrame:
    log.append(df, batch_id)
    return log.read(batch_id)

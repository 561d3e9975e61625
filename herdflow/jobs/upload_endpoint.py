"""Upload endpoint: run admission checks, stage accepted files and track quota usage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.aggregates import total
from herdflow.functions.names import staged_name
from herdflow.operators.admission import (
    VERDICT_SCHEMA,
    admit_uploads,
    is_accepted,
    with_saved_counters,
)
from herdflow.operators.skew import skew_join
from herdflow.session import run_concurrently
from herdflow.sources.logs import BatchLog, SnapshotTable, TenantPartitionedLog
from herdflow.sources.staging import Staging

RECEIPTS_SCHEMA = """
    tenant_id string, receive_ns bigint, upload_id bigint, staged_name string,
    file_received_size bigint"""

# ``uploaded_files_number`` counts files that are never released. ``pending_releases`` holds the
# release times of the other files that are still staged.
COUNTERS_SCHEMA = """
    tenant_id string, uploaded_files_number bigint, uploaded_data_size bigint,
    pending_releases array<bigint>"""


class UploadEndpoint:
    """Processes upload requests in batches, persisting each tenant's counters between batches."""

    def __init__(self, folder: Folder, staging: Staging):
        self.verdicts = BatchLog(
            folder / "verdicts", f"{VERDICT_SCHEMA}, extension string, release bigint"
        )
        self.receipts = TenantPartitionedLog(
            folder / "receipts", RECEIPTS_SCHEMA, "json"
        )
        self.counters = SnapshotTable(folder / "counters", COUNTERS_SCHEMA)
        self._staging = staging

    def admit(
        self, uploads: DataFrame, profiles: DataFrame, batch_id: str = "0"
    ) -> DataFrame:
        """Accept or reject each request in a batch and return the verdicts.

        Batch IDs must sort in processing order. Reruns are idempotent: retrying an interrupted
        batch completes the remaining steps without double-counting quota usage.
        """
        opening_counters = with_saved_counters(
            profiles, self.counters.read(before=batch_id)
        )
        if not self.verdicts.has(batch_id):
            self.verdicts.append(admit_uploads(uploads, opening_counters), batch_id)
        verdicts = self.verdicts.read(batch_id).withColumnsRenamed(
            {"request_id": "upload_id", "at": "receive_ns", "size_bytes": "file_size"}
        )
        verdicts = verdicts.withColumn(
            "staged_name", F.when(is_accepted(), staged_name())
        )
        accepted = verdicts.where(is_accepted())
        run_concurrently(
            uploads.sparkSession,
            partial(self._stage, accepted, uploads, batch_id),
            partial(
                self.counters.write,
                _compute_closing_counters(accepted, opening_counters),
                batch_id,
            ),
        )
        return verdicts.select(
            "upload_id",
            "tenant_id",
            "extension",
            "file_size",
            "verdict",
            "status",
            "staged_name",
        )

    def _stage(self, accepted: DataFrame, uploads: DataFrame, batch_id: str) -> None:
        """Stage the accepted files. Receipts are written last, so they act as a commit marker."""
        if not self.receipts.has(batch_id):
            self._staging.put(
                uploads.select("upload_id", "content").join(accepted, "upload_id")
            )
            receipts = accepted.withColumnRenamed("file_size", "file_received_size")
            self.receipts.append(receipts, batch_id)


def _compute_closing_counters(
    accepted: DataFrame, opening_counters: DataFrame
) -> DataFrame:
    batch_end_ns = F.coalesce(
        accepted.select(F.max("receive_ns")).scalar(), F.lit(-(2**63))
    )
    batch_usage = accepted.groupBy("tenant_id").agg(
        F.count_if(F.isnull("release")).alias("files"),
        total("file_size").alias("bytes"),
    )
    # Only tenants with a file limit need pending releases tracked, and the limit bounds the list.
    capped_tenants = opening_counters.where(F.isnotnull("max_files_number"))
    pending_releases = (
        skew_join(
            accepted, capped_tenants.select("tenant_id"), ["tenant_id"], ["upload_id"]
        )
        .select("tenant_id", "release")
        .union(capped_tenants.select("tenant_id", F.explode("pending_releases")))
        .where(F.col("release") > batch_end_ns)
        .groupBy("tenant_id")
        .agg(F.sort_array(F.collect_list("release")).alias("releases"))
    )
    return (
        opening_counters.join(batch_usage, "tenant_id", "left")
        .join(pending_releases, "tenant_id", "left")
        .selectExpr(
            "tenant_id",
            "zeroifnull(uploaded_files_number) + zeroifnull(files) AS uploaded_files_number",
            "zeroifnull(uploaded_data_size) + zeroifnull(bytes) AS uploaded_data_size",
            "coalesce(releases, array()) AS pending_releases",
        )
    )

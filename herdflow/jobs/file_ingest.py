"""End-to-end file ingestion, from upload requests to tenant tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.jobs.upload_endpoint import UploadEndpoint
from herdflow.operators.accounts import join_totals_to_profiles, aggregate_requests
from herdflow.operators.wrangling import Wrangling
from herdflow.sources.staging import Staging
from herdflow.sources.tenant_store import TenantStore
from herdflow.streaming.runner import await_queries
from herdflow.streaming.staged_files import StagingManager


class FileIngest:
    """Runs admission checks on uploads, then stages, loads and reports on the accepted files."""

    def __init__(self, folder: Folder, wranglers: Wrangling = Wrangling()):
        self.staging = Staging(folder / "staging")
        self.store = TenantStore(folder / "store", wranglers)
        self.endpoint = UploadEndpoint(folder / "endpoint", self.staging)
        self.manager = StagingManager(folder / "manager", self.staging, self.store)

    def run(self, uploads: DataFrame, profiles: DataFrame, batch_id: str = "0") -> None:
        """Process a batch of requests end to end. Rerun the same batch after an interruption."""
        self.endpoint.admit(uploads, profiles, batch_id)
        await_queries(self.manager.start(profiles))

    def totals(self, profiles: DataFrame) -> DataFrame:
        """Return requested, accepted, loaded and stored totals per profile from the output tables."""
        request_totals = aggregate_requests(self.endpoint.verdicts.read())
        load_totals = (
            self.manager.reports.read()
            .groupBy("tenant_id")
            .agg(
                F.count_if(F.col("outcome") == "no_loader").alias(
                    "files_without_loader"
                ),
                *[
                    F.sum(c).alias(c)
                    for c in ("rows_total", "rows_ingested", "rows_failed")
                ],
            )
        )
        totals = join_totals_to_profiles(
            profiles, request_totals, load_totals, self.store.sizes()
        )
        return totals.withColumnRenamed("accepted", "accepted_files")

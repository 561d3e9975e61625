"""Per-tenant keyed tables and a quarantine table for rejected records."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder, materialize
from herdflow.functions.clock import MILLISECOND, period_start
from herdflow.functions.names import (
    DATA_TOPIC_SUFFIX,
    tenant_folder_name,
    extract_topic_tenant,
)
from herdflow.operators.keyed import last_per_key
from herdflow.operators.wrangling import Wrangling
from herdflow.schemas import LINEAGE_COLUMN_TYPES, DATASETS, SENSOR, Dataset
from herdflow.session import cached, leaves_cores_idle, run_concurrently
from herdflow.sources.logs import BatchLog, TenantPartitionedLog

QUARANTINE_SCHEMA = """
    tenant_id string, origin string, source string, source_id bigint, line_no bigint,
    received_at timestamp, reject_reason string, reject_field string, payload binary"""


class Quarantine(BatchLog):
    """A log of rejected lines and messages, with their raw payload, source and reject reason."""

    def __init__(self, folder: Folder):
        super().__init__(folder, QUARANTINE_SCHEMA, compacting=True)
        # Unrouted messages have no tenant id, so fall back to the tenant in the topic name, if any.
        self.owner = F.coalesce(
            "tenant_id", extract_topic_tenant(DATA_TOPIC_SUFFIX, "source")
        )

    def add(
        self, records_df: DataFrame, batch: str, refused: DataFrame | None = None
    ) -> None:
        """Append the rejected records, plus any input rejected before decoding (``refused``)."""
        rejected_df = records_df.where(F.isnotnull("reject_reason")).select(
            self.schema.names
        )
        if refused is not None:
            rejected_df = rejected_df.union(refused.select(self.schema.names))
        self.append(rejected_df, batch)


class TenantStore:
    """One table per dataset and tenant, with last-write-wins semantics per key.

    Tables are merge-on-read: upserts append, and reads select the latest version of each key.
    Write cost is therefore independent of table size, writes can't corrupt existing rows, and
    batches can be loaded in any order. Each tenant's wranglers are applied before loading.

    Sensor files are sorted by time to enable data skipping for time range queries. Partitioning by
    date would do the same, but would create many more small files across the many small tenants.
    """

    def __init__(self, folder: Folder, wranglers: Wrangling = Wrangling()):
        self.folder = folder
        self.quarantine = Quarantine(folder / "quarantine")
        self._wrangling = wranglers
        self.tables = {
            dataset.name: _table(folder / dataset.name, dataset) for dataset in DATASETS
        }

    def load(
        self,
        records_df: DataFrame,
        batch: str,
        *datasets: Dataset,
        refused: DataFrame | None = None,
    ) -> None:
        """Upsert valid records; quarantine the rest and ``refused``. The input should be cached."""
        valid_df = self._wrangling.apply(records_df.where(F.isnull("reject_reason")))
        upserts = [
            partial(
                self.upsert,
                dataset,
                valid_df.where(F.col("dataset") == dataset.name),
                batch,
            )
            for dataset in datasets
        ]
        write_quarantine = partial(self.quarantine.add, records_df, batch, refused)
        run_concurrently(records_df.sparkSession, write_quarantine, *upserts)

    def bulk_load(self, records_df: DataFrame, batch: str, *datasets: Dataset) -> None:
        """Like ``load``, but evaluate the input only once, caching it only if it is small."""
        if leaves_cores_idle(records_df):
            with cached(records_df):
                self.load(records_df, batch, *datasets)
        elif self._wrangling.wranglers:
            self.load(materialize(records_df, "records"), batch, *datasets)
        else:
            self._load_in_one_write(records_df, batch, *datasets)

    def upsert(self, dataset: Dataset, df: DataFrame, batch: str) -> None:
        """Upsert rows that have the dataset's columns and those in ``LINEAGE_COLUMN_TYPES``."""
        self.tables[dataset.name].append(with_stored_key(df, dataset), batch)

    def versions(self, dataset: Dataset, tenant_id: str | None = None) -> DataFrame:
        """Return all row versions, including superseded ones."""
        table = self.tables[dataset.name]
        return table.read() if tenant_id is None else table.read_tenant(tenant_id)

    def read(
        self, dataset: Dataset, *aggs: Column, tenant_id: str | None = None
    ) -> DataFrame:
        """Return the latest row for each key, with any ``aggs`` computed over all its versions.

        Files and messages take precedence over rows whose origin is ``stored``. Otherwise the
        latest arrival wins, with ties going to messages over files.
        """
        order_by = [F.col("origin") != "stored", *LINEAGE_COLUMN_TYPES]
        key = ["tenant_id", *dataset.key]
        return last_per_key(self.versions(dataset, tenant_id), key, order_by, *aggs)

    def readings(self, tenant_id: str | None = None) -> DataFrame:
        """Return the current sensor readings in the schema that downstream analyses expect."""
        return self.read(SENSOR, tenant_id=tenant_id).select(
            F.xxhash64("tenant_id", *SENSOR.key).alias("reading_id"),
            "tenant_id",
            *SENSOR.columns,
            F.col("received_at").alias("arrived_at"),
        )

    def sizes(self) -> DataFrame:
        """Count each tenant's distinct keys across all datasets as ``rows_stored``."""
        key_dfs = [
            self.versions(d).select("tenant_id", *d.key).distinct() for d in DATASETS
        ]
        tenant_ids_df = reduce(
            DataFrame.union, [df.select("tenant_id") for df in key_dfs]
        )
        return tenant_ids_df.groupBy("tenant_id").agg(F.count("*").alias("rows_stored"))

    def compact_into(self, target: "TenantStore") -> None:
        """Copy the current rows to another store, omitting superseded versions."""
        for dataset in DATASETS:
            target.upsert(dataset, self.read(dataset), "compacted")

    def _load_in_one_write(
        self, records_df: DataFrame, batch: str, *datasets: Dataset
    ) -> None:
        """Write one partition per table and one for the quarantine, then commit each to its log."""
        logs = [self.quarantine, *(self.tables[dataset.name] for dataset in datasets)]
        columns = dict.fromkeys(name for log in logs for name in log.schema.names)
        df = reduce(with_stored_key, datasets, records_df).select(*columns, "dataset")
        is_valid = F.isnull("reject_reason")
        partition_by = {
            "table": F.when(is_valid, F.col("dataset")).otherwise("quarantine"),
            "tenant": F.when(
                is_valid, tenant_folder_name(F.col("tenant_id"))
            ).otherwise("any"),
        }
        sort_by = [
            name for dataset in datasets for name in _timestamp_key_columns(dataset)
        ]
        temp_folder = self.folder.fresh_child("_pending")
        batch_folder = BatchLog(
            temp_folder, df.schema, partition_by=partition_by, sort_by=sort_by
        ).append(df, batch)
        self.quarantine.adopt(
            (batch_folder / "table=quarantine" / "tenant=any").create(), batch
        )
        for dataset in datasets:
            self.tables[dataset.name].adopt(
                (batch_folder / f"table={dataset.name}").create(), batch
            )
        temp_folder.remove()


def with_stored_key(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Truncate timestamp key columns to milliseconds, the precision of stored keys."""
    return df.withColumns(
        {
            name: period_start(name, MILLISECOND)
            for name in _timestamp_key_columns(dataset)
        }
    )


def _timestamp_key_columns(dataset: Dataset) -> list[str]:
    timestamp_columns = {
        field.column for field in dataset.fields if field.data_type == "timestamp"
    }
    return [name for name in dataset.key if name in timestamp_columns]


def _table(folder: Folder, dataset: Dataset) -> TenantPartitionedLog:
    field_types = {field.column: field.data_type for field in dataset.fields}
    column_types = {"tenant_id": "string", **field_types, **LINEAGE_COLUMN_TYPES}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return TenantPartitionedLog(
        folder, schema, compacting=True, sort_by=_timestamp_key_columns(dataset)
    )

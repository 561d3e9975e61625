"""Purge the data of tenants that have been removed from the platform."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder, materialize
from herdflow.functions.aggregates import total
from herdflow.operators.skew import skew_join
from herdflow.session import run_concurrently
from herdflow.sources.logs import BatchLog, TenantPartitionedLog


def write_partitioned_by_tenant(
    datasets: Mapping[str, DataFrame], folder: Folder
) -> dict[str, TenantPartitionedLog]:
    """Write each dataset unchanged to a table partitioned by tenant."""
    tables = {
        name: TenantPartitionedLog(folder / name, df.schema)
        for name, df in datasets.items()
    }
    write_tasks = [
        partial(tables[name].append, df, "0") for name, df in datasets.items()
    ]
    run_concurrently(folder.spark, *write_tasks)
    return tables


def purge_removed_tenants(
    tables: Mapping[str, TenantPartitionedLog], profiles: DataFrame
) -> DataFrame:
    """Delete partitions of tenants without a profile and return before/after row counts per tenant.

    Files of active tenants are not rewritten. The tables must have been created by this run;
    for other tables, ``find_orphaned_folders`` lists the folders their owner has to delete.
    """
    owner_cols = {name: table.owner for name, table in tables.items()}
    counts_before = materialize(
        _count_rows_by_tenant(tables, owner_cols, "rows_before"), "sizes"
    )
    delete_tasks = [
        partial(table.folder.remove_subfolders, find_orphaned_folders(table, profiles))
        for table in tables.values()
    ]
    run_concurrently(profiles.sparkSession, *delete_tasks)
    return _build_purge_report(
        counts_before, _count_rows_by_tenant(tables, owner_cols, "rows_after"), profiles
    )


def purge_logs(
    logs: Mapping[str, BatchLog], owner_cols: Mapping[str, Column], profiles: DataFrame
) -> DataFrame:
    """Like ``purge_removed_tenants``, but for multi-tenant logs, each with its own owner column.

    Only batches containing a removed tenant's rows are rewritten. The logs must have been created
    by this run; otherwise their old files would remain on disk.
    """
    for log in logs.values():
        log.folder.require_own()
    counts_before = materialize(
        _count_rows_by_tenant(logs, owner_cols, "rows_before"), "sizes"
    )
    orphaned = counts_before.where(F.isnotnull("tenant_id")).join(
        profiles, "tenant_id", "left_anti"
    )
    affected_batches = dict(
        orphaned.groupBy("dataset").agg(F.collect_set("batch")).collect()
    )
    purge_tasks = [
        partial(
            purge_log, log, owner_cols[name], profiles, affected_batches.get(name, [])
        )
        for name, log in logs.items()
    ]
    run_concurrently(profiles.sparkSession, *purge_tasks)
    return _build_purge_report(
        counts_before, _count_rows_by_tenant(logs, owner_cols, "rows_after"), profiles
    )


def purge_log(
    log: BatchLog,
    owner_col: Column,
    profiles: DataFrame,
    batch_ids: Sequence[str] | None = None,
) -> None:
    """Rewrite a multi-tenant log, or only ``batch_ids``, dropping tenants without a profile.

    Rows with a null ``owner_col`` are kept. The old files are deleted if this run created the log.
    """

    def drop_orphaned_rows(df: DataFrame) -> DataFrame:
        active_tenants = profiles.select(
            F.col("tenant_id").alias("_owner"), F.lit(True).alias("_present")
        )
        with_owner = df.withColumn("_owner", owner_col)
        joined = skew_join(
            with_owner, active_tenants.distinct(), ["_owner"], log.schema.names, "left"
        )
        return joined.where("_present OR _owner IS NULL")

    if not log.rewrite(
        log.batches() if batch_ids is None else batch_ids, drop_orphaned_rows
    ):
        raise OSError(f"{log.folder.path} was compacted during the purge; run it again")


def find_orphaned_folders(
    table: TenantPartitionedLog, profiles: DataFrame
) -> DataFrame:
    """Return the partition folders whose tenant has no profile, relative to the table root."""
    partitions = (
        table.labelled()
        .groupBy("batch", "tenant")
        .agg(F.max(table.owner).alias("tenant_id"))
    )
    orphaned = partitions.where(F.isnotnull("tenant_id")).join(
        profiles, "tenant_id", "left_anti"
    )
    return orphaned.select(
        F.format_string("batch=%s/tenant=%s", "batch", "tenant").alias("folder")
    )


def _count_rows_by_tenant(
    logs: Mapping[str, BatchLog], owner_cols: Mapping[str, Column], count_col: str
) -> DataFrame:
    dfs = [
        log.labelled().select(F.lit(name), "batch", owner_cols[name])
        for name, log in logs.items()
    ]
    combined = reduce(DataFrame.union, dfs).toDF("dataset", "batch", "tenant_id")
    return combined.groupBy(combined.columns).agg(F.count("*").alias(count_col))


def _build_purge_report(
    counts_before: DataFrame, counts_after: DataFrame, profiles: DataFrame
) -> DataFrame:
    active_tenants = profiles.select("tenant_id", F.lit(True).alias("present"))
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("dataset", "tenant_id")
        .agg(*[total(name).alias(name) for name in ("rows_before", "rows_after")])
        .join(active_tenants, "tenant_id", "left")
        .select(
            "dataset",
            "tenant_id",
            (F.isnotnull("tenant_id") & F.isnull("present")).alias("removed"),
            "rows_before",
            "rows_after",
        )
    )

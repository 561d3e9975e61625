"""Tables written in batches and stored as plain partitioned Parquet or JSON folders.

Each batch is written to a temporary folder and committed by renaming it to ``batch=<label>``.
Commits are therefore atomic for readers, and idempotent when a job is restarted.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdflow.folders import Folder, foreach_arrow_partition
from herdflow.functions.names import tenant_folder_name
from herdflow.functions.text_formats import LOSSLESS_JSON_OPTIONS, to_json_payload
from herdflow.operators.keyed import last_per_key
from herdflow.session import (
    get_parallelism,
    leaves_cores_idle,
    parallel_listing_config,
    unless_chosen,
)
from herdflow.sources.partition_tasks import write_partitions
from herdflow.sources.tables import file_stream_reader

COMPACTED_AT_ONCE = 16
_LEVEL, _REPLACES = ".compacted", "_replaces"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# In text format, each row is a complete document and is written to its own file.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": LOSSLESS_JSON_OPTIONS,
    "text": {"maxRecordsPerFile": "1"},
}


class BatchLog:
    """An append-only table of labelled batches, created if it does not exist.

    With ``compacting``, every ``COMPACTED_AT_ONCE`` batches at one level are merged into one at the
    next, which limits the file count in long runs. A compacting log can't be read as a stream.
    Each file is sorted by ``sort_by`` to enable data skipping on those columns.
    The values of ``partition_by`` must be safe to use in folder names.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        file_format: str = "parquet",
        partition_by: dict[str, Column] | None = None,
        compacting: bool = False,
        sort_by: Sequence[str] = (),
    ):
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self._partition_by = partition_by or {}
        self._sort_by = sort_by
        self._compacting = compacting
        self._compaction = Lock()

    def batches(self) -> list[str]:
        """Return the sorted labels of all batches that have not been superseded."""
        stored_batches = self._stored()
        return sorted(stored_batches - self._replaced_by(stored_batches))

    def has(self, batch: str) -> bool:
        if self._batch_folder(batch).exists():
            return True
        return self._compacting and batch in self._replaced_by(self._stored())

    def next_label(self) -> str:
        """Return the next sequential label, based on the existing batches."""
        batch_numbers = (int(batch.partition(_LEVEL)[0]) for batch in self.batches())
        return f"{max(batch_numbers, default=-1) + 1:010d}"

    def append(self, df: DataFrame, batch: str) -> Folder | None:
        """Append ``df`` as a batch and return its folder, or None if the label already exists.

        ``df`` is evaluated either way, because a stateful stream commits its state only when
        its batch is consumed.
        """
        return self.adopt(self._write_aside(df), batch)

    def adopt(self, temp_folder: Folder, batch: str) -> Folder | None:
        """Like ``append``, but commit files that this run already wrote in the log's layout."""
        if self._compacting and not self.has(batch):
            with self._compaction:
                self._compact()
        if self.has(batch):
            temp_folder.remove()
            return None
        return temp_folder.move_to(self._batch_folder(batch))

    def rewrite(
        self, batches: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Merge ``batches`` into one, applying ``transform`` to their ``labelled`` rows.

        The new batch has a manifest of the batches it supersedes, so a single rename commits the
        rewrite. Their folders are deleted if this run created the log, and ignored otherwise.
        Return False and change nothing if a concurrent writer has already replaced one of them.
        """
        if batches:
            temp_folder = self._write_aside(transform(self._scan(batches)))
            superseded = sorted({*batches, *self._replaced_by(batches)})
            temp_folder.write_file(_REPLACES, "\n".join(superseded).encode())
            if not set(batches).issubset(self.batches()):
                temp_folder.remove()
                return False
            latest_label = max(batches).partition(_LEVEL)[0]
            level = 1 + max(map(_compaction_level, batches))
            temp_folder.move_to(self._batch_folder(f"{latest_label}{_LEVEL}{level}"))
        for batch in (
            self._stored().difference(self.batches()) if self.folder.own else ()
        ):
            self._batch_folder(batch).remove()
        return True

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        return self._scan(self.batches() if batch is None else [batch]).select(
            *self.schema.names
        )

    def labelled(self) -> DataFrame:
        """Read all rows, including the ``batch`` and partition columns."""
        return self._scan(self.batches())

    def stream(self) -> DataFrame:
        """Read the log as a stream, splitting any backlog into micro-batches of bounded size.

        A batch may span micro-batches. Jobs that depend on row order need an ``OrderedBatchLog``.
        """
        spark = self.folder.spark
        reader = file_stream_reader(spark).format(self._format)
        with unless_chosen(spark, parallel_listing_config(spark)):
            return reader.load(
                self.folder.path, schema=self.schema, recursiveFileLookup=True
            )

    def _compact(self) -> None:
        for level in count():
            level_batches = [
                batch for batch in self.batches() if _compaction_level(batch) == level
            ]
            if len(level_batches) < COMPACTED_AT_ONCE:
                return
            self.rewrite(level_batches, self._compacted)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _write_aside(self, df: DataFrame) -> Folder:
        temp_folder = self.folder.fresh_child("_pending")
        df = self._arranged(df)
        if sort_columns := [*self._partition_by, *self._sort_by]:
            df = df.sortWithinPartitions(*sort_columns)
        if (
            self._partition_by
            and self._format != "text"
            and temp_folder.uri.startswith("file:")
        ):
            self._write_partitions(df, temp_folder)
        else:
            writer = df.write.partitionBy(list(self._partition_by))
            options = _WRITE_OPTIONS[self._format]
            writer.format(self._format).options(**options).mode("append").save(
                temp_folder.path
            )
        return temp_folder

    def _write_partitions(self, df: DataFrame, temp_folder: Folder) -> None:
        """Write sorted rows as Hive-style partitions, avoiding Spark's per-folder write overhead.

        On a mounted file system Spark's writer starts a subprocess for every folder and file, and
        the driver then moves them one by one. Here, renaming the batch folder is the only commit.
        """
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.ifnull(df[name].cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self._partition_by
        ]
        data_columns = self.schema.names
        if self._format == "json":
            data_columns = [
                F.concat(to_json_payload(*data_columns), F.lit(b"\n")).alias("line")
            ]
        output_df = df.select(
            F.concat_ws("/", *path_segments).alias("_folder"), *data_columns
        )
        foreach_arrow_partition(
            output_df, partial(write_partitions, temp_folder.uri, self._format)
        )

    def _stored(self) -> set[str]:
        names = self.folder.names()
        return {
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        }

    def _replaced_by(self, batches: Iterable[str]) -> set[str]:
        manifests = (
            self._batch_folder(batch).read_file(_REPLACES)
            for batch in batches
            if _compaction_level(batch)
        )
        return {label for manifest in manifests for label in manifest.decode().split()}

    def _batch_folder(self, batch: str) -> Folder:
        if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
            raise ValueError(
                f"a batch label may hold only letters, digits and ._-: {batch!r}"
            )
        return self.folder / f"batch={batch}"

    def _scan(self, batches: Sequence[str], partition: str | None = None) -> DataFrame:
        spark = self.folder.spark
        schema = StructType(list(self.schema))
        for name in ("batch", *self._partition_by):
            schema.add(name, "string")
        folders = [self._batch_folder(batch) for batch in batches]
        if partition:
            folders = [
                folder / partition
                for folder in folders
                if (folder / partition).exists()
            ]
        reader = (
            spark.read.format(self._format)
            .schema(schema)
            .option("basePath", self.folder.path)
        )
        with unless_chosen(spark, parallel_listing_config(spark)):
            return reader.load([folder.path for folder in folders])

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to write few files per partition, splitting skewed ones across tasks.

        Spark's rebalance hint does this by size, so it would send a small batch to a single task.
        Small batches are range-partitioned instead, at the cost of being evaluated twice.
        """
        df = df.select(*self.schema.names)
        if not self._partition_by:
            return df
        df = df.withColumns(self._partition_by)
        if leaves_cores_idle(df):
            range_keys = [*self._partition_by, F.hash(*self.schema.names)]
            return df.repartitionByRange(get_parallelism(df.sparkSession), *range_keys)
        return df.hint("rebalance", *self._partition_by)


class OrderedBatchLog(BatchLog):
    """A log streamed in batch order, then by ``order_by``, wherever micro-batch boundaries fall.

    Spark processes files in order of modification time. Each batch is therefore range-partitioned
    on ``order_by``, and the writer sets the files' modification times in that order.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, order_by: Sequence[str] = ()
    ):
        super().__init__(folder, schema)
        self._order = order_by

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = super()._arranged(df)
        return df.repartitionByRange(*self._order) if self._order else df

    def _write_aside(self, df: DataFrame) -> Folder:
        temp_folder = super()._write_aside(df)
        temp_folder.touch_in_order()
        return temp_folder


class TenantPartitionedLog(BatchLog):
    """A log partitioned by ``tenant_column``, which defaults to ``tenant_id``.

    Each tenant's data is subpartitioned by the columns in ``within``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        file_format: str = "parquet",
        tenant_column: Column | None = None,
        within: dict[str, Column] | None = None,
        compacting: bool = False,
        sort_by: Sequence[str] = (),
    ):
        self.owner = F.col("tenant_id") if tenant_column is None else tenant_column
        partition_by = {"tenant": tenant_folder_name(self.owner), **(within or {})}
        super().__init__(folder, schema, file_format, partition_by, compacting, sort_by)

    def read_tenant(self, tenant_id: str) -> DataFrame:
        """Read one tenant's rows without listing other tenants' partitions."""
        (name,) = (
            self.folder.spark.range(1)
            .select(tenant_folder_name(F.lit(tenant_id)))
            .first()
        )
        return self._scan(self.batches(), f"tenant={name}").select(*self.schema.names)


class UpsertLog(BatchLog):
    """A log whose batches upsert rows by key. Labels must sort in batch order."""

    def __init__(self, folder: Folder, schema: StructType | str, key: Sequence[str]):
        super().__init__(folder, schema, compacting=True)
        self._key = key

    def current(self) -> DataFrame:
        """Return the latest row for each key. Keys must be unique within a batch."""
        batches = self.batches()
        return (
            self.read(batches[0])
            if len(batches) == 1
            else self._compacted(self.labelled())
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._key, ["batch"]).select(*self.schema.names)


class SnapshotTable:
    """A table in which each batch is a full snapshot. Labels must sort in batch order.

    Of the snapshots written by this instance, only the latest ``KEPT`` are retained.
    """

    KEPT = 3

    def __init__(self, folder: Folder, schema: StructType | str):
        self._log = BatchLog(folder, schema)
        self.schema = self._log.schema
        self._written: list[Folder] = []

    def versions(self) -> DataFrame:
        """Read all retained snapshots, including the ``batch`` column."""
        return self._log.labelled()

    def write(self, df: DataFrame, batch: str | None = None) -> None:
        if batch_folder := self._log.append(df, batch or self._log.next_label()):
            self._written.append(batch_folder)
        while len(self._written) > self.KEPT:
            self._written.pop(0).remove()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, preceding batch ``before`` if given. Empty if there is none."""
        versions = [
            batch for batch in self._log.batches() if before is None or batch < before
        ]
        return (
            self._log.read(versions[-1])
            if versions
            else self._log.read().where(F.lit(False))
        )


def _compaction_level(batch: str) -> int:
    """Return the number of times a batch's rows have been rewritten."""
    return int(batch.partition(_LEVEL)[2] or 0)

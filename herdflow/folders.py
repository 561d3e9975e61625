"""Folder operations on any file system that Spark supports."""

import posixpath
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow import file_tasks
from herdflow.session import get_parallelism, get_shared_path

FILE_LISTING_SCHEMA = "path string, length bigint"


@dataclass(frozen=True)
class Folder:
    """A folder path bound to a Spark session. ``folder / "name"`` returns a subfolder.

    Nothing is ever deleted from a caller-supplied folder. Only folders that this run created
    through ``fresh`` or ``fresh_child`` have ``own`` set, and only those allow deletion.
    """

    spark: SparkSession
    path: str
    own: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create an empty folder inside the cluster's shared folder."""
        return (cls(spark, get_shared_path(spark)) / "herdflow").fresh_child(prefix)

    def fresh_child(self, prefix: str) -> "Folder":
        return replace(self / f"{prefix}-{uuid.uuid4().hex}", own=True).create()

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"not a folder name: {name!r}")
        return replace(self, path=posixpath.join(self.path, name))

    @property
    def uri(self) -> str:
        fs, path = self._located()
        return fs.makeQualified(path).toUri().toASCIIString()

    def create(self) -> "Folder":
        fs, path = self._located()
        fs.mkdirs(path)
        return self

    def exists(self) -> bool:
        fs, path = self._located()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        fs, path = self._located()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to a temporary path and rename it once it is complete."""
        temp_file = self / f".{uuid.uuid4().hex}"
        fs, path = temp_file._located()
        with closing(fs.create(path)) as file:
            file.write(content)
        temp_file.move_to(self / name)

    def read_file(self, name: str) -> bytes:
        fs, path = (self / name)._located()
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes())

    def touch_in_order(self) -> None:
        """Set increasing modification times on one Spark job's files, in part-number order."""
        mtime_ms = 0
        for name in sorted(self.names(), key=len):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            fs, path = (self / name)._located()
            fs.setTimes(path, mtime_ms, -1)

    def files(self) -> DataFrame:
        """Recursively list the relative ``path`` and ``length`` of every non-hidden file.

        A single task lists the top-level entries, which are then traversed in parallel.
        """
        root_df = self.spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
        entries_df = root_df.mapInArrow(
            partial(file_tasks.list_entries, self.uri), "path string"
        )
        partitioned_df = entries_df.repartition(get_parallelism(self.spark), "path")
        return partitioned_df.mapInArrow(
            partial(file_tasks.find_files, self.uri), FILE_LISTING_SCHEMA
        )

    def move_to(self, target: "Folder") -> "Folder":
        """Rename the folder, so that all its files appear at ``target`` atomically."""
        fs, path = self._located()
        if target.exists() or not fs.rename(path, target._located()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return replace(target, own=self.own)

    def remove(self) -> None:
        self.require_own()
        fs, path = self._located()
        fs.delete(path, True)

    def remove_subfolders(self, subfolders: DataFrame) -> None:
        """Delete subfolders on the executors, given a single column of relative paths."""
        self.require_own()
        paths_df = subfolders.toDF("path").repartition(
            get_parallelism(self.spark), "path"
        )
        foreach_arrow_partition(paths_df, partial(file_tasks.remove_folders, self.uri))

    def require_own(self) -> None:
        if not self.own:
            raise PermissionError(
                f"{self.path} was not created by this run, so nothing is removed"
            )

    def _located(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def foreach_arrow_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Pass every partition's Arrow batches to ``action``, which must be idempotent."""

    def process_partition(batches):
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates the lineage, prevents recomputation after an executor is lost, and gives the
    optimizer accurate size statistics.
    """
    return _written(df, Folder.fresh(df.sparkSession, prefix))


class IterationCheckpoint:
    """Checkpoint loop state like ``materialize``, retaining only the latest version."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._table: Folder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete the previous checkpoint, which ``df`` may depend on."""
        folder = Folder.fresh(df.sparkSession, self._purpose)
        checkpoint_df = _written(df, folder)
        if self._table:
            self._table.remove()
        self._table = folder
        return checkpoint_df


def _written(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)

"""Write the files of a partitioned table directly from Spark tasks."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from herdflow.file_tasks import created
from herdflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


def write_partitions(
    root_uri: str, file_format: str, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write one file per partition. Rows must be sorted by the partition path in the first column.

    For ``json``, each row is a serialized line. A retried task overwrites its earlier output.
    """
    filesystem, root = FileSystem.from_uri(root_uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.{file_format}"
    write = _write_parquet if file_format == "parquet" else _write_lines
    for partition_path, slices in groupby(_split_by_partition(batches), itemgetter(0)):
        with created(filesystem, root, f"{partition_path}/{file_name}") as file:
            write(file, map(itemgetter(1), slices))


def _split_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded_paths = pc.run_end_encode(batch.column(0))
        data = batch.remove_column(0)
        bounds = pairwise([0, *encoded_paths.run_ends.to_pylist()])
        for partition_path, (start, end) in zip(
            encoded_paths.values.to_pylist(), bounds
        ):
            yield partition_path, data[start:end]


def _write_parquet(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(file, first_batch.schema, store_schema=False) as writer:
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)


def _write_lines(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in batches:
        file.write(b"".join(batch.column(0).to_pylist()))

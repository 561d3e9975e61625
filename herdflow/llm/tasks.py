"""Utilities for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from herdflow.folders import Folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64
SUMMED_COLUMNS = [f"sum_{i}" for i in range(16)]

_ship_lock = Lock()
_shipped_to: set[str] = set()


def whole_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, sanitizing the text with ``whole_text``."""
    return docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    batch_bytes: int = BATCH_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Batches:
    """Rebatch rows in order, ending each batch at the row that reaches ``batch_bytes``."""
    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        row_ends = np.cumsum(
            pc.binary_length(batch.column(column)).to_numpy() + np.int64(row_bytes)
        )
        start_row = consumed_bytes = 0
        while (
            last_row := np.searchsorted(row_ends, consumed_bytes + remaining_bytes)
        ) < len(row_ends):
            yield pa.concat_batches([*pending, batch[start_row : last_row + 1]])
            pending = []
            remaining_bytes = batch_bytes
            start_row = last_row + 1
            consumed_bytes = row_ends[last_row]
        if start_row < len(row_ends):
            pending.append(batch[start_row:])
            remaining_bytes -= row_ends[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, *text_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps arrays of non-null texts to one value per row."""
    ship_library(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): column for i, column in enumerate(columns)})
        results = [
            func(*sub_batch.columns) for sub_batch in rebatch_by_size([batch], column=0)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))(*map(whole_text, text_cols))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_vectors(
    df: DataFrame, vector_func: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``vector_func`` produces for each partition.

    Each task computes a partial sum and splits it into narrow rows for Spark to aggregate.
    No single task receives all the vectors, and only the total is collected to the driver.
    """
    shape = (-(-size // len(SUMMED_COLUMNS)), len(SUMMED_COLUMNS))

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(shape)
        for vector in vector_func(batches):
            partial_sum.ravel()[:size] += vector
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_sum[nonzero_rows].T], ["row", *SUMMED_COLUMNS]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in SUMMED_COLUMNS)])
    sums = (
        map_batches(df, sum_partition, schema)
        .groupBy("row")
        .sum(*SUMMED_COLUMNS)
        .toArrow()
    )
    total = np.zeros(shape)
    total[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
    return total.ravel()[:size]


def ship_library(spark: SparkSession) -> None:
    """Ship the library source once per application, so executors don't need it installed."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_to:
            return
        package = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = Folder.fresh(spark, "library")
        name = f"{package.name}-source.zip"
        folder.write_file(name, archive.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri)
        _shipped_to.add(spark.sparkContext.applicationId)

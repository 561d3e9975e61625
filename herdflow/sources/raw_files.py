"""Read tenant files of any size as raw bytes.

A small file becomes one row, and a large file one row per line-aligned split. The same expressions
then break both into lines, so file size does not affect parsing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdflow import file_tasks
from herdflow.folders import materialize
from herdflow.functions.clock import to_epoch_ns
from herdflow.functions.names import extension
from herdflow.functions.text_formats import split_lines
from herdflow.operators.files import LONG_FILE_BYTES
from herdflow.session import get_parallelism

PART_BYTES = LONG_FILE_BYTES


def read_files(spark: SparkSession, path: str, tenant_id: str) -> DataFrame:
    """Read a tenant's files as uploads received at modification time, splitting large files."""
    files_df = skip_large_file_content(
        spark.read.format("binaryFile").load(path), PART_BYTES
    )
    uploads_df = files_df.select(
        "path",
        F.xxhash64("path").alias("upload_id"),
        to_epoch_ns("modificationTime").alias("receive_ns"),
        F.lit(tenant_id).alias("tenant_id"),
        F.col("path").alias("file_name"),
        extension("path").alias("extension"),
        F.col("length").alias("file_size"),
        "content",
    )
    return split_large_files(uploads_df)


def skip_large_file_content(files_df: DataFrame, threshold_bytes: int) -> DataFrame:
    """Set ``content`` to null for large files in a ``binaryFile`` source, without reading them."""
    is_large = F.col("length") > threshold_bytes
    large_files_df = files_df.where(is_large).withColumn(
        "content", F.lit(None).cast("binary")
    )
    return files_df.where(~is_large).union(large_files_df)


def split_large_files(files_df: DataFrame) -> DataFrame:
    """Read files with null ``content`` from their ``path`` in parallel splits.

    Add the line offset ``lines_before`` to all rows. Splits get the file's first line as ``header``.
    """
    defaults = {
        "header": F.lit(None).cast("binary"),
        "lines_before": F.lit(0).cast("long"),
    }
    small_files_df = files_df.where(F.isnotnull("content")).withColumns(defaults)
    large_files_df = files_df.where(F.isnull("content")).drop("content")
    if not large_files_df.count():
        return small_files_df
    byte_offsets = F.explode(
        F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(PART_BYTES))
    )
    newline_count = F.array_size(split_lines(F.col("content"))) - 1
    line_counts_df = _read_parts(
        large_files_df.withColumn("start", byte_offsets)
    ).select(*large_files_df.columns, "start", newline_count.alias("lines"))
    line_offset = F.sum("lines").over(
        Window.partitionBy("path").orderBy("start")
    ) - F.col("lines")
    splits_df = materialize(
        line_counts_df.withColumn("lines_before", line_offset).drop("lines"),
        "file-parts",
    )
    return small_files_df.unionByName(
        _read_parts(splits_df).where(F.length("content") > 0).drop("start")
    )


def _read_parts(splits_df: DataFrame) -> DataFrame:
    schema = (
        StructType(list(splits_df.schema))
        .add("header", "binary")
        .add("content", "binary")
    )
    repartitioned_df = splits_df.repartition(
        get_parallelism(splits_df.sparkSession), "path", "start"
    )
    return repartitioned_df.mapInArrow(
        partial(file_tasks.read_parts, PART_BYTES), schema
    )

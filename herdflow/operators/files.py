"""Parse tenant files into records.

A file is a row of ``upload_id``, ``receive_ns``, ``tenant_id``, ``file_name``, ``extension``,
``file_size`` and ``content``, whether it comes from the uploads table or from the staging folder.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import from_epoch_ns
from herdflow.functions.names import extension
from herdflow.functions.text_formats import split_lines
from herdflow.operators.records import decode_lines, with_layout
from herdflow.operators.skew import skew_join, spread
from herdflow.schemas import Dataset, lineage_columns
from herdflow.session import leaves_cores_idle

LINES_PER_BLOCK = 1_000
LONG_FILE_BYTES = 16 << 20

LayoutFn = Callable[[DataFrame, Column], DataFrame]


def with_file_metadata(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``extension`` and its ``file_size`` in bytes."""
    return uploads.withColumns(
        {
            "extension": extension("file_name"),
            "file_size": F.octet_length("content").cast("long"),
        }
    )


def with_dataset(
    files: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    datasets = profiles.select("tenant_id", "dataset")
    return skew_join(files, datasets, ["tenant_id"], ["upload_id", "receive_ns"], how)


def has_loader(*datasets: Dataset) -> Column:
    """Check whether the file's ``dataset`` is one of ``datasets`` and supports its ``extension``."""
    conditions = [
        (F.col("dataset") == d.name) & F.col("extension").isin(*d.file_types)
        for d in datasets
    ]
    return reduce(or_, conditions).eqNullSafe(True)


def read_file_lines(files: DataFrame, *datasets: Dataset) -> DataFrame:
    """Explode files that have a loader into one ``payload`` row per line, keeping file metadata.

    ``line_no`` is 1-based, and ``layout`` gives the positions of the file's fields.
    """
    loadable = files.where(has_loader(*datasets))
    return explode_numbered_lines(
        loadable, lambda df, first_line: with_layout(df, first_line, *datasets)
    )


def explode_numbered_lines(files: DataFrame, layout_fn: LayoutFn) -> DataFrame:
    """Explode files into one row per line, with its ``payload`` and ``line_no``.

    ``layout_fn`` adds columns derived from the file's first line. A file may be split across
    several input rows, each with the file's ``header`` and its own ``lines_before`` offset.
    """
    chunk_defaults = {"header": F.lit(None).cast("binary"), "lines_before": F.lit(0)}
    chunks = (
        files if "lines_before" in files.columns else files.withColumns(chunk_defaults)
    )
    blocks = _split_into_balanced_blocks(chunks, layout_fn)
    line_offset = F.col("lines_before") + F.col("block").cast("long") * LINES_PER_BLOCK
    lines = blocks.select("*", F.posexplode("lines").alias("place", "payload"))
    numbered_lines = lines.withColumn("line_no", line_offset + F.col("place") + 1)
    return numbered_lines.drop("lines_before", "block", "lines", "place")


def parse_line_records(lines: DataFrame, *datasets: Dataset) -> DataFrame:
    """Decode each non-empty, non-header line into a record according to its ``dataset``.

    Only rejected records keep their ``payload``.
    """
    is_header = (F.col("line_no") == 1) & (F.col("extension") != "json")
    records = decode_lines(
        lines.where(~is_header & (F.col("payload") != "")), *datasets
    )
    rejected_line = F.when(
        F.isnotnull("reject_reason"), F.col("payload").cast("binary")
    )
    with_lineage = records.withColumns(
        {**file_lineage_columns(F.col("line_no")), "payload": rejected_line}
    )
    return with_lineage.drop(
        "file_name", "upload_id", "receive_ns", "release_ns", "file_size"
    )


def parse_file_records(files: DataFrame, *datasets: Dataset) -> DataFrame:
    return parse_line_records(read_file_lines(files, *datasets), *datasets)


def file_lineage_columns(line_no: Column) -> dict[str, Column]:
    """Return a file line's lineage columns for tenant tables and the quarantine."""
    lineage = lineage_columns(
        "file",
        received_at=from_epoch_ns(F.col("receive_ns")),
        received_nanos=F.pmod("receive_ns", 1000),
        source_id=F.col("upload_id"),
        line_no=line_no,
    )
    return {**lineage, "source": F.col("file_name")}


def parse_upload_records(
    uploads: DataFrame, profiles: DataFrame, *datasets: Dataset
) -> DataFrame:
    """Apply ``parse_file_records`` to uploads from the datasets' tenants, ignoring tenant limits."""
    return parse_file_records(
        with_dataset(with_file_metadata(uploads), profiles), *datasets
    )


def with_row_counts(
    files: DataFrame, records: DataFrame, file_key: str, *datasets: Dataset
) -> DataFrame:
    """Add each file's ``outcome`` and row counts. The counts are null for files without a loader."""
    counts = records.groupBy(file_key).agg(
        F.count("*").alias("rows_total"),
        F.count_if(F.isnull("reject_reason")).alias("rows_ingested"),
        F.count("reject_reason").alias("rows_failed"),
    )
    is_loadable = has_loader(*datasets)
    return (
        files.drop("content")
        .join(counts, file_key, "left")
        .withColumns(
            {
                name: F.when(is_loadable, F.zeroifnull(name))
                for name in counts.columns[1:]
            }
        )
        .withColumn("outcome", F.when(is_loadable, "loaded").otherwise("no_loader"))
    )


def _split_into_balanced_blocks(files: DataFrame, layout_fn: LayoutFn) -> DataFrame:
    """Split files into blocks of lines, partitioned so that no task decodes an entire large file."""
    block_key = ["receive_ns", "upload_id", "lines_before", "block"]
    if leaves_cores_idle(files):
        return spread(_split_into_blocks(files, layout_fn), *block_key)
    is_large = F.col("file_size") > LONG_FILE_BYTES
    large_file_blocks = _split_into_blocks(
        files.where(is_large), layout_fn
    ).repartition(*block_key)
    return _split_into_blocks(files.where(~is_large), layout_fn).union(
        large_file_blocks
    )


def _split_into_blocks(files: DataFrame, layout_fn: LayoutFn) -> DataFrame:
    all_lines = F.col("every_line")
    files_with_lines = files.withColumn(
        "every_line", split_lines(F.col("content"))
    ).drop("content")
    block_starts = F.sequence(F.lit(1), F.array_size(all_lines), F.lit(LINES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice(all_lines, start, LINES_PER_BLOCK)
    )
    first_line = F.coalesce(split_lines(F.col("header"))[0], all_lines[0])
    files_with_layout = layout_fn(files_with_lines, first_line).drop("header")
    return files_with_layout.select(
        "*", F.posexplode(blocks).alias("block", "lines")
    ).drop("every_line")

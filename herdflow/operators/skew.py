"""Skew-resistant joins, running aggregates and ranks that stay parallel on hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.session import (
    get_parallelism,
    fits_broadcast_threshold,
    leaves_cores_idle,
    estimate_input_bytes,
)

NUM_SALTS = 64

# A bucket is skewed if its row count exceeds both BUCKET_ROWS and BUCKET_CORE_SHARES times the
# average number of rows per core.
BUCKET_ROWS = 100_000
BUCKET_CORE_SHARES = 1
# Inputs up to this size sort quickly in one task and are cheaper to recompute than to materialize.
HARMLESS_BYTES = 8 << 20


def skew_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how="inner",
) -> DataFrame:
    """Join ``df`` to a dimension table with one row per join key, salting hot keys if needed.

    A dimension within the session's broadcast threshold is left for Spark to broadcast. Otherwise,
    hot keys are salted with a hash of the ``salt_by`` columns, and only their dimension rows are
    replicated. Unlike AQE skew join handling, this also works inside stateful streaming queries.
    """
    if fits_broadcast_threshold(dimension):
        return df.join(dimension, list(on), how)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dimension.schema[name].dataType) for name in on)
    )
    num_salts = _salt_count(df, key_hash)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_by), num_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work.

    Large inputs are not shuffled. Hash partitioning on high-cardinality ``by`` columns avoids the
    sort that round-robin partitioning requires.
    """
    return (
        df.repartition(get_parallelism(df.sparkSession), *by)
        if leaves_cores_idle(df)
        else df
    )


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough to recompute."""
    return df if estimate_input_bytes(df) <= HARMLESS_BYTES else materialize(df, label)


def in_segments(
    df: DataFrame, order_by: Sequence[Column | str], segments: int | None = None
) -> DataFrame:
    """Range-partition the rows into similarly sized segments, adding the id as ``segment``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    If ``segments`` is omitted, Spark chooses the partition count from the data size.
    """
    partitioned = (
        df.repartitionByRange(segments, *order_by)
        if segments
        else df.repartitionByRange(*order_by)
    )
    return materialize(
        partitioned.withColumn("segment", F.spark_partition_id()), "segments"
    )


def assign_bucket_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], bucket: Column
) -> DataFrame:
    """Add a ``segment`` column that splits each key's ordered rows into ranges one task can sort.

    ``bucket`` must be numeric and non-decreasing along ``order_by``, such as an hourly bucket of
    the ordering timestamp. Using it as the segment needs no shuffle. If any bucket is skewed, as
    when a device delivers a backlog at once, fall back to range partitioning with ``in_segments``.
    """
    bucketed = df.withColumn("segment", bucket)
    if estimate_input_bytes(df) <= HARMLESS_BYTES:
        return bucketed
    relative_threshold = (
        F.sum("count") * BUCKET_CORE_SHARES / get_parallelism(df.sparkSession)
    )
    is_skewed = F.max("count") > F.greatest(relative_threshold, F.lit(BUCKET_ROWS))
    bucket_sizes = bucketed.groupBy(*keys, "segment").count()
    return (
        in_segments(df, [*keys, *order_by])
        if bucket_sizes.select(is_skewed).first()[0]
        else bucketed
    )


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows of each key (null for the first row).

    The input must come from ``assign_bucket_segments`` or ``in_segments`` and have no null keys.
    Each segment is sorted independently and combined with the aggregate of the preceding segments,
    so no single task has to process all of a key's rows.
    """
    joined, local_max = _before(df, keys, order_by, F.max, value)
    return joined.withColumn(name, F.greatest("_carried", local_max)).drop("_carried")


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Like ``with_preceding_max``, but add the sum (0 for each key's first row)."""
    joined, local_sum = _before(df, keys, order_by, F.sum, value)
    total = F.zeroifnull("_carried") + F.coalesce(local_sum, F.lit(0))
    return joined.withColumn(name, total).drop("_carried")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its key, and the key's row count as ``ranked``."""
    segmented = in_segments(df, [*keys, *order_by])
    segment_keys = ["segment", *keys]
    row_count = F.count("*")
    key_window = Window.partitionBy(*keys)
    offsets = segmented.groupBy(segment_keys).agg(
        (F.sum(row_count).over(key_window.orderBy("segment")) - row_count).alias(
            "rank"
        ),
        F.sum(row_count).over(key_window).alias("ranked"),
    )
    local_rank = F.row_number().over(
        Window.partitionBy(segment_keys).orderBy(*order_by)
    )
    return (
        segmented.join(offsets, segment_keys)
        .withColumn("rank", F.col("rank") + local_rank)
        .drop("segment")
    )


def _salt_count(df: DataFrame, key: Column) -> Column:
    """Return an expression for the number of salts to use for each ``key``.

    The N most frequent keys are treated as hot, where N is the core count, so no other key holds
    more than 1/N of the rows. A stream can't be counted in advance, so all its keys are salted.
    """
    if df.isStreaming:
        return F.lit(NUM_SALTS)
    parallelism = get_parallelism(df.sparkSession)
    hot_keys = (
        df.groupBy(key.alias("key"))
        .count()
        .orderBy(F.desc("count"), "key")
        .take(parallelism)
    )
    return F.when(
        key.isin([row.key for row in hot_keys]), max(NUM_SALTS, parallelism)
    ).otherwise(1)


def _before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
    value: Column,
) -> tuple[DataFrame, Column]:
    """Build the two parts of a running aggregate that excludes the current row.

    Return ``df`` with the aggregate over preceding segments added as ``_carried``, and a window
    expression for the aggregate over preceding rows within the segment.
    """
    frame = (Window.unboundedPreceding, -1)
    segment_keys = ["segment", *keys]
    preceding_segments = (
        Window.partitionBy(*keys).orderBy("segment").rowsBetween(*frame)
    )
    prefix_agg = agg_func(agg_func(value)).over(preceding_segments).alias("_carried")
    preceding_rows = (
        Window.partitionBy(segment_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    joined = df.join(df.groupBy(segment_keys).agg(prefix_agg), segment_keys)
    return joined, agg_func(value).over(preceding_rows)

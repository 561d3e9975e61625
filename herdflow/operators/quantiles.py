"""Exact medians and percentiles for groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.clock import floor_div
from herdflow.operators.skew import (
    assign_bucket_segments,
    materialize_if_large,
    with_preceding_sum,
)
from herdflow.session import fits_broadcast_threshold

# Adjacent buckets differ by about 1% in value. They start at e**-746, below any positive double.
BUCKETS_PER_LOG_UNIT = 100
_MIN_LOG_VALUE = -746

RankFn = Callable[[Column], Column]
AggregateSpec = tuple[Callable[[Column], Column], Column]


def percentile_rank(percent: int) -> RankFn:
    """Return a function mapping a group's row count to the percentile's 1-based nearest rank."""
    return lambda count: floor_div(count * percent + 99, 100)


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFn],
    aggregates: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Return each group's ``count`` and exact value at each rank (a function of the count).

    Avoids a full sort of any group. A log-scale histogram locates the buckets containing the
    target ranks, and only their distinct values are sorted, across multiple tasks if there are
    many. ``aggregates`` adds sums, minima or maxima to the same pass, each as (function, argument).
    Keys and values must not be null.
    """
    aggregates = aggregates or {}
    log_magnitude = F.log(F.abs(F.col(value_col).cast("double"))) - _MIN_LOG_VALUE
    bucket_index = F.coalesce(F.floor(log_magnitude * BUCKETS_PER_LOG_UNIT), F.lit(0))
    bucketed = df.withColumn(
        "_bucket", F.when(F.col(value_col) < 0, -bucket_index).otherwise(bucket_index)
    )
    group_window = Window.partitionBy(*keys)
    bucket_keys = [*keys, "_bucket"]
    row_count = F.count("*")

    def contains_rank(rank_fn: RankFn) -> Column:
        return (F.col("_last") - rank_fn(F.col("count"))).between(0, F.col("_size") - 1)

    histogram = bucketed.groupBy(bucket_keys).agg(
        row_count.alias("_size"),
        F.sum(row_count).over(group_window.orderBy("_bucket")).alias("_last"),
        F.sum(row_count).over(group_window).alias("count"),
        *[
            agg_fn(agg_fn(column)).over(group_window).alias(name)
            for name, (agg_fn, column) in aggregates.items()
        ],
    )
    target_buckets = histogram.where(
        reduce(or_, map(contains_rank, ranks.values()))
    ).select(
        *bucket_keys,
        "count",
        *aggregates,
        (F.col("_last") - F.col("_size")).alias("_below"),
    )
    value_counts = materialize_if_large(
        _value_counts(
            bucketed,
            materialize_if_large(target_buckets, "buckets"),
            bucket_keys,
            value_col,
        ),
        "values",
    )
    segmented = assign_bucket_segments(
        value_counts, bucket_keys, [value_col], F.col("_bucket")
    )
    candidates = with_preceding_sum(
        segmented, "_before", F.col("_size"), bucket_keys, [value_col]
    )
    candidates = candidates.withColumn("_last", F.expr("_below + _before + _size"))
    return candidates.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in ("count", *aggregates)],
        *[
            F.max(F.when(contains_rank(rank_fn), F.col(value_col))).alias(name)
            for name, rank_fn in ranks.items()
        ],
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``count`` and ``median``, averaging the middle two for an even count."""
    middle_ranks = {
        "_low": percentile_rank(50),
        "_high": lambda count: floor_div(count, 2) + 1,
    }
    stats = compute_order_statistics(df, keys, value_col, middle_ranks)
    return stats.select(
        *keys, "count", ((F.col("_low") + F.col("_high")) / 2).alias("median")
    )


def _value_counts(
    df: DataFrame, target_buckets: DataFrame, bucket_keys: list[str], value_col: str
) -> DataFrame:
    """Count each value in ``target_buckets``, pre-aggregating if the join requires a shuffle."""
    row_count = F.count("*").alias("_size")
    if fits_broadcast_threshold(target_buckets):
        return (
            df.join(target_buckets, bucket_keys)
            .groupBy(*target_buckets.columns, value_col)
            .agg(row_count)
        )
    return (
        df.groupBy(*bucket_keys, value_col)
        .agg(row_count)
        .join(target_buckets, bucket_keys)
    )

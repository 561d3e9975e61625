"""Per-tenant message ingestion metrics, computed from the stream loaders' write log.

The smoothed idle gap is an exponential moving average: it starts at 0 and becomes
(previous + gap) / 2 at every completed write, where the gap runs from the end of the previous
write to the receipt of this one. The recurrence is linear, so each time segment of a tenant is
aggregated independently and only the segment summaries are combined. No task has to process all
of a tenant's writes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from herdflow.functions.aggregates import total
from herdflow.functions.clock import (
    MINUTE,
    SECOND,
    micros_between,
    period_index,
    seconds_between,
)
from herdflow.operators.ingest_log import rate_per_second
from herdflow.operators.skew import (
    assign_bucket_segments,
    skew_join,
    materialize_if_large,
)

SEGMENT_DURATION = 10 * MINUTE
SLOW_WRITE_SECONDS = 0.05

STATUS_SCHEMA = """
    tenant_id string, received_messages bigint, ingested_messages bigint, ingested_bytes bigint,
    last_received_at timestamp, last_ended_at timestamp, last_size_bytes bigint,
    last_rate_bs double, smoothed_gap_s double"""

_COUNT_COLUMNS = ["received_messages", "ingested_messages", "ingested_bytes"]
_SEGMENT_KEY = ["segment", "tenant_id"]
_WRITE_ORDER = ["started_at", "write_id"]


def compute_smoothed_gaps(writes: DataFrame) -> DataFrame:
    """Return the idle gap before each completed write and the smoothed gap after it."""
    segmented = _with_segment_gaps(writes.where(F.isnotnull("ended_at")))
    segmented = materialize_if_large(segmented, "placed-writes")
    summaries = _weighted_prefix_scan(
        _add_boundary_gaps(_summarize_segments(segmented)), _tenant_segment_window()
    )
    initial_states = summaries.select(
        *_SEGMENT_KEY,
        "first_gap_s",
        F.lag("smoothed_gap_s", 1, 0.0).over(_tenant_segment_window()).alias("opening"),
    )
    gap = F.coalesce("gap_s", "first_gap_s")
    contribution = (
        gap + F.when(F.isnull("gap_s"), F.col("opening")).otherwise(0.0)
    ) / 2
    terms = segmented.join(initial_states, _SEGMENT_KEY).withColumns(
        {"gap_s": gap, "smoothed_gap_s": contribution, "weight": F.lit(0.5)}
    )
    smoothed = _weighted_prefix_scan(
        terms, Window.partitionBy(_SEGMENT_KEY).orderBy(_WRITE_ORDER)
    )
    return smoothed.select("write_id", "tenant_id", "gap_s", "smoothed_gap_s")


def compute_ingest_totals(writes: DataFrame) -> DataFrame:
    """Return each tenant's totals and the timestamps, size and rate of its last completed write."""
    return (
        writes.groupBy("tenant_id")
        .agg(*_total_aggregates())
        .select("tenant_id", *_COUNT_COLUMNS, "last.*")
    )


def update_status(status: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge new writes into the per-tenant status (``STATUS_SCHEMA``).

    ``writes`` must be deduplicated and later than all writes that ``status`` already covers.
    """
    # The existing status acts as a segment summary. Its segment is null, so it sorts first.
    summaries = _add_boundary_gaps(
        _summarize_segments(_with_segment_gaps(writes)).unionByName(status, True)
    )
    decay_steps = _sum_following(F.col("ingested_messages"), _tenant_segment_window())
    last_write = F.struct(
        *[name for name in status.columns if name.startswith("last_")]
    )
    return (
        summaries.withColumn("share", F.col("smoothed_gap_s") * F.pow(0.5, decay_steps))
        .groupBy("tenant_id")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max_by(
                last_write, F.when(F.isnotnull("last_ended_at"), F.struct("segment"))
            ).alias("last"),
            F.sum("share").alias("smoothed_gap_s"),
        )
        .select("tenant_id", *_COUNT_COLUMNS, "last.*", "smoothed_gap_s")
    )


def compute_minute_rates(writes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate deduplicated writes by tenant and minute received, with too fast/slow flags."""
    duration_us = micros_between("started_at", "ended_at")
    minute_stats = writes.groupBy(
        "tenant_id", F.window("received_at", "60 seconds")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("ended_at")).alias("failed"),
        total("size_bytes").alias("total_bytes"),
        (total("size_bytes") / 60).alias("rate_bs"),
        (F.avg(F.when(duration_us >= 0, duration_us)) / SECOND).alias("mean_write_s"),
    )
    limits = profiles.select("tenant_id", "max_ingest_speed_bs")
    return skew_join(minute_stats, limits, ["tenant_id"], ["window"], "left").select(
        "tenant_id",
        F.col("window.start").alias("window_start"),
        *minute_stats.columns[2:],
        (F.col("rate_bs") > F.col("max_ingest_speed_bs"))
        .eqNullSafe(True)
        .alias("too_fast"),
        (F.col("mean_write_s") > SLOW_WRITE_SECONDS).eqNullSafe(True).alias("too_slow"),
    )


def _tenant_segment_window() -> WindowSpec:
    return Window.partitionBy("tenant_id").orderBy("segment")


def _total_aggregates() -> list[Column]:
    is_completed = F.isnotnull("ended_at")
    last_write = F.struct(
        F.col("received_at").alias("last_received_at"),
        F.col("ended_at").alias("last_ended_at"),
        F.col("size_bytes").alias("last_size_bytes"),
        rate_per_second("size_bytes").alias("last_rate_bs"),
    )
    return [
        F.count("*").alias("received_messages"),
        F.count("ended_at").alias("ingested_messages"),
        total(F.when(is_completed, F.col("size_bytes"))).alias("ingested_bytes"),
        F.max_by(last_write, F.when(is_completed, F.struct(*_WRITE_ORDER))).alias(
            "last"
        ),
    ]


def _with_segment_gaps(writes: DataFrame) -> DataFrame:
    """Add each write's idle gap and the count of later completed writes, within its segment."""
    window_spec = Window.partitionBy(_SEGMENT_KEY).orderBy(_WRITE_ORDER)
    is_completed = F.isnotnull("ended_at")
    gap = seconds_between(_previous_non_null("ended_at", window_spec), "received_at")
    segmented = assign_bucket_segments(
        writes,
        ["tenant_id"],
        _WRITE_ORDER,
        period_index("started_at", SEGMENT_DURATION),
    )
    return segmented.withColumns(
        {
            "gap_s": F.when(is_completed, gap),
            "later": _sum_following(is_completed.cast("int"), window_spec),
        }
    )


def _summarize_segments(segmented: DataFrame) -> DataFrame:
    """Compute the ``STATUS_SCHEMA`` columns for each segment, ignoring earlier segments."""
    later_write_count = F.when(F.isnotnull("ended_at"), F.col("later"))
    summaries = segmented.groupBy(_SEGMENT_KEY).agg(
        *_total_aggregates(),
        F.max_by("received_at", later_write_count).alias("first_received_at"),
        total(F.col("gap_s") / 2 * F.pow(0.5, "later")).alias("smoothed_gap_s"),
    )
    return summaries.select("*", "last.*").drop("last")


def _add_boundary_gaps(summaries: DataFrame) -> DataFrame:
    """Add the gap before each segment's first write and the decay ``weight`` of its prior state."""
    boundary_gap = seconds_between(
        _previous_non_null("last_ended_at", _tenant_segment_window()),
        "first_received_at",
    )
    return (
        summaries.withColumn("first_gap_s", F.coalesce(boundary_gap, F.lit(0.0)))
        .withColumn("weight", F.pow(0.5, "ingested_messages"))
        .withColumn("smoothed_gap_s", F.expr("smoothed_gap_s + first_gap_s * weight"))
    )


def _previous_non_null(col_name: str, window_spec: WindowSpec) -> Column:
    return F.last(col_name, ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_following(value: Column, window_spec: WindowSpec) -> Column:
    unbounded_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window) - F.sum(value).over(window_spec)


def _weighted_prefix_scan(terms: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Add ``weight`` times the previous row's result to each row's ``smoothed_gap_s``.

    Each step doubles the number of rows that a result covers. Weights are at most 0.5, so after
    2048 rows the weight of all earlier rows has underflowed to exactly 0.
    """
    value = F.col("smoothed_gap_s")
    weight = F.col("weight")
    for offset in (2**step for step in range(11)):
        terms = terms.withColumns(
            {
                "smoothed_gap_s": value
                + weight * F.lag(value, offset, 0.0).over(window_spec),
                "weight": weight * F.lag(weight, offset, 0.0).over(window_spec),
            }
        )
    return terms

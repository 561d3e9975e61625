"""Enforce per-tenant byte quotas and file slot caps on requests, in arrival order.

A running sum is not enough: a rejected request consumes no quota, so every verdict depends on all
earlier ones. For large inputs, however, native Spark operators resolve nearly all requests:

- A file cap that wouldn't be reached even if every request were accepted is ignored.
- A tenant without a cap has its requests accepted while their running sum fits its quota. After
  that, requests larger than the remaining quota are rejected.

Only the undecided requests go to Python. They are split into segments, which are evaluated in
parallel from estimated opening allowances, then again from corrected ones. If that doesn't
converge, as for a tenant that is always at its cap, runs of segments are evaluated sequentially.
As a result, no request is evaluated more than four times, and no task gets more than one run.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from herdflow.folders import IterationCheckpoint, materialize
from herdflow.functions.aggregates import total
from herdflow.operators import quota_tasks
from herdflow.operators.skew import in_segments, skew_join, with_preceding_sum
from herdflow.session import get_parallelism

SEGMENT_ROWS = 250_000
ESTIMATION_PASSES = 2
SEGMENTS_PER_RUN = 16

_SEGMENT_KEY = ["tenant_id", "segment"]
_ARRIVAL_ORDER = ["at", "request_id"]


def enforce_quotas(requests: DataFrame, allowances: DataFrame) -> DataFrame:
    """Set each null ``verdict`` to ``too_many_files``, ``over_quota`` or ``accepted``.

    ``requests`` has ``tenant_id``, sort keys (``at``, ``request_id``), ``size_bytes``, ``verdict``
    and ``release``, the time its slot is freed (same scale as ``at``, null for never).
    ``allowances`` has, per tenant, the remaining bytes (``room``), the number of ``slots``, and the
    release times of the slots initially occupied (``held``). A null limit means unlimited.
    """
    if requests.count() <= SEGMENT_ROWS:
        return _decide_by_tenant(requests, allowances)
    requests = materialize(requests, "requests")
    allowances = _drop_non_binding_caps(requests.where(F.isnull("verdict")), allowances)
    prechecked, allowances = _decide_by_running_sum(requests, allowances)
    undecided = prechecked.where(F.isnull("verdict"))
    num_segments = math.ceil(undecided.count() / SEGMENT_ROWS)
    if num_segments <= 1:
        decided = _decide_by_tenant(undecided, allowances)
    else:
        decided = _decide_by_segment(undecided, allowances, num_segments)
    return prechecked.where(F.isnotnull("verdict")).unionByName(decided)


def _drop_non_binding_caps(requests: DataFrame, allowances: DataFrame) -> DataFrame:
    """Set ``slots`` to null for tenants that stay within the cap even if all requests are accepted."""
    capped_tenants = allowances.where(F.isnotnull("slots")).select("tenant_id")
    if capped_tenants.isEmpty():
        return allowances
    occupies_slot = F.coalesce(F.col("release") > F.col("at"), F.lit(True))
    capped_requests = skew_join(requests, capped_tenants, ["tenant_id"], ["request_id"])
    arrivals = capped_requests.select(
        "tenant_id", "at", "request_id", occupies_slot.cast("int").alias("change")
    )
    # A null request_id makes a release sort before arrivals with the same timestamp.
    releases = capped_requests.where("release > at").select(
        "tenant_id", "release", F.lit(None), F.lit(-1)
    )
    events = in_segments(arrivals.union(releases), ["tenant_id", *_ARRIVAL_ORDER])
    slot_usage = with_preceding_sum(
        events, "staged", F.col("change"), ["tenant_id"], _ARRIVAL_ORDER
    )
    peak_at_arrival = F.max(F.when(F.isnotnull("request_id"), F.col("staged")))
    peaks = slot_usage.groupBy("tenant_id").agg(peak_at_arrival.alias("peak"))
    binding_cap = F.when(
        F.col("peak") + F.size("held") >= F.col("slots"), F.col("slots")
    )
    updated_allowances = allowances.join(peaks, "tenant_id", "left").withColumn(
        "slots", binding_cap
    )
    return materialize(updated_allowances.drop("peak"), "allowances")


def _decide_by_running_sum(
    requests: DataFrame, allowances: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign the verdicts that a running sum can determine for tenants without a file cap.

    Returns all requests and the remaining allowances.
    """
    size = F.col("size_bytes")
    available_bytes = F.col("room")
    with_limits = skew_join(
        requests, allowances.drop("held"), ["tenant_id"], ["request_id"], "left"
    )
    is_summable = F.isnull("verdict") & F.isnull("slots")
    segmented = in_segments(
        with_limits.where(is_summable), ["tenant_id", *_ARRIVAL_ORDER]
    )
    running_sums = with_preceding_sum(
        segmented, "bytes_before", size, ["tenant_id"], _ARRIVAL_ORDER
    )
    within_quota = available_bytes.isNull() | (
        F.col("bytes_before") + size <= available_bytes
    )
    prefix_verdicts = running_sums.withColumn(
        "verdict", F.when(within_quota, "accepted")
    ).select(requests.columns)
    prefix_verdicts = materialize(prefix_verdicts, "accepted-prefix")

    accepted_bytes = total(F.when(F.isnotnull("verdict"), size))
    usage = prefix_verdicts.groupBy("tenant_id").agg(accepted_bytes.alias("taken"))
    remaining = allowances.join(usage, "tenant_id", "left")
    remaining = materialize(
        remaining.withColumn("room", available_bytes - F.zeroifnull("taken")).drop(
            "taken"
        ),
        "rooms",
    )
    size_verdict = F.when(size > available_bytes, "over_quota").when(
        size == 0, "accepted"
    )
    prechecked = skew_join(
        prefix_verdicts,
        remaining.select("tenant_id", "room"),
        ["tenant_id"],
        ["request_id"],
    )
    prechecked = prechecked.withColumn(
        "verdict", F.coalesce("verdict", size_verdict)
    ).select(requests.columns)
    return (
        prechecked.union(with_limits.where(~is_summable).select(requests.columns)),
        remaining,
    )


def _decide_by_tenant(requests: DataFrame, allowances: DataFrame) -> DataFrame:
    """Hash-partition by tenant and assign verdicts, for inputs small enough to fit one segment."""
    partition_cols = {
        "segment": F.pmod(F.hash("tenant_id"), get_parallelism(requests.sparkSession))
    }
    return _assign_verdicts(
        requests.withColumns(partition_cols), allowances.withColumns(partition_cols)
    )


def _decide_by_segment(
    requests: DataFrame, allowances: DataFrame, num_segments: int
) -> DataFrame:
    order_cols = ["tenant_id", *_ARRIVAL_ORDER]
    segmented = in_segments(
        requests, order_cols, max(num_segments, get_parallelism(requests.sparkSession))
    )
    estimates = (
        segmented.select(_SEGMENT_KEY)
        .distinct()
        .withColumn("split", F.count("*").over(Window.partitionBy("tenant_id")) > 1)
        .join(allowances, "tenant_id")
    )
    estimates = materialize(estimates, "openings")
    unsplit = estimates.where(~F.col("split")).drop("split")
    return _assign_verdicts(
        segmented,
        _reconcile_ledger(segmented, estimates.where("split"))
        .select(unsplit.columns)
        .union(unsplit),
    )


def _assign_verdicts(requests: DataFrame, opening_allowances: DataFrame) -> DataFrame:
    by_segment = requests.groupBy("segment").cogroup(
        opening_allowances.groupBy("segment")
    )
    return by_segment.applyInArrow(quota_tasks.decide, requests.schema).drop("segment")


def _reconcile_ledger(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Recompute the segment ledger until all opening allowances converge, and return it."""
    schema = from_arrow_schema(quota_tasks.LEDGER_SCHEMA)
    projected = requests.select(
        *_SEGMENT_KEY, *_ARRIVAL_ORDER, "size_bytes", "release", "verdict"
    )
    scheduled, unscheduled, checkpoint = estimates, None, IterationCheckpoint("ledger")
    for iteration in count(1):
        group_keys = _SEGMENT_KEY if iteration <= ESTIMATION_PASSES else ["tenant_id"]
        # Each file contains one segment, so filtering on segment IDs skips the other files.
        segment_ids = [
            row.segment for row in scheduled.select("segment").distinct().collect()
        ]
        if not segment_ids:
            return estimates if unscheduled is None else unscheduled
        scheduled_requests = projected.where(F.col("segment").isin(segment_ids)).join(
            scheduled, _SEGMENT_KEY, "left_semi"
        )
        grouped = scheduled_requests.groupBy(group_keys).cogroup(
            scheduled.groupBy(group_keys)
        )
        entries = grouped.applyInArrow(quota_tasks.tally, schema)
        if unscheduled is not None:
            entries = entries.union(unscheduled)
        propagated = entries.groupBy("tenant_id").applyInArrow(
            quota_tasks.carry_forward, schema
        )
        needs_recompute = (
            F.col("stale") if iteration < ESTIMATION_PASSES else _is_in_next_run()
        )
        ledger = checkpoint.advance(propagated.withColumn("due", needs_recompute))
        scheduled, unscheduled = ledger.where("due").drop("due"), ledger.where(
            "NOT due"
        ).drop("due")


def _is_in_next_run() -> Column:
    """Match the run starting at a tenant's first stale segment, whose opening allowance is final."""
    stale_segment = F.when(F.col("stale"), F.col("segment"))
    first_stale = F.min(stale_segment).over(Window.partitionBy("tenant_id"))
    return (
        (F.col("segment") - first_stale)
        .between(0, SEGMENTS_PER_RUN - 1)
        .eqNullSafe(True)
    )

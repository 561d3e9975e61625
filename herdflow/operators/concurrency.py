"""Per-app concurrency metrics from invocation traces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import HOUR, SECOND, floor_div
from herdflow.functions.forms import parse_number
from herdflow.operators.records import evaluate_once
from herdflow.operators.skew import (
    assign_bucket_segments,
    materialize_if_large,
    with_preceding_max,
    with_preceding_sum,
)

MAX_TRACE_SECONDS = 1e9
_APP_KEY = ["tenant_id", "app"]


def compute_app_concurrency(invocations: DataFrame) -> DataFrame:
    """Compute each app's call counts, peak concurrency, busy time and longest idle period.

    A call is timed if its end and duration parse as seconds, at microsecond precision, and the
    duration is positive. Intervals are half-open, so back-to-back calls don't overlap. The sweep
    over start and end events is partitioned by time, so no task sorts all calls of a busy app.
    """
    parsed_times = evaluate_once(
        {
            "end": _seconds_to_micros("end_timestamp"),
            "length": _seconds_to_micros("duration"),
        }
    )
    calls = invocations.select(*_APP_KEY, parsed_times)
    is_timed = F.isnotnull("end") & (F.col("length") > 0)
    call_counts = calls.groupBy(_APP_KEY).agg(
        F.count("*").alias("calls"), F.count_if(is_timed).alias("timed_calls")
    )
    bounds = F.posexplode(F.array(F.col("end") - F.col("length"), "end")).alias(
        "is_end", "at"
    )
    events_by_time = (
        calls.where(is_timed).select(*_APP_KEY, bounds).groupBy(*_APP_KEY, "at")
    )
    deltas = materialize_if_large(
        events_by_time.agg(F.sum(1 - 2 * F.col("is_end")).alias("change")),
        "call-changes",
    )

    timeline = assign_bucket_segments(
        deltas, _APP_KEY, ["at"], floor_div(F.col("at"), HOUR)
    )
    timeline = with_preceding_sum(
        timeline, "running", F.col("change"), _APP_KEY, ["at"]
    )
    timeline = with_preceding_max(timeline, "previous", F.col("at"), _APP_KEY, ["at"])
    active_calls = F.col("running") + F.col("change")
    elapsed = F.zeroifnull(F.expr("at - previous"))
    was_busy = (F.col("running") > 0).cast("int")
    concurrency_stats = timeline.groupBy(_APP_KEY).agg(
        F.max(active_calls).alias("peak_calls"),
        (F.max_by("at", F.struct(active_calls, -F.col("at"))) / SECOND).alias(
            "peak_at_s"
        ),
        (F.sum(elapsed * was_busy) / SECOND).alias("busy_s"),
        (F.max(elapsed * (1 - was_busy)) / SECOND).alias("longest_idle_s"),
    )
    return call_counts.join(concurrency_stats, _APP_KEY, "left")


def _seconds_to_micros(col_name: str) -> Column:
    """Convert seconds to whole microseconds, rounding as a decimal so that halfway values are exact."""
    text = F.btrim(col_name, F.lit(" \t\r\n"))
    seconds = parse_number(text)
    micros = F.when(seconds < 1e-7, 0).otherwise(
        text.try_cast("decimal(16, 6)") * SECOND
    )
    return F.when(seconds.between(0, MAX_TRACE_SECONDS), micros.cast("long"))

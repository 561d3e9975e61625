"""Delivery metrics for readings: latency, out-of-order arrivals and data gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.aggregates import total
from herdflow.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_epoch_ns,
    floor_div,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from herdflow.functions.ranges import out_of_range
from herdflow.operators.quantiles import percentile_rank, compute_order_statistics
from herdflow.operators.readings import (
    ARRIVAL_ORDER,
    filter_identified_readings,
    bucket_by_arrival,
)
from herdflow.operators.skew import (
    assign_bucket_segments,
    materialize_if_large,
    with_preceding_max,
)
from herdflow.operators.windows import ALLOWED_LATENESS
from herdflow.schemas import DEVICE_KEY

REPORTING_INTERVAL = 5 * SECOND
GAP_THRESHOLD = MINUTE


def with_latency(
    readings: DataFrame, end_time: Column | str = "arrived_at"
) -> DataFrame:
    """Add the exact ``latency_ns`` from ``time_ns`` to ``end_time``, dropping rows without ``time_ns``.

    Latencies that overflow are clamped to the signed 64-bit range.
    """
    decimal_latency = F.unix_micros(end_time).cast("decimal(25, 0)") * 1000 - F.col(
        "time_ns"
    )
    clamped_latency = F.greatest(
        F.least(decimal_latency, F.lit(2**63 - 1)), F.lit(-(2**63))
    ).cast("long")
    latency = F.coalesce(
        F.try_subtract(to_epoch_ns(end_time), "time_ns"), clamped_latency
    )
    return readings.where(F.isnotnull("time_ns")).withColumn("latency_ns", latency)


def compute_daily_latency(readings: DataFrame) -> DataFrame:
    """Compute exact latency statistics per tenant and UTC arrival date."""
    latency = F.col("latency_ns")
    keys = ["tenant_id", "arrival_date"]
    aggregates = {
        "clock_ahead": (F.sum, (latency < 0).cast("long")),
        "over_a_minute": (F.sum, (latency > MINUTE * 1000).cast("long")),
        "min_ns": (F.min, latency),
        "max_ns": (F.max, latency),
    }
    ranks = {"median_ns": percentile_rank(50), "p95_ns": percentile_rank(95)}
    latencies = with_latency(readings).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    sum_aggregate = {"sum_ns": (F.sum, latency.cast("double"))}
    return compute_order_statistics(
        latencies, keys, "latency_ns", ranks, aggregates | sum_aggregate
    ).select(
        *keys,
        F.col("count").alias("readings"),
        *aggregates,
        (F.col("sum_ns") / F.col("count")).alias("mean_ns"),
        *ranks,
    )


def compute_out_of_order_stats(readings: DataFrame) -> DataFrame:
    """Summarize, per device, how far readings lag behind the latest event time of earlier arrivals."""
    event_time = F.col("readable_time")
    arrivals = bucket_by_arrival(
        filter_identified_readings(readings).select(
            *DEVICE_KEY, *ARRIVAL_ORDER, event_time
        )
    )
    with_max_time = with_preceding_max(
        arrivals, "newest", event_time, DEVICE_KEY, ARRIVAL_ORDER
    )
    lag = F.greatest(micros_between(event_time, "newest"), F.lit(0))
    return with_max_time.groupBy(DEVICE_KEY).agg(
        F.count("*").alias("readings"),
        F.count_if(lag > 0).alias("out_of_order"),
        F.count_if(lag > ALLOWED_LATENESS).alias("beyond_allowance"),
        (F.max(lag) / SECOND).alias("max_lag_s"),
        F.count_if(event_time > F.col("arrived_at")).alias("clock_ahead"),
    )


def find_data_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps longer than ``GAP_THRESHOLD`` between a device's valid readings, and their cause.

    A gap cannot fit inside a time bucket of that length, so each bucket's valid readings are
    pre-aggregated into one span. Faulty readings are counted per timestamp and attributed to the
    gap that follows the preceding valid reading.
    """
    event_time = F.col("readable_time")
    is_faulty = F.col("faulty")
    bucket = F.when(is_faulty, event_time).otherwise(
        period_start(event_time, GAP_THRESHOLD)
    )
    spans = (
        filter_identified_readings(readings)
        .withColumn("faulty", out_of_range())
        .groupBy(*DEVICE_KEY, is_faulty, bucket.alias("slot"))
        .agg(
            F.min(event_time).alias("start"),
            F.max(event_time).alias("end"),
            F.count("*").alias("readings"),
        )
    )
    order_by = ["start", "faulty"]
    spans = assign_bucket_segments(
        materialize_if_large(spans, "spans"),
        DEVICE_KEY,
        order_by,
        period_index("slot", HOUR),
    )
    with_gap_start = with_preceding_max(
        spans, "gap_start", F.when(~is_faulty, F.col("end")), DEVICE_KEY, order_by
    )
    candidate_gaps = (
        with_gap_start.where("start > gap_start")
        .groupBy(*DEVICE_KEY, "gap_start")
        .agg(
            F.min(F.when(~is_faulty, F.col("start"))).alias("gap_end"),
            total(F.when(is_faulty, F.col("readings"))).alias("faulty_readings"),
        )
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return candidate_gaps.where(gap_micros > GAP_THRESHOLD).select(
        *DEVICE_KEY,
        "gap_start",
        "gap_end",
        (gap_micros / SECOND).alias("gap_s"),
        (floor_div(gap_micros, REPORTING_INTERVAL) - 1).alias("expected_readings"),
        "faulty_readings",
        F.when(F.col("faulty_readings") > 0, "faulty")
        .otherwise("silent")
        .alias("cause"),
    )

"""Small test cases with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from herdflow.operators.concurrency import compute_app_concurrency
from herdflow.operators.delivery import compute_daily_latency
from herdflow.operators.load_times import with_load_times
from herdflow.operators.monitor import compute_minute_rates
from herdflow.sources.topics import MESSAGE_SCHEMA
from herdflow.streaming.monitors import WriteLog
from tests.support.tables import frame, to_nanos

NOON = datetime(2024, 7, 9, 12)


def test_healthy_batch_is_logged_in_order_and_not_flagged_slow(spark, folder):
    schema = (
        "tenant_id string, source_id bigint, received_at timestamp, size_bytes bigint"
    )
    base_row = {"tenant_id": "farm", "size_bytes": 99}
    rows = [
        base_row | {"source_id": i, "received_at": NOON - timedelta(microseconds=1 + i)}
        for i in range(200)
    ]
    messages_df = frame(spark, schema, rows).withColumn("rows_ingested", F.lit(1))
    log = WriteLog(folder)
    profiles_df = frame(spark, "tenant_profiles", [])
    log.add(
        with_load_times(
            messages_df, F.col("size_bytes"), NOON, NOON + timedelta(seconds=2)
        ),
        "0",
    )
    (minute_stats,) = compute_minute_rates(log.read(), profiles_df).collect()
    assert (minute_stats.mean_write_s, minute_stats.too_slow) == (
        pytest.approx(0.01, abs=1e-5),
        False,
    )
    received_times = [write.received_at for write in sorted(log.read().collect())]
    assert received_times == sorted(received_times)


def test_latency_overflowing_int64_is_clamped_and_counted(spark):
    times_ns = [-(2**63), to_nanos(NOON) - 5, to_nanos(NOON) + 2, None]
    readings = [
        {"tenant_id": "farm", "arrived_at": NOON, "time_ns": time_ns}
        for time_ns in times_ns
    ]
    stats = compute_daily_latency(frame(spark, "sensor_readings", readings)).first()
    assert (stats.readings, stats.min_ns, stats.median_ns, stats.max_ns) == (
        3,
        -2,
        5,
        2**63 - 1,
    )


def test_adjacent_invocations_do_not_overlap(spark):
    valid_timings = [("1", "2"), ("3", " 2\n"), ("4", "1.5"), ("1e1", "0.0000005")]
    invalid_timings = [("5", "0.00000049"), ("6", "-1"), ("1e10", "1"), ("7", None)]
    invocations = [
        {"tenant_id": "calls", "app": app, "end_timestamp": end, "duration": duration}
        for app, timings in (
            ("busy", valid_timings + invalid_timings),
            ("unknown", invalid_timings),
        )
        for end, duration in timings
    ]
    assert sorted(
        compute_app_concurrency(frame(spark, "invocations", invocations)).collect()
    ) == [
        ("calls", "busy", 8, 4, 2, 2.5, 5.000001, 5.999999),
        ("calls", "unknown", 4, 0, None, None, None, None),
    ]

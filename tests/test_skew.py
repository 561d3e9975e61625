"""Check that operators that split skewed keys match the results of a regular sort or join."""

import random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from herdflow.operators import skew
from herdflow.operators.monitor import compute_smoothed_gaps
from herdflow.operators.quantiles import compute_medians
from herdflow.session import get_parallelism
from tests.support.tables import (
    assert_rows_equal,
    frame,
    from_nanos,
    group_by,
    collect_rows,
)


@pytest.fixture
def values(spark):
    rng = random.Random(2)
    rows = [
        {
            "no": i,
            "key": rng.choice(["hot", str(i % 40)]),
            "value": rng.choice(
                [0.0, 1.0, 1e-300, rng.gauss(0, 1e6), 5 + rng.random() / 1e6]
            ),
        }
        for i in range(3000)
    ]
    return frame(spark, "no bigint, key string, value double", rows)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_when_dimension_is_too_large_to_broadcast(values, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    dim_df = values.where("key != '7'").groupBy("key").agg(F.min("no").alias("name"))
    joined_df = skew.skew_join(values, dim_df, ["key"], ["no"], how)
    assert_rows_equal(joined_df, values.join(dim_df, "key", how))
    assert (
        joined_df.where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
        == 4
    )


def test_only_hot_keys_are_salted(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(3000).selectExpr(
        "id AS no", "int(if(id % 3 = 0, 0, id % 100)) AS key"
    )
    dim_df = spark.range(100).selectExpr("id AS key", "-id AS name")
    joined_df = skew.skew_join(fact_df, dim_df, ["key"], ["no"])
    assert_rows_equal(joined_df, fact_df.join(dim_df, "key"))
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    salted_keys = {row.key for row in partition_counts_df.where("count > 1").collect()}
    assert 0 in salted_keys and len(salted_keys) <= get_parallelism(spark)


@pytest.mark.parametrize("period_rows", [1, 100, 10_000])
def test_running_aggregates_are_independent_of_bucket_size(
    values, setting, monkeypatch, period_rows
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "HARMLESS_BYTES", 0)
    monkeypatch.setattr(skew, "BUCKET_ROWS", 1000)
    segmented_df = skew.assign_bucket_segments(
        values, ["key"], ["no"], F.floor(F.col("no") / period_rows)
    )
    assert (
        segmented_df.groupBy("key", "segment").count().where("count > 1000").isEmpty()
    )
    running_df = skew.with_preceding_max(
        segmented_df, "greatest", F.col("value"), ["key"], ["no"]
    )
    running_df = skew.with_preceding_sum(
        running_df, "total", F.col("no"), ["key"], ["no"]
    ).drop("segment")
    preceding = (
        Window.partitionBy("key")
        .orderBy("no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = {
        "greatest": F.max("value").over(preceding),
        "total": F.sum("no").over(preceding),
    }
    assert_rows_equal(running_df, values.withColumns(expected).fillna(0, "total"))


def test_ranks_are_consecutive_across_segments(values, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order = [F.desc("value"), "no"]
    window = Window.partitionBy("key")
    expected = {
        "rank": F.row_number().over(window.orderBy(order)),
        "ranked": F.count("*").over(window),
    }
    assert_rows_equal(
        skew.with_rank(values, ["key"], order), values.withColumns(expected)
    )


def test_medians_are_exact(values):
    groups = group_by(collect_rows(values), "key")
    expected = {
        key: median(row["value"] for row in rows) for (key,), rows in groups.items()
    }
    assert {
        row.key: row.median
        for row in compute_medians(values, ["key"], "value").collect()
    } == expected


def test_skewed_bucket_is_ranked_by_multiple_tasks(spark, setting, monkeypatch):
    def spy(*args):
        segmented_dfs.append(original_in_segments(*args))
        return segmented_dfs[-1]

    segmented_dfs = []
    original_in_segments = skew.in_segments
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "HARMLESS_BYTES", 0)
    monkeypatch.setattr(skew, "in_segments", spy)
    skewed_df = spark.range(1_000_001).selectExpr("'hot' AS key", "1e12 + id AS value")
    assert compute_medians(skewed_df, ["key"], "value").first().median == 1e12 + 500_000
    assert (
        max(row[1] for row in segmented_dfs[0].groupBy("segment").count().collect())
        < 400_000
    )


@pytest.mark.parametrize("seconds_apart", [0.1, 20, 700])
def test_smoothing_matches_recurrence_within_and_across_segments(spark, seconds_apart):
    rng = random.Random(4)
    writes = []
    expected = []
    smoothed = 0.0
    prev_end = None
    for i in range(600):
        start = int(i * seconds_apart * 1000) * 10**6
        received = start - rng.choice([0, 10**9, 10**15 if i < 9 else 0])
        gap = 0.0 if prev_end is None else (received - prev_end) / 1e9
        smoothed = (smoothed + gap) / 2
        prev_end = start + 10**6
        times = {"received_at": received, "started_at": start, "ended_at": prev_end}
        write = {"write_id": i, "tenant_id": "farm"}
        writes.append(write | {name: from_nanos(time) for name, time in times.items()})
        expected.append(write | {"gap_s": gap, "smoothed_gap_s": smoothed})
    assert_rows_equal(
        compute_smoothed_gaps(frame(spark, "message_writes", writes)), expected
    )


def test_gap_contributes_to_smoothed_value_after_1000_writes(spark):
    timestamps = [from_nanos(10**9 * min(i, 1)) for i in range(1001)]
    writes = [
        {
            "write_id": i,
            "tenant_id": "farm",
            "received_at": ts,
            "started_at": ts,
            "ended_at": ts,
        }
        for i, ts in enumerate(timestamps)
    ]
    last_row = (
        compute_smoothed_gaps(frame(spark, "message_writes", writes))
        .where("write_id = 1000")
        .first()
    )
    assert last_row.smoothed_gap_s == 0.5**1000

"""Compare the models with NumPy references and check their accuracy on held-out data."""

import math
import random
from datetime import UTC, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdflow.models import anomaly, behaviour, forecast, load_time, risk, robust_line
from herdflow.models.k_means import k_means
from herdflow.operators.ingest_log import timed_files
from herdflow.plans import learning
from herdflow.plans._shared import LOADS_SQL, READINGS_SQL
from herdflow.plans.activity import STEPS_SQL
from herdflow.sources.tables import read_table
from tests.support.plain_platform import MEAN_COLUMNS
from tests.support.tables import (
    assert_rows_equal,
    frame,
    group_by,
    collect_rows,
    run_sql,
)


def squared_error(groups):
    return sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
    )


def area_under_curve(rows, label):
    positives, negatives = (
        [r["risk"] for r in rows if r[label] is c] for c in (True, False)
    )
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def huber_loss(residuals):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= 20, abs_error * abs_error / 2, 20 * (abs_error - 10)
    ).mean()


def min_huber_loss(x, y):
    """Find the minimum Huber loss by nested bisection, as it is convex in intercept and slope."""

    def bisect(decreasing_fn, low, high):
        for _ in range(40):
            mid = (low + high) / 2
            low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
        return low

    def residuals(slope):
        offsets = y - slope * x
        return offsets - bisect(
            lambda intercept: (offsets - intercept).clip(-20, 20).sum(),
            offsets.min(),
            offsets.max(),
        )

    x = x - x.mean()
    return huber_loss(
        residuals(bisect(lambda slope: residuals(slope).clip(-20, 20) @ x, -1e5, 1e5))
    )


@pytest.mark.parametrize("plan", [learning.activity_clusters])
def test_activity_clusters(tables, result):
    shares_sql = f"""{STEPS_SQL}
        SELECT tenant_id, dev_id,
            avg(active::INT) FILTER (hour(readable_time) BETWEEN 6 AND 17) AS day_share,
            avg(active::INT) FILTER (hour(readable_time) NOT BETWEEN 6 AND 17) AS night_share
        FROM all_steps GROUP BY ALL HAVING day_share + night_share IS NOT NULL"""
    assert_rows_equal(result.select(range(4)), run_sql(tables, shares_sql))
    rows = collect_rows(result.sort_by("day_share"))
    if not rows:
        return
    points = np.array([(row["day_share"], row["night_share"]) for row in rows])
    centroids = np.array([(row["centre_day"], row["centre_night"]) for row in rows])
    cluster_ids = np.array([row["cluster_no"] for row in rows])
    clusters = [points[cluster_ids == cluster_id] for cluster_id in (1, 2, 3)]
    means = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert np.allclose(centroids, means[cluster_ids - 1], atol=1e-12)
    assert list(means[:, 0]) == sorted(means[:, 0])
    for point, centroid in zip(points, centroids):
        assert (
            math.dist(point, centroid)
            <= min(math.dist(point, mean) for mean in means) + 0.01
        )
    assert squared_error(clusters) <= 1.05 * squared_error(np.array_split(points, 3))


@pytest.mark.parametrize(
    "distinct",
    [[(0.1, 0.1)], [(0.1, 0.1), (0.1, 0.7)], [(0.0, 0.0), (0.0, 1e-9), (0.0, 1.0)]],
)
def test_cluster_count_is_limited_by_distinct_points(spark, distinct):
    points_df = spark.createDataFrame(
        distinct * 7 + distinct[:1] * 50, "x double, y double"
    )
    clustered_df = k_means(
        points_df, ["x", "y"], 3, lambda point: point[0], tolerance=0.004
    )
    actual = clustered_df.select("cluster_no", "x", "y").distinct().collect()
    assert sorted(map(tuple, actual)) == [
        (i, *point) for i, point in enumerate(distinct, 1)
    ]


def test_behaviour_states_match_synthetic_labels(spark):
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    noise = {"resting": 3, "stirring": 20, "walking": 130}
    expected = {
        (f"tag-{i}", start + timedelta(minutes=minute)): rng.choices(
            list(noise), [6, 1, 3]
        )[0]
        for i in range(5)
        for minute in range(40)
    }
    valid_values = {
        "temperature": 20,
        "humidity": 40,
        "acceleration": 1012,
        "pressure": 1000,
    }
    readings = [
        valid_values
        | {
            "tenant_id": "farm",
            "dev_id": device,
            "readable_time": time + timedelta(seconds=second),
        }
        | {
            axis: rng.gauss(100 * int(device[-1]), noise[state])
            for axis in behaviour.AXES
        }
        for (device, time), state in expected.items()
        for second in range(0, 60, 5)
    ]
    single_reading = readings[0] | {"dev_id": "lone"}
    states_df = behaviour.label_behaviour_states(
        frame(spark, "sensor_readings", [*readings, single_reading])
    )
    actual = {
        (row["dev_id"], row["window_start"]): row["state"]
        for row in collect_rows(states_df)
    }
    assert actual == expected | {("lone", start): "unknown"}


@pytest.mark.parametrize("plan", [learning.behaviour_states])
def test_behaviour_states_cover_every_minute_with_all_axes(tables, result):
    minute_counts_sql = f"""{READINGS_SQL}
        SELECT tenant_id, dev_id, minute_start AS window_start, count(*) AS readings
        FROM usable WHERE isfinite(COLUMNS('acceleration_')) GROUP BY ALL"""
    assert_rows_equal(result.select(range(4)), run_sql(tables, minute_counts_sql))


def assert_minimal_loss(fits, tables):
    points_sql = f"{READINGS_SQL} FROM identified WHERE battery IS NOT NULL ORDER BY readable_time"
    rows_by_device = {
        device: rows
        for device, rows in group_by(
            run_sql(tables, points_sql), "tenant_id", "dev_id"
        ).items()
        if rows[-1]["readable_time"] - rows[0]["readable_time"] >= timedelta(days=1)
    }
    fits = collect_rows(fits)
    assert len(fits) == len(rows_by_device)
    for fit in fits:
        rows = rows_by_device[fit["tenant_id"], fit["dev_id"]]
        x, y = np.array([(row["day_no"], row["battery"]) for row in rows]).T
        loss = huber_loss(y - fit["intercept"] - fit["slope_per_day"] * x)
        assert fit["readings"] == len(rows)
        assert fit["mean_loss"] == pytest.approx(loss)
        assert loss <= 1.001 * min_huber_loss(x, y) + 0.001


@pytest.mark.parametrize("plan", [learning.robust_battery_trend])
def test_robust_regression_minimises_huber_loss(tables, result):
    assert_minimal_loss(result, tables)


def test_robust_regression_minimises_loss_for_sharded_devices(spark, sample):
    readings_df = read_table(spark, sample, "sensor_readings")
    assert_minimal_loss(
        robust_line.fit_robust_battery_trends(readings_df, shard_rows=600), sample
    )


@pytest.mark.parametrize(
    ("plan", "label"),
    [
        (learning.predict_device_failure, "failed"),
        (learning.detect_unwell_animals, "unwell"),
    ],
)
class TestRisks:
    def test_every_device_has_a_risk_score(self, tables, result, label):
        devices_sql = f"""
            SELECT DISTINCT tenant_id, dev_id, {label}
            FROM sensor_readings LEFT JOIN device_labels USING (tenant_id, dev_id)
            WHERE dev_id IS NOT NULL"""
        assert_rows_equal(result.select(range(3)), run_sql(tables, devices_sql))
        assert all(0 <= row["risk"] <= 1 for row in collect_rows(result))

    def test_held_out_auc_meets_threshold(self, spark, large_sample, plan, label):
        scores_df = plan(spark, large_sample)
        auc = area_under_curve(collect_rows(scores_df), label)
        assert auc >= 0.85
        assert risk.evaluate_risk_scores(
            scores_df, label
        ).first().held_out_auc == pytest.approx(auc)


def test_risk_score_is_independent_of_own_label_and_device_id(spark, sample):
    def score_devices(readings_df, labels_df):
        scores_df = risk.cross_validate_risk_model(
            risk.build_failure_features(readings_df), labels_df, "failed"
        ).scores
        return {(row.tenant_id, row.dev_id): row.risk for row in scores_df.collect()}

    readings_df = read_table(spark, sample, "sensor_readings")
    labels_df = read_table(spark, sample, "device_labels")
    device = labels_df.where("failed").first()
    flipped_df = labels_df.withColumn(
        "failed", F.col("failed") != (F.col("dev_id") == device.dev_id)
    )
    before = score_devices(readings_df, labels_df)
    after = score_devices(
        *[
            df.withColumn("dev_id", F.reverse("dev_id"))
            for df in (readings_df, flipped_df)
        ]
    )
    assert (
        after[device.tenant_id, device.dev_id[::-1]]
        == before[device.tenant_id, device.dev_id]
    )
    assert sorted(after.values()) != sorted(before.values())


def test_watch_rank_orders_devices_by_risk_per_tenant(spark, awkward):
    scores = collect_rows(learning.detect_unwell_animals(spark, awkward))
    for tenant_rows in group_by(scores, "tenant_id").values():
        tenant_rows.sort(key=lambda row: (-row["risk"], row["dev_id"]))
        assert [row["watch_rank"] for row in tenant_rows] == list(
            range(1, len(tenant_rows) + 1)
        )


@pytest.mark.parametrize("plan", [learning.window_anomaly_scores])
def test_anomaly_scores_are_squared_mahalanobis_distances(tables, result):
    minute_means_sql = f"""{READINGS_SQL}
        SELECT tenant_id, dev_id, minute_start AS window_start, avg(COLUMNS({MEAN_COLUMNS}))
        FROM usable GROUP BY ALL"""
    expected = []
    for rows in group_by(run_sql(tables, minute_means_sql), "tenant_id").values():
        vectors = np.array([[row[name] for name in MEAN_COLUMNS] for row in rows])
        scores = [None] * len(rows)
        can_fit = len(rows) >= 30 and np.ptp(vectors, axis=0).all()
        if can_fit and np.linalg.det(np.corrcoef(vectors.T)) >= 1e-6:
            centred = vectors - vectors.mean(axis=0)
            scores = (
                (centred @ np.linalg.inv(np.cov(vectors.T)) * centred)
                .sum(axis=1)
                .tolist()
            )
        expected += [
            r | {"score": s, "abnormal": (s or 0) > 18.47} for r, s in zip(rows, scores)
        ]
    assert_rows_equal(result, expected)


def test_anomaly_scores_are_null_for_small_samples_or_singular_covariance(spark):
    rng = random.Random(6)

    def generate_readings(tenant, count, humidity_fn):
        for minute in range(count):
            time = datetime(2024, 1, 1, 0, minute)
            temperature = rng.randrange(30)
            yield {
                "tenant_id": tenant,
                "dev_id": "tag",
                "readable_time": time,
                "temperature": temperature,
                "humidity": humidity_fn(temperature),
                "acceleration": rng.uniform(900, 1100),
                "pressure": rng.uniform(990, 1010),
            }

    readings = [
        *generate_readings("sound", 30, lambda _: rng.uniform(20, 60)),
        *generate_readings("short", 29, lambda _: rng.uniform(20, 60)),
        *generate_readings("constant", 40, lambda _: 40.1),
        *generate_readings("dependent", 40, lambda temperature: 2 * temperature + 1),
    ]
    scores = anomaly.compute_anomaly_scores(
        frame(spark, "sensor_readings", readings)
    ).collect()
    assert len(scores) == len(readings)
    assert {row.tenant_id for row in scores if row.score is not None} == {"sound"}


@pytest.mark.parametrize("plan", [learning.forecast_temperature])
def test_forecast_covers_held_out_hours_for_devices_with_enough_history(tables, result):
    expected_sql = f"""{READINGS_SQL},
        past AS (
            SELECT tenant_id, dev_id, avg(temperature) AS baseline FROM usable
            WHERE readable_time < '2024-06-01' GROUP BY ALL
            HAVING count(DISTINCT date_trunc('hour', readable_time)) >= 6)
        SELECT tenant_id, dev_id, date_trunc('hour', readable_time) AS hour_start,
            avg(temperature) AS actual, baseline
        FROM usable JOIN past USING (tenant_id, dev_id)
        WHERE readable_time >= '2024-06-01' GROUP BY ALL"""
    assert_rows_equal(result.drop_columns("predicted"), run_sql(tables, expected_sql))
    assert all(math.isfinite(row["predicted"]) for row in collect_rows(result))


def test_forecast_beats_baseline_without_data_leakage(spark, sample):
    readings_df = read_table(spark, sample, "sensor_readings")
    rows = collect_rows(forecast.forecast_temperature(readings_df))
    mae = {
        name: fmean(abs(r[name] - r["actual"]) for r in rows)
        for name in ("predicted", "baseline")
    }
    assert mae["predicted"] <= mae["baseline"] / 4
    is_future = F.col("readable_time") >= F.lit(forecast.FORECAST_START)
    temperature = F.col("temperature")
    perturbed_temp = F.when(is_future & temperature.between(0, 39), 0).otherwise(
        temperature
    )
    forecast_df = forecast.forecast_temperature(
        readings_df.withColumn("temperature", perturbed_temp)
    )
    assert_rows_equal(forecast_df.drop("actual"), rows)


@pytest.mark.parametrize("plan", [learning.predict_load_time])
def test_load_time_is_predicted_for_every_held_out_file(tables, result):
    held_out_sql = f"""{LOADS_SQL}
        SELECT file_name, file_size, load_s AS actual_s FROM files
        WHERE file_size > 0 AND load_s > 0 AND started_at >= '2024-05-01'"""
    assert_rows_equal(result.select(range(3)), run_sql(tables, held_out_sql))
    for row in collect_rows(result):
        assert 0 < row["predicted_s"] < math.inf
        assert row["slower_than_expected"] == (row["actual_s"] > 2 * row["predicted_s"])


def test_load_time_is_accurate_on_held_out_files(spark, sample):
    rows = collect_rows(learning.predict_load_time(spark, sample))
    assert median(abs(row["predicted_s"] / row["actual_s"] - 1) for row in rows) <= 0.15


def test_load_time_handles_empty_training_set(spark, sample):
    files_df = timed_files(read_table(spark, sample, "file_reports"))
    predictions_df = load_time.predict_load_time(
        files_df, datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert predictions_df.where("predicted_s > 0").count() == files_df.count()

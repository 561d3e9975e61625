"""Tests for streaming job behavior across micro-batches."""

import math
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from herdflow.folders import materialize
from herdflow.jobs.producer import publish_readings
from herdflow.plans import windows
from herdflow.plans._shared import await_stream_table, profiles, readings
from herdflow.plans.alerts import stream_maintenance_watch
from herdflow.plans.messages import (
    DEDUPE_DELIVERIES_SQL,
    READ_TOPICS_SQL,
    dedupe_deliveries,
    read_topics,
)
from herdflow.schemas import TABLE_SCHEMAS
from herdflow.session import parallel_listing_config, estimate_input_bytes
from herdflow.sources.logs import BatchLog, OrderedBatchLog
from herdflow.sources.replay import StreamReplayer
from herdflow.sources.tables import read_table, stream_table
from herdflow.sources.topics import MESSAGE_SCHEMA, FolderTopics
from herdflow.streaming import live_tables
from herdflow.streaming.closed_windows import LateDataWindows
from herdflow.streaming.message_endpoint import MessageEndpoint
from herdflow.streaming.runner import (
    ROCKSDB_STATE_CONFIG,
    await_queries,
    start_foreach_batch,
)
from herdflow.streaming.schema_guard import SchemaValidator
from herdflow.streaming.services import AnalyticsService
from herdflow.streaming.spikes import SpikeDetector
from herdflow.streaming.window_reports import FullReport, ReportPublisher
from herdflow.streaming.window_scoring import WindowScoring
from tests.support.awkward_tables import USUAL_VALUES
from tests.support.plain_platform import ReferencePlatform, where
from tests.support.tables import (
    assert_rows_equal,
    floor_time,
    frame,
    group_by,
    load,
    to_nanos,
    collect_rows,
    run_sql,
)

MIDNIGHT = datetime(2024, 1, 1)


def reading(second, **overrides):
    event_time = MIDNIGHT + timedelta(seconds=second)
    id_fields = {"reading_id": second, "tenant_id": "farm", "dev_id": "tag"}
    time_fields = {
        "readable_time": event_time,
        "arrived_at": event_time,
        "time_ns": to_nanos(event_time),
    }
    return (
        {name: values[0] for name, values in USUAL_VALUES.items()}
        | id_fields
        | time_fields
        | overrides
    )


@pytest.fixture
def feed(spark, folder):
    """Return an empty sensor readings log that tests can append batches to."""
    return BatchLog(folder / "feed", TABLE_SCHEMAS["sensor_readings"])


def append_readings(feed, *readings):
    feed.append(
        frame(feed.folder.spark, "sensor_readings", readings), feed.next_label()
    )


def test_closed_window_drops_late_readings_and_evicts_state(folder, feed):
    job = LateDataWindows(feed.stream(), folder)
    future_reading = reading(9000, arrived_at=MIDNIGHT)
    for batch in (
        [reading(10), future_reading],
        [reading(30), reading(600)],
        [reading(20), reading(590)],
    ):
        append_readings(feed, *batch)
        job.run()
    counts = {
        row["window_start"].minute: row["total_output_rows"]
        for row in collect_rows(job.read())
    }
    assert counts == {0: 2, 9: 1, 10: 1}
    drop_metrics = job.drops.read().orderBy("batch_no").collect()
    assert [row.dropped_windows for row in drop_metrics] == [0, 0, 1]
    assert drop_metrics[-1].open_windows == 2


def test_start_also_logs_dropped_windows(folder, feed):
    job = LateDataWindows(feed.stream(), folder)
    for batch in ([reading(600)], [reading(20), reading(1200)]):
        append_readings(feed, *batch)
        await_queries(job.start())
    assert [
        row.dropped_windows for row in job.drops.read().orderBy("batch_no").collect()
    ] == [0, 1]


def test_idle_device_state_is_retained_without_rewrite(
    spark, folder, feed, monkeypatch
):
    monkeypatch.setattr("herdflow.sources.logs.COMPACTED_AT_ONCE", 2)
    job = SpikeDetector(folder / "job")
    events = [
        reading(10, temperature=10.0),
        reading(5, temperature=30.0, arrived_at=MIDNIGHT + timedelta(seconds=11)),
        reading(20, dev_id="other", temperature=10.0),
        reading(30, temperature=15.0),
    ]
    for event in events:
        append_readings(feed, event)
        await_queries(job.start(feed.stream()))
    assert [(row.reading_id, row.jump) for row in job.alerts.read().collect()] == [
        (30, 5)
    ]
    state_log = BatchLog(folder / "job" / "last", "dev_id string")
    assert [
        row.dev_id for row in state_log.read(state_log.batches()[-1]).collect()
    ] == ["tag"]


def test_jobs_leave_session_config_unchanged(spark, folder, feed):
    original_conf = spark.conf.getAll
    append_readings(feed, reading(10))
    job = live_tables.window_metrics(feed.stream(), folder)
    await_queries(job.start())
    assert job.read().count() == 1 and spark.conf.getAll == original_conf
    assert not original_conf.keys() & parallel_listing_config(spark).keys()


@pytest.mark.parametrize("plan", [windows.stream_late_data])
def test_only_late_readings_may_be_dropped(tables, result):
    max_event_time, windowed_rows = datetime.min, []
    for row in ReferencePlatform(tables).ordered(
        "sensor_readings", "arrived_at", "reading_id"
    ):
        event_time = row["readable_time"]
        if None not in (row["dev_id"], event_time) and event_time <= row["arrived_at"]:
            is_late = max_event_time - event_time >= timedelta(seconds=60)
            windowed_rows.append(
                row
                | {"late": is_late, "window_start": floor_time(event_time, minutes=1)}
            )
            max_event_time = max(max_event_time, event_time)
    group_keys = ["tenant_id", "dev_id", "window_start"]
    actual = group_by(collect_rows(result), *group_keys)
    expected = group_by(windowed_rows, *group_keys)
    assert set(actual) <= set(expected)
    for window, rows in expected.items():
        actual_count = sum(row["total_output_rows"] for row in actual[window])
        assert len(where(rows, late=False)) <= actual_count <= len(rows)
        if actual_count == len(rows):
            (report,), temperatures = actual[window], [
                row["temperature"] for row in rows
            ]
            finite_values = [
                value
                for value in temperatures
                if value is not None and math.isfinite(value)
            ]
            assert report["temperature"] == (
                pytest.approx(fmean(finite_values)) if finite_values else None
            )
            assert report["window_end"] - report["window_start"] == timedelta(minutes=1)


def test_state_is_restored_from_rocksdb_with_cluster_config(spark, awkward, setting):
    for name, value in ROCKSDB_STATE_CONFIG.items():
        setting(name, value)
    history_df = windows.window_history(spark, awkward)
    assert_rows_equal(history_df, run_sql(awkward, windows.WINDOW_HISTORY_SQL))
    assert_rows_equal(
        dedupe_deliveries(spark, awkward), run_sql(awkward, DEDUPE_DELIVERIES_SQL)
    )


def test_large_backlog_is_processed_in_multiple_batches(
    spark, folder, awkward, monkeypatch
):
    monkeypatch.setattr("herdflow.sources.tables.BYTES_PER_CORE_AND_BATCH", 8000)
    readings(spark, awkward).repartition(6).write.parquet(
        f"{folder.path}/sensor_readings.parquet"
    )
    job = live_tables.fleet_stats(
        stream_table(spark, folder.path, "sensor_readings"), folder
    )
    assert_rows_equal(
        await_stream_table(job), run_sql(awkward, windows.FLEET_WINDOW_STATS_SQL)
    )
    assert len(job.changes.batches()) > 2
    assert (
        len(
            list(
                StreamReplayer(
                    readings(spark, folder.path), "arrived_at", folder
                ).deliveries()
            )
        )
        > 2
    )


def test_replay_batch_size_is_bounded_regardless_of_batch_count(
    spark, folder, monkeypatch
):
    df = materialize(
        spark.range(6000).selectExpr("timestamp_seconds(id) AS at"), "instants"
    )
    monkeypatch.setattr(
        "herdflow.sources.replay.batch_bytes", lambda _: estimate_input_bytes(df) // 120
    )
    monkeypatch.setattr("herdflow.session.SCAN_BYTES_PER_TASK", 0)
    assert len(list(StreamReplayer(df, "at", folder).deliveries())) >= 120
    (replay_folder,) = [
        folder / name for name in folder.names() if name.startswith("arrived")
    ]
    batch_sizes = dict(
        spark.read.parquet(replay_folder.path).groupBy("delivery").count().collect()
    )
    assert sum(batch_sizes.values()) == 6000 and max(batch_sizes.values()) <= 60


@pytest.fixture
def in_small_batches(spark, folder, awkward, monkeypatch):
    """Return the path to a copy of the edge-case tables that streams in three micro-batches."""
    monkeypatch.setattr("herdflow.sources.tables.BYTES_PER_CORE_AND_BATCH", 1)
    for name in ("sensor_readings", "topic_messages", "tenant_profiles"):
        df = read_table(spark, awkward, name).repartition(3)
        df.write.parquet(f"{folder.path}/{name}.parquet")
    return folder.path


def test_emitted_reports_are_independent_of_micro_batch_size(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("herdflow.sources.tables.BYTES_PER_CORE_AND_BATCH", 12_000)
    assert_rows_equal(
        windows.emit_full_report(spark, awkward),
        ReferencePlatform(awkward).emit_full_report(),
    )


def test_endpoint_rejects_out_of_order_backlog(spark, folder, awkward):
    posts = BatchLog(folder / "posts", TABLE_SCHEMAS["stream_posts"])
    profiles_df = profiles(spark, awkward)
    endpoint = MessageEndpoint(folder, FolderTopics(folder / "topics"))

    def submit_post(day):
        post = {"post_id": day, "tenant_id": "farm", "payload": b"{}"}
        timestamped_post = post | {"received_at": MIDNIGHT + timedelta(day)}
        posts.append(
            frame(spark, "stream_posts", [timestamped_post]), posts.next_label()
        )
        await_queries(endpoint.start(posts.stream(), profiles_df))

    submit_post(2)
    with pytest.raises(StreamingQueryException, match="order of receipt"):
        submit_post(1)
    assert endpoint.verdicts.read().count() == 1


def test_streaming_missing_table_raises(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, folder.path, "sensor_readings")


def test_subsequent_movement_retracts_stillness_alert(folder, feed):
    job = live_tables.stillness_alerts(feed.stream(), folder)
    still_batch = [reading(second) for second in range(12)]
    moving_batch = [reading(99, acceleration=1032)]
    for batch, expected_count in ((still_batch, 1), (moving_batch, 0)):
        append_readings(feed, *batch)
        await_queries(job.start())
        assert job.read().count() == expected_count


def test_late_reading_merges_two_movement_bouts(folder, feed):
    job = live_tables.movement_bouts(feed.stream(), folder)
    for seconds, expected_sizes in (([0, 60, 91], [1, 1, 1]), ([30], [3, 1])):
        append_readings(
            feed, *[reading(second, acceleration=1100) for second in seconds]
        )
        await_queries(job.start())
        assert [
            bout.readings for bout in job.read().orderBy("bout_start").collect()
        ] == expected_sizes


def test_only_changed_windows_are_published(spark, folder, awkward):
    data_topics = FolderTopics(folder / "data")
    report_topics = FolderTopics(folder / "reports")
    for batch_id, seconds in enumerate([[0, 61], [62], [600]]):
        publish_readings(
            frame(spark, "sensor_readings", list(map(reading, seconds))),
            data_topics,
            str(batch_id),
        )
        queries = ReportPublisher(folder, report_topics).start(
            data_topics.subscribe(), profiles(spark, awkward)
        )
        await_queries(queries)
    keys = [
        row.msg_key
        for row in report_topics.read().orderBy("msg_id", "msg_key").collect()
    ]
    assert keys == [f"tag|2024-01-01T00:{minute:02}:00Z" for minute in (0, 1, 1, 10)]
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.fixture
def one_file_per_batch(monkeypatch, setting):
    """Disable partition coalescing so writes produce multiple files; read one per micro-batch."""
    monkeypatch.setattr("herdflow.sources.tables.BYTES_PER_CORE_AND_BATCH", 1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_ordered_log_preserves_order_across_micro_batches(
    spark, folder, one_file_per_batch
):
    log = OrderedBatchLog(folder / "log", "id bigint", ["id"])
    batches = []
    for start in (0, 100):
        log.append(spark.range(start, start + 100).repartition(3), log.next_label())

    def collect_batch(batch_df, batch_id):
        batches.append(sorted(row.id for row in batch_df.collect()))

    await_queries(
        start_foreach_batch(log.stream(), folder / "checkpoint", collect_batch)
    )
    assert sum(batches, []) == list(range(200)) and max(map(len, batches)) < 50


def test_split_backlog_keeps_on_time_readings_and_prunes_consumed_batches(
    spark, folder, awkward, one_file_per_batch
):
    data_topics = FolderTopics(folder / "data", in_order=True)
    report_topics = FolderTopics(folder / "reports")
    backlog = [reading(600 * i) for i in (3, 0, 2, 1)]
    publish_readings(frame(spark, "sensor_readings", backlog), data_topics)
    job = ReportPublisher(folder, report_topics)
    await_queries(job.start(data_topics.subscribe(), profiles(spark, awkward)))
    keys = [row.msg_key for row in report_topics.read().orderBy("msg_id").collect()]
    assert keys == [f"tag|2024-01-01T00:{minute:02}:00Z" for minute in (0, 10, 20, 30)]
    decoded_batches = job.feed.quarantine.batches()
    assert (
        len(decoded_batches) == 4
        and job.feed.readings.batches() == decoded_batches[-1:]
    )

    publish_readings(frame(spark, "sensor_readings", [reading(2400)]), data_topics, "1")
    await_queries(
        ReportPublisher(folder, report_topics).start(
            data_topics.subscribe(), profiles(spark, awkward)
        )
    )
    assert report_topics.read().count() == 5


def test_tenant_jobs_run_concurrently(spark, folder, awkward):
    topics = FolderTopics(folder / "topics")
    topics.publish(frame(spark, MESSAGE_SCHEMA, load(awkward, "topic_messages")), "0")
    jobs = {tenant: FullReport(folder / tenant) for tenant in ("farm", "zoo_data")}
    await_queries(
        query
        for tenant, job in jobs.items()
        for query in job.start(
            topics.subscribe([f"{tenant}_data"]), profiles(spark, awkward), every=None
        )
    )
    expected = ReferencePlatform(awkward).stream_window_metrics()
    for tenant, job in jobs.items():
        assert_rows_equal(job.reports.read(), where(expected, tenant_id=tenant))


def test_service_stages_run_concurrently_with_processing_time_trigger(
    spark, folder, awkward
):
    service = AnalyticsService(folder)
    profiles_df = profiles(spark, awkward)
    queries = service.start(
        stream_table(spark, awkward, "stream_posts"), profiles_df, "1 second"
    )
    try:
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        service.reports(profiles_df),
        ReferencePlatform(awkward).posts_to_tenant_reports(),
    )


def test_schema_validator_forwards_valid_messages_and_publishes_errors(
    spark, folder, awkward
):
    valid_topics = FolderTopics(folder / "passed")
    error_topics = FolderTopics(folder / "errors")
    messages_df = stream_table(spark, awkward, "topic_messages")
    await_queries(
        SchemaValidator(folder, valid_topics, error_topics).start(
            messages_df, profiles(spark, awkward)
        )
    )
    expected = list(ReferencePlatform(awkward).schema_drift())
    assert_rows_equal(
        valid_topics.read().drop("msg_key"), where(expected, reject_reason=None)
    )
    status_expr = "get_json_object(string(payload), '$.status') AS status"
    assert_rows_equal(
        error_topics.read().selectExpr("msg_id", "topic", status_expr),
        [
            row | {"topic": row["tenant_id"] + "_error"}
            for row in expected
            if row["reject_reason"]
        ],
    )


def test_window_scoring_accepts_custom_model(spark, folder, feed, awkward):
    append_readings(
        feed,
        reading(0, temperature=21),
        reading(1, temperature=23),
        reading(2, tenant_id="gone"),
    )
    result_topics = FolderTopics(folder / "results")
    profiles_df = profiles(spark, awkward)
    job = WindowScoring(
        feed.stream(),
        profiles_df,
        folder,
        result_topics,
        lambda batch: -batch["temperature"],
    )
    await_queries(job.start())
    assert [(row.topic, row.score) for row in job.read().collect()] == [
        ("farm_ml_result", -22.0)
    ]

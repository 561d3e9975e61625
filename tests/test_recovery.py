"""Check that jobs produce the same results when restarted after a crash between any two writes."""

import threading

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from herdflow.jobs.file_ingest import FileIngest
from herdflow.jobs.loaders import import_readings
from herdflow.operators.messages import sensor_readings, topic_positions
from herdflow.plans import alerts, messages, monitoring, windows
from herdflow.plans._shared import profiles, readings
from herdflow.sources.logs import BatchLog
from herdflow.sources.replay import StreamReplayer
from herdflow.sources.staging import Staging
from herdflow.sources.tables import read_table
from herdflow.sources.topics import FolderTopics
from herdflow.streaming import live_tables
from herdflow.streaming.closed_windows import WindowHistory
from herdflow.streaming.deliveries import ReadingDeduplicator
from herdflow.streaming.monitors import RateAlerts, TenantMonitor
from herdflow.streaming.runner import await_queries
from herdflow.streaming.services import AnalyticsService, MessageIngest
from herdflow.streaming.spikes import SpikeDetector
from herdflow.streaming.triggered_analysis import TriggeredAnalysis
from herdflow.streaming.window_reports import FullReport
from herdflow.streaming.window_scoring import WindowScoring
from tests.support.plain_platform import ReferencePlatform
from tests.support.tables import assert_rows_equal, run_sql


class PlannedCrash(Exception):
    pass


@pytest.fixture(autouse=True)
def crashes(monkeypatch):
    """Inject a crash after each newly appended batch. Replays add nothing, so they don't crash."""
    original_append = BatchLog.append
    crash_enabled = threading.Event()

    def append_and_crash(log, df, batch):
        added = original_append(log, df, batch)
        if added and crash_enabled.is_set():
            raise PlannedCrash
        return added

    def retry_until_success(run_job):
        crash_enabled.set()
        for attempt in range(30):
            try:
                run_job()
            except (PlannedCrash, StreamingQueryException) as error:
                assert "PlannedCrash" in f"{error!r} {error}"
            else:
                crash_enabled.clear()
                return attempt
        pytest.fail("the job never got through")

    monkeypatch.setattr(BatchLog, "append", append_and_crash)
    return retry_until_success


@pytest.fixture
def replayed(spark, folder, awkward, crashes):
    """Replay a table in three batches, calling ``start_job`` to recreate the job on each attempt."""

    def replay(table_name, arrival_col, start_job):
        source = StreamReplayer(
            read_table(spark, awkward, table_name), arrival_col, folder, deliveries=3
        )
        assert all(
            [
                crashes(lambda: await_queries(start_job(source.stream)))
                for _ in source.deliveries()
            ]
        )
        return source.stream

    return replay


@pytest.fixture
def known(spark, awkward):
    return profiles(spark, awkward)


def test_file_ingest(spark, folder, awkward, known, crashes):
    uploads_df = read_table(spark, awkward, "uploads")
    assert crashes(lambda: FileIngest(folder).run(uploads_df, known))
    FileIngest(folder).run(uploads_df, known)
    assert_rows_equal(
        FileIngest(folder).totals(known),
        ReferencePlatform(awkward).batch_ingest_end_to_end(),
    )
    assert (folder / "staging").names() == []


def test_batch_replay_succeeds_after_staging_cleanup(
    spark, folder, awkward, known, monkeypatch
):
    def clear_and_crash(staging, files):
        monkeypatch.undo()
        staging.clear(files)
        raise PlannedCrash

    monkeypatch.setattr(Staging, "clear", clear_and_crash)
    uploads_df = read_table(spark, awkward, "uploads")
    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        FileIngest(folder).run(uploads_df, known)
    FileIngest(folder).run(uploads_df, known)
    assert_rows_equal(
        FileIngest(folder).totals(known),
        ReferencePlatform(awkward).batch_ingest_end_to_end(),
    )


def test_files_staged_during_downtime_are_loaded_on_restart(folder, known, monkeypatch):
    def crash(staging, files):
        monkeypatch.undo()
        raise PlannedCrash

    monkeypatch.setattr(Staging, "clear", crash)
    ingest = FileIngest(folder)
    ingest.staging.folder.write_file("1_calls.txt", b"header\na,f,1,2")
    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        await_queries(ingest.manager.start(known))
    ingest.staging.folder.write_file("2_calls.txt", b"header\na,f,2,2")
    await_queries(FileIngest(folder).manager.start(known))
    loaded = sorted(row.file_name for row in ingest.manager.reports.read().collect())
    assert loaded == ["1_calls.txt", "2_calls.txt"]


def test_task_retries_do_not_write_duplicates(
    spark, folder, awkward, known, monkeypatch
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost on purpose")

    def inject_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    original_arranged = BatchLog._arranged
    monkeypatch.setattr(
        BatchLog,
        "_arranged",
        lambda log, df: inject_failure(original_arranged(log, df)),
    )
    monkeypatch.setattr(
        "herdflow.sources.staging.spread", lambda df, *cols: inject_failure(df)
    )
    FileIngest(folder).run(read_table(spark, awkward, "uploads"), known)
    assert_rows_equal(
        FileIngest(folder).totals(known),
        ReferencePlatform(awkward).batch_ingest_end_to_end(),
    )


def test_message_ingest(folder, awkward, known, replayed):
    replayed(
        "stream_posts",
        "received_at",
        lambda posts: MessageIngest(folder).start(posts, known),
    )
    expected = ReferencePlatform(awkward).stream_ingest_end_to_end()
    assert_rows_equal(MessageIngest(folder).write_status(known), expected)


def test_analytics_service(folder, awkward, known, replayed):
    replayed(
        "stream_posts",
        "received_at",
        lambda posts: AnalyticsService(folder).start(posts, known),
    )
    assert_rows_equal(
        AnalyticsService(folder).reports(known),
        ReferencePlatform(awkward).posts_to_tenant_reports(),
    )


def test_full_report(folder, awkward, known, replayed):
    replayed(
        "topic_messages",
        "arrived_at",
        lambda s: FullReport(folder).start(s, known, every=None),
    )
    reference = ReferencePlatform(awkward)
    job = FullReport(folder)
    assert_rows_equal(job.reports.read(), reference.stream_window_metrics())
    rejected = [row for row in reference.decode_messages() if row["reject_reason"]]
    assert_rows_equal(
        job.feed.quarantine.read().selectExpr(
            "source_id AS msg_id", "reject_reason", "payload"
        ),
        rejected,
    )


def test_deduplication(spark, folder, awkward, replayed):
    replayed(
        "sensor_readings", "arrived_at", lambda s: ReadingDeduplicator(folder).start(s)
    )
    expected = run_sql(awkward, messages.DEDUPE_DELIVERIES_SQL)
    assert_rows_equal(ReadingDeduplicator(folder).passed.read(), expected)
    state_df = spark.read.parquet((folder / "seen").path)
    assert state_df.columns == ["millisecond", "tenant_id", "dev_id", "batch"]
    assert not (folder / "checkpoint" / "state").exists()


def test_topic_positions(folder, awkward, replayed):
    def create_table(stream):
        return live_tables.LiveTable(folder, topic_positions(stream), ["topic"])

    stream = replayed(
        "topic_messages", "arrived_at", lambda stream: create_table(stream).start()
    )
    assert_rows_equal(
        create_table(stream).read(), run_sql(awkward, messages.READ_TOPICS_SQL)
    )


def test_maintenance_list(spark, folder, awkward, known, replayed):
    def create_table(stream):
        readings_stream = sensor_readings(stream, known)
        return live_tables.maintenance_list(
            readings_stream, readings(spark, awkward), folder
        )

    stream = replayed(
        "topic_messages", "arrived_at", lambda stream: create_table(stream).start()
    )
    assert_rows_equal(
        create_table(stream).read(),
        ReferencePlatform(awkward).stream_maintenance_watch(),
    )


def test_window_history(folder, awkward, replayed):
    replayed(
        "sensor_readings",
        "arrived_at",
        lambda stream: WindowHistory(folder).start(stream),
    )
    assert_rows_equal(
        WindowHistory(folder).read(), run_sql(awkward, windows.WINDOW_HISTORY_SQL)
    )


def test_spike_detector(folder, awkward, replayed):
    replayed(
        "sensor_readings",
        "arrived_at",
        lambda stream: SpikeDetector(folder).start(stream),
    )
    assert_rows_equal(
        SpikeDetector(folder).alerts.read(), run_sql(awkward, alerts.SPIKE_ALERTS_SQL)
    )


def test_tenant_monitor(folder, awkward, replayed):
    replayed(
        "message_writes",
        "started_at",
        lambda stream: TenantMonitor(folder).start(stream),
    )
    assert_rows_equal(
        TenantMonitor(folder).status.read(),
        run_sql(awkward, monitoring.TENANT_STATUS_SQL),
    )


def test_triggered_analysis(spark, folder, awkward, known, replayed):
    def start_job(stream):
        return TriggeredAnalysis(folder).start(
            sensor_readings(stream, known), readings(spark, awkward)
        )

    replayed("topic_messages", "arrived_at", start_job)
    job = TriggeredAnalysis(folder)
    expected = list(ReferencePlatform(awkward).alert_triggered_analysis())
    assert expected
    assert_rows_equal(job.read(), expected)
    assert_rows_equal(job.notices.read().drop("completed_at"), expected)


def test_rate_alerts(folder, awkward, known, replayed):
    stream = replayed(
        "message_writes", "started_at", lambda s: RateAlerts(s, known, folder).start()
    )
    job = RateAlerts(stream, known, folder)
    assert_rows_equal(job.read(), run_sql(awkward, monitoring.INGEST_RATE_ALERTS_SQL))
    flagged_df = job.read().where("too_fast OR too_slow")
    assert flagged_df.count() > 0
    assert flagged_df.exceptAll(job.notices.read()).isEmpty()


@pytest.mark.parametrize(
    ("create", "sql"),
    [
        (
            lambda s, profiles_df, folder: live_tables.device_status(s, folder),
            alerts.DEVICE_STATUS_SQL,
        ),
        (
            lambda s, profiles_df, folder: live_tables.movement_bouts(s, folder),
            alerts.MOVEMENT_BOUTS_SQL,
        ),
        (
            lambda s, profiles_df, folder: live_tables.sliding_stats(s, folder),
            windows.SLIDING_WINDOW_STATS_SQL,
        ),
        (live_tables.surroundings_alerts, alerts.ENVIRONMENT_ALERTS_SQL),
        (
            lambda s, profiles_df, folder: WindowScoring(
                s, profiles_df, folder, FolderTopics(folder / "out")
            ),
            alerts.SCORE_WINDOWS_SQL,
        ),
    ],
    ids=["status", "bouts", "sliding", "surroundings", "scores"],
)
def test_live_tables(folder, awkward, known, replayed, create, sql):
    stream = replayed(
        "sensor_readings", "arrived_at", lambda s: create(s, known, folder).start()
    )
    assert_rows_equal(create(stream, known, folder).read(), run_sql(awkward, sql))

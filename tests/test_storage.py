"""Tests for folders, batch logs, topics and tenant tables."""

import json
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from herdflow.folders import Folder, IterationCheckpoint
from herdflow.jobs import bookkeeping, loaders, purge
from herdflow.jobs.trend_workflow import TrendWorkflow
from herdflow.jobs.window_repair import WindowTable, get_readings_for_repair
from herdflow.operators.reports import UnknownTenant
from herdflow.operators.windows import window_metrics
from herdflow.operators.wrangling import Wrangling
from herdflow.plans._shared import profiles, readings, report_messages
from herdflow.plans.windows import read_tenant_reports
from herdflow.schemas import DATASETS, SENSOR, TRACE
from herdflow.session import get_shared_path, unless_chosen
from herdflow.sources import topics
from herdflow.sources.keyed_json import read_keyed_json, read_profiles
from herdflow.sources.logs import (
    UpsertLog,
    BatchLog,
    SnapshotTable,
    TenantPartitionedLog,
)
from herdflow.sources.tables import read_table
from herdflow.sources.tenant_store import TenantStore
from tests.support.plain_platform import ReferencePlatform, upsert_records, where
from tests.support.plain_records import parse_json_members
from tests.support.tables import assert_rows_equal, frame, load, collect_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def load_uploads(spark, tables, store, batch="first"):
    uploads_df = read_table(spark, tables, "uploads")
    loaders.load_uploads(uploads_df, profiles(spark, tables), store, batch, *DATASETS)


def test_new_folders_are_created_under_checkpoint_dir(spark, folder):
    assert folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_does_not_fall_back_to_local_path():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_path(SimpleNamespace(conf={}, sparkContext=context))


def test_config_default_is_restored_when_last_context_exits(spark):
    unset_key = "spark.sql.files.maxPartitionNum"
    user_set_key = "spark.sql.shuffle.partitions"
    first, second = (
        unless_chosen(spark, {unset_key: "7", user_set_key: "7"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("7", "4")
    assert (spark.conf.get(unset_key, None), spark.conf.get(user_set_key)) == (
        None,
        "4",
    )


def test_remove_rejects_user_supplied_folder(spark, tmp_path):
    user_folder = (Folder(spark, str(tmp_path)) / "data").create()
    with pytest.raises(PermissionError):
        user_folder.remove()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_subfolders(spark.sql("SELECT 'data'"))
    assert user_folder.exists()


def test_remove_rejects_path_traversal(spark, folder):
    sibling = (folder / "neighbour").create()
    with pytest.raises(ValueError, match="not a folder name"):
        folder / ".."
    with pytest.raises(PySparkException, match="does not lie inside"):
        (folder / "inner").create().remove_subfolders(
            spark.sql("SELECT '../neighbour'")
        )
    assert sibling.exists()


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint("doubling")
    df = checkpoint.advance(spark.range(3))
    for _ in range(2):
        df = checkpoint.advance(df.selectExpr("2 * id AS id"))
    assert ids(df) == [0, 4, 8]
    assert len(list(Path(get_shared_path(spark)).glob("*/doubling-*"))) == 1


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    log = BatchLog(folder, "id bigint")
    log.append(spark.range(2), "a")
    log.append(spark.range(5), "a")
    with pytest.raises(PySparkException):
        log.append(spark.range(10, 20, 1, 4).where("assert_true(id < 19) IS NULL"), "b")
    assert ids(log.read()) == [0, 1]
    log.append(spark.range(10, 12), "b")
    assert ids(log.read()) == [0, 1, 10, 11]


def test_compaction_bounds_batch_count_and_keeps_appends_idempotent(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("herdflow.sources.logs.COMPACTED_AT_ONCE", 4)
    table = UpsertLog(folder, "key bigint, id bigint", ["key"])
    for i in [*range(50), 3, 49]:
        table.append(
            spark.range(i, i + 1, 1, 1).withColumn("key", F.col("id") % 20), f"{i:02}"
        )
    assert len(folder.names()) == 5 and int(table.next_label()) == 50
    assert ids(table.current()) == list(range(30, 50))


@pytest.mark.parametrize("own", [True, False])
def test_compaction_recovers_from_crash_and_deletes_only_owned_folders(
    spark, folder, monkeypatch, own
):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1, 1, 1).withColumn(
            "tenant_id", F.lit("farm")
        )

    monkeypatch.setattr("herdflow.sources.logs.COMPACTED_AT_ONCE", 2)
    log = TenantPartitionedLog(
        replace(folder, own=own), make_batch(0).schema, compacting=True
    )
    for batch_id, failing_method in enumerate(
        [None, None, "move_to", None, "remove", None, None]
    ):
        with monkeypatch.context() as patch, suppress(OSError):
            if failing_method:
                patch.setattr(Folder, failing_method, Mock(side_effect=OSError))
                log.append(make_batch(batch_id), str(batch_id))
        log.append(make_batch(batch_id), str(batch_id))
        assert ids(log.read_tenant("farm")) == list(range(batch_id + 1))
    assert len(log.batches()) <= 4 and ("batch=0" in folder.names()) != own


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_tasks_write_directly_to_tenant_partitions(spark, folder, setting, file_format):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = spark.range(100).selectExpr(
        "id",
        "array('farm', 'zoo', '007', 'Gäst/1', '', null)[int(id % 6)] AS tenant_id",
        "timestamp_micros(1000000000000001 * (id - 50)) AS at",
        "array('a\\nb', null) AS texts",
        "if(id % 2 = 0, X'00FF', null) AS payload",
    )
    log = TenantPartitionedLog(folder, df.schema.toNullable(), file_format)
    batch_path = Path(log.append(df, "0").path)
    assert log.read().count() == 100 and df.exceptAll(log.read()).isEmpty()
    assert ids(log.read_tenant("Gäst/1")) == list(range(3, 100, 6))
    assert len(list(batch_path.iterdir())) == 6
    assert {path.suffix for path in batch_path.glob("*/*")} == {f".{file_format}"}


def test_two_writers_do_not_compact_the_same_batch_twice(spark, tmp_path):
    first, second = (
        BatchLog(Folder(spark, str(tmp_path)), "id bigint") for _ in range(2)
    )
    for i in range(3):
        first.append(spark.range(i, i + 1), str(i))
    assert first.rewrite(["0", "1"], lambda df: df)
    assert not second.rewrite(["0", "1", "2"], lambda df: df)
    assert ids(second.read()) == [0, 1, 2]


def test_snapshot_table_expires_only_versions_it_wrote(spark, folder):
    SnapshotTable(folder, "id bigint").write(spark.range(1))
    table = SnapshotTable(folder, "id bigint")
    for version in range(1, 6):
        table.write(spark.range(version, version + 1))
    assert ids(table.read()) == [5]
    assert ids(table.read(before="0000000005")) == [4]
    assert ids(table.versions()) == [0, 3, 4, 5]


def test_file_load_is_idempotent(spark, folder, awkward):
    store = TenantStore(folder / "store")
    for batch in ("first", "first", "second"):
        load_uploads(spark, awkward, store, batch)
    compacted_store = TenantStore(folder / "compacted")
    store.compact_into(compacted_store)
    for dataset in DATASETS:
        expected = upsert_records(ReferencePlatform(awkward).lines, dataset.name)
        columns = ["tenant_id", *dataset.columns, "line_no"]
        assert_rows_equal(store.read(dataset).select(columns), expected)
        assert_rows_equal(compacted_store.versions(dataset).select(columns), expected)


def test_large_load_writes_same_rows_without_caching(
    spark, folder, awkward, monkeypatch
):
    small_store = TenantStore(folder / "small")
    large_store = TenantStore(folder / "large")
    load_uploads(spark, awkward, small_store)
    monkeypatch.setattr("herdflow.session.SCAN_BYTES_PER_TASK", 0)
    monkeypatch.delattr("herdflow.sources.tenant_store.cached")
    for _ in range(2):
        load_uploads(spark, awkward, large_store)

    def read_contents(store):
        logs = [store.quarantine, *store.tables.values()]
        return [sorted(map(repr, collect_rows(log.read()))) for log in logs]

    assert read_contents(large_store) == read_contents(small_store) and all(
        read_contents(large_store)
    )
    assert large_store.folder.names() == small_store.folder.names()
    files = list(Path(folder.path).glob("*/sensor/*/*/*.parquet"))
    times_per_file = [
        pq.ParquetFile(file).read()["readable_time"].to_pylist() for file in files
    ]
    assert times_per_file and all(times == sorted(times) for times in times_per_file)


def test_time_filter_is_pushed_down_to_readings_scan(folder, capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    TenantStore(folder).readings().where("readable_time >= '2024-07-01'").explain()
    assert "GreaterThanOrEqual(readable_time" in capsys.readouterr().out


def test_invalid_lines_are_quarantined_with_file_line_and_reason(
    spark, folder, awkward
):
    store = TenantStore(folder)
    load_uploads(spark, awkward, store)
    expected = [
        line | {"source": line["file_name"], "source_id": line["upload_id"]}
        for line in ReferencePlatform(awkward).lines
        if line["reject_reason"]
    ]
    assert_rows_equal(store.quarantine.read().drop("origin", "received_at"), expected)


def test_tenant_read_scans_only_its_own_partition(spark, folder, awkward):
    store = TenantStore(folder)
    load_uploads(spark, awkward, store)
    expected = where(collect_rows(store.read(SENSOR)), tenant_id="Farm")
    for file in Path(folder.path).glob("sensor/*/tenant=farm/*.parquet"):
        file.write_text("damaged on purpose")
    assert expected
    assert_rows_equal(store.read(SENSOR, tenant_id="Farm"), expected)


def test_wrangler_transforms_only_its_own_tenants_rows(spark, folder, awkward):
    def wrangle(df):
        return df.withColumns({"duration": F.lit(0), "tenant_id": F.lit("007")})

    store = TenantStore(folder, Wrangling({"calls": wrangle}))
    load_uploads(spark, awkward, store)
    expected = [
        row | {"duration": "0"} if row["tenant_id"] == "calls" else row
        for row in ReferencePlatform(awkward).load_trace_text()
    ]
    assert_rows_equal(store.read(TRACE).select("tenant_id", *TRACE.columns), expected)


def test_readings_with_null_keys_are_quarantined(spark, folder, awkward):
    store = TenantStore(folder)
    loaders.import_readings(readings(spark, awkward), store, "stored")
    null_key_df = readings(spark, awkward).where(
        "dev_id IS NULL OR readable_time IS NULL"
    )
    assert_rows_equal(
        store.quarantine.read().selectExpr("source_id AS reading_id"), null_key_df
    )


def test_purge_does_not_modify_other_tenants_files(spark, folder, awkward):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(folder.path).rglob("*.parquet")
        }

    stored_tables = purge.write_partitioned_by_tenant(
        {"trace": read_table(spark, awkward, "invocations")}, folder
    )
    expected = {
        path: mtime
        for path, mtime in get_mtimes().items()
        if path.parent.name != "tenant=gone"
    }
    assert expected != get_mtimes()
    for _ in range(2):
        purge.purge_removed_tenants(stored_tables, profiles(spark, awkward))
        assert get_mtimes() == expected


def test_removed_tenant_is_purged_from_loaded_tables(spark, folder, awkward):
    store = TenantStore(folder)
    load_uploads(spark, awkward, store)
    sizes = collect_rows(store.sizes())
    purge.purge_removed_tenants(
        store.tables, profiles(spark, awkward).where("tenant_id != 'Farm'")
    )
    assert where(sizes, tenant_id="Farm")
    assert_rows_equal(
        store.sizes(), [row for row in sizes if row["tenant_id"] != "Farm"]
    )


def test_removed_tenant_is_purged_from_quarantine(spark, folder, awkward):
    store = TenantStore(folder)
    load_uploads(spark, awkward, store)
    rejected = collect_rows(store.quarantine.read())
    active_profiles_df = profiles(spark, awkward).where("tenant_id != 'farm'")
    for _ in range(2):
        purge.purge_log(store.quarantine, store.quarantine.owner, active_profiles_df)
    on_disk_df = spark.read.parquet(store.quarantine.folder.path).drop("batch")
    assert where(rejected, tenant_id="farm")
    assert_rows_equal(
        on_disk_df, [row for row in rejected if row["tenant_id"] != "farm"]
    )


def test_repaired_table_matches_batch_report(spark, folder, awkward):
    table = WindowTable(folder)
    readings_df = readings(spark, awkward)
    table.store_timely(readings_df)
    for _ in range(2):
        table.repair(readings_df)
        assert_rows_equal(table.read(), window_metrics(readings_df))


def test_repair_reads_only_windows_with_late_readings(spark):
    readings_df = spark.range(600).selectExpr(
        "id",
        "'farm' AS tenant_id",
        "string(id % 2) AS dev_id",
        "timestamp_seconds(id) AS readable_time",
        "timestamp_seconds(if(id IN (61, 420), 9000, id)) AS arrived_at",
    )
    assert ids(get_readings_for_repair(readings_df)) == [
        *range(61, 120, 2),
        *range(420, 480, 2),
    ]
    assert ids(get_readings_for_repair(readings_df.where("id < 60"))) == []


def test_workflow_rerun_overwrites_results(spark, folder, awkward):
    profiles_df = profiles(spark, awkward)
    messages_df = report_messages(spark, awkward)
    all_results = collect_rows(TrendWorkflow(folder).run(messages_df, profiles_df))
    TrendWorkflow(folder).run(messages_df, profiles_df.where("tenant_id = 'farm'"))
    assert_rows_equal(
        TrendWorkflow(folder).results.read(), where(all_results, tenant_id="farm")
    )


def test_reports_are_served_to_known_tenants_only(spark, awkward):
    expected = where(ReferencePlatform(awkward).read_tenant_reports(), tenant_id="farm")
    assert_rows_equal(read_tenant_reports(spark, awkward, "farm"), expected)
    with pytest.raises(UnknownTenant):
        read_tenant_reports(spark, awkward, "gone")


def test_malformed_receipt_files_are_quarantined(spark, folder, awkward):
    receipt_files_df = read_table(spark, awkward, "receipt_files")
    bookkeeping.collect_receipts(receipt_files_df, folder)
    expected = [
        row
        for row in load(awkward, "receipt_files")
        if parse_json_members(row["content"]) is None
    ]
    assert_rows_equal(
        BatchLog(folder / "quarantine", receipt_files_df.schema).read(), expected
    )


def test_final_usage_counters_are_saved_as_json_keyed_by_tenant(
    spark, folder, awkward, monkeypatch
):
    monkeypatch.setattr("herdflow.sources.keyed_json.ENTRIES_PER_FILE", 4)
    request_dfs = [
        read_table(spark, awkward, name) for name in ("uploads", "stream_posts")
    ]
    usage_df = bookkeeping.finalize_tenant_usage(
        *request_dfs, profiles(spark, awkward), folder
    )
    schema = "stream struct<used_bytes: bigint, left_bytes: bigint>"
    saved_df = read_keyed_json(spark, (folder / "counters").path, "tenant_id", schema)
    assert_rows_equal(
        saved_df.select("tenant_id", "stream.*"), usage_df.where("channel = 'stream'")
    )


def test_profiles_are_read_from_one_json_file_per_endpoint(spark, tmp_path):
    upload_limits = {
        "farm": {"file_type": ["csv"], "max_memory_size": 10 * 2**30, "colour": "green"}
    }
    message_limits = {
        "farm": {"max_memory_size": 7, "uploaded_data_size": 3},
        "zoo": {"max_data_size": 1},
    }
    paths = [tmp_path / "uploads.json", tmp_path / "messages.json"]
    for path, limits in zip(paths, [upload_limits, message_limits]):
        path.write_text(json.dumps(limits, indent=2))
    farm, zoo = read_profiles(spark, *map(str, paths)).orderBy("tenant_id").collect()
    assert farm.file_type == ["csv"]
    assert (farm.max_memory_size, farm.uploaded_data_size) == (10 * 2**30, None)
    assert (farm.max_stream_size, farm.streamed_data_size, zoo.max_data_size) == (
        7,
        3,
        1,
    )


def test_messages_round_trip_through_kafka_schema(spark):
    message = {
        "topic": "t",
        "msg_key": "k",
        "payload": b"{}",
        "arrived_at": datetime(2024, 1, 1),
        "msg_id": 4,
    }
    messages_df = frame(spark, topics.MESSAGE_SCHEMA, [message])
    broker_columns = {
        "timestamp": F.timestamp_seconds(F.lit(1704067200)),
        "offset": F.lit(4),
    }
    kafka_df = topics.to_kafka(messages_df).withColumns(
        {"key": F.col("key").cast("binary"), **broker_columns}
    )
    assert_rows_equal(topics.from_kafka(kafka_df), [message])

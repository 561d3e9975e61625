"""Tests for the staging area and staging manager. The malformed files are synthetic test data."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from herdflow.folders import Folder
from herdflow.jobs.file_ingest import FileIngest
from herdflow.jobs.upload_endpoint import UploadEndpoint
from herdflow.operators.ingest_log import compute_platform_stats
from herdflow.operators.windows import window_metrics
from herdflow.plans._shared import profiles
from herdflow.schemas import SENSOR, TRACE
from herdflow.sources.raw_files import read_files
from herdflow.sources.staging import Staging
from herdflow.sources.tables import read_table
from herdflow.sources.tenant_store import TenantStore
from herdflow.streaming.runner import await_queries
from herdflow.streaming.staged_files import StagingManager
from tests.support import plain_records
from tests.support.awkward_tables import RandomDataGenerator
from tests.support.plain_platform import (
    ReferencePlatform,
    upsert_records,
    filter_valid,
    where,
    window_reports,
    normalize_keys,
)
from tests.support.tables import assert_rows_equal, frame, from_nanos

FILE_SCHEMA = "upload_id bigint, receive_ns bigint, tenant_id string, extension string, content string"


def upload(upload_id, tenant, extension, content):
    return dict(
        upload_id=upload_id,
        receive_ns=1,
        tenant_id=tenant,
        extension=extension,
        content=content,
    )


def read_file_contents(folder):
    return {
        path.name: path.read_bytes()
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


def test_accepted_files_are_staged_with_receipts(spark, folder, sample):
    staging = Staging(folder / "staging")
    endpoint = UploadEndpoint(folder, staging)
    endpoint.admit(read_table(spark, sample, "uploads"), profiles(spark, sample))
    accepted = where(ReferencePlatform(sample).files, verdict="accepted")
    assert read_file_contents(staging.folder) == {
        f["staged_name"]: f["content"].encode() for f in accepted
    }
    assert_rows_equal(
        endpoint.receipts.read().withColumnRenamed("file_received_size", "file_size"),
        accepted,
    )


def test_ingested_data_supports_downstream_analytics(spark, folder, sample):
    ingest = FileIngest(folder)
    ingest.run(read_table(spark, sample, "uploads"), profiles(spark, sample))
    readings_df = ingest.store.readings()
    reports_df = ingest.manager.file_reports()
    assert readings_df.dtypes == read_table(spark, sample, "sensor_readings").dtypes
    assert reports_df.dtypes == read_table(spark, sample, "file_reports").dtypes

    lines = where(ReferencePlatform(sample).lines, verdict="accepted")
    expected_readings = [
        row | {"arrived_at": from_nanos(row["receive_ns"])}
        for row in upsert_records(lines, "sensor")
    ]
    assert_rows_equal(window_metrics(readings_df), window_reports(expected_readings))
    platform_stats = (
        compute_platform_stats(reports_df).where("scope = 'platform'").first()
    )
    assert (platform_stats.rows_total, platform_stats.rows_ingested) == (
        len(lines),
        len(filter_valid(lines)),
    )


def test_external_files_are_loaded_once_and_left_in_place(
    spark, folder, tmp_path, awkward
):
    staging = Staging(Folder(spark, str(tmp_path)))
    store = TenantStore(folder / "store")
    external_files = {
        "1_calls.txt": b"header\na,f,1,2\na,\xff,1,2\r\na,f,2,3",
        "2_calls.txt": b"",
        "3_farm.txt": b"not for sensors",
        "notes": b"stray",
        "4_calls.txt": b"header\na,f,1,5\n",
        "5_calls.txt": b"",
    }
    for names in (list(external_files)[:4], ["4_calls.txt"], ["5_calls.txt"]):
        for name in names:
            (tmp_path / name).write_bytes(external_files[name])
        manager = StagingManager(folder, staging, store)
        await_queries(manager.start(profiles(spark, awkward)))

    reports = (
        manager.reports.read()
        .select("file_name", "rows_ingested", "rows_failed")
        .collect()
    )
    assert sorted(map(tuple, reports)) == [
        ("1_calls.txt", 2, 1),
        ("2_calls.txt", 0, 0),
        ("3_farm.txt", None, None),
        ("4_calls.txt", 1, 0),
        ("5_calls.txt", 0, 0),
        ("notes", None, None),
    ]
    durations = {row.end_timestamp: row.duration for row in store.read(TRACE).collect()}
    assert durations == {"1": "5", "2": "3"}
    assert {
        row.payload: row.reject_reason for row in store.quarantine.read().collect()
    } == {
        b"a,\xff,1,2": "unreadable",
        b"not for sensors": "no_loader",
        b"stray": "no_loader",
    }
    assert read_file_contents(staging.folder) == external_files


def test_single_run_archives_all_files(spark, folder, tmp_path, awkward):
    (tmp_path / "1_calls.txt").write_text("header\na,f,1,2\n")
    (tmp_path / "2_calls.txt").write_text("")
    staging = Staging(Folder(spark, str(tmp_path)))
    staging.put(frame(spark, FILE_SCHEMA, [upload(3, "farm", "csv", "header")]))
    staged_files = read_file_contents(staging.folder)
    manager = StagingManager(folder, staging, TenantStore(folder / "store"))
    await_queries(
        manager.start(profiles(spark, awkward), archive=(folder / "archive").path)
    )
    assert (
        len(staged_files) == 3
        and read_file_contents(folder / "archive") == staged_files
    )
    assert staging.folder.names() == []


def test_task_count_does_not_scale_with_file_count(spark, folder, awkward):
    def get_next_task_id():
        rdd = spark.sparkContext.range(1, numSlices=1)
        return rdd.map(lambda _: TaskContext.get().taskAttemptId()).first()

    staging = Staging(folder / "staging")
    uploads = [upload(i, "calls", "txt", f"header\na,f,{i},2") for i in range(1000)]
    staging.put(frame(spark, FILE_SCHEMA, uploads))
    manager = StagingManager(folder, staging, TenantStore(folder / "store"))
    start_task_id = get_next_task_id()
    await_queries(manager.start(profiles(spark, awkward)))
    assert get_next_task_id() - start_task_id < len(uploads) / 2
    assert manager.reports.read().where("rows_ingested = 1").count() == len(uploads)


def test_backlog_is_loaded_in_bounded_batches(spark, folder, awkward, monkeypatch):
    monkeypatch.setattr("herdflow.sources.tables.BYTES_PER_CORE_AND_BATCH", 20)
    staging = Staging(folder / "staging")
    uploads = [upload(i, "calls", "txt", f"header\na,f,{i},2") for i in range(10)]
    staging.put(frame(spark, FILE_SCHEMA, uploads))
    Path(staging.folder.path, "2_calls.txt._COPYING_").write_text("header\na,f")
    manager = StagingManager(folder, staging, TenantStore(folder / "store"))
    for _ in range(2):
        await_queries(manager.start(profiles(spark, awkward)))
    assert len(manager.reports.batches()) == 2
    assert sorted(row.upload_id for row in manager.reports.read().collect()) == list(
        range(10)
    )
    assert staging.folder.names() == ["2_calls.txt._COPYING_"]


def test_handles_tenant_id_exceeding_file_name_limit(spark, folder):
    tenant = "牧场" * 50
    tenant_profiles = [{"tenant_id": tenant, "dataset": "trace", "file_type": ["txt"]}]
    uploads = [
        upload(i, tenant, "txt", text) for i, text in enumerate(["header\na,f,1,2", ""])
    ]
    uploads_df = frame(
        spark, "uploads", [row | {"file_name": "a.txt"} for row in uploads]
    )
    ingest = FileIngest(folder)
    ingest.run(uploads_df, frame(spark, "tenant_profiles", tenant_profiles))
    reports_df = ingest.manager.reports.read().select(
        "upload_id", "file_name", "rows_ingested"
    )
    assert sorted(reports_df.collect()) == [
        (0, f"1_{tenant}.txt", 1),
        (1, f"1_{tenant}.txt", 0),
    ]
    assert ingest.store.read(TRACE, tenant_id=tenant).count() == 1
    assert ingest.staging.folder.names() == []


@pytest.mark.parametrize("long_file_bytes", [0, 1000])
def test_parsing_is_independent_of_file_size(spark, folder, awkward, long_file_bytes):
    csv_line = "1,2024-07-08 23:05:10,1012,1,2,3,2900,40,1000,20,tag"
    csv_with_bom = "\ufeff" + ",".join(plain_records.FIELDS["sensor"]) + "\n" + csv_line
    uploads = [
        upload(1, "farm", "csv", csv_with_bom),
        upload(2, "calls", "txt", "header\r\na,f,1,2\r"),
        upload(3, "pictures", "png", "no\nloader"),
    ]
    staging = Staging(folder / "staging", long_file_bytes)
    store = TenantStore(folder / "store")
    staging.put(frame(spark, FILE_SCHEMA, uploads))
    manager = StagingManager(folder, staging, store)
    await_queries(manager.start(profiles(spark, awkward)))
    reports_df = manager.reports.read().select(
        "upload_id", "rows_ingested", "rows_failed"
    )
    assert sorted(reports_df.collect()) == [(1, 0, 1), (2, 1, 0), (3, None, None)]
    assert [row.duration for row in store.read(TRACE).collect()] == ["2\r"]
    quarantined_df = store.quarantine.read().select("source_id", "line_no", "payload")
    assert sorted(quarantined_df.collect()) == [
        (1, 2, csv_line.encode()),
        (3, None, b"no\nloader"),
    ]


def test_tenant_files_are_split_on_line_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("herdflow.sources.raw_files.PART_BYTES", 4)
    (tmp_path / "a 100%.csv").write_bytes(b"a,b\n1\n2\r\nmuch longer\n\n\xff")
    chunks = read_files(spark, str(tmp_path), "farm").orderBy("lines_before").collect()
    expected = [(0, b"a,b\n"), (1, b"1\n2\r\n"), (3, b"much longer\n"), (4, b"\n\xff")]
    assert [(chunk.lines_before, chunk.content) for chunk in chunks] == expected
    assert {chunk.header for chunk in chunks} == {b"a,b\n"}


@pytest.mark.parametrize(
    ("tenant", "dataset", "extension"),
    [
        ("gäst 1/2:%*+[x]", SENSOR, "csv"),
        ("farm", SENSOR, "json"),
        ("calls", TRACE, "txt"),
    ],
)
def test_large_files_are_read_in_chunks(
    spark, folder, monkeypatch, awkward, tenant, dataset, extension
):
    monkeypatch.setattr("herdflow.sources.raw_files.PART_BYTES", 9000)
    generator = RandomDataGenerator(9)
    files = [
        {"upload_id": i, "receive_ns": 1, "tenant_id": tenant, "extension": extension}
        | {"content": generator.content(tenant, extension, most_lines=max_lines)}
        for i, max_lines in enumerate([5, 1500, 1500, 1500])
    ]
    unsupported_file = files[0] | {
        "upload_id": 9,
        "tenant_id": "pictures",
        "content": "x" * 3000,
    }
    staging = Staging(folder / "staging", long_file_bytes=2000)
    store = TenantStore(folder / "store")
    staging.put(frame(spark, FILE_SCHEMA, [*files, unsupported_file]))
    await_queries(
        StagingManager(folder, staging, store).start(profiles(spark, awkward))
    )

    records = [
        record | {"source_id": file["upload_id"]}
        for file in files
        for record in plain_records.parse_file_records(
            file["content"], extension, dataset.name
        )
    ]
    stored_df = store.versions(dataset).select("source_id", "line_no", *dataset.columns)
    assert_rows_equal(stored_df, normalize_keys(filter_valid(records), dataset.name))
    assert (
        store.quarantine.read().count() == len(records) - len(filter_valid(records)) + 1
    )
    assert store.quarantine.read().where("source_id = 9").first().payload == b"x" * 3000
    assert staging.folder.names() == []

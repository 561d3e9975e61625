"""Compare record parsing and request admission plans with a pure Python reference."""

from functools import cache
from itertools import pairwise

import pytest

from herdflow.operators.load_times import LOAD_TIME_COLUMNS
from herdflow.plans import (
    alerts,
    files,
    history,
    messages,
    monitoring,
    quality,
    windows,
)
from tests.support import plain_records
from tests.support.plain_platform import ReferencePlatform, filter_valid, where
from tests.support.tables import assert_rows_equal, group_by, collect_rows, run_sql

platform = cache(ReferencePlatform)


def decoded(messages):
    """Yield published sensor messages with each payload replaced by its decoded fields."""
    for message in collect_rows(messages):
        members = plain_records.parse_json_members(message["payload"])
        string_fields = {name for name, value, _ in members if isinstance(value, str)}
        assert (len(members), string_fields) == (11, {"readable_time", "dev-id"})
        record = plain_records.record(
            plain_records.parse_json_as_strings(message.pop("payload")), "sensor"
        )
        fields = {
            n: record[n]
            for n in ("dev_id", "readable_time", "time_ns", *plain_records.MEASURES)
        }
        assert fields | message == message | fields
        yield message | fields


@pytest.mark.parametrize("plan", [files.csv_to_topic])
def test_published_csv_lines_decode_to_typed_values(tables, result):
    lines = filter_valid(platform(tables).scan_csv())
    expected = [line | {"topic": line["tenant_id"] + "_data"} for line in lines]
    assert_rows_equal(decoded(result), expected)


@pytest.mark.parametrize("plan", [messages.publish_rows])
def test_published_readings_decode_to_stored_values(tables, result):
    publishable_sql = f"""
        SELECT *, reading_id AS msg_id, tenant_id || '_data' AS topic
        FROM ({quality.DROP_INCOMPLETE_SQL})
        WHERE dev_id != '' AND isfinite(COLUMNS('acceleration|humidity|pressure|temperature'))"""
    assert_rows_equal(decoded(result), run_sql(tables, publishable_sql))


@pytest.mark.parametrize("plan", [windows.publish_report_updates])
def test_latest_published_reports_aggregate_on_time_readings(tables, result):
    expected = [
        report
        | {
            "topic": report["tenant_id"] + "_report",
            "msg_key": f"{report['dev_id']}|{report['window_start'].isoformat()}Z",
        }
        for report in platform(tables).timely_reports()
    ]
    published = collect_rows(result)
    payloads = [
        {"topic": row["topic"]} | plain_records.parse_report(row.pop("payload"))
        for row in published
    ]
    assert_rows_equal(published, expected)
    assert_rows_equal(payloads, expected)


def assert_ingest_metrics_consistent(items, size_col):
    by_size = sorted((item[size_col], item["ingest_time"]) for item in items)
    assert all(
        0 < a[1] <= b[1] and (a[0] == b[0]) == (a[1] == b[1])
        for a, b in pairwise(by_size)
    )
    for item in items:
        totals = [
            item[rate] * item["ingest_time"]
            for rate in ("ingest_rate_bs", "ingest_rate_rs")
        ]
        assert totals == pytest.approx([item[size_col], item["rows_ingested"]])


@pytest.mark.parametrize("plan", [files.file_ingest_report])
def test_file_reports_count_rows_and_allocate_ingest_time(tables, result):
    without_timings = result.drop_columns(
        ["ingest_time", "ingest_rate_bs", "ingest_rate_rs"]
    )
    assert_rows_equal(without_timings, platform(tables).file_ingest_report())
    assert_ingest_metrics_consistent(
        where(collect_rows(result), outcome="loaded"), "file_size"
    )


@pytest.mark.parametrize("plan", [monitoring.measured_ingest_rates])
def test_ingest_times_sum_to_batch_duration(tables, result):
    assert_rows_equal(
        result.drop_columns(LOAD_TIME_COLUMNS), platform(tables).loaded_items()
    )
    for (start, end), items in group_by(
        collect_rows(result), "started_at", "ended_at"
    ).items():
        seconds = sum(item["ingest_time"] for item in items)
        assert seconds == pytest.approx((end - start).total_seconds())
        assert_ingest_metrics_consistent(items, "size_bytes")

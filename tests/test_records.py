"""Test parsing text into records. All malformed input here is synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from herdflow.functions import forms
from herdflow.functions.names import staged_name_parts
from herdflow.functions.text_formats import csv_fields
from herdflow.operators import files
from herdflow.operators.records import decode_json
from herdflow.schemas import DATASETS, SENSOR, TRACE
from tests.support import plain_records
from tests.support.awkward_tables import RandomDataGenerator
from tests.support.tables import assert_rows_equal, frame, collect_rows


def assert_converts(spark, convert, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    results = collect_rows(input_df.withColumn("result", convert(F.col("text"))))
    assert {row["text"]: row["result"] for row in results} == cases


def test_parses_integers(spark):
    valid = {"+7": 7, "-0": 0, "007": 7, "9223372036854775807": 2**63 - 1}
    invalid = ["", " 7", "7\n", "7.0", "1e2", "7L", "٧", "9223372036854775808", None]
    assert_converts(spark, forms.parse_integer, valid | dict.fromkeys(invalid))


def test_parses_numbers(spark):
    valid = {"1.5": 1.5, "-2E+2": -200.0, "3": 3.0, "1e-99": 0.0}
    invalid = ["1.", ".5", "1f", "NaN", "Infinity", "0x1F", "1e39", " 1", "1,5"]
    assert_converts(
        spark,
        lambda text: forms.parse_number(text, "float"),
        valid | dict.fromkeys(invalid),
    )


def test_parses_timestamps(spark):
    equivalent = [
        "2024-07-08 23:05:10",
        "2024-07-09T02:05:10.0+03:00",
        "Jul 08 2024 23:05:10",
    ]
    invalid = [
        "2024-07-08",
        "2023-02-29 00:00:00",
        "1969-07-08 23:05:10",
        "2024-07-08 23:05:10 UTC",
    ]
    valid = dict.fromkeys(equivalent, datetime(2024, 7, 8, 23, 5, 10))
    assert_converts(spark, forms.parse_timestamp, valid | dict.fromkeys(invalid))


def test_csv_quoting(spark):
    valid = {
        "a,,b,": ["a", "", "b", ""],
        ',"a,b","",""""': ["", "a,b", "", '"'],
        '"say ""hi""", x,': ['say "hi"', " x", ""],
    }
    assert_converts(
        spark, csv_fields, valid | dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"""'])
    )


def test_parses_staged_file_names(spark):
    valid = {
        "17_client_1.csv": "17|client_1|csv",
        "5_a.b_data.tar.gz": "5|a.b_data.tar|gz",
    }
    invalid = [
        "17_client",
        "17_.csv",
        "17_client.",
        "x_client.csv",
        "9" * 19 + "_client.csv",
    ]

    def concat_name_parts(name):
        return F.concat_ws("|", *staged_name_parts(name).values())

    assert_converts(spark, concat_name_parts, valid | dict.fromkeys(invalid, ""))


def test_trace_values_preserve_raw_json_text(spark):
    payload = r"""{"app": 1, "app": "\u0061", "func": {"x" : [1.0]},
                   "end_timestamp": 1.50, "duration": 1e3}"""
    df = spark.createDataFrame(
        [(payload.encode(), "trace")], "payload binary, dataset string"
    )
    record = decode_json(df, TRACE).select(TRACE.columns).first()
    assert tuple(record) == ("a", '{"x" : [1.0]}', "1.50", "1e3")


def test_raw_json_text_is_preserved_with_deep_nesting_and_escaped_keys(spark):
    nested = '[ {"duration": "]"},' * 100 + "2.0" + "]" * 100
    payloads = [
        f'{{"extra": {nested}, "app": "a", "func": {nested} , "end_timestamp": 1.50, "duration": 1e3}}',
        r'{"app": "a", "func":[], "end_timestamp": 2, "end\u005ftimestamp": 1.50, "duration": 1e3}',
    ]
    rows = [(payload.encode(), "trace") for payload in payloads]
    decoded_df = decode_json(
        spark.createDataFrame(rows, "payload binary, dataset string"), TRACE
    )
    expected = [("a", nested, "1.50", "1e3"), ("a", "[]", "1.50", "1e3")]
    assert decoded_df.select(TRACE.columns).collect() == expected


def test_long_values_are_not_truncated(spark):
    app = 'x"\\' * 500_000
    payload = json.dumps(
        {"app": app, "func": "f", "end_timestamp": 1, "duration": [0] * 200_000}
    )
    df = spark.createDataFrame(
        [(payload.encode(), "trace")], "payload binary, dataset string"
    )
    record = decode_json(df, TRACE).first()
    assert (record.app, record.duration) == (app, json.dumps([0] * 200_000))


@pytest.mark.parametrize(("tenant", "dataset"), [("farm", SENSOR), ("calls", TRACE)])
def test_decoded_random_payloads_match_python_reference(spark, tenant, dataset):
    generator = RandomDataGenerator(7)
    messages = [
        {
            "no": i,
            "dataset": dataset.name,
            "payload": generator.payload(generator.texts(tenant, generator.moment())),
        }
        for i in range(30_000)
    ]
    decoded_df = decode_json(
        frame(spark, "no int, dataset string, payload binary", messages), *DATASETS
    )
    assert_rows_equal(
        decoded_df.select("no", "reject_reason", "reject_field", *dataset.columns),
        [
            m
            | plain_records.record(
                plain_records.parse_json_as_strings(m["payload"]), dataset.name
            )
            for m in messages
        ],
    )


@pytest.mark.parametrize(
    ("tenant", "dataset", "extension"),
    [("farm", SENSOR, "csv"), ("farm", SENSOR, "json"), ("calls", TRACE, "txt")],
)
def test_repartitioning_large_files_preserves_line_numbers(
    spark, monkeypatch, tenant, dataset, extension
):
    monkeypatch.setattr(files, "leaves_cores_idle", lambda df: False)
    monkeypatch.setattr(files, "LONG_FILE_BYTES", 20_000)
    generator = RandomDataGenerator(8)
    uploads = [
        {
            "upload_id": upload_id,
            "receive_ns": 0,
            "tenant_id": tenant,
            "file_name": extension,
        }
        | {"content": generator.content(tenant, extension, most_lines=max_lines)}
        for upload_id, max_lines in enumerate([100, 4000] * 6)
    ]
    profiles_df = frame(
        spark, "tenant_profiles", [{"tenant_id": tenant, "dataset": dataset.name}]
    )
    records_df = files.parse_upload_records(
        frame(spark, "uploads", uploads), profiles_df, *DATASETS
    )
    assert_rows_equal(
        records_df.select(
            "source_id", "line_no", "reject_reason", "reject_field", *dataset.columns
        ),
        [
            record | {"source_id": upload["upload_id"]}
            for upload in uploads
            for record in plain_records.parse_file_records(
                upload["content"], extension, dataset.name
            )
        ],
    )

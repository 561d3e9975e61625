"""Check the physical plan properties that jobs need to scale to a large cluster."""

import re

import pytest

from herdflow.plans import (
    files,
    history,
    learning,
    messages,
    monitoring,
    quality,
    tenants,
)

DECODING_JOBS = [
    files.scan_csv,
    messages.decode_messages,
    quality.error_rate,
    tenants.message_size,
]
OTHER_JOBS = [
    history.device_peer_comparison,
    history.normalize_history,
    history.seasonal_profile,
    learning.window_anomaly_scores,
    monitoring.files_in_flight,
    monitoring.ingest_bottlenecks,
    monitoring.smoothed_ingest_gap,
    quality.event_latency,
    quality.missing_data_gaps,
    quality.out_of_order_report,
    quality.reject_root_causes,
]


@pytest.fixture
def explained(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("plan", [*DECODING_JOBS, *OTHER_JOBS])
def test_plan_uses_only_distributed_jvm_operators(spark, sample, explained, plan):
    disallowed_operators = (
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow"
    )
    assert not re.findall(disallowed_operators, explained(plan(spark, sample)))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, explained):
    scan = explained(history.trend_analysis(spark, sample)).partition("FileScan")[2]
    assert "LessThan(pressure,1500.0)" in scan
    assert "IsNotNull(dev_id)" in scan
    assert not re.findall("battery|acceleration_x|arrived_at", scan)


@pytest.mark.parametrize("plan", [files.scan_csv, messages.decode_messages])
def test_decoding_parses_json_once_and_fits_jit_method_size_limit(
    spark, sample, explained, setting, plan
):
    setting("spark.sql.adaptive.enabled", "false")
    filtered_df = plan(spark, sample).where(
        "reject_reason IS NULL AND temperature > 20"
    )
    assert explained(filtered_df).count("from_json") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explained(filtered_df, "codegen")
    )
    assert max(map(int, method_sizes)) <= 8000


def test_text_files_are_decoded_without_a_json_parser(spark, sample, explained):
    assert "from_json" not in explained(files.scan_delimited_text(spark, sample))

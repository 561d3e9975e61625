"""Tests for admission verdicts at quota boundaries and for skewed tenants split across tasks."""

import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from herdflow.jobs.upload_endpoint import UploadEndpoint
from herdflow.operators import quota_tasks
from herdflow.operators.admission import admit_posts, admit_uploads
from herdflow.sources.staging import Staging
from tests.support.plain_platform import decide_posts, decide_uploads
from tests.support.tables import frame, load

NOON = datetime(2024, 7, 9, 12)
FARM_PROFILE = {"tenant_id": "farm", "file_type": ["csv"]}


def upload(upload_id, size=1, release_ns=None, **overrides):
    defaults = {
        "upload_id": upload_id,
        "receive_ns": upload_id,
        "tenant_id": "farm",
        "file_name": "a.csv",
    }
    return defaults | {"content": "x" * size, "release_ns": release_ns} | overrides


def post(post_id, size=1, **overrides):
    defaults = {
        "post_id": post_id,
        "received_at": NOON,
        "tenant_id": "farm",
        "payload": b"x" * size,
    }
    return defaults | overrides


@pytest.fixture
def segments_of(monkeypatch):
    return partial(monkeypatch.setattr, "herdflow.operators.quota.SEGMENT_ROWS")


def collect_ordered_verdicts(verdicts_df):
    return [
        verdict
        for _, verdict in sorted(verdicts_df.select("request_id", "verdict").collect())
    ]


def get_upload_verdicts(spark, uploads, profile):
    profiles_df = frame(spark, "tenant_profiles", [FARM_PROFILE | profile])
    return collect_ordered_verdicts(
        admit_uploads(frame(spark, "uploads", uploads), profiles_df)
    )


def get_post_verdicts(spark, posts, profile):
    profiles_df = frame(spark, "tenant_profiles", [FARM_PROFILE | profile])
    return collect_ordered_verdicts(
        admit_posts(frame(spark, "stream_posts", posts), profiles_df)
    )


def test_accepts_smaller_file_after_quota_rejection(spark):
    uploads = [upload(i, size) for i, size in enumerate([6, 6, 3, 1, 1, 0])]
    verdicts = get_upload_verdicts(
        spark, uploads, {"max_memory_size": 15, "uploaded_data_size": 5}
    )
    assert verdicts == [
        "accepted",
        "over_quota",
        "accepted",
        "accepted",
        "over_quota",
        "accepted",
    ]


def test_first_failing_check_determines_verdict(spark):
    uploads = [
        upload(0, tenant_id="nobody", content=None),
        upload(1, tenant_id="Farm", file_name="a.xml"),
        upload(2, 9, file_name="a.CSV"),
        upload(3, 4),
        upload(4, content="ééé"),
        upload(5, 4),
    ]
    limits = {"max_file_size": 4, "max_files_number": 1, "max_memory_size": 4}
    assert get_upload_verdicts(spark, uploads, limits) == [
        "missing_field",
        "unknown_tenant",
        "type_not_allowed",
        "accepted",
        "too_large",
        "too_many_files",
    ]


def test_file_slot_is_available_at_exact_release_time(spark):
    uploads = [upload(0, release_ns=2), upload(1, release_ns=9), upload(2), upload(10)]
    verdicts = get_upload_verdicts(
        spark, uploads, {"max_files_number": 2, "uploaded_files_number": 1}
    )
    assert verdicts == ["accepted", "too_many_files", "accepted", "too_many_files"]


def test_throttled_posts_do_not_consume_quota(spark):
    limits = {
        "max_stream_size": 5,
        "max_ingest_speed_bs": 10.0,
        "average_ingestion_time": 10.5,
    }
    verdicts = get_post_verdicts(spark, [post(0, 5), post(1, 5), post(2, 6)], limits)
    assert verdicts == ["throttled", "throttled", "over_quota"]


@pytest.mark.parametrize(
    ("limits", "share_never_released"),
    [
        ({}, 0.1),
        ({"max_memory_size": 10**9}, 0.1),
        ({"max_memory_size": 3000}, 0.1),
        ({"max_memory_size": 5, "uploaded_data_size": 9}, 0.1),
        ({"max_files_number": 3}, 0),
        ({"max_files_number": 30, "max_memory_size": 10**9}, 0.05),
        ({"max_files_number": 6, "max_memory_size": 2500}, 0.02),
    ],
)
def test_segmented_upload_verdicts_match_sequential_reference(
    spark, segments_of, limits, share_never_released
):
    segments_of(70)
    rng = random.Random(11)
    uploads = []
    for i in range(400):
        receive_ns = rng.randrange(300)
        never_released = rng.random() < share_never_released
        release_ns = (
            None if never_released else receive_ns + rng.choice([-1, 0, 1, 5, 20, 150])
        )
        uploads.append(
            upload(i, rng.choice([0, 1, 7, 30, 90]), release_ns, receive_ns=receive_ns)
        )
    expected = sorted(
        decide_uploads(uploads, {"farm": FARM_PROFILE | limits}),
        key=lambda r: r["upload_id"],
    )
    assert get_upload_verdicts(spark, uploads, limits) == [
        r["verdict"] for r in expected
    ]


def test_segmented_multi_tenant_post_verdicts_match_reference(
    spark, segments_of, awkward
):
    segments_of(40)
    posts = load(awkward, "stream_posts")
    profiles = load(awkward, "tenant_profiles")
    expected = decide_posts(
        posts, {profile["tenant_id"]: profile for profile in profiles}
    )
    verdicts_df = admit_posts(
        frame(spark, "stream_posts", posts), frame(spark, "tenant_profiles", profiles)
    )
    assert collect_ordered_verdicts(verdicts_df) == [
        r["verdict"] for r in sorted(expected, key=lambda r: r["post_id"])
    ]


def test_small_posts_consume_remaining_quota_across_segments(spark, segments_of):
    segments_of(20)
    sizes = [1 if i % 20 == 19 else 50 for i in range(100)]
    posts = [
        post(i, size, received_at=NOON + timedelta(i)) for i, size in enumerate(sizes)
    ]
    verdicts = get_post_verdicts(spark, posts, {"max_stream_size": 53})
    assert [i for i, verdict in enumerate(verdicts) if verdict == "accepted"] == [
        0,
        19,
        39,
        59,
    ]


@pytest.fixture
def looks(spark, monkeypatch):
    """Return an accumulator counting the requests evaluated sequentially across all tasks."""
    counter = spark.sparkContext.accumulator(0)
    original_decide = quota_tasks.decide

    def count_and_decide(requests, initial_states):
        counter.add(requests.num_rows)
        return original_decide(requests, initial_states)

    monkeypatch.setattr(quota_tasks, "decide", count_and_decide)
    return counter


def test_work_is_linear_when_tenant_stays_at_file_limit(spark, segments_of, looks):
    segments_of(10)
    uploads = [upload(i, release_ns=i + 7) for i in range(640)]
    verdicts = get_upload_verdicts(spark, uploads, {"max_files_number": 1})
    assert verdicts == ["too_many_files" if i % 7 else "accepted" for i in range(640)]
    assert len(uploads) <= looks.value <= 4 * len(uploads)


def test_python_evaluates_only_requests_contending_for_quota(spark, segments_of, looks):
    segments_of(50)
    uploads = [
        upload(i, 2 if i % 100 == 99 else 10, release_ns=i + 3) for i in range(400)
    ]
    verdicts = get_upload_verdicts(
        spark, uploads, {"max_files_number": 3, "max_memory_size": 905}
    )
    accepted_ids = [i for i, verdict in enumerate(verdicts) if verdict == "accepted"]
    assert accepted_ids == [*range(90), 99, 199] and looks.value == 4


def test_endpoint_persists_quota_and_file_slot_usage_across_batches(
    spark, folder, awkward
):
    profiles = load(awkward, "tenant_profiles")
    expected = decide_uploads(
        load(awkward, "uploads"), {row["tenant_id"]: row for row in profiles}
    )
    endpoint = UploadEndpoint(folder, Staging(folder / "staging"))
    for batch_id, uploads in enumerate(
        [expected[:35], [], expected[35:70], expected[70:]]
    ):
        endpoint.admit(
            frame(spark, "uploads", uploads),
            frame(spark, "tenant_profiles", profiles),
            str(batch_id),
        )
    expected.sort(key=lambda row: row["upload_id"])
    assert collect_ordered_verdicts(endpoint.verdicts.read()) == [
        row["verdict"] for row in expected
    ]

"""Admission control: accept or reject uploads and posts based on tenant limits.

Both request types produce the same columns: ``request_id``, ``tenant_id``,
``received_at``, ``size_bytes``, ``verdict`` and its HTTP ``status``. ``at`` is the receive time
at full precision. Requests are evaluated in ``at``, ``request_id`` order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import from_epoch_ns
from herdflow.operators.files import with_file_metadata
from herdflow.operators.quota import enforce_quotas
from herdflow.operators.skew import skew_join

# The HTTP status returned to the sender for each verdict, listed in the order the checks run.
HTTP_STATUS_BY_VERDICT = {
    "missing_field": 400,
    "unknown_tenant": 403,
    "type_not_allowed": 405,
    "too_large": 405,
    "too_many_files": 405,
    "over_quota": 405,
    "throttled": 405,
    "accepted": 201,
}

VERDICT_SCHEMA = """
    request_id bigint, tenant_id string, at bigint, received_at timestamp, size_bytes bigint,
    verdict string, status int"""


def is_accepted() -> Column:
    return F.col("verdict") == "accepted"


def join_profile(
    requests: DataFrame, profiles: DataFrame, request_id_col: str
) -> DataFrame:
    """Left-join requests to tenant profiles, with a ``known`` flag for those that match."""
    flagged_profiles = profiles.withColumn("known", F.lit(True))
    joined = skew_join(
        requests, flagged_profiles, ["tenant_id"], [request_id_col], "left"
    )
    return joined.withColumn("known", F.isnotnull("known"))


def prevalidate_uploads(uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run the stateless checks. ``verdict`` stays null for uploads that pass."""
    requests = with_file_metadata(uploads).select(
        F.col("upload_id").alias("request_id"),
        "tenant_id",
        F.col("receive_ns").alias("at"),
        F.col("file_size").alias("size_bytes"),
        F.col("release_ns").alias("release"),
        "extension",
    )
    is_allowed_type = F.array_contains("file_type", F.col("extension")).eqNullSafe(True)
    verdict = (
        _validate_sender(F.isnull("extension"))
        .when(~is_allowed_type, "type_not_allowed")
        .when(F.col("size_bytes") > F.col("max_file_size"), "too_large")
    )
    limits = profiles.select("tenant_id", "file_type", "max_file_size")
    with_limits = join_profile(requests, limits, "request_id")
    return with_limits.select(*requests.columns, verdict.alias("verdict"))


def prevalidate_posts(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run the stateless checks. ``verdict`` stays null for posts that pass.

    Nothing is accepted from a throttled tenant, so its quota check is also stateless.
    """
    requests = posts.select(
        F.col("post_id").alias("request_id"),
        "tenant_id",
        F.unix_micros("received_at").alias("at"),
        F.octet_length("payload").cast("long").alias("size_bytes"),
    )
    is_throttled = F.col("average_ingestion_time") > F.col("max_ingest_speed_bs")
    limits = profiles.select(
        "tenant_id",
        "max_data_size",
        _remaining_stream_quota(),
        is_throttled.alias("throttled"),
    )
    size = F.col("size_bytes")
    verdict = (
        _validate_sender(F.lit(False))
        .when(size > F.col("max_data_size"), "too_large")
        .when(F.col("throttled") & (size > F.col("room")), "over_quota")
        .when(F.col("throttled"), "throttled")
    )
    with_limits = join_profile(requests, limits, "request_id")
    return with_limits.select(*requests.columns, verdict.alias("verdict"))


def admit_uploads(uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the verdict for each upload, with its ``extension`` and ``release``.

    An accepted file consumes quota permanently and holds one of the tenant's file slots until it
    is released. The profile's counters give the initial permanent usage. Profiles may also include
    ``pending_releases``, the release times of additional files that are already staged.
    """
    has_pending = "pending_releases" in profiles.columns
    pending = F.col("pending_releases") if has_pending else F.lit(None)
    slots = F.col("max_files_number").cast("long") - F.zeroifnull(
        "uploaded_files_number"
    )
    quotas = profiles.select(
        "tenant_id",
        _remaining_quota("max_memory_size", "uploaded_data_size"),
        slots.alias("slots"),
        F.coalesce(pending, _empty_release_times()).alias("held"),
    )
    verdicts = enforce_quotas(prevalidate_uploads(uploads, profiles), quotas)
    return with_http_status(verdicts).withColumn(
        "received_at", from_epoch_ns(F.col("at"))
    )


def admit_posts(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the verdict for each post. Payloads are checked for size but not parsed."""
    null_long = F.lit(None).cast("long")
    quotas = profiles.select(
        "tenant_id",
        _remaining_stream_quota(),
        null_long.alias("slots"),
        _empty_release_times().alias("held"),
    )
    prevalidated = prevalidate_posts(posts, profiles).withColumn("release", null_long)
    verdicts = enforce_quotas(prevalidated, quotas).drop("release")
    return with_http_status(verdicts).withColumn(
        "received_at", F.timestamp_micros("at")
    )


def with_http_status(verdicts: DataFrame) -> DataFrame:
    status_map = F.map_from_arrays(
        F.lit(list(HTTP_STATUS_BY_VERDICT)),
        F.lit(list(HTTP_STATUS_BY_VERDICT.values())),
    )
    return verdicts.withColumn("status", status_map[F.col("verdict")])


def with_saved_counters(profiles: DataFrame, counters: DataFrame) -> DataFrame:
    """Override each profile's opening counters with the tenant's saved values, where present."""
    saved = counters.select("tenant_id", F.struct(*counters.columns).alias("_saved"))
    opening_counters = {
        name: F.coalesce(
            f"_saved.{name}", name if name in profiles.columns else F.lit(None)
        )
        for name in counters.columns
        if name != "tenant_id"
    }
    return (
        profiles.join(saved, "tenant_id", "left")
        .withColumns(opening_counters)
        .drop("_saved")
    )


def _validate_sender(extra_field_missing: Column) -> Column:
    has_missing_field = (
        F.isnull("tenant_id") | F.isnull("size_bytes") | extra_field_missing
    )
    return F.when(has_missing_field, "missing_field").when(
        ~F.col("known"), "unknown_tenant"
    )


def _remaining_quota(quota_col: str, used_col: str) -> Column:
    return F.try_subtract(quota_col, F.zeroifnull(used_col)).alias("room")


def _remaining_stream_quota() -> Column:
    return _remaining_quota("max_stream_size", "streamed_data_size")


def _empty_release_times() -> Column:
    return F.array().cast("array<bigint>")

"""Per-tenant reporting on traffic, quota usage and rejected requests."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.aggregates import total
from herdflow.functions.clock import HOUR, period_start
from herdflow.functions.names import DATA_TOPIC_SUFFIX, extract_topic_tenant
from herdflow.operators.admission import (
    admit_posts,
    admit_uploads,
    join_profile,
    is_accepted,
)
from herdflow.operators.records import with_json_keys
from herdflow.operators.skew import skew_join, spread


def admit_all_requests(
    uploads: DataFrame, posts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Union both endpoints' verdicts. ``channel`` is batch for uploads and stream for posts."""
    post_verdicts = admit_posts(posts, profiles).withColumn("channel", F.lit("stream"))
    upload_verdicts = admit_uploads(uploads, profiles).withColumn(
        "channel", F.lit("batch")
    )
    return post_verdicts.union(upload_verdicts.select(post_verdicts.columns))


def usage(verdicts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report usage, remaining quota and the first over-quota request per profile and channel."""
    account_key = ["tenant_id", "channel"]
    sort_key = F.struct("at", "request_id")
    first_over_quota = (
        verdicts.where(F.col("verdict") == "over_quota")
        .groupBy(account_key)
        .agg(F.min(sort_key).alias("first_short"))
    )
    accepted = (
        skew_join(
            verdicts.where(is_accepted()),
            first_over_quota,
            account_key,
            ["request_id"],
            "left",
        )
        .groupBy(account_key)
        .agg(
            F.count("*").alias("accepted"),
            F.sum("size_bytes").alias("accepted_bytes"),
            F.count_if(sort_key > F.col("first_short")).alias("accepted_afterwards"),
        )
    )
    accounts = profiles.selectExpr(
        "tenant_id",
        """stack(2, 'batch', uploaded_data_size, max_memory_size,
                    'stream', streamed_data_size, max_stream_size) AS (channel, opening, quota)""",
    )
    used_bytes = F.col("opening") + F.col("accepted_bytes")
    return (
        accounts.join(accepted, account_key, "left")
        .join(first_over_quota, account_key, "left")
        .fillna(0, ["opening", "accepted", "accepted_bytes", "accepted_afterwards"])
        .select(
            *account_key,
            "accepted",
            "accepted_bytes",
            used_bytes.alias("used_bytes"),
            (F.col("quota") - used_bytes).alias("left_bytes"),
            F.col("first_short.request_id").alias("first_over_quota_id"),
            "accepted_afterwards",
        )
    )


def build_closing_counters(usage: DataFrame) -> DataFrame:
    """Pivot ``usage`` to one row per tenant, with a struct of counters for each channel."""
    counters = F.struct("accepted", "used_bytes", "left_bytes")
    return (
        usage.groupBy("tenant_id")
        .pivot("channel", ["batch", "stream"])
        .agg(F.first(counters))
    )


def aggregate_requests(verdicts: DataFrame) -> DataFrame:
    """Count total requests, accepted requests and accepted bytes per tenant."""
    return verdicts.groupBy("tenant_id").agg(
        F.count("*").alias("requests"),
        F.count_if(is_accepted()).alias("accepted"),
        total(F.when(is_accepted(), F.col("size_bytes"))).alias("accepted_bytes"),
    )


def join_totals_to_profiles(profiles: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left-join per-tenant totals to the profiles' tenant ids, filling missing totals with zero."""
    joined = reduce(
        lambda acc, df: acc.join(df, "tenant_id", "left"),
        totals,
        profiles.select("tenant_id"),
    )
    return joined.fillna(0)


def summarize_rejections(rejections: DataFrame) -> DataFrame:
    """Aggregate rejected requests by channel, raw tenant id, hour and verdict."""
    hour = period_start("received_at", HOUR).alias("hour_start")
    return rejections.groupBy("channel", "tenant_id", hour, "verdict", "status").agg(
        F.count("*").alias("requests"),
        total("size_bytes").alias("refused_bytes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def find_unknown_tenants(
    uploads: DataFrame, posts: DataFrame, messages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the tenant ids that send data without a profile, with their traffic per channel."""

    def select_traffic(
        df: DataFrame, channel: str, tenant: Column, body_col: str
    ) -> DataFrame:
        size = F.octet_length(body_col).alias("size_bytes")
        return df.select(
            tenant.alias("tenant_id"), F.lit(channel).alias("channel"), size
        )

    all_traffic = (
        select_traffic(uploads, "upload", F.col("tenant_id"), "content")
        .union(select_traffic(posts, "post", F.col("tenant_id"), "payload"))
        .union(
            select_traffic(
                messages, "message", extract_topic_tenant(DATA_TOPIC_SUFFIX), "payload"
            )
        )
    )
    counts = [
        F.count_if(F.col("channel") == channel).alias(f"{channel}_count")
        for channel in ("upload", "post", "message")
    ]
    senders = all_traffic.groupBy("tenant_id").agg(
        *counts, total("size_bytes").alias("total_bytes")
    )
    # Avoid an anti join: it would be pushed below the aggregate and shuffle every row by tenant.
    joined = senders.join(
        profiles.selectExpr("tenant_id", "true AS known"), "tenant_id", "left"
    )
    return joined.where("tenant_id IS NOT NULL AND known IS NULL").drop("known")


def summarize_message_sizes(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize each tenant's post sizes in bytes and JSON keys, and count oversized posts."""
    complete_posts = spread(
        posts.where("tenant_id IS NOT NULL AND payload IS NOT NULL"), "post_id"
    )
    post_sizes = with_json_keys(complete_posts).select(
        "post_id",
        "tenant_id",
        F.octet_length("payload").cast("long").alias("size_bytes"),
        F.array_size("names").alias("keys"),
    )
    with_limits = join_profile(
        post_sizes, profiles.select("tenant_id", "max_data_size"), "post_id"
    )
    return with_limits.groupBy("tenant_id").agg(
        F.count("*").alias("posts"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.count("keys").alias("json_objects"),
        total("keys").alias("total_keys"),
        F.sum((F.col("size_bytes") > F.col("max_data_size")).cast("int")).alias(
            "over_limit"
        ),
    )

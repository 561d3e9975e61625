"""Message endpoint that applies admission control to posts and publishes the accepted ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.aggregates import total
from herdflow.functions.names import DATA_TOPIC_SUFFIX, topic_name
from herdflow.operators.admission import (
    VERDICT_SCHEMA,
    admit_posts,
    is_accepted,
    with_saved_counters,
)
from herdflow.session import run_concurrently
from herdflow.sources.logs import BatchLog, SnapshotTable
from herdflow.sources.topics import Topics
from herdflow.streaming.runner import Queries, start_foreach_batch

USAGE_SCHEMA = "tenant_id string, streamed_data_size bigint, last_charged_at timestamp"


class MessageEndpoint:
    """Admits a stream of posts whose micro-batches come in order of receipt.

    Each tenant's usage is a small table that every batch writes anew. Keyed stream state would
    instead send all of a busy tenant's posts through one task. The table also holds each
    tenant's latest charged post. If a later batch brings an earlier one, the verdicts would depend
    on the batches, so the query fails instead.
    """

    def __init__(self, folder: Folder, topics: Topics):
        self.verdicts = BatchLog(folder / "verdicts", VERDICT_SCHEMA)
        self.usage = SnapshotTable(folder / "usage", USAGE_SCHEMA)
        self._checkpoint = folder / "checkpoint"
        self._topics = topics

    def start(
        self, posts: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        return start_foreach_batch(
            posts, self._checkpoint, partial(self._admit, profiles), every
        )

    def _admit(self, profiles: DataFrame, posts: DataFrame, batch_id: str) -> None:
        profiles_with_usage = with_saved_counters(
            profiles, self.usage.read(before=batch_id)
        )
        _validate_post_order(posts, profiles_with_usage)
        self.verdicts.append(admit_posts(posts, profiles_with_usage), batch_id)
        accepted_requests = self.verdicts.read(batch_id).where(is_accepted())
        updated_usage = (
            profiles_with_usage.select(self.usage.schema.names)
            .union(accepted_requests.select("tenant_id", "size_bytes", "received_at"))
            .groupBy("tenant_id")
            .agg(
                total("streamed_data_size").alias("streamed_data_size"),
                F.max("last_charged_at").alias("last_charged_at"),
            )
        )
        accepted_posts = posts.join(
            accepted_requests,
            posts["post_id"] == accepted_requests["request_id"],
            "left_semi",
        )
        messages = accepted_posts.select(
            topic_name(DATA_TOPIC_SUFFIX).alias("topic"),
            F.col("post_id").cast("string").alias("msg_key"),
            "payload",
            F.col("received_at").alias("arrived_at"),
            F.col("post_id").alias("msg_id"),
        )
        run_concurrently(
            posts.sparkSession,
            partial(self.usage.write, updated_usage, batch_id),
            partial(self._topics.publish, messages, batch_id),
        )


def _validate_post_order(posts: DataFrame, profiles_with_usage: DataFrame) -> None:
    """Raise if a tenant with a quota has out-of-order posts. Order is irrelevant without a quota."""
    earliest_times = posts.groupBy("tenant_id").agg(
        F.min("received_at").alias("earliest")
    )
    tenants_with_quota = earliest_times.join(
        profiles_with_usage.where(F.isnotnull("max_stream_size")), "tenant_id"
    )
    (tenant_id,) = (
        tenants_with_quota.where("earliest < last_charged_at")
        .select(F.min("tenant_id"))
        .first()
    )
    if tenant_id is not None:
        raise ValueError(
            f"the posts of tenant {tenant_id!r} don't come in order of receipt"
        )

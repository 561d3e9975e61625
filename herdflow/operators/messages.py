"""Parse messages from tenant data topics into records, and encode records as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.aggregates import total
from herdflow.functions.names import DATA_TOPIC_SUFFIX, topic_name
from herdflow.functions.text_formats import to_json_payload
from herdflow.operators.records import decode_json
from herdflow.operators.skew import skew_join, spread
from herdflow.schemas import SENSOR, Dataset, lineage_columns


def route(
    messages: DataFrame, profiles: DataFrame, *datasets: Dataset, how="inner"
) -> DataFrame:
    """Add ``tenant_id`` and ``dataset`` by joining each message to the tenant that owns its topic.

    Only tenants of the given datasets have a route. A ``left`` join keeps unmatched messages.
    """
    routes = profiles.where(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    ).select(topic_name(DATA_TOPIC_SUFFIX).alias("topic"), "tenant_id", "dataset")
    return skew_join(messages, routes, ["topic"], ["msg_id"], how)


def parse_message_records(
    messages: DataFrame,
    profiles: DataFrame,
    *datasets: Dataset,
    keep_unrouted: bool = False
) -> DataFrame:
    """Decode each routed message into a record according to its tenant's dataset.

    Only rejected records keep their ``payload``. Messages without a route are dropped, or rejected
    as ``unrouted`` if ``keep_unrouted`` is set.
    """
    how = "left" if keep_unrouted else "inner"
    routed = route(spread(messages, "msg_id"), profiles, *datasets, how=how)
    reject_reason = F.when(F.isnull("dataset"), "unrouted").otherwise(
        F.col("reject_reason")
    )
    derived_cols = {
        **message_lineage_columns(),
        "size_bytes": F.octet_length("payload").cast("long"),
        "reject_reason": reject_reason,
        "payload": F.when(reject_reason.isNotNull(), F.col("payload")),
    }
    records = decode_json(routed, *datasets).withColumns(derived_cols)
    return records.drop("missing_fields", "malformed_fields")


def message_lineage_columns() -> dict[str, Column]:
    """Return a message's lineage columns for tenant tables and the quarantine."""
    lineage = lineage_columns(
        "stream",
        received_at=F.col("arrived_at"),
        received_nanos=F.lit(0),
        source_id=F.col("msg_id"),
    )
    return {**lineage, "source": F.col("topic")}


def parse_post_records(
    posts: DataFrame, profiles: DataFrame, dataset: Dataset
) -> DataFrame:
    """Decode each post from the dataset's tenants into a record, without applying admission checks."""
    tenants = profiles.where(F.col("dataset") == dataset.name).select(
        "tenant_id", "dataset"
    )
    tenant_posts = skew_join(
        spread(posts, "post_id"), tenants, ["tenant_id"], ["post_id"]
    )
    return decode_json(tenant_posts, dataset)


def topic_positions(messages: DataFrame) -> DataFrame:
    """Summarize the consumed volume, offset range and latest arrival time per topic."""
    return messages.groupBy("topic").agg(
        F.count("*").alias("messages"),
        total(F.octet_length("payload")).alias("payload_bytes"),
        F.min("msg_id").alias("first_offset"),
        F.max("msg_id").alias("last_offset"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.where(F.isnull("reject_reason"))


def sensor_readings(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the valid readings from sensor tenants' data topics."""
    return filter_valid_records(parse_message_records(messages, profiles, SENSOR))


def encode_messages(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Encode each record as a JSON message for its tenant's data topic.

    ``records`` must include ``msg_key``, ``arrived_at`` and ``msg_id``. A field with several
    aliases is serialized under the last one, which is the name that devices use.
    """
    fields = [F.col(field.column).alias(field.names[-1]) for field in dataset.fields]
    return records.select(
        topic_name(DATA_TOPIC_SUFFIX).alias("topic"),
        "msg_key",
        to_json_payload(*fields).alias("payload"),
        "arrived_at",
        "msg_id",
    )

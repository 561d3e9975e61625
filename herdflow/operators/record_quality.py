"""Data quality metrics for tenant records: error rates, reject reasons and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.clock import MINUTE, period_start
from herdflow.functions.forms import decode_utf8
from herdflow.functions.names import DATA_TOPIC_SUFFIX, extract_topic_tenant
from herdflow.functions.ranges import out_of_range
from herdflow.operators.records import decode_json, evaluate_once, with_json_keys
from herdflow.operators.skew import skew_join, spread, with_rank
from herdflow.schemas import Dataset


def compute_error_rates(records: DataFrame) -> DataFrame:
    """Compute the percentage of sensor messages rejected or out of range, per tenant and minute.

    Windows use arrival time, since a corrupt message has no event time.
    """
    window_start = period_start("arrived_at", MINUTE).alias("window_start")
    counts = records.groupBy("tenant_id", window_start).agg(
        F.count("*").alias("messages"),
        F.count("reject_reason").alias("rejected"),
        F.count_if(F.isnull("reject_reason") & out_of_range()).alias("flagged"),
    )
    return counts.withColumn(
        "error_pct", F.expr("100 * (rejected + flagged) / messages")
    )


def summarize_reject_reasons(
    file_records: DataFrame, message_records: DataFrame
) -> DataFrame:
    """Count rejected records by tenant, feed, reason and field, with their share of the feed."""

    def select_reasons(records: DataFrame, feed_col: str) -> DataFrame:
        return records.selectExpr(
            "tenant_id",
            f"{feed_col} AS feed",
            "reject_reason AS reason",
            "reject_field AS field_name",
        )

    reasons = select_reasons(file_records, "extension").union(
        select_reasons(message_records, "origin")
    )
    record_count = F.count("*")
    share = record_count / F.sum(record_count).over(
        Window.partitionBy("tenant_id", "feed")
    )
    counts = reasons.groupBy(reasons.columns).agg(
        record_count.alias("records"), share.alias("share")
    )
    return counts.where(F.isnotnull("reason"))


def check_schema(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Compare each message with the dataset schema, adding the differences and a ``status``.

    The status is ``same``, ``extended`` (extra fields only), ``incompatible`` or ``unreadable``.
    """

    def to_sorted_array(col_name: str) -> Column:
        return F.sort_array(F.array_remove(F.split(col_name, ","), "")).alias(col_name)

    is_readable = F.isnotnull("missing_fields")
    expected_names = F.lit([name for field in dataset.fields for name in field.names])
    actual_names = F.json_object_keys(
        F.when(is_readable, decode_utf8(F.col("payload")))
    )
    schema_diff = decode_json(messages, dataset).select(
        "*",
        evaluate_once(
            {"extra_fields": F.sort_array(F.array_except(actual_names, expected_names))}
        ),
    )
    status = (
        F.when(~is_readable, "unreadable")
        .when(F.isnotnull("reject_reason"), "incompatible")
        .when(F.array_size("extra_fields") > 0, "extended")
        .otherwise("same")
    )
    return schema_diff.select(
        *messages.columns,
        status.alias("status"),
        to_sorted_array("missing_fields"),
        to_sorted_array("malformed_fields"),
        "extra_fields",
    )


def find_schema_versions(messages: DataFrame) -> DataFrame:
    """List each tenant's distinct sets of field names and diff them against its most common one."""
    tenant = extract_topic_tenant(DATA_TOPIC_SUFFIX)
    tenant_messages = messages.withColumn("tenant_id", tenant).where(tenant.isNotNull())
    schemas = (
        with_json_keys(spread(tenant_messages, "msg_id"))
        .where(F.isnotnull("names"))
        .groupBy("tenant_id", "names")
        .agg(
            F.count("*").alias("messages"),
            F.min(F.struct("arrived_at", "msg_id")).alias("first"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    versions = with_rank(schemas, ["tenant_id"], ["first"])
    most_common = versions.groupBy("tenant_id").agg(
        F.min_by("names", F.struct(-F.col("messages"), "first")).alias("usual")
    )
    return skew_join(versions, most_common, ["tenant_id"], ["rank"]).select(
        "tenant_id",
        F.col("rank").cast("int").alias("schema_no"),
        F.col("names").alias("field_names"),
        "messages",
        F.col("first.arrived_at").alias("first_seen"),
        "last_seen",
        F.array_except("names", "usual").alias("added"),
        F.array_except("usual", "names").alias("removed"),
    )

"""Encode and decode window reports as messages on tenant report topics."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import format_utc_timestamp
from herdflow.functions.forms import (
    parse_integer,
    parse_number,
    parse_timestamp,
    decode_utf8,
)
from herdflow.functions.names import REPORT_TOPIC_SUFFIX, topic_name
from herdflow.functions.text_formats import (
    extract_json_member_text,
    to_json_payload,
    extract_raw_json_member,
)
from herdflow.operators.keyed import last_per_key
from herdflow.operators.records import evaluate_once, with_json_object
from herdflow.operators.skew import skew_join, spread
from herdflow.operators.windows import DEVICE_WINDOW_KEY
from herdflow.schemas import WINDOW_METRICS

REPORT_COLUMNS = [*DEVICE_WINDOW_KEY, "window_end", *WINDOW_METRICS]


class UnknownTenant(LookupError):
    """Raised when a tenant has no profile."""


def window_key() -> Column:
    """Build a message key that is stable across all versions of a device's window."""
    return F.concat("dev_id", F.lit("|"), format_utc_timestamp("window_start")).alias(
        "msg_key"
    )


def encode_reports(windows: DataFrame) -> DataFrame:
    """Serialize each ``window_metrics`` row to a ``topic``, ``msg_key`` and JSON ``payload``."""
    bounds = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    payload = to_json_payload(
        F.col("dev_id").alias("dev-id"), bounds.alias("window"), *WINDOW_METRICS
    )
    topic = topic_name(REPORT_TOPIC_SUFFIX)
    return windows.select(topic.alias("topic"), window_key(), payload.alias("payload"))


def decode_reports(messages: DataFrame) -> DataFrame:
    """Add the parsed report fields, dropping messages without a device ID or window start.

    Any other missing or malformed field is set to null.
    """
    field_names = ["dev-id", "window", *WINDOW_METRICS]
    parsed = with_json_object(messages, decode_utf8(F.col("payload")), field_names)
    # An object serialized inside a JSON string must have escaped quotes, so check for a backslash.
    is_string = F.col("json").contains("\\") & extract_raw_json_member(
        F.col("json"), "window"
    ).startswith('"')
    window_json = F.when(
        F.col("members.window").startswith("{") & ~is_string, F.col("members.window")
    )
    parsed = parsed.withColumn(
        "window", F.from_json(window_json, "start string, end string")
    )
    device_id = extract_json_member_text(
        F.col("json"), F.col("members")["dev-id"], "dev-id"
    )
    reports = parsed.withColumn("device", device_id).select(
        *messages.columns, _parse_report_fields()
    )
    return reports.where("dev_id != '' AND window_start IS NOT NULL")


def get_latest_reports(
    messages: DataFrame, profiles: DataFrame, tenant_id: str | None = None
) -> DataFrame:
    """Return the latest valid report per device window, for one tenant or all with a profile."""
    if tenant_id is not None:
        profiles = profiles.where(F.col("tenant_id") == tenant_id)
        if profiles.isEmpty():
            raise UnknownTenant(tenant_id)
        messages = messages.where(F.col("topic") == tenant_id + REPORT_TOPIC_SUFFIX)
    tenant_topics = profiles.select(
        topic_name(REPORT_TOPIC_SUFFIX).alias("topic"), "tenant_id"
    )
    reports = decode_reports(
        skew_join(spread(messages, "msg_id"), tenant_topics, ["topic"], ["msg_id"])
    )
    order_cols = ["arrived_at", "msg_id"]
    return last_per_key(
        reports.select(*REPORT_COLUMNS, *order_cols), DEVICE_WINDOW_KEY, order_cols
    ).drop(*order_cols)


@cache
def _parse_report_fields() -> Column:
    members = F.col("members")
    parsers = {"double": parse_number, "bigint": parse_integer}
    return evaluate_once(
        {
            "dev_id": F.col("device"),
            "window_start": parse_timestamp(F.col("window.start")),
            "window_end": parse_timestamp(F.col("window.end")),
            **{
                name: parsers[data_type](members[name])
                for name, data_type in WINDOW_METRICS.items()
            },
        }
    )

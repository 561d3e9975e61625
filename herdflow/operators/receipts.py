"""Parse tenant receipt files: JSON objects keyed by the receive time of each upload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.functions.forms import parse_integer, decode_utf8
from herdflow.functions.text_formats import parse_json_members
from herdflow.operators.keyed import last_per_key
from herdflow.operators.records import evaluate_once, with_json_object
from herdflow.operators.skew import spread

RECEIPT_KEY = ["tenant_id", "receive_ns"]


def find_malformed_copies(copies: DataFrame) -> DataFrame:
    """Return the saved copies whose ``content`` isn't exactly one JSON object."""
    return _with_readable_flag(copies).where(~F.col("readable")).drop("readable")


def read_receipts(copies: DataFrame) -> DataFrame:
    """Return the latest saved version of each receipt and the number of copies containing it.

    Unreadable copies and entries whose key isn't a timestamp are skipped.
    """
    members = parse_json_members(F.col("content"))
    entries = (
        _with_readable_flag(copies)
        .where("readable")
        .select(
            "tenant_id",
            "copy_id",
            "saved_at",
            F.posexplode(members).alias("place", "entry"),
        )
    )
    name = F.col("entry.name")
    value = F.col("entry.value")
    fields = F.from_json(
        F.when(F.col("entry.is_object"), value), "file_received_size string"
    )
    size = fields["file_received_size"]
    receipts = entries.select(
        "*",
        F.when(name.rlike(r"\A\d++\z"), name.try_cast("bigint")).alias("receive_ns"),
    ).where(F.isnotnull("receive_ns"))
    copy_order = ["saved_at", "copy_id"]
    latest_per_copy = last_per_key(
        receipts.select(*RECEIPT_KEY, *copy_order, "place", size.alias("size")),
        [*RECEIPT_KEY, *copy_order],
        ["place"],
    )
    latest = last_per_key(
        latest_per_copy, RECEIPT_KEY, copy_order, F.count("*").alias("copies")
    )
    return latest.select(
        *RECEIPT_KEY,
        parse_integer(F.col("size")).alias("file_received_size"),
        "copy_id",
        "copies"
    )


def _with_readable_flag(copies: DataFrame) -> DataFrame:
    parsed = with_json_object(spread(copies, "copy_id"), decode_utf8(F.col("content")))
    return parsed.select(
        *copies.columns, evaluate_once({"readable": F.isnotnull("members")})
    )

"""Naming conventions for topics, staged files and tenant folders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_TOPIC_SUFFIX = "_data"
REPORT_TOPIC_SUFFIX = "_report"
RESULT_TOPIC_SUFFIX = "_ml_result"
ERROR_TOPIC_SUFFIX = "_error"

STAGED_NAME_PATTERN = r"(?s)\A(\d++)_(.+)\.([^.]++)\z"
# Also matches ``staged_name`` output for an empty id or extension, or a timestamp before 1970.
LENIENT_STAGED_NAME_PATTERN = r"(?s)\A(-?\d++)_(.*)\.([^.]*+)\z"


def topic_name(suffix: str) -> Column:
    """Build the topic name from the row's ``tenant_id`` and ``suffix``."""
    return F.concat("tenant_id", F.lit(suffix))


def extract_topic_tenant(suffix: str, column: str = "topic") -> Column:
    """Extract the tenant id from the topic name, or null if it doesn't end in ``suffix``."""
    topic = F.col(column)
    return F.when(topic.endswith(suffix), F.left(topic, F.length(topic) - len(suffix)))


def extension(file_name: Column | str) -> Column:
    """Return the text after the last dot, or the whole name if there is no dot."""
    return F.substring_index(file_name, ".", -1)


def staged_name() -> Column:
    """Build ``<receive_ns>_<tenant_id>.<extension>`` from the corresponding columns."""
    return F.concat("receive_ns", F.lit("_"), "tenant_id", F.lit("."), "extension")


def staged_name_parts(
    name: Column | str, pattern: str = STAGED_NAME_PATTERN
) -> dict[str, Column]:
    """Parse a ``staged_name`` into its three parts. All are null if the name doesn't match.

    The name is split at its first underscore and last dot, since tenant ids may contain both.
    """
    receive_ns = F.regexp_extract(name, pattern, 1).try_cast("bigint")
    return {
        "receive_ns": receive_ns,
        "tenant_id": F.when(receive_ns.isNotNull(), F.regexp_extract(name, pattern, 2)),
        "extension": F.when(receive_ns.isNotNull(), extension(name)),
    }


def percent_encode(name: Column) -> Column:
    """Encode all characters except ASCII letters, digits and ``._-`` as ``%XX``."""
    encoded = F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))


def percent_decode(name: Column) -> Column:
    """Reverse ``percent_encode``. A name that wasn't encoded is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def tenant_folder_name(tenant_id: Column) -> Column:
    """Return a folder name that is safe and unique per tenant on any file system.

    Safe ids are used as is. Others, such as long, empty or uppercase ones, are hashed.
    """
    is_safe = tenant_id.rlike(r"\A[a-z0-9][a-z0-9_.-]{0,99}\z")
    return F.when(is_safe, tenant_id).otherwise(
        F.concat(F.lit("~"), F.sha2(tenant_id, 256))
    )

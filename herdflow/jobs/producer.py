"""Producer that publishes sensor rows as messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.functions.ranges import finite_or_null
from herdflow.operators.files import parse_file_records, with_dataset
from herdflow.operators.messages import encode_messages, filter_valid_records
from herdflow.operators.readings import drop_incomplete
from herdflow.operators.skew import spread
from herdflow.schemas import SENSOR
from herdflow.sources.topics import Topics


def publish_files(
    files: DataFrame, profiles: DataFrame, topics: Topics, batch_id: str = "0"
) -> None:
    """Publish each valid line of sensor tenants' files to its tenant's data topic.

    The message key is ``<upload_id>:<line_no>``, which identifies the source line and
    distributes a hot device's messages across the topic's partitions.
    """
    records = filter_valid_records(
        parse_file_records(with_dataset(files, profiles), SENSOR)
    ).withColumns(
        {
            "msg_key": F.concat("source_id", F.lit(":"), "line_no"),
            "arrived_at": F.col("received_at"),
            "msg_id": F.col("line_no"),
        }
    )
    topics.publish(encode_messages(records, SENSOR), batch_id)


def publish_readings(readings: DataFrame, topics: Topics, batch_id: str = "0") -> None:
    """Publish stored readings to their tenants' data topics, e.g. to backfill a new consumer.

    Readings with missing or non-finite values are dropped, since a consumer would reject them.
    """
    float_cols = {
        f.column: finite_or_null(f.column)
        for f in SENSOR.fields
        if f.data_type == "float"
    }
    valid_readings = drop_incomplete(
        readings.withColumns(float_cols).where("dev_id != ''")
    )
    key_cols = {
        "msg_key": F.col("reading_id").cast("string"),
        "msg_id": F.col("reading_id"),
    }
    topics.publish(
        encode_messages(
            spread(valid_readings, "reading_id").withColumns(key_cols), SENSOR
        ),
        batch_id,
    )


def read_published_lines(topics: Topics) -> DataFrame:
    """Read the messages from ``publish_files`` with their source line, device and timestamp."""
    payload = F.col("payload").cast("string")
    parsed_payload = F.from_json(payload, "`dev-id` string, readable_time timestamp")
    return (
        topics.read()
        .withColumn("sent", parsed_payload)
        .select(
            F.substring_index("msg_key", ":", 1).cast("bigint").alias("upload_id"),
            F.substring_index("msg_key", ":", -1).cast("bigint").alias("line_no"),
            "topic",
            F.col("sent")["dev-id"].alias("dev_id"),
            "sent.readable_time",
            payload.alias("payload"),
        )
    )

"""Schemas for the platform's input tables and the records that tenants send."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdflow.functions.forms import (
    parse_epoch_ns,
    parse_integer,
    parse_number,
    parse_timestamp,
)

DEVICE_KEY = ["tenant_id", "dev_id"]

# The measures averaged in a window report, and the report's full set of metrics.
WINDOW_MEASURES = ["temperature", "acceleration", "humidity", "pressure"]
WINDOW_METRICS = {
    **dict.fromkeys(WINDOW_MEASURES, "double"),
    "total_output_rows": "bigint",
    "out_of_range_count": "bigint",
    "processing_time_ns": "double",
    "throughput_row_s": "double",
}

# A record's source and arrival time. ``origin`` is stored, file or stream; ``source_id`` is the
# upload or message id, and ``received_nanos`` holds the precision that ``received_at`` lacks.
LINEAGE_COLUMN_TYPES = {
    "received_at": "timestamp",
    "received_nanos": "int",
    "origin": "string",
    "source_id": "bigint",
    "line_no": "bigint",
}

TABLE_SCHEMAS = {
    "tenant_profiles": """
        tenant_id string, dataset string, file_type array<string>, max_files_number int,
        max_file_size bigint, max_memory_size bigint, uploaded_files_number int,
        uploaded_data_size bigint, max_data_size bigint, max_stream_size bigint,
        streamed_data_size bigint, max_ingest_speed_bs double, average_ingestion_time double,
        ml_enabled boolean,
        alert_limits struct<
            temperature_low: double, temperature_high: double, humidity_low: double,
            humidity_high: double, pressure_low: double, pressure_high: double>""",
    "uploads": """
        upload_id bigint, receive_ns bigint, tenant_id string, file_name string, content string,
        release_ns bigint""",
    "receipt_files": "copy_id bigint, tenant_id string, saved_at timestamp, content string",
    "file_reports": """
        report_id bigint, file_name string, file_size bigint, started_at timestamp,
        ended_at timestamp, rows_total bigint, rows_ingested bigint""",
    "stream_posts": "post_id bigint, received_at timestamp, tenant_id string, payload binary",
    "topic_messages": "msg_id bigint, topic string, arrived_at timestamp, payload binary",
    "message_writes": """
        write_id bigint, tenant_id string, received_at timestamp, started_at timestamp,
        ended_at timestamp, size_bytes bigint""",
    "report_messages": "pub_id bigint, topic string, arrived_at timestamp, payload binary",
    "sensor_readings": """
        reading_id bigint, tenant_id string, dev_id string, readable_time timestamp,
        time_ns bigint, acceleration float, acceleration_x float, acceleration_y float,
        acceleration_z float, battery int, humidity float, pressure float, temperature float,
        arrived_at timestamp""",
    "invocations": """
        tenant_id string, app string, func string, end_timestamp string, duration string""",
    "device_labels": "dev_id string, tenant_id string, failed boolean, unwell boolean",
    "tenant_loaders": """
        loader_id bigint, tenant_id string,
        file_types array<struct<extension: string, format: string>>, takes_messages boolean,
        fields array<struct<
            name: string, source: string, fallback: string, position: int, type: string,
            transform: string, factor: double, offset: double, is_key: boolean,
            required: boolean>>""",
}


def lineage_columns(origin: str, **columns: Column) -> dict[str, Column]:
    """Build the columns in ``LINEAGE_COLUMN_TYPES``, using null for any that are not provided."""
    values = {"origin": F.lit(origin), **columns}
    return {
        name: values.get(name, F.lit(None)).cast(dtype)
        for name, dtype in LINEAGE_COLUMN_TYPES.items()
    }


@dataclass(frozen=True)
class Field:
    """A required field of a record.

    ``names`` lists its aliases in files and messages, preferred name first. ``parse`` converts the
    raw string to its type, returning null if malformed. Without a parser, the raw value is kept.
    """

    column: str
    data_type: str
    names: tuple[str, ...]
    parse: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Dataset:
    """A record type, with its fields, per-tenant primary key and supported file types."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    file_types: tuple[str, ...]

    @property
    def values(self) -> list[str]:
        return [field.column for field in self.fields if field.column not in self.key]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values]


def _measure_field(name: str) -> Field:
    return Field(name, "float", (name,), partial(parse_number, data_type="float"))


def _text_field(name: str) -> Field:
    return Field(name, "string", (name,))


SENSOR = Dataset(
    name="sensor",
    fields=(
        Field("time_ns", "bigint", ("time",), parse_epoch_ns),
        Field("readable_time", "timestamp", ("readable_time",), parse_timestamp),
        _measure_field("acceleration"),
        _measure_field("acceleration_x"),
        _measure_field("acceleration_y"),
        _measure_field("acceleration_z"),
        Field("battery", "int", ("battery",), partial(parse_integer, data_type="int")),
        _measure_field("humidity"),
        _measure_field("pressure"),
        _measure_field("temperature"),
        Field("dev_id", "string", ("dev_id", "dev-id")),
    ),
    key=("dev_id", "readable_time"),
    file_types=("csv", "json"),
)

TRACE = Dataset(
    name="trace",
    fields=(
        _text_field("app"),
        _text_field("func"),
        _text_field("end_timestamp"),
        _text_field("duration"),
    ),
    key=("app", "func", "end_timestamp"),
    file_types=("txt",),
)

DATASETS = (SENSOR, TRACE)

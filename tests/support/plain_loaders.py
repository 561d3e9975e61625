"""Pure-Python reference implementation of tenant-defined loaders, used to verify the Spark job."""

import hashlib
import math
import re
from collections import Counter

from tests.support import plain_records as plain
from tests.support.tables import floor_time, to_nanos

PARSERS = {
    "text": str,
    "integer": plain.integer,
    "number": plain.number,
    "timestamp": plain.timestamp,
}


def linear(value, field):
    value = value * (1 if field["factor"] is None else field["factor"]) + (
        field["offset"] or 0
    )
    return value if math.isfinite(value) else None


TRANSFORMS = {(field_type, None): lambda value, _: value for field_type in PARSERS} | {
    ("text", "trim"): lambda text, _: text.strip(" "),
    ("text", "lower"): lambda text, _: text.lower(),
    ("text", "sha256"): lambda text, _: hashlib.sha256(text.encode()).hexdigest(),
    ("number", "linear"): linear,
    ("timestamp", "millisecond"): lambda time, _: floor_time(time, milliseconds=1),
    ("timestamp", "minute"): lambda time, _: floor_time(time, minutes=1),
}


def is_valid_loader(loader, profiles):
    fields = loader["fields"] or [None]
    valid_fields = [
        f for f in fields if f and (f["type"], f["transform"]) in TRANSFORMS
    ]
    field_names = {field["name"] for field in valid_fields} - {None}
    return loader["tenant_id"] in profiles and len(field_names) == len(fields)


def extract_key(fields, raw_record, by_position=False):
    """Return the record's key as a tuple, or None if the record is invalid."""
    key = []
    for field in fields if raw_record is not None else ():
        source_columns = (
            [field["position"]] if by_position else [field["source"], field["fallback"]]
        )
        raw_value = next(filter(None, map(raw_record.get, source_columns)), None)
        value = raw_value and PARSERS[field["type"]](raw_value)
        if value is not None:
            value = TRANSFORMS[field["type"], field["transform"]](value, field)
        if value is None and (raw_value or field["is_key"] or field["required"]):
            return None
        key += [value] if field["is_key"] else []
    return None if raw_record is None else tuple(key)


def parse_lines(content, record_format):
    lines = re.split(r"\r?\n", content)
    if record_format == "json":
        return [plain.parse_json_as_strings(line) for line in lines if line]
    split_line = (
        plain.csv_fields if record_format == "csv" else lambda line: line.split(",")
    )
    header = split_line(lines[0]) or []
    columns = header if record_format == "csv" else range(1, len(header) + 1)
    rows = [split_line(line) for line in lines[1:] if line]
    return [
        dict(zip(columns, row)) if row and len(row) == len(header) else None
        for row in rows
    ]


def totals(loaders, profiles, files, messages):
    """Yield ingestion totals per loader. Loaders, files and messages must already be sorted."""
    valid_loaders = [loader for loader in loaders if is_valid_loader(loader, profiles)]
    loaders_by_topic = {
        f"{loader['tenant_id']}_data": loader
        for loader in valid_loaders
        if loader["takes_messages"]
    }
    loaders_by_file_type = {
        (loader["tenant_id"], file_type["extension"]): (loader, file_type["format"])
        for loader in valid_loaders
        for file_type in reversed(loader["file_types"] or [])
        if file_type["extension"] is not None
        and file_type["format"] in ("csv", "txt", "json")
    }
    file_counts = Counter()
    records_by_loader = {loader["loader_id"]: [] for loader in loaders}
    for file in files:
        loader, record_format = loaders_by_file_type.get(
            (file["tenant_id"], file["extension"]), (None, None)
        )
        if loader and file["content"] is not None:
            file_counts[loader["loader_id"]] += 1
            for raw_record in parse_lines(file["content"], record_format):
                key = extract_key(
                    loader["fields"], raw_record, by_position=record_format == "txt"
                )
                records_by_loader[loader["loader_id"]].append(
                    (file["receive_ns"], False, key)
                )
    for message in messages:
        if loader := loaders_by_topic.get(message["topic"]):
            key = extract_key(
                loader["fields"], plain.parse_json_as_strings(message["payload"])
            )
            records_by_loader[loader["loader_id"]].append(
                (to_nanos(message["arrived_at"]), True, key)
            )
    for loader in loaders:
        records = sorted(
            records_by_loader[loader["loader_id"]], key=lambda record: record[0]
        )
        valid_records = [
            (key, is_message) for _, is_message, key in records if key is not None
        ]
        deduplicated = {
            key or i: is_message for i, (key, is_message) in enumerate(valid_records)
        }
        yield loader | {
            "usable": loader in valid_loaders,
            "files": file_counts[loader["loader_id"]],
            "messages": sum(is_message for _, is_message, _ in records),
            "rows_total": len(records),
            "rows_ingested": len(valid_records),
            "rows_failed": len(records) - len(valid_records),
            "rows_stored": len(deduplicated),
            "stored_from_messages": sum(deduplicated.values()),
        }

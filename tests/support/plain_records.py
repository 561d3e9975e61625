"""Pure-Python, row-at-a-time reference parsers, used to verify the Spark decoders."""

import json
import math
import re
from datetime import UTC, datetime

import numpy as np

from tests.support.tables import to_nanos

MEASURES = [
    "acceleration",
    "acceleration_x",
    "acceleration_y",
    "acceleration_z",
    "battery",
    "humidity",
    "pressure",
    "temperature",
]
FIELDS = {
    "sensor": ["time", "readable_time", *MEASURES, "dev_id"],
    "trace": ["app", "func", "end_timestamp", "duration"],
}
LOADERS = {("sensor", "csv"), ("sensor", "json"), ("trace", "txt")}


def integer(text, bits=64):
    if text and re.fullmatch(r"[+-]?[0-9]+", text):
        return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def number(text, kind=np.float64):
    if text and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        with np.errstate(over="ignore"):
            value = float(kind(text))
        return value if math.isfinite(value) else None


def timestamp(text):
    iso_pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        if re.fullmatch(iso_pattern, text or "", re.ASCII):
            time = datetime.fromisoformat(text)
        elif re.fullmatch(
            r"[A-Z][a-z]{2} \d\d \d{4} \d\d:\d\d:[0-5]\d", text or "", re.ASCII
        ):
            time = datetime.strptime(text, "%b %d %Y %H:%M:%S")
        else:
            return None
    except ValueError:
        return None
    if 1970 <= time.year <= 2200:
        return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def parse_json_members(payload):
    """Return (name, value, raw JSON) per member, or None if the payload is not one JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    try:
        text = payload.decode() if isinstance(payload, bytes) else payload or ""
        if not isinstance(decoder.decode(text), dict):
            return None
    except ValueError:
        return None
    members, rest = [], text.strip()[1:].lstrip()
    while rest != "}":
        name, end = decoder.raw_decode(rest)
        rest = rest[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(rest)
        if isinstance(value, str):
            # UTF-8 cannot encode unpaired surrogates, so replace them with a question mark.
            value = value.encode(errors="replace").decode()
        members.append((name, value, rest[:end]))
        rest = rest[end:].lstrip().removeprefix(",").lstrip()
    return members


def parse_json_as_strings(payload):
    members = parse_json_members(payload)
    if members is not None:
        return {
            n: v if v is None or isinstance(v, str) else raw_json
            for n, v, raw_json in members
        }


def csv_fields(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def record(raw_fields, dataset):
    """Cast a dict of strings to a typed record, setting the reject reason and field if invalid."""
    field_names = FIELDS[dataset]
    result = dict.fromkeys(["time_ns", *field_names, "missing", "malformed"])
    if raw_fields is None:
        return result | {"reject_reason": "unreadable", "reject_field": ""}
    raw_fields = raw_fields | {
        "dev_id": raw_fields.get("dev_id") or raw_fields.get("dev-id")
    }
    typed_fields = {
        name: _cast_field(name, raw_fields[name])
        for name in field_names
        if raw_fields.get(name)
    }
    result["missing"] = [name for name in field_names if name not in typed_fields]
    result["malformed"] = [
        name for name, value in typed_fields.items() if value is None
    ]
    for reason in ("missing", "malformed"):
        if result[reason]:
            return result | {"reject_reason": reason, "reject_field": result[reason][0]}
    return (
        result
        | typed_fields
        | {
            "time_ns": typed_fields.get("time"),
            "reject_reason": None,
            "reject_field": None,
        }
    )


def parse_file_records(content, extension, dataset):
    """Yield a parsed record for each data line, with its ``line_no``."""
    lines = re.split(r"\r?\n", content or "")
    for line_no, line in enumerate(lines, 1):
        if not line or (line_no == 1 and extension != "json"):
            continue
        if extension == "json":
            raw_fields = parse_json_as_strings(line)
        else:
            field_names = (
                csv_fields(lines[0]) if extension == "csv" else FIELDS[dataset]
            )
            values = csv_fields(line) if extension == "csv" else line.split(",")
            is_well_formed = field_names and values and len(field_names) == len(values)
            raw_fields = dict(zip(field_names, values)) if is_well_formed else None
        yield record(raw_fields, dataset) | {
            "line_no": line_no,
            "payload": line.encode(),
        }


def parse_report(payload):
    """Parse a window report into typed fields, or return None if it is invalid."""
    raw_fields = parse_json_as_strings(payload) or {}
    windows = [
        raw_json
        for name, _, raw_json in parse_json_members(payload) or []
        if name == "window"
    ]
    window = (parse_json_as_strings(windows[-1]) if windows else None) or {}
    if raw_fields.get("dev-id") and timestamp(window.get("start")):
        mean_columns = ["temperature", "acceleration", "humidity", "pressure"]
        return {
            "dev_id": raw_fields["dev-id"],
            "window_start": timestamp(window["start"]),
            "window_end": timestamp(window.get("end")),
            **{
                n: number(raw_fields.get(n))
                for n in (*mean_columns, "processing_time_ns", "throughput_row_s")
            },
            **{
                n: integer(raw_fields.get(n))
                for n in ("total_output_rows", "out_of_range_count")
            },
        }


def _cast_field(name, text):
    if name == "time":
        time = timestamp(text)
        return to_nanos(time) if time else integer(text)
    if name == "readable_time":
        return timestamp(text)
    if name == "battery":
        return integer(text, 32)
    return number(text, np.float32) if name in MEASURES else text

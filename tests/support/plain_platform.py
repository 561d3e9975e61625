"""Pure-Python reference implementation of the ingestion platform, used to verify the Spark jobs.

A method named after a plan returns that plan's expected rows, possibly with extra columns.
"""

import re
import statistics
from collections import Counter
from datetime import timedelta
from functools import cached_property
from operator import itemgetter

import numpy as np

from herdflow.plans.activity import STEPS_SQL
from herdflow.plans.history import MAINTENANCE_FORECAST_SQL, TREND_ANALYSIS_SQL
from herdflow.schemas import TABLE_SCHEMAS
from tests.support import plain_loaders
from tests.support import plain_records as plain
from tests.support.tables import (
    floor_time,
    from_nanos,
    group_by,
    load,
    to_nanos,
    run_sql,
)

MEAN_COLUMNS = ["temperature", "acceleration", "humidity", "pressure"]
KEY_COLUMNS = {
    "sensor": ["tenant_id", "dev_id", "readable_time"],
    "trace": ["tenant_id", "app", "func", "end_timestamp"],
}
HTTP_STATUS_CODES = {"accepted": 201, "missing_field": 400, "unknown_tenant": 403}


def in_range(row):
    bounds = zip(MEAN_COLUMNS, [(-30, 40), (-1500, 1500), (0, 100), (500, 1500)])
    return all(
        row[name] is not None and low < row[name] < high for name, (low, high) in bounds
    )


def exceeds(value, limit):
    return value is not None and limit is not None and value > limit


def size(body):
    return (
        None if body is None else len(body.encode() if isinstance(body, str) else body)
    )


def where(rows, **filters):
    return [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]


def filter_valid(records):
    return where(records, reject_reason=None)


def last_per_key(rows, *key_columns):
    return [group[-1] for group in group_by(rows, *key_columns).values()]


def normalize_keys(records, dataset):
    if dataset == "trace":
        return records
    return [
        r | {"readable_time": floor_time(r["readable_time"], milliseconds=1)}
        for r in records
    ]


def upsert_records(records, dataset):
    """Return the table after upserting the dataset's valid records in the given order."""
    normalized = normalize_keys(filter_valid(where(records, dataset=dataset)), dataset)
    return last_per_key(normalized, *KEY_COLUMNS[dataset])


def rows_stored(records):
    return Counter(
        row["tenant_id"]
        for dataset in KEY_COLUMNS
        for row in upsert_records(records, dataset)
    )


def window_reports(records, seconds=60):
    windowed = [
        r | {"start": floor_time(r["readable_time"], seconds=seconds)} for r in records
    ]
    return [
        {
            "tenant_id": tenant,
            "dev_id": device,
            "window_start": start,
            "window_end": start + timedelta(seconds=seconds),
            **{
                name: statistics.fmean(row[name] for row in rows)
                for name in MEAN_COLUMNS
            },
            "total_output_rows": len(rows),
            "out_of_range_count": sum(not in_range(row) for row in rows),
            "processing_time_ns": sum(
                to_nanos(r["arrived_at"]) - r["time_ns"] for r in rows
            )
            / len(rows),
            "throughput_row_s": len(rows) / seconds,
        }
        for (tenant, device, start), rows in group_by(
            windowed, "tenant_id", "dev_id", "start"
        ).items()
    ]


def decide_uploads(uploads, profiles):
    decisions = []
    for upload in sorted(uploads, key=itemgetter("receive_ns", "upload_id")):
        tenant, name, receive_ns = (
            upload["tenant_id"],
            upload["file_name"],
            upload["receive_ns"],
        )
        extension = name and name.rsplit(".", 1)[-1]
        size_bytes = size(upload["content"])
        profile = profiles.get(tenant, {})
        accepted = where(decisions, tenant_id=tenant, verdict="accepted")
        used_slots = sum(
            r["release_ns"] is None or r["release_ns"] > receive_ns for r in accepted
        )
        used_slots += profile.get("uploaded_files_number") or 0
        used_bytes = sum(r["file_size"] for r in accepted) + (
            profile.get("uploaded_data_size") or 0
        )
        if None in (tenant, name, size_bytes):
            verdict = "missing_field"
        elif not profile:
            verdict = "unknown_tenant"
        elif extension not in (profile["file_type"] or []):
            verdict = "type_not_allowed"
        elif exceeds(size_bytes, profile.get("max_file_size")):
            verdict = "too_large"
        elif exceeds(used_slots + 1, profile.get("max_files_number")):
            verdict = "too_many_files"
        elif exceeds(used_bytes + size_bytes, profile.get("max_memory_size")):
            verdict = "over_quota"
        else:
            verdict = "accepted"
        decision = {
            "extension": extension,
            "file_size": size_bytes,
            "verdict": verdict,
            "status": HTTP_STATUS_CODES.get(verdict, 405),
            "staged_name": (
                f"{receive_ns}_{tenant}.{extension}" if verdict == "accepted" else None
            ),
        }
        decisions.append(upload | decision)
    return decisions


def decide_posts(posts, profiles):
    used_bytes = {
        tenant: profile.get("streamed_data_size") or 0
        for tenant, profile in profiles.items()
    }
    for post in sorted(posts, key=itemgetter("received_at", "post_id")):
        tenant, size_bytes = post["tenant_id"], size(post["payload"])
        profile = profiles.get(tenant)
        if None in (tenant, size_bytes):
            verdict = "missing_field"
        elif not profile:
            verdict = "unknown_tenant"
        elif exceeds(size_bytes, profile.get("max_data_size")):
            verdict = "too_large"
        elif exceeds(used_bytes[tenant] + size_bytes, profile.get("max_stream_size")):
            verdict = "over_quota"
        elif exceeds(
            profile.get("average_ingestion_time"), profile.get("max_ingest_speed_bs")
        ):
            verdict = "throttled"
        else:
            verdict = "accepted"
            used_bytes[tenant] += size_bytes
        yield post | {
            "size_bytes": size_bytes,
            "verdict": verdict,
            "status": HTTP_STATUS_CODES.get(verdict, 405),
            "topic": f"{tenant}_data" if verdict == "accepted" else None,
        }


class ReferencePlatform:
    def __init__(self, tables):
        self.tables = tables
        self.profiles = {
            row["tenant_id"]: row for row in load(tables, "tenant_profiles")
        }

    def ordered(self, table, *sort_columns):
        return sorted(load(self.tables, table), key=itemgetter(*sort_columns))

    def dataset(self, tenant):
        return self.profiles.get(tenant, {}).get("dataset")

    @cached_property
    def files(self):
        """Uploads in arrival order, with their verdicts and, if a loader exists, parsed records."""
        files = decide_uploads(load(self.tables, "uploads"), self.profiles)
        for file in files:
            file["dataset"] = dataset = self.dataset(file["tenant_id"])
            counts = dict.fromkeys(["rows_total", "rows_ingested", "rows_failed"])
            records, outcome = [], "no_loader"
            if (dataset, file["extension"]) in plain.LOADERS:
                lines = plain.parse_file_records(
                    file["content"], file["extension"], dataset
                )
                records = [file | line for line in lines]
                outcome = "loaded"
                valid_count = len(filter_valid(records))
                counts = dict(
                    zip(counts, [len(records), valid_count, len(records) - valid_count])
                )
            file.update(counts, records=records, outcome=outcome)
        return files

    @cached_property
    def lines(self):
        return [record for file in self.files for record in file["records"]]

    @cached_property
    def posts(self):
        decisions = decide_posts(load(self.tables, "stream_posts"), self.profiles)
        return [
            self.decoded(post | {"arrived_at": post["received_at"]})
            for post in decisions
        ]

    @cached_property
    def messages(self):
        tenant_by_topic = {
            f"{tenant}_data": tenant
            for tenant in self.profiles
            if self.dataset(tenant) in KEY_COLUMNS
        }
        messages = self.ordered("topic_messages", "arrived_at", "msg_id")
        return [
            self.decoded(row | {"tenant_id": tenant_by_topic.get(row["topic"])})
            for row in messages
        ]

    @cached_property
    def live_readings(self):
        return filter_valid(where(self.messages, dataset="sensor"))

    def decoded(self, message):
        dataset = self.dataset(message["tenant_id"])
        if dataset not in KEY_COLUMNS:
            return message | {"dataset": None, "reject_reason": "unrouted"}
        record = plain.record(plain.parse_json_as_strings(message["payload"]), dataset)
        return message | record | {"dataset": dataset}

    def wrangled_sizes(self, records):
        def passes_quality_checks(row):
            if row["dataset"] == "trace":
                seconds = plain.number(row["duration"])
                return seconds is not None and seconds >= 0
            return in_range(row) or not self.profiles[row["tenant_id"]]["ml_enabled"]

        counts = rows_stored(
            [row for row in filter_valid(records) if passes_quality_checks(row)]
        )
        return [
            {"tenant_id": tenant, "rows_stored": count}
            for tenant, count in counts.items()
        ]

    def admit_uploads(self):
        return self.files

    def scan_csv(self):
        return where(self.lines, extension="csv")

    def scan_delimited_text(self):
        return where(self.lines, extension="txt")

    def load_sensor_csv(self):
        return upsert_records(self.scan_csv(), "sensor")

    def load_sensor_json_lines(self):
        return upsert_records(where(self.lines, extension="json"), "sensor")

    def load_trace_text(self):
        return upsert_records(self.lines, "trace")

    def file_ingest_report(self):
        return [
            f
            for f in self.files
            if f["tenant_id"] in self.profiles and f["content"] is not None
        ]

    def strict_batch_load(self):
        return self.wrangled_sizes(self.lines)

    def stream_staged_files(self):
        return [
            file
            | {"staged_name": "{receive_ns}_{tenant_id}.{extension}".format(**file)}
            for file in self.file_ingest_report()
            if file["extension"] in ("csv", "json", "txt")
        ]

    def batch_ingest_end_to_end(self):
        for tenant in self.profiles:
            accepted = where(self.files, tenant_id=tenant, verdict="accepted")
            records = [record for file in accepted for record in file["records"]]
            yield {
                "tenant_id": tenant,
                "requests": len(where(self.files, tenant_id=tenant)),
                "accepted_files": len(accepted),
                "accepted_bytes": sum(file["file_size"] for file in accepted),
                "files_without_loader": len(where(accepted, outcome="no_loader")),
                "rows_total": len(records),
                "rows_ingested": len(filter_valid(records)),
                "rows_failed": len(records) - len(filter_valid(records)),
                "rows_stored": rows_stored(records)[tenant],
            }

    def loaded_items(self):
        loaded = where(self.stream_staged_files(), outcome="loaded")
        items = [
            file
            | {
                "feed": "file",
                "item_id": file["upload_id"],
                "size_bytes": file["file_size"],
            }
            for file in loaded
        ] + [
            row
            | {"feed": "message", "item_id": row["msg_id"], "rows_ingested": 1}
            | {"size_bytes": size(row["payload"])}
            for row in filter_valid(self.messages)
        ]
        feeds = group_by(items, "tenant_id", "feed").values()
        return [
            item | {"arrival_no": i} for feed in feeds for i, item in enumerate(feed, 1)
        ]

    def loader_totals(self, files, messages):
        loaders = self.ordered("tenant_loaders", "loader_id")
        return plain_loaders.totals(loaders, self.profiles, files, messages)

    def tenant_batch_wrangling(self):
        return self.loader_totals(self.files, [])

    def tenant_stream_wrangling(self):
        return self.loader_totals([], self.messages)

    def tenant_datasets_end_to_end(self):
        return self.loader_totals(self.files, self.messages)

    def offboard_tenants(self):
        def is_valid_record(payload):
            raw_fields = plain.parse_json_as_strings(payload)
            return filter_valid(
                [plain.record(raw_fields, dataset) for dataset in KEY_COLUMNS]
            )

        def resolve_tenant(area, row):
            if area == "file_reports":
                match = re.fullmatch(r"(?s)([0-9]+)_(.+)\.[^.]+", row["file_name"])
                return match[2] if match and int(match[1]) < 2**63 else None
            if "topic" in row:
                suffix = "_report" if area == "report_messages" else "_data"
                return row["topic"].endswith(suffix) and row["topic"].removesuffix(
                    suffix
                )
            return row["tenant_id"]

        areas = {
            name: load(self.tables, name)
            for name in TABLE_SCHEMAS
            if name != "tenant_profiles"
        }
        areas["quarantine"] = [
            m for m in areas["topic_messages"] if not is_valid_record(m["payload"])
        ]
        counts = Counter(
            (area, resolve_tenant(area, row) or None)
            for area in areas
            for row in areas[area]
        )
        for (area, tenant), count in counts.items():
            removed = tenant is not None and tenant not in self.profiles
            row_counts = {"rows_before": count, "rows_after": 0 if removed else count}
            yield {"area": area, "tenant_id": tenant, "removed": removed} | row_counts

    def emit_full_report(self):
        for trigger_no in range(5 if self.messages else 0):
            first = self.messages[0]["arrived_at"]
            last = self.messages[-1]["arrived_at"]
            trigger_time = first + (last - first) * (trigger_no + 1) // 5
            readings = [
                row for row in self.live_readings if row["arrived_at"] <= trigger_time
            ]
            yield from (
                report | {"trigger_no": trigger_no}
                for report in window_reports(readings, 300)
            )

    def activity_environment_effects(self):
        hourly_sql = f"""{STEPS_SQL}
            SELECT tenant_id, dev_id, date_trunc('hour', readable_time),
                [avg(temperature), avg(humidity), avg(pressure), avg(active::INT)] AS point
            FROM all_steps GROUP BY ALL"""
        columns = ["temperature_effect", "humidity_effect", "pressure_effect", "r2"]
        for (tenant,), rows in group_by(
            run_sql(self.tables, hourly_sql), "tenant_id"
        ).items():
            device_points = [
                [row["point"] for row in group]
                for group in group_by(rows, "dev_id").values()
            ]
            points = np.vstack(
                [group - np.mean(group, axis=0) for group in device_points]
            )
            measures = points[:, :3]
            activity = points[:, 3]
            fit = [None] * 4
            if len(points) >= 30 and points.var(axis=0, ddof=1).min() >= 1e-6:
                if np.linalg.det(np.corrcoef(measures.T)) >= 1e-6:
                    effects, residuals, *_ = np.linalg.lstsq(measures, activity)
                    fit = [
                        *effects.tolist(),
                        float(1 - residuals[0] / (activity @ activity)),
                    ]
            counts = {
                "tenant_id": tenant,
                "devices": len(device_points),
                "points": len(points),
            }
            yield counts | dict(zip(columns, fit))

    def admit_messages(self):
        return self.posts

    stream_admission = admit_messages

    def decode_messages(self):
        return where(self.messages, dataset="sensor")

    def conform_readings(self):
        return where(self.posts, dataset="sensor")

    def conform_trace(self):
        return where(self.posts, dataset="trace")

    def topic_to_sensor_table(self):
        return upsert_records(self.messages, "sensor")

    def topic_to_trace_table(self):
        return upsert_records(self.messages, "trace")

    def strict_stream_load(self):
        return self.wrangled_sizes(self.messages)

    def stream_ingest_manager(self):
        for rows in group_by(self.messages, "topic").values():
            unrouted = len(where(rows, reject_reason="unrouted"))
            yield rows[0] | {
                "messages": len(rows),
                "payload_bytes": sum(size(row["payload"]) or 0 for row in rows),
                "ingested": len(filter_valid(rows)),
                "rejected": len(rows) - len(filter_valid(rows)) - unrouted,
                "unrouted": unrouted,
                "rows_stored": rows_stored(rows).total(),
            }

    def stream_ingest_end_to_end(self):
        for tenant in self.profiles:
            accepted = where(self.posts, tenant_id=tenant, verdict="accepted")
            ingested = filter_valid(accepted)
            yield {
                "tenant_id": tenant,
                "requests": len(where(self.posts, tenant_id=tenant)),
                "accepted_messages": len(accepted),
                "accepted_bytes": sum(post["size_bytes"] for post in accepted),
                "ingested": len(ingested),
                "rejected": len(accepted) - len(ingested),
                "rows_stored": rows_stored(ingested)[tenant],
                "last_received_at": ingested[-1]["received_at"] if ingested else None,
            }

    def merged(self, stored, incoming, dataset, value_columns):
        metadata = {"dataset": dataset, "reject_reason": None, "origin": "stored"}
        stored = upsert_records([row | metadata for row in stored], dataset)
        for versions in group_by(
            stored + upsert_records(incoming, dataset), *KEY_COLUMNS[dataset]
        ).values():
            first, last = versions[0], versions[-1]
            if first is last:
                change = "kept" if last.get("origin") == "stored" else "inserted"
            else:
                change = (
                    "unchanged"
                    if all(first[c] == last[c] for c in value_columns)
                    else "updated"
                )
            yield last | {"change": change}

    def merge_uploads_into_readings(self):
        readings = self.ordered("sensor_readings", "arrived_at", "reading_id")
        stored = [
            row for row in readings if None not in (row["dev_id"], row["readable_time"])
        ]
        return self.merged(stored, self.lines, "sensor", ["time_ns", *plain.MEASURES])

    def merge_trace_updates(self):
        lines = [
            row | {"origin": "file", "at": row["receive_ns"]} for row in self.lines
        ]
        messages = [
            row | {"origin": "stream", "at": to_nanos(row["arrived_at"])}
            for row in self.messages
        ]
        incoming = sorted(lines + messages, key=itemgetter("at"))
        return self.merged(
            load(self.tables, "invocations"), incoming, "trace", ["duration"]
        )

    def message_size(self):
        posts = [p for p in self.posts if None not in (p["tenant_id"], p["payload"])]
        for (tenant,), rows in group_by(posts, "tenant_id").items():
            sizes = [row["size_bytes"] for row in rows]
            objects = [plain.parse_json_as_strings(row["payload"]) for row in rows]
            limit = self.profiles.get(tenant, {}).get("max_data_size")
            yield {
                "tenant_id": tenant,
                "posts": len(rows),
                "total_bytes": sum(sizes),
                "max_bytes": max(sizes),
                "json_objects": len(rows) - objects.count(None),
                "total_keys": sum(len(members or {}) for members in objects),
                "over_limit": (
                    None
                    if limit is None
                    else sum(size_bytes > limit for size_bytes in sizes)
                ),
            }

    def requests(self):
        for file in self.files:
            metadata = {
                "received_at": from_nanos(file["receive_ns"]),
                "size_bytes": file["file_size"],
            }
            yield file | metadata | {"channel": "batch", "id": file["upload_id"]}
        for post in self.posts:
            yield post | {"channel": "stream", "id": post["post_id"]}

    def tenant_usage(self):
        requests = group_by(self.requests(), "tenant_id", "channel")
        for tenant, profile in self.profiles.items():
            for channel, initial_bytes, quota in (
                ("batch", profile["uploaded_data_size"], profile["max_memory_size"]),
                ("stream", profile["streamed_data_size"], profile["max_stream_size"]),
            ):
                rows = requests[tenant, channel]
                accepted, over_quota = where(rows, verdict="accepted"), where(
                    rows, verdict="over_quota"
                )
                since_over_quota = (
                    rows[rows.index(over_quota[0]) :] if over_quota else []
                )
                accepted_bytes = sum(row["size_bytes"] for row in accepted)
                yield {
                    "tenant_id": tenant,
                    "channel": channel,
                    "accepted": len(accepted),
                    "accepted_bytes": accepted_bytes,
                    "used_bytes": accepted_bytes + (initial_bytes or 0),
                    "left_bytes": (
                        None
                        if quota is None
                        else quota - accepted_bytes - (initial_bytes or 0)
                    ),
                    "first_over_quota_id": over_quota[0]["id"] if over_quota else None,
                    "accepted_afterwards": len(
                        where(since_over_quota, verdict="accepted")
                    ),
                }

    def refusal_log(self):
        rejected = [
            row | {"hour_start": floor_time(row["received_at"], hours=1)}
            for row in self.requests()
            if row["verdict"] != "accepted"
        ]
        for rows in group_by(
            rejected, "channel", "tenant_id", "hour_start", "verdict"
        ).values():
            yield rows[0] | {
                "requests": len(rows),
                "refused_bytes": sum(row["size_bytes"] or 0 for row in rows),
                "first_at": rows[0]["received_at"],
                "last_at": rows[-1]["received_at"],
            }

    def scan_keyed_json(self):
        receipts = {}
        for snapshot in self.ordered("receipt_files", "saved_at", "copy_id"):
            members = plain.parse_json_members(snapshot["content"]) or []
            entries = {
                plain.integer(name): text for name, _, text in members if name.isdigit()
            }
            entries.pop(None, None)
            for receive_ns, entry in entries.items():
                key = (snapshot["tenant_id"], receive_ns)
                raw_size = (plain.parse_json_as_strings(entry) or {}).get(
                    "file_received_size"
                )
                receipts[key] = snapshot | {
                    "receive_ns": receive_ns,
                    "file_received_size": plain.integer(raw_size),
                    "copies": receipts.get(key, {}).get("copies", 0) + 1,
                }
        return receipts.values()

    def ingest_timings(self):
        reports = {}
        for report in self.ordered("file_reports", "started_at", "report_id"):
            prefix, _, rest = report["file_name"].partition("_")
            tenant, _, extension = rest.rpartition(".")
            if prefix.isdigit() and tenant and extension:
                reports[tenant, plain.integer(prefix)] = report | {
                    "extension": extension
                }

        def null_safe_diff(left, right, divisor=None):
            if None not in (left, right):
                return (left - right) / divisor if divisor else left - right

        for receipt in self.scan_keyed_json():
            report = reports.get((receipt["tenant_id"], receipt["receive_ns"]), {})
            start, end = (
                report.get(n) and to_nanos(report[n])
                for n in ("started_at", "ended_at")
            )
            duration = null_safe_diff(end, start, 1e9)
            timed_report = report if exceeds(duration, 0) else {}
            yield receipt | {
                "state": (
                    "waiting" if not report else "unfinished" if end is None else "done"
                ),
                "extension": report.get("extension"),
                "manager_process_time": null_safe_diff(
                    start, receipt["receive_ns"], 1e9
                ),
                "total_process_time": null_safe_diff(end, receipt["receive_ns"], 1e9),
                "ingest_time": duration,
                "rows_failed": null_safe_diff(
                    report.get("rows_total"), report.get("rows_ingested")
                ),
                "ingest_rate_bs": null_safe_diff(
                    timed_report.get("file_size"), 0, duration
                ),
                "ingest_rate_rs": null_safe_diff(
                    timed_report.get("rows_ingested"), 0, duration
                ),
            }

    def error_rate(self):
        windowed = [
            row | {"window_start": floor_time(row["arrived_at"], minutes=1)}
            for row in self.decode_messages()
        ]
        for rows in group_by(windowed, "tenant_id", "window_start").values():
            rejected = len(rows) - len(filter_valid(rows))
            flagged = sum(not in_range(r) for r in filter_valid(rows))
            yield rows[0] | {
                "messages": len(rows),
                "rejected": rejected,
                "flagged": flagged,
                "error_pct": 100 * (rejected + flagged) / len(rows),
            }

    def reject_root_causes(self):
        routed = [
            row | {"extension": "stream"} for row in self.messages if row["dataset"]
        ]
        for (tenant, feed), rows in group_by(
            self.lines + routed, "tenant_id", "extension"
        ).items():
            for (reason, field), rejected in group_by(
                rows, "reject_reason", "reject_field"
            ).items():
                if reason:
                    cause = {
                        "tenant_id": tenant,
                        "feed": feed,
                        "reason": reason,
                        "field_name": field,
                    }
                    yield cause | {
                        "records": len(rejected),
                        "share": len(rejected) / len(rows),
                    }

    def schema_drift(self):
        for row in self.decode_messages():
            raw_fields = plain.parse_json_as_strings(row["payload"])
            status, field_lists = "unreadable", [None] * 3
            if raw_fields is not None:
                extra = set(raw_fields) - {*plain.FIELDS["sensor"], "dev-id"}
                status = (
                    "incompatible"
                    if row["reject_reason"]
                    else "extended" if extra else "same"
                )
                field_lists = [
                    sorted(row["missing"]),
                    sorted(row["malformed"]),
                    sorted(extra),
                ]
            columns = ["missing_fields", "malformed_fields", "extra_fields"]
            yield row | dict(zip(columns, field_lists), status=status)

    def schema_versions(self):
        parsed_messages = [
            row
            | {
                "tenant_id": row["topic"].removesuffix("_data"),
                "names": frozenset(raw_fields),
            }
            for row in self.messages
            if row["topic"].endswith("_data")
            and (raw_fields := plain.parse_json_as_strings(row["payload"])) is not None
        ]
        for (tenant,), messages in group_by(parsed_messages, "tenant_id").items():
            schemas = group_by(messages, "names")
            (most_common_schema,) = max(schemas, key=lambda key: len(schemas[key]))
            for schema_no, ((field_names,), rows) in enumerate(schemas.items(), 1):
                yield {
                    "tenant_id": tenant,
                    "schema_no": schema_no,
                    "field_names": sorted(field_names),
                    "messages": len(rows),
                    "first_seen": rows[0]["arrived_at"],
                    "last_seen": rows[-1]["arrived_at"],
                    "added": sorted(field_names - most_common_schema),
                    "removed": sorted(most_common_schema - field_names),
                }

    def stream_window_metrics(self):
        return window_reports(self.live_readings)

    def timely_reports(self):
        def get_window_cutoff(row):
            return floor_time(row["readable_time"], minutes=1) + timedelta(minutes=2)

        on_time_readings = [
            r
            for r in self.live_readings
            if r["readable_time"] <= r["arrived_at"] < get_window_cutoff(r)
        ]
        return window_reports(on_time_readings)

    def posts_to_tenant_reports(self):
        return window_reports(
            filter_valid(where(self.posts, dataset="sensor", verdict="accepted"))
        )

    def read_tenant_reports(self):
        tenant_by_topic = {f"{tenant}_report": tenant for tenant in self.profiles}
        reports = [
            report | {"tenant_id": tenant_by_topic[row["topic"]]}
            for row in self.ordered("report_messages", "arrived_at", "pub_id")
            if row["topic"] in tenant_by_topic
            and (report := plain.parse_report(row["payload"]))
        ]
        return last_per_key(reports, "tenant_id", "dev_id", "window_start")

    def seasonal_profile(self):
        def weighted_mean(rows, name):
            pairs = [
                (row[name], row["total_output_rows"])
                for row in rows
                if row[name] is not None
            ]
            return statistics.fmean(*zip(*pairs)) if pairs else None

        reports = [
            row | {"month_no": row["window_start"].month}
            for row in self.read_tenant_reports()
            if exceeds(row["total_output_rows"], 0)
        ]
        for rows in group_by(reports, "tenant_id", "dev_id", "month_no").values():
            reading_count = sum(row["total_output_rows"] for row in rows)
            yield rows[0] | {
                "windows": len(rows),
                "readings": reading_count,
                **{name: weighted_mean(rows, name) for name in MEAN_COLUMNS},
                "out_of_range_share": sum(
                    row["out_of_range_count"] or 0 for row in rows
                )
                / reading_count,
            }

    def history_trend_workflow(self):
        in_range_reports = filter(
            in_range, where(self.read_tenant_reports(), out_of_range_count=0)
        )
        for rows in group_by(in_range_reports, "tenant_id", "dev_id").values():
            starts = [row["window_start"] for row in rows]
            days = [(start - min(starts)) / timedelta(days=1) for start in starts]
            for measure in MEAN_COLUMNS:
                values = [row[measure] for row in rows]
                mean = statistics.fmean(values)
                stddev = statistics.stdev(values) if len(values) > 1 else None
                fit = {"slope_per_day": None, "r2": None}
                if stddev and max(days) >= 1:
                    z_scores = [(value - mean) / stddev for value in values]
                    fit["slope_per_day"] = statistics.linear_regression(
                        days, z_scores
                    ).slope
                    fit["r2"] = statistics.correlation(days, z_scores) ** 2
                stats = {
                    "windows": len(rows),
                    "mean_value": mean,
                    "stddev_value": stddev,
                }
                yield rows[0] | {"measure": measure} | stats | fit

    def history(self, sql):
        return {
            (row["tenant_id"], row["dev_id"]): row for row in run_sql(self.tables, sql)
        }

    def alert_triggered_analysis(self):
        trends = self.history(
            f"FROM ({TREND_ANALYSIS_SQL}) WHERE measure = 'temperature'"
        )
        critical = [
            row
            for row in self.stream_window_metrics()
            if row["out_of_range_count"] >= 6
        ]
        for device_key, rows in group_by(critical, "tenant_id", "dev_id").items():
            trend = trends.get(device_key, {})
            yield rows[0] | {
                "critical_windows": len(rows),
                "first_critical_at": min(row["window_start"] for row in rows),
                "history_readings": trend.get("readings", 0),
                "slope_per_day": trend.get("slope_per_day"),
                "r2": trend.get("r2"),
            }

    def stream_maintenance_watch(self):
        forecasts = self.history(MAINTENANCE_FORECAST_SQL)
        readings = sorted(
            filter(in_range, self.live_readings), key=itemgetter("readable_time")
        )
        for row in last_per_key(readings, "tenant_id", "dev_id"):
            slope = forecasts.get((row["tenant_id"], row["dev_id"]), {}).get(
                "slope_per_day"
            )
            days_left = (2500 - row["battery"]) / slope if exceeds(0, slope) else None
            days_left = 0.0 if row["battery"] <= 2500 else days_left
            is_due = days_left is not None and days_left <= 30
            yield row | {"slope_per_day": slope, "days_left": days_left, "due": is_due}

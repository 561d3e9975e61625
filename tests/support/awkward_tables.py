"""Generate small edge-case tables with ties, boundary values, unusual IDs and malformed records.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support.plain_records import FIELDS
from tests.support.tables import to_nanos

START = datetime(2024, 3, 31, 23, 57)
NAN, INF = float("nan"), float("inf")

DATASETS = {
    "farm": "sensor",
    "Farm": "sensor",
    "a_b.c": "sensor",
    "zoo_data": "sensor",
    "gäst 1/2:%*+[x]": "sensor",
    "": "sensor",
    "007": "trace",
    "calls": "trace",
    "pictures": "image",
    "unset": None,
}
SENDERS = [*DATASETS, *["farm"] * 6, "calls", "calls", "gone", "farm "]
DEVICES = ["A1", "A1", "A1", "a1", "1.50", 'q"|,é🌡', "\uffff", "\U00010000"]
SECONDS = [
    0,
    0,
    1e-6,
    0.000999,
    0.001,
    5,
    30,
    30.000001,
    59.999999,
    60,
    60.000001,
    90,
    120,
]
DELAYS = [0, 0, 0, 1, 1, 2, -1, 30, 59.999999, 60, 90, 120, 4000]

USUAL_VALUES = {
    "acceleration": [1012, 1012, 1012.5, 1032, 1032.25, 992, 970.1],
    "acceleration_x": [0, -200, 15.5],
    "acceleration_y": [0, 24],
    "acceleration_z": [996, 1001],
    "battery": [2499, 2500, 2700, 2950],
    "humidity": [39.5, 40, 61.3],
    "pressure": [1000, 1001.65],
    "temperature": [20, 20, 22, 22.25, 27.7],
}
FAULTY_VALUES = {
    "acceleration": [1500, -1500, 1499.5],
    "battery": [0, -5, 65535],
    "humidity": [0, 100],
    "pressure": [500, 1500],
    "temperature": [-30, 40, 85],
}
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        " 12",
        "12 ",
        "12\t",
        "+7",
        "-0",
        "007",
        "1.",
        ".5",
        "1e2",
        "1E-2",
        "1e",
        "1e39",
    ],
    *[
        "NaN",
        "Infinity",
        "0x1F",
        "1f",
        "1_0",
        "١٢",
        "2147483648",
        "9223372036854775808",
        "null",
    ],
    *[
        "2024-02-30 00:00:00",
        "2024-02-29T24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "2024",
    ],
    *[
        "1969-12-31 23:59:59",
        "2200-12-31 23:59:59",
        "2201-01-01 00:00:00",
        "Feb 30 2024 00:00:00",
    ],
    *[
        "2024-01-01 00:00:00.1234567",
        "2024-01-01T00:00:00+0300",
        "2024-01-01T00:00:00+03:60",
    ],
    *[
        "jul 08 2024 23:05:10",
        "Foo 08 2024 23:05:10",
        "Jul 8 2024 23:05:10",
        "{}",
        "[1]",
    ],
]
EDGE_CASE_JSON = [
    *[
        "null",
        "true",
        "1.50",
        "1e3",
        "-0",
        "-0.0",
        "1e400",
        "12345678901234567890123",
        "[]",
    ],
    *[
        '{"a": [1.0, "}"], "b" : {}}',
        '[1, "\\u00e9"]',
        '"\\u0031\\u0032"',
        "-9223372036854775808",
    ],
]
NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b'"x"',
    b"[]",
    b"[{}]",
    b"{'a': 1}",
    b'{"a": NaN}',
]
UNEXPECTED_OBJECT_PAYLOADS = [
    b"{}",
    b' { "a" : null , "a": 1, "": 2 } ',
    b'{"_seal": "1", "_corrupt": "x"}',
]


def build(seed):
    generator = RandomDataGenerator(seed)
    receipts = [
        (generator.pick(SENDERS), to_nanos(generator.moment()) + generator.pick([0, 1]))
        for _ in range(60)
    ]
    reports = [
        generator.file_report(report_id, *generator.pick(receipts))
        for report_id in generator.ids(120)
    ]
    writes = [generator.write(write_id) for write_id in generator.ids(900)]
    invocation_keys = {tuple(generator.trace_texts().values())[:3] for _ in range(12)}
    return {
        "tenant_profiles": [generator.profile(tenant) for tenant in DATASETS],
        "uploads": [generator.upload(upload_id) for upload_id in generator.ids(120)],
        "receipt_files": [
            generator.receipt_file(copy_id, receipts) for copy_id in generator.ids(50)
        ],
        "file_reports": reports + reports[:10],
        "stream_posts": [generator.post(post_id) for post_id in generator.ids(600)],
        "topic_messages": [generator.message(msg_id) for msg_id in generator.ids(2000)],
        "message_writes": writes + writes[:50] + writes[:1] * 300,
        "report_messages": [
            generator.report_message(pub_id) for pub_id in generator.ids(600)
        ],
        "sensor_readings": [
            generator.reading(reading_id) for reading_id in generator.ids(4000)
        ]
        + make_stationary_readings(),
        "invocations": [
            dict(
                zip(
                    FIELDS["trace"],
                    [*key, generator.pick(["1.0", "0.5\n", None, "-1"])],
                ),
                tenant_id=tenant,
            )
            for tenant in ("calls", "gone", "farm")
            for key in sorted(invocation_keys)
        ],
        "device_labels": [
            {
                "tenant_id": tenant,
                "dev_id": device,
                "failed": generator.finding(),
                "unwell": generator.finding(),
            }
            for tenant in DATASETS
            for device in ("A1", "a1", "1.50", "unheard")
        ],
        "tenant_loaders": [
            generator.loader(loader_id) for loader_id in generator.ids(60)
        ],
    }


def make_stationary_readings():
    """Build readings for stationary devices, with counts at and just below the alert threshold."""
    defaults = {name: values[0] for name, values in USUAL_VALUES.items()}
    times_by_count = {
        count: [START + timedelta(seconds=5 * i) for i in range(count)]
        for count in (11, 12)
    }
    times_by_count[2] = [START, START + timedelta(days=1)]
    return [
        dict(
            defaults,
            reading_id=10**6 * count + i,
            tenant_id="farm",
            dev_id=f"still-{count}",
        )
        | {"readable_time": time, "arrived_at": time, "time_ns": to_nanos(time)}
        for count in times_by_count
        for i, time in enumerate(times_by_count[count])
    ]


class RandomDataGenerator(random.Random):
    def pick(self, options):
        return self.choice(list(options))

    def mostly(self, default, *alternatives, odds=0.15):
        return self.pick(alternatives) if self.random() < odds else default

    def ids(self, count):
        return self.sample(range(-10, 3 * count), count)

    def finding(self):
        return self.pick([True, False, None])

    def moment(self, days=(0,)):
        return START + timedelta(
            self.pick(days), self.pick(SECONDS), minutes=self.pick([0, 2, 3, 17, 62])
        )

    def profile(self, tenant):
        limits = {
            "temperature_low": 20.0,
            "temperature_high": 22.0,
            "humidity_low": 45.0,
        }
        options = {
            "file_type": (["csv", "json", "txt", ""], [], ["csv", None]),
            "max_files_number": (12, 0, 2),
            "max_file_size": (2500, 0),
            "max_memory_size": (20_000, 0),
            "uploaded_files_number": (0, 1),
            "uploaded_data_size": (100, 19_000),
            "max_data_size": (300, 0),
            "max_stream_size": (30_000, 0, 2**63 - 1),
            "streamed_data_size": (0, 29_000),
            "max_ingest_speed_bs": (10.0, 0.0),
            "average_ingestion_time": (10.0, 11.0),
            "ml_enabled": (True, False),
            "alert_limits": (limits, {"pressure_high": 1000.0}),
        }
        edge_case_rate = 0 if tenant in ("farm", "calls") else 0.25
        settings = {
            name: self.mostly(*values, None, odds=edge_case_rate)
            for name, values in options.items()
        }
        return settings | {"tenant_id": tenant, "dataset": DATASETS[tenant]}

    def measures(self, *extra_faults):
        return {
            name: self.mostly(
                self.pick(values),
                *FAULTY_VALUES.get(name, [0]),
                *extra_faults,
                odds=0.05,
            )
            for name, values in USUAL_VALUES.items()
        }

    def reading(self, reading_id):
        time = self.moment(days=[0, 0, 0, 1, 2, -31, -22, 7, 30, 61, 70])
        measurements = self.measures(None, NAN, INF, -INF)
        return measurements | {
            "reading_id": reading_id,
            "tenant_id": self.pick(SENDERS),
            "dev_id": self.mostly(self.pick(DEVICES), None, "", odds=0.04),
            "readable_time": self.mostly(time, None, odds=0.02),
            "time_ns": self.mostly(
                to_nanos(time) + self.pick([0, 1, 999]), None, 1, odds=0.04
            ),
            "arrived_at": time + timedelta(seconds=self.pick(DELAYS)),
            "battery": self.mostly(self.measures()["battery"], None, odds=0.03),
        }

    def time_text(self, time):
        return self.pick(
            [
                time.isoformat(),
                time.isoformat(" ", "milliseconds"),
                time.isoformat() + "Z",
                (time + timedelta(hours=3)).isoformat() + "+03:00",
                (time - timedelta(minutes=30)).isoformat(" ") + "-00:30",
                time.strftime("%b %d %Y %H:%M:%S"),
            ]
        )

    def sensor_texts(self, time):
        return {
            "time": self.mostly(str(to_nanos(time) + 7), self.time_text(time)),
            "readable_time": self.time_text(time),
            **{name: str(value) for name, value in self.measures().items()},
            "dev-id": self.pick(DEVICES),
        }

    def trace_texts(self, time=None):
        choices = [
            ["app", "App", "7"],
            ["f", ' "g"'],
            ["1.0", "1.00", "1", "1e0"],
            ["1.0", "0.50", "-2"],
        ]
        return dict(zip(FIELDS["trace"], map(self.pick, choices)))

    def texts(self, tenant, time):
        return (
            self.trace_texts if DATASETS.get(tenant) == "trace" else self.sensor_texts
        )(time)

    def json_object(self, raw_record):
        """Serialize a record as JSON, occasionally quoting numbers and adding edge-case members."""

        def encode_value(text):
            is_literal = (
                text[0] == "{"
                or text.lstrip("-").replace(".", "").replace("e", "").isdigit()
            )
            quoted = json.dumps(text, ensure_ascii=self.random() < 0.5)
            return self.mostly(text if is_literal else quoted, quoted, odds=0.05)

        members = [
            (name, encode_value(text))
            for name, text in raw_record.items()
            if self.random() > 0.005
        ]
        while self.random() < 0.3:
            name = self.pick([*raw_record, "dev_id", "Temperature", "note"])
            edge_case = self.pick(
                [self.pick(EDGE_CASE_JSON), json.dumps(self.pick(EDGE_CASE_TEXTS))]
            )
            members.insert(self.randint(0, len(members)), (name, edge_case))
        colon, comma = self.pick([(":", ","), (": ", ", "), ("\t: ", " ,")])
        return (
            "{" + comma.join(f'"{name}"{colon}{text}' for name, text in members) + "}"
        )

    def damaged(self, text):
        pos = self.randrange(len(text) + 1)
        suffixes = [" ", "x", "}", ",", "{}", ",{}", '],"items":[{}', "\r"]
        insertions = ['"', "\\", ",", "\t", "0", "{", '""']
        mutations = [
            text[:pos],
            text + self.pick(suffixes),
            text[:pos] + text[pos + 1 :],
            "\ufeff" + text,
        ]
        return self.mostly(
            text, *mutations, text[:pos] + self.pick(insertions) + text[pos:]
        )

    def payload(self, raw_record):
        encoded = self.damaged(self.json_object(raw_record)).encode()
        invalid_utf8 = encoded.replace(b"A1", b"\xff\xfe")
        return self.mostly(
            encoded,
            invalid_utf8,
            *NON_OBJECT_PAYLOADS,
            *UNEXPECTED_OBJECT_PAYLOADS,
            odds=0.06,
        )

    def post(self, post_id):
        tenant = self.mostly(self.pick(SENDERS), None, odds=0.02)
        time = self.moment()
        received_at = time + timedelta(seconds=self.pick(DELAYS))
        payload = self.payload(self.texts(tenant, time))
        return dict(
            post_id=post_id, tenant_id=tenant, received_at=received_at, payload=payload
        )

    def message(self, msg_id):
        post = self.post(msg_id)
        topic = self.mostly(
            f"{post['tenant_id']}_data", "farm", "zoo_data", "farm_Data", odds=0.03
        )
        return dict(
            msg_id=msg_id,
            topic=topic,
            arrived_at=post["received_at"],
            payload=post["payload"],
        )

    def csv_line(self, values):
        def encode_field(text):
            skip_quoting = not set(text) & set('",') and self.random() < 0.9
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        return ",".join(map(encode_field, values))

    def content(self, tenant, extension, most_lines=12):
        records = [
            self.texts(tenant, self.moment()) for _ in range(self.randrange(most_lines))
        ]
        header = list(self.texts(tenant, START))
        if extension == "json":
            lines = [self.json_object(record) for record in records]
        elif extension == "txt":
            lines = [
                ",".join(values) for values in (header, *map(dict.values, records))
            ]
        else:
            header += self.pick([[], [], ["note"], ["dev_id"], ["battery"], [""]])
            self.shuffle(header)
            rows = [
                [
                    self.mostly(record.get(name, ""), *EDGE_CASE_TEXTS, odds=0.02)
                    for name in header
                ]
                for record in records
            ]
            lines = [self.csv_line(values) for values in (header, *rows)]
        line_endings = [
            self.pick(["\n", "\n", "\r\n", "\n\n", "\n\r\n"]) for _ in lines
        ]
        text = "".join(
            self.damaged(line) + ending for line, ending in zip(lines, line_endings)
        )
        return self.mostly(text, text[:-1], "\n" + text)

    def upload(self, upload_id):
        tenant = self.mostly(self.pick(SENDERS), None, odds=0.03)
        extension = (
            "txt" if DATASETS.get(tenant) == "trace" else self.pick(["csv", "json"])
        )
        receive_ns = to_nanos(self.moment()) + self.pick([0, 0, 1])
        file_names = [
            f"my.data.{extension}",
            extension,
            "data.",
            "data.CSV",
            "data.txt",
            None,
        ]
        return {
            "upload_id": upload_id,
            "receive_ns": receive_ns,
            "tenant_id": tenant,
            "file_name": self.mostly(*file_names),
            "content": self.mostly(
                self.content(tenant, extension), "", None, odds=0.08
            ),
            "release_ns": self.mostly(
                receive_ns + self.pick([0, 5, 60, 3600]) * 10**9, None
            ),
        }

    def loader(self, loader_id):
        tenant = self.pick(SENDERS)
        file_types = [
            {
                "extension": self.mostly(name, "", None),
                "format": self.mostly(name, "txt", "?"),
            }
            for name in self.choices(["csv", "json", "txt"], k=3)
        ]
        sources = list(enumerate(self.texts(tenant, START), 1))
        fields = [self.loader_field(*source) for source in self.sample(sources, 3)]
        return {
            "loader_id": loader_id,
            "tenant_id": tenant,
            "file_types": self.mostly(file_types, [], None),
            "takes_messages": self.finding(),
            "fields": self.mostly(fields, [], None, fields * 2, [None]),
        }

    def loader_field(self, position, source):
        text_specs = [("text", name) for name in (None, "trim", "lower", "sha256")]
        timestamp_specs = [
            ("timestamp", name) for name in (None, "millisecond", "minute")
        ]
        numeric_specs = [
            ("number", None),
            ("number", "linear"),
            ("integer", None),
            ("text", None),
        ]
        specs_by_source = {
            "readable_time": timestamp_specs,
            "dev-id": text_specs,
            "app": text_specs,
            "func": text_specs,
        }
        valid_spec = self.pick(specs_by_source.get(source, numeric_specs))
        field_type, transform = self.mostly(
            valid_spec, ("integer", "trim"), (None, None), odds=0.04
        )
        return {
            "name": self.mostly(f"ä.{source} 1", None, odds=0.02),
            "source": self.mostly(source, "note", None),
            "fallback": self.pick([source, "dev_id", None]),
            "position": self.mostly(position, 0, -1, 99, None),
            "type": field_type,
            "transform": transform,
            "factor": self.pick([None, 0.0, -1.8, 1e308]),
            "offset": self.pick([None, 32.0]),
            "is_key": self.finding(),
            "required": self.finding(),
        }

    def receipt_file(self, copy_id, receipts):
        tenant = self.pick(SENDERS)
        times = [
            str(time) for receipt_tenant, time in receipts if receipt_tenant == tenant
        ] or ["5"]
        sizes = [
            "100",
            "2431057",
            '"12"',
            "-1",
            "1.0",
            "1e2",
            '"unknown"',
            "null",
            "1" * 20,
        ]
        entries = []
        for _ in range(self.randrange(12)):
            key = self.mostly(
                self.pick(times), "0" + times[0], "+5", "", "note", "9" * 19
            )
            entry = f'{{"file_received_size": {self.pick(sizes)}}}'
            entries.append(
                f'"{key}": {self.mostly(entry, json.dumps(entry), f"[{entry}]", "7", "null", "{}")}'
            )
        content = self.mostly(
            self.damaged("{\n" + ",\n".join(entries) + "}"), None, odds=0.05
        )
        return dict(
            copy_id=copy_id, tenant_id=tenant, saved_at=self.moment(), content=content
        )

    def file_report(self, report_id, tenant, receive_ns):
        file_name = (
            f"{receive_ns}_{tenant}.{self.pick(['csv', 'csv', 'txt', 'stream'])}"
        )
        malformed_names = [
            "notes.txt",
            "12_farm",
            "12_farm.",
            "_farm.csv",
            "-1_farm.csv",
            "9" * 19 + "_farm.csv",
        ]
        started_at = self.moment(days=[0, 0, 40])
        ended_at = started_at + timedelta(seconds=self.pick(DELAYS))
        return {
            "report_id": report_id,
            "file_name": self.mostly(file_name, "0" + file_name, *malformed_names),
            "file_size": self.mostly(self.pick([1000, 5000, 70_000]), 0, None),
            "started_at": started_at,
            "ended_at": self.mostly(ended_at, None),
            "rows_total": self.mostly(10, 0, None),
            "rows_ingested": self.mostly(8, 0, None),
        }

    def write(self, write_id):
        started_at = self.moment(days=[0, 0, 0, 0, 1, 3])
        duration = timedelta(seconds=self.pick([0, -1, 0.01, 0.05, 0.05, 0.09]))
        return {
            "write_id": write_id,
            "tenant_id": self.pick(SENDERS),
            "received_at": started_at - timedelta(seconds=self.pick(DELAYS)),
            "started_at": started_at,
            "ended_at": self.mostly(started_at + duration, None),
            "size_bytes": self.mostly(300, 0, None),
        }

    def report_message(self, pub_id):
        start = START + timedelta(
            days=self.pick([0, 0, 1, 40, -366]), minutes=self.pick([0, 3])
        )
        window_bounds = {
            "start": self.time_text(start),
            "end": self.time_text(start + timedelta(minutes=1)),
        }
        raw_record = {
            **self.sensor_texts(start),
            "window": self.json_object(window_bounds),
            "total_output_rows": self.mostly("12", "3", "0", "-1"),
            "out_of_range_count": self.mostly("0", "2"),
            "processing_time_ns": "3.043e10",
            "throughput_row_s": "0.2",
        }
        topic = self.mostly(
            f"{self.pick(SENDERS)}_report", "farm", "farm_data", odds=0.03
        )
        return dict(
            pub_id=pub_id,
            topic=topic,
            arrived_at=self.moment(),
            payload=self.payload(raw_record),
        )

"""Small edge-case tables with nulls, ties, duplicates, boundary timestamps and malformed text.

All records are synthetic, including the corrupted dates and documents. The tables satisfy only the
invariants of the real data: ids are never null, and rows with the same key and version are exact duplicates.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources.datasets import DATASETS

# Reporting period boundaries, plus two timestamps that fall in a DST gap in the test time zone.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2016-01-01",
        "2016-02-29 23:00",
        "2016-03-13 02:30",
        "2017-01-01",
        "2017-05-11",
        "2018-01-01",
        "2018-05-11",
        "2019-01-01",
        "2020-03-08 02:00",
        "2021-01-01",
        "2022-04-01",
        "2023-01-01",
    )
]
RECENT_TIMESTAMPS = [
    BOUNDARY_TIMESTAMPS[-2],
    BOUNDARY_TIMESTAMPS[-1],
    datetime(2024, 1, 1),
    datetime(2024, 3, 1, 4),
    datetime(2024, 3, 8, 4),
]
DURATIONS = [
    timedelta(hours=hours) for hours in (0, 0, 0.25, 1, 2, 4, 24, 48, 30 * 24, 365 * 24)
]
JITTER_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 1_000_000)
]
EXTREME_IDS = [-(2**63), 2**63 - 1, -1, 0]

ADDRESSES = [
    *["400 Block of ELM ST"] * 6,
    "27 OAK AV",
    "27  oak av ",
    "ELM ST / OAK AV",
    "ELM ST/ elm st/",
    "88 3rd wy",
    "5\tFIR LN",
    "９ WIDE ST",
    "12 ÄHORN ST",
    "100 BLOCK OF ",
    "￮",
    "\U0001f333",
    " ",
    "",
    None,
]
CATEGORIES = [
    *["LARCENY/THEFT"] * 8,
    "larceny/theft",
    "WARRANTS",
    "WARRANTS ",
    "NON-CRIMINAL",
    "ARSON",
    "",
    None,
]
DESCRIPTIONS = [
    *["GRAND THEFT FROM LOCKED AUTO"] * 5,
    "Theft from locked auto",
    "STOLEN AUTOMOBILE\nTHEFT FROM LOCKED AUTO",
    "stolen automobile",
    "ſTOLEN AUTOMOBILE",
    "THEFT FROM LOCKED AUTO",
    "THEFT  FROM LOCKED AUTO",
    "",
    None,
]
EVENT_TYPES = [
    "Alarm",
    "Alarm",
    "alarm",
    " Alarm",
    "Street  Light",
    "street light",
    "ÉCLAIRAGE",
    "￮",
    "🔥",
    " ",
    "",
    None,
]
NOTES = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    "%NULL",
    "%0A 100%",
    '"',
    '""',
    'say "a", b\\',
    '\\"',
    "a\nb\r\nc\r",
    "\t x \t",
    "#note",
    "﻿mark",
    "nul\0byte",
    " \x85\x1a",
    "🙂",
    'long, "text"\n' * 3000,
]
MALFORMED_DATES = [
    None,
    "",
    "unknown",
    "20",
    "2019/03/04 05:06:07",
    "2019-02-29 05:06:07",
    "2019-13-01 05:06:07",
    " 2019-03-04 05:06:07",
    "2019-3-4 05:06:07",
    "2019-03-4 05:06:07",
    "2019-03-04 24:00:00",
    "2019-03-04T05:06:07",
    "2019-03-04 23:59:60",
    "2019-03-04 5:06:07 ",
    "2019-03-04 05:06",
    "0000-01-01 00:00:00",
    "２０１９-03-04 05:06:07",
    "+2019-03-04 05:06:07",
    "2019      ",
]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (None, 1.0),
    (91.0, 1.0),
    (float("nan"), 1.0),
    (1.0, float("inf")),
]

_TIMESTAMP_FIELD = '"timestamp": "2019-06-01T00:00:00Z"'
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "{",
    f'[{{"offence_id": 1, {_TIMESTAMP_FIELD}}}]',
    *[
        f'{{"offence_id": 9001, {_TIMESTAMP_FIELD}}}{suffix}'
        for suffix in ("x", "{}", ",1", "]", "}", " \n")
    ],
    f'{{"offence_id": 9002, {_TIMESTAMP_FIELD},}}',
    f"{{'offence_id': 9003, {_TIMESTAMP_FIELD}}}",
    f'{{"Offence_ID": 9004, {_TIMESTAMP_FIELD}}}',
    f'\t{{"offence_id": 9005, {_TIMESTAMP_FIELD}, "descript": "caf\\u00e9 \\"\\ud83d\\ude42\\"", "a": {{"b": {{"c": {{}}}}}}}}',
    f'{{"offence_id": 9006, {_TIMESTAMP_FIELD}, "a.b": {{}}, "a": {{"b": {{}}}}, "": {{"": 1}}, "`x`: y, z<": [{{"hidden": 1}}]}}',
]
INVALID_IDS = [
    None,
    True,
    1.5,
    2**63,
    "9223372036854775808",
    "12a",
    " 12",
    "",
    "1.0",
    [1],
    {"id": 1},
]
INVALID_TIMESTAMPS = [
    None,
    1500000000,
    "2017-02-30T00:00:00Z",
    "2017-03-04 05:06:00",
    "2017-03-04T24:00:00Z",
    "2017-03-04T05:06:00Z\n",
    "2017-03-04T05:06:00.5Z",
    {"$date": 1500000000},
    {"date": "2017-03-04T05:06:00Z"},
    '{"$date":"2017-03-04T05:06:00Z"}',
    ["2017-03-04T05:06:00Z"],
]


class EdgeCaseGenerator:
    """Generate test rows by sampling from the edge-case values above."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self, size: int = 400) -> dict[str, list[dict]]:
        ids = [*EXTREME_IDS, *range(1, size)]
        response_keys = [
            (self.pick(ids[: size // 2]), self.pick(["M1", "m1", "E2", ""]))
            for _ in ids
        ]
        recent_response_keys = dict.fromkeys(
            [*response_keys[: size // 4], *[(size + n, "M1") for n in range(size // 4)]]
        )
        calls = [self.stored_call(*response_key) for response_key in response_keys]
        requests = [self.stored_request(self.pick(ids)) for _ in ids]
        updated_date_by_key = {
            row["unique_key"]: row["updated_date"] for row in requests[: size // 8]
        }
        warehouse_requests = [self.request(key, RECENT_TIMESTAMPS) for key in ids[::2]]
        for row in warehouse_requests:
            row["updated_date"] = updated_date_by_key.get(
                row["unique_key"], row["updated_date"]
            )
        bodies = [
            *MALFORMED_BODIES,
            *[
                self.document(self.pick([*ids[-20:], *range(size, size + 99)]))
                for _ in ids
            ],
        ]
        return {
            "police_incidents": self.with_copies(
                [self.offence(key) for key in ids], "offence_id"
            ),
            "fire_calls": self.with_copies(
                calls, "call_number", "unit_id", "updated_timestamp"
            ),
            "service_requests": self.with_copies(
                requests, "unique_key", "updated_date"
            ),
            "warehouse_calls": [
                self.call(*response_key, RECENT_TIMESTAMPS)
                for response_key in recent_response_keys
            ],
            "warehouse_requests": warehouse_requests,
            "incident_documents": [
                {"doc_id": doc_id, "body": body} for doc_id, body in enumerate(bodies)
            ],
        }

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        rows = list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
        rows += self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.08 else value

    def time(self, base_timestamps: list[datetime]) -> datetime:
        return (
            self.pick(base_timestamps)
            + self.pick(DURATIONS)
            + self.pick(JITTER_OFFSETS)
        )

    def place(self) -> dict:
        valid_coordinates = (
            self.pick([-0.0005, 0.0, 0.0035]),
            self.pick([-0.0005, 0.001]),
        )
        latitude, longitude = self.maybe(valid_coordinates) or self.pick(
            INVALID_COORDINATES
        )
        neighborhood = self.pick(["North", "north", "", None])
        return {
            "address": self.pick(ADDRESSES),
            "neighborhood": neighborhood,
            "latitude": latitude,
            "longitude": longitude,
        }

    def offence(self, offence_id: int) -> dict:
        return self.place() | {
            "offence_id": offence_id,
            "incident_number": offence_id // 4,
            "category": self.pick(CATEGORIES),
            "descript": self.pick(DESCRIPTIONS),
            "incident_ts": self.maybe(self.time(BOUNDARY_TIMESTAMPS[:5])),
            "district": self.pick(["BAY", "bay", "", None]),
        }

    def call(
        self, call_number: int, unit_id: str, base_timestamps: list[datetime]
    ) -> dict:
        received_at = self.time([base_timestamps[call_number % len(base_timestamps)]])
        dispatched_at = received_at + self.pick(DURATIONS[:4])
        return self.place() | {
            "call_number": call_number,
            "unit_id": unit_id,
            "unit_type": self.pick([*["MEDIC"] * 6, "medic", "MEDIC ", "", None]),
            "call_type": self.pick(EVENT_TYPES),
            "call_date": self.maybe(received_at.date()),
            "priority": self.pick(["1", "E", None]),
            "station_area": self.pick(
                ["01", "01", "01", "1", "", f"opened {received_at.year}", None]
            ),
            "received_timestamp": self.maybe(received_at),
            "dispatch_timestamp": self.maybe(dispatched_at),
            "on_scene_timestamp": self.maybe(self.time([dispatched_at])),
            "hospital_timestamp": self.maybe(self.time([received_at])),
            "available_timestamp": self.maybe(self.time([dispatched_at])),
            "updated_timestamp": self.pick(RECENT_TIMESTAMPS)
            + self.pick(JITTER_OFFSETS),
        }

    def stored_call(self, call_number: int, unit_id: str) -> dict:
        row = self.call(call_number, unit_id, BOUNDARY_TIMESTAMPS)
        return row | {
            "call_date": self.date_text(row["call_date"], ["", " 00:00:00", "T", "9"])
        }

    def request(self, key: int, base_timestamps: list[datetime]) -> dict:
        created_at = self.time(base_timestamps)
        return self.place() | {
            "unique_key": key,
            "created_date": self.maybe(created_at),
            "closed_date": self.pick(
                [
                    None,
                    self.time([created_at]),
                    self.time([created_at]),
                    created_at - DURATIONS[-2],
                ]
            ),
            "updated_date": self.time(RECENT_TIMESTAMPS[:1]),
            "status": self.pick(["Open", None]),
            "status_notes": self.pick(NOTES),
            "agency_name": self.maybe("Parks" if key % 2 else ""),
            "category": self.maybe(EVENT_TYPES[key % len(EVENT_TYPES)]),
            "complaint_type": self.pick(["dark", "loud", None]),
            "channel": self.pick(["Phone", "Web", None]),
            "duplicate_of": self.pick(
                [None, key, 10**9, key % 7, *[key % 1000 + 1] * 4]
            ),
        }

    def stored_request(self, key: int) -> dict:
        row = self.request(key, BOUNDARY_TIMESTAMPS)
        return row | {
            "created_date": self.date_text(row["created_date"], ["", " UTC", "+05:00"])
        }

    def date_text(self, value: object, suffixes: list[str]) -> str | None:
        return (
            f"{value}{self.pick(suffixes)}"
            if self.maybe(value)
            else self.pick(MALFORMED_DATES)
        )

    def document(self, offence_id: int) -> str:
        fields = self.offence(offence_id)
        timestamp = f"{self.time(BOUNDARY_TIMESTAMPS):%Y-%m-%dT%H:%M:%S}Z"
        del fields["incident_ts"], fields["latitude"], fields["longitude"]
        fields |= {
            "offence_id": self.maybe(
                self.pick([offence_id, str(offence_id), -offence_id])
            )
            or self.pick(INVALID_IDS + EXTREME_IDS),
            "timestamp": self.maybe(self.pick([timestamp, {"$date": timestamp}]))
            or self.pick(INVALID_TIMESTAMPS),
            "location": self.maybe(
                {
                    "latitude": self.pick([31, 1e-7, 0.1, "31.5", True]),
                    "longitude": -40.123456789,
                }
            ),
            self.pick(["tags", "tags", "category", "address", "location"]): self.pick(
                [7, False, [], {"a": None}, "7"]
            ),
        }
        return json.dumps(
            dict(self.random.sample(list(fields.items()), len(fields))),
            ensure_ascii=offence_id % 2 == 0,
        )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every dataset to `data_dir` as Parquet. Omitted datasets are empty and missing values are null."""
    for dataset in DATASETS:
        schema = to_arrow_schema(StructType.fromDDL(dataset.schema))
        pq.write_table(
            pa.Table.from_pylist(rows.get(dataset.name, []), schema),
            dataset.table(str(data_dir)).path,
        )
    return str(data_dir)

"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 12, 28, tzinfo=UTC)
TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()

WORDS = [
    *"zu Zu zu. ran ke don't well-known null NaN 007 a|b back\\slash".split(),
    *["\ufeff", "\ufeffzu", "zero\u200bwidth", "café", "cafe\u0301", "CAFÉ", "nul\x00"],
    *["\U0001d433o", "\uff5e", "İSTANBUL", "ΟΔΟΣ", "x" * 3000],
]
WORD_SEPARATORS = [" "] * 6 + [
    "  ",
    "\t",
    "\x0b",
    "\x1c",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
    "\r",
]
LINE_ENDINGS = ["\n", "\n", "\r\n", "\n\n", "\r\r\n", " \n"]
EDGE_CASE_BODIES = [
    "\ufeffzu ran",
    None,
    "",
    "\n",
    "\r",
    "\r\n",
    "zu\r",
    "\n\nzu",
    " \t",
    "\ufeff",
]

BATCH_IDS = [
    *"202412190000 202412200000 202412201200 202412251200 202412311200 202501010000".split(),
    *"202501021200 202501060000 202501070000 202501071200 202501090000".split(),
    "0042",
    "re-sent 2025/01+é%20=x",
]
OFFSET_MINUTES = [0, 0, -180, 345, 765, -30, 18 * 60, -18 * 60]
EDGE_CASE_TIMESTAMPS = [
    *[None, "", "n/a", "1735689600", "2025-01-01T00:00:00", "2025-01-01t00:00:00+0000"],
    *["2025-01-01T00:00:00Z", "2025-01-01T00:00:00+05:30", "2025-01-01 00:00:00-0300"],
    *[
        "  2025-01-01 00:00:00.123456789Z ",
        "2025-01-01T00:00:00.+0000",
        "2025-01-01T00:00:00z",
    ],
    *[
        "2025-01-01T00:00:00+0000\n",
        "\t2025-01-01T00:00:00+0000",
        "2025-01-01  00:00:00+0000",
    ],
    *[
        "2025-02-30T00:00:00+0000",
        "2025-01-01T24:00:00+0000",
        "2025-01-01T23:59:60+0000",
    ],
    *[
        "2025-01-01T00:00:00+1801",
        "2025-01-01T00:00:00+0060",
        "0000-01-01T00:00:00+0000",
    ],
    *["\uff12\uff10\uff12\uff15-01-01T00:00:00+0000", "2025-02-30T00:00:00Z"],
    "2025-01-01T00:00:00-0000",
    *[
        "1970-01-01T00:00:00+0000",
        "1969-12-31T23:59:59+0000",
        "0001-01-02T00:00:00+1800",
    ],
    *["1582-10-10T12:00:00+0000", "2024-02-29T12:00:00+0000"],
]

CONTENT_STRUCT = pa.struct({"sku": TEXT, "quantity": LONG, "unit_price": DOUBLE})
PAYLOAD_COLUMNS = {
    "account_id": LONG,
    "status": TEXT,
    "carrier": TEXT,
    "service_level": TEXT,
    "origin_depot": TEXT,
    "destination": pa.struct({"depot": TEXT, "city": TEXT, "postcode": TEXT}),
    "weight_kg": DOUBLE,
    "is_insured": pa.bool_(),
    "created_at": TIMESTAMP,
    "promised_at": TIMESTAMP,
    "delivered_at": TIMESTAMP,
    "replaces_shipment_id": LONG,
    "packages": pa.list_(
        pa.struct(
            {"barcode": TEXT, "weight_kg": DOUBLE, "contents": pa.list_(CONTENT_STRUCT)}
        )
    ),
    "scans": pa.list_(pa.struct({"scan_time": TEXT, "code": TEXT, "depot": TEXT})),
    "notes": TEXT,
}
KEY_COLUMNS = {"record_id": LONG, "batch_id": TEXT, "shipment_id": LONG}
LAST_MODIFIED = "shipment_last_modified_datetime"


class _DataGenerator(random.Random):
    def line(self) -> str:
        return "".join(
            self.choice(WORDS) + self.choice(WORD_SEPARATORS)
            for _ in range(self.randrange(5))
        )

    def body(self) -> str:
        lines = [
            self.line() + self.choice(LINE_ENDINGS) for _ in range(self.randrange(6))
        ]
        return "".join(lines * self.choice([1, 1, 2])) + self.line()

    def instant(self) -> datetime:
        """Pick a timestamp from a small set, so ties and gaps of exactly two days are common."""
        return START_TIME + timedelta(
            days=self.randrange(9), seconds=self.choice([0, 0, 0, 1, -1])
        )

    def time_text(self, edge_case_rate: float) -> str | None:
        if self.random() < edge_case_rate:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        zone = timezone(timedelta(minutes=self.choice(OFFSET_MINUTES)))
        return self.instant().astimezone(zone).strftime("%Y-%m-%dT%H:%M:%S%z")

    def list_of(self, factory) -> list | None:
        items = [
            self.choice([factory(), factory(), factory(), None])
            for _ in range(self.randrange(4))
        ]
        return self.choice([items, items, items, None])

    def payload(self) -> dict:
        pick, nan = self.choice, float("nan")
        created = self.instant() - timedelta(days=10)

        def make_content_item() -> tuple:
            return pick(["K-1", None]), pick([1, None]), pick([2.5, nan])

        def make_package() -> tuple:
            contents = self.list_of(make_content_item)
            return pick(["PK1", "PK2", None]), pick([1.5, nan, None]), contents

        def make_scan() -> tuple:
            return (
                self.time_text(0.2),
                pick(["A", "a", "\U0001d433", None]),
                pick(["Q1", None]),
            )

        return {
            "account_id": pick([1, 2, -3, None]),
            "status": pick(
                ["CREATED", " created ", "IN_TRANSIT", "delivered", "ß\t", "", None]
            ),
            "carrier": pick(["North", "north", "a|b", "\\N", None]),
            "service_level": pick(["EXPRESS", "\\", None]),
            "origin_depot": pick(["Q1", "", None]),
            "destination": pick(
                [("Q2", "Zürich", "00100"), ("Q1", "", None), (None,) * 3, None]
            ),
            "weight_kg": pick([2.4, 0.0, -1.0, 99999.0, nan, float("inf"), None]),
            "is_insured": pick([True, False, None]),
            "created_at": pick([created, created, created, None]),
            "promised_at": pick([created + timedelta(hours=36), created, None]),
            "delivered_at": pick(
                [created + timedelta(hours=pick([-1, 0, 20, 36, 90])), None]
            ),
            "replaces_shipment_id": pick([None, self.randrange(50)]),
            "packages": self.list_of(make_package),
            "scans": self.list_of(make_scan),
            "notes": pick([None, None, "", self.line()]),
        }

    def similar_payloads(self) -> list[dict]:
        """Return near-duplicate payloads that a naive comparison would treat as equal."""
        base = self.payload() | {"weight_kg": float("nan"), "created_at": START_TIME}
        overrides = [
            *(
                {"packages": value}
                for value in (None, [], [None], [(None, None, None)])
            ),
            *(
                {"destination": value}
                for value in (None, (None,) * 3, ("a", None, None))
            ),
            *({"notes": value} for value in (None, "", "null")),
            {"destination": (None, "a", None)},
            {"created_at": START_TIME + timedelta(microseconds=1)},
        ]
        return [base] * 8 + [base | override for override in overrides]


def _generate_landing_rows(gen: _DataGenerator) -> list[dict]:
    near_duplicates, rows = gen.similar_payloads(), []
    for record_id in gen.sample(range(-50, 5000), 520):
        batch = gen.choice(BATCH_IDS)
        edge_case_rate = 0.3 if BATCH_IDS.index(batch) % 3 else 0.0
        shipment_id = gen.choice([7, gen.randrange(12), gen.randrange(110)])
        rows += [
            {
                "record_id": record_id,
                "batch_id": batch,
                "shipment_id": (
                    None if gen.random() < edge_case_rate / 3 else shipment_id
                ),
                LAST_MODIFIED: gen.time_text(edge_case_rate),
                **(
                    gen.choice(near_duplicates)
                    if shipment_id < 12 and shipment_id % 2
                    else gen.payload()
                ),
            }
        ] * gen.choice([1, 1, 1, 2, 3])
    rows.append(
        {
            "record_id": 9001,
            "batch_id": "202501100000",
            "shipment_id": 3,
            LAST_MODIFIED: "bad",
        }
    )
    hot_key_row = next(row for row in rows if row["batch_id"] == BATCH_IDS[9])
    return rows + [hot_key_row] * (len(rows) // 2)


def _generate_snapshot_rows(gen: _DataGenerator) -> list[dict]:
    replaced_ids = {1000 + n: 999 + n for n in range(1, 12)} | {
        1000: None,
        2000: 2000,
        2001: 2000,
    }
    replaced_ids |= {3000: 3001, 3001: 3002, 3002: 3000, 4000: 4999, 4001: 4000}
    return [
        {
            "record_id": gen.choice([10_000 + shipment_id, None]),
            "batch_id": gen.choice(
                [*BATCH_IDS[5:9], "202501060000", "202411010000", None]
            ),
            "shipment_id": shipment_id,
            LAST_MODIFIED: gen.choice(
                [*(gen.instant() for _ in range(5)), START_TIME.replace(1969), None]
            ),
            **gen.payload(),
            **(
                {"replaces_shipment_id": replaced_ids[shipment_id]}
                if shipment_id in replaced_ids
                else {}
            ),
        }
        for shipment_id in [*gen.sample(range(120), 70), *replaced_ids]
    ]


def _generate_line_rows(gen: _DataGenerator) -> list[dict]:
    rows = []
    for line_id in range(260):
        arrived_at = START_TIME + timedelta(
            days=gen.choice([0, 1, 2, 5]), minutes=30 * gen.randrange(14)
        )
        lag = timedelta(minutes=gen.choice([0, 0, 0, 30, -30, 1440, 4000]))
        event_time = (
            arrived_at - lag + timedelta(microseconds=gen.choice([0, 0, 0, 1, -1]))
        )
        edge_case_time = gen.choice(
            [None, event_time.replace(1969), datetime(1970, 1, 1, tzinfo=UTC)]
        )
        rows += [
            {
                "line_id": line_id,
                "source_id": gen.choice([1, 1, 2, 3, None]),
                "event_time": edge_case_time if gen.random() < 0.15 else event_time,
                "arrived_at": arrived_at,
                "line": gen.choice([gen.line(), gen.line(), gen.body(), None]),
            }
        ] * gen.choice([1, 1, 1, 2])
    return rows + [rows[0]] * (len(rows) // 2)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all seven tables to ``folder`` as Parquet, shuffling the rows of all but ``text_files``."""
    gen = _DataGenerator(seed)

    def write_table(name: str, columns: dict, rows: list, shuffle: bool = True) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        if shuffle:
            gen.shuffle(records)
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")

    write_table(
        "shipment_landing",
        KEY_COLUMNS | {LAST_MODIFIED: TEXT} | PAYLOAD_COLUMNS,
        _generate_landing_rows(gen),
    )
    write_table(
        "shipment_snapshot",
        KEY_COLUMNS | {LAST_MODIFIED: TIMESTAMP} | PAYLOAD_COLUMNS,
        _generate_snapshot_rows(gen),
    )
    landed_batches = [
        *BATCH_IDS[:3],
        *BATCH_IDS[4:],
        "202501111200",
        "202501110600",
        "202502300000",
    ]
    write_table(
        "landing_folders",
        {"batch_id": TEXT, "landed_at": TIMESTAMP},
        [
            (batch, gen.instant() + timedelta(microseconds=gen.choice([0, 5])))
            for batch in landed_batches
        ],
    )
    attempts = [
        (batch, "SUCCESS")
        for batch in [*BATCH_IDS[0:8:2], BATCH_IDS[7], "0042", "2024110100"]
    ]
    attempts += [(batch, "FAILED") for batch in BATCH_IDS[::3] * 2] + [
        (BATCH_IDS[1], "success")
    ]
    write_table(
        "processed_batches",
        {"batch_id": TEXT, "processed_timestamp": TIMESTAMP, "status": TEXT},
        [(batch, gen.instant(), status) for batch, status in attempts + attempts[:2]]
        * 2,
    )
    log_entries = [
        (
            gen.randrange(130),
            gen.choice(["INSERT", "UPDATE", "UPDATE", "insert"]),
            gen.choice([*BATCH_IDS[4:9], None]),
            gen.instant(),
        )
        for _ in range(220)
    ]
    write_table(
        "shipment_operations_log",
        {
            "shipment_id": LONG,
            "operation_type": TEXT,
            "batch_id": TEXT,
            "logged_at": TIMESTAMP,
        },
        log_entries + log_entries[:15],
    )
    texts = [(gen.choice(["a", "A", "", None]), body) for body in EDGE_CASE_BODIES]
    texts += [(gen.choice(["a", "A", "", None]), gen.body()) for _ in range(40)]
    texts += [("all equal", "one two three"), ("wordless", " \n"), texts[-1]]
    write_table(
        "text_files",
        {
            "file_id": LONG,
            "folder": TEXT,
            "file_name": TEXT,
            "added_at": TIMESTAMP,
            "body": TEXT,
        },
        [
            (file_id, folder_name, "same.txt", gen.instant(), body)
            for file_id, (folder_name, body) in enumerate(texts)
        ],
        shuffle=False,
    )
    write_table(
        "line_stream",
        {
            "line_id": LONG,
            "source_id": LONG,
            "event_time": TIMESTAMP,
            "arrived_at": TIMESTAMP,
            "line": TEXT,
        },
        _generate_line_rows(gen),
    )

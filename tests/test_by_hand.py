"""Tests for report queries on small synthetic inputs with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyport.plans.snapshot import BATCH_LOG_SCHEMA
from tallyport.queries import audits, history, ingestion, landing, text
from tallyport.schema import LANDED_FILE_SCHEMA, LAST_MODIFIED, LINE_SCHEMA
from tests.rows import make_timestamp_str, bag, make_bag, write_parquet_file

LANDING_SCHEMA = f"batch_id string, {LANDED_FILE_SCHEMA}"
SCHEMAS = {
    "shipment_landing": LANDING_SCHEMA,
    "shipment_snapshot": LANDING_SCHEMA.replace(
        f"{LAST_MODIFIED} string", f"{LAST_MODIFIED} timestamp"
    ),
    "landing_folders": "batch_id string, landed_at timestamp",
    "processed_batches": BATCH_LOG_SCHEMA,
    "text_files": "folder string, body string",
    "line_stream": LINE_SCHEMA,
}


def make_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def make_record(batch_id, record_id, shipment_id, last_modified, **payload) -> dict:
    keys = "batch_id", "record_id", "shipment_id", LAST_MODIFIED
    return dict(zip(keys, (batch_id, record_id, shipment_id, last_modified)), **payload)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner for tables of tuples or dicts. Timestamps become Unix seconds."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            columns = {
                f.name: f.type
                for f in to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            }
            rows = [
                tuple(map(row.get, columns)) if isinstance(row, dict) else row
                for row in rows
            ]
            write_parquet_file(tmp_path / f"{name}.parquet", rows, columns)
        result_df = query(spark, str(tmp_path))
        timestamp_columns = [
            name for name, dtype in result_df.dtypes if dtype == "timestamp"
        ]
        return bag(
            result_df.withColumns(
                {name: unix_seconds(name) for name in timestamp_columns}
            )
        )

    return run_query


def test_volume_alerts(answer):
    sizes = {"202501010000": 4, "202501011200": 6, "202501020000": 7, "202501030000": 0}
    sizes |= {"202501031200": 2, "not due": 1}
    assert answer(
        landing.batch_volume_alerts,
        landing_folders=[(batch, make_datetime(1)) for batch in sizes],
        shipment_landing=[
            (batch,) for batch, size in sizes.items() for _ in range(size)
        ],
    ) == make_bag(
        ("202501010000", 4, None, "OK"),
        ("202501011200", 6, 4, "OK"),
        ("202501020000", 7, 4, "HIGH"),
        ("202501021200", 0, 6, "MISSING"),
        ("202501030000", 0, 6, "EMPTY"),
        ("202501031200", 2, 6, "LOW"),
    )


def test_column_profile(answer):
    rows = [
        make_record(
            "b", 1, 9, None, status="a", is_insured=True, destination={"city": ""}
        ),
        make_record("b", 2, 10, None, status="A", is_insured=True),
        make_record("b", 3, None, None, status="a"),
    ]
    profile = answer(landing.landing_column_profile, shipment_landing=rows)
    assert len(profile) == 10 and profile >= make_bag(
        ("b", "shipment_id", 3, 1, 2, "10", 1),
        ("b", "status", 3, 0, 2, "a", 2),
        ("b", "is_insured", 3, 1, 1, "true", 2),
        ("b", "destination.city", 3, 2, 1, "", 1),
        ("b", "notes", 3, 3, 0, None, 0),
    )


def test_rule_violations(answer):
    valid_payload = {"status": "CREATED", "weight_kg": 1.0, "packages": [{}]}
    overrides = [
        {},
        {"weight_kg": 0.0},
        {"weight_kg": 9e4, "packages": []},
        {"status": "delivered"},
    ]
    rows = [
        make_record("b", n, 1, make_timestamp_str(1), **valid_payload | override)
        for n, override in enumerate(overrides)
    ]
    assert answer(landing.payload_rule_violations, shipment_landing=rows) == make_bag(
        ("b", "IMPLAUSIBLE_WEIGHT", 2, 0.5, 1),
        ("b", "NO_PACKAGES", 1, 0.25, 2),
        ("b", "UNTIDY_STATUS", 1, 0.25, 3),
        ("b", "DELIVERED_WITHOUT_TIME", 1, 0.25, 3),
    )


def test_status_backlog(answer):
    rows = [
        make_record("a", 1, 1, make_timestamp_str(1), status="A"),
        make_record("a", 2, 1, "2025-01-03T23:00:00-0300", status="B"),
        make_record("a", 3, 2, make_timestamp_str(3), status="B"),
        make_record("a", 4, 2, make_timestamp_str(3), status="A"),
        make_record("a", 5, 3, make_timestamp_str(5), status="A"),
    ]
    folders = [("a", make_datetime(2)), ("b", make_datetime(4, 23))]
    assert answer(
        history.daily_status_backlog, shipment_landing=rows, landing_folders=folders
    ) == make_bag(
        (date(2025, 1, 2), None, "A", 1),
        (date(2025, 1, 3), None, "A", 2),
        (date(2025, 1, 4), None, "A", 1),
        (date(2025, 1, 4), None, "B", 1),
    )


def test_snapshot_as_of_new_year(answer):
    rows = [
        make_record("on time", 1, 1, "2024-12-30T00:00:00+0000", status="known"),
        make_record("late", 2, 1, make_timestamp_str(1), status="true"),
        make_record("on time", 3, 1, make_timestamp_str(1, 1), status="too new"),
        make_record("late", 4, 2, make_timestamp_str(1), status="unheard of"),
    ]
    folders = [("on time", make_datetime(1)), ("late", make_datetime(2))]
    assert answer(
        history.snapshot_as_of, shipment_landing=rows, landing_folders=folders
    ) == make_bag(
        (1, make_datetime(1).timestamp(), 2, "true", 1, "known"),
        (2, make_datetime(1).timestamp(), 4, "unheard of", None, None),
    )


def test_scan_history_merge(answer):
    later_scans = [
        ("2025-01-01T01:00:00+0100", "IN", "x"),
        (make_timestamp_str(1), None, "x"),
        ("bad", "IN", "x"),
        None,
    ]
    rows = [
        make_record(
            "b1",
            1,
            1,
            "bad",
            scans=[
                (make_timestamp_str(2), "OUT", None),
                (make_timestamp_str(1), "IN", "x"),
            ],
        ),
        *[make_record("b2", 2, 1, make_timestamp_str(2), scans=later_scans)] * 2,
    ]
    assert answer(history.scan_history_merge, shipment_landing=rows) == make_bag(
        (1, 1, make_datetime(1).timestamp(), "IN", "x", "b1", 2),
        (1, 2, make_datetime(1).timestamp(), None, "x", "b2", 1),
        (1, 3, make_datetime(2).timestamp(), "OUT", None, "b1", 1),
    )


NEXT_RUN_TABLES = {
    "processed_batches": [
        ("done", make_datetime(1), "SUCCESS"),
        ("b1", make_datetime(1), "FAILED"),
    ],
    "shipment_snapshot": [
        make_record("done", 0, n, make_datetime(2), status="A", notes="n")
        for n in (1, 2)
    ],
    "shipment_landing": [
        make_record("done", 1, 1, make_timestamp_str(9), status="ignored"),
        *[make_record("b1", 2, 1, make_timestamp_str(3), status="superseded")] * 2,
        *[make_record("b1", 3, None, make_timestamp_str(3))] * 2,
        make_record("b1", 4, 2, make_timestamp_str(2), status="skipped"),
        make_record(
            "b2",
            5,
            1,
            make_timestamp_str(3),
            status="B",
            notes="n",
            destination={"city": "c"},
            packages=[],
        ),
        make_record("b2", 6, 3, make_timestamp_str(1), status="new"),
    ],
}


def test_version_diff(answer):
    assert answer(ingestion.snapshot_version_diff, **NEXT_RUN_TABLES) == make_bag(
        (1, "status", "A", "B"),
        (1, "destination.city", None, "c"),
        (1, "package_count", None, "0"),
    )


def test_record_outcomes(answer):
    assert answer(ingestion.record_outcomes_by_batch, **NEXT_RUN_TABLES) == make_bag(
        ("b1", 5, 2, 1, 1, 1, 0, 0), ("b2", 2, 0, 0, 0, 0, 1, 1)
    )


def test_daily_monitor(answer):
    folders = [
        ("done", make_datetime(1)),
        ("b1", make_datetime(1, 5)),
        ("b2", make_datetime(2)),
        ("empty", make_datetime(4)),
    ]
    batch_log = [
        *NEXT_RUN_TABLES["processed_batches"] * 2,
        ("b1", make_datetime(3), "SUCCESS"),
        ("gone", make_datetime(3), "FAILED"),
    ]
    tables = NEXT_RUN_TABLES | {
        "landing_folders": folders,
        "processed_batches": batch_log,
    }
    assert answer(landing.ingestion_daily_monitor, **tables) == make_bag(
        (date(2025, 1, 1), 1, 1, 5, make_datetime(1, 5).timestamp(), 1),
        (date(2025, 1, 2), 0, 2, 7, make_datetime(1, 5).timestamp(), 2),
        (date(2025, 1, 3), 0, 1, 2, make_datetime(2).timestamp(), 1),
        (date(2025, 1, 4), 0, 2, 2, make_datetime(2).timestamp(), 1),
    )


def test_future_dated_shipments(answer):
    rows = [
        make_record("a", 1, 1, make_timestamp_str(9)),
        make_record("b", 2, 1, make_timestamp_str(2)),
        make_record("c", 3, 1, make_timestamp_str(3)),
    ]
    rows += [
        make_record("a", 4, 2, make_timestamp_str(2)),
        make_record("c", 5, 2, make_timestamp_str(3)),
    ]
    folders = [
        ("a", make_datetime(1)),
        ("b", make_datetime(2)),
        ("c", make_datetime(3)),
    ]
    actual = answer(
        audits.future_dated_shipments, shipment_landing=rows, landing_folders=folders
    )
    assert actual == make_bag(
        (1, 1, "a", make_datetime(9).timestamp(), make_datetime(1).timestamp(), 2)
    )


def test_rising_words(answer):
    events = [(1, 1, "a b"), (1, 1, "a b"), (2, 2, "a a a b c"), (3, 4, "a")]
    lines = [
        (line_id, 1, make_datetime(day), make_datetime(9), line)
        for line_id, day, line in events
    ]
    assert answer(text.daily_rising_words, line_stream=lines) == make_bag(
        (date(2025, 1, 1), 1, "a", 1, 0, 2.0),
        (date(2025, 1, 1), 2, "b", 1, 0, 2.0),
        (date(2025, 1, 2), 1, "a", 3, 1, 2.0),
        (date(2025, 1, 2), 2, "c", 1, 0, 2.0),
        (date(2025, 1, 4), 1, "a", 1, 0, 2.0),
    )


def test_power_law_fit(answer):
    files = [("exact", "a " * 6 + "b " * 3 + "c " * 2), (None, "a b"), ("empty", None)]
    fits = {
        row[0]: row[1:] for row in answer(text.word_frequency_law_fit, text_files=files)
    }
    assert fits == {
        "exact": pytest.approx((3, 1, math.log(6), 1)),
        None: (2, None, None, None),
    }

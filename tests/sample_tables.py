"""Sample tables extended with edge-case rows, readable from Spark, DuckDB and plain Python.

All added rows are synthetic test data, including the phone numbers and malformed JSON.
"""

import json
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from logloom.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, day, make_version

TABLE_NAMES = (*SCHEMAS, "events", "orders", "customer", "documents")

# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 500_000)

EDGE_CASE_TYPE = "it's \\ `${env:HOME}` {}"
EDGE_CASE_KEYS = [
    "",
    "a b",
    "A B",
    "a b_2",
    "Entity_ID",
    "entity_entity_id",
    "${x}",
    'q"`',
    "cells",
]

EDGE_CASE_LOG = [
    make_version(
        "odd/1",
        {"status": "new", "company": "odd/c", "total": "12\n"},
        datetime(2023, 5, 1),
    ),
    make_version(
        "odd/1", {"status": "paid", "company": "odd/c", "total": 7.0}, DST_GAP_TIMESTAMP
    ),
    make_version(
        "odd/1",
        {"status": "paid", "lines": [1, None, {"qty": 2.50}]},
        datetime(2025, 2, 1),
    ),
    make_version("odd/2", {"status": "a"}, 5, entity_id="10"),
    make_version("odd/2", {"status": "b", "lines": "[1]"}, 5, entity_id="9"),
    make_version("odd/2", None, 5, entity_id=None),
    make_version("odd/3", '{"status": "new"} trailing', 6),
    make_version("", {"status": "", "company": ""}, 7, entity_id=""),
    make_version(
        "odd/c", {"segment": "odd", "credit": 1e-7}, DST_GAP_TIMESTAMP, "company"
    ),
    make_version(
        "odd/p", {"phone": "+100", "note": [{"+100": 1, "x": 'a "+100"'}]}, 2, "contact"
    ),
    make_version(
        "odd/q",
        {"phone": "+100", "email": "e", "extra": {"e": 1}},
        2,
        "contact",
        "None",
    ),
    make_version("odd/p", {"phone": "+100"}, 3, "call"),
    make_version("odd/self", {"parent": "odd/self"}, 1, "folder"),
    make_version("odd/below", {"parent": "odd/self"}, 1, "folder"),
    make_version("odd/lost", {"parent": "nowhere"}, 1, "folder"),
    make_version("odd/under", {"parent": "odd/lost"}, 1, "folder"),
    make_version("1", {key: f"{key}😀" for key in EDGE_CASE_KEYS}, 1, EDGE_CASE_TYPE),
    make_version("1", "[]", 1, ""),
]


def _make_envelope(
    sequence_no, event_time, payload, entity_type="order", href="odd/2", run_id=-1
):
    sent_at = datetime(2025, 1, sequence_no, 12)
    return (
        -sequence_no,
        run_id,
        0,
        sent_at,
        href,
        "9",
        entity_type,
        json.dumps(payload),
        None,
        event_time,
    )


EDGE_CASE_FEED = [
    _make_envelope(1, "2024-01-05", {"status": "b", "lines": "[1]"}),
    _make_envelope(2, "2024-01-04T23:30-00:30", {"status": "c", "name": '{"a": 1}'}),
    _make_envelope(3, "2024-03-10 02:30:00.5", {"total": -0.50}),
    _make_envelope(7, "2030-01-01T00:00:00.25Z", [1], entity_type="arrays only"),
    _make_envelope(8, "2024-02-30", {}),
    _make_envelope(9, "2024-01-05\n", {}, entity_type="None", href=None),
    _make_envelope(10, "2024-01-05T05:00+05:00", {"status": "c", "name": '{"a": 1}'}),
]


def _make_response(sequence_no, feed, body):
    text = body if isinstance(body, str) else json.dumps(body)
    return (-sequence_no, feed, "odd", day(sequence_no), None, text)


EDGE_CASE_RESPONSES = [
    _make_response(
        1,
        "tickets",
        [None, "[1]", {"url": 5.0, "updatedAt": "2024-01-01", "cc": ["😀"]}],
    ),
    _make_response(2, "tickets", '[{"url": "x", "updatedAt": "2024-01-01"}] []'),
    _make_response(3, "tickets", " null\r\n"),
    _make_response(
        4, "bookings", {"days": {"2024-01-01T10:00Z": [{"ref": "r"}], "2023-12-25": []}}
    ),
    _make_response(5, "bookings", {"days": "{}"}),
    _make_response(
        6, "bookings", {"days": {"2024-01-02": "[{}]", "soon": [{"ref": "r"}, {}]}}
    ),
    _make_response(7, "tickets", "[" + " \n" * 20_000 + "]\n"),
]

EDGE_CASE_ROWS = {
    "entity_log": EDGE_CASE_LOG + EDGE_CASE_LOG[3:6] * 5,
    "log_copy": EDGE_CASE_LOG[:4] * 2,
    "envelope_feed": EDGE_CASE_FEED,
    "api_responses": EDGE_CASE_RESPONSES,
    "published_views": [(EDGE_CASE_TYPE, EDGE_CASE_KEYS[::-1], day(1))],
    "events": [
        (-1, None, 1, "click", 1.5, None),
        (-2, DST_GAP_TIMESTAMP, 1, "None", None, "{"),
    ],
}


@dataclass(frozen=True)
class SampleTables:
    folder: str

    @classmethod
    def with_odd_rows(cls, source_dir: Path, output_dir: Path):
        for name in TABLE_NAMES:
            table = pq.read_table(source_dir / f"{name}.parquet")
            records = [
                dict(zip(table.column_names, row))
                for row in EDGE_CASE_ROWS.get(name, [])
            ]
            combined_table = pa.concat_tables(
                [table, pa.Table.from_pylist(records, table.schema)]
            )
            pq.write_table(combined_table, output_dir / f"{name}.parquet")
        return cls(str(output_dir))

    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def assert_matches(self, actual_df, query):
        """Assert that `actual_df` has the same columns and rows as DuckDB returns for `query`."""
        with duckdb.connect() as connection:
            for name in TABLE_NAMES:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            expected = connection.sql(query)
            assert actual_df.columns == expected.columns
            assert_same_rows(actual_df, expected.fetchall())

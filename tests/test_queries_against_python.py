"""Check queries with no SQL equivalent against a Python reference or within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import cache

import pytest

from logloom.queries import payloads, privacy, records, relations, sizing, views
from tests import brute_force
from tests.brute_force import frozen, parse
from tests.helpers import assert_same_rows


def as_json(value):
    """Convert a typed value to its expected parsed JSON representation."""
    match value:
        case dict():
            return {key: as_json(item) for key, item in value.items()}
        case list():
            return list(map(as_json, value))
        case datetime():
            return value.isoformat(timespec="microseconds")
        case date():
            return value.isoformat()
        case int() | float() if not isinstance(value, bool):
            return Decimal(repr(value))
    return value


def with_parsed_json(df, column):
    """Collect the rows, replacing the JSON text in `column` with its parsed, hashable value."""
    return [
        [
            frozen(parse(value)) if name == column else value
            for name, value in row.asDict().items()
        ]
        for row in df.collect()
    ]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize(
    ("query", "shape"),
    [
        (records.explode_keyed_records, "keyed"),
        (records.explode_array_records, "array"),
    ],
)
def test_exploded_records(spark, tables, query, shape):
    expected = [
        (
            response["response_id"],
            *([date_key] if shape == "keyed" else []),
            ordinal,
            brute_force.kind(value),
            len(value) if isinstance(value, dict) else None,
            frozen(value),
        )
        for response, spec, date_key, ordinal, value in brute_force.records(tables)
        if spec["shape"] == shape
    ]
    assert_same_rows(with_parsed_json(query(spark, tables.folder), "record"), expected)


def test_serialized_contacts_match_source_rows(spark, tables):
    expected = [
        (row["contact_id"], row["updated_at"], frozen(as_json(row)))
        for row in tables.rows("contact_records")
    ]
    result = records.serialize_payload(spark, tables.folder)
    assert_same_rows(with_parsed_json(result, "entity_data"), expected)


def test_contacts_with_timestamps_are_ingested(spark, tables):
    expected = [
        (
            f"contact/{row['contact_id']}",
            str(row["contact_id"]),
            "contact",
            frozen(as_json(row)),
            row["change_kind"],
            row["updated_at"],
        )
        for row in tables.rows("contact_records")
        if row["updated_at"]
    ]
    result = records.ingest_typed_records(spark, tables.folder)
    assert_same_rows(with_parsed_json(result, "entity_data"), expected)


def test_source_tables_are_converted_to_envelopes(spark, tables, caplog):
    sources = [
        ("events", None, "user", "user_id", "event_id", "ts"),
        ("orders", "order", "customer", "o_custkey", "o_orderkey", "o_orderdate"),
        ("customer", "customer", "customer", "c_custkey", "c_custkey", None),
        ("documents", "document", "doc", "doc_id", "doc_id", None),
    ]
    expected = []
    for table, fixed_type, prefix, href_column, id_column, time_column in sources:
        for row in tables.rows(table):
            entity_type = fixed_type or row["event_type"]
            event_time = row[time_column] if time_column else datetime(2024, 1, 1)
            if None not in (entity_type, row[href_column], event_time):
                href = f"{prefix}/{row[href_column]}"
                payload = frozen(as_json(row))
                expected.append(
                    (href, str(row[id_column]), entity_type, payload, None, event_time)
                )
    result = records.to_envelope(spark, tables.folder)
    assert_same_rows(with_parsed_json(result, "entity_data"), expected)
    assert "rows of events: bad_time" in caplog.text


def test_masked_payloads(spark, tables):
    get_masked_keys = cache(
        lambda entity_type: brute_force.masked_keys(tables, entity_type)
    )
    result = {
        row[0]: row[1:] for row in privacy.mask_fields(spark, tables.folder).collect()
    }
    for row in tables.rows("envelope_feed"):
        payload, *counts = result.pop(row["envelope_id"])
        masked_keys, record = get_masked_keys(row["entity_type"]), parse(
            row["entity_data"]
        )
        if not masked_keys:
            assert (payload, counts) == (row["entity_data"], [0, 0, False])
        elif not isinstance(record, dict):
            assert (payload, counts) == (None, [0, 0, row["entity_data"] is not None])
        else:
            hashed = [
                isinstance(record[k], str)
                for k in masked_keys
                if record.get(k) is not None
            ]
            assert frozen(parse(payload)) == frozen(
                brute_force.mask(record, masked_keys)
            )
            assert counts == [hashed.count(True), hashed.count(False), False]
    assert not result


def test_discovered_columns(spark, tables):
    expected = []
    rows_by_type = brute_force.group_by(tables.rows("entity_log"), "entity_type")
    for (entity_type,), rows in rows_by_type.items():
        keys = brute_force.discovered_keys(rows)
        columns = enumerate(zip(keys, brute_force.column_names(keys)), 1)
        expected += [
            (entity_type, ordinal, key, name) for ordinal, (key, name) in columns
        ]
    assert_same_rows(payloads.discover_schema(spark, tables.folder), expected)


def test_typed_columns_match_payload_values(spark, tables):
    converters = defaultdict(
        lambda: Decimal,
        boolean=bool,
        string=brute_force.cell,
        timestamp_ntz=brute_force.moment,
    )
    result = views.typed_entity_view(spark, tables.folder)
    dtypes = dict(result.dtypes)
    expected = []
    for row in brute_force.latest_versions(tables.rows("entity_log")):
        if row["entity_type"] == "product":
            record = brute_force.members(row["entity_data"])
            values = [
                (
                    None
                    if record.get(key) is None
                    else converters[dtypes[key]](record[key])
                )
                for key in views.PRODUCT_KEYS
            ]
            expected.append(
                (row["entity_href"], row["entity_id"], row["event_moment"], *values)
            )
    assert_same_rows(result, expected)
    types = [
        dtypes[key].partition("(")[0]
        for key in ("id", "sku", "weight", "archived", "added")
    ]
    assert types == ["int", "string", "decimal", "boolean", "timestamp_ntz"]


def test_child_tables(spark, tables):
    children = [
        {
            "type": row["entity_type"],
            "href": row["entity_href"],
            "table": table,
            "child": child,
        }
        for row in brute_force.latest_versions(tables.rows("entity_log"))
        for table, *child in brute_force.children(parse(row["entity_data"]))
    ]
    expected = []
    for (entity_type, table), rows in brute_force.group_by(
        children, "type", "table"
    ).items():
        keys = {
            key
            for row in rows
            if isinstance(row["child"][1], dict)
            for key in row["child"][1]
        }
        for row in rows:
            path, value = row["child"]
            fields = (
                {key: value.get(key) for key in keys} if isinstance(value, dict) else {}
            )
            for key, item in (fields or {None: value}).items():
                cell = brute_force.cell(item)
                expected.append((entity_type, row["href"], table, path, key, cell))
    assert_same_rows(relations.publish_child_tables(spark, tables.folder), expected)


def test_nested_paths(spark, tables):
    occurrences, row_counts = Counter(), Counter()
    for row in tables.rows("entity_log"):
        path_keys = [
            (row["entity_type"], path, brute_force.kind(value), path.count("/"))
            for path, value in brute_force.walk(parse(row["entity_data"]))
        ]
        occurrences.update(path_keys)
        row_counts.update(set(path_keys))
    expected = [(*key, count, row_counts[key]) for key, count in occurrences.items()]
    assert_same_rows(payloads.nested_paths(spark, tables.folder), expected)


@pytest.mark.usefixtures("small_tasks")
def test_type_inference_meets_lookup_baseline_on_held_out_envelopes(spark, tables):
    def read_object_rows(table):
        parsed = [(row, parse(row["entity_data"])) for row in tables.rows(table)]
        return [
            {**row, "keys": frozenset(v)} for row, v in parsed if isinstance(v, dict)
        ]

    def get_most_common_type(rows):
        counts = Counter(row["entity_type"] for row in rows)
        return min(counts, key=lambda name: (-counts[name], name))

    training = read_object_rows("entity_log")
    holdout = read_object_rows("envelope_feed")
    rows_by_keys = brute_force.group_by(training, "keys")
    lookup = {keys: get_most_common_type(rows) for keys, rows in rows_by_keys.items()}
    fallback = get_most_common_type(training)
    known_types = {row["entity_type"] for row in training}
    result = payloads.infer_missing_type(spark, tables.folder).collect()
    predictions = {row.envelope_id: row.predicted_type for row in result}

    assert sorted(row.envelope_id for row in result) == sorted(
        row["envelope_id"] for row in holdout
    )
    assert set(predictions.values()) <= known_types
    eval_rows = [row for row in holdout if row["entity_type"] in known_types]
    num_correct = sum(
        predictions[row["envelope_id"]] == row["entity_type"] for row in eval_rows
    )
    assert num_correct >= sum(
        lookup.get((row["keys"],), fallback) == row["entity_type"] for row in eval_rows
    )


def test_approx_entity_counts_are_within_tolerance(spark, tables):
    log = tables.rows("entity_log")
    periods = [
        {**row, "period": p}
        for row in log
        for p in ("all", f"{row['event_moment']:%Y-%m}")
    ]
    groups = brute_force.group_by(periods, "entity_type", "period")
    for row in sizing.approx_entity_counts(spark, tables.folder).collect():
        rows = groups.pop((row.entity_type, row.period))
        assert row.log_rows == len(rows)
        assert is_close(
            row.approx_entities, len({log_row["entity_href"] for log_row in rows})
        )
    assert not groups


def test_payload_size_quantiles_are_within_tolerance(spark, tables):
    non_null_rows = [
        row for row in tables.rows("entity_log") if row["entity_data"] is not None
    ]
    groups = brute_force.group_by(non_null_rows, "entity_type")
    for row in sizing.approx_payload_sizes(spark, tables.folder).collect():
        sizes = sorted(
            len(r["entity_data"].encode()) for r in groups.pop((row.entity_type,))
        )
        assert (row.payloads, row.total_bytes, row.max_bytes) == (
            len(sizes),
            sum(sizes),
            sizes[-1],
        )
        for percentile in (50, 90, 99):
            size = row[f"p{percentile}_bytes"]
            tolerance = 0.005 * len(sizes) + 1
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(sizes)
                <= max_rank + tolerance
            )
    assert not groups


def test_all_hot_entities_are_detected(spark, tables):
    counts = Counter(
        (row["entity_type"], row["entity_href"]) for row in tables.rows("entity_log")
    )
    total = counts.total()
    result = {
        row[:2]: row
        for row in sizing.approx_hot_entities(spark, tables.folder).collect()
    }
    assert {
        entity for entity, count in counts.items() if count >= 0.001 * total
    } <= set(result)
    for entity, row in result.items():
        assert row.log_rows == total
        assert counts[entity] >= 0.0005 * total >= abs(row.approx_rows - counts[entity])


def test_approx_column_cardinalities_are_within_tolerance(spark, tables):
    state = brute_force.group_by(
        brute_force.latest_versions(tables.rows("entity_log")), "entity_type"
    )
    result = {
        r[:2]: r
        for r in sizing.approx_column_cardinality(spark, tables.folder).collect()
    }
    for view in tables.rows("published_views"):
        current = [
            brute_force.members(row["entity_data"])
            for row in state[(view["entity_type"],)]
        ]
        for key in view["json_keys"]:
            values = [brute_force.cell(record.get(key)) for record in current]
            row = result.pop((view["entity_type"], key))
            assert row.n_filled == len(values) - values.count(None)
            assert is_close(row.approx_distinct, len(set(values) - {None}))
    assert not result

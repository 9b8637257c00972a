"""Edge-case tests for operators, using datasets small enough to verify by hand."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, expr

from logloom.functions import moments, type_bucket
from logloom.functions.hashes import TYPE_BUCKET_SQL, bucket_of, fingerprint
from logloom.model import MASK_RULE_SCHEMA
from logloom.operators import discovery, masking, paths, profiling, state
from logloom.operators.flatten import resolve_column_names
from logloom.operators.type_model import TypeModel
from logloom.session import create_local_df
from tests import brute_force
from tests.helpers import assert_same_rows, day, make_log, make_version
from tests.test_json import EDGE_CASE_TEXTS, random_json


def test_timestamp_parsing_matches_python(spark):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-03-10",
        "0000-01-01",
        "1500-13-01",
        "24-1-1",
        "٢٠٢٤",
    ]
    times = [
        "",
        " ",
        "T02:30",
        " 23:59:59",
        "T24:00",
        " 10:00:60",
        "t10:00",
        "T1:00",
        "T10",
    ]
    times += [f"T00:00:00.{'1234567'[:digits]}" for digits in (0, 1, 6, 7)]
    zones = [
        "",
        "Z",
        "z",
        "+05:45",
        "-00:30",
        "+23:59",
        "+24:00",
        "+0500",
        " ",
        "\n",
        "Z+01:00",
    ]
    texts = [d + t + z for d in dates for t in times for z in zones] + [
        None,
        "",
        "1735643263",
    ]
    df = create_local_df(spark, [[text] for text in texts], "text string")
    parsed = dict(df.select("text", moments.parse_moment("text")).collect())
    assert parsed == {text: brute_force.moment(text) for text in texts}


def test_timestamps_are_floored_before_epoch_and_in_dst_gap(spark):
    pre_epoch = moments.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999))
    in_dst_gap = moments.timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 1))
    hour = moments.floor_to_hour(in_dst_gap)
    columns = [
        moments.floor_to_second(pre_epoch),
        hour,
        moments.seconds_between(in_dst_gap, hour),
    ]
    expected = (datetime(1969, 12, 31, 23, 59, 59), datetime(2024, 3, 10, 2), -1801)
    assert spark.range(1).select(*columns).first() == expected


def test_type_bucket_matches_across_column_api_sql_and_python(spark):
    df = create_local_df(spark, [["click"], ["заявка"], [""]], "entity_type string")
    buckets = df.select(
        "*", type_bucket("entity_type"), expr(TYPE_BUCKET_SQL)
    ).collect()
    assert all(
        by_column == by_sql == bucket_of(name) for name, by_column, by_sql in buckets
    )
    assert bucket_of("click") == 1580


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("-", ""),
        ("a", "b"),
        ("ab", ""),
        ("1:a", None),
        (None, None),
    ]
    df = create_local_df(spark, pairs * 2, "a string, b string")
    assert df.select(fingerprint("a", "b")).distinct().count() == len(pairs)


def test_latest_version_fully_replaces_older_versions(spark):
    rows = [
        make_version("a", {"s": "new", "x": 1}, 1),
        make_version("a", {"s": "paid"}, 3, entity_id="2"),
        make_version("a", {"s": "late"}, 2),
        make_version("b", {"s": "gone"}, 2, label="delete"),
        make_version("c", {"s": "p"}, entity_id="10"),
        make_version("c", {"s": "q"}, entity_id="9"),
        make_version("d", {"s": "￿"}, entity_id="￿"),
        make_version("d", {"s": "😀"}, entity_id="😀"),
        make_version("a", {"s": "other", "y": 1, "z": 2}, 9, "user"),
    ]
    expected = [
        ("a", "2", day(3), "paid", None),
        ("b", "1", day(2), "gone", None),
        ("c", "9", day(1), "q", None),
        ("d", "😀", day(1), "😀", None),
    ]
    assert_same_rows(
        state.build_entity_view(make_log(spark, *rows, *rows[::-1]), "order"), expected
    )


@pytest.mark.parametrize(("newer_rows", "keys"), [(998, ["a", "b"]), (999, ["a"])])
def test_key_discovery_uses_wide_payload_only_when_sampled(spark, newer_rows, keys):
    wide = make_version("x", {"a": 1, "b": 2}, 1)
    narrow = make_version("x", {"a": 1}, 2)
    log = make_log(spark, wide, *[narrow] * newer_rows)
    assert discovery.discover_keys(log).first().json_keys == keys


def test_key_discovery_counts_nested_keys_and_ignores_non_objects(spark):
    flat = {"a": 1, "b": 2, "c": 3}
    nested = {"d": {"x": 1, "y": 2, "z": 3}}
    log = make_log(
        spark,
        make_version("1", flat, 3),
        make_version("2", nested),
        make_version("3", [flat, flat]),
    )
    assert discovery.discover_keys(log).first().json_keys == ["d"]


def test_colliding_keys_get_unique_column_names(spark):
    keys = [
        "id",
        "id_2",
        "ID",
        "Id",
        "EVENT_MOMENT",
        "entity_event_moment",
        "Город",
        "город",
    ]
    assert list(resolve_column_names(spark, keys).values()) == [
        "id",
        "id_2",
        "ID_3",
        "Id_4",
        "entity_EVENT_MOMENT",
        "entity_event_moment_2",
        "Город",
        "город_2",
    ]


def test_masking_changes_only_configured_keys(spark):
    rng = random.Random(5)
    masked_keys = {"v", "", '"'}
    texts = EDGE_CASE_TEXTS + [random_json(rng) for _ in range(500)]
    log = make_log(
        spark, *[make_version(str(index), text) for index, text in enumerate(texts)]
    )
    rules = create_local_df(
        spark, [("order", key) for key in masked_keys] * 2, MASK_RULE_SCHEMA
    )
    for row in masking.mask_fields(log, rules).collect():
        record = brute_force.parse(texts[int(row.entity_href)])
        if isinstance(record, dict):
            expected = brute_force.frozen(brute_force.mask(record, masked_keys))
            assert brute_force.frozen(brute_force.parse(row.entity_data)) == expected
            assert len(json.loads(row.entity_data, object_pairs_hook=list)) == len(
                record
            )
        else:
            assert row.entity_data is None


def test_nested_paths_are_profiled_at_any_depth(spark):
    nested_json = '{"a/~":' * 1500 + "[]" + "}" * 1500
    profile = paths.profile_nested_paths(
        make_log(spark, make_version("x", nested_json), make_version("y", "NaN"))
    )
    deepest = profile.orderBy(desc("depth")).first()
    assert deepest == ("order", "/a~1~0" * 1500, "array", 1500, 1, 1)


def test_type_model_predicts_most_similar_type_for_unseen_key_set(spark):
    orders = [make_version("o", {"id": 1, "total": 2})] * 5
    model = TypeModel.fit(
        make_log(spark, *orders, make_version("c", {"id": 1, "phone": ""}, 1, "call"))
    )
    unseen = [
        make_version("call", {"id": 1, "phone": "", "new": 1}),
        make_version("order", {"other": 1}),
    ]
    predictions = model.predict(make_log(spark, *unseen, make_version("skipped", "[]")))
    expected = [("call", "call"), ("order", "order")]
    assert_same_rows(predictions.select("entity_href", "predicted_type"), expected)
    assert model.accuracy(predictions, "entity_type") == 0.5


def test_typed_columns_preserve_numeric_precision(spark):
    huge_number = "1" * 42
    log = make_log(
        spark,
        make_version(
            "a", f'{{"small": 1, "large": 1, "mixed": 0.25, "huge": {huge_number}}}'
        ),
        make_version(
            "b", '{"small": 2.0, "large": -9007199254740993, "mixed": 9007199254740993}'
        ),
    )
    view = profiling.build_typed_view(log, "order", ["small", "large", "mixed", "huge"])
    assert [dtype for _, dtype in view.dtypes[3:]] == [
        "int",
        "bigint",
        "decimal(18,2)",
        "string",
    ]
    assert_same_rows(
        [row[3:] for row in view.collect()],
        [(1, 1, 0.25, huge_number), (2, -9007199254740993, 9007199254740993, None)],
    )


def test_leak_audit_ignores_values_overwritten_by_duplicate_keys(spark):
    # The email address is synthetic test data.
    log = make_log(
        spark,
        make_version("a", '{"e": "a@b", "x": {"k": "a@b", "k": "z"}}'),
        make_version("b", '{"e": "a@b", "x": [{"k": "z", "k": "to a@b"}]}'),
    )
    audit = masking.audit_leaks(
        log, create_local_df(spark, [("order", "e")], MASK_RULE_SCHEMA)
    )
    assert_same_rows(audit, [("order", "e", 2, 1, 1)])

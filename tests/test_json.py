"""Tests for JSON handling against Python's parser. All inputs, valid or malformed, are synthetic."""

import contextlib
import json
import random
import re
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_values,
    size,
    struct,
    transform,
)

from logloom import plans
from logloom.functions import json_scalar, key_count, nodes, payload_keys, trees
from logloom.model import MASK_RULE_SCHEMA, VIEW_SCHEMA
from logloom.operators.flatten import flatten_payload, resolve_column_names
from logloom.operators.paths import profile_nested_paths
from logloom.operators.profiling import find_oversized_numbers
from logloom.session import create_local_df
from tests import brute_force
from tests.brute_force import frozen
from tests.helpers import assert_same_rows, make_log, make_version

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    '""',
    "{}",
    " [ ] ",
    '{"v": 1} x',
    '{"v": 1}]',
    '{"v": 1},{"":""}]',
    '[1],[""]]',
    '1,""]',
    '{"v": 1}, {"v": 2}',
    "{'v': 1}",
    '{"v": NaN}',
    '{"v": 01}',
    '{"v": 1.}',
    '{"v": 1,}',
    '{1e5: 1, "v": 1e5}',
    '{"v": "a\tb"}',
    '{"v": "x\\q,"w": 2}',
    '["\\1e5]',
    '﻿{"v": 1}',
    '{"v": 1, "w": 2, "v": 3}',
    '{"v": 1, "\\u0076": null}',
    '{"v": {"a": 1, "a": 2}}',
    '{"v": "{\\"a\\": 1}", "w": "[1]", "x": "true", "y": "#1", "z": " "}',
    '{"a\\"b": "\\u0022 \\\\u0022 \\\\\\" ", "": "\\\\", "n": ["\\"#1\\"", "\\u0022#"]}',
    '{"v": "\\ud83d\\ude00", "w": ["😀", {"😀": "\\\\uD83D\\\\uDE00"}]}',
    '{"v": 100.0, "w": 1.50, "x": -0.0, "y": 2.5e-07, "z": 0.0001}',
    '{"v": 1E+2, "w": 1e400, "x": -12.5e1, "y": 0e0, "z": [2e23, 12345678.9]}',
    '{"v": 123456789012345678901234567890123456789012, "w": 0.12345678901234567890123}',
]


def random_json(rng, depth=0):
    def random_digits():
        return "".join(rng.choices("0019", k=rng.choice([1, 2, 3, 7, 8, 20])))

    def random_string():
        fragments = [
            '\\"',
            "\\\\",
            "\\u0022",
            "u0022",
            "\\n",
            "\\/",
            *" #a1e.,:[]{}Ж😀",
        ]
        return '"' + "".join(rng.choices(fragments, k=rng.randrange(4))) + '"'

    def join_random_items(make_item):
        return rng.choice([",", " ,\n"]).join(
            make_item() for _ in range(rng.randrange(5))
        )

    match rng.randrange(3, 6) if depth == 0 else rng.randrange(3 if depth > 2 else 5):
        case 0:
            return random_string()
        case 1:
            fraction = rng.choice(["", f".{random_digits()}"])
            exponent = rng.choice(["", "", "", "e5", "E-12", "e+30"])
            return f"{rng.choice(['', '-'])}{int(random_digits())}{fraction}{exponent}"
        case 2:
            return rng.choice(["true", "false", "null"])
        case 3:
            return "[" + join_random_items(lambda: random_json(rng, depth + 1)) + "]"
    return (
        "{"
        + join_random_items(lambda: f"{random_string()} :{random_json(rng, depth + 1)}")
        + "}"
    )


def corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *'"\\,:]}1e'])
        + text[position + rng.randrange(3) :]
    )


def describe(spark, texts):
    """Return each text with its JSON type, its keys and a summary of each child node."""

    def summarize_node(node):
        return struct(
            nodes.kind(node),
            nodes.cell(node),
            nodes.serialize_node(node),
            nodes.extract_strings(node),
        )

    members = nodes.parse_object("text")
    children = coalesce(map_values(members), nodes.parse_array("text"))
    df = create_local_df(spark, [[text] for text in texts], "text string")
    return df.select(
        "text",
        nodes.parse_json_type("text"),
        nodes.keys(members),
        transform(children, summarize_node),
    ).collect()


def assert_agrees_with_python(spark, texts):
    for text, json_type, keys, children in describe(spark, texts):
        value = brute_force.parse(text)
        assert json_type == brute_force.kind(value), text
        assert keys == (list(value) if json_type == "object" else None), text
        if json_type not in ("object", "array"):
            assert children is None, text
            continue
        values = value.values() if json_type == "object" else value
        for child, (child_type, cell, serialized, strings) in zip(
            values, children, strict=True
        ):
            assert (child_type, cell) == (
                brute_force.kind(child),
                brute_force.cell(child),
            ), text
            assert frozen(brute_force.parse(serialized)) == frozen(child), text
            expected_strings = {
                item for _, item in brute_force.walk([child]) if isinstance(item, str)
            }
            assert expected_strings <= set(strings), text


def test_edge_case_json_matches_python(spark):
    assert_agrees_with_python(spark, EDGE_CASE_TEXTS)


def test_large_payloads_are_parsed_without_truncation(spark):
    record = {"text": '"é\\' * 100_000, "list": ["x", 1] * 50_000, "last": 2.5e-07}
    payload = json.dumps({"inner": record, **record})
    assert_agrees_with_python(spark, [payload, payload[:300_000] + "1e5"])


def test_random_and_corrupted_json_matches_python(spark):
    rng = random.Random(7)
    texts = [random_json(rng) for _ in range(2000)]
    texts += [corrupt_text(rng, text) for text in texts * 2]
    assert_agrees_with_python(
        spark, [t for t in texts if not re.search(r"[eE][+-]?\d{5}", t)]
    )


def test_large_exponents_are_expanded_or_reported_as_oversized(spark):
    payload = '{"a": 1e40000, "b": -25E-40001, "c": 1e10000000, "d": -1.5E-99999999999999999999}'
    [(_, _, _, summaries)] = describe(spark, [payload])
    expected = ["1" + "0" * 40_000, "-0." + "0" * 39_999 + "25", "1e10000000"]
    assert [summary[1] for summary in summaries] == [
        *expected,
        "-1.5E-99999999999999999999",
    ]
    oversized_df = find_oversized_numbers(make_log(spark, make_version("a", payload)))
    assert_same_rows(oversized_df.select("json_key"), [("c",), ("d",)])


def make_nested_json(depth):
    return '[{"k":' * (depth // 2) + ("[1]" if depth % 2 else "1") + "}]" * (depth // 2)


# Object members that exceed the limits of Spark's JSON parser, plus some just within them.
EXTREME_MEMBERS = [
    *(
        f'"deep":{make_nested_json(depth)}'
        for depth in (997, 998, 999, 1000, 1001, 1100)
    ),
    f'"long":{"9" * 1001}',
    f'"inner":[{"9" * 1001},{{"a":-0}}]',
    f'"{"k" * 60_000}":"x"',
    f'"inner":{{"{"k" * 60_000}":1.50,"b":null}}',
]


def test_payloads_exceeding_parser_limits_are_parsed_and_masked(spark, store):
    payloads = [f'{{"id":1,{member},"e":"a"}}' for member in EXTREME_MEMBERS]
    log_df = make_log(
        spark, *[make_version(str(index), text) for index, text in enumerate(payloads)]
    )
    parsed_df = log_df.select(
        json_scalar("entity_data", "id"), size(payload_keys("entity_data"))
    )
    assert_same_rows(parsed_df, [("1", 3)] * len(payloads))

    store.append(log_df)
    store.publish(create_local_df(spark, [("order", ["id", "e"], None)], VIEW_SCHEMA))
    plans.mask_stored_log(
        store, create_local_df(spark, [("order", "e")], MASK_RULE_SCHEMA)
    )
    hashed = brute_force.sha256("a")
    masked = [(text.replace('"e":"a"', f'"e":"{hashed}"'),) for text in payloads]
    assert_same_rows(store.log().select("entity_data"), masked)
    assert_same_rows(
        store.sql("SELECT id, e FROM current_order"), [("1", hashed)] * len(payloads)
    )


def test_fallback_parser_matches_python(spark):
    rng = random.Random(11)
    texts = [random_json(rng, depth) for depth in (0, 3) for _ in range(100)]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        *(corrupt_text(rng, text) for text in texts * 2),
    ]
    texts = [text for text in texts if not re.search(r"[eE][+-]?\d{5}", text)]
    long_number = "7" * 1001
    wrapped = [f'{{"n": {long_number}, "v": {text}}}' for text in texts]
    assert_agrees_with_python(
        spark, [*wrapped, *(f"[{text},{long_number}]" for text in texts)]
    )


def test_nested_containers_are_accessible_in_payload_exceeding_parser_limits(spark):
    payload = lit(
        f'{{"list": [{{"a": 1, "a": "x", "b": {make_nested_json(1100)}}}, 2.50]}}'
    )
    elements = nodes.get_elements(nodes.get_member(nodes.parse_object(payload), "list"))
    exploded_df = spark.range(1).select(explode(elements).alias("node"))
    nested_value = nodes.cell(nodes.get_member(nodes.get_members(col("node")), "a"))
    assert_same_rows(
        exploded_df.select(nested_value, nodes.cell(col("node"))),
        [("x", None), (None, "2.5")],
    )


def test_nested_paths_are_profiled_at_any_depth(spark):
    nested_json = '{"":' * 11_999 + "1" + "}" * 11_999
    payloads = [f'{{"id":1,"d":{nested_json}{suffix}' for suffix in ("}", "]", "}1")]
    paths_df = profile_nested_paths(
        make_log(spark, *[make_version("a", payload) for payload in payloads])
    )
    assert paths_df.agg(count("*"), F.max("depth"), F.max("log_rows")).first() == (
        12_001,
        12_000,
        1,
    )


def test_iterative_parser_matches_stdlib_decoder():
    rng = random.Random(5)
    texts = [random_json(rng) for _ in range(500)]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        *(corrupt_text(rng, text) for text in texts * 2),
    ]
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=int
    )

    def try_parse(parse, *args):
        with contextlib.suppress(ValueError):
            return [parse(*args)]

    for text in texts:
        assert try_parse(trees._parse_iteratively, decoder, text) == try_parse(
            decoder.decode, text
        ), text


def test_flattened_values_match_python_with_and_without_padding(spark):
    rng = random.Random(13)
    scalars = r'"1.0" "[1]" "{" "a" "\u005b" "1.\u0030" "\"" "1.50" null'.split()
    scalars += "1.0 1.50 100.0 -0 -0.0 -0.05 0.0 0.001 0.0005 1234567.0 1e2 true [1] {}".split()
    texts = [
        f'{{"v": {first}, "w": {second}}}' for first in scalars for second in scalars
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        '{"v": 1},{"":"["}]',
        *(corrupt_text(rng, text) for text in texts),
    ]
    texts = [text for text in texts if not re.search(r"[eE][+-]?\d{5}", text or "")]
    keys = ["v", "w", "x", "y", "z", "", 'a"b']
    df = create_local_df(spark, [[text] for text in texts], "entity_data string")
    for text, *cells in flatten_payload(df, keys, keep=["entity_data"]).collect():
        members = brute_force.members(text)
        assert cells == [brute_force.cell(members.get(key)) for key in keys], text
        [value] = trees.parse_all([text])
        assert not members or cells == [
            trees.to_cell(value.get(key)) for key in keys
        ], text


def test_wide_payloads_with_duplicate_and_colliding_keys(spark):
    members = [f'"key{n}x":{n}' for n in range(20_000)]
    wide_df = make_log(
        spark, make_version("a", "{" + ",".join([*members, '"key7x":"last"']) + "}")
    )
    assert flatten_payload(wide_df, ["key7x", "key19999x"], keep=[]).first() == (
        "last",
        "19999",
    )

    keys = [f"{name}{n}" for name in ("key", "KEY", "Key") for n in range(200)]
    keys += [
        "key1_2",
        "KEY1_2",
        "ΑΣ",
        "ας",
        "Entity_ID",
        "entity_entity_id",
        "_2",
        "",
        "_",
    ]
    assert list(resolve_column_names(spark, keys).values()) == brute_force.column_names(
        keys
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(values=st.lists(JSON_VALUES, min_size=10, max_size=30), escaped=st.booleans())
def test_arbitrary_serialized_values_match_python(spark, values, escaped):
    assert_agrees_with_python(
        spark, [json.dumps([v], ensure_ascii=escaped) for v in values]
    )


def test_short_decimals_round_trip_through_double(spark):
    rng = random.Random(3)
    numbers = [
        Decimal(rng.randrange(10 ** rng.randrange(1, 15))).scaleb(-7)
        for _ in range(20_000)
    ]
    df = create_local_df(
        spark, [["[" + ",".join(f"{n:f}" for n in numbers) + "]"]], "text string"
    )
    cells = df.select(transform(nodes.parse_array("text"), nodes.cell)).first()[0]
    assert cells == list(map(brute_force.cell, numbers))


def test_serialization_is_compact_and_extract_strings_skips_keys(spark):
    [(_, _, _, [summary])] = describe(
        spark, ['[{"b": "\\u0416 \\ud83d\\ude00", "a": [1e5, "x"]}]']
    )
    assert summary[2:] == ('{"b":"Ж 😀","a":[1e5,"x"]}', ["Ж 😀", "x"])


@pytest.mark.parametrize(
    ("key", "expected"), [("a.b", "dot"), ("A", "upper"), ('"', "quote")]
)
def test_json_scalar_matches_keys_literally(spark, key, expected):
    payload = lit('{"a": {"b": 1}, "a.b": "dot", "A": "upper", "\\"": "quote"}')
    assert spark.range(1).select(json_scalar(payload, key)).first()[0] == expected


def test_json_scalar_optionally_returns_nested_values_as_json(spark):
    payload = lit('{"list": [1, {"a": null}], "text": "x", "nothing": null}')
    columns = [
        json_scalar(payload, key, nested_as_json=True)
        for key in ("list", "text", "nothing")
    ]
    assert spark.range(1).select(*columns).first() == ('[1,{"a":null}]', "x", None)


def test_key_count_estimates_from_raw_text(spark):
    expected_counts = {
        '{"a":{"x":1,"y":2,"z":3}}': 4,
        '{"a":[{"x":1},{"x":2}]}': 3,
        '{"t":"say \\"hi\\": ok"}': 2,
        '{"t":"say \'hi\': ok"}': 1,
        '{"a" : 1, "b":': 1,
        None: 0,
    }
    df = create_local_df(spark, [[text] for text in expected_counts], "text string")
    assert dict(df.select("text", key_count("text")).collect()) == expected_counts

"""Column functions for payloads, which are entire records stored as JSON strings."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    contains,
    lit,
    regexp_count,
    to_json,
    transform,
    when,
)

from logloom.functions import nodes, trees

# By default `to_json` drops null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Matches a quoted string followed by a colon.
_KEY_LIKE = '"[^"]*+":'


def serialize_payload(record: Column | str) -> Column:
    """Serialize a struct, map or array to JSON, preserving field order, nulls and microseconds."""
    return to_json(record, _LOSSLESS_JSON_OPTIONS)


def get_payload_member(payload: Column | str, key: str) -> Column:
    """Return the node for a top-level key. Payloads that cannot contain the key are not parsed."""
    may_contain_key = contains(payload, lit(key)) | contains(payload, lit("\\"))
    return when(may_contain_key, nodes.get_member(nodes.parse_object(payload), key))


def json_scalar(
    payload: Column | str, key: str, nested_as_json: bool = False
) -> Column:
    """Extract a top-level scalar as text. For multiple keys, `flatten_payload` parses only once.

    Return null for objects and arrays, or their JSON text if `nested_as_json` is set.
    """

    def to_cell_or_json(node: Column) -> Column:
        return when(
            node.isNotNull(), coalesce(nodes.cell(node), nodes.serialize_node(node))
        )

    node = get_payload_member(payload, key)
    return (
        transform(array(node), to_cell_or_json)[0]
        if nested_as_json
        else nodes.cell(node)
    )


def payload_keys(payload: Column | str) -> Column:
    """Return the distinct top-level keys in document order, or null if not a JSON object."""
    return nodes.keys(nodes.parse_object(payload))


def get_payload_entries(payload: Column | str) -> Column:
    """Return the top-level `(json_key, node)` pairs, or null if not a JSON object."""
    return nodes.get_entries(nodes.parse_object(payload))


def extract_payload_strings(payload: Column | str) -> Column:
    """Extract the distinct string values at any depth. Return an empty array for invalid JSON."""

    def extract_batch(batch: pa.Array) -> pa.Array:
        strings = [
            list(trees.extract_strings(value))
            for value in trees.parse_all(batch.to_pylist())
        ]
        return pa.array(strings, pa.list_(pa.string()))

    return arrow_udf(extract_batch, "array<string>")(payload)


def key_count(payload: Column | str) -> Column:
    """Estimate payload completeness by counting key-like patterns in its raw text, at any depth."""
    return regexp_count(coalesce(payload, lit("")), lit(_KEY_LIKE))

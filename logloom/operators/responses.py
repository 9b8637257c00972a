"""Explode saved API responses into records and envelopes.

A feed spec defines how to parse a feed. With shape 'array', the body is an array of records, each
with its own timestamp. With shape 'keyed', the body is an object whose `records_field` maps dates
to arrays of records. Specs are joined to the responses, so all feeds are parsed in one pass without
a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    inline_outer,
    lead,
    lit,
    map_keys,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from logloom.functions import nodes
from logloom.functions.moments import parse_date, parse_moment
from logloom.model import ENVELOPE
from logloom.operators.flatten import with_parsed
from logloom.operators.skew import broadcast_if_small

# Reason code for the placeholder row produced by an empty array. This is not an error.
NO_RECORDS = "no_records"


def describe_responses(responses: DataFrame) -> DataFrame:
    """Add each body's size in bytes and its JSON type (`kind`), which may be 'unreadable'."""
    return responses.withColumns(
        {
            "n_bytes": octet_length("body").cast("bigint"),
            "kind": coalesce(nodes.parse_json_type("body"), lit("unreadable")),
        }
    )


def _extract_record_arrays(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per record array in a response, or one row with the `reason` it has none."""

    def pair_with_date(date_key: Column, records: Column) -> Column:
        return struct(date_key.alias("date_key"), records.alias("records"))

    def wrap_undated(records: Column) -> Column:
        return when(
            records.isNotNull(),
            array(pair_with_date(lit(None).cast("string"), records)),
        )

    by_date = nodes.get_members(
        nodes.get_member(nodes.parse_object("body"), col("records_field"))
    )
    keyed_arrays = transform(
        nodes.get_entries(by_date),
        lambda entry: pair_with_date(entry.json_key, nodes.get_elements(entry.node)),
    )
    undated_arrays = transform(array(nodes.parse_array("body")), wrap_undated)[0]
    arrays = when(col("shape") == "keyed", keyed_arrays).when(
        col("shape") == "array", undated_arrays
    )
    reason = (
        when(col("arrays").isNotNull(), None)
        .when(col("shape").isNull(), "unknown_feed")
        .when(nodes.parse_json_type("body").isNull(), "unreadable_body")
        .otherwise("wrong_shape")
    )
    return (
        with_parsed(
            responses.join(broadcast_if_small(specs), "feed", "left"), "arrays", arrays
        )
        .withColumn("reason", reason)
        .withColumn("body", when(col("reason").isNotNull(), coalesce("body", lit(""))))
        .select("*", inline_outer("arrays"))
        .drop("arrays")
    )


def _explode_record_nodes(responses: DataFrame, specs: DataFrame) -> DataFrame:
    return (
        _extract_record_arrays(responses, specs)
        .select("*", posexplode_outer("records").alias("place", "node"))
        .withColumn("ordinal", col("place") + 1)
        .drop("records", "place")
    )


def explode_records(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per array element of the well-formed responses, regardless of JSON type."""
    node = col("node")
    return (
        _explode_record_nodes(responses, specs)
        .where(col("ordinal").isNotNull())
        .select(
            "response_id",
            "date_key",
            "ordinal",
            nodes.kind(node).alias("kind"),
            array_size(map_keys(nodes.get_members(node))).alias("n_keys"),
            nodes.serialize_node(node).alias("record"),
        )
    )


def validate_records(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per record and per invalid response, with envelope fields and a `reason`.

    Rows with a null reason can be loaded into the log. Otherwise the reason is the first failed
    check: 'unknown_feed', 'unreadable_body', 'wrong_shape', 'not_object', 'no_href' or 'bad_time'.
    `content` is the record, or the whole body if the response itself is invalid. An empty array
    produces a row with the reason `NO_RECORDS`. All response columns except the body are preserved.
    """

    def get_field(spec_column: str) -> Column:
        return nodes.get_member(col("members"), col(spec_column))

    records = with_parsed(
        _explode_record_nodes(responses, specs),
        "members",
        nodes.get_members(col("node")),
    )
    fields = struct(
        nodes.cell(get_field("href_field")).alias("entity_href"),
        nodes.cell(get_field("id_field")).alias("entity_id"),
        coalesce("date_key", nodes.decode_string(get_field("time_field"))).alias(
            "time_text"
        ),
    )
    reason = (
        when(col("reason").isNotNull(), col("reason"))
        .when(col("ordinal").isNull(), NO_RECORDS)
        .when(col("members").isNull(), "not_object")
        .when(col("entity_href").isNull(), "no_href")
        .when(col("event_moment").isNull(), "bad_time")
    )
    passthrough_cols = [name for name in responses.columns if name != "body"]
    return (
        records.select("*", inline(array(fields)))
        .withColumns(
            {
                "entity_data": nodes.serialize_node(col("node")),
                "event_type": lit(None).cast("string"),
                "event_moment": parse_moment("time_text"),
            }
        )
        .withColumns({"reason": reason, "content": coalesce("body", "entity_data")})
        .select(
            *passthrough_cols, "date_key", "ordinal", *ENVELOPE, "reason", "content"
        )
    )


def is_loadable() -> Column:
    """Return a predicate for `validate_records` rows that can be loaded into the log."""
    return col("reason").isNull()


def is_rejected() -> Column:
    """Return a predicate for `validate_records` rows that failed validation."""
    return ~is_loadable() & (col("reason") != NO_RECORDS)


def find_coverage_gaps(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Count responses and records for every date in each keyed feed's date range, flagging gaps.

    A date counts as delivered even if its array is empty. The window input has one row per date.
    """
    daily_counts = (
        _extract_record_arrays(responses, specs.where(col("shape") == "keyed"))
        .select(
            "feed",
            parse_date("date_key").alias("day"),
            array_size("records").alias("size"),
        )
        .dropna()
        .groupBy("feed", "day")
        .agg(count("*").alias("responses"), F.sum("size").alias("n_records"))
    )
    next_day = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    is_gap = col("feed_date") != col("day")
    return (
        daily_counts.withColumn("until", coalesce(date_sub(next_day, 1), "day"))
        .withColumn("feed_date", explode(sequence("day", "until")))
        .select(
            "feed",
            "feed_date",
            *[
                when(is_gap, 0).otherwise(col(c)).alias(c)
                for c in ("responses", "n_records")
            ],
            is_gap.alias("is_gap"),
        )
    )

"""Mask PII fields by hashing or blanking them.

String values in masked fields are replaced with their SHA-256 hash, so they remain usable as join
keys. Other values are replaced with an empty string. Nulls are preserved, and missing fields are
not added. Masking rules are `(entity_type, json_key)` rows and apply to top-level keys only.
"""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from logloom.functions import nodes
from logloom.functions.hashes import fingerprint, sha256_hex
from logloom.functions.payloads import (
    get_payload_entries,
    get_payload_member,
    extract_payload_strings,
)
from logloom.model import ENTITY
from logloom.operators.flatten import with_parsed
from logloom.operators.skew import KeyBloomFilter, broadcast_if_small, salted_join
from logloom.operators.state import get_latest_state
from logloom.session import materialize


def mask_columns(table: DataFrame, column_names: Collection[str]) -> DataFrame:
    """Mask the given columns of a typed table. All masked columns become string columns."""

    def mask_column(column: Column, field: StructField) -> Column:
        if field.name not in column_names:
            return column
        if isinstance(field.dataType, StringType):
            return sha256_hex(column).alias(field.name)
        return when(column.isNotNull(), "").alias(field.name)

    columns = [table[f"`{name.replace('`', '``')}`"] for name in table.columns]
    return table.select(*map(mask_column, columns, table.schema.fields))


def _masked_keys_by_type(rules: DataFrame) -> DataFrame:
    masked_keys = sort_array(collect_set("json_key")).alias("listed")
    return broadcast_if_small(rules.groupBy("entity_type").agg(masked_keys))


def mask_fields(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply masking rules to `entity_data`, preserving key order and all other values.

    If an entity type has rules, payloads that are not JSON objects cannot be masked, so they are
    set to null and flagged as `withheld`. `n_hashed` and `n_blanked` count the changed keys.
    `masked_keys` tracks the keys already masked in each row; if the input has that column, those
    keys are not hashed again.
    """
    if "masked_keys" not in envelopes.columns:
        envelopes = envelopes.withColumn("masked_keys", lit(None).cast("array<string>"))
    already_masked = coalesce("masked_keys", array())
    has_pending_keys = coalesce(array_size("due") > 0, lit(False))

    def needs_masking(entry: Column) -> Column:
        return array_contains("due", entry.json_key) & entry.node.isNotNull()

    def serialize_entry(entry: Column) -> Column:
        masked = concat_ws(
            "", lit('"'), sha256_hex(nodes.decode_string(entry.node)), lit('"')
        )
        value = when(needs_masking(entry), masked).otherwise(
            nodes.serialize_node(entry.node)
        )
        return concat(nodes.quote(entry.json_key), lit(":"), value)

    def count_masked(is_string: bool) -> Column:
        masked_entries = F.filter(
            "entries",
            lambda e: needs_masking(e)
            & (nodes.decode_string(e.node).isNotNull() == is_string),
        )
        return coalesce(array_size(masked_entries), lit(0))

    masked_json = concat(
        lit("{"), array_join(transform("entries", serialize_entry), ","), lit("}")
    )
    with_rules = envelopes.join(
        _masked_keys_by_type(rules), "entity_type", "left"
    ).withColumn("due", array_except("listed", already_masked))
    return (
        with_parsed(
            with_rules,
            "entries",
            when(has_pending_keys, get_payload_entries("entity_data")),
        )
        .withColumns(
            {
                "entity_data": when(has_pending_keys, masked_json).otherwise(
                    col("entity_data")
                ),
                "masked_keys": coalesce(
                    array_union(already_masked, "listed"), "masked_keys"
                ),
                "n_hashed": count_masked(is_string=True),
                "n_blanked": count_masked(is_string=False),
                "withheld": has_pending_keys
                & col("entity_data").isNotNull()
                & col("entries").isNull(),
            }
        )
        .select(*envelopes.columns, "n_hashed", "n_blanked", "withheld")
    )


def audit_leaks(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, for each rule, how often its value would remain exposed in an unmasked field.

    A value leaks if it occurs in any string, at any depth, under a key not covered by the entity
    type's rules. Each row is searched independently, so only the rules need to be joined. A field
    is parsed further only if its text contains the value, in case a duplicate key overwrites it.
    """

    def has_rule(entry: Column) -> Column:
        return array_contains("listed", entry.json_key)

    def contains_pii(text: Column) -> Column:
        return exists("secrets", lambda pii: text.contains(pii.value))

    def is_leak_candidate(entry: Column) -> Column:
        return ~has_rule(entry) & exists(
            nodes.extract_strings(entry.node), contains_pii
        )

    def extract_pii(entry: Column) -> Column:
        return struct(
            entry.json_key.alias("json_key"),
            nodes.decode_string(entry.node).alias("value"),
        )

    def check_leak(pii: Column) -> Column:
        is_leaked = exists("open_texts", lambda text: text.contains(pii.value))
        return struct(pii.json_key.alias("json_key"), is_leaked.alias("leaks"))

    pii_entries = transform(F.filter("entries", has_rule), extract_pii)
    candidates = transform(
        F.filter("entries", is_leak_candidate),
        lambda entry: nodes.serialize_node(entry.node),
    )
    candidates_json = concat(lit("["), array_join(candidates, ","), lit("]"))
    with_rules = log.join(_masked_keys_by_type(rules), "entity_type")
    parsed = with_parsed(with_rules, "entries", get_payload_entries("entity_data"))
    with_pii = with_parsed(
        parsed, "secrets", F.filter(pii_entries, lambda pii: pii.value != "")
    )
    counts = (
        with_parsed(with_pii, "suspects", candidates_json)
        .withColumn("open_texts", extract_payload_strings("suspects"))
        .select("entity_type", "entity_href", inline(transform("secrets", check_leak)))
        .groupBy("entity_type", "json_key")
        .agg(
            count("*").alias("value_rows"),
            count_if("leaks").alias("leak_rows"),
            count_distinct(when(col("leaks"), col("entity_href"))).alias(
                "leak_entities"
            ),
        )
    )
    distinct_rules = rules.select("entity_type", "json_key").distinct()
    return distinct_rules.join(counts, ["entity_type", "json_key"], "left").fillna(0)


def find_entities_containing(log: DataFrame, values: DataFrame) -> DataFrame:
    """Find entities whose payload ever contained a string in `value`, and count `matching_rows`.

    Matches whole string values at any depth, ignoring surrounding spaces and ASCII case. Null and
    blank values never match.
    """
    normalized = translate(trim("value"), ascii_uppercase, ascii_lowercase)
    search_values = (
        values.select(normalized.alias("comparable"))
        .where("comparable <> ''")
        .distinct()
    )
    payload_values = log.select(
        *ENTITY,
        fingerprint("entity_data").alias("payload"),
        explode(extract_payload_strings("entity_data")).alias("value"),
    ).withColumn("comparable", normalized)
    maybe_broadcast = broadcast_if_small(search_values)
    if maybe_broadcast is search_values:
        search_values = materialize(search_values)
        candidates = KeyBloomFilter.of(search_values, ["comparable"]).candidates(
            payload_values
        )
        matches = salted_join(
            materialize(candidates), search_values, ["comparable"], "semi"
        )
    else:
        matches = payload_values.join(maybe_broadcast, "comparable", "semi")
    # Each value in a payload is counted once per log row with that payload.
    return (
        matches.groupBy(*ENTITY, "payload", "value")
        .count()
        .groupBy(*ENTITY, "payload")
        .agg(F.max("count").alias("copies"))
        .groupBy(*ENTITY)
        .agg(F.sum("copies").alias("matching_rows"))
    )


def match_pseudonyms(
    log: DataFrame, left_type: str, right_type: str, key: str
) -> DataFrame:
    """Match the current entities of two types on the hash of a PII field.

    Returns one row per `value_hash` present in both types, with each side's entity count and latest
    timestamp. Empty and non-string values never match. Matches are counted in a single aggregation,
    without a pairwise join.
    """
    state = get_latest_state(log.where(col("entity_type").isin(left_type, right_type)))
    value = nodes.decode_string(get_payload_member("entity_data", key))
    is_left = col("entity_type") == left_type
    is_right = col("entity_type") == right_type
    return (
        with_parsed(state, "value", value)
        .where(col("value") != "")
        .groupBy(sha256_hex("value").alias("value_hash"))
        .agg(
            count_if(is_left).alias("left_entities"),
            count_if(is_right).alias("right_entities"),
            F.max(when(is_left, col("event_moment"))).alias("left_moment"),
            F.max(when(is_right, col("event_moment"))).alias("right_moment"),
        )
        .where((col("left_entities") > 0) & (col("right_entities") > 0))
    )

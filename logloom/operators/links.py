"""Resolve payload hrefs that reference other entities.

Many entities may reference the same target, so every join here splits its hot keys to avoid skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, posexplode, struct

from logloom.functions import nodes
from logloom.functions.payloads import get_payload_entries, get_payload_member
from logloom.model import ENTITY
from logloom.operators.flatten import flatten_payload, with_parsed
from logloom.operators.ordered_groups import OrderedGroups
from logloom.operators.skew import broadcast_if_small, salted_join
from logloom.operators.state import get_latest_state, scan_type, timed_versions
from logloom.session import materialize


def find_dangling_references(log: DataFrame) -> DataFrame:
    """Find current entities that reference an entity missing from the log.

    A top-level key that exactly matches a type name is treated as a foreign key to that type.
    """
    join_keys = ["target_type", "target_href"]
    known_entities = log.select(*ENTITY).toDF(*join_keys).distinct()
    type_names = broadcast_if_small(
        log.select(col("entity_type").alias("json_key")).distinct()
    )
    links = materialize(
        get_latest_state(log)
        .select(*ENTITY, inline(get_payload_entries("entity_data")))
        .join(type_names, "json_key", "semi")
        .select(*ENTITY, "json_key", nodes.cell(col("node")))
        .toDF(*ENTITY, *join_keys)
    )
    return salted_join(links.dropna(), known_entities, join_keys, "anti").select(
        *ENTITY, *join_keys
    )


def explode_child_table(
    log: DataFrame, entity_type: str, array_key: str, keys: Sequence[str]
) -> DataFrame:
    """Explode an array in a type's current payloads into rows of href, `line_no` and `keys`."""
    array_column = nodes.get_elements(get_payload_member("entity_data", array_key))
    elements = get_latest_state(scan_type(log, entity_type)).select(
        "entity_href", posexplode(array_column).alias("place", "node")
    )
    return with_parsed(elements, "members", nodes.get_members(col("node"))).select(
        "entity_href",
        (col("place") + 1).alias("line_no"),
        *[nodes.cell(nodes.get_member(col("members"), key)).alias(key) for key in keys],
    )


def join_current_values(
    df: DataFrame,
    href_column: str,
    log: DataFrame,
    target_type: str,
    keys: Mapping[str, str],
) -> DataFrame:
    """Add the current values of each row's referenced entity; `keys` maps keys to column names."""
    targets = flatten_payload(
        get_latest_state(scan_type(log, target_type)),
        keys,
        [col("entity_href").alias(href_column)],
    )
    return salted_join(materialize(df), targets, [href_column]).select(
        *df.columns, *keys.values()
    )


def join_as_of(
    log: DataFrame,
    entity_type: str,
    link_key: str,
    target_type: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each version of a type to its referenced entity as of that version's event time.

    Both histories are unioned into one timeline per target, where each source version takes the
    latest preceding target version. Versions are never joined pairwise, so the cost is linear.
    """

    def flatten_versions(
        type_name: str, columns: Mapping[str, str], href: Column | str
    ) -> DataFrame:
        history = timed_versions(scan_type(log, type_name))
        return flatten_payload(history, columns, [href, "event_moment"])

    aliases = {key: f"cell_{index}" for index, key in enumerate(keys)}
    sources = flatten_versions(entity_type, {link_key: "target_href"}, "entity_href")
    targets = flatten_versions(
        target_type, aliases, col("entity_href").alias("target_href")
    ).select(
        "target_href",
        "event_moment",
        struct("event_moment", *aliases.values()).alias("target"),
    )
    timeline = materialize(sources.unionByName(targets, allowMissingColumns=True))
    # Target rows have a null entity_href, so they sort before source rows with the same timestamp.
    return (
        OrderedGroups.of(timeline, ["target_href"], ["event_moment", "entity_href"])
        .with_greatest_before("match", col("target"))
        .rows()
        .where(col("target").isNull())
        .select(
            "entity_href",
            "event_moment",
            col("target_href").alias(link_key),
            col("match.event_moment").alias(f"{link_key}_moment"),
            *[col("match")[alias].alias(key) for key, alias in aliases.items()],
        )
    )

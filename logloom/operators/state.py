"""Derive current entity state from a change log, and deduplicate or compact the log.

All operators here reduce rows map-side before the shuffle, so an entity with a very large number of
versions shuffles only one row per input split.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    max_by,
    row_number,
    struct,
    when,
)

from logloom.functions.hashes import bucket_of, fingerprint
from logloom.functions.moments import timestamp_literal
from logloom.model import ENTITY, VERSION, VERSION_ORDER
from logloom.operators.discovery import discover_keys
from logloom.operators.flatten import flatten_payload
from logloom.operators.skew import salted_join
from logloom.session import materialize


def version_struct(*extra_cols: str) -> Column:
    """Return a row's version as a struct that sorts by timestamp, then ID, then payload."""
    return struct(*VERSION_ORDER, *extra_cols)


def scan_type(log: DataFrame, entity_type: str) -> DataFrame:
    """Filter the log to one entity type, pruning to its bucket if partitioned by type."""
    filtered = log.where(col("entity_type") == entity_type)
    if "type_bucket" in log.columns:
        return filtered.where(col("type_bucket") == bucket_of(entity_type)).drop(
            "type_bucket"
        )
    return filtered


def get_latest_per_period(log: DataFrame, *periods: Column | str) -> DataFrame:
    """Return the latest version of each entity within each of the given periods."""
    latest = log.groupBy(*ENTITY, *periods).agg(
        F.max(version_struct()).alias("_newest")
    )
    versions = latest.withColumns(
        {name: col("_newest")[name] for name in VERSION_ORDER}
    )
    return versions.drop("_newest")


def get_latest_state(log: DataFrame) -> DataFrame:
    """Return the latest version of each entity, without merging in fields from older versions.

    Ranking is faster than aggregating version structs, but streaming DataFrames do not support it.
    """
    if log.isStreaming:
        return get_latest_per_period(log).select(*VERSION)
    latest_first = Window.partitionBy(*ENTITY).orderBy(*map(desc, VERSION_ORDER))
    ranked = log.select(*VERSION, row_number().over(latest_first).alias("place"))
    return ranked.where(col("place") == 1).drop("place")


def get_state_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the state of each entity as of the given timestamp (inclusive)."""
    return get_latest_state(log.where(col("event_moment") <= timestamp_literal(as_of)))


def timed_versions(log: DataFrame) -> DataFrame:
    """Deduplicate by entity and timestamp, breaking ties by greatest ID, then payload."""
    max_version = F.max(struct("entity_id", "entity_data")).alias("winner")
    deduplicated = log.groupBy(*ENTITY, "event_moment").agg(max_version)
    return deduplicated.select(*ENTITY, "winner.*", "event_moment")


def build_entity_view(
    log: DataFrame, entity_type: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Flatten an entity type's current state, discovering the columns if `keys` is omitted.

    Only the latest payload of each entity is parsed.
    """
    type_log = scan_type(log, entity_type)
    if keys is None:
        discovered = discover_keys(type_log).first()
        keys = discovered.json_keys if discovered else []
    return flatten_payload(get_latest_state(type_log), keys)


def distinct_versions(log: DataFrame) -> DataFrame:
    """Deduplicate versions, ignoring labels, and count each version's log rows in `copies`."""
    return log.groupBy(*VERSION).agg(count("*").alias("copies"))


def compact(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact the log to the rows needed for point-in-time queries at or after the cutoff.

    Replayed versions are deduplicated to one row with their greatest label. Before the cutoff,
    only the latest version of each entity is retained.
    """
    extra_cols = [name for name in log.columns if name not in VERSION]
    is_recent = col("event_moment") >= timestamp_literal(cutoff)
    recent = (
        log.where(is_recent)
        .groupBy(*VERSION)
        .agg(*[F.max(c).alias(c) for c in extra_cols])
    )
    latest_before_cutoff = (
        log.where(~is_recent)
        .groupBy(*ENTITY)
        .agg(F.max(version_struct(*extra_cols)).alias("newest"))
        .select(*ENTITY, "newest.*")
    )
    return recent.unionByName(latest_before_cutoff).select(*log.columns)


def get_state_changes(state: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return the versions from an incoming batch to upsert into a current-state table.

    `outcome` is 'inserted' for a new entity and 'updated' when the stored version is superseded.
    The state is first filtered to the batch's entities, so a small batch does not shuffle it.
    """
    affected = state.join(envelopes.select(*ENTITY).distinct(), list(ENTITY), "semi")
    stored_versions = affected.select(*ENTITY, version_struct().alias("stored"))
    is_new = col("stored").isNull()
    return (
        get_latest_state(envelopes)
        .join(stored_versions, list(ENTITY), "left")
        .where(is_new | (version_struct() > col("stored")))
        .select(
            *VERSION, when(is_new, "inserted").otherwise("updated").alias("outcome")
        )
    )


def find_tie_conflicts(log: DataFrame) -> DataFrame:
    """Find entities with conflicting versions at their latest timestamp, requiring a tie-break.

    A first pass finds the entities with multiple rows at their latest timestamp, without reading
    payloads. Only those rows are then compared.
    """
    entity_time_keys = [*ENTITY, "event_moment"]
    tied_entities = materialize(
        log.groupBy(*entity_time_keys)
        .count()
        .groupBy(*ENTITY)
        .agg(
            F.max("event_moment").alias("event_moment"),
            max_by("count", "event_moment").alias("count"),
        )
        .where(col("count") > 1)
    )
    version_fingerprints = log.select(
        *entity_time_keys,
        struct("entity_id").alias("id"),
        fingerprint("entity_data").alias("payload")
    )
    return (
        salted_join(version_fingerprints, tied_entities, entity_time_keys, "semi")
        .groupBy(*entity_time_keys)
        .agg(
            count("*").alias("tied_rows"),
            count_distinct("id", "payload").alias("variants"),
            count_distinct("id").alias("n_ids"),
            count_distinct("payload").alias("n_payloads"),
        )
        .where(col("variants") > 1)
    )

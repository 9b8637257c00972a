"""Discover the entity types in a log and infer their view schemas.

A type's columns are the top-level keys of one representative payload: the JSON object with the most
keys among its latest rows. Keys are never merged across payloads, so fields that a source has
dropped age out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    posexplode,
    row_number,
    spark_partition_id,
)

from logloom.functions import nodes
from logloom.functions.hashes import type_bucket
from logloom.functions.naming import column_names
from logloom.functions.payloads import key_count, payload_keys
from logloom.model import VERSION
from logloom.operators.ordered_groups import OrderedGroups

# Number of latest rows sampled per type for schema discovery.
SAMPLE_ROWS = 999

# Each type's rows are prefiltered in this many salt buckets before one task selects the sample.
_SAMPLE_SALT_BUCKETS = 256


def _recency_order() -> list[Column]:
    return [
        desc(name)
        for name in ("event_moment", "entity_href", "entity_id", "entity_data")
    ]


def summarise_entity_types(log: DataFrame, *extra_group_keys: str) -> DataFrame:
    """Return the row count, entity count and time range of each type."""
    return log.groupBy("entity_type", *extra_group_keys).agg(
        count("*").alias("log_rows"),
        count_distinct("entity_href").alias("entities"),
        F.min("event_moment").alias("first_moment"),
        F.max("event_moment").alias("last_moment"),
    )


def compute_bucket_sizes(log: DataFrame) -> DataFrame:
    """Return each type's bucket and row count, with that bucket's total type and row counts."""
    bucket_window = Window.partitionBy("type_bucket")
    return (
        log.groupBy("entity_type")
        .agg(
            type_bucket("entity_type").alias("type_bucket"),
            count("*").alias("log_rows"),
        )
        .withColumn("bucket_types", count("*").over(bucket_window))
        .withColumn("bucket_rows", F.sum("log_rows").over(bucket_window))
    )


def rank_by_recency(log: DataFrame) -> DataFrame:
    """Rank all rows of each type from newest to oldest. Large types are ranked in parallel."""
    by_type = OrderedGroups.of(log.select(*VERSION), ["entity_type"], _recency_order())
    return by_type.with_position("recency_rank").rows()


def _get_latest_rows(df: DataFrame, limit: int, *partition_keys: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*_recency_order())
    )
    return df.withColumn("recency_rank", rank).where(col("recency_rank") <= limit)


def sample_latest_rows(log: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Return each type's latest rows with `recency_rank`, including old versions and duplicates.

    Spark keeps only `sample_size` rows per type in each input split. With very many splits that is
    still too much for one task, so the limit is first applied per salt bucket.
    """
    salted = log.select(
        *VERSION, (spark_partition_id() % _SAMPLE_SALT_BUCKETS).alias("lane")
    )
    candidates = _get_latest_rows(salted, sample_size, "entity_type", "lane").select(
        *VERSION
    )
    return _get_latest_rows(candidates, sample_size, "entity_type")


def _select_best_sample(log: DataFrame, sample_size: int) -> DataFrame:
    """Select one sampled row per type, preferring JSON objects, then more keys, then recency."""
    scored = sample_latest_rows(log, sample_size).withColumns(
        {
            "is_object": nodes.parse_object("entity_data").isNotNull(),
            "key_count": key_count("entity_data"),
        }
    )
    rank_window = Window.partitionBy("entity_type").orderBy(
        desc("is_object"), desc("key_count"), "recency_rank"
    )
    return scored.withColumn("place", row_number().over(rank_window)).where("place = 1")


def select_representative_payload(
    log: DataFrame, sample_size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each type's representative payload, omitting types with no sampled JSON object."""
    return (
        _select_best_sample(log, sample_size)
        .where("is_object")
        .select(
            "entity_type",
            "entity_href",
            "event_moment",
            "entity_data",
            "key_count",
            "recency_rank",
        )
    )


def discover_keys(log: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Return the `json_keys` of each type's representative payload, empty if it has none."""
    keys = coalesce(payload_keys("entity_data"), array())
    return _select_best_sample(log, sample_size).select(
        "entity_type", keys.alias("json_keys")
    )


def discover_schema(log: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Return one row per type and discovered key, with its ordinal and view column name."""
    columns = arrays_zip(
        col("json_keys").alias("json_key"),
        column_names("json_keys").alias("column_name"),
    )
    return (
        discover_keys(log, sample_size)
        .select("entity_type", posexplode(columns))
        .select("entity_type", (col("pos") + 1).alias("ordinal"), "col.*")
    )

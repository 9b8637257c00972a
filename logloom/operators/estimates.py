"""Cheap estimates for sizing a store. Each shuffles fixed-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    percentile_approx,
    regexp_replace,
    spark_partition_id,
    split,
    trunc,
    unhex,
    when,
    xxhash64,
)

from logloom.functions import nodes
from logloom.operators.profiling import (
    TYPE_AND_KEY,
    explode_view_columns,
    extract_view_values,
)

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch that tracks n items has a count error of at most 3.5 / n of all rows.
_SKETCH_CAPACITY_FACTOR = 16
_SKETCH_SALT_BUCKETS = 256


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch. Values are hashed first because the sketch would skip empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION)


def estimate_entity_counts(log: DataFrame) -> DataFrame:
    """Count rows and estimate entities per type and month, with type totals under period 'all'."""
    month_start = trunc(col("event_moment").cast("date"), "month").alias("first_day")
    month = regexp_replace(col("first_day").cast("string"), "-01$", "")
    return (
        log.groupBy("entity_type", month_start)
        .agg(
            count("*").alias("rows"),
            _distinct_sketch(col("entity_href")).alias("sketch"),
        )
        .withColumn("period", explode(array(month, lit("all"))))
        .groupBy("entity_type", "period")
        .agg(
            F.sum("rows").alias("log_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_entities"),
        )
    )


def estimate_payload_sizes(log: DataFrame) -> DataFrame:
    """Summarise payload bytes per type: exact count, total and maximum, approximate quantiles."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        log.where(col("entity_data").isNotNull())
        .select("entity_type", octet_length("entity_data").cast("bigint").alias("size"))
        .groupBy("entity_type")
        .agg(
            count("*").alias("payloads"),
            F.sum("size").alias("total_bytes"),
            *[
                quantiles[index].alias(f"p{p}_bytes")
                for index, p in enumerate(percentiles)
            ],
            F.max("size").alias("max_bytes"),
        )
    )


def find_hot_entities(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find entities with at least `min_share` of all rows, and none with less than half of that.

    Counts come from frequent-items sketches, with an error below `min_share / 4` of all rows.
    Per-split sketches are merged by salt bucket first, so no single task receives them all.
    """
    capacity = round(_SKETCH_CAPACITY_FACTOR / min_share)
    entity_key = concat(F.hex("entity_type"), lit(" "), "entity_href")
    key_parts = split("item", " ", 2)
    return (
        log.select(
            entity_key.alias("entity"),
            (spark_partition_id() % _SKETCH_SALT_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(entity, {capacity})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so an empty log yields no group. Combining zero sketches would fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("rows").alias("log_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {round(2 / min_share)}))", "log_rows"
        )
        .where(col("count") >= 0.75 * min_share * col("log_rows"))
        .select(
            unhex(key_parts[0]).cast("string").alias("entity_type"),
            key_parts[1].alias("entity_href"),
            col("count").alias("approx_rows"),
            "log_rows",
        )
    )


def estimate_column_cardinality(log: DataFrame, views: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each view column."""
    counts = (
        extract_view_values(log, views)
        .withColumn("cell", nodes.cell(col("node")))
        .groupBy(*TYPE_AND_KEY)
        .agg(
            count("cell").alias("n_filled"),
            hll_sketch_estimate(_distinct_sketch(col("cell"))).alias("approx_distinct"),
        )
    )
    return explode_view_columns(views).join(counts, TYPE_AND_KEY, "left").fillna(0)

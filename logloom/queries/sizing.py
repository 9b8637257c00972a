"""Estimates for sizing batches, storage and views."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import estimates
from logloom.queries.inputs import change_log, published_views


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of changed entities per type and month, and the size of each view."""
    return estimates.estimate_entity_counts(change_log(spark, data_dir))


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the payload size distribution for each entity type."""
    return estimates.estimate_payload_sizes(change_log(spark, data_dir))


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot entities that each account for at least 0.1% of the log."""
    return estimates.find_hot_entities(change_log(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view column cardinality to distinguish identifiers from categorical columns."""
    log_df = change_log(spark, data_dir)
    return estimates.estimate_column_cardinality(
        log_df, published_views(spark, data_dir)
    )

"""Inputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.envelopes import get_valid_envelopes
from logloom.session import create_scratch_folder
from logloom.sources.tables import read_table
from logloom.store.store import Store


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entity versions from the change log."""
    return read_table(spark, data_dir, "entity_log")


def read_pending_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read envelopes submitted by loaders but not yet written to the log."""
    return read_table(spark, data_dir, "envelope_feed")


def read_valid_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending envelopes that pass validation."""
    return get_valid_envelopes(read_pending_envelopes(spark, data_dir))


def published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the frozen JSON keys of previously published views."""
    return read_table(spark, data_dir, "published_views")


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch space."""
    return Store(spark, create_scratch_folder(spark, "store"))

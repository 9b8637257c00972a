"""Child tables for the nested objects and arrays in current payloads, which flat views omit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, map_keys

from logloom.functions.hashes import type_bucket
from logloom.model import ENTITY
from logloom.operators.children import CHILD_SCHEMA, explode_nested_children
from logloom.operators.flatten import resolve_column_names
from logloom.operators.skew import salted_join
from logloom.operators.state import get_latest_state, scan_type
from logloom.store.database import Database
from logloom.store.tables import Table

CHILD_TABLE_KEY = ["entity_type", "table_path"]
CHILD_COLUMNS = ("entity_href", "row_path", "value")


class ChildTables:
    """A log's child tables, each identified by type and path, such as `order` and `/lines/~*`.

    Child rows are stored in `<name>_rows`, partitioned by type bucket. Each table's JSON keys are
    stored in `<name>_keys`.
    """

    def __init__(self, database: Database, name: str = "child"):
        row_schema = f"{CHILD_SCHEMA}, type_bucket bigint"
        key_schema = "entity_type string, table_path string, json_key string"
        self.rows = Table(
            database, f"{name}_rows", row_schema, partition_by="type_bucket"
        )
        self.keys = Table(database, f"{name}_keys", key_schema)

    def publish(self, log: DataFrame) -> None:
        """Rebuild the child rows and their JSON keys from each entity's latest payload."""
        children = explode_nested_children(get_latest_state(log))
        bucketed = children.withColumn("type_bucket", type_bucket("entity_type"))
        self.rows.replace(bucketed.hint("rebalance", "type_bucket", "table_path"))
        key = explode(map_keys("cells")).alias("json_key")
        self.keys.replace(self.rows.read().select(*CHILD_TABLE_KEY, key).distinct())

    def read(self, entity_type: str, table_path: str) -> DataFrame:
        """Read one child table: href, row path, scalar `value`, and a string column per key."""
        matches_path = col("table_path") == table_path
        key_rows = (
            scan_type(self.keys.read(), entity_type).where(matches_path).collect()
        )
        names = resolve_column_names(
            self.rows.spark, sorted(row.json_key for row in key_rows), CHILD_COLUMNS
        )
        value_cols = [col("cells")[lit(key)].alias(name) for key, name in names.items()]
        children = scan_type(self.rows.read(), entity_type).where(matches_path)
        return children.select(*CHILD_COLUMNS, *value_cols)

    def cells(self) -> DataFrame:
        """Return all child tables in long format, with one row per object and key in its table.

        Non-object children, and objects in tables without keys, produce one row with a null key.
        """
        children = self.rows.read()
        is_object = col("cells").isNotNull()
        unpivoted = salted_join(
            children.where(is_object), self.keys.read(), CHILD_TABLE_KEY
        )
        unpivoted = unpivoted.withColumn("value", col("cells")[col("json_key")]).drop(
            "cells"
        )
        non_objects = children.where(~is_object).drop("cells")
        return unpivoted.unionByName(non_objects, allowMissingColumns=True).select(
            *ENTITY, "table_path", "row_path", "json_key", col("value").alias("cell")
        )

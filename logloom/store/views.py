"""Flattened current-state views, one per entity type.

Each view is a stored query over the type-partitioned log, so it reflects every load. Its schema
is fixed at publish time so that downstream reports do not change unexpectedly. The registry table
stores each view's JSON keys and is used to recreate views that are missing from the catalog.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    lit,
    posexplode_outer,
    zeroifnull,
)

from logloom.functions import nodes
from logloom.functions.hashes import bucket_of
from logloom.functions.moments import current_timestamp_literal
from logloom.functions.naming import column_names, view_name
from logloom.functions.sql_text import identifier, literal
from logloom.model import VERSION_ORDER, VIEW_COLUMNS, VIEW_SCHEMA
from logloom.session import create_local_df, materialize
from logloom.store.database import Database
from logloom.store.tables import Table

_MAX_CONCURRENT_CATALOG_CALLS = 8
_VIEWS_PER_PLAN = 32

_REGISTRY_SCHEMA = f"{VIEW_SCHEMA}, column_names array<string>, view_name string"

_CELLS_SCHEMA = (
    "entity_type string, entity_href string, entity_id string, event_moment timestamp_ntz, "
    "json_keys array<string>, cells array<string>"
)


def _ordinal() -> Column:
    return coalesce(col("pos") + 1, lit(0)).alias("ordinal")


@dataclass(frozen=True)
class View:
    """A view definition, stored as one row of the registry."""

    entity_type: str
    json_keys: list[str]
    published_at: datetime
    column_names: list[str]
    name: str

    def query(self, log_by_type: str) -> str:
        """Build the view's SQL, which reads one bucket and parses each latest payload once.

        Parsing is wrapped in a generator so that filters on the view's columns do not repeat it.
        """
        quoted_names = map(identifier, self.column_names)
        cell_exprs = [
            f"cells[{index}] AS {name}" for index, name in enumerate(quoted_names)
        ]
        parse_expr = nodes.cells_sql("entity_data", self.json_keys)
        order_by = ", ".join(f"{name} DESC" for name in VERSION_ORDER)
        return f"""
            SELECT {", ".join(["entity_href", "entity_id", "event_moment", *cell_exprs])}
            FROM (
              SELECT *
              FROM (
                SELECT *, row_number() OVER (PARTITION BY entity_href ORDER BY {order_by}) place
                FROM {log_by_type}
                WHERE type_bucket = {bucket_of(self.entity_type)}
                  AND entity_type = {literal(self.entity_type)})
              WHERE place = 1)
            LATERAL VIEW explode(array({parse_expr})) parsed AS cells"""


class ViewRegistry:
    """Manages the published views of a store."""

    def __init__(self, database: Database, log_by_type: str):
        self.database = database
        self.registry = Table(database, "view_registry", _REGISTRY_SCHEMA)
        self._source = database.qualify(log_by_type)

    def published(self, condition: Column | None = None) -> list[View]:
        """Return the published views sorted by entity type, optionally filtered by `condition`."""
        if not self.registry.exists():
            return []
        df = (
            self.registry.read()
            if condition is None
            else self.registry.read().where(condition)
        )
        return [View(*row) for row in sorted(df.collect())]

    def unpublished(self, df: DataFrame) -> DataFrame:
        """Return the rows whose entity type has no view yet. Expects only a few rows per type."""
        if not self.registry.exists():
            return df
        return df.join(self.registry.read(), "entity_type", "anti")

    def publish(self, definitions: DataFrame) -> list[View]:
        """Publish and return views for the `(entity_type, json_keys)` rows of unpublished types.

        `published_at` defaults to the current time if the column is absent. Only new definitions
        are collected to the driver.
        """
        if "published_at" not in definitions.columns:
            definitions = definitions.withColumn(
                "published_at", current_timestamp_literal()
            )
        new_definitions = self.unpublished(definitions).select(
            "entity_type", "json_keys", "published_at", column_names("json_keys")
        )
        rows_by_type = {row.entity_type: row for row in new_definitions.collect()}
        rows = [
            (*row, view_name(entity_type))
            for entity_type, row in sorted(rows_by_type.items())
        ]
        views = [View(*row) for row in rows]
        if conflicts := self.database.names() & {view.name for view in views}:
            raise ValueError(
                f"These names are taken by other tables or views: {sorted(conflicts)}"
            )
        self.registry.create()
        if views:
            entries = create_local_df(self.database.spark, rows, _REGISTRY_SCHEMA)
            self.registry.append(entries.coalesce(1))
            self._define(views)
        return views

    def restore(self) -> None:
        """Recreate registered views that are missing from the catalog."""
        if (names := self._names()) and (missing := names - self.database.names()):
            self._define(
                self.published(
                    None if missing == names else col("view_name").isin(missing)
                )
            )

    def drop(self) -> None:
        """Drop all registered views and the registry table."""
        for name in self._names():
            self.database.drop_view(name)
        self.registry.drop()

    def read(self, entity_type: str) -> DataFrame:
        """Read the view for an entity type."""
        return self.database.spark.table(self.database.qualify(view_name(entity_type)))

    def describe(self, views: Sequence[View] | None = None) -> DataFrame:
        """Return one row per view and JSON key, with `published_at` and `view_rows`.

        Defaults to all views. A view without payload columns gets one row with ordinal 0. Row
        counts come from a single scan of the source table that does not read payloads.
        """
        registry_df = self.registry.read()
        entities = registry_df.withColumn("entity_href", lit(None))
        if self.registry.exists():
            entities = self.database.spark.table(self._source)
            if views is not None:
                types = [view.entity_type for view in views]
                registry_df = registry_df.where(col("entity_type").isin(types))
                entities = entities.where(
                    col("type_bucket").isin(set(map(bucket_of, types)))
                )
        counts = entities.groupBy("entity_type").agg(
            count_distinct("entity_href").alias("rows")
        )
        return (
            registry_df.join(counts, "entity_type", "left")
            .select("*", posexplode_outer("json_keys").alias("pos", "json_key"))
            .withColumn("view_rows", zeroifnull("rows"))
            .select("entity_type", _ordinal(), "json_key", "published_at", "view_rows")
        )

    def cells(self, views: Sequence[View] | None = None) -> DataFrame:
        """Union and unpivot the given views (all by default) to one row per entity and column.

        An entity whose view has no payload columns gets one row with ordinal 0. Large sets of views
        are materialized to a scratch table in batches to keep the query plan size bounded.
        """
        batches = batched(self.published() if views is None else views, _VIEWS_PER_PLAN)
        batch_dfs = [self._stacked(batch) for batch in batches] or [self._stacked([])]
        key_cell_pairs = posexplode_outer(arrays_zip("json_keys", "cells"))
        return (
            (materialize(*batch_dfs) if len(batch_dfs) > 1 else batch_dfs[0])
            .select("entity_type", *VIEW_COLUMNS, key_cell_pairs)
            .select(
                "entity_type",
                *VIEW_COLUMNS,
                _ordinal(),
                col("col.json_keys").alias("json_key"),
                col("col.cells").alias("cell"),
            )
        )

    def _names(self) -> set[str]:
        if not self.registry.exists():
            return set()
        return {
            row.view_name for row in self.registry.read().select("view_name").collect()
        }

    def _define(self, views: Sequence[View]) -> None:
        names = [v.name for v in views]
        queries = [v.query(self._source) for v in views]
        with ThreadPoolExecutor(_MAX_CONCURRENT_CATALOG_CALLS) as pool:
            list(pool.map(self.database.define_view, names, queries))

    def _stacked(self, views: Sequence[View]) -> DataFrame:
        empty_df = create_local_df(self.database.spark, [], _CELLS_SCHEMA)
        selects = [
            f"SELECT {literal(view.entity_type)}, {', '.join(VIEW_COLUMNS)}, "
            f"array({', '.join(map(literal, view.json_keys))}), "
            f"array({', '.join(map(identifier, view.column_names))}) "
            f"FROM {self.database.qualify(view.name)}"
            for view in views
        ]
        if not selects:
            return empty_df
        return empty_df.union(self.database.spark.sql(" UNION ALL ".join(selects)))

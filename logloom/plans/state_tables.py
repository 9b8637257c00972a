"""Materialized current-state tables, updated incrementally without rescanning the history.

A merge reads only the shards containing the incoming entities, and writes only inserts and
updates. Merges are idempotent: merging the same envelopes again changes nothing, so a repeated or
restarted merge produces the same table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from logloom.model import ENTITY, LOG_SCHEMA, VERSION, VIEW_COLUMNS
from logloom.operators.flatten import flatten_payload, resolve_column_names
from logloom.operators.state import get_latest_state, scan_type, get_state_changes
from logloom.session import create_local_df
from logloom.store.database import Database
from logloom.store.tables import KeyedTable, new_load_id

# Part of the on-disk layout, so it must not change once the tables exist.
NUM_SHARDS = 32


class StateTable:
    """A table of each entity's latest version and the ID of the load that wrote it."""

    def __init__(self, database: Database, name: str):
        empty_df = create_local_df(
            database.spark, [], f"{LOG_SCHEMA}, outcome string, load_id string"
        )
        schema = empty_df.select(*VERSION, "outcome", "load_id").schema
        self.table = KeyedTable(database, name, schema, ENTITY, NUM_SHARDS)

    def merge(self, envelopes: DataFrame, load_id: str | None = None) -> None:
        """Upsert valid envelopes, inserting new entities and replacing superseded versions."""
        changes = get_state_changes(self.table.read_near(envelopes), envelopes)
        self.table.put(changes.withColumn("load_id", lit(load_id or new_load_id())))

    def fold(self) -> None:
        """Compact the table now instead of waiting for superseded rows to accumulate."""
        self.table.fold()

    def read(self) -> DataFrame:
        """Return the latest version of each entity."""
        return self.table.read().select(*VERSION)

    def outcomes(self, load_id: str) -> DataFrame:
        """Return the state with the latest load's outcome: 'inserted', 'updated' or 'unchanged'."""
        outcome = when(col("load_id") == load_id, col("outcome")).otherwise("unchanged")
        return self.table.read().select(*VERSION, outcome.alias("outcome"))


class FlatTable:
    """A materialized flat view of one entity type, so readers avoid log scans and JSON parsing.

    The raw payload is also stored, as `_payload`, because it breaks ties between versions.
    """

    def __init__(
        self, database: Database, name: str, entity_type: str, keys: Sequence[str]
    ):
        self.entity_type = entity_type
        self.columns = resolve_column_names(database.spark, keys)
        schema = self._flatten(
            get_latest_state(create_local_df(database.spark, [], LOG_SCHEMA))
        ).schema
        self.table = KeyedTable(database, name, schema, ["entity_href"], NUM_SHARDS)

    def merge(self, envelopes: DataFrame) -> None:
        """Upsert valid envelopes of this table's type. An update overwrites every column."""
        incoming = scan_type(envelopes, self.entity_type)
        existing = self.table.read_near(incoming).select(
            *VIEW_COLUMNS,
            lit(self.entity_type).alias("entity_type"),
            col("_payload").alias("entity_data"),
        )
        self.table.put(self._flatten(get_state_changes(existing, incoming)))

    def read(self) -> DataFrame:
        """Return one row per entity with its href, ID, event time and a column per key."""
        return self.table.read().drop("_payload")

    def _flatten(self, versions: DataFrame) -> DataFrame:
        passthrough_cols = [*VIEW_COLUMNS, col("entity_data").alias("_payload")]
        return flatten_payload(versions, self.columns, passthrough_cols)

"""Storage layer: Parquet tables and SQL views in one catalog database."""

from logloom.store.database import Database
from logloom.store.store import Removal, Store
from logloom.store.tables import KeyedTable, LoadTable, Table

__all__ = ["Database", "KeyedTable", "LoadTable", "Removal", "Store", "Table"]

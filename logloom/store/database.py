"""The catalog database that holds one store's tables and views."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logloom import files
from logloom.functions.sql_text import identifier, literal


class Database:
    """A catalog database whose tables are stored under one folder. Created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = (
            name or f"logloom_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        if not spark.catalog.databaseExists(self.name):
            spark.sql(
                f"CREATE DATABASE {identifier(self.name)} LOCATION {literal(self.location)}"
            )
        elif (registered := self._registered_location()) != self.location:
            raise ValueError(
                f"Database {self.name} lies at {registered}, not at {self.location}"
            )

    def qualify(self, name: str) -> str:
        """Return the fully qualified SQL name of a table or view in this database."""
        return f"{identifier(self.name)}.{identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualify(name))

    def names(self) -> set[str]:
        """Return the names of all tables and views in this database."""
        tables = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or atomically replace the query of an existing one."""
        command = "ALTER" if self.has(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualify(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualify(name)}")

    def sql(
        self, statement: str, args: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL statement, resolving unqualified names against this database.

        `args` binds the `:name` parameter markers. Names are resolved before this returns, and the
        session's current database is then restored.
        """
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql(statement, dict(args) if args else None)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _registered_location(self) -> str:
        metadata = dict(
            self.spark.sql(f"DESCRIBE DATABASE {identifier(self.name)}").collect()
        )
        return files.qualify_path(self.spark, metadata["Location"])

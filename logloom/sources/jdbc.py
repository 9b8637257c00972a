"""Read and write a change log in an external SQL database over JDBC."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Self
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logloom.model import ENVELOPE
from logloom.session import is_local, create_scratch_folder

# JDBC batch size for writes and fetch size for reads.
BATCH_ROWS = 3000

SETTINGS_PREFIX = "spark.logloom.export."

# URL scheme -> (identifier quote, unbounded text type, microsecond-precision timestamp type).
_DIALECTS = {
    "db2": ('"', "CLOB(2G)", "TIMESTAMP(6)"),
    "derby": ('"', "CLOB", "TIMESTAMP"),
    "mariadb": ("`", "LONGTEXT CHARACTER SET utf8mb4", "DATETIME(6)"),
    "mysql": ("`", "LONGTEXT CHARACTER SET utf8mb4", "DATETIME(6)"),
    "oracle": ('"', "NCLOB", "TIMESTAMP(6)"),
    "postgresql": ('"', "TEXT", "TIMESTAMP(6)"),
    "sqlserver": ('"', "NVARCHAR(MAX)", "DATETIME2(6)"),
}
_STANDARD_DIALECT = ('"', "CLOB", "TIMESTAMP(6)")


def _select_export_columns(df: DataFrame) -> DataFrame:
    return df.select(*ENVELOPE, *{"export_no"}.intersection(df.columns))


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table accessed by at most `connections` concurrent tasks.

    `options` accepts the user, the password and any other option of Spark's JDBC source.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Self:
        """Build an instance from the session's `spark.logloom.export.*` settings.

        These are `url`, `table`, `connections` and any JDBC option. A local session without a URL
        uses an embedded Derby database in a scratch folder, which no other process can access.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        url = url or configured_url
        if url is None:
            folder = urlparse(create_scratch_folder(spark, "export"))
            if not is_local(spark) or folder.scheme not in ("", "file"):
                raise ValueError(
                    f"Set {SETTINGS_PREFIX}url to a database that executors can reach"
                )
            url = f"jdbc:derby:{folder.path}/db;create=true"
        table = options.pop("table", "change_log")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, table, options, connections)

    def definition(self, schema: StructType) -> str:
        """Return the CREATE TABLE statement, with types that won't truncate text or timestamps."""
        quote, text_type, time_type = self._dialect()
        types = {"string": text_type, "timestamp_ntz": time_type, "int": "INTEGER"}
        columns = [
            f"{quote}{f.name}{quote} {types[f.dataType.simpleString()]}" for f in schema
        ]
        return f"CREATE TABLE {self.table} ({', '.join(columns)})"

    def append(self, log_df: DataFrame, batch_rows: int = BATCH_ROWS) -> None:
        """Append envelopes (and `export_no`, if present) in batches, creating the table if needed.

        Each task writes in one transaction, so a task that fails before committing writes nothing.
        Retrying one that fails just after committing duplicates its rows, which affects no view.
        """
        export_df = _select_export_columns(log_df)
        self.create(log_df.sparkSession, export_df.schema)
        (
            export_df.write.format("jdbc")
            .options(url=self.url, dbtable=self.table, **self.options)
            .options(batchsize=batch_rows, numPartitions=self.connections)
            .save(mode="append")
        )

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table unless it is readable. The read attempt also loads the JDBC driver."""
        try:
            spark.read.jdbc(self.url, self.table, properties=dict(self.options))
        except (Py4JJavaError, PySparkException):
            properties = getattr(spark._jvm, "java.util.Properties")()
            properties.update(self.options)
            driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
            with closing(
                driver_manager.getConnection(self.url, properties)
            ) as connection:
                connection.createStatement().executeUpdate(self.definition(schema))

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read all rows, in parallel time partitions if an approximate time range is given."""
        predicates = self._time_slices(start, end) if start and end else None
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(BATCH_ROWS),
            **self.options,
        }
        df = spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=options
        )
        return _select_export_columns(df)

    def _dialect(self) -> tuple[str, str, str]:
        return _DIALECTS.get(self.url.split(":")[1].lower(), _STANDARD_DIALECT)

    def _time_slices(self, start: datetime, end: datetime) -> list[str]:
        """Return partition predicates. Each row matches exactly one, even outside the range."""
        stride = (end - start) / self.connections
        split_points = sorted(
            {start + stride * i for i in range(1, max(self.connections, 2))}
        )
        bounds = [f"{{ts '{point.isoformat(' ')}'}}" for point in split_points]
        quote, *_ = self._dialect()
        time_col = f"{quote}event_moment{quote}"
        return [
            f"{time_col} < {bounds[0]} OR {time_col} IS NULL",
            *[
                f"{time_col} >= {low} AND {time_col} < {high}"
                for low, high in pairwise(bounds)
            ],
            f"{time_col} >= {bounds[-1]}",
        ]

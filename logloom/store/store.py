"""A change log with its type-partitioned copy, its views and its quarantine tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, spark_partition_id

from logloom.functions.hashes import TYPE_BUCKET_SQL, type_bucket
from logloom.model import ENTITY, ENVELOPE, LOG_SCHEMA, SENT_SCHEMA
from logloom.operators.skew import missing_rows
from logloom.store.database import Database
from logloom.store.tables import LoadTable, Table, new_load_id
from logloom.store.views import View, ViewRegistry

_STORED_LOG_SCHEMA = f"{LOG_SCHEMA}, masked_keys array<string>, run_id bigint"

_REJECTED_ENVELOPE_SCHEMA = (
    f"{SENT_SCHEMA}, no_href boolean, no_type boolean, bad_time boolean, reason string, "
    "unparsed_line string"
)

# A rejected record's content may contain PII and cannot be masked, so storing it is opt-in.
_REJECTED_RECORD_SCHEMA = (
    "response_id bigint, feed string, date_key string, ordinal int, reason string, "
    "source_file string, content string"
)

_MANIFEST_SCHEMA = (
    "source_file string, file_bytes bigint, modified_at timestamp_ntz, is_reread boolean, "
    "run_no int, batch_no int, first_key bigint, last_key bigint"
)

_LEDGER_SCHEMA = (
    "source_file string, response_key bigint, response_id bigint, feed string, run_no int, "
    "batch_no int, n_bytes bigint, logged_rows bigint"
)

EXPORT_SCHEMA = "destination string, export_no int, finished boolean, sent_until bigint"

PROGRESS_SCHEMA = (
    "loader string, load_no int, taken bigint, load_rows bigint, log_rows bigint, "
    "tables_qty bigint, loaded_until timestamp_ntz, counted_until bigint, types array<string>"
)


@dataclass(frozen=True)
class Removal:
    """Reports whether rows removed from a store were also physically deleted.

    A run deletes only the tables it created. `leftovers` maps the others' catalog names to their
    folders. They are no longer read, but retain the old rows until the store's owner drops them.
    """

    leftovers: dict[str, str]

    @property
    def finished(self) -> bool:
        """Whether all removed rows have been physically deleted."""
        return not self.leftovers


class Store:
    """The tables and views under one folder, opened as one catalog database.

    | Name                 | Contents                                                     |
    | -------------------- | ------------------------------------------------------------ |
    | `change_log`         | Every version ever loaded, partitioned by load               |
    | `log_by_type`        | The same rows by `type_bucket`, materialized or as a view    |
    | `current_<type>`     | The latest version of each entity, one column per key        |
    | `view_registry`      | The frozen JSON keys of those views                          |
    | `rejected_envelopes` | Envelopes without an href, a type or a parseable timestamp   |
    | `rejected_records`   | Locations of responses and records that failed to load       |
    | `load_progress`      | The progress of each scheduled loader                        |
    | `file_manifest`      | Response files picked up for ingestion, with their batches   |
    | `response_ledger`    | Every response in those files, with its logged row count     |
    | `export_progress`    | How much of the log each external database has received      |

    Tables are created on first use. A store has one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.database = database = Database(spark, location, name)
        self.change_log = LoadTable(database, "change_log", _STORED_LOG_SCHEMA)
        self.copy = Table(
            database,
            "log_by_type",
            f"{LOG_SCHEMA}, load_id string, type_bucket bigint",
            partition_by="type_bucket",
        )
        self.rejected_envelopes = LoadTable(
            database, "rejected_envelopes", _REJECTED_ENVELOPE_SCHEMA
        )
        self.rejected_records = LoadTable(
            database, "rejected_records", _REJECTED_RECORD_SCHEMA
        )
        self.progress = Table(database, "load_progress", PROGRESS_SCHEMA)
        self.manifest = Table(database, "file_manifest", _MANIFEST_SCHEMA)
        self.ledger = LoadTable(database, "response_ledger", _LEDGER_SCHEMA)
        self.exports = Table(database, "export_progress", EXPORT_SCHEMA)
        self.views = ViewRegistry(database, self.copy.name)
        if not self.keeps_copy and not database.has(self.copy.name):
            self._serve_copy_as_view()
        self.views.restore()

    @property
    def keeps_copy(self) -> bool:
        """Whether `log_by_type` is materialized. True in a new store until `drop_copy` runs."""
        return self.copy.exists() or not self.change_log.exists()

    def log(self) -> DataFrame:
        """Return the change log's envelopes."""
        return self.change_log.read().select(*ENVELOPE)

    def log_by_type(self) -> DataFrame:
        """Return the envelopes that back the views, with their `type_bucket`."""
        if self.keeps_copy:
            df = self.copy.read()
        else:
            df = self.spark.table(self.database.qualify(self.copy.name))
        return df.select(*ENVELOPE, "type_bucket")

    def sql(
        self, statement: str, args: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run any SQL statement over the store's tables and views, and return its result.

        On `log_by_type`, a filter such as `type_bucket = bucket_of('order')` reads only one bucket.
        """
        self._define_bucket_function()
        return self.database.sql(statement, args)

    def append(self, envelopes_df: DataFrame, load_id: str | None = None) -> None:
        """Append valid envelopes to the log and its copy, keeping duplicates and late rows.

        The input is evaluated once; the copy is populated from the stored log. Retrying with the
        same `load_id` adds only the rows of that load that each table is missing. After a log
        rewrite the retry is a no-op, so masked or deleted rows are never reintroduced.
        """
        load_id = load_id or new_load_id()
        if self.change_log.is_closed(load_id):
            return
        is_retry = self.change_log.has_load(load_id)
        self.append_to_log(envelopes_df, load_id)
        if not self.keeps_copy:
            return
        new_df = self.change_log.read_load(load_id).select(*ENVELOPE, "load_id")
        if is_retry:
            self.copy.refresh()
            new_df = missing_rows(
                new_df, self.copy.read().where(col("load_id") == load_id)
            )
        self.copy.append(_repartition_by_bucket(new_df))
        if self._uncopied_loads() == {load_id}:
            self.copy.add_note("covers", self.change_log.last_write())

    def open_load_id(self, load_id: str) -> str:
        """Return `load_id`, or a deterministic, writable successor if a rewrite has closed it."""
        while self.change_log.is_closed(load_id):
            load_id += "-again"
        return load_id

    def append_to_log(
        self, envelopes_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Append to the change log only, for example when the copy will be rebuilt afterwards."""
        self._create_logs()
        self.change_log.append_load(
            _assert_required_fields(envelopes_df), load_id or new_load_id()
        )

    def rebuild_copy(self, log_df: DataFrame | None = None) -> Removal:
        """Rebuild `log_by_type` from the full log. Views stay readable during the rebuild.

        To serve an external change log, pass it as `log_df` on every rebuild.
        """
        markers = [("covers", self.change_log.last_write())]
        if log_df is None:
            if self._serves_outside_log() and not self.change_log.notes("finished"):
                raise ValueError(
                    "The store serves an outside log, and its own log is empty"
                )
            self.copy.replace(_repartition_by_bucket(self.change_log.read()), markers)
        else:
            self.copy.replace(
                _repartition_by_bucket(log_df), [*markers, ("source", "outside")]
            )
        return _build_removal(self.copy)

    def bring_copy_in_step(self) -> Removal:
        """Rebuild the materialized copy if it is stale, unless its source is an external log."""
        if (
            self.keeps_copy
            and self._uncopied_loads()
            and not self._serves_outside_log()
        ):
            self.change_log.refresh()
            self.rebuild_copy()
        return _build_removal(self.change_log, self.copy)

    def drop_copy(self) -> Removal:
        """Serve `log_by_type` as a view of the log, until `rebuild_copy` materializes it again.

        This halves storage and load time, at the cost of a full log scan for every view.
        """
        self.change_log.create()
        self.copy.drop()
        self._serve_copy_as_view()
        return _build_removal(self.copy)

    def rewrite_log(self, transform: Callable[[DataFrame], DataFrame]) -> Removal:
        """Rewrite the log by applying `transform`, then sync the copy.

        The log is replaced atomically, so an interruption never leaves it partially rewritten. If
        `transform` is idempotent, an interrupted run can safely be retried.
        """
        if self._serves_outside_log():
            raise ValueError("The store serves an outside log, which it cannot rewrite")
        if self.change_log.exists():
            self.change_log.refresh()
            self.change_log.rewrite(transform(self.change_log.read().drop("load_id")))
        return self.bring_copy_in_step()

    def publish(self, definitions_df: DataFrame) -> list[View]:
        """Publish views with the given `(entity_type, json_keys)`, unless they already exist."""
        if not self.database.has(self.copy.name):
            self._create_logs()
        self._define_bucket_function()
        return self.views.publish(definitions_df)

    def reset(self, full: bool = False) -> Removal:
        """Drop the views and, if `full`, the store's tables too. Nothing else is touched."""
        self.views.drop()
        if not full:
            return _build_removal()
        if not self.keeps_copy:
            self.database.drop_view(self.copy.name)
        for table in self.tables():
            table.drop()
        return _build_removal(*self.tables())

    def retired(self) -> dict[str, str]:
        """Return the names and folders of earlier runs' tables retired by a rewrite or reset."""
        return _build_removal(*self.tables()).leftovers

    def tables(self) -> list[Table]:
        """Return the store's tables, whether or not they exist yet."""
        return [
            self.views.registry,
            self.progress,
            self.exports,
            self.manifest,
            self.ledger,
            self.rejected_envelopes,
            self.rejected_records,
            self.change_log,
            self.copy,
        ]

    def _uncopied_loads(self) -> set[str]:
        return self.change_log.loads_after(
            max(map(int, self.copy.notes("covers")), default=0)
        )

    def _serves_outside_log(self) -> bool:
        return "outside" in self.copy.notes("source")

    def _define_bucket_function(self) -> None:
        name = self.database.qualify("bucket_of")
        if not self.spark.catalog.functionExists(name):
            signature = f"{name}(entity_type string) RETURNS bigint"
            self.spark.sql(f"CREATE FUNCTION {signature} RETURN {TYPE_BUCKET_SQL}")

    def _create_logs(self) -> None:
        if self.keeps_copy:
            self.copy.create()
        self.change_log.create()

    def _serve_copy_as_view(self) -> None:
        self.database.define_view(
            self.copy.name,
            f"SELECT {', '.join(ENVELOPE)}, load_id, {TYPE_BUCKET_SQL} AS type_bucket "
            f"FROM {self.database.qualify(self.change_log.name)}",
        )


def _build_removal(*tables: Table) -> Removal:
    return Removal(dict(item for table in tables for item in table.retired().items()))


def _assert_required_fields(envelopes_df: DataFrame) -> DataFrame:
    """Fail the write on a null href, type or timestamp, which would merge unrelated records."""
    return envelopes_df.withColumns(
        {
            name: coalesce(
                name, raise_error(f"An envelope without {name} cannot be logged")
            )
            for name in (*ENTITY, "event_moment")
        }
    )


def _repartition_by_bucket(log_df: DataFrame) -> DataFrame:
    """Add `type_bucket` and a salt, then range-partition by bucket, href, event time and salt.

    A small type gets one file and a skewed one is split across tasks, even if all its rows are
    identical. An entity's versions are colocated, so views drop the old ones before the shuffle.
    """
    return log_df.withColumns(
        {"type_bucket": type_bucket("entity_type"), "salt": spark_partition_id()}
    ).repartitionByRange("type_bucket", "entity_href", "event_moment", "salt")

"""Parquet tables whose writes can be interrupted at any point and retried.

Readers use a view that points at a versioned catalog table, such as `change_log` at
`change_log__v3`. An overwrite writes the next version, repoints the view, and only then discards
the old version, so rows are never missing. Each table has one writer at a time.

A run deletes only the tables that it created. A table from an earlier run is *retired* instead:
it is no longer read, but its files remain until the store's owner drops it.
"""

import itertools
import logging
import math
import re
import secrets
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from logloom import files
from logloom.functions.sql_text import column_definition, identifier, literal
from logloom.operators.skew import missing_rows
from logloom.session import create_local_df
from logloom.store.database import Database

logger = logging.getLogger(__name__)

# Marker files in a table's folder. They tell a session with a fresh catalog which version to use.
_READY = "_READY"
_RETIRED = "_RETIRED"

_created_in_this_run: set[str] = set()


def new_load_id() -> str:
    """Generate a random id for a load that is not meant to be retried."""
    return uuid.uuid4().hex


def _append_files(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Append Parquet files under a random application attempt id.

    Hadoop's committer commits all task output that it finds under its attempt id. With the
    default of 0, that would include orphaned output from a killed write to the same folder.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.parquet(folder, mode="append", partitionBy=partition_by)


class Table:
    """A table that is created on first use and reads as empty until then."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        if not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A table name takes lower-case letters, digits and '_': {name!r}"
            )
        self.database = database
        self.spark = database.spark
        self.name = name
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = partition_by
        self._attach()

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self._current() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._writable()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not self.exists():
            return create_local_df(self.spark, [], self.schema)
        return self.spark.table(self.database.qualify(self.name))

    def append(self, df: DataFrame) -> None:
        """Append rows, ignoring extra columns and filling missing columns with null."""
        self._insert(df, self._writable())

    def replace(
        self, df: DataFrame, markers: Iterable[tuple[str, object]] = ()
    ) -> None:
        """Atomically overwrite the rows and metadata markers. `df` may read from this table."""
        old_versions = self._versions()
        version = self._new_version()
        self._insert(df, version)
        for key, value in markers:
            files.touch(self.spark, f"{self._folder(version)}/_{key}/{value}")
        self._publish(version)
        self._discard(old_versions)

    def add_note(self, key: str, value: object) -> None:
        """Record metadata for the current version as an empty marker file, `_<key>/<value>`."""
        files.touch(self.spark, f"{self._folder(self._writable())}/_{key}/{value}")

    def notes(self, key: str) -> list[str]:
        """Return the marker values recorded under `key` for the current version."""
        version = self._current()
        return (
            files.list_directory(self.spark, f"{self._folder(version)}/_{key}")
            if version
            else []
        )

    def refresh(self) -> None:
        """Discover files that this session has not seen, such as those of an interrupted write."""
        if version := self._current():
            self._notice_files(version)

    def drop(self) -> None:
        """Remove the table from the store, if it exists."""
        if self.exists():
            self.database.drop_view(self.name)
        self._discard(self._versions())

    def retired(self) -> dict[str, str]:
        """Return the catalog names and folders of retired versions, which are safe to delete."""
        retired = [
            version
            for version in self._versions()
            if self._is_marked(version, _RETIRED)
        ]
        return {
            self.database.qualify(version): self._folder(version) for version in retired
        }

    def _view_query(self, table: str) -> str:
        return f"SELECT * FROM {table}"

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = set(df.columns)
        nulls = {
            f.name: lit(None).cast(f.dataType)
            for f in self.schema
            if f.name not in columns
        }
        return df.withColumns(nulls).to(self.schema)

    def _insert(self, df: DataFrame, version: str) -> None:
        _append_files(self._conform(df), self._folder(version), self.partition_by)
        self._notice_files(version)

    def _notice_files(self, version: str) -> None:
        if self.partition_by:
            self._register_partitions(version, self._partitions(version))
        else:
            self.spark.catalog.refreshTable(self.database.qualify(version))

    def _folder(self, version: str) -> str:
        return f"{self.database.location}/{version}"

    def _is_marked(self, version: str, marker: str) -> bool:
        return files.exists(self.spark, f"{self._folder(version)}/{marker}")

    def _numbers(self) -> list[int]:
        names = files.list_directory(self.spark, self.database.location)
        return sorted(
            int(m[1]) for n in names if (m := re.fullmatch(rf"{self.name}__v(\d+)", n))
        )

    def _versions(self) -> list[str]:
        """Return the versioned table names, oldest first, including incomplete and retired ones."""
        return [f"{self.name}__v{number}" for number in self._numbers()]

    def _ready(self) -> list[str]:
        return [
            version
            for version in self._versions()
            if self._is_marked(version, _READY)
            and not self._is_marked(version, _RETIRED)
        ]

    def _current(self) -> str | None:
        return next(reversed(self._ready()), None)

    def _writable(self) -> str:
        version = self._current()
        if version is None:
            version = self._new_version()
            self._publish(version)
        return version

    def _declare(self, version: str, clause: str = "") -> None:
        partitioning = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        columns = ", ".join(map(column_definition, self.schema))
        table = self.database.qualify(version)
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {partitioning} {clause}"
        )

    def _new_version(self) -> str:
        numbers = itertools.count(max(self._numbers(), default=0) + 1)
        names = (f"{self.name}__v{number}" for number in numbers)
        version = next(name for name in names if not self.database.has(name))
        self._declare(version)
        _created_in_this_run.add(self.database.qualify(version))
        return version

    def _publish(self, version: str) -> None:
        files.touch(self.spark, f"{self._folder(version)}/{_READY}")
        self.database.define_view(
            self.name, self._view_query(self.database.qualify(version))
        )

    def _attach(self) -> None:
        """Sync the catalog with the table folders.

        If the catalog does not persist across sessions, re-register the current version as an
        external table. Complete any overwrite that was interrupted just before repointing the view.
        """
        ready_versions = self._ready()
        if not ready_versions:
            return
        version = ready_versions[-1]
        if not self.database.has(version):
            self._declare(version, f"LOCATION {literal(self._folder(version))}")
            if self.partition_by:
                self.spark.catalog.recoverPartitions(self.database.qualify(version))
        if len(ready_versions) > 1 or not self.database.has(self.name):
            self._publish(version)

    def _discard(self, versions: Sequence[str]) -> None:
        for version in versions:
            table = self.database.qualify(version)
            folder = self._folder(version)
            was_retired = self._is_marked(version, _RETIRED)
            files.touch(self.spark, f"{folder}/{_RETIRED}")
            if table in _created_in_this_run:
                self.spark.sql(f"DROP TABLE IF EXISTS {table} PURGE")
                _created_in_this_run.remove(table)
            elif not was_retired:
                logger.warning(
                    "Retired %s; files left for you to remove: %s", table, folder
                )

    def _partitions(self, version: str) -> list[str]:
        names = files.list_directory(self.spark, self._folder(version))
        return [name.split("=")[1] for name in names if "=" in name]

    def _partition_folder(self, version: str, value: str) -> str:
        return f"{self._folder(version)}/{self.partition_by}={value}"

    def _register_partitions(self, version: str, values: Sequence[str]) -> None:
        """Register partitions in the catalog, which also refreshes the table's file listing."""
        table = self.database.qualify(version)
        if specs := [
            f"PARTITION ({self.partition_by} = {literal(value)})" for value in values
        ]:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")


class LoadTable(Table):
    """A table with one partition per load, which makes loads idempotent.

    Writes are numbered from 1 and rows store their `write_no` to support incremental reads.
    """

    def __init__(self, database: Database, name: str, schema: str):
        super().__init__(
            database, name, f"{schema}, write_no bigint, load_id string", "load_id"
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this id has started since the last rewrite."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
            raise ValueError(
                f"Load ids take letters, digits, '_', '.' and '-': {load_id!r}"
            )
        version = self._current()
        return bool(version) and files.exists(
            self.spark, self._partition_folder(version, load_id)
        )

    def has_finished(self, load_id: str) -> bool:
        """Return whether a load with this id has ever completed."""
        version = self._current()
        return bool(version) and self._is_marked(version, f"_finished/{load_id}")

    def is_closed(self, load_id: str) -> bool:
        """Return whether this load was included in a rewrite, which replaying it would undo."""
        return not self.has_load(load_id) and self.has_finished(load_id)

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows of one load."""
        return self.read().where(col("load_id") == load_id)

    def writes(self) -> dict[int, str]:
        """Return a mapping of write number to load id, from the last rewrite onwards."""
        entries = (marker.split("-", 1) for marker in self.notes("writes"))
        return {int(number): load_id for number, load_id in entries}

    def last_write(self) -> int:
        """Return the number of the most recently started write, or 0 if there is none."""
        return max(self.writes(), default=0)

    def loads_after(self, write_no: int) -> set[str]:
        """Return the ids of loads with writes after `write_no`."""
        return {
            load_id for number, load_id in self.writes().items() if number > write_no
        }

    def written_after(self, write_no: int) -> DataFrame:
        """Return the rows written after `write_no`, pruning the partitions of earlier loads."""
        if not write_no:
            return self.read()
        in_later_load = col("load_id").isin(self.loads_after(write_no))
        return self.read().where(in_later_load & (col("write_no") > write_no))

    def append_load(self, df: DataFrame, load_id: str) -> None:
        """Append a load's rows. A retry adds only missing rows, and a closed load is skipped."""
        if self.is_closed(load_id):
            return
        version = self._writable()
        write_no = self.last_write() + 1
        df = self._conform(df).drop("write_no", "load_id")
        if self.has_load(load_id):
            self._register_partitions(version, [load_id])
            df = missing_rows(df, self.read_load(load_id))
        self.add_note("writes", f"{write_no}-{load_id}")
        output_df = df.withColumn("write_no", lit(write_no).cast("bigint"))
        _append_files(output_df, self._partition_folder(version, load_id))
        self._register_partitions(version, [load_id])
        self.add_note("finished", load_id)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df` as a single load, and close all completed loads."""
        load_id = new_load_id()
        markers = [("finished", finished_id) for finished_id in self.notes("finished")]
        markers.append(("writes", f"{self.last_write() + 1}-{load_id}"))
        self.replace(df.withColumn("load_id", lit(load_id)), markers)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where write cost scales with the rows changed.

    Base rows are hash-partitioned by key into `shards` partitions, numbered from 0 downwards.
    Upserts are written as patches, numbered from 1, that the table's view merges with the base.
    Patches are compacted into the base once they are too numerous or too large relative to it.
    """

    MAX_PATCHES = 64
    MAX_PATCH_SHARE = 0.25
    FREE_PATCH_BYTES = 8 << 20

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        shards: int = 1,
    ):
        self.keys = keys
        self.shards = shards
        self.columns = schema.names
        super().__init__(
            database, name, StructType([*schema]).add("_patch", "integer"), "_patch"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return super().read().drop("_patch")

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for at least the keys in `keys_df`, pruning unrelated shards."""
        if not self.exists():
            return self.read()
        shard_ids = ", ".join(
            map(str, [1, *keys_df.agg(collect_set(self._shard())).first()[0]])
        )
        table = self.database.qualify(self._current())
        subquery = (
            f"(SELECT * FROM {table} WHERE _patch > 0 OR _patch IN ({shard_ids}))"
        )
        return self.spark.sql(self._view_query(subquery))

    def put(self, df: DataFrame) -> None:
        """Upsert rows by key. Keys must be unique within `df`.

        Nothing is written if `df` is empty.
        """
        version = self._writable()
        partitions = [int(value) for value in self._partitions(version)]
        patch_df = df.withColumn("_patch", lit(max([0, *partitions]) + 1))
        self._insert(patch_df if partitions else self._as_base(df), version)
        if self._is_due_to_fold(version):
            self.fold()

    def fold(self) -> None:
        """Compact the table, merging patches into the base and dropping superseded rows."""
        self.replace(self._as_base(self.read()))

    def _shard(self) -> Column:
        return -pmod(xxhash64(*self.keys), lit(self.shards)).cast("int")

    def _as_base(self, df: DataFrame) -> DataFrame:
        base_df = df.withColumn("_patch", self._shard())
        return base_df.hint("rebalance", "_patch") if self.shards > 1 else base_df

    def _is_due_to_fold(self, version: str) -> bool:
        """Return whether compaction is due. A large base allows about sqrt(size in MiB) patches."""
        partitions = self._partitions(version)
        shard_paths = [
            self._partition_folder(version, p) for p in partitions if int(p) <= 0
        ]
        base_bytes = sum(files.size(self.spark, path) for path in shard_paths)
        patch_bytes = files.size(self.spark, self._folder(version)) - base_bytes
        max_patch_bytes = max(self.FREE_PATCH_BYTES, self.MAX_PATCH_SHARE * base_bytes)
        max_patches = max(self.MAX_PATCHES, math.isqrt(base_bytes >> 20))
        return (
            len(partitions) - len(shard_paths) >= max_patches
            or patch_bytes > max_patch_bytes
        )

    def _view_query(self, table: str) -> str:
        columns = ", ".join(map(identifier, self.columns))
        keys = [identifier(key) for key in self.keys]
        join_condition = " AND ".join(f"base.{key} <=> patches.{key}" for key in keys)
        return f"""
            SELECT {columns}
            FROM (SELECT * FROM {table} WHERE _patch <= 0) base
            ANTI JOIN (SELECT * FROM {table} WHERE _patch > 0) patches ON {join_condition}
            UNION ALL
            SELECT {columns}
            FROM (
              SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY _patch DESC) _age
              FROM {table} WHERE _patch > 0)
            WHERE _age = 1"""

"""The command line: `python -m logloom COMMAND ...`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logloom import plans, sources, streaming
from logloom.model import FEED_SPEC_SCHEMA, MASK_RULE_SCHEMA
from logloom.operators.audits import compute_copy_drift
from logloom.operators.profiling import detect_schema_drift, find_oversized_numbers
from logloom.queries import (
    logs,
    payloads,
    privacy,
    records,
    relations,
    sizing,
    versions,
    views,
)
from logloom.session import build_session, create_local_df
from logloom.store import Removal, Store

Arguments = argparse.Namespace

QUERIES = {
    name: query
    for module in (logs, payloads, privacy, records, relations, sizing, versions, views)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Every command is a session of its own, so the catalog has to outlast it.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}

# The exit status of a command that has done its part, while old files still hold removed rows.
EXIT_INCOMPLETE = 3


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.database)


def _read_settings(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame | None:
    return None if path is None else spark.read.json(path, schema, mode="FAILFAST")


def _show(rows: DataFrame, args: Arguments) -> None:
    rows.show(args.rows, truncate=60)


def _print_drop_statements(leftovers: dict[str, str]) -> None:
    for table, folder in leftovers.items():
        print(f"DROP TABLE IF EXISTS {table} PURGE; -- {folder}")


def _exit_if_incomplete(removal: Removal) -> None:
    if not removal.finished:
        print(
            "-- Unfinished: these tables of earlier runs hold the old rows until you drop them."
        )
        _print_drop_statements(removal.leftovers)
        sys.exit(EXIT_INCOMPLETE)


def _load_responses(spark: SparkSession, args: Arguments) -> None:
    """Load the new files in a folder of saved API responses and publish views for new types."""
    specs = _read_settings(spark, args.specs, FEED_SPEC_SCHEMA)
    rules = _read_settings(spark, args.rules, MASK_RULE_SCHEMA)
    options = args.database, args.batch_bytes, args.hold_content
    plans.load_and_publish(spark, args.folder, args.store, specs, rules, *options)


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Load the quarantined responses and records that the given specs make loadable."""
    specs = _read_settings(spark, args.specs, FEED_SPEC_SCHEMA)
    rules = _read_settings(spark, args.rules, MASK_RULE_SCHEMA)
    _show(plans.replay_quarantine(_open_store(spark, args), specs, rules), args)


def _stream_responses(spark: SparkSession, args: Arguments) -> None:
    """Load the response files that have arrived since the checkpoint."""
    streaming.ingest_responses(
        _open_store(spark, args),
        sources.stream_responses(
            spark, args.folder, args.files_per_batch, args.batch_bytes
        ),
        _read_settings(spark, args.specs, FEED_SPEC_SCHEMA),
        streaming.Schedule(args.checkpoint, args.every),
        _read_settings(spark, args.rules, MASK_RULE_SCHEMA),
    ).awaitTermination()


def _load_envelopes(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of envelopes in JSON Lines."""
    sent = sources.read_envelopes(spark, args.folder)
    plans.load_envelopes(_open_store(spark, args), sent, args.load_id)


def _stream_envelopes(spark: SparkSession, args: Arguments) -> None:
    """Load the envelope files that have arrived since the checkpoint, publishing new types."""
    sent = sources.stream_envelopes(
        spark, args.folder, args.files_per_batch, args.batch_bytes
    )
    schedule = streaming.Schedule(args.checkpoint, args.every)
    streaming.ingest_envelopes(
        _open_store(spark, args), sent, schedule, publish=True
    ).awaitTermination()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Publish a view for every type that lacks one."""
    for view in plans.refresh_views(_open_store(spark, args), rebuild=args.rebuild):
        print(f"{view.name}: {', '.join(view.column_names)}")


def _republish(spark: SparkSession, args: Arguments) -> None:
    """Discover the columns of all views afresh, and show what changed."""
    _show(
        plans.republish_views(_open_store(spark, args)).where("outcome <> 'kept'"), args
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement over the store's tables and views."""
    store = _open_store(spark, args)
    if args.save_as:
        _show(plans.save_report(store, args.save_as, args.statement), args)
    else:
        _show(store.sql(args.statement), args)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Show drift in the copy, keys that no view shows, and numbers too long to write out."""
    store = _open_store(spark, args)
    _show(
        compute_copy_drift(store.log(), store.log_by_type()).where("NOT in_step"), args
    )
    keys = detect_schema_drift(store.log(), store.views.registry.read())
    _show(keys.where("state <> 'published'"), args)
    _show(find_oversized_numbers(store.log()), args)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Drop replays, and versions that were superseded before a time."""
    _exit_if_incomplete(plans.compact_log(_open_store(spark, args), args.before))


def _mask(spark: SparkSession, args: Arguments) -> None:
    """Hash or blank personal fields in every stored version."""
    rules = _read_settings(spark, args.rules, MASK_RULE_SCHEMA)
    _exit_if_incomplete(plans.mask_stored_log(_open_store(spark, args), rules))


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Remove every entity that ever held one of the given values, such as an email address."""
    report, removal = plans.erase_entities(
        _open_store(spark, args), spark.read.text(args.values)
    )
    _show(report.where("matching_rows > 0"), args)
    _exit_if_incomplete(removal)


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Remove the rows that the given load runs added."""
    runs = create_local_df(
        spark, [[run_id] for run_id in args.run_ids], "run_id bigint"
    )
    report, removal = plans.roll_back_runs(_open_store(spark, args), runs)
    _show(report, args)
    _exit_if_incomplete(removal)


def _publish_children(spark: SparkSession, args: Arguments) -> None:
    """Store what is nested in current payloads as the tables child_rows and child_keys."""
    store = _open_store(spark, args)
    plans.ChildTables(store.database).publish(store.log_by_type())


def _export(spark: SparkSession, args: Arguments) -> None:
    """Send the log's new rows to a JDBC table, with the spark.logloom.export.* settings."""
    plans.export_new_rows(
        _open_store(spark, args), sources.JdbcTable.from_settings(spark, args.url)
    )


def _reset(spark: SparkSession, args: Arguments) -> None:
    """Drop the views and, with --full, the logs as well."""
    _exit_if_incomplete(_open_store(spark, args).reset(args.full))


def _retired(spark: SparkSession, args: Arguments) -> None:
    """List the tables that are no longer used, as the statements that would drop them."""
    _print_drop_statements(_open_store(spark, args).retired())


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `run` to its function."""
    parser = argparse.ArgumentParser(
        "logloom", description="Change logs and flat views of JSON."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, uses_store: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run, uses_store=uses_store)
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        command.add_argument(
            "--rows", type=int, default=50, help="rows of a result to print"
        )
        if uses_store:
            command.add_argument("store", help="the store's folder")
            command.add_argument("--database", help="the store's name in the catalog")
        return command

    loads = [add(run) for run in (_load_responses, _load_envelopes)]
    streams = [add(run) for run in (_stream_responses, _stream_envelopes)]
    for command in loads + streams:
        command.add_argument("folder", help="where the files lie")
    for command in (loads[0], *streams):
        command.add_argument(
            "--batch-bytes", type=int, help="bound each batch by its size"
        )
    for command in (loads[0], streams[0], add(_replay)):
        command.add_argument("--specs", required=True, help="feed specs in JSON Lines")
        command.add_argument("--rules", help="mask rules in JSON Lines")
    for command in streams:
        command.add_argument(
            "--checkpoint", required=True, help="where the stream keeps progress"
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        command.add_argument(
            "--files-per-batch", type=int, default=sources.FILES_PER_BATCH
        )
    loads[0].add_argument(
        "--hold-content", action="store_true", help="keep rejects, unmasked"
    )
    loads[1].add_argument(
        "--load-id", help="name the load, so that a retry only completes it"
    )

    add(_refresh).add_argument("--rebuild", action=argparse.BooleanOptionalAction)
    add(_republish)
    sql = add(_sql)
    sql.add_argument("statement")
    sql.add_argument("--save-as", help="store the result as a table of this name")
    add(_audit)
    add(_compact).add_argument("--before", type=datetime.fromisoformat, required=True)
    add(_mask).add_argument("--rules", required=True, help="mask rules in JSON Lines")
    add(_erase).add_argument(
        "--values", required=True, help="a text file with one on each line"
    )
    add(_roll_back).add_argument("run_ids", type=int, nargs="+")
    add(_publish_children)
    add(_export).add_argument("url", help="the database's JDBC URL")
    add(_reset).add_argument("--full", action="store_true")
    add(_retired)
    query = add(_query, uses_store=False)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    settings = {"spark.log.level": "ERROR"} | dict(
        pair.split("=", 1) for pair in args.conf
    )
    if args.uses_store:
        settings = _PERSISTENT_CATALOG_CONF | settings
    args.run(SparkSession.getActiveSession() or build_session(settings), args)

"""Maintenance jobs that rewrite a stored change log: compaction, masking and row deletion.

Every job returns a `Removal`. If an earlier run wrote the log, its old files are left for the
store's owner to delete, and the job is not `finished` until then. Quarantined input and tables
derived from the log are not rewritten.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from logloom.model import ENTITY
from logloom.operators.masking import find_entities_containing, mask_fields
from logloom.operators.skew import salted_join, bloom_anti_join
from logloom.operators.state import compact, version_struct
from logloom.session import materialize
from logloom.store.store import Removal, Store


class DeletionResult(NamedTuple):
    """A per-entity deletion report, and whether the rows have been purged from all files."""

    report: DataFrame
    removal: Removal


def compact_log(store: Store, cutoff: datetime) -> Removal:
    """Drop replayed duplicates and versions already superseded at the cutoff.

    Every entity is retained, and point-in-time state from the cutoff onward is unchanged. A
    retained row may represent several runs, so existing runs can no longer be rolled back.
    """
    return store.rewrite_log(lambda log: compact(log.drop("run_id"), cutoff))


def mask_stored_log(store: Store, rules: DataFrame) -> Removal:
    """Hash or blank the fields listed in `rules` in every stored version.

    Each row tracks which of its keys are masked, so values are never hashed twice, even if the
    job is restarted, rules are added, or the row was masked at load time.
    """
    return store.rewrite_log(lambda log: mask_fields(log, rules))


def _delete_rows(
    store: Store, affected: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> Removal:
    """Rewrite the log with `filter_fn` if there are rows to delete.

    Otherwise, sync the by-type copy, which an interrupted run may have left stale.
    """
    return (
        store.bring_copy_in_step()
        if affected.isEmpty()
        else store.rewrite_log(filter_fn)
    )


def erase_entities(store: Store, values: DataFrame) -> DeletionResult:
    """Delete all versions of each entity that ever contained a string in the `value` column.

    The report lists every entity in the log with `rows_before`, `matching_rows` and `rows_after`.
    """
    store.change_log.refresh()
    before = materialize(
        store.log().groupBy(*ENTITY).agg(count("*").alias("rows_before"))
    )
    matched = materialize(find_entities_containing(store.log(), values))
    removal = _delete_rows(
        store, matched, lambda log: bloom_anti_join(log, matched, ENTITY)
    )
    after = store.log().groupBy(*ENTITY).agg(count("*").alias("rows_after"))
    report = before.join(matched, list(ENTITY), "left").join(
        after, list(ENTITY), "left"
    )
    return DeletionResult(report.fillna(0), removal)


def roll_back_runs(store: Store, runs: DataFrame) -> DeletionResult:
    """Delete the rows added by the runs in `run_id`, retaining identical rows from other runs.

    The report lists each affected entity with its `removed_rows`, `kept_rows` and latest remaining
    version. The `outcome` is 'removed' if no version remains, 'reverted' if the current state was
    rolled back to an earlier version, and 'unchanged' otherwise.
    """
    run_ids = materialize(
        runs.select("run_id", lit(True).alias("is_undone")).distinct()
    )

    def summarize(
        log: DataFrame, count_col: str, count_alias: str, latest_alias: str
    ) -> DataFrame:
        aggs = count(count_col).alias(count_alias), F.max(version_struct()).alias(
            latest_alias
        )
        return log.groupBy(*ENTITY).agg(*aggs)

    store.change_log.refresh()
    flagged_log = salted_join(store.change_log.read(), run_ids, ["run_id"])
    before = summarize(flagged_log, "is_undone", "removed_rows", "old")
    before = materialize(before.where(col("removed_rows") > 0))
    removal = _delete_rows(
        store, before, lambda log: salted_join(log, run_ids, ["run_id"], "anti")
    )
    outcome = (
        when(col("new").isNull(), "removed")
        .when(col("new") != col("old"), "reverted")
        .otherwise("unchanged")
    )
    after = summarize(store.log(), "*", "kept_rows", "new")
    report = before.join(after, list(ENTITY), "left").select(
        *ENTITY,
        "removed_rows",
        zeroifnull("kept_rows").alias("kept_rows"),
        *[f"new.{name}" for name in ("entity_id", "entity_data", "event_moment")],
        outcome.alias("outcome"),
    )
    return DeletionResult(report, removal)

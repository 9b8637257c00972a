"""Load envelopes and API responses into a store.

Every input row is written to either the logs or a quarantine table. Loads are idempotent: rerunning
with the same `load_id` writes only the missing data, so retries need no cleanup.
"""

import hashlib
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, desc, lit, when

from logloom.functions.moments import timestamp_literal
from logloom.model import MISSING_TEXT
from logloom.operators.envelopes import (
    filter_accepted,
    check_envelopes,
    has_validation_error,
    rejected,
)
from logloom.operators.masking import mask_fields
from logloom.operators.responses import validate_records, is_loadable, is_rejected
from logloom.operators.skew import spread
from logloom.session import create_local_df
from logloom.store.store import PROGRESS_SCHEMA, Store
from logloom.store.tables import new_load_id

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Counts of loaded and quarantined rows for a load."""

    loaded: int
    rejected: int


class Progress(NamedTuple):
    """A scheduled loader's checkpoint after a run, as stored in the `load_progress` table."""

    loader: str
    load_no: int = 0
    taken: int = 0
    load_rows: int = 0
    log_rows: int = 0
    tables_qty: int = 0
    loaded_until: datetime | None = None


def stable_load_id(prefix: str, source: str, step_no: int = 0) -> str:
    """Return a deterministic load ID for the given source and step."""
    return f"{prefix}-{hashlib.sha256(source.encode()).hexdigest()[:16]}-{step_no}"


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse until the context exits. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _count_load_result(
    df: DataFrame, is_valid: Column, is_invalid: Column, load_id: str
) -> LoadResult:
    result = LoadResult(*df.agg(count_if(is_valid), count_if(is_invalid)).first())
    logger.info("Load %s has %d rows to log and %d to quarantine", load_id, *result)
    return result


def load_envelopes(
    store: Store,
    envelopes: DataFrame,
    load_id: str | None = None,
    missing_text: str | None = MISSING_TEXT,
) -> LoadResult:
    """Load valid envelopes and quarantine the rest. Event times may be strings or timestamps."""
    load_id = load_id or new_load_id()
    with kept(check_envelopes(envelopes, missing_text)) as validated:
        result = _count_load_result(
            validated, ~has_validation_error(), has_validation_error(), load_id
        )
        if result.rejected:
            store.rejected_envelopes.append_load(rejected(validated), load_id)
        if result.loaded:
            store.append(filter_accepted(validated), load_id)
    return result


def prepare_records(
    responses: DataFrame,
    specs: DataFrame,
    rules: DataFrame | None = None,
    hold_content: bool = False,
) -> DataFrame:
    """Unnest, validate and mask the records in a batch or streaming DataFrame of responses.

    Href, ID and event time are extracted before masking. Rejected records cannot be masked, so
    their content is nulled here to keep unmasked values out of caches and tables. Set
    `hold_content` to retain it in the quarantine so that `replay_quarantine` can load it later.
    """
    fields = ("entity_href", "entity_id", "entity_data")
    redacted_cols = {name: when(is_loadable(), col(name)) for name in fields}
    redacted_cols["content"] = when(is_rejected() & lit(hold_content), col("content"))
    records = validate_records(responses, specs).withColumns(redacted_cols)
    return records if rules is None else mask_fields(records, rules)


def write_records(store: Store, records: DataFrame, load_id: str) -> LoadResult:
    """Like `load_records`, but expects stored or cached input, as it is scanned three times."""
    result = _count_load_result(records, is_loadable(), is_rejected(), load_id)
    if result.rejected:
        store.rejected_records.append_load(records.where(is_rejected()), load_id)
    if result.loaded:
        store.append(records.where(is_loadable()), load_id)
    return result


def load_records(
    store: Store, records: DataFrame, load_id: str | None = None
) -> LoadResult:
    """Append loadable rows from `prepare_records` to the log and quarantine rejected ones."""
    with kept(records):
        return write_records(store, records, load_id or new_load_id())


def load_responses(
    store: Store,
    responses: DataFrame,
    specs: DataFrame,
    rules: DataFrame | None = None,
    load_id: str | None = None,
    hold_content: bool = False,
) -> LoadResult:
    """Load records from API responses, masking PII fields if `rules` are given."""
    records = prepare_records(spread(responses), specs, rules, hold_content)
    return load_records(store, records, load_id)


def _get_last_run(store: Store, loader: str) -> Row | None:
    return (
        store.progress.read()
        .where(col("loader") == loader)
        .orderBy(desc("load_no"))
        .first()
    )


def _progress_from_run(run: Row | None, loader: str) -> Progress:
    return Progress(*run[: len(Progress._fields)]) if run else Progress(loader)


def get_loader_progress(store: Store, loader: str) -> Progress:
    """Return the checkpoint from a scheduled loader's last successful run."""
    return _progress_from_run(_get_last_run(store, loader), loader)


def _compute_log_totals(store: Store, run: Row | None) -> tuple[int, list[str]]:
    """Return the log's row count and distinct entity types.

    Only rows written after `run` are scanned, unless the log has been rewritten since.
    """
    log = store.change_log
    is_incremental = run is not None and run.counted_until in log.writes()
    count, types, offset = (
        (run.log_rows, run.types, run.counted_until) if is_incremental else (0, [], 0)
    )
    new_count, new_types = (
        log.written_after(offset).agg(F.count("*"), collect_set("entity_type")).first()
    )
    return count + new_count, sorted({*types, *new_types})


def load_new_rows(
    store: Store,
    loader: str,
    df: DataFrame,
    arrival_col: str,
    load_fn: Callable[[DataFrame, str], LoadResult],
) -> Progress:
    """Call `load_fn(df, load_id)` on the rows that arrived since a scheduled loader's last run.

    `arrival_col` names the arrival timestamp column. Progress is saved only after the load
    succeeds. A retry after a failure reuses the same load ID, so it completes the partial load
    without writing duplicates. If there are no new rows, nothing is written.
    """
    last_run = _get_last_run(store, loader)
    checkpoint = _progress_from_run(last_run, loader)
    if checkpoint.loaded_until is not None:
        df = df.where(col(arrival_col) > timestamp_literal(checkpoint.loaded_until))
    row_count, watermark = df.agg(F.count(arrival_col), F.max(arrival_col)).first()
    if not row_count:
        return checkpoint._replace(taken=0, load_rows=0)

    load_no = checkpoint.load_no + 1
    batch = df.where(col(arrival_col) <= timestamp_literal(watermark))
    result = load_fn(
        batch, store.open_load_id(stable_load_id("schedule", loader, load_no))
    )
    log_rows, types = _compute_log_totals(store, last_run)
    progress = Progress(
        loader, load_no, row_count, result.loaded, log_rows, len(types), watermark
    )
    row = (*progress, store.change_log.last_write(), types)
    store.progress.append(create_local_df(store.spark, [row], PROGRESS_SCHEMA))
    return progress

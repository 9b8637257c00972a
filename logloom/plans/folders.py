"""Incrementally load a folder of saved responses, each file once regardless of age or order.

A run first writes its plan to the store's `file_manifest`, assigning the responses in new files to
batches. A batch is complete once its rows are in the `response_ledger`. These two tables hold all
checkpoint state and are unaffected by log rewrites, so the next run resumes an interrupted one and
a rerun never restores masked or deleted data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from logloom.operators.responses import is_loadable
from logloom.operators.skew import broadcast_if_small, salted_join, spread
from logloom.plans.loading import LoadResult, kept, prepare_records, write_records
from logloom.plans.publishing import refresh_views
from logloom.session import create_local_df, materialize
from logloom.sources.responses import list_response_files, read_response_files
from logloom.store.store import Store

_FILE_KEY_COLUMNS = ["source_file", "file_bytes", "modified_at"]
_RESPONSE_KEY_COLUMNS = ["source_file", "response_key"]
# Leading key bits that split a file's responses into ranges, so sizes are summed in parallel.
_RANGE_BITS = 6


def _read_keyed_responses(spark: SparkSession, source_files: list[str]) -> DataFrame:
    return read_response_files(spark, source_files).withColumns(
        {
            "response_key": xxhash64("response_id", "feed", "body"),
            "n_bytes": zeroifnull(octet_length("body")).cast("bigint"),
        }
    )


def _find_new_files(store: Store, folder: str) -> DataFrame:
    """Return new or modified files, flagging modified ones with `is_reread`."""
    files = list_response_files(store.spark, folder)
    if not store.manifest.exists():
        return files
    manifest = store.manifest.read()
    known_files = manifest.select(
        "source_file", lit(True).alias("is_reread")
    ).distinct()
    return files.join(manifest, _FILE_KEY_COLUMNS, "anti").join(
        known_files, "source_file", "left"
    )


def _assign_batches(responses: DataFrame, batch_bytes: int) -> DataFrame:
    """Batch responses by their cumulative start offset, in intervals of `batch_bytes`."""
    key_range = shiftright("response_key", 64 - _RANGE_BITS).alias("range")
    sizes = responses.groupBy(*_RESPONSE_KEY_COLUMNS, key_range).agg(
        F.sum("n_bytes").alias("size")
    )
    sizes = materialize(sizes)
    range_cols = ["source_file", "range"]
    size_sum = F.sum("size")
    range_start = F.sum(size_sum).over(Window.orderBy(*range_cols)) - size_sum
    range_starts = sizes.groupBy(*range_cols).agg(range_start.alias("start"))
    offset = size_sum.over(
        Window.partitionBy(*range_cols).orderBy("response_key")
    ) - col("size")
    return (
        sizes.join(range_starts, range_cols)
        .withColumn("start", col("start") + offset)
        .groupBy("source_file", expr(f"start DIV {int(batch_bytes)}").alias("stretch"))
        .agg(
            F.min("response_key").alias("first_key"),
            F.max("response_key").alias("last_key"),
        )
        .withColumn("batch_no", dense_rank().over(Window.orderBy("stretch")))
    )


def _plan_run(store: Store, folder: str, run_no: int, batch_bytes: int | None) -> None:
    """Atomically add new files to the manifest. Only file metadata is collected to the driver."""
    files_df = _find_new_files(store, folder)
    if not (files := files_df.collect()):
        return
    plan = create_local_df(store.spark, files, files_df.schema).withColumn(
        "run_no", lit(run_no)
    )
    if batch_bytes is None:
        plan = plan.withColumn("batch_no", lit(1))
    else:
        responses = _read_keyed_responses(
            store.spark, [file.source_file for file in files]
        )
        plan = plan.join(_assign_batches(responses, batch_bytes), "source_file", "left")
    store.manifest.append(plan.repartition(1))


def _read_planned_responses(store: Store, run_no: int, batch_no: int) -> DataFrame:
    plan = store.manifest.read().where(f"run_no = {run_no} AND batch_no = {batch_no}")
    files = plan.collect()
    responses = _read_keyed_responses(store.spark, [file.source_file for file in files])
    if files[0].first_key is not None:
        ranges = broadcast_if_small(plan.select("source_file", "first_key", "last_key"))
        in_range = col("response_key").between(col("first_key"), col("last_key"))
        responses = responses.join(ranges, "source_file").where(in_range)
    if modified_files := [file.source_file for file in files if file.is_reread]:
        is_loaded = (col("run_no") < run_no) & col("source_file").isin(modified_files)
        responses = salted_join(
            responses,
            store.ledger.read().where(is_loaded),
            _RESPONSE_KEY_COLUMNS,
            "anti",
        )
    return spread(responses)


def _get_last_batch(store: Store) -> tuple[int, int]:
    """Return the latest planned run number and its last batch number."""
    if not store.manifest.exists():
        return 0, 0
    last_batch = F.max(struct("run_no", zeroifnull("batch_no")))
    return store.manifest.read().agg(last_batch).first()[0] or (0, 0)


def load_folder(
    store: Store,
    folder: str,
    specs: DataFrame,
    rules: DataFrame | None = None,
    batch_bytes: int | None = None,
    hold_content: bool = False,
) -> LoadResult:
    """Resume any interrupted run, then load all unprocessed responses.

    If `batch_bytes` is set, a batch's total body size exceeds it by less than one response body.
    Processed files are reread only if they change, and then only their new responses are loaded.
    """
    if batch_bytes is not None and batch_bytes < 1:
        raise ValueError("batch_bytes must be positive")
    results = [LoadResult(0, 0)]

    def load_pending_batches(run_no: int, num_batches: int) -> None:
        for batch_no in range(1, num_batches + 1):
            if store.ledger.has_finished(load_id := f"files-{run_no}-{batch_no}"):
                continue
            responses = _read_planned_responses(store, run_no, batch_no)
            with kept(
                prepare_records(responses, specs, rules, hold_content)
            ) as records:
                results.append(write_records(store, records, load_id))
                entries = records.groupBy(
                    *_RESPONSE_KEY_COLUMNS, "response_id", "feed", "n_bytes"
                ).agg(count_if(is_loadable()).alias("logged_rows"))
                batch_cols = {"run_no": lit(run_no), "batch_no": lit(batch_no)}
                store.ledger.append_load(entries.withColumns(batch_cols), load_id)

    last_run_no, num_batches = _get_last_batch(store)
    load_pending_batches(last_run_no, num_batches)
    _plan_run(store, folder, last_run_no + 1, batch_bytes)
    load_pending_batches(*_get_last_batch(store))
    return LoadResult(*map(sum, zip(*results)))


def load_and_publish(
    spark: SparkSession,
    folder: str,
    destination: str,
    specs: DataFrame,
    rules: DataFrame | None = None,
    database: str | None = None,
    batch_bytes: int | None = None,
    hold_content: bool = False,
) -> Store:
    """Load a folder of saved responses and publish one flat view per entity type.

    Subsequent runs read only new or modified files.
    """
    store = Store(spark, destination, database)
    load_folder(store, folder, specs, rules, batch_bytes, hold_content)
    refresh_views(store)
    return store

"""Helpers for running NumPy code on small Arrow batches and materialising intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from logloom.session import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_TRANSFER_BYTES = 3 << 20
_MAX_SLICE_BYTES = 1 << 20
_MAX_SLICE_ROWS = 10_000
_SPOOL_BYTES = 40 << 20


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and (
        batch.nbytes > _MAX_SLICE_BYTES or batch.num_rows > _MAX_SLICE_ROWS
    ):
        yield from _split_batch(batch[: batch.num_rows // 2])
        yield from _split_batch(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read all of a task's batches before yielding any, spilling large inputs to a temporary file.

    A worker does not read while it is blocked on a write. If its socket fills up in both
    directions it can deadlock, so large results must not be sent until all input has been read.
    """
    if (first_batch := next(batches, None)) is None:
        return
    with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
        with pa.ipc.new_stream(pa.PythonFile(spool, "w"), first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(pa.PythonFile(spool, "r"))


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Cap the Arrow batch size to bound worker memory, unless the session already sets it."""
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_TRANSFER_BYTES))


def map_tasks(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    bulky: bool = False,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield lists of columns in `schema` order.

    Batches are never empty and hold at most 1 MiB, unless a single row is larger. Set `bulky` if
    the output is about as large as the input or larger; each task then buffers all its input first.
    """
    _limit_arrow_batch_size(rows)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = _buffer_batches(batches) if bulky else batches
        for columns in func(chain.from_iterable(map(_split_batch, batches))):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(run, spark_schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    bulky: bool = False,
) -> DataFrame:
    """Apply a stateless function to each batch independently. See `map_tasks` for details."""
    return map_tasks(rows, lambda batches: map(func, batches), schema, bulky)


def map_column(
    rows: DataFrame,
    func: Callable[..., Sequence],
    data_type: str,
    *columns: Column | str,
) -> Column:
    """Apply `func` to small batches of `columns` as an Arrow UDF. Other columns stay in the JVM."""
    _limit_arrow_batch_size(rows)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*arrays: pa.Array) -> pa.Array:
        batches = _split_batch(pa.record_batch(list(arrays), names=[""] * len(arrays)))
        results = [pa.array(func(*batch.columns), arrow_type) for batch in batches]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, spark_type)(*columns)


def map_bulky_column(
    rows: DataFrame,
    func: Callable[[pa.Array], Sequence],
    data_type: str,
    column: Column | str,
) -> Column:
    """Like `map_column` for a single column, but buffer the input (see `bulky` in `map_tasks`)."""
    _limit_arrow_batch_size(rows)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = _buffer_batches(
            pa.record_batch([array], names=["value"]) for array in arrays
        )
        for batch in chain.from_iterable(map(_split_batch, batches)):
            yield pa.array(func(batch["value"]), arrow_type)

    return arrow_udf(run, spark_type)(column)


def stored(rows: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Materialise rows to shared scratch storage and have Spark clean up their shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, *other_dfs)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def to_lists(
    values: np.ndarray | pa.Array, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build a list column from flat values and their row indices, which must be sorted."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_lists(column: pa.ListArray) -> list[np.ndarray]:
    """Convert a numeric list column to one NumPy array per row. Null rows become empty arrays."""
    values = column.flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise([0, *ends.tolist()])]


def to_binary(
    data: np.ndarray | pa.Buffer | bytes, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a binary column from the bytes between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_ids(id_lists: pa.ListArray, table: pa.BinaryArray) -> pa.BinaryArray:
    """Look up each list's ids in `table` and concatenate the entries, skipping nulls."""
    entries = table.take(id_lists.flatten()).fill_null(b"")
    _, byte_offsets, data = entries.buffers()
    list_offsets = np.cumsum(
        np.append(0, id_lists.value_lengths().fill_null(0).to_numpy())
    )
    return to_binary(
        data, np.frombuffer(byte_offsets, np.int32, len(entries) + 1)[list_offsets]
    )

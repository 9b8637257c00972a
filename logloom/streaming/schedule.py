"""Helpers for starting streaming queries and writing their results to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logloom.plans.loading import stable_load_id
from logloom.store.database import Database
from logloom.store.tables import KeyedTable, Table


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as '1 minute', the query runs until it is stopped. Without one, it
    processes all available input in micro-batches and terminates. Either way, restarting with the
    same `checkpoint` directory resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer with this checkpoint and trigger, and no sink configured."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def start(
        self,
        stream: DataFrame,
        write: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write(batch, load_id)` per batch. Replays reuse the load id."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            write(batch, stable_load_id("stream", self.checkpoint, batch_id))

        return self.writer(stream).outputMode(mode).foreachBatch(write_batch).start()


class Tracker(NamedTuple):
    """A running streaming query and the table it updates after each batch."""

    query: StreamingQuery
    table: Table


def materialize_aggregation(
    aggregates: DataFrame,
    keys: Sequence[str],
    database: Database,
    name: str,
    schedule: Schedule,
) -> Tracker:
    """Materialize a streaming aggregation as a table, upserting only the rows each batch changes.

    Spark restores its state before replaying a batch, and the table receives totals rather than
    increments, so a restart never double-counts.
    """
    table = KeyedTable(database, name, aggregates.schema, keys)
    return Tracker(
        schedule.start(aggregates, lambda batch, _: table.put(batch), "update"), table
    )

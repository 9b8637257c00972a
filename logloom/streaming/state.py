"""Streaming jobs that maintain current entity state from envelopes."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.hashes import fingerprint
from logloom.model import ENTITY, VERSION
from logloom.operators.envelopes import get_valid_envelopes
from logloom.operators.state import get_latest_state
from logloom.plans.state_tables import FlatTable, StateTable
from logloom.store.database import Database
from logloom.streaming.schedule import Schedule, Tracker, materialize_aggregation


def track_latest_state(
    envelopes: DataFrame,
    database: Database,
    schedule: Schedule,
    name: str = "latest_state",
) -> Tracker:
    """Maintain a table of each entity's latest version, regardless of envelope arrival order."""
    return materialize_aggregation(
        get_latest_state(get_valid_envelopes(envelopes)),
        ENTITY,
        database,
        name,
        schedule,
    )


def keep_merged(
    envelopes: DataFrame, table: FlatTable | StateTable, schedule: Schedule
) -> StreamingQuery:
    """Merge each batch into a table that may already contain state from other sources."""
    return schedule.start(
        get_valid_envelopes(envelopes), lambda batch, _: table.merge(batch)
    )


def distinct_versions(envelopes: DataFrame) -> DataFrame:
    """Return a deduplicated stream of valid versions, no matter how late duplicates arrive.

    The state store holds a 32-byte fingerprint per version and no payloads. Spark's streaming
    deduplication has no map-side combine, so each task deduplicates within its Arrow batches
    before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"]
            yield batch.take(pc.index_in(pc.unique(fingerprints), fingerprints))

    versions = get_valid_envelopes(envelopes).select(
        *VERSION, fingerprint(*VERSION).alias("fingerprint")
    )
    return (
        versions.mapInArrow(deduplicate_batches, versions.schema)
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )

"""Streaming ingestion into a store.

Each micro-batch is a regular load whose id is derived from the checkpoint and the batch id.
Replaying a batch after a failure is therefore idempotent: only missing rows are added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.moments import current_timestamp_literal
from logloom.operators.discovery import discover_keys
from logloom.operators.envelopes import get_valid_envelopes
from logloom.operators.skew import broadcast_if_small
from logloom.plans.loading import load_envelopes, load_records, prepare_records
from logloom.sources.envelopes import with_pending_files
from logloom.store.store import Store
from logloom.streaming.schedule import Schedule


def _publish_new_types(store: Store, batch: DataFrame) -> None:
    """Publish a view for each new entity type, inferring keys from its earliest-sent envelopes.

    Those envelopes may span a batch boundary, so pending files are scanned too. The columns then
    depend on the available data rather than the batch size. A null `sent_at` defaults to the
    current time.
    """
    entity_types = get_valid_envelopes(batch).select("entity_type").distinct()
    new_types = [
        row.entity_type for row in store.views.unpublished(entity_types).collect()
    ]
    if not new_types:
        return
    envelopes = with_pending_files(batch).withColumn(
        "sent_at", coalesce("sent_at", current_timestamp_literal())
    )
    unpublished = get_valid_envelopes(envelopes).where(
        col("entity_type").isin(new_types)
    )
    first_sent = broadcast_if_small(
        unpublished.groupBy("entity_type").agg(F.min("sent_at").alias("sent_at"))
    )
    keys = discover_keys(
        unpublished.join(first_sent, ["entity_type", "sent_at"], "semi")
    )
    store.publish(
        keys.join(first_sent, "entity_type").withColumnRenamed(
            "sent_at", "published_at"
        )
    )


def ingest_envelopes(
    store: Store, envelopes: DataFrame, schedule: Schedule, publish: bool = False
) -> StreamingQuery:
    """Load a stream of envelopes into the log and quarantine the invalid ones.

    If `publish` is set, each entity type's view is published in the first batch containing it.
    """

    def load_batch(batch: DataFrame, load_id: str) -> None:
        load_envelopes(store, batch, load_id)
        if publish:
            _publish_new_types(store, batch)

    return schedule.start(envelopes, load_batch)


def ingest_responses(
    store: Store,
    responses: DataFrame,
    specs: DataFrame,
    schedule: Schedule,
    mask_rules: DataFrame | None = None,
) -> StreamingQuery:
    """Load records from a stream of API responses into the log, applying any `mask_rules`."""
    records = prepare_records(responses, specs, mask_rules)
    return schedule.start(
        records, lambda batch, load_id: load_records(store, batch, load_id)
    )

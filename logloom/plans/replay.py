"""Reprocess quarantined responses and records after their feed's spec is added or fixed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lit,
    nvl2,
    struct,
    when,
)

from logloom.functions import nodes
from logloom.operators.responses import is_loadable, is_rejected
from logloom.operators.skew import broadcast_if_small
from logloom.plans.loading import prepare_records
from logloom.session import materialize
from logloom.store.store import Store

_RECORD_FIELDS = ("date_key", "ordinal", "content")


def _rebuild_responses(quarantined: DataFrame, specs: DataFrame) -> DataFrame:
    """Reconstruct responses from quarantine entries.

    Full bodies pass through unchanged. Each record is wrapped in a body matching its feed's shape.
    """
    json_array = concat(lit("["), "content", lit("]"))
    quoted_keys = nodes.quote(col("records_field")), nodes.quote(
        coalesce("date_key", lit(""))
    )
    is_record = col("ordinal").isNotNull()
    body = (
        when(~is_record, col("content"))
        .when(
            col("shape") == "keyed",
            format_string("{%s:{%s:%s}}", *quoted_keys, json_array),
        )
        .otherwise(json_array)
    )
    record = when(is_record, struct(*_RECORD_FIELDS))
    return quarantined.join(broadcast_if_small(specs), "feed", "left").select(
        "response_id",
        "feed",
        "source_file",
        body.alias("body"),
        record.alias("held_record"),
    )


def replay_quarantine(
    store: Store, specs: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Load entries that now pass validation. The rest stay quarantined with a rejection reason.

    Only the quarantine is read, so only entries loaded with `hold_content` can be recovered.
    Returns each quarantined response with `held_before`, `recovered_rows` and `held_after`.
    """
    quarantine = store.rejected_records
    quarantine.refresh()
    entries = quarantine.read()
    has_content = col("content").isNotNull()
    responses = _rebuild_responses(entries.where(has_content), specs)
    original_cols = {
        name: nvl2("held_record", f"held_record.{name}", name)
        for name in _RECORD_FIELDS
    }
    validated = prepare_records(responses, specs, rules, hold_content=True).withColumns(
        original_cols
    )
    results = materialize(
        validated.unionByName(entries.where(~has_content), allowMissingColumns=True)
    )

    is_original_entry = col("was_held").isNotNull()
    report = materialize(
        results.unionByName(
            entries.withColumn("was_held", lit(True)), allowMissingColumns=True
        )
        .groupBy("response_id", "feed")
        .agg(
            count_if(is_original_entry).alias("held_before"),
            count_if(is_loadable()).alias("recovered_rows"),
            count_if(is_rejected() & ~is_original_entry).alias("held_after"),
        )
    )
    if writes := quarantine.writes():
        # The load ID is stable until the quarantine is rewritten, so retries are idempotent.
        if not (recovered := results.where(is_loadable())).isEmpty():
            store.append(recovered, store.open_load_id(f"replay-{min(writes)}"))
        quarantine.rewrite(results.where(is_rejected()))
    return report

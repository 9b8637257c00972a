"""Monitoring tables for an envelope stream: activity, load progress and new payload keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    struct,
)

from logloom.functions.moments import floor_to_hour, seconds_between
from logloom.functions.payloads import payload_keys
from logloom.operators.audits import summarise_integrations, compute_run_totals
from logloom.operators.envelopes import get_valid_envelopes
from logloom.operators.skew import broadcast_if_small
from logloom.store.database import Database
from logloom.store.tables import KeyedTable, Table
from logloom.streaming.schedule import Schedule, Tracker, materialize_aggregation


def track_hourly_activity(
    envelopes: DataFrame,
    database: Database,
    schedule: Schedule,
    name: str = "hourly_activity",
) -> Tracker:
    """Count changes per entity type and event-time hour. Late rows update earlier hours."""
    lag_seconds = seconds_between(col("event_moment"), col("sent_at"))
    activity = (
        get_valid_envelopes(envelopes)
        .groupBy("entity_type", floor_to_hour(col("event_moment")).alias("hour_start"))
        .agg(count("*").alias("envelopes"), F.max(lag_seconds).alias("max_lag_seconds"))
    )
    return materialize_aggregation(
        activity, ["entity_type", "hour_start"], database, name, schedule
    )


def track_new_keys(
    envelopes: DataFrame,
    views: DataFrame,
    database: Database,
    schedule: Schedule,
    name: str = "new_key_alerts",
) -> Tracker:
    """Maintain one alert per entity type and payload key missing from `views` at stream start."""
    new_keys = array_except(payload_keys("entity_data"), coalesce("json_keys", array()))
    first_envelope = F.min(struct("sent_at", "envelope_id"))
    alerts = (
        get_valid_envelopes(envelopes)
        .join(
            broadcast_if_small(views.select("entity_type", "json_keys")),
            "entity_type",
            "left",
        )
        .withColumn("has_view", col("json_keys").isNotNull())
        .withColumn("json_key", explode(new_keys))
        .groupBy("entity_type", "json_key")
        .agg(
            bool_or("has_view").alias("has_view"),
            count("*").alias("envelopes"),
            first_envelope.sent_at.alias("first_sent_at"),
            first_envelope.envelope_id.alias("first_envelope_id"),
        )
    )
    return materialize_aggregation(
        alerts, ["entity_type", "json_key"], database, name, schedule
    )


def track_load_progress(
    envelopes: DataFrame,
    runs: DataFrame,
    database: Database,
    schedule: Schedule,
    name: str = "integration_status",
) -> Tracker:
    """Maintain one status row per integration.

    Per-run counts are upserted into the `<name>_by_run` table. After each batch they are joined to
    `runs` and summed, which avoids joining the raw envelopes.
    """
    totals = compute_run_totals(envelopes)
    totals_table = KeyedTable(
        database, f"{name}_by_run", totals.schema, ["run_id", "entity_type"]
    )
    status_table = Table(
        database, name, summarise_integrations(runs, totals_table.read()).schema
    )

    def update_status(updated_totals: DataFrame, _: str) -> None:
        totals_table.put(updated_totals)
        status_table.replace(summarise_integrations(runs, totals_table.read()))

    return Tracker(schedule.start(totals, update_status, "update"), status_table)

"""Queries for current state, point-in-time state and version history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import discovery, history, state
from logloom.plans import StateTable
from logloom.queries import shared_sql as sql
from logloom.queries.inputs import (
    change_log,
    read_valid_envelopes,
    create_scratch_store,
)

MIDYEAR = datetime(2024, 7, 1)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 31)


LATEST_STATE_SQL = f"SELECT {sql.VERSION_COLUMNS} FROM {sql.latest_versions()}"


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each entity."""
    return state.get_latest_state(change_log(spark, data_dir))


MIDYEAR_STATE_SQL = f"""
    WITH early AS (FROM entity_log WHERE event_moment <= '{MIDYEAR}')
    SELECT {sql.VERSION_COLUMNS} FROM {sql.latest_versions("early")}
"""


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each entity as of the start of July 2024."""
    return state.get_state_as_of(change_log(spark, data_dir), MIDYEAR)


DISTINCT_VERSIONS_SQL = f"""
    SELECT {sql.VERSION_COLUMNS}, count(*) AS copies FROM entity_log GROUP BY ALL
"""


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate versions and count how many times each appears in the log."""
    return state.distinct_versions(change_log(spark, data_dir))


TIE_CONFLICTS_SQL = """
    SELECT entity_type, entity_href, event_moment, count(*) AS tied_rows,
           count(DISTINCT [entity_id, entity_data]) AS variants,
           count(DISTINCT [entity_id]) AS n_ids, count(DISTINCT [entity_data]) AS n_payloads
    FROM (
      FROM entity_log
      QUALIFY event_moment = max(event_moment) OVER (PARTITION BY entity_type, entity_href))
    GROUP BY ALL HAVING variants > 1
"""


def tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with conflicting versions at their latest timestamp."""
    return state.find_tie_conflicts(change_log(spark, data_dir))


MERGED_STATE_SQL = f"""
    SELECT merged.* EXCLUDE (members),
           CASE WHEN stored.entity_href IS NULL THEN 'inserted'
                WHEN merged.event_moment = stored.event_moment
                 AND merged.entity_id IS NOT DISTINCT FROM stored.entity_id
                 AND merged.entity_data IS NOT DISTINCT FROM stored.entity_data THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM {sql.latest_versions(sql.LOG_AFTER_LOAD)} merged
    LEFT JOIN {sql.latest_versions()} stored USING (entity_type, entity_href)
"""


def upsert_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new envelopes into a state table and return it with each entity's merge outcome."""
    table = StateTable(create_scratch_store(spark).database, "entity_state")
    table.merge(change_log(spark, data_dir), "history")
    table.merge(read_valid_envelopes(spark, data_dir), "feed")
    table.fold()
    return table.outcomes("feed")


CHANGE_FEED_SQL = f"""
    WITH arrivals AS (
      SELECT *, dense_rank() OVER (
        PARTITION BY entity_type, entity_href ORDER BY {sql.NEWEST_FIRST}) AS age
      FROM (
        SELECT {sql.VERSION_COLUMNS}, sent_at, envelope_id FROM {sql.VALID_ENVELOPES}
        UNION ALL SELECT {sql.VERSION_COLUMNS}, NULL, NULL FROM entity_log))
    SELECT envelope_id, entity_type, entity_href, event_moment,
           CASE WHEN count(*) OVER earlier = 0 THEN 'new'
                WHEN row_number() OVER same_version > 1 THEN 'replay'
                WHEN age < min(age) OVER earlier THEN 'update' ELSE 'late' END AS effect,
           max(event_moment) OVER earlier AS previous_moment
    FROM arrivals
    WINDOW earlier AS (
             PARTITION BY entity_type, entity_href ORDER BY sent_at NULLS FIRST, envelope_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           same_version AS (
             PARTITION BY entity_type, entity_href, age ORDER BY sent_at NULLS FIRST, envelope_id)
    QUALIFY envelope_id IS NOT NULL
"""


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming envelope as a new entity, update, replay or late arrival."""
    return history.build_change_feed(
        change_log(spark, data_dir), read_valid_envelopes(spark, data_dir)
    )


ORDERED_HISTORY_SQL = f"""
    SELECT {sql.VERSION_COLUMNS}, row_number() OVER (
      PARTITION BY entity_type, entity_href ORDER BY {sql.NEWEST_FIRST}) AS version_rank
    FROM entity_log ORDER BY entity_type, entity_href, version_rank
"""


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history sorted by entity, then from newest to oldest."""
    return history.rank_history(change_log(spark, data_dir))


RECENCY_RANKS_SQL = f"SELECT * FROM {sql.ranked_by_recency()}"


def rank_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows of each entity type from newest to oldest."""
    return discovery.rank_by_recency(change_log(spark, data_dir))


VERSION_INTERVALS_SQL = f"""
    WITH changes AS (
      FROM {sql.VERSIONS_PER_TIMESTAMP} {sql.TIMELINE_WINDOW}
      QUALIFY [entity_id, entity_data] IS DISTINCT FROM lag([entity_id, entity_data]) OVER timeline)
    SELECT entity_type, entity_href, row_number() OVER timeline AS version_no, entity_id,
           entity_data, event_moment AS valid_from, lead(event_moment) OVER timeline AS valid_to
    FROM changes {sql.TIMELINE_WINDOW}
"""


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity intervals, skipping unchanged versions."""
    return history.build_version_intervals(change_log(spark, data_dir))


FIELD_CHANGES_SQL = f"""
    WITH pairs AS (
      SELECT *, lag(members) OVER timeline AS previous
      FROM {sql.VERSIONS_PER_TIMESTAMP} {sql.TIMELINE_WINDOW} QUALIFY row_number() OVER timeline > 1)
    SELECT entity_type, entity_href, event_moment, json_key,
           {sql.scalar_text("previous[json_key]")} AS old_cell, {sql.scalar_text("members[json_key]")} AS new_cell
    FROM (
      SELECT *, unnest(list_distinct(list_concat(map_keys(previous), map_keys(members)))) json_key
      FROM pairs)
    WHERE old_cell IS DISTINCT FROM new_cell
"""


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's field-level changes with the timestamp, old value and new value."""
    return history.get_field_changes(change_log(spark, data_dir))


STATUS_DURATIONS_SQL = f"""
    WITH statuses AS (SELECT *, {sql.scalar_text_at("status")} AS status FROM {sql.VERSIONS_PER_TIMESTAMP}),
    starts AS (
      FROM statuses {sql.TIMELINE_WINDOW} QUALIFY [status] IS DISTINCT FROM lag([status]) OVER timeline),
    spells AS (
      SELECT entity_type, status, lead(status) OVER timeline AS next_status,
             (epoch_us(lead(event_moment) OVER timeline) - epoch_us(event_moment)) // 1000000
             AS span
      FROM starts {sql.TIMELINE_WINDOW})
    SELECT entity_type, status, next_status, count(*) AS spells,
           sum(span)::BIGINT AS total_seconds, max(span) AS max_seconds
    FROM spells WHERE status IS NOT NULL AND span IS NOT NULL GROUP BY ALL
"""


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the time spent in each status by entity type and status transition."""
    return history.compute_status_durations(change_log(spark, data_dir))


DAILY_STATUS_COUNTS_SQL = f"""
    WITH days AS (
      SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
             AS snapshot_date),
    statuses AS (
      SELECT entity_type, {sql.scalar_text_at("status")} AS status, event_moment,
             coalesce(lead(event_moment) OVER timeline, 'infinity') AS superseded
      FROM {sql.VERSIONS_PER_TIMESTAMP} {sql.TIMELINE_WINDOW})
    SELECT snapshot_date, entity_type, status, count(*) AS entities
    FROM days JOIN statuses ON event_moment < snapshot_date + 1 AND superseded >= snapshot_date + 1
    WHERE status IS NOT NULL GROUP BY ALL
"""


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities by type and end-of-day status for each day of 2024."""
    return history.compute_daily_status_counts(
        change_log(spark, data_dir), FIRST_DAY, LAST_DAY
    )

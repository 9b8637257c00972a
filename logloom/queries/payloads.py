"""Queries that extract and profile payload keys and values, and infer schemas from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from logloom import functions
from logloom.model import ENTITY, MISSING_TEXT
from logloom.operators import discovery, flatten, paths, profiling, state
from logloom.operators.skew import spread
from logloom.operators.type_model import TypeModel
from logloom.queries import shared_sql as sql
from logloom.queries.inputs import change_log, published_views, read_pending_envelopes
from logloom.session import materialize

logger = logging.getLogger(__name__)

SCALAR_KEYS = ("id", "name", "total", "phone", "answer")

# Maps form entry JSON keys to output column names.
FORM_COLUMNS = {
    "id": "id",
    "ID": "ID_2",
    "entity_id": "entity_entity_id",
    "event_moment": "entity_event_moment",
    "utm.source": "utm_source",
    "utm": "utm",
    "first name": "first_name",
    "город": "city",
    "a`b": "a_b",
    "answer": "answer",
}


SCALAR_CELLS_SQL = f"""
    SELECT envelope_id, {", ".join(f'{sql.scalar_text_at(key)} AS "{key}"' for key in SCALAR_KEYS)}
    FROM {sql.with_members("envelope_feed")}
"""


def json_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five top-level fields of each pending payload as strings, regardless of JSON type."""
    envelopes = spread(read_pending_envelopes(spark, data_dir))
    return flatten.flatten_payload(envelopes, SCALAR_KEYS, keep=["envelope_id"])


FORM_ENTRIES_SQL = f"""
    SELECT entity_href, entity_id, event_moment,
           {", ".join(f'{sql.scalar_text_at(key)} AS "{name}"' for key, name in FORM_COLUMNS.items())}
    FROM {sql.with_members("entity_log")} WHERE entity_type = 'form_entry'
"""


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every form entry version into string columns.

    Handles keys that contain special characters or collide with other column names.
    """
    entries = state.scan_type(change_log(spark, data_dir), "form_entry")
    return flatten.flatten_payload(entries, FORM_COLUMNS)


PAYLOAD_KEYS_SQL = f"""
    SELECT envelope_id, ordinal, json_key, {sql.json_kind_of("item")} AS kind
    FROM {sql.fields(sql.with_members("envelope_feed"))}
"""


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pending payload's top-level keys in document order, with their JSON value types."""
    envelopes = spread(read_pending_envelopes(spark, data_dir))
    return flatten.explode_payload_fields(envelopes, keep=["envelope_id"]).drop("cell")


KEY_COUNTS_SQL = f"""
    SELECT entity_type, entity_href, event_moment, {sql.KEY_COUNT} AS key_count FROM entity_log
"""


def key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys of each payload in the log."""
    num_keys = functions.key_count("entity_data").alias("key_count")
    return spread(change_log(spark, data_dir)).select(*ENTITY, "event_moment", num_keys)


RECENT_SAMPLE_SQL = f"""
    SELECT * REPLACE (recency_rank::INT AS recency_rank)
    FROM {sql.ranked_by_recency()} WHERE recency_rank <= 999
"""


def recent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 999 rows per type, the sample used for schema discovery."""
    return discovery.sample_latest_rows(change_log(spark, data_dir))


RICHEST_PAYLOADS_SQL = f"""
    SELECT entity_type, entity_href, event_moment, entity_data, key_count,
           recency_rank::INT AS recency_rank
    FROM {sql.representative_payloads()}
"""


def richest_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's recent payload with the most keys, which defines its view schema."""
    return discovery.select_representative_payload(change_log(spark, data_dir))


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's view columns in order, with name collisions resolved."""
    return discovery.discover_schema(change_log(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
    SELECT entity_type, json_key, count(event_moment) AS log_rows, min(event_moment) AS first_seen,
           max(event_moment) AS last_seen,
           CASE WHEN log_rows = 0 THEN 'never_seen'
                WHEN entity_type NOT IN (SELECT entity_type FROM published_views) THEN 'no_view'
                WHEN count(*) > log_rows THEN 'published' ELSE 'hidden' END AS state
    FROM (
      SELECT entity_type, json_key, event_moment FROM {sql.fields(sql.with_members("entity_log"))}
      UNION ALL SELECT entity_type, unnest(json_keys), NULL FROM published_views)
    GROUP BY entity_type, json_key
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload keys missing from published views and view columns found in no payload."""
    log = spread(change_log(spark, data_dir))
    return profiling.detect_schema_drift(log, published_views(spark, data_dir))


FILL_RATES_SQL = f"""
    SELECT entity_type, json_key, count(entity_href) AS entities,
           count(*) FILTER (kind IN ('string', 'number', 'boolean')) AS n_filled,
           count(*) FILTER (kind = 'null') AS n_null,
           count(*) FILTER (kind IN ('object', 'array')) AS n_nested,
           entities - count(kind) AS n_absent, n_filled / nullif(entities, 0) AS fill_rate
    FROM (
      SELECT entity_type, json_key, entity_href,
             CASE WHEN map_contains(members, json_key) THEN {sql.json_kind_of("members[json_key]")} END kind
      FROM (SELECT entity_type, unnest(json_keys) AS json_key FROM published_views)
      LEFT JOIN {sql.latest_versions()} USING (entity_type))
    GROUP BY entity_type, json_key
"""


def view_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filled, null, nested and absent values per view column across current payloads."""
    return profiling.compute_fill_rates(
        change_log(spark, data_dir), published_views(spark, data_dir)
    )


SUGGESTED_TYPES_SQL = f"""
    SELECT entity_type, json_key, count(kind) AS n_values,
           CASE WHEN n_values = 0 THEN 'empty'
                WHEN bool_and(kind = 'boolean') THEN 'boolean'
                WHEN bool_and(kind = 'number')
                THEN if(bool_or(cell LIKE '%.%'), 'decimal', 'integer')
                WHEN count({sql.parse_timestamp("cell")}) = n_values THEN 'timestamp'
                WHEN bool_and(kind = 'string') THEN 'string'
                WHEN bool_and(kind IN ('object', 'array')) THEN 'nested'
                ELSE 'mixed' END AS suggested_type
    FROM (
      SELECT *, nullif({sql.json_kind_of("item")}, 'null') AS kind, {sql.scalar_text("item")} AS cell
      FROM {sql.fields(sql.latest_versions())})
    GROUP BY entity_type, json_key
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a data type per payload key, since reports must cast the views' string columns."""
    return profiling.suggest_types(state.get_latest_state(change_log(spark, data_dir)))


def nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload paths at every depth to show what the flat views omit."""
    return paths.profile_nested_paths(spread(change_log(spark, data_dir)))


def infer_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the change log, predict each pending JSON object's type, and log accuracy."""
    model = TypeModel.fit(spread(change_log(spark, data_dir)))
    label = nullif("entity_type", lit(MISSING_TEXT)).alias("stated_type")
    envelopes = spread(read_pending_envelopes(spark, data_dir)).select(
        "envelope_id", label, "entity_data"
    )
    predictions = materialize(model.predict(envelopes))
    logger.info(
        "Accuracy on stated, learned types: %s",
        model.accuracy(predictions, "stated_type"),
    )
    return predictions

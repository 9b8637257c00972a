"""Queries that convert API responses and typed rows to envelopes."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct

from logloom import plans
from logloom.functions import moments, payloads
from logloom.operators import envelopes, responses
from logloom.operators.skew import spread
from logloom.plans.loading import prepare_records
from logloom.queries import shared_sql as sql
from logloom.queries.inputs import create_scratch_store, read_pending_envelopes
from logloom.sources.tables import read_table
from logloom.store.tables import new_load_id

logger = logging.getLogger(__name__)

# Default event time for source tables without a timestamp column.
_SNAPSHOT_MOMENT = datetime(2024, 1, 1)


def _read_responses_and_specs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses_df = spread(read_table(spark, data_dir, "api_responses"))
    return responses_df, read_table(spark, data_dir, "feed_specs")


def _href(prefix: str, id_column: str) -> Column:
    return concat(lit(f"{prefix}/"), col(id_column).cast("string"))


def explode_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode date-keyed responses into records, keeping the key that supplies the event time."""
    responses_df, specs_df = _read_responses_and_specs(spark, data_dir)
    return responses.explode_records(
        responses_df, specs_df.where(col("shape") == "keyed")
    )


def explode_array_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode array responses into one row per record, with its position in the array."""
    responses_df, specs_df = _read_responses_and_specs(spark, data_dir)
    return responses.explode_records(
        responses_df, specs_df.where(col("shape") == "array")
    ).drop("date_key")


REJECTED_RECORDS_SQL = f"""
    WITH {sql.RESPONSE_CTES}
    SELECT response_id, feed, NULL::VARCHAR AS date_key, NULL::INT AS ordinal,
           CASE WHEN shape IS NULL THEN 'unknown_feed'
                WHEN json_valid(body) THEN 'wrong_shape' ELSE 'unreadable_body' END AS reason
    FROM bodies WHERE plain IS NULL AND by_date IS NULL
    UNION ALL
    SELECT response_id, feed, date_key, place,
           CASE WHEN members IS NULL THEN 'not_object'
                WHEN entity_href IS NULL THEN 'no_href' ELSE 'bad_time' END
    FROM records WHERE entity_href IS NULL OR event_moment IS NULL
"""


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and records, and return them with the rejection reason."""
    records_df = prepare_records(*_read_responses_and_specs(spark, data_dir))
    quarantine = create_scratch_store(spark).rejected_records
    quarantine.append_load(records_df.where(responses.is_rejected()), new_load_id())
    return quarantine.read().select(
        "response_id", "feed", "date_key", "ordinal", "reason"
    )


COVERAGE_GAPS_SQL = f"""
    WITH {sql.RESPONSE_CTES},
    delivered AS (
      SELECT feed, ({sql.parse_timestamp("date_key")})::DATE AS feed_date, len(items) AS size
      FROM arrays WHERE len(date_key) = 10 AND feed_date IS NOT NULL AND items IS NOT NULL),
    calendar AS (
      SELECT feed, unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE
      FROM delivered GROUP BY feed)
    SELECT feed, feed_date, count(size) AS responses, coalesce(sum(size), 0)::BIGINT AS n_records,
           count(size) = 0 AS is_gap
    FROM calendar c(feed, feed_date) LEFT JOIN delivered USING (feed, feed_date)
    GROUP BY feed, feed_date
"""


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered and missing dates for each date-keyed feed, for backfill planning."""
    return responses.find_coverage_gaps(*_read_responses_and_specs(spark, data_dir))


PARSED_MOMENTS_SQL = f"""
    SELECT envelope_id, moment, date_trunc('second', moment) AS moment_second
    FROM {sql.CHECKED_ENVELOPES}
"""


def parse_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pending envelope timestamps to UTC, at full precision and truncated to seconds."""
    return (
        read_pending_envelopes(spark, data_dir)
        .select("envelope_id", moments.parse_moment("event_moment").alias("moment"))
        .withColumn("moment_second", moments.floor_to_second(col("moment")))
    )


REJECTED_ENVELOPES_SQL = f"""
    SELECT envelope_id, run_id, no_href, no_type, bad_time
    FROM {sql.CHECKED_ENVELOPES} WHERE NOT is_valid
"""


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid pending envelopes; quarantine the rest and return their validation errors."""
    store = create_scratch_store(spark)
    store.drop_copy()
    plans.load_envelopes(store, read_pending_envelopes(spark, data_dir))
    return store.rejected_envelopes.read().select(
        "envelope_id", "run_id", *envelopes.VALIDATION_ERRORS
    )


def serialize_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each contact record to the JSON payload that would be written to the log."""
    contacts_df = read_table(spark, data_dir, "contact_records")
    payload = payloads.serialize_payload(struct("*"))
    return contacts_df.select("contact_id", "updated_at", payload.alias("entity_data"))


def to_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert events, orders, customers and documents to envelopes for a shared log.

    Rows missing an entity type, href or timestamp are dropped with a warning.
    """
    snapshot_ts = moments.timestamp_literal(_SNAPSHOT_MOMENT)
    sources = {
        "events": ("event_type", _href("user", "user_id"), "event_id", "ts"),
        "orders": (
            lit("order"),
            _href("customer", "o_custkey"),
            "o_orderkey",
            "o_orderdate",
        ),
        "customer": (
            lit("customer"),
            _href("customer", "c_custkey"),
            "c_custkey",
            snapshot_ts,
        ),
        "documents": (lit("document"), _href("doc", "doc_id"), "doc_id", snapshot_ts),
    }
    envelope_dfs = [
        envelopes.to_envelope(
            read_table(spark, data_dir, table_name),
            href=href,
            entity_id=entity_id,
            entity_type=entity_type,
            moment=event_time,
        ).withColumn("source", lit(table_name))
        for table_name, (entity_type, href, entity_id, event_time) in sources.items()
    ]
    checked_df = envelopes.check_envelopes(
        reduce(DataFrame.union, envelope_dfs), missing_text=None
    )
    rejected_counts_df = (
        envelopes.rejected(checked_df).groupBy("source", "reason").count()
    )
    for source, reason, count in rejected_counts_df.collect():
        logger.warning("Left out %d rows of %s: %s", count, source, reason)
    return envelopes.filter_accepted(checked_df).drop("source")


def ingest_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load contacts into a change log and return it, quarantining rows without a timestamp."""
    envelopes_df = envelopes.to_envelope(
        read_table(spark, data_dir, "contact_records"),
        href=_href("contact", "contact_id"),
        entity_id="contact_id",
        entity_type=lit("contact"),
        moment="updated_at",
        label="change_kind",
    )
    store = create_scratch_store(spark)
    plans.load_envelopes(store, envelopes_df)
    return store.log()

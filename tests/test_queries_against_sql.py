"""Check every query that has a SQL equivalent against DuckDB."""

import pytest

from logloom.queries import payloads, privacy, records, relations, versions, views

# These queries join or window by key, so hot keys trigger a separate code path.
SKEW_HANDLING_QUERIES = [
    (versions.tie_conflicts, versions.TIE_CONFLICTS_SQL),
    (versions.load_change_feed, versions.CHANGE_FEED_SQL),
    (versions.ordered_history, versions.ORDERED_HISTORY_SQL),
    (versions.rank_by_recency, versions.RECENCY_RANKS_SQL),
    (versions.version_intervals, versions.VERSION_INTERVALS_SQL),
    (versions.field_changes, versions.FIELD_CHANGES_SQL),
    (versions.status_durations, versions.STATUS_DURATIONS_SQL),
    (relations.dangling_references, relations.DANGLING_REFERENCES_SQL),
    (relations.nested_lines_table, relations.ORDER_LINES_SQL),
    (relations.reference_as_of, relations.COMPANY_AS_OF_SQL),
    (relations.folder_ancestry, relations.FOLDER_ANCESTRY_SQL),
    (relations.identity_clusters, relations.IDENTITY_CLUSTERS_SQL),
]

OTHER_QUERIES = [
    (records.quarantine_responses, records.REJECTED_RECORDS_SQL),
    (records.feed_coverage_gaps, records.COVERAGE_GAPS_SQL),
    (records.parse_moment, records.PARSED_MOMENTS_SQL),
    (records.validate_envelopes, records.REJECTED_ENVELOPES_SQL),
    (versions.latest_state, versions.LATEST_STATE_SQL),
    (versions.state_as_of, versions.MIDYEAR_STATE_SQL),
    (versions.distinct_versions, versions.DISTINCT_VERSIONS_SQL),
    (versions.upsert_current_state, versions.MERGED_STATE_SQL),
    (versions.daily_status_counts, versions.DAILY_STATUS_COUNTS_SQL),
    (payloads.json_scalar, payloads.SCALAR_CELLS_SQL),
    (payloads.flatten_payload, payloads.FORM_ENTRIES_SQL),
    (payloads.payload_keys, payloads.PAYLOAD_KEYS_SQL),
    (payloads.key_count, payloads.KEY_COUNTS_SQL),
    (payloads.recent_sample, payloads.RECENT_SAMPLE_SQL),
    (payloads.richest_payload, payloads.RICHEST_PAYLOADS_SQL),
    (payloads.schema_drift, payloads.SCHEMA_DRIFT_SQL),
    (payloads.view_fill_rates, payloads.FILL_RATES_SQL),
    (payloads.infer_column_types, payloads.SUGGESTED_TYPES_SQL),
    (views.entity_view, views.ORDER_VIEW_SQL),
    (views.publish_all_views, views.ALL_VIEW_CELLS_SQL),
    (views.refresh_views, views.REFRESHED_VIEWS_SQL),
    (views.republish_views, views.VIEW_CHANGES_SQL),
    (views.live_views_after_load, views.LIVE_VIEW_CELLS_SQL),
    (views.sql_report_table, views.SALES_BY_SEGMENT_SQL),
    (views.run_sql, views.ORDER_CHURN_SQL),
    (views.run_user_sql, views.ORDERS_BY_LAST_CHANGE_SQL),
    (views.sql_type_history, views.TYPE_HISTORY_SQL),
    (privacy.erase_persons, privacy.ERASED_ENTITIES_SQL),
    (privacy.sha256_hex, privacy.PSEUDONYMS_SQL),
    (privacy.mask_typed_columns, privacy.MASKED_CONTACTS_SQL),
    (privacy.mask_stored_log, privacy.MASKED_LOG_FIELDS_SQL),
    (privacy.masking_leak_audit, privacy.LEAK_AUDIT_SQL),
    (privacy.pseudonym_join, privacy.PHONE_MATCHES_SQL),
]


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        ("query", "statement"), queries, ids=[query.__name__ for query, _ in queries]
    )


@parametrize_queries(OTHER_QUERIES + SKEW_HANDLING_QUERIES)
def test_query_matches_duckdb(spark, tables, query, statement):
    tables.assert_matches(query(spark, tables.folder), statement)


@parametrize_queries(SKEW_HANDLING_QUERIES)
@pytest.mark.usefixtures("small_tasks")
def test_query_matches_duckdb_with_hot_keys(spark, tables, query, statement):
    tables.assert_matches(query(spark, tables.folder), statement)


@pytest.mark.usefixtures("small_tasks")
def test_history_is_sorted_by_entity_and_version_rank(spark, tables):
    rows = versions.ordered_history(spark, tables.folder).collect()
    sort_keys = [(row.entity_type, row.entity_href, row.version_rank) for row in rows]
    assert sort_keys == sorted(sort_keys)

"""Column names and schemas shared by all jobs.

An *envelope* wraps one version of one JSON record. An *entity* is identified by its type and href.
Its *latest version* is the last when ordered by time, then id, then payload, with nulls first.
Labels (`event_type`) are stored but never interpreted, so a "delete" is just another version. All
timestamps are in UTC and stored without a time zone.
"""

ENTITY = ("entity_type", "entity_href")
VERSION = (*ENTITY, "entity_id", "entity_data", "event_moment")
VERSION_ORDER = ("event_moment", "entity_id", "entity_data")
ENVELOPE = (
    "entity_href",
    "entity_id",
    "entity_type",
    "entity_data",
    "event_type",
    "event_moment",
)

# Columns that precede the payload columns in every flattened view.
VIEW_COLUMNS = ("entity_href", "entity_id", "event_moment")

# Null placeholder sent by loaders that convert every field to a string.
MISSING_TEXT = "None"

_STRING_FIELDS_SCHEMA = (
    "entity_href string, entity_id string, entity_type string, entity_data string, "
    "event_type string"
)

LOG_SCHEMA = f"{_STRING_FIELDS_SCHEMA}, event_moment timestamp_ntz"

# Raw envelopes from loaders: not yet validated, with the event time still a string.
SENT_SCHEMA = (
    "envelope_id bigint, run_id bigint, batch_id bigint, sent_at timestamp_ntz, "
    f"{_STRING_FIELDS_SCHEMA}, event_moment string"
)

RESPONSE_SCHEMA = (
    "response_id bigint, feed string, url string, fetched_at timestamp_ntz, http_status int, "
    "body string"
)

FEED_SPEC_SCHEMA = (
    "feed string, entity_type string, shape string, records_field string, href_field string, "
    "id_field string, time_field string"
)

MASK_RULE_SCHEMA = "entity_type string, json_key string"

VIEW_SCHEMA = "entity_type string, json_keys array<string>, published_at timestamp_ntz"

RUN_SCHEMA = "run_id bigint, integration_id bigint, started_at timestamp_ntz, expected_rows bigint"

"""DuckDB SQL fragments shared by the `_SQL` constants in the query modules."""

from logloom.functions.hashes import TYPE_BUCKETS

ENVELOPE_COLUMNS = (
    "entity_href, entity_id, entity_type, entity_data, event_type, event_moment"
)
VERSION_COLUMNS = "entity_type, entity_href, entity_id, entity_data, event_moment"
NEWEST_FIRST = (
    "event_moment DESC, entity_id DESC NULLS LAST, entity_data DESC NULLS LAST"
)
KEY_COUNT = """len(regexp_extract_all(coalesce(entity_data, ''), '"[^"]*":'))::INT"""
TYPE_BUCKET = (
    f"('0x' || sha256(entity_type)[:8])::BIGINT % {TYPE_BUCKETS} AS type_bucket"
)


def cast_json(expr: str, json_type: str, sql_type: str) -> str:
    """Cast JSON text to `sql_type`, yielding NULL if it is malformed or not of `json_type`."""
    return (
        f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = '{json_type}' "
        f"THEN {expr} END END)::JSON::{sql_type}"
    )


def json_members(expr: str = "entity_data") -> str:
    """Parse a JSON object into a map."""
    return cast_json(expr, "OBJECT", "MAP(VARCHAR, JSON)")


def json_elements(expr: str) -> str:
    """Parse a JSON array into a list."""
    return cast_json(expr, "ARRAY", "JSON[]")


def json_kind_of(value: str) -> str:
    """Map a JSON value to its JSON type name."""
    return f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def json_string(value: str) -> str:
    """Decode a JSON string, yielding NULL for other JSON types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def scalar_text(value: str) -> str:
    """Convert a JSON scalar to text."""
    text_expr = f"json_extract_string({value}, '$')"
    return f"""CASE WHEN json_type({value}) = 'DOUBLE'
        THEN rtrim(rtrim({text_expr}::DECIMAL(38, 15)::VARCHAR, '0'), '.')
        WHEN json_type({value}) NOT IN ('OBJECT', 'ARRAY') THEN {text_expr} END"""


def scalar_text_at(key: str, map_expr: str = "members") -> str:
    """Extract the scalar at `key` as text from a map built by `json_members`."""
    return scalar_text(f"{map_expr}['{key}']")


def parse_timestamp(expr: str) -> str:
    """Parse a timestamp string to UTC, yielding NULL if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    timestamp_pattern = rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(:[0-5]\d(\.\d{{1,6}})?)?(Z|[+-]{time_pattern})?)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{timestamp_pattern}') AND {expr} NOT LIKE '0000%' THEN
        try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+') || ':00'
                            AS INTERVAL), INTERVAL 0 HOUR) END"""


def latest_versions(
    log: str = "entity_log", per: str = "entity_type, entity_href"
) -> str:
    """Select the latest version of each entity, with its payload parsed into `members`."""
    return f"""(
        SELECT {VERSION_COLUMNS}, {json_members()} AS members FROM {log}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {NEWEST_FIRST}) = 1)"""


def ranked_by_recency(log: str = "entity_log") -> str:
    """Select all rows with their `recency_rank` within each entity type."""
    return f"""(
        SELECT {VERSION_COLUMNS}, row_number() OVER (
          PARTITION BY entity_type ORDER BY event_moment DESC, entity_href DESC, {NEWEST_FIRST}
        ) AS recency_rank FROM {log})"""


def representative_payloads(log: str = "entity_log") -> str:
    """Select the recent payload with the most keys for each entity type."""
    return f"""(
        SELECT *, {KEY_COUNT} AS key_count, {json_members()} AS members FROM {ranked_by_recency(log)}
        WHERE recency_rank <= 999 AND members IS NOT NULL
        QUALIFY row_number() OVER (
          PARTITION BY entity_type ORDER BY key_count DESC, recency_rank) = 1)"""


def discovered_keys(log: str = "entity_log") -> str:
    """Select each entity type with its discovered `json_keys`."""
    return f"""(
        SELECT entity_type, coalesce(map_keys(members), []) AS json_keys
        FROM (SELECT DISTINCT entity_type FROM {log})
        LEFT JOIN {representative_payloads(log)} USING (entity_type))"""


def view_keys(views: str) -> str:
    """Select one row per view and key; a view without keys gets one row with ordinal 0."""
    return f"""(
        SELECT entity_type, generate_subscripts(json_keys, 1)::INT AS ordinal,
               unnest(json_keys) AS json_key FROM {views}
        UNION ALL SELECT entity_type, 0, NULL FROM {views} WHERE len(json_keys) = 0)"""


def view_cells(log: str, views: str) -> str:
    """Select view values in long format, with one row per entity and view column."""
    return f"""
        SELECT entity_type, entity_href, entity_id, event_moment, ordinal, json_key,
               {scalar_text("members[json_key]")} AS cell
        FROM {latest_versions(log)} JOIN {view_keys(views)} USING (entity_type)"""


def fields(relation: str) -> str:
    """Explode the `members` map into rows of `ordinal`, `json_key` and the JSON value `item`."""
    return f"""(
        SELECT * EXCLUDE (members), generate_subscripts(map_keys(members), 1)::INT AS ordinal,
               unnest(map_keys(members)) AS json_key, unnest(map_values(members)) AS item
        FROM {relation})"""


def with_members(relation: str) -> str:
    """Add a `members` column containing the payload parsed into a map."""
    return f"(SELECT *, {json_members()} AS members FROM {relation})"


def masked_fields(relation: str) -> str:
    """Extend `fields` with each field's type (`kind`) and value (`cell`) after masking."""
    return f"""(
        SELECT *, listed AND {json_kind_of("item")} <> 'null' AS is_masked,
               if(is_masked, 'string', {json_kind_of("item")}) AS kind,
               if(is_masked, coalesce(sha256({json_string("item")}), ''), {scalar_text("item")}) AS cell
        FROM {fields(relation)}
        LEFT JOIN (SELECT DISTINCT *, true AS listed FROM mask_rules)
        USING (entity_type, json_key))"""


TIMELINE_WINDOW = (
    "WINDOW timeline AS (PARTITION BY entity_type, entity_href ORDER BY event_moment)"
)

VERSIONS_PER_TIMESTAMP = latest_versions(per="entity_type, entity_href, event_moment")

CHECKED_ENVELOPES = f"""(
    SELECT *, {parse_timestamp("event_moment")} AS moment,
           coalesce(entity_href, 'None') = 'None' AS no_href,
           coalesce(entity_type, 'None') = 'None' AS no_type,
           moment IS NULL AS bad_time, NOT (no_href OR no_type OR bad_time) AS is_valid
    FROM envelope_feed)"""

VALID_ENVELOPES = f"""(
    SELECT * REPLACE (moment AS event_moment) FROM {CHECKED_ENVELOPES} WHERE is_valid)"""

LOG_AFTER_LOAD = f"""(
    SELECT {ENVELOPE_COLUMNS} FROM entity_log
    UNION ALL SELECT {ENVELOPE_COLUMNS} FROM {VALID_ENVELOPES})"""

# Defines the `bodies`, `arrays` and `records` CTEs for use in a WITH clause.
RESPONSE_CTES = f"""
    bodies AS (
      SELECT *, CASE WHEN shape = 'array' THEN {json_elements("body")} END AS plain,
             CASE WHEN shape = 'keyed' THEN {json_members("top[records_field]")} END AS by_date
      FROM (SELECT *, {json_members("body")} AS top FROM api_responses)
      LEFT JOIN feed_specs USING (feed)),
    arrays AS (
      SELECT response_id, feed, NULL AS date_key, plain AS items FROM bodies
      UNION ALL
      SELECT response_id, feed, date_key, {json_elements("item")} FROM (
        SELECT response_id, feed, unnest(map_keys(by_date)) AS date_key,
               unnest(map_values(by_date)) AS item FROM bodies)),
    records AS (
      SELECT *, {scalar_text("members[href_field]")} AS entity_href,
             {scalar_text("members[id_field]")} AS entity_id,
             coalesce(date_key, {json_string("members[time_field]")}) AS time_text,
             {parse_timestamp("time_text")} AS event_moment
      FROM (
        SELECT *, {json_members()} AS members FROM (
          SELECT response_id, feed, date_key, generate_subscripts(items, 1)::INT AS place,
                 unnest(items)::VARCHAR AS entity_data FROM arrays))
      JOIN feed_specs USING (feed))"""

LOADABLE_RECORDS = (
    "(FROM records WHERE entity_href IS NOT NULL AND event_moment IS NOT NULL)"
)

"""Queries for PII masking, leak auditing, pseudonymized joins and data erasure."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from logloom import functions, plans
from logloom.model import VIEW_COLUMNS
from logloom.operators import masking
from logloom.operators.flatten import explode_payload_fields
from logloom.operators.skew import spread
from logloom.queries import shared_sql as sql
from logloom.queries.inputs import (
    change_log,
    create_scratch_store,
    read_pending_envelopes,
)
from logloom.sources.tables import read_table

PERSONAL_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "birth_date",
    "credit_limit",
    "tags",
    "address",
    "passport",
)


PSEUDONYMS_SQL = """
    SELECT entity_type, sha256(entity_href) AS href_hash, sha256(entity_id) AS id_hash, event_moment
    FROM entity_log
"""


def sha256_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the log's hrefs and IDs with SHA-256, keeping them usable as join keys."""
    return change_log(spark, data_dir).select(
        "entity_type",
        functions.sha256_hex("entity_href").alias("href_hash"),
        functions.sha256_hex("entity_id").alias("id_hash"),
        "event_moment",
    )


MASKED_CONTACTS_SQL = """
    SELECT * REPLACE (
      sha256(full_name) AS full_name, sha256(email) AS email, sha256(phone) AS phone,
      if(birth_date IS NULL, NULL, '') AS birth_date,
      if(credit_limit IS NULL, NULL, '') AS credit_limit,
      if(tags IS NULL, NULL, '') AS tags, if(address IS NULL, NULL, '') AS address)
    FROM contact_records
"""


def mask_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact records with PII columns hashed or blanked."""
    return masking.mask_columns(
        read_table(spark, data_dir, "contact_records"), PERSONAL_COLUMNS
    )


def mask_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the masking rules to pending payloads and return them with masking statistics."""
    pending_df = spread(read_pending_envelopes(spark, data_dir))
    masked_df = masking.mask_fields(
        pending_df, read_table(spark, data_dir, "mask_rules")
    )
    payload = col("entity_data").alias("masked_data")
    return masked_df.select("envelope_id", payload, "n_hashed", "n_blanked", "withheld")


MASKED_LOG_FIELDS_SQL = f"""
    SELECT entity_type, entity_href, entity_id, event_moment, json_key, kind, cell
    FROM {sql.masked_fields(sql.with_members("entity_log"))}
    UNION ALL
    SELECT entity_type, entity_href, entity_id, event_moment, NULL, NULL, NULL
    FROM {sql.with_members("entity_log")} WHERE coalesce(cardinality(members), 0) = 0
"""


def mask_stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a stored log and return all of its payload fields after masking."""
    store = create_scratch_store(spark)
    store.append_to_log(spread(change_log(spark, data_dir)))
    plans.mask_stored_log(store, read_table(spark, data_dir, "mask_rules"))
    return explode_payload_fields(
        store.log(), ["entity_type", *VIEW_COLUMNS], keep_keyless=True
    ).drop("ordinal")


LEAK_AUDIT_SQL = f"""
    WITH rules AS (SELECT DISTINCT entity_type, json_key FROM mask_rules),
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM entity_log),
    items AS {sql.fields(sql.with_members("numbered"))},
    open_texts AS (
      SELECT row_no, list(json_extract_string(tree.atom, '$')) AS texts
      FROM (FROM items ANTI JOIN rules USING (entity_type, json_key)), json_tree(item) tree
      WHERE tree.type = 'VARCHAR' GROUP BY row_no),
    findings AS (
      SELECT entity_type, json_key, entity_href,
             len(list_filter(texts, lambda text: contains(text, secret))) > 0 AS leaks
      FROM (SELECT *, {sql.json_string("item")} AS secret FROM items) LEFT JOIN open_texts USING (row_no)
      WHERE secret <> '')
    SELECT entity_type, json_key, count(entity_href) AS value_rows,
           count(*) FILTER (leaks) AS leak_rows,
           count(DISTINCT entity_href) FILTER (leaks) AS leak_entities
    FROM rules LEFT JOIN findings USING (entity_type, json_key) GROUP BY ALL
"""


def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each PII field's value leaks into an unmasked field of the same payload."""
    log_df = spread(change_log(spark, data_dir))
    return masking.audit_leaks(log_df, read_table(spark, data_dir, "mask_rules"))


PHONE_MATCHES_SQL = f"""
    SELECT sha256(phone) AS phone_hash, count(*) FILTER (entity_type = 'contact') AS n_contacts,
           count(*) FILTER (entity_type = 'call') AS n_calls,
           max(event_moment) FILTER (entity_type = 'call') AS last_call
    FROM (SELECT *, {sql.json_string("members['phone']")} AS phone FROM {sql.latest_versions()})
    WHERE phone <> '' GROUP BY phone HAVING n_contacts > 0 AND n_calls > 0
"""


def pseudonym_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contacts to calls on the hashed phone number."""
    matches_df = masking.match_pseudonyms(
        change_log(spark, data_dir), "contact", "call", "phone"
    )
    return matches_df.drop("left_moment").toDF(
        "phone_hash", "n_contacts", "n_calls", "last_call"
    )


_NORMALIZED_TEXT_SQL = (
    f"translate(trim(text, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)

ERASED_ENTITIES_SQL = f"""
    WITH requested AS (
      SELECT {_NORMALIZED_TEXT_SQL} AS wanted
      FROM (SELECT unnest([email, phone]) AS text FROM contact_records WHERE change_kind = 'delete')
      WHERE wanted <> ''),
    matching AS (
      SELECT DISTINCT entity_data, true AS hit FROM (
        SELECT entity_data, json_extract_string(tree.atom, '$') AS text
        FROM entity_log, json_tree(if(json_valid(entity_data), entity_data, 'null')) tree
        WHERE tree.type = 'VARCHAR')
      WHERE {_NORMALIZED_TEXT_SQL} IN (FROM requested))
    SELECT entity_type, entity_href, count(*) AS rows_before, count(hit) AS matching_rows,
           if(matching_rows > 0, 0, rows_before) AS rows_after
    FROM entity_log LEFT JOIN matching USING (entity_data) GROUP BY entity_type, entity_href
"""


def erase_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every entity whose history contains a deleted contact's email or phone number."""
    store = create_scratch_store(spark)
    store.append(spread(change_log(spark, data_dir)))
    deleted_df = read_table(spark, data_dir, "contact_records").where(
        col("change_kind") == "delete"
    )
    identifiers_df = deleted_df.select(explode(array("email", "phone")).alias("value"))
    report_df, removal = plans.erase_entities(store, identifiers_df)
    if not removal.finished:
        raise RuntimeError(
            f"Erased rows remain until these are dropped: {removal.leftovers}"
        )
    return report_df

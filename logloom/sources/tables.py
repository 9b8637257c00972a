"""Read Parquet tables stored in a data folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from logloom import model

_CONTACT_SCHEMA = (
    "contact_id bigint, full_name string, email string, phone string, birth_date date, "
    "credit_limit decimal(12,2), score double, subscribed boolean, tags array<string>, "
    "address struct<city: string, street: string, zip: string>, note string, "
    "change_kind string, updated_at timestamp_ntz"
)

SCHEMAS = {
    "api_responses": model.RESPONSE_SCHEMA,
    "contact_records": _CONTACT_SCHEMA,
    "entity_log": model.LOG_SCHEMA,
    "envelope_feed": model.SENT_SCHEMA,
    "feed_specs": model.FEED_SPEC_SCHEMA,
    "load_runs": model.RUN_SCHEMA,
    "log_copy": model.LOG_SCHEMA,
    "mask_rules": model.MASK_RULE_SCHEMA,
    "published_views": model.VIEW_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")

"""Profile payload contents and compare them with view schemas.

`views` is a table of `(entity_type, json_keys)`, such as a store's view registry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    forall,
    inline,
    length,
    lit,
    nvl2,
    regexp_extract,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from logloom.functions import nodes
from logloom.functions.moments import parse_moment
from logloom.functions.payloads import get_payload_entries, payload_keys
from logloom.model import VIEW_COLUMNS
from logloom.operators.flatten import (
    flatten_payload,
    resolve_column_names,
    explode_payload_fields,
    with_parsed,
)
from logloom.operators.skew import broadcast_if_small
from logloom.operators.state import get_latest_state, scan_type
from logloom.session import materialize

TYPE_AND_KEY = ["entity_type", "json_key"]

# Maximum number of digits guaranteed to fit in each of Spark's exact numeric types.
_INT_DIGITS = 9
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38


def explode_view_columns(views: DataFrame) -> DataFrame:
    """Return one row per view and JSON key."""
    return views.select("entity_type", explode("json_keys").alias("json_key"))


def extract_view_values(log: DataFrame, views: DataFrame) -> DataFrame:
    """Return a `present` flag and the JSON `node` for each current entity and key in its view."""

    def extract_value(key: Column) -> Column:
        members = col("members")
        return struct(
            key.alias("json_key"),
            coalesce(nodes.has_member(members, key), lit(False)).alias("present"),
            nodes.get_member(members, key).alias("node"),
        )

    view_keys = broadcast_if_small(views.select("entity_type", "json_keys"))
    state = get_latest_state(log.join(view_keys, "entity_type", "semi")).join(
        view_keys, "entity_type"
    )
    return with_parsed(state, "members", nodes.parse_object("entity_data")).select(
        "entity_type", inline(transform("json_keys", extract_value))
    )


def detect_schema_drift(log: DataFrame, views: DataFrame) -> DataFrame:
    """Return every key in a payload or view, with when it was first and last seen and its `state`.

    'hidden' keys require republishing the view, and 'no_view' keys require a refresh. The other
    states are 'published' and 'never_seen'.
    """
    observed_keys = (
        log.select("entity_type", "event_moment", explode(payload_keys("entity_data")))
        .groupBy("entity_type", col("col").alias("json_key"))
        .agg(
            count("*").alias("log_rows"),
            F.min("event_moment").alias("first_seen"),
            F.max("event_moment").alias("last_seen"),
        )
    )
    drift_state = (
        when(col("log_rows") == 0, "never_seen")
        .when(col("json_keys").isNull(), "no_view")
        .when(array_contains("json_keys", col("json_key")), "published")
        .otherwise("hidden")
    )
    return (
        observed_keys.join(explode_view_columns(views), TYPE_AND_KEY, "full")
        .join(
            broadcast_if_small(views.select("entity_type", "json_keys")),
            "entity_type",
            "left",
        )
        .fillna(0, ["log_rows"])
        .select(
            *TYPE_AND_KEY,
            "log_rows",
            "first_seen",
            "last_seen",
            drift_state.alias("state"),
        )
    )


def compute_fill_rates(log: DataFrame, views: DataFrame) -> DataFrame:
    """Compute view column fill rates and count nulls by cause: JSON null, nested or absent."""
    json_type = when(col("present"), nodes.kind(col("node"))).otherwise("absent")
    counts = (
        extract_view_values(log, views)
        .withColumn("kind", json_type)
        .groupBy(*TYPE_AND_KEY)
        .agg(
            count("*").alias("entities"),
            count_if(col("kind").isin("string", "number", "boolean")).alias("n_filled"),
            count_if(col("kind") == "null").alias("n_null"),
            count_if(col("kind").isin("object", "array")).alias("n_nested"),
            count_if(col("kind") == "absent").alias("n_absent"),
        )
    )
    return (
        explode_view_columns(views)
        .join(counts, TYPE_AND_KEY, "left")
        .fillna(0)
        .withColumn("fill_rate", try_divide("n_filled", "entities"))
    )


def suggest_types(versions: DataFrame) -> DataFrame:
    """Infer the narrowest data type that fits all values of each entity type and payload key."""
    node = col("node")
    json_type = col("kind")
    narrowest_type = (
        when(json_type == "null", None)
        .when(json_type.isin("object", "array"), "nested")
        .when((json_type == "number") & nodes.cell(node).contains("."), "decimal")
        .when(json_type == "number", "integer")
        .when(parse_moment(nodes.decode_string(node)).isNotNull(), "timestamp")
        .otherwise(json_type)
    )

    def has_only_types(*type_names: str) -> Column:
        return forall("found", lambda type_name: type_name.isin(*type_names))

    suggested_type = (
        when(size("found") == 0, "empty")
        .when(size("found") == 1, col("found")[0])
        .when(has_only_types("integer", "decimal"), "decimal")
        .when(has_only_types("timestamp", "string"), "string")
        .otherwise("mixed")
    )
    return (
        versions.select("entity_type", inline(get_payload_entries("entity_data")))
        .withColumn("kind", nodes.kind(node))
        .withColumn("narrowest", narrowest_type)
        .groupBy(*TYPE_AND_KEY, "narrowest")
        .count()
        .groupBy(*TYPE_AND_KEY)
        .agg(
            F.sum(nvl2("narrowest", "count", lit(0))).alias("n_values"),
            collect_set("narrowest").alias("found"),
        )
        .select(*TYPE_AND_KEY, "n_values", suggested_type.alias("suggested_type"))
    )


def find_oversized_numbers(log: DataFrame) -> DataFrame:
    """Find fields with numbers too long to expand, whose `cell` stays in scientific notation."""
    candidates = log.where(col("entity_data").rlike(r"\d[eE][+-]?\d{8}"))
    fields = explode_payload_fields(candidates, ["entity_type", *VIEW_COLUMNS])
    has_exponent = (col("kind") == "number") & col("cell").rlike("[eE]")
    return fields.where(has_exponent).drop("ordinal", "kind")


def _narrowest_numeric_type(integer_digits: int, scale: int) -> str:
    """Return the narrowest type that fits the given integer digits and scale without loss."""
    if not scale and integer_digits <= _BIGINT_DIGITS:
        return "int" if integer_digits <= _INT_DIGITS else "bigint"
    precision = integer_digits + scale
    return f"decimal({precision},{scale})" if precision <= _DECIMAL_DIGITS else "string"


def build_typed_view(
    log: DataFrame, entity_type: str, keys: Sequence[str]
) -> DataFrame:
    """Flatten an entity type's current state and cast each column to its narrowest exact type.

    Columns with mixed or nested values, or with numbers that no numeric type represents exactly,
    remain strings, so casting never loses or rounds a scalar.
    """
    state = materialize(get_latest_state(scan_type(log, entity_type)))
    is_requested = col("json_key").isin(*keys)
    integer_digits, scale = (
        F.max(length(regexp_extract("cell", pattern, 1)))
        for pattern in (r"^-?(\d+)", r"\.(\d+)")
    )
    digit_counts = (
        explode_payload_fields(state, keep=[])
        .where(is_requested)
        .groupBy("json_key")
        .agg(integer_digits.alias("whole_digits"), scale.alias("scale"))
    )
    profiles = (
        suggest_types(state)
        .where(is_requested)
        .join(digit_counts, "json_key")
        .collect()
    )
    temp_names = {key: f"cell_{index}" for index, key in enumerate(keys)}
    typed_cols = {key: col(temp_name) for key, temp_name in temp_names.items()}
    for profile in profiles:
        key = profile.json_key
        match profile.suggested_type:
            case "timestamp":
                typed_cols[key] = parse_moment(temp_names[key])
            case "boolean":
                typed_cols[key] = typed_cols[key].cast("boolean")
            case "integer" | "decimal":
                typed_cols[key] = typed_cols[key].cast(
                    _narrowest_numeric_type(profile.whole_digits, profile.scale)
                )

    columns = [
        typed_cols[key].alias(name)
        for key, name in resolve_column_names(log.sparkSession, keys).items()
    ]
    return flatten_payload(state, temp_names).select(*VIEW_COLUMNS, *columns)

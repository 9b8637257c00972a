"""Flatten JSON payloads into columns or rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    posexplode,
    posexplode_outer,
    when,
)

from logloom.functions import nodes
from logloom.functions.naming import column_names
from logloom.functions.payloads import get_payload_entries
from logloom.functions.sql_text import literal
from logloom.model import VIEW_COLUMNS


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    With a plain `withColumn`, the optimizer would inline the expression into every downstream
    filter that depends on it. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def resolve_column_names(
    spark: SparkSession, keys: Sequence[str], reserved: Sequence[str] = VIEW_COLUMNS
) -> dict[str, str]:
    """Map each key to its view column name, avoiding collisions with the `reserved` columns."""
    names = [*reserved, *keys]
    collision_free = all(map(str.isascii, names)) and len(
        set(map(str.lower, names))
    ) == len(names)
    if collision_free:
        return {key: key for key in keys}
    key_literals = ", ".join(map(literal, keys))
    keys_df = spark.sql(
        f"VALUES (array({key_literals})::array<string>) AS listed(json_keys)"
    )
    return dict(
        zip(keys, keys_df.select(column_names("json_keys", reserved)).first()[0])
    )


def flatten_payload(
    df: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    keep: Sequence[Column | str] = VIEW_COLUMNS,
) -> DataFrame:
    """Select the `keep` columns, followed by one string column per top-level payload key.

    `keys` is either a list of keys, which get their view column names, or a mapping from key to
    column name. Keys are literal and case-sensitive. Non-object payloads yield only nulls.
    """
    columns = (
        keys
        if isinstance(keys, Mapping)
        else resolve_column_names(df.sparkSession, keys)
    )
    parsed = with_parsed(
        df, "_cells", F.expr(nodes.cells_sql("entity_data", list(columns)))
    )
    cells = [
        col("_cells")[index].alias(name) for index, name in enumerate(columns.values())
    ]
    return parsed.select(*keep, *cells)


def explode_payload_fields(
    df: DataFrame, keep: Sequence[str], keep_keyless: bool = False
) -> DataFrame:
    """Return one row per top-level payload key: `keep` columns, ordinal, json_key, kind and cell.

    With `keep_keyless`, a payload without keys yields one row with those four columns null.
    """
    explode_fn = posexplode_outer if keep_keyless else posexplode
    node = col("entry.node")
    entries = df.select(
        *keep, explode_fn(get_payload_entries("entity_data")).alias("place", "entry")
    )
    return entries.select(
        *keep,
        (col("place") + 1).alias("ordinal"),
        "entry.json_key",
        when(col("place").isNotNull(), nodes.kind(node)).alias("kind"),
        nodes.cell(node).alias("cell"),
    )

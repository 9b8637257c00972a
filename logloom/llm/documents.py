"""Helpers for the document schema that the operators expect: `doc_id` and `text` columns.

Either may contain nulls or duplicates. Other columns are never read, so their names cannot collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from logloom.operators.skew import spread


def sanitise_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint")


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitised `text`, distributed across partitions for expensive work."""
    return spread(
        documents.select(doc_id().alias("doc_id"), sanitise_text("text").alias("text"))
    )


def pack_rows(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside `extra_columns`. Select `row.*` to unpack it."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return documents.select(struct("*").alias("row"), *aliased_columns)

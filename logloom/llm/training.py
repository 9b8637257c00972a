"""Select labelled training data for a classifier."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, row_number, xxhash64

from logloom.llm.documents import doc_id
from logloom.operators.skew import broadcast_if_small

_SAMPLING_HASH_RANGE = 1 << 53


def get_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `(doc_id, label)` row per document, dropping documents with conflicting labels.

    Labels other than 0 and 1 are ignored.
    """
    labels_df = labels.select(
        doc_id().alias("doc_id"), col(label_column).try_cast("int").alias("label")
    )
    return (
        labels_df.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where(col("label") == col("greatest"))
        .drop("greatest")
    )


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` distinct rows per `label`.

    Each class is prefiltered to about twice the limit, so no task has to rank an entire class.
    """
    label_counts = broadcast_if_small(
        df.groupBy("label").agg(count("*").alias("_size"))
    )
    hash_fraction = (
        pmod(xxhash64(*df.columns), lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, *df.columns)
    )
    return (
        df.join(label_counts, "label")
        .where(hash_fraction * col("_size") < 2 * limit + 32)
        .select(*df.columns)
        .distinct()
        .withColumn("_place", rank)
        .where(col("_place") <= limit)
        .drop("_place")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))

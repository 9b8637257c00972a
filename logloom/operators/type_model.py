"""Infer the entity type of payloads that have none."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from logloom.functions.payloads import payload_keys
from logloom.operators.flatten import with_parsed
from logloom.operators.skew import salted_join
from logloom.session import materialize

# Below this threshold, incidental key overlap is a weaker signal than overall type frequency.
_MIN_COSINE_SIMILARITY = 0.5


def _with_key_set(df: DataFrame) -> DataFrame:
    """Filter to JSON object payloads and replace each payload with its sorted keys."""
    key_set = sort_array(payload_keys("entity_data"))
    return (
        with_parsed(df, "key_set", key_set).dropna(subset="key_set").drop("entity_data")
    )


def _best_type(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Return the highest-scoring type per group, breaking ties by ascending type name."""
    sort_key = struct((-col("score")).alias("cost"), "entity_type")
    return scores.groupBy(*group_cols).agg(
        F.min(sort_key).entity_type.alias("predicted_type")
    )


@dataclass(frozen=True)
class TypeModel:
    """Classifier that predicts an entity's type from its top-level payload keys.

    A key set seen in training is assigned its most frequent type. An unseen key set is assigned
    the type whose key frequencies have the highest cosine similarity, which makes the model robust
    to new fields. If no type is similar enough, the model falls back to the most common type.
    """

    key_sets: DataFrame

    @classmethod
    def fit(cls, log: DataFrame) -> Self:
        """Fit the model by counting occurrences of each key set per entity type."""
        counts = _with_key_set(log).groupBy("entity_type", "key_set").count()
        return cls(materialize(counts.withColumnRenamed("count", "score")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Return rows with JSON object payloads, replacing `entity_data` with `predicted_type`."""
        features = materialize(_with_key_set(df))
        seen = _best_type(self.key_sets, "key_set")
        unseen = (
            features.select("key_set").distinct().join(self.key_sets, "key_set", "anti")
        )
        totals = self.key_sets.groupBy("entity_type").agg(F.sum("score").alias("score"))
        [most_common] = _best_type(totals).first()
        return (
            salted_join(
                features, seen.unionByName(self._most_similar(unseen)), ["key_set"]
            )
            .withColumn("predicted_type", coalesce("predicted_type", lit(most_common)))
            .drop("key_set")
        )

    def accuracy(self, predictions: DataFrame, label_col: str) -> float | None:
        """Compute accuracy over the rows whose `label_col` type was seen in training."""
        counts = predictions.groupBy(col(label_col).alias("entity_type")).agg(
            count_if(col(label_col) == col("predicted_type")).alias("hits"),
            count("*").alias("tries"),
        )
        known_counts = counts.join(
            self.key_sets.select("entity_type").distinct(), "entity_type"
        )
        return known_counts.agg(F.sum("hits") / F.sum("tries")).first()[0]

    def _most_similar(self, key_sets: DataFrame) -> DataFrame:
        """Match each key set to its most similar type, if any meets the similarity threshold.

        The join is salted because keys such as `id` appear in nearly every key set, causing skew.
        """
        frequencies = materialize(
            self.key_sets.withColumn("json_key", explode("key_set"))
            .groupBy("entity_type", "json_key")
            .agg(F.sum("score").cast("double").alias("frequency"))
        )
        norms = frequencies.groupBy("entity_type").agg(
            sqrt(F.sum(col("frequency") ** 2)).alias("length")
        )
        exploded_keys = materialize(key_sets).withColumn("json_key", explode("key_set"))
        scores = (
            salted_join(exploded_keys, frequencies, ["json_key"], "inner")
            .groupBy("key_set", "entity_type")
            .agg(F.sum("frequency").alias("overlap"))
            .join(norms, "entity_type")
            .withColumn("score", col("overlap") / col("length") / sqrt(size("key_set")))
        )
        return _best_type(
            scores.where(col("score") >= _MIN_COSINE_SIMILARITY), "key_set"
        )

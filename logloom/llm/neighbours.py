"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by its ranked nearest pivots and added to the posting list of each one
(Amato and Savino, 2008). A query scans the posting lists of its own pivots to compute Spearman's
footrule distance to every vector that shares one. The closest are reranked by exact inner product.

The index is sharded by a hash of the id, not by pivot, so popular pivots and heavily duplicated
vectors do not cause skew. Each task searches one shard for one block of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from logloom.llm.batches import map_batches, stored, to_lists
from logloom.operators.skew import spread

_SAMPLES_PER_PIVOT = 2
_PARALLEL_COSINE = 0.98
_CALIBRATION_QUERIES = 128
_MIN_BLOCK_SIZE = 256
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one finite, non-zero `vector` of doubles for each non-null `vec_id`."""
    rows = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>) vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid = rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating each row to `width`."""
    values = column.flatten().to_numpy()
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each vector, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return each vector's permutation prefix: the indices of its nearest pivots, nearest first."""
    distances = -_normalise_vectors(vectors) @ pivots.T
    nearest = np.argpartition(distances, prefix_length - 1, axis=1)[:, :prefix_length]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


class InvertedFiles:
    """Posting lists that map each pivot to the vectors whose prefix contains it.

    Each posting has a weight: the prefix length minus the pivot's position in that prefix.
    """

    def __init__(self, prefixes: np.ndarray, pivot_count: int):
        self._size, self._length = prefixes.shape
        order = np.argsort(prefixes.ravel(), kind="stable")
        offsets = np.searchsorted(prefixes.ravel()[order], np.arange(1, pivot_count))
        self._vectors = np.split(order // self._length, offsets)
        self._leads = np.split(
            (self._length - order % self._length).astype(np.int16), offsets
        )
        self._file_sizes = np.bincount(prefixes.ravel(), minlength=pivot_count)

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from `prefix` to every indexed prefix.

        A missing pivot ranks just past the end of the prefix. Disjoint prefixes have the maximum
        distance, and each shared pivot reduces it by twice the smaller of its two weights.
        """
        pivots = prefix.tolist()
        query_weights = np.arange(self._length, 0, -1, dtype=np.int16)
        postings = np.concatenate([self._vectors[pivot] for pivot in pivots])
        weights = np.concatenate([self._leads[pivot] for pivot in pivots])
        min_weights = np.minimum(
            weights, np.repeat(query_weights, self._file_sizes[prefix])
        )
        overlap = np.bincount(postings, min_weights, self._size).astype(np.int64)
        return self._length * (self._length + 1) - 2 * overlap


@dataclass(frozen=True)
class Pivots:
    """Pivot directions, prefix length and expected cosine similarity per footrule distance."""

    directions: np.ndarray
    prefix_length: int
    expected_cosines: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, prefix_length: int) -> Self:
        """Pick pivots from a sample, skipping near-duplicates and padding with random vectors."""
        sample, rng = _normalise_vectors(sample), np.random.default_rng(0)
        is_distinct = [
            (sample[:i] @ vec < _PARALLEL_COSINE).all() for i, vec in enumerate(sample)
        ]
        random_directions = _normalise_vectors(
            rng.normal(size=(count, sample.shape[1]))
        )
        directions = np.vstack([sample[is_distinct], random_directions])[:count]

        prefixes = _find_nearest_pivots(directions, directions, prefix_length)
        index = InvertedFiles(prefixes, count)
        distances = np.sort(
            list(map(index.footrule, prefixes[:_CALIBRATION_QUERIES])), axis=None
        )
        cosines = np.sort(directions[:_CALIBRATION_QUERIES] @ directions.T, axis=None)[
            ::-1
        ]
        observed, offsets, counts = np.unique(
            distances, return_index=True, return_counts=True
        )
        all_distances = np.arange(prefix_length * (prefix_length + 1) + 1)
        expected_cosines = np.interp(
            all_distances, observed, cosines[offsets + counts // 2]
        )
        return cls(directions, prefix_length, expected_cosines)

    def best_matches(
        self,
        queries: pa.RecordBatch,
        shard: pa.RecordBatch,
        count: int,
        num_candidates: int,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each query's top matches as `_RESULT_SCHEMA` rows. `shard` must be sorted by id."""
        dim = self.directions.shape[1]
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["vector"], dim)
        norms = (vectors * _normalise_vectors(vectors)).sum(axis=1)
        index = InvertedFiles(
            _to_matrix(shard["prefix"], self.prefix_length), len(self.directions)
        )
        for query_id, query_vector, prefix in zip(
            queries["vec_id"].to_pylist(),
            _to_matrix(queries["vector"], dim),
            _to_matrix(queries["prefix"], self.prefix_length),
        ):
            expected_products = self.expected_cosines[index.footrule(prefix)] * norms
            candidates = _top_k_indices(expected_products, num_candidates + 1)
            candidates = candidates[ids[candidates] != query_id]
            scores = (vectors[candidates] * query_vector).sum(axis=1)
            for i in _top_k_indices(scores, count):
                yield query_id, ids[candidates[i]], scores[i]


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` largest values, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    threshold = np.partition(values, -count)[-count]
    above = np.flatnonzero(values > threshold)
    ties = np.flatnonzero(values == threshold)
    return np.sort(np.concatenate([above, ties[: count - len(above)]]))


def _with_prefixes(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    directions = pivots.directions
    length = pivots.prefix_length

    def add_prefixes(batch: pa.RecordBatch) -> list:
        chunks = np.array_split(
            _to_matrix(batch["vector"], directions.shape[1]), len(batch) // 512 + 1
        )
        prefixes = np.vstack(
            [_find_nearest_pivots(chunk, directions, length) for chunk in chunks]
        )
        row_indices = np.arange(len(batch)).repeat(length)
        return [*batch.columns, to_lists(prefixes.ravel(), row_indices, len(batch))]

    schema = "vec_id bigint, vector array<double>, prefix array<smallint>"
    return stored(map_batches(vectors, add_prefixes, schema))


@dataclass(frozen=True)
class PermutationIndex:
    """Every valid `vec_id` with its `vector` and `prefix`. An empty index has no pivots."""

    rows: DataFrame
    pivots: Pivots | None


def build_index(
    embeddings: DataFrame, pivot_count: int = 2_048, prefix_length: int = 128
) -> PermutationIndex:
    """Index `(vec_id, embedding)` rows, collecting at most `2 * pivot_count` to the driver.

    Rows are dropped if the id is null, or if the vector is null, zero or contains a null or
    non-finite value. Duplicate ids keep their greatest vector, and shorter vectors are zero-padded.
    Other columns are ignored.
    """
    vectors = stored(_filter_valid_vectors(embeddings))
    num_rows, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    if not num_rows:
        return PermutationIndex(vectors, None)
    sample_size = _SAMPLES_PER_PIVOT * pivot_count
    id_hash = xxhash64("vec_id")
    sample = (
        vectors.where(pmod(id_hash, lit(num_rows)) < 2 * sample_size + 32)
        .orderBy(id_hash)
        .limit(sample_size)
    )
    sample_matrix = _to_matrix(sample.toArrow()["vector"].combine_chunks(), dim)
    pivots = Pivots.fit(sample_matrix, pivot_count, prefix_length)
    return PermutationIndex(_with_prefixes(spread(vectors), pivots), pivots)


def _group_by_block_pair(
    df: DataFrame, hash_col: str, replica_col: str, counts: dict[str, int]
) -> GroupedData:
    """Hash each row into `hash_col`, replicate it across `replica_col`, and group by both."""
    hashed = pmod(xxhash64("vec_id"), lit(counts[hash_col])).cast("int").alias(hash_col)
    replicated = explode(sequence(lit(0), lit(counts[replica_col] - 1))).alias(
        replica_col
    )
    return df.select("*", hashed, replicated).groupBy("shard", "block")


def _sort_by_id(table: pa.Table) -> pa.RecordBatch:
    return table.sort_by("vec_id").combine_chunks().to_batches()[0]


def search(
    index: PermutationIndex,
    queries: DataFrame,
    count: int = 20,
    num_candidates: int = 400,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's approximate top `count` as `query_id`, `rank`, `vec_id` and `score`.

    Queries are `(vec_id, embedding)` rows, validated as in `build_index`, and never match their
    own id. The score is the exact inner product, and ties go to the smaller id. Each shard reranks
    `num_candidates` vectors per query, selected by footrule distance adjusted for vector norm.
    More candidates give higher recall. An empty index or query set returns no rows.
    """
    spark, pivots = queries.sparkSession, index.pivots
    parallelism = spark.sparkContext.defaultParallelism

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = []
        if block.num_rows and shard.num_rows:
            rerank_count = max(count, num_candidates)
            matches = list(
                pivots.best_matches(
                    _sort_by_id(block), _sort_by_id(shard), count, rerank_count
                )
            )
        rows = np.array(
            matches, [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")]
        )
        return pa.table({name: rows[name] for name in rows.dtype.names})

    if pivots is None:
        matches = spark.createDataFrame([], _RESULT_SCHEMA)
    else:
        query_vectors = _with_prefixes(_filter_valid_vectors(queries), pivots)
        num_shards = math.ceil(index.rows.count() / shard_rows)
        num_queries = query_vectors.count()
        blocks_for_parallelism = min(
            2 * parallelism // num_shards, num_queries // _MIN_BLOCK_SIZE
        )
        num_blocks = max(1, math.ceil(num_queries / block_rows), blocks_for_parallelism)
        partition_counts = {"shard": num_shards, "block": num_blocks}
        matches = (
            _group_by_block_pair(query_vectors, "block", "shard", partition_counts)
            .cogroup(
                _group_by_block_pair(index.rows, "shard", "block", partition_counts)
            )
            .applyInArrow(search_shard, _RESULT_SCHEMA)
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= count)

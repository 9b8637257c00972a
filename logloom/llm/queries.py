"""Queries that run the operators on a directory of Parquet tables. Each takes `(spark, data_dir)`.

The classifiers train on one split of the documents and flag the rest as `held_out`, so the output
can be used to evaluate them on documents whose labels were excluded from training.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, sha2, size

from logloom.llm import (
    byte_pairs,
    contamination,
    languages,
    neighbours,
    pages,
    quality,
    simhash,
    substrings,
    token_counts,
)
from logloom.llm.batches import stored
from logloom.sources.tables import read_table

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and hashes of both outputs."""
    ranks = byte_pairs.MergeRanks.read(tokenizer_file(BYTE_PAIR_RANKS, tokenizer_dir))
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks, with_decimals=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decimal_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, count=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    extracted = pages.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        documents, tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = languages.detect_languages(
        documents, languages.fit(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    statistics = stored(
        quality.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    held_out = _is_in_fold(0, of=5)
    model = quality.fit(
        statistics, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(
        quality.score(statistics, model), held_out, QUALITY_THRESHOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document and report the removed spans."""
    deduplicated = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    )
    removed_chars = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.withColumn("removed_chars", removed_chars)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, with each match's similarity and location."""
    documents = read_table(spark, data_dir, "documents")
    return contamination.find_leaks(documents, read_table(spark, data_dir, "benchmark"))

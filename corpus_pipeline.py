"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `documents`,
`labels` and `benchmark` tables. Each stage processes the full output of the previous one, and all
but the last preserve the input columns. Null, empty and very long texts, null and duplicate ids,
extra columns and empty tables are all supported; see each operator's docstring for details.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from logloom.llm import (
    byte_pairs,
    contamination,
    queries,
    simhash,
    substrings,
    toxicity,
)
from logloom.llm.batches import stored
from logloom.session import build_session
from logloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document and recompute `n_chars`."""
    return substrings.drop_repeated_passages(docs, length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding the SHA-256 of the decoded text as a round-trip check."""
    ranks = byte_pairs.MergeRanks.read(queries.tokenizer_file(queries.BYTE_PAIR_RANKS))
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

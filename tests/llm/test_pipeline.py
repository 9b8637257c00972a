"""Tests for the pipeline stages on synthetic cases, and for every query on empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, sha2

import corpus_pipeline
from logloom.llm import queries
from logloom.llm.batches import stored
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, random_words, text


def test_each_stage_removes_only_targeted_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    benchmark_text = pq.read_table(sample_dir / "benchmark.parquet")["text"][0].as_py()
    clean_text = text(random_words(1, 40_000))
    shared_passage = random_words(2, 60)
    # The toxic document is synthetic, built from words that the sample labels flag as toxic.
    texts_by_id = {
        1: clean_text,
        2: text(random_words(3, 30), ["idiot", "stupid", "moron", "loser"]),
        3: clean_text.upper(),
        4: text(random_words(4, 80), shared_passage),
        5: text(shared_passage, random_words(5, 80)),
        6: text(shared_passage),
        7: f"{text(random_words(6, 80))} {benchmark_text}",
    }
    docs = make_documents(spark, [*EDGE_CASE_DOCUMENTS, *texts_by_id.items()])
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    expected_ids_by_stage = [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 7],
        [1, 4, 5],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, str(sample_dir)))
        assert docs.dtypes == input_dtypes
        assert_same_rows(docs.where("doc_id > 0").select("doc_id"), zip(expected_ids))
    remainder = text(random_words(5, 80))
    assert_same_rows(
        docs.where("doc_id = 5").select("text", "n_chars"),
        [(remainder, len(remainder))],
    )

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, str(sample_dir))
    digests = docs.select("doc_id", sha2("text", 256))
    assert_same_rows(tokens.select("doc_id", "decoded_sha256"), digests)
    assert_same_rows(docs.select("doc_id"), zip([None, -6, -6, -5, -4, -3, 1, 4, 5]))

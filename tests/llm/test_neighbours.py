"""Tests comparing the permutation index with brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from logloom.llm import neighbours
from logloom.session import create_local_df
from tests.brute_force import group_by
from tests.helpers import assert_same_rows
from tests.llm.corpus import with_clashing_columns


def make_embeddings(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.int16([rng.permutation(30)[:8] for _ in range(50)])
    ranks = np.full((50, 30), 8)
    np.put_along_axis(ranks, prefixes, np.arange(8), axis=1)
    distances = neighbours.InvertedFiles(prefixes, 30).footrule(prefixes[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 48)) * rng.lognormal(0, 0.3, (6_000, 1))
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(embeddings)
    queries = embeddings.where("vec_id % 100 = 0")
    results = neighbours.search(
        index, queries, shard_rows=3_000, block_rows=25
    ).collect()

    recalls = []
    for (query_id,), matches in group_by(sorted(results), "query_id").items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :20
        ]
        assert [row["rank"] for row in matches] == list(range(1, 21))
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in matches] == pytest.approx(
            [scores[r.vec_id] for r in matches]
        )
        recalls.append(len({row.vec_id for row in matches} & set(expected_ids)) / 20)
    assert len(recalls) == 60
    assert np.mean(recalls) >= 0.95


def test_search_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [2.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 1.0]),
    ]
    embeddings = make_embeddings(
        spark, [*valid, *enumerate(invalid, 4), (None, [9.0, 9.0])]
    )
    assert_same_rows(
        neighbours.search(
            neighbours.build_index(embeddings), embeddings.where("vec_id <> 3")
        ),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (2, 1, 1, 2.0), (2, 2, 3, 0.0)],
    )

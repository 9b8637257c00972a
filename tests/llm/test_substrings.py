"""Tests for duplicate span removal against a brute-force reference."""

import random

import numpy as np
import pytest

from logloom.llm import minhash, substrings
from logloom.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    components,
    make_documents,
    replace_words,
    random_words,
    text,
)


def runs(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def jaccard(left, right):
    return len(left & right) / len(left | right)


def remaining_words(rows):
    """Yield each row's ID and words, excluding long spans and paragraphs seen under a lower ID."""
    sorted_docs = sorted(
        (doc_id, body.lower()) for doc_id, body in rows if doc_id is not None and body
    )
    min_doc_ids = {}
    for doc_id, body in sorted_docs:
        lines = [
            tuple(line.split()) for line in body.split("\n") if len(line.split()) >= 50
        ]
        for key in [
            *runs(body.split(), 50),
            *(frozenset(runs(line, 5)) for line in lines),
        ]:
            min_doc_ids.setdefault(key, doc_id)
    paragraphs = [key for key in min_doc_ids if isinstance(key, frozenset)]
    for group in components(
        paragraphs, lambda left, right: jaccard(left, right) >= 0.8
    ):
        min_doc_ids |= dict.fromkeys(group, min(map(min_doc_ids.get, group)))

    for doc_id, body in rows:
        words, removed_positions, start = (body or "").split(), set(), 0
        for line in map(
            str.split, body.lower().split("\n") if body and doc_id is not None else []
        ):
            if len(line) >= 50 and min_doc_ids[frozenset(runs(line, 5))] < doc_id:
                removed_positions.update(range(start, start + len(line)))
            start += len(line)
        for position, window in enumerate(
            runs(text(words[:start]).lower().split(), 50)
        ):
            removed_positions.update(
                range(position, position + 50) if min_doc_ids[window] < doc_id else []
            )
        yield doc_id, *(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


@pytest.mark.usefixtures("small_tasks")
def test_keeps_first_occurrence_of_near_duplicate_paragraphs_and_repeated_spans(spark):
    paragraph = random_words(1, 120)
    passage = random_words(2, 55)
    multiline_passage = f"{text(passage[:20])}\n{text(passage[20:])}"
    bodies = [
        f"{text(paragraph)}\n{text(random_words(3, 90), passage)}\n{text(paragraph)}",
        f"A title\n{text(replace_words(paragraph, 40, 80))}\n\nA short line",
        f"{text(replace_words(paragraph, 20, 40, 80, 100))}\nA short line",
        text(replace_words(paragraph, *range(5, 120, 10))),
        f"{text(random_words(4, 70))} {multiline_passage.upper()} {text(random_words(5, 70))}",
        text(random_words(6, 30), passage[:49], random_words(7, 30)),
        text(random_words(8, 30_000), passage),
        *[
            text(random_words(seed, seed), passage, random_words(-seed - 99, 9))
            for seed in range(10, 40)
        ],
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(bodies),
        (1, bodies[1]),
        (None, text(passage)),
    ]
    cleaned = substrings.remove_duplicate_spans(make_documents(spark, rows)).collect()
    assert_same_rows(
        [(r.doc_id, *(r.text or "").split()) for r in cleaned], remaining_words(rows)
    )

    by_id = {row.doc_id: row for row in cleaned}
    assert [by_id[n].text for n in (1, 2)] == ["A title\nA short line", "A short line"]
    assert [by_id[n].text for n in (-1, 0, 3, 5)] == [
        None,
        bodies[0],
        bodies[3],
        bodies[5],
    ]
    assert [bodies[4][start:end] for start, end in by_id[4].removed] == [
        multiline_passage.upper()
    ]


def test_tuned_banding_has_high_recall_at_similarity_threshold():
    banding = minhash.BandingConfig.tuned(0.8)
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63 - 1, (3_000, 100))
    sizes = np.full(3_000, 90)
    left, right = (
        banding.keys(shingles[:, n : n + 90].ravel(), sizes) for n in (0, 10)
    )
    assert (left == right).any(axis=1).mean() >= 0.997
    assert not (left == np.roll(right, 1, axis=0)).any()


def check_bucket(spark, shingle_sets):
    """Check the edges built for a single bucket led by the first set; return the expected components."""
    member_rows = [(item, 7, len(shingle_sets), 0) for item in range(len(shingle_sets))]
    shingle_rows = [
        (item, list(shingles)) for item, shingles in enumerate(shingle_sets)
    ]
    edges_df = minhash.build_verified_edges(
        create_local_df(
            spark, member_rows, "item bigint, bucket bigint, size bigint, leader bigint"
        ),
        create_local_df(spark, shingle_rows, "item bigint, shingles array<bigint>"),
        similarity=0.8,
        tile_members=16,
    )
    edges = {frozenset(edge) for edge in edges_df.collect()}
    expected = components(
        range(len(shingle_sets)),
        lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8,
    )
    actual = components(range(len(shingle_sets)), lambda *pair: set(pair) in edges)
    assert_same_rows(map(sorted, actual), map(sorted, expected))
    return expected


def make_template_shingles(variant_id, extra_count, template=range(80)):
    """Return the template's shingles plus `extra_count` shingles unique to `variant_id`."""
    return {
        *template,
        *range(1_000 * (variant_id + 1), 1_000 * (variant_id + 1) + extra_count),
    }


def test_large_bucket_connects_members_dissimilar_to_leader(spark):
    starts = random.Random(2).sample(range(150), 80)
    assert (
        5
        < len(check_bucket(spark, [set(range(start, start + 18)) for start in starts]))
        < 40
    )


def test_template_variants_scale_linearly_without_missing_edges(spark, monkeypatch):
    tile_row_counts = []
    original_links_in_tiles = minhash._links_in_tiles

    def spy_links_in_tiles(members, similarity):
        tile_row_counts.append(members.groupBy().sum("meets").first()[0])
        return original_links_in_tiles(members, similarity)

    monkeypatch.setattr(minhash, "_links_in_tiles", spy_links_in_tiles)
    below_threshold = [
        make_template_shingles(variant_id, 12) for variant_id in range(400)
    ]
    at_threshold = [make_template_shingles(400, 10), make_template_shingles(401, 10)]
    near_duplicates = [make_template_shingles(402, 30), make_template_shingles(402, 31)]
    template_and_variants = [
        make_template_shingles(500 + count, count, range(20, 100))
        for count in (0, 20, 21)
    ]
    shingle_sets = [
        *below_threshold,
        *at_threshold,
        *near_duplicates,
        *template_and_variants,
    ]
    duplicate_groups = [
        sorted(group) for group in check_bucket(spark, shingle_sets) if len(group) > 1
    ]
    assert duplicate_groups == [[400, 401], [402, 403], [404, 405]]
    assert tile_row_counts[0] < 2 * len(shingle_sets)


def test_bucket_leader_is_item_with_most_copies(spark):
    signatures = [(-5, 1, [1, 2]), (3, 10**9, [1, 2]), (9, 7, [1, 2]), (4, 1, [3, 4])]
    signatures_df = create_local_df(
        spark, signatures, "item bigint, copies bigint, bands array<bigint>"
    )
    buckets_df = minhash.find_candidate_buckets(signatures_df).select(
        "item", "size", "leader"
    )
    assert_same_rows(buckets_df, [(item, 3, 3) for item in (-5, 3, 9)])

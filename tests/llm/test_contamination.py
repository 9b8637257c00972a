"""Tests for benchmark contamination: injected copies are detected, chance overlaps are ignored."""

import random

import numpy as np
import pytest

from logloom.llm import contamination
from logloom.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_words,
    random_words,
    text,
    with_clashing_columns,
)


def smith_waterman_score(item, passage):
    """Compute the reference Smith-Waterman score by filling the full scoring matrix."""
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_alignment_matches_reference_smith_waterman():
    rng = random.Random(1)
    for _ in range(200):
        item, passage = (
            np.array(rng.choices(range(6), k=rng.randint(1, 20))) for _ in "ip"
        )
        score, start, end = contamination.align(item, passage)
        assert (
            score
            == smith_waterman_score(item, passage)
            == smith_waterman_score(item, passage[start:end])
        )


@pytest.mark.usefixtures("small_tasks")
def test_detects_verbatim_and_edited_copies(spark):
    item = random_words(1, 40)
    long_item = random_words(2, 400)
    items = [
        (1, text(item)),
        (1, text(item)),
        (2, text(long_item)),
        (None, text(long_item)),
    ]
    items += [(3, None), (4, ""), (5, "a repeated row")]
    edited_item = replace_words(item, 3, 9, 15, 21, 27)[:30] + ["and", "so"] + item[32:]
    doc_texts = [
        f"{text(random_words(3, 50_030))} {', '.join(item).upper()}.",
        text(random_words(4, 110), edited_item, random_words(5, 300)),
        text(random_words(6, 10), long_item[100:200]),
        text(random_words(7, 50), item[:6], random_words(8, 20), item[20:26]),
        text(item[::-1]),
        *[text(random_words(9, 20), item)] * 60,
    ]
    documents = make_documents(
        spark, [*EDGE_CASE_DOCUMENTS, *enumerate(doc_texts), (None, text(item))] * 2
    )
    benchmark = with_clashing_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )

    leaks = contamination.find_leaks(documents, benchmark).collect()
    verbatim_leaks = [(doc_id, 1, 1.0) for doc_id in (0, None, *range(5, 65))]
    partial_leaks = [
        (1, 1, smith_waterman_score(item, edited_item) / 80),
        (2, 2, 1.0),
        (2, None, 1.0),
    ]
    assert_same_rows([row[:3] for row in leaks], verbatim_leaks + partial_leaks)
    spans = {
        doc_id: doc_texts[doc_id][start:end]
        for doc_id, _, _, start, end in leaks
        if doc_id in (0, 1)
    }
    assert spans == {0: ", ".join(item).upper(), 1: text(edited_item)}

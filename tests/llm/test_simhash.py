"""Tests for SimHash grouping and connected components against brute-force references."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
import xxhash

from logloom.llm import queries, simhash
from logloom.llm.components import connected_components
from logloom.session import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    components,
    make_documents,
    replace_words,
    random_words,
    text,
)


def fingerprint(body):
    lowered = (body or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.usefixtures("small_tasks")
def test_simhash_groups_match_brute_force_on_edge_cases_and_near_duplicates(
    spark, tmp_path
):
    original = random_words(1, 400)
    bodies = [text(replace_words(original, n, 399 - n)) for n in range(40)] + [
        text(original).upper()
    ] * 30
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*bodies, "É b", "é b", text(random_words(2, 20_000))]),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = [fingerprint(body) for _, body in rows]
    groups = components(
        range(len(rows)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    expected = []
    for group in groups:
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        expected += [(rows[n][0], f"{fingerprints[n]:016x}", min_doc_id) for n in group]
    assert max(len({fingerprints[n] for n in group}) for group in groups) > 5
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = make_documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, "A Repeated  ROW"), (5, "12 ?! 34")]
    )
    dropped_texts = {None, "", "A Repeated  ROW"}
    expected_df = make_documents(
        spark, [row for row in set(EDGE_CASE_DOCUMENTS) if row[1] not in dropped_texts]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert (
        get_physical_plan(deduplicated_df).count("Exchange hashpartitioning(key") == 2
    )
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df, expected_df)


def test_oversized_buckets_yield_each_pair_exactly_once(spark):
    rng = random.Random(3)
    bits = [*(1 << position for position in range(0, 63, 3)), -(1 << 63)]
    fingerprints = sorted({sum(rng.sample(bits, rng.randrange(4))) for _ in range(300)})
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    pairs_df = simhash.find_near_duplicate_pairs(fingerprints_df, bucket_limit=4)
    expected = [
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert_same_rows(pairs_df, expected)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(pairs_df))


def test_finds_components_spanning_multiple_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    nodes = random.Random(4).sample(range(-100, 100), 200)
    chains = nodes[:150], nodes[150:]
    edges = sorted(edge for chain in chains for edge in zip(chain, chain[1:]))
    components_df = connected_components(
        create_local_df(spark, edges, "high bigint, low bigint"), 50
    )
    assert_same_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )

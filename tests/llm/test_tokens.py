"""Tests for token encoding and counting against tiktoken and SentencePiece."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import sentencepiece
import tiktoken

from logloom.llm import batches, byte_pairs, piece_cache, pretokens, queries
from logloom.llm.token_counts import count_tokens
from logloom.session import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, random_words, text

FRAGMENTS = ["'ll", "'s", "  ", "the", *"'la \n\x1c\x857é😀▁!"]

LONG_DOCUMENTS = [
    (-7, text(random_words(1, 12_000))),
    (-8, "ab" * 9_000 + " " * 3_000 + "<|endoftext|>"),
]


def random_edge_case_texts(count):
    rng = random.Random(2)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.MergeRanks.read(queries.tokenizer_file(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = (
        Path(queries.tokenizer_file(queries.BYTE_PAIR_RANKS)).read_bytes().splitlines()
    )
    token_ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = byte_pairs.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=token_ranks, special_tokens={}
    )
    return lambda body: encoding.encode_ordinary(body or "")


@pytest.mark.parametrize(("size", "overlap"), [(1, 0), (3, 2), (5, 9), (16, 4)])
def test_merge_chunks_matches_full_text_pretokenization(size, overlap):
    for body in random_edge_case_texts(400):
        chunks_by_start = {
            start: body[start : start + size + overlap]
            for start in range(0, len(body), size)
        }
        chunks = [
            {"start": start, "chunk": chunk, "bits": byte_pairs._boundary_bits(chunk)}
            for start, chunk in chunks_by_start.items()
        ]
        assert byte_pairs._merge_chunks(chunks, size) == regex.findall(
            byte_pairs.SPLIT_PATTERN, body
        )


def test_batch_pretokenization_matches_split_pattern():
    rng = random.Random(5)
    fragments = [*FRAGMENTS, *"'''stredvmS\t\u00a0\u3000²\x00"]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    expected = [regex.findall(byte_pairs.SPLIT_PATTERN, body) for body in bodies]
    assert pretokens.split(pa.array(bodies)).to_pylist() == expected


@pytest.mark.parametrize(("size", "overlap"), [(1, 0), (5, 9), (16, 30)])
def test_merge_chunks_to_array_matches_full_text_pretokenization(size, overlap):
    for body in random_edge_case_texts(100):
        chunks_by_start = {
            start: body[start : start + size + overlap]
            for start in range(0, len(body), size)
        }
        chunks = [
            {"start": start, "chunk": chunk, "bits": byte_pairs._boundary_bits(chunk)}
            for start, chunk in chunks_by_start.items()
        ]
        pieces = byte_pairs._merge_chunks_to_array(chunks, size).to_pylist()
        assert pieces == regex.findall(byte_pairs.SPLIT_PATTERN, body)


@pytest.mark.parametrize("capacity", [0, 1 << 20])
def test_piece_cache_matches_tiktoken_with_and_without_eviction(
    ranks, tiktoken_ids, monkeypatch, capacity
):
    monkeypatch.setattr(piece_cache, "_CAPACITY_BYTES", capacity)
    monkeypatch.setattr(piece_cache, "_PIECES_AT_ONCE", 50)
    cache = piece_cache.ArrowPieceCache(ranks.encode_pieces)
    bodies = random_edge_case_texts(300)
    for group in [[""]], [bodies[:100], [""], bodies[100:200]], [bodies[150:]]:
        encoded = cache.translate([pretokens.split(pa.array(batch)) for batch in group])
        for batch, column in zip(group, encoded, strict=True):
            actual = [
                np.frombuffer(ids, np.int32).tolist() for ids in column.to_pylist()
            ]
            assert actual == list(map(tiktoken_ids, batch))


@pytest.mark.parametrize("spool_bytes", [1, 1 << 20])
def test_buffer_batches_consumes_all_input_before_yielding(monkeypatch, spool_bytes):
    monkeypatch.setattr(batches, "_SPOOL_BYTES", spool_bytes)
    input_batches = [pa.record_batch({"ids": [[i, None], None, []]}) for i in range(5)]
    input_iter = iter(input_batches)
    buffered_iter = batches._buffer_batches(input_iter)
    first_batch = next(buffered_iter)
    assert next(input_iter, None) is None
    assert [first_batch, *buffered_iter] == input_batches
    assert not list(batches._buffer_batches(iter([])))


def test_decode_does_not_transfer_token_ids_back_from_python(spark, ranks):
    df = create_local_df(spark, [(1, [2, 3])], "doc_id int, token_ids array<int>")
    assert "MapInArrow" not in get_physical_plan(byte_pairs.decode(df, ranks))


def test_bpe_merges_match_tiktoken_for_short_and_long_pretokens(ranks, tiktoken_ids):
    rng = random.Random(3)
    pieces = [
        "".join(rng.choices("aaethné東", k=rng.randint(1, 120))) for _ in range(500)
    ]
    actual = [
        np.frombuffer(ids, np.int32).tolist() for ids in ranks.encode_pieces(pieces)
    ]
    assert actual == list(map(tiktoken_ids, pieces))


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, ranks, tiktoken_ids):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *LONG_DOCUMENTS,
        *enumerate(random_edge_case_texts(200)),
    ]
    encoded_df = byte_pairs.encode(
        make_documents(spark, rows), ranks, chunk_chars=12, overlap_chars=6
    )
    decoded_rows = byte_pairs.decode(encoded_df, ranks).collect()
    assert_same_rows(
        [
            (row.doc_id, tuple(row.token_ids), bytes(row.decoded))
            for row in decoded_rows
        ],
        [
            (doc_id, tuple(tiktoken_ids(body)), (body or "").encode())
            for doc_id, body in rows
        ],
    )


def test_decode_concatenates_raw_bytes_and_skips_nulls(spark, ranks, tiktoken_ids):
    partial_char_id = tiktoken_ids("😀")[0]
    df = create_local_df(
        spark,
        [(1, None), (2, [None, partial_char_id])],
        "doc_id int, token_ids array<int>",
    )
    decoded = [bytes(row.decoded) for row in byte_pairs.decode(df, ranks).collect()]
    assert decoded == [b"", "😀".encode()[:3]]


def test_round_trip_digests_match_reference_on_sample_documents(
    spark, data_dir, tiktoken_ids
):
    expected = []
    for row in pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist():
        ids = tiktoken_ids(row["text"])
        texts = " ".join(map(str, ids)), row["text"]
        digests = [hashlib.sha256(body.encode()).hexdigest() for body in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        queries.byte_pair_round_trip(spark, str(data_dir / "sf0.001")), expected
    )


def test_decode_optionally_formats_token_ids_as_decimal_text(spark, ranks):
    token_id_lists = [None, [], [0], [None, 7], [50_255, 0, 10]]
    df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    decimal_ids_df = byte_pairs.decode(df, ranks, with_decimals=True).select(
        "doc_id", "decimal_ids"
    )
    assert_same_rows(decimal_ids_df, enumerate(["", "", "0", "7", "50255 0 10"]))


def test_round_trip_does_not_cast_token_ids_to_strings(spark, tmp_path):
    make_documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan = get_physical_plan(queries.byte_pair_round_trip(spark, str(tmp_path)))
    assert "array<string>" not in plan
    # Decoded bytes and decimal IDs share a plan node: one for short texts and one for long texts.
    assert plan.count("ArrowEvalPython") == 2


def assert_counts_match_sentencepiece(spark, tmp_path, model, rows):
    (tmp_path / "pieces.model").write_bytes(model)
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    counts_df = count_tokens(
        make_documents(spark, rows), str(tmp_path / "pieces.model")
    )
    assert_same_rows(
        counts_df, [(doc_id, len(encode(body or ""))) for doc_id, body in rows]
    )


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field whose tag and length each fit in a one-byte varint."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def test_token_counts_match_sentencepiece_unigram(spark, tmp_path, data_dir):
    unigram_override = encode_protobuf_field(2, b"\x18\x01")
    model = (
        Path(queries.tokenizer_file(queries.PIECE_MODEL)).read_bytes()
        + unigram_override
    )
    sample_texts = pq.read_table(data_dir / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *LONG_DOCUMENTS,
        *enumerate(random_edge_case_texts(300) + sample_texts),
    ]
    assert_counts_match_sentencepiece(spark, tmp_path, model, rows)


def test_token_counts_match_sentencepiece_on_ties_and_unknown_characters(
    spark, tmp_path
):
    scores = {
        "▁": -1,
        "a": -1,
        "b": -1,
        "ab": -2,
        "ba": -2,
        "aab": -3,
        "a▁b": -3,
        "xa": -0.3,
    }
    pieces = [encode_protobuf_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_protobuf_field(1, p.encode()) + struct.pack("<Bf", 0x15, s)
        for p, s in scores.items()
    ]
    model = b"".join(encode_protobuf_field(1, piece) for piece in pieces)
    rng = random.Random(4)
    bodies = [
        "".join(rng.choices("aaabb xé", k=rng.randint(1, 150))) for _ in range(300)
    ]
    assert_counts_match_sentencepiece(spark, tmp_path, model, list(enumerate(bodies)))

"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start
in the middle of a pre-token, but the split pattern has no lookbehind: once a chunk shares a
boundary with the preceding text, all its later boundaries are correct. Chunks are joined at these
shared boundaries, and BPE merges are then applied to each pre-token (piece) independently.
Pre-tokens stay in Arrow arrays, and each task caches the ones it has already encoded.
"""

import base64
import heapq
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha1,
    sort_array,
    struct,
)

from logloom.llm import pretokens
from logloom.llm.batches import (
    map_batches,
    map_bulky_column,
    map_tasks,
    decode_ids,
    to_binary,
)
from logloom.llm.documents import prepare_texts
from logloom.llm.piece_cache import ArrowPieceCache
from logloom.llm.pretokens import SPLIT_PATTERN

_SPLIT = regex.compile(SPLIT_PATTERN)
# Maximum number of characters past the end of a match that can affect that match.
_LOOKAHEAD = 3
_MAX_VECTORISED_BYTES = 64
_NO_MERGE = (1 << 31) - 1
_GROUP_BYTES = 24 << 20


class MergeRanks:
    """A BPE vocabulary in which a token's id is also its merge rank. Lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a `.tiktoken` file: one base64 token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def tokens(self) -> pa.BinaryArray:
        """Return the bytes of every token, indexed by token id."""
        return self._tokens

    def encode_pieces(self, pieces: list[str] | pa.StringArray) -> pa.BinaryArray:
        """Encode each pre-token as packed int32 ids. Exact vocabulary matches skip merging."""
        piece_bytes = pa.array(pieces, pa.string()).cast(pa.binary())
        vocab_ids = pc.index_in(piece_bytes, self._tokens).fill_null(-1).to_numpy()
        lengths = np.where(vocab_ids < 0, pc.binary_length(piece_bytes).to_numpy(), 0)
        encoded_groups = [
            (np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None])
        ]
        encoded_groups += self._merge_in_lockstep(
            piece_bytes, np.where(lengths <= _MAX_VECTORISED_BYTES, lengths, 0)
        )
        for row in np.flatnonzero(lengths > _MAX_VECTORISED_BYTES):
            encoded_groups.append(
                ([row], np.array([self._merge_alone(piece_bytes[row].as_py())]))
            )
        token_counts = np.zeros(len(piece_bytes), np.int64)
        for rows, ids in encoded_groups:
            token_counts[rows] = ids.shape[1]
        offsets = np.cumsum(np.append(0, token_counts))
        flat_ids = np.empty(offsets[-1], np.int32)
        for rows, ids in encoded_groups:
            flat_ids[offsets[rows, None] + np.arange(ids.shape[1])] = ids
        return to_binary(flat_ids, offsets * flat_ids.itemsize)

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_in_lockstep(
        self, pieces: pa.BinaryArray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorised BPE, yielding row indices and token ids grouped by token count.

        Pieces whose entry in `lengths` is 0 are skipped. Each pass merges the lowest-rank pair
        (leftmost on ties) in each of the pieces that currently have the most tokens.
        """
        rows = np.empty(0, np.int64)
        ids = np.empty(0, np.int32)
        ranks = np.empty(0, np.int32)
        for width in range(lengths.max(initial=0), 0, -1):
            if len(new_rows := np.flatnonzero(lengths == width)):
                data = pieces.take(new_rows).buffers()[2]
                new_ids = self._byte_ids.take(
                    np.frombuffer(data, np.uint8, len(new_rows) * width)
                )
                new_ranks = self._merges(new_ids, np.roll(new_ids, -1))
                new_ranks[width - 1 :: width] = _NO_MERGE
                rows, ids, ranks = map(
                    np.append, (rows, ids, ranks), (new_rows, new_ids, new_ranks)
                )
            best_cols = ranks.reshape(-1, width).argmin(axis=1)
            positions = np.arange(len(rows)) * width + best_cols
            can_merge = ranks[positions] != _NO_MERGE
            yield rows[~can_merge], ids.reshape(-1, width)[~can_merge]

            rows = rows[can_merge]
            best_cols = best_cols[can_merge]
            positions = positions[can_merge]
            keep_mask = np.repeat(can_merge, width)
            ids[positions + 1], keep_mask[positions] = ranks[positions], False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.arange(len(rows)) * (width - 1) + best_cols
            changed = np.append(
                positions[best_cols > 0] - 1, positions[best_cols < width - 2]
            )
            ranks[changed] = self._merges(ids[changed], ids[changed + 1])

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Run heap-based BPE on a single piece of any length in O(n log n) steps."""
        # Doubly linked list of tokens. An end offset of 0 marks one merged into its predecessor.
        size = len(piece)
        end_of = array("i", range(1, size + 1))
        start_of = array("i", range(-1, size))

        def iter_candidates(starts: Iterable[int]) -> Iterator[int]:
            """Yield each token's possible merge with its successor as `rank << 32 | start`."""
            for start in starts:
                if start >= 0 and 0 < end_of[start] < size:
                    if (merged := piece[start : end_of[end_of[start]]]) in self._ranks:
                        yield self._ranks[merged] << 32 | start

        heap = sorted(iter_candidates(range(size)))
        while heap:
            best = heapq.heappop(heap)
            if best in iter_candidates([start := best & 0xFFFFFFFF]):
                right_start = end_of[start]
                end_of[start], end_of[right_start] = end_of[right_start], 0
                start_of[end_of[start]] = start
                for candidate in iter_candidates([start_of[start], start]):
                    heapq.heappush(heap, candidate)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(end_of) if end
        ]


def _split_into_chunks(
    long_texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per chunk of each distinct input row, with that row's count as `copies`."""

    def chunk_batch(batch: pa.RecordBatch) -> list:
        rows, starts, chunks = zip(
            *(
                (row, start, text[start : start + chunk_chars + overlap_chars])
                for row, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), chunk_chars)
            )
        )
        return [
            *batch.select(["doc_id", "digest"]).take(list(rows)).columns,
            starts,
            chunks,
        ]

    hashed_df = long_texts.withColumn("digest", sha1("text"))
    schema = "doc_id bigint, digest string, start bigint, chunk string"
    chunks = map_batches(hashed_df, chunk_batch, schema, bulky=True)
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _boundary_bits(chunk: str) -> bytes:
    """Return a per-character bitmap of the pre-token starts that later text cannot change."""
    start_mask = pretokens.pretoken_start_mask(chunk)
    return np.packbits(start_mask[: max(1, len(start_mask) - _LOOKAHEAD)]).tobytes()


def _pretokenise_chunks(chunks: DataFrame) -> DataFrame:
    """Find each chunk's pre-token boundaries, then collect each text's `chunks` in order."""
    boundaries_df = map_batches(
        chunks,
        lambda batch: [
            *batch.columns,
            list(map(_boundary_bits, batch["chunk"].to_pylist())),
        ],
        "doc_id bigint, digest string, start bigint, chunk string, copies bigint, bits binary",
        bulky=True,
    )
    sorted_chunks = sort_array(collect_list(struct("start", "chunk", "bits")))
    return boundaries_df.groupBy("doc_id", "digest", "copies").agg(
        sorted_chunks.alias("chunks")
    )


def _get_absolute_boundaries(chunk: dict) -> np.ndarray:
    """Return a chunk's pre-token boundaries as character offsets into the full text."""
    bits = np.unpackbits(np.frombuffer(chunk["bits"], np.uint8))
    return np.flatnonzero(bits.view(bool)) + chunk["start"]


def _merge_chunks(chunks: list[dict], chunk_chars: int) -> list[str]:
    """Merge a text's chunks into pre-tokens, rescanning where an overlap did not resynchronise."""
    text = "".join(chunk["chunk"][:chunk_chars] for chunk in chunks)
    boundaries = [0]
    for chunk in chunks:
        candidates = _get_absolute_boundaries(chunk).tolist()
        while (sync_index := bisect_left(candidates, boundaries[-1])) < len(
            candidates
        ) - 1:
            if candidates[sync_index] == boundaries[-1]:
                boundaries += candidates[sync_index + 1 :]
            else:
                boundaries.append(_SPLIT.match(text, boundaries[-1]).end())
    pieces = [text[start:end] for start, end in pairwise(boundaries)]
    return pieces + _SPLIT.findall(text, boundaries[-1])


def _merge_chunks_to_array(chunks: list[dict], chunk_chars: int) -> pa.StringArray:
    """Merge chunks into a pre-token array, using `_merge_chunks` if any fails to resynchronise."""
    text = "".join(chunk["chunk"][:chunk_chars] for chunk in chunks)
    start_mask, sync_offset = np.zeros(len(text) + 1, bool), 0
    for candidates in map(_get_absolute_boundaries, chunks):
        if sync_offset < candidates[-1]:
            if sync_offset not in candidates:
                return pa.array(_merge_chunks(chunks, chunk_chars), pa.string())
            start_mask[candidates[candidates >= sync_offset]], sync_offset = True, int(
                candidates[-1]
            )
    start_mask[
        [sync_offset, *(match.end() for match in _SPLIT.finditer(text, sync_offset))]
    ] = True
    return pretokens.split_at_boundaries(text, start_mask)


def _merge_chunks_column(column: pa.Array, chunk_chars: int) -> pa.ListArray:
    pieces = [
        _merge_chunks_to_array(chunks, chunk_chars) for chunks in column.to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(pieces))


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= _GROUP_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _encode_column(
    df: DataFrame,
    column: str,
    pretokenise: Callable[[pa.Array], pa.ListArray],
    ranks: MergeRanks,
) -> DataFrame:
    def with_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns(column).append_column(
            "pieces", pretokenise(batch[column])
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        cache = ArrowPieceCache(ranks.encode_pieces)
        for group in _group_batches(map(with_pieces, batches)):
            encoded_batches = cache.translate([batch["pieces"] for batch in group])
            for batch, encoded in zip(group, encoded_batches, strict=True):
                token_ids = [
                    np.frombuffer(ids, np.int32) for ids in encoded.to_pylist()
                ]
                yield [batch["doc_id"], batch["copies"], token_ids]
            group.clear()

    return map_tasks(
        df,
        encode_partition,
        "doc_id bigint, copies bigint, token_ids array<int>",
        bulky=True,
    )


def encode(
    documents: DataFrame,
    ranks: MergeRanks,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, matching tiktoken without special tokens.

    Null and empty texts produce no tokens. Texts are never truncated, and `chunk_chars` and
    `overlap_chars` do not affect the result. Null ids and duplicate rows are preserved; other
    columns are ignored. Only texts longer than one chunk are shuffled.
    """
    texts_df = prepare_texts(documents)
    is_long = octet_length("text") > chunk_chars
    short_df = texts_df.where(~is_long).withColumn("copies", lit(1).cast("bigint"))
    long_df = _pretokenise_chunks(
        _split_into_chunks(texts_df.where(is_long), chunk_chars, overlap_chars)
    )
    encoded_long_df = _encode_column(
        long_df,
        "chunks",
        lambda column: _merge_chunks_column(column, chunk_chars),
        ranks,
    )
    return (
        _encode_column(short_df, "text", pretokens.split, ranks)
        .unionByName(
            encoded_long_df.withColumn("copies", explode(sequence(lit(1), "copies")))
        )
        .drop("copies")
    )


def decode(
    encoded: DataFrame, ranks: MergeRanks, with_decimals: bool = False
) -> DataFrame:
    """Return `doc_id`, `token_ids` and the concatenated token bytes as `decoded` for every row.

    The result is binary because a token may end inside a character. Null lists and null ids add
    no bytes. An id beyond the vocabulary raises an error. Other columns are ignored.

    `with_decimals` adds `decimal_ids`, the ids as a space-separated string. Building it in the same
    pass is much cheaper than casting every id to a string.
    """
    tokens = ranks.tokens()
    id_strings = pa.array(
        [b" %d" % token_id for token_id in range(len(tokens))], pa.binary()
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.StructArray:
        columns = {"decoded": decode_ids(id_lists, tokens)}
        if with_decimals:
            joined_ids = pc.binary_replace_slice(
                decode_ids(id_lists, id_strings), 0, 1, b""
            )
            columns["decimal_ids"] = joined_ids.view(pa.string())
        return pa.record_batch(columns).to_struct_array()

    token_ids = coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    df = encoded.select(col("doc_id").cast("bigint"), token_ids)
    schema = "decoded binary, decimal_ids string" if with_decimals else "decoded binary"
    decoded_df = df.withColumn(
        "spelled", map_bulky_column(df, decode_batch, schema, "token_ids")
    )
    return decoded_df.select(*df.columns, "spelled.*")

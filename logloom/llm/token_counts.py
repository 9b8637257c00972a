"""Count tokens using a unigram vocabulary without materialising them.

Aho-Corasick finds the vocabulary pieces in each text. A Viterbi pass then tracks only the best
score and token count at each position, with no backpointers. Because rounding affects which paths
tie, the pass reproduces SentencePiece's arithmetic exactly: scores are float32, the running score
is reset to zero once it grows large, and ties go to the path with the longer final piece.
"""

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from logloom.llm.batches import map_tasks
from logloom.llm.documents import prepare_texts
from logloom.llm.piece_cache import PieceCache, split_bytes

# SentencePiece's unknown-character penalty and its threshold for resetting the running score.
_UNKNOWN_PENALTY = np.float32(10)
_REBASE_BEYOND = np.float32(100_000)

_WORD = re.compile("▁+[^▁]*|[^▁]+")
_WHOLE_TEXT = re.compile(".+", re.DOTALL)
_UTF8_LIMITS = (0x80, 0x800, 0x10000)
_MAX_VECTORISED_BYTES = 48 << 20
_MAX_VECTORISED_TEXTS = 16_384
_BLOCK_STEPS = 64


class _Lattice:
    """Lookup tables of the pieces that can start at a position, indexed by the longest match.

    Rows 0 to 3 represent an unknown character of 1 to 4 bytes, followed by the pieces sorted by
    length. Column n of a row holds the score of its prefix of n + 1 characters.
    """

    def __init__(self, model_proto: bytes):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(tokenizer.get_piece_size())
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
            tokenizer.is_byte,
        )
        scores = {
            tokenizer.id_to_piece(piece_id): tokenizer.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        pieces = sorted(scores, key=len)
        self.words = _WORD if all(map(_WORD.fullmatch, pieces)) else _WHOLE_TEXT
        self._has_bytes = any(map(tokenizer.is_byte, piece_ids))
        self._row_type = np.min_scalar_type(len(pieces) + 4)
        self._lengths = np.array([1, 1, 1, 1, *map(len, pieces)])
        self._unknown_bytes = np.int32(
            [
                1,
                2,
                3,
                4,
                *(
                    0 if piece[0] in scores else len(piece[0].encode())
                    for piece in pieces
                ),
            ]
        )
        self._scores = np.full(
            (len(self._lengths), self._lengths[-1]), -np.inf, np.float32
        )
        self._scores[:, 0] = np.float32(min(scores.values())) - _UNKNOWN_PENALTY
        # Nearly half of all matches are single characters, for which a table lookup is faster.
        # Always add the last piece to the automaton, because an empty automaton cannot search.
        self._characters = pd.Index(
            [ord(piece) for piece in pieces if len(piece) == 1], np.int32
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for row, piece in enumerate(pieces, start=4):
            if len(piece) > 1 or piece == pieces[-1]:
                self._automaton.add_word(piece, row)
            for length in range(1, len(piece) + 1):
                if piece[:length] in scores:
                    self._scores[row, length - 1] = scores[piece[:length]]
        self._automaton.make_automaton()

    def match(self, words: list[str]) -> list[bytes]:
        """Return, for each word, the table row of the longest piece starting at each character."""
        joined = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64)
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(joined)), np.int64
        )
        ends, piece_rows = matches[::2] + 1, matches[1::2]
        starts = ends - self._lengths[piece_rows]
        is_within_word = ends <= np.repeat(np.cumsum(lengths), lengths)[starts]
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        char_indices = self._characters.get_indexer(code_points)
        longest_matches = np.where(
            char_indices < 0,
            np.searchsorted(_UTF8_LIMITS, code_points, side="right"),
            char_indices + 4,
        )
        np.maximum.at(
            longest_matches, starts[is_within_word], piece_rows[is_within_word]
        )
        return split_bytes(longest_matches.astype(self._row_type), lengths)

    def count(self, match_buffer: bytearray, byte_sizes: list[int]) -> np.ndarray:
        """Count tokens with a Viterbi pass vectorised across texts, in blocks of positions."""
        piece_rows = np.frombuffer(match_buffer, self._row_type)
        lengths = np.array(byte_sizes) // piece_rows.itemsize
        starts = np.cumsum(lengths) - lengths
        totals = np.zeros(len(lengths), np.int64)
        active_indices = np.flatnonzero(lengths)
        best_scores = np.full(
            (self._lengths[-1], len(active_indices)), -np.inf, np.float32
        )
        counts = np.zeros(best_scores.shape, np.int32)
        best_scores[0] = 0
        for block_start in range(0, lengths.max(), _BLOCK_STEPS):
            positions = (
                starts[active_indices]
                + np.arange(block_start, block_start + _BLOCK_STEPS)[:, None]
            )
            best_scores, counts = self._advance(
                best_scores, counts, piece_rows.take(positions, mode="clip")
            )
            remaining = lengths[active_indices] - block_start
            is_finished = remaining <= _BLOCK_STEPS
            totals[active_indices[is_finished]] = np.abs(
                counts[remaining[is_finished], is_finished]
            )
            active_indices = active_indices[~is_finished]
            best_scores = best_scores[_BLOCK_STEPS:]
            counts = counts[_BLOCK_STEPS:]
            best_scores = best_scores.compress(~is_finished, axis=1)
            counts = counts.compress(~is_finished, axis=1)
        return totals

    def _advance(
        self, best_scores: np.ndarray, counts: np.ndarray, block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the Viterbi paths with every piece that starts in the block.

        Without byte fallback, consecutive unknown characters count as one token. A negative count
        marks a path that ends in such a token.
        """
        lookahead = len(best_scores)
        max_lengths = self._lengths[block].max(axis=1).tolist()
        best_scores = np.concatenate(
            [best_scores, np.full(block.shape, -np.inf, np.float32)]
        )
        counts = np.concatenate([counts, np.zeros(block.shape, np.int32)])
        steps = zip(block, max_lengths, self._unknown_bytes[block])
        for pos, (piece_rows, max_length, unknown_bytes) in enumerate(steps):
            ends = slice(pos + 1, pos + 1 + max_length)
            best_scores[pos : pos + lookahead] -= best_scores[pos] * (
                np.abs(best_scores[pos]) > _REBASE_BEYOND
            )
            candidate_scores = np.add(
                self._scores.take(piece_rows, axis=0).T[:max_length],
                best_scores[pos],
                order="C",
            )
            is_better = candidate_scores > best_scores[ends]
            np.maximum(best_scores[ends], candidate_scores, out=best_scores[ends])
            count_after_piece = np.abs(counts[pos]) + 1
            counts[ends] += is_better * (count_after_piece - counts[ends])
            if unknown_bytes.any():
                if self._has_bytes:
                    count_after_unknown = counts[pos] + unknown_bytes
                else:
                    count_after_unknown = np.where(
                        counts[pos] < 0, counts[pos], -count_after_piece
                    )
                np.copyto(
                    counts[pos + 1],
                    count_after_unknown,
                    where=is_better[0] & (unknown_bytes > 0),
                )
        return best_scores, counts


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row, using a SentencePiece model's vocabulary.

    The pieces and scores are read as a unigram vocabulary regardless of the model type, and counts
    match SentencePiece's unigram encoder. Null and empty texts have zero tokens, and texts are not
    truncated. Null ids and duplicate rows are kept; other columns are ignored.
    """
    model_proto = Path(model_path).read_bytes()
    lattice = _Lattice(model_proto)

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        normalize = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        ).normalize
        cache = PieceCache(lattice.match)
        doc_ids = []
        match_buffer = bytearray()
        byte_sizes = []
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            words = [
                lattice.words.findall(normalize(text))
                for text in batch["text"].to_pylist()
            ]
            for matches in cache.translate(words):
                match_buffer += matches
                byte_sizes.append(len(matches))
            if (
                len(match_buffer) > _MAX_VECTORISED_BYTES
                or len(byte_sizes) > _MAX_VECTORISED_TEXTS
            ):
                yield [doc_ids, lattice.count(match_buffer, byte_sizes)]
                doc_ids = []
                match_buffer = bytearray()
                byte_sizes = []
        if byte_sizes:
            yield [doc_ids, lattice.count(match_buffer, byte_sizes)]

    return map_tasks(
        prepare_texts(documents),
        count_partition_tokens,
        "doc_id bigint, n_tokens bigint",
    )

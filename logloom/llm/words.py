"""Vectorized tokenization and 64-bit hashing of words and n-grams for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed hash of each `values[start:end]`, in time independent of span length."""
    count = len(values)
    powers = np.cumprod(np.full(count + 1, _BASE, np.uint64))
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers[:count], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_BASE, -count, 1 << 64))
    return mix_bits(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[count - starts]
        * inverse_power
    ).view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every `range(start, start + length)` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def row_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each (row index, hash) pair into a single integer key."""
    return hashes ^ mix_bits(rows.astype(np.uint64)).view(np.int64)


def distinct_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row index, hash) pairs, preserving their order."""
    is_first = ~pd.Index(row_keys(rows, hashes)).duplicated()
    return rows[is_first], hashes[is_first]


def is_visible(character: str) -> bool:
    """Return whether a character is not whitespace. Use to tokenize on whitespace."""
    return not character.isspace()


def is_alphanumeric(character: str) -> bool:
    """Return whether a character is a Unicode letter, mark or number. Use to skip punctuation."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, with their hashes, row indices and spans within each row."""

    hashes: np.ndarray
    stems: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def origins(self, row_count: int) -> np.ndarray:
        """Return the index of each row's first word, followed by the total word count."""
        return np.searchsorted(self.rows, np.arange(row_count + 1))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `length` words within a row."""
        end_rows = self.rows[length - 1 :]
        start_indices = np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
        return start_indices, hash_spans(
            self.hashes, start_indices, start_indices + length
        )


class Characters:
    """The concatenated code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.int32
        )
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def mapped(self, func: Callable[[str], int]) -> np.ndarray:
        """Map `func` over all characters, calling it only once per distinct character."""
        counts = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(counts)
        lookup = np.zeros(len(counts), np.int32)
        lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
        return lookup.take(self.codes)

    def words(
        self, is_word_char: Callable[[str], bool], stem_length: int | None = None
    ) -> Words:
        """Tokenize into runs of characters matching `is_word_char`. Hashes are case-insensitive.

        A word's stem is the hash of its first `stem_length` characters (by default, all of them).
        """
        lowercased = self.mapped(
            lambda char: is_word_char(char) * (ord(char.lower()[0]) + 1)
        )
        boundaries = np.flatnonzero(np.diff(lowercased > 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_counts = np.diff(np.searchsorted(starts, self.offsets))
        rows = np.repeat(np.arange(len(word_counts)), word_counts)
        row_offsets = self.offsets[rows]
        span_ends = (
            [ends, np.minimum(ends, starts + stem_length)] if stem_length else [ends]
        )
        hashes = hash_spans(lowercased, starts, np.stack(span_ends))
        return Words(
            hashes[0], hashes[-1], rows, starts - row_offsets, ends - row_offsets
        )

"""Per-task caches that memoise results for recurring pieces of text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from logloom.llm.batches import decode_ids

_CAPACITY_BYTES = 48 << 20
_ENTRY_BYTES = 140
_ARROW_ENTRY_BYTES = 32
_PIECES_AT_ONCE = 32_768


def split_bytes(values: np.ndarray, lengths: Sequence[int]) -> list[bytes]:
    """Split an array into consecutive slices of the given lengths and return their raw bytes."""
    raw = values.tobytes()
    ends = np.cumsum(lengths, dtype=np.int64) * values.itemsize
    return [raw[start:end] for start, end in pairwise([0, *ends.tolist()])]


class PieceCache:
    """A piece-to-bytes cache that computes misses in bulk and is cleared when full."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        self._compute = compute
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def translate(self, texts: Sequence[Sequence[str]]) -> list[bytes]:
        """Look up the pieces of each text and concatenate their results."""
        if self._bytes > _CAPACITY_BYTES:
            self._known, self._bytes = {}, 0
        if misses := list(set(chain.from_iterable(texts)).difference(self._known)):
            results = self._compute(misses)
            self._known.update(zip(misses, results, strict=True))
            self._bytes += _ENTRY_BYTES * len(misses) + 2 * sum(map(len, results))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in texts]


class ArrowPieceCache:
    """A `PieceCache` for Arrow arrays. Each call rehashes all cached pieces, so batch inputs."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.BinaryArray]):
        self._compute = compute
        self._forget()

    def translate(self, batches: Sequence[pa.ListArray]) -> Iterator[pa.BinaryArray]:
        """Yield one array per batch, holding the concatenated results for each text's pieces."""
        pieces = [batch.values for batch in batches]
        indices = self._numbers(pieces)
        for batch, offset in zip(batches, np.cumsum([0, *map(len, pieces)])):
            piece_ids = indices.slice(offset, len(batch.values))
            yield decode_ids(
                pa.ListArray.from_arrays(batch.offsets, piece_ids), self._translations
            )

    def _forget(self) -> None:
        self._known, self._translations = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _numbers(self, pieces: list[pa.StringArray]) -> pa.Int32Array:
        """Return the cache index of each piece, computing and caching any misses."""
        cached_bytes = self._known.nbytes + self._translations.nbytes
        if cached_bytes + _ARROW_ENTRY_BYTES * len(self._known) > _CAPACITY_BYTES:
            self._forget()
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, *pieces]).dictionary_encode()
        self._known, results = encoded.dictionary, [self._translations]
        for offset in range(num_cached, len(self._known), _PIECES_AT_ONCE):
            results.append(self._compute(self._known.slice(offset, _PIECES_AT_ONCE)))
        self._translations = pa.concat_arrays(results)
        return encoded.indices[num_cached:]

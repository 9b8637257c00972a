"""Split texts into `SPLIT_PATTERN` matches using vectorised operations on their UTF-8 bytes.

A pre-token starts where the character class changes, except that a space attaches to what follows
it. One also starts at the last whitespace character before other text, and after a contraction.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

from logloom.llm.batches import to_binary

# Pre-tokenisation pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


_CHAR_CLASSES = _build_char_class_table()


def _pretoken_byte_mask(raw: bytes, text_offsets: Sequence[int]) -> np.ndarray:
    """Return a byte mask of pre-token starts, plus the end. `text_offsets` delimits the texts."""
    data = np.frombuffer(raw, np.uint8)
    classes = np.frombuffer(
        bytearray(raw).translate(_CHAR_CLASSES[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead = data[non_ascii] >= 0xC0
    char_indices = np.cumsum(is_lead) - 1
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _CHAR_CLASSES[code_points][char_indices]

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_whitespace = classes == _WHITE
    is_text_boundary[text_offsets] = True
    starts = is_text_boundary.copy()
    starts[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    starts[:-2] |= is_whitespace[:-1] & ~(is_whitespace[1:] | is_text_boundary[1:-1])
    # Multi-byte whitespace was marked at its last byte, so move the mark to its lead byte.
    is_mid_char = starts[non_ascii] & ~is_lead
    (
        starts[non_ascii[is_mid_char]],
        starts[non_ascii[is_lead][char_indices[is_mid_char]]],
    ) = (False, True)

    apostrophes = np.flatnonzero(starts[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS if len(apostrophes) else ():
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        starts[positions + 1], starts[positions + 1 + len(suffix)] = False, True
    return starts


def _utf8_lead_byte_mask(raw: bytes) -> np.ndarray:
    """Return a byte mask of character starts, plus the end position."""
    return np.append(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80, True)


def split(texts: pa.Array) -> pa.ListArray:
    """Split each text into pre-tokens. `texts` must not contain nulls."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    raw = b"".join(encoded_texts)
    text_offsets = np.cumsum([0, *map(len, encoded_texts)])
    token_offsets = np.flatnonzero(_pretoken_byte_mask(raw, text_offsets))
    list_offsets = np.searchsorted(token_offsets, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, to_binary(raw, token_offsets).view(pa.string())
    )


def pretoken_start_mask(text: str) -> np.ndarray:
    """Return a character mask of the pre-token starts in one text, plus the end position."""
    raw = text.encode()
    return _pretoken_byte_mask(raw, [0, len(raw)])[_utf8_lead_byte_mask(raw)]


def split_at_boundaries(text: str, start_mask: np.ndarray) -> pa.StringArray:
    """Split a text using a character mask in the format returned by `pretoken_start_mask`."""
    raw = text.encode()
    byte_mask = np.zeros(len(raw) + 1, bool)
    byte_mask[_utf8_lead_byte_mask(raw)] = start_mask
    return to_binary(raw, np.flatnonzero(byte_mask)).view(pa.string())

"""Vectorized tokenization and hashing that avoid creating a Python object per word."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from doorstep.llm.arrays import draw, concat_ranges, start_offsets

_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

WORD_CHARACTER = f"[^{_SEPARATORS}]"
"""Regex class for word characters: ASCII letters, digits and non-ASCII characters.

Separators are listed individually: Java uses a lookup table for those but tests ranges sequentially.
"""

_SPACE = ord(" ")
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_SHAPE_BYTES = bytes.maketrans(
    (string.ascii_letters + string.digits + string.whitespace).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b" " * len(string.whitespace) + b"a" * 128,
)
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """Tokenized texts: a shared byte buffer, the span of each word and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.lengths + 7) // 8
        offsets = concat_ranges(0, chunk_counts) * 8
        chunk_lengths = np.minimum(np.repeat(self.lengths, chunk_counts) - offsets, 8)
        values = (
            uint64_view[np.repeat(self.starts, chunk_counts) + offsets]
            & _PREFIX_MASKS[chunk_lengths]
        )
        return np.add.reduceat(draw(values, offsets), start_offsets(chunk_counts))

    def stems(self, max_length: int) -> "Words":
        """Return the words truncated to at most `max_length` bytes."""
        return self._replace(lengths=np.minimum(self.lengths, max_length))


def split_words(texts: Sequence[str]) -> Words:
    """Tokenize the texts into lowercase words."""
    return _split_encoded([text.lower().encode() for text in texts], _WORD_BYTES)


def split_shapes(texts: Sequence[str]) -> Words:
    """Split on whitespace into word shapes: `Hello!!!` becomes `Aaa!!` and `1999` becomes `00`."""
    data, _, _, counts = _split_encoded([text.encode() for text in texts], _SHAPE_BYTES)
    keep_mask = np.ones(len(data), bool)
    keep_mask[2:] = (data[2:] != data[1:-1]) | (data[2:] != data[:-2])
    data = data[keep_mask]
    return Words(data, *_find_token_spans(data), counts)


def _split_encoded(encoded: list[bytes], translation_table: bytes) -> Words:
    data = np.frombuffer(
        b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
    )
    starts, lengths = _find_token_spans(data)
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return Words(
        data, starts, lengths, np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )


def _find_token_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_token = data != _SPACE
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    return boundaries[::2], boundaries[1::2] - boundaries[::2]

"""Whole-batch text kernels: words, hashes and shingles with NumPy.

A batch of texts is one byte array plus offsets, so every step below is a few
array operations for thousands of documents instead of a loop over words.
Batches are cut into pieces of about ``PIECE_BYTES``, which bounds memory; one
longer text is a piece by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
U64 = np.uint64
_MIX1, _MIX2 = U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)
_LONG_WORD = 256

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# After lower-casing A-Z: everything but ASCII white space.
SPACED_WORD = ~byte_class((0x09, 0x0D), (0x20, 0x20))
# After lower-casing A-Z: digits, letters and every non-ASCII character.
ALNUM_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = x ^ (x >> U64(30))
    x *= _MIX1
    x ^= x >> U64(27)
    x *= _MIX2
    x ^= x >> U64(31)
    return x


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) pieces of a string or binary column.

    Nulls count as empty. Offsets start at 0 in every piece.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    texts = pc.fill_null(texts, b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross a text's end."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    out = lengths.astype(U64) * _MIX2
    left, at, who = lengths, starts, None
    for _ in range(_LONG_WORD // 8):
        keep = np.minimum(left, 8).astype(U64)
        chunk = eights[at] << (U64(64) - keep * U64(8))
        if who is None:
            out = mix(out ^ chunk)
        else:
            out[who] = mix(out[who] ^ chunk)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return out
        who = more if who is None else who[more]
        left, at = left[more] - 8, at[more] + 8
    for i in who:  # a handful of unbroken strings
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (order matters)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out = np.zeros(n, dtype=U64)
    for k in range(size):
        out = (out ^ words[k : k + n]) * _MIX1
        out ^= out >> U64(29)
    return mix(out)


class Words:
    """The words of a piece: spans, hashes and the words' bounds per text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        self.data = LOWER[data]
        self.starts, self.ends = word_spans(self.data, offsets, is_word)
        self.hashes = word_hashes(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    runs = run_hashes(words.hashes, size)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            h = np.sort(runs[a : b - size + 1])
            yield h[np.concatenate(([True], h[1:] != h[:-1]))]
        elif b > a:
            yield mix(run_hashes(words.hashes[a:b], int(b - a)) + U64(b - a))
        else:
            yield np.zeros(0, dtype=U64)

"""Words of many texts at once, as 64-bit fingerprints computed with NumPy.

A column of texts arrives in a worker as one Arrow buffer of UTF-8 bytes.  The
functions here find the words in that buffer and fingerprint them with array
arithmetic, without making a Python string for each word.  Words consist of
the bytes that a 256-entry table marks; since UTF-8 uses no ASCII byte inside
a longer character, splitting at ASCII bytes never cuts a character.

The fingerprint of a word is ``sum(value[byte] * BASE ** position)`` modulo
2**64 with random byte values and an odd base, then mixed.  Two different words
share one with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text handled at once; array arithmetic needs about 40 times as much memory.
PIECE_BYTES = 1 << 20

_VALUES = np.random.Generator(np.random.PCG64(20160101)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_table(separators: bytes) -> np.ndarray:
    """A table that is True for the bytes of words and False for ``separators``."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


# Anything but blanks: space, tab, line feed, vertical tab, form feed, carriage return.
NON_BLANK = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit fingerprints (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``PIECE_BYTES`` together; a longer row is a run of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def word_spans(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray = NON_BLANK):
    """Starts and ends of all words in ``raw``; no word crosses the end of a row."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = table[raw]
    edge = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(edge[:] & inside[1:]), np.flatnonzero(edge & inside[:-1])
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # rows that touch without a separator
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64 for ``i`` below ``length``."""
    both = []
    for base in (int(BASE), pow(int(BASE), -1, 2**64)):
        row = np.full(max(length, 1), base, dtype=np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               scale: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Fingerprints of the given spans of ``raw``, upper-case ASCII letters taken as lower-case.

    ``scale`` holds :func:`powers` of at least the length of ``raw``.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = scale or powers(len(raw))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[_LOWER[raw]] * power[:len(raw)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(texts: pa.Array, table: np.ndarray = NON_BLANK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, word fingerprints in order, and the bounds of each row's words."""
    for first, part, own, scale in text_pieces(texts):
        starts, ends = word_spans(part, own, table)
        yield first, hash_spans(part, starts, ends, scale), np.searchsorted(starts, own)


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """For runs of rows: the first row, their bytes, the bounds of each row's bytes, and :func:`powers`."""
    raw, offsets = text_bytes(texts)
    runs = list(pieces(offsets))
    scale = powers(max((int(offsets[end] - offsets[first]) for first, end in runs), default=0))
    for first, end in runs:
        yield first, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first], scale

"""Word and shingle hashes of whole texts, computed over the bytes of an Arrow batch.

A word is a run of characters other than space, tab, newline, vertical tab, form feed
and carriage return.  Hashes have 64 bits and depend on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20  # bytes of text whose hashes are held at once; a longer text is a block of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + (1 << 16)), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES + (1 << 16):
            _powers[base] = known
    return known[:n]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about BLOCK_BYTES: ``(first, last, bytes, byte offset of each text)``.  Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] |= inside[1:-1][heads]
    ends = inside[1:-1] & ~inside[2:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[tails] |= inside[1:-1][tails]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash per range of bytes; with ``lower``, A-Z count as a-z."""
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    values *= _power(_BASE, len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """One hash per word; with ``lower``, A-Z count as a-z."""
    return range_hashes(data, starts, ends, lower)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and each text's first shingle.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    sums = np.zeros(len(words), dtype=np.uint64)
    for j in range(size):
        sums += padded[j:j + len(words)] * factors[j]
    place = np.repeat(first[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    out = sums[place]
    for i in np.flatnonzero((n > 0) & (n < size)):
        out[bounds[i]] = (words[first[i]:first[i + 1]] * factors[:n[i]]).sum() + np.uint64(n[i])
    return mix(out), bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_blocks(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes, bounds = shingle_hashes(word_hashes(data, starts, ends), first, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])

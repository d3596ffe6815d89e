"""Whole batches of texts as byte arrays, with rolling hashes that numpy computes for all at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on together up to this many bytes; a longer text is worked on alone.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240611)
#: A random number for each byte value, and an odd base and its inverse modulo 2^64.
BYTE_CODES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
BASE = np.uint64(int(_RANDOM.integers(0, 1 << 62)) * 2 + 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: ASCII capitals read as small letters.
LOWER = np.arange(256)
LOWER[65:91] += 32
WORD_BREAK_BYTES = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(value: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class Powers:
    """Powers of a number modulo 2^64, kept and extended as longer texts come."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * len(self.known)), self.base)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_POWERS, _INVERSES = Powers(BASE), Powers(INVERSE)


class RollingHash:
    """Hashes of any stretches of a byte array from one prefix sum."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _POWERS.upto(len(data)), out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Equal stretches have equal hashes wherever they lie."""
        return mixed((self.sums[end] - self.sums[start]) * _INVERSES.upto(len(self.sums))[start])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive texts, together about ``size`` bytes; null is empty.

    Text i of a slice has the bytes from offsets[i] to offsets[i + 1].
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every white-space separated word; no word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WORD_BREAK_BYTES[data]
    edge = inside[1:] & ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    edge[firsts] |= inside[firsts + 1]
    start = np.flatnonzero(edge)
    stop = inside[:-1] & ~inside[1:]
    stop[firsts[1:]] |= inside[firsts[1:]]
    return start, np.flatnonzero(stop), np.searchsorted(offsets, start, side="right") - 1


_PLACES = np.random.default_rng(61).integers(0, 1 << 64, 1 << 12, dtype=np.uint64)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hashes of words in the order of their bytes, with a random factor of its own for each place in a word.

    Unlike powers of one number, such factors leave no pattern of letters under which long words collide.
    """
    global _PLACES
    length = end - start
    while len(length) and len(_PLACES) < length.max():
        # Seeded by the length so far, so that every process has the same factors.
        _PLACES = np.concatenate([_PLACES, np.random.default_rng(len(_PLACES)).integers(0, 1 << 64, len(_PLACES), dtype=np.uint64)])
    before = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(before, length)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data[place + np.repeat(start, length)]] * _PLACES[place])])
    return mixed(sums[before + length] - sums[before] + length.astype(np.uint64))

"""Word shingles and MinHash signatures of whole Arrow batches, computed in numpy.

A word is a run of ASCII letters (case ignored), digits and non-ASCII characters; anything
else separates words. A shingle is the hash of ``width`` consecutive words; a text of fewer
words has one shingle, made of all its words, and a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 0x20
#: Lower-cases ASCII letters and turns other ASCII characters, but for digits, into spaces.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)
)
MULTIPLIER = 0x9E3779B97F4A7C15


class Folded(NamedTuple):
    """Texts of a batch in one buffer: folded, words divided by one space; text ``i`` is
    ``data[starts[i]:starts[i + 1]]`` and both begins and ends with a space."""

    data: np.ndarray
    starts: np.ndarray


def fold_texts(texts: pa.Array) -> Folded:
    """Fold a string column; nulls count as empty."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    lengths = np.diff(offsets)
    if texts.null_count:
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        lengths = np.diff(offsets)
    body = texts.buffers()[2]
    raw = bytes(memoryview(body)[offsets[0] : offsets[-1]]) if body is not None else b""
    ends = np.cumsum(lengths + 2)
    starts = np.concatenate([[0], ends])
    data = np.full(starts[-1], SPACE, np.uint8)
    inside = np.ones(len(data), bool)
    inside[starts[:-1]] = False
    inside[ends - 1] = False
    data[inside] = np.frombuffer(raw.translate(FOLD), np.uint8)
    blank = data == SPACE
    keep = ~blank
    keep[:-1] |= ~blank[1:]  # the last space before a word
    keep[ends - 1] = True
    if len(data):
        return Folded(data[keep], np.concatenate([[0], np.cumsum(keep)[ends - 1]]))
    return Folded(data, starts)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS["up"]) < n:
        size = 1 << int(n).bit_length()
        for key, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[key] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_hashes(folded: Folded, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles in order, and where each text's hashes start."""
    data, starts = folded
    texts = len(starts) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    blank = data == SPACE
    heads = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1  # first byte of each word
    tails = np.flatnonzero(~blank[:-1] & blank[1:]) + 1  # one past its last byte
    first = np.searchsorted(heads, starts)  # index of each text's first word
    words = np.diff(first)
    count = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    head = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], count)
    tail = np.minimum(head + width, np.repeat(first[1:], count)) - 1
    head, tail = heads[head], tails[tail]
    return mix((sums[tail] - sums[head]) * down[head]), begin


def text_digests(folded: Folded) -> np.ndarray:
    """One 64-bit hash of each text's whole sequence of words."""
    data, starts = folded
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    return mix((sums[starts[1:]] - sums[starts[:-1]]) * down[starts[:-1]])


@lru_cache(maxsize=4)
def _permutations(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.integers(1, 2**32, count, dtype=np.uint32) | np.uint32(1), rng.integers(0, 2**32, count, dtype=np.uint32)


def signatures(hashes: np.ndarray, begin: np.ndarray, count: int = 128, seed: int = 1) -> np.ndarray:
    """MinHash values, one row of ``count`` per text; all ones for a text without shingles."""
    out = np.full((len(begin) - 1, count), 0xFFFFFFFF, np.uint32)
    some = np.flatnonzero(np.diff(begin))
    if len(some):
        low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(zip(*_permutations(count, seed))):
            value = (low ^ b) * a
            value ^= (value >> np.uint32(15)) ^ high
            value *= a
            out[some, k] = np.minimum.reduceat(value, begin[:-1][some])
    return out

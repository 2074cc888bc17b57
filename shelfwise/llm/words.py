"""Vectorised word hashing over Arrow text batches.

Several corpus operators need a number for every word of every whole text.
``hashed_words`` works on the UTF-8 bytes of an Arrow column with a few numpy
passes, so no Python object is made per word. Texts are taken in blocks of
half a megabyte, which bounds the memory a batch needs by its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer single text is a block of its own.
BLOCK_BYTES = 500_000

#: Words are maximal runs without a blank or one of the controls tab to carriage return.
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def _byte_codes() -> np.ndarray:
    """A fixed random 64-bit code per byte; A to Z share those of a to z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, kept for blocks of the usual size."""
    if len(_powers["up"]) >= size:
        return _powers["up"][:size], _powers["down"][:size]
    made = []
    for base in (_MULTIPLIER, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if size <= 2 * BLOCK_BYTES:
        _powers["up"], _powers["down"] = made
    return made[0], made[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class HashedWords(NamedTuple):
    """Words of consecutive texts: the words of text i are ``bounds[i]:bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its values; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes, or one text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hashed_words(column: pa.Array) -> Iterator[HashedWords]:
    """Hash every word of every text, A to Z lower-cased, block by block."""
    data, bounds = text_bytes(column)
    for first, last in blocks(bounds):
        raw = data[bounds[first] : bounds[last]]
        offsets = bounds[first : last + 1] - bounds[first]
        yield HashedWords(first, *_hash_block(raw, offsets))


def _hash_block(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SEPARATORS[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _power_table(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as its only shingle; a
    text without words has none.
    """
    for block in hashed_words(column):
        spread = block.hashes
        rolling = np.zeros(max(len(spread) - width + 1, 0), np.uint64)
        for k in range(width):
            rolling = rolling * _MULTIPLIER + spread[k : k + len(rolling)]
        rolling = mix(rolling)
        for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            if end - start >= width:
                yield np.unique(rolling[start : end - width + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for value in spread[start:end]:
                    whole = mix(np.array([whole]))[0] ^ value
                yield mix(np.array([whole]))
            else:
                yield np.zeros(0, np.uint64)

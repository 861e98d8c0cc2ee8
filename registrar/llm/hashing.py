"""Vectorised 64-bit hashes of the words of many texts at once.

A polynomial hash of a stretch of bytes is the difference of two running sums,
so numpy hashes all words of a block of texts in a few passes, without making a
Python string for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
#: Bytes hashed in one pass, which bounds the memory for running sums.
BLOCK = 1 << 19
_tables: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers() -> list[np.ndarray]:
    """Random values of the bytes, and powers of the factor and of its inverse."""
    if not _tables:
        up = np.full(BLOCK + 1, _FACTOR, np.uint64)
        down = np.full(BLOCK + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _tables.extend([mix(np.arange(1, 257, dtype=np.uint64)), np.cumprod(up), np.cumprod(down)])
    return _tables


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each starts, with the end last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts start and end in their bytes, and how many each text has.

    White space separates words: space and the characters tab to carriage return.
    """
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    # A text's end also ends its last word.
    change = word[1:] != word[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    inside = word[1:] & word[:-1] & cut
    starts = np.flatnonzero((change & word[1:]) | inside)
    ends = np.flatnonzero((change & word[:-1]) | inside)
    return starts, ends, np.diff(np.searchsorted(starts, at))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``data``; spans come in order and don't overlap."""
    value, up, down = _powers()
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK, "right")))
        end = ends[last - 1]
        if end - begin > BLOCK:  # one span longer than a block
            parts = np.arange(begin, end, BLOCK)
            inner = hash_spans(data, parts, np.append(parts[1:], end))
            out[first] = mix(np.array([np.bitwise_xor.reduce(mix(inner + np.arange(len(inner), dtype=np.uint64)))]))[0]
        else:
            sums = np.zeros(end - begin + 1, np.uint64)
            np.cumsum(value[data[begin:end]] * up[: end - begin], out=sums[1:])
            a, b = starts[first:last] - begin, ends[first:last] - begin
            out[first:last] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        first = last
    return out

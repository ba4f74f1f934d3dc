"""Array views of text columns: word hashes, shingles and n-gram counts of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BLOCK = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_CHARACTER = mix64(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _CHARACTER.copy()
_LOWER[65:91] = _CHARACTER[97:123]
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2^64."""
    if not _powers or len(_powers["up"]) < n:
        up, down = np.full(2 * n, _ODD), np.full(2 * n, np.uint64(pow(int(_ODD), -1, 1 << 64)))
        up[0] = down[0] = 1
        _powers.update(up=np.multiply.accumulate(up), down=np.multiply.accumulate(down))
    return _powers["up"], _powers["down"]


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``most`` bytes of text each, or a single longer row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).cumsum()
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = True, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each document's words begin and the last's end.

    Words are runs of bytes other than those that ``breaks`` marks, by default ASCII white space. With ``lower``, A-Z
    count as a-z. A word's hash is a polynomial in its bytes, read off running
    sums over the whole buffer.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = breaks[data]
    edge = np.zeros(n + 1, bool)  # before this byte, a text begins or ends
    edge[offsets] = True
    edge[1:] |= space
    edge[:-1] |= space
    word = ~space
    starts, ends = np.flatnonzero(word & edge[:-1]), np.flatnonzero(word & edge[1:]) + 1
    value, hashes = _LOWER if lower else _CHARACTER, np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, n, _BLOCK)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        first, last = starts[a], ends[b - 1]
        up, down = _power(max(_BLOCK, last - first) + 1)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(value[data[first:last]] * up[:last - first], out=total[1:])
        hashes[a:b] = (total[ends[a:b] - first] - total[starts[a:b] - first]) * down[starts[a:b] - first]
    return mix64(hashes + np.uint64(1)), np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` word hashes; runs that cross documents are for the caller to leave out."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = (total + hashes[k:k + size]) * _ODD + _MIX
    return mix64(total)

"""Word boundaries and hashes of many texts at once, as NumPy arrays.

Texts arrive as Arrow string columns. Their bytes lie one after the other in
one buffer, so words are found and hashed for a whole block of documents with
a few array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000  # keeps a worker's arrays at some 10 MB each

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z

_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1), modulo 2**64."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts and ends; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about `limit` bytes; a longer document stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_bounds(data: np.ndarray, ends: np.ndarray, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each document.

    `apart` says for each byte value whether it separates words.

    `ends` has the first byte of every document and the end of the last one,
    counted from the start of `data`. Words never cross documents.
    """
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(apart[data], out=solid[1:-1])
    first = solid[1:] & ~solid[:-1]  # first[i]: a word starts at i; at a word's end the next value falls
    last = solid[:-1] & ~solid[1:]
    inner = ends[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    touching = inner[solid[inner] & solid[inner + 1]]
    first[touching] = last[touching] = True
    starts = np.flatnonzero(first[:-1])
    return starts, np.flatnonzero(last), np.searchsorted(starts, ends)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end) of a sequence of 64-bit codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(_CODES[data], starts, ends)


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first[k], first[k] + 1, ... (counts[k] of them) for each k in turn."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64), counts) if total else np.zeros(0, np.int64)

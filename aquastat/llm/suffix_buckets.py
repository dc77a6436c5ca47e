"""Repeated byte strings by bucket-pointer refinement of suffixes.

Suffixes start out in buckets by their first eight bytes. A bucket is then refined
by sorting its suffixes on the bucket of the suffix that starts where the compared
bytes end. Since the buckets found so far already tell strings of that length
apart, each pass doubles the length compared, and no byte is read twice. Suffixes
that are alone in their bucket drop out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aquastat.llm.shared_windows import Units, remove_repeats
from aquastat.llm.text_arrays import spread, text_buffer

LENGTH = 200
ANCHOR = 32
GRAM = 8  # bytes that fit one 64-bit number


def refined_buckets(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Bucket numbers of the strings of `length` bytes that start at each place.

    `room` says how many bytes follow from each place, itself included. Places
    with equal numbers start equal strings; -1 means that there is no other
    start, or too little room.
    """
    size, bucket = 1, data.astype(np.uint64)
    while size < min(GRAM, length):  # initial buckets: the bytes themselves
        take = min(size, length - size)
        later = np.concatenate([bucket[take:], np.zeros(take, np.uint64)])
        later &= np.uint64(2 ** (8 * take) - 1)
        bucket, size = bucket | (later << np.uint64(8 * size)), size + take
    places = np.flatnonzero(room >= size)
    keys = bucket[places]
    bucket = np.full(len(data), -1, np.int64)
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        new = np.ones(len(order), bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        number = np.cumsum(new) - 1
        several = np.bincount(number, minlength=1)[number] > 1 if len(number) else np.zeros(0, bool)
        bucket = np.full(len(data), -1, np.int64)
        bucket[places[order[several]]] = number[several]
        if size == length:
            return bucket
        shift = min(size, length - size)  # compared strings may overlap
        places = np.flatnonzero((bucket >= 0) & (room >= size + shift))
        later = bucket[places + shift]
        places, later = places[later >= 0], later[later >= 0]
        keys = (bucket[places].astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64)
        size += shift


def _solver(length: int):
    def solve(strings: pa.Array, copies: np.ndarray, windows: np.ndarray) -> np.ndarray:
        data, ends = text_buffer(strings)
        data = data[ends[0] : ends[-1]]
        sizes = np.diff(ends)
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
        starts = spread(np.cumsum(sizes) - sizes, windows)
        bucket = refined_buckets(data, room, length)[starts]
        # A string that is alone here may still occur in several documents.
        return (bucket >= 0) | (np.repeat(copies, windows) > 1)

    return solve


def remove_repeated_bytes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """All rows of `docs` without the bytes that repeated strings cover.

    Adds n_bytes (UTF-8), n_removed, n_spans (separate removed runs) and
    `kept_bytes`, what remains, in order. A byte goes if some string of `length`
    bytes that covers it also starts anywhere else in the table, in the same
    document too; matches never cross documents, and all are judged on the
    input. Cuts may fall inside a character, hence the result is binary.

    A null text counts as empty. Repeated rows repeat each other's bytes. Rows
    without an id are treated like all others. Input columns with the added
    names are replaced. An empty table gives an empty one.
    """
    return remove_repeats(
        docs, text, doc_id, Units(words=False, length=length, anchor=ANCHOR), _solver(length), ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    )

"""Best-fit packing planned on the histogram of document lengths.

How full sequences get depends only on how many pieces there are of each
length, never on which documents they are. So the plan is made from counts, of
which there are at most as many as a sequence has tokens: fill a sequence with
the longest piece left, then again and again with the longest that still fits,
and repeat that pattern as often as the counts allow. Pieces then take the
planned slots by their rank within their length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.tables import staged
from aquastat.llm.text_arrays import blocks, text_buffer
from aquastat.llm.token_ids import WordEncoder
from aquastat.operators.ordering import global_position
from aquastat.session import ship_package

CAPACITY = 4096
END_ID = 1


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that use up `counts` (length: number of pieces).

    Returns (number of sequences, [(length, pieces of it per sequence)]). Every
    pattern leaves some length with too few pieces to repeat it, so there are
    about as many patterns as lengths, however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = sorted((k for k, n in counts.items() if n), reverse=True)
    plan = []
    while lengths:
        room, pattern = capacity, []
        for length in lengths:
            if length <= room:
                times = int(min(room // length, left[length]))
                pattern.append((length, times))
                room -= times * length
                if room < lengths[-1]:
                    break
        repeats = int(min(left[length] // times for length, times in pattern))
        for length, times in pattern:
            left[length] -= repeats * times
        plan.append((repeats, pattern))
        lengths = [k for k in lengths if left[k]]
    return plan


def _slots(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The plan as runs of ranks, with ranks counted from the longest length on.

    Each run gives its first rank and the sequence and offset of that piece;
    the next pieces of the run go to the next sequences at the same offset.
    """
    order = sorted(counts, reverse=True)
    rank = dict(zip(order, np.cumsum([0] + [counts[k] for k in order]).tolist()))
    runs, sequence = [], 0
    for repeats, pattern in plan_patterns(counts, capacity):
        offset = 0
        for length, times in pattern:
            for _ in range(times):
                runs.append((rank[length], sequence, offset))
                rank[length] += repeats
                offset += length
        sequence += repeats
    runs.sort()
    return tuple(np.array([r[k] for r in runs], np.int64) for k in range(3))


def pack_lengths(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = (), capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to `pieces`, whose lengths are 1 to `capacity`.

    Pieces of one length are interchangeable; `order` (columns that tell them
    apart) fixes which of them takes which slot. An empty table stays empty.
    """
    counts = {int(n): int(c) for n, c in pieces.groupBy(length).count().collect()}  # at most `capacity` rows
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    firsts, sequences, offsets = _slots(counts, capacity)
    ranked = global_position(pieces, [F.col(length).desc(), *order], "rank")

    def place(batches):
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(firsts, rank, "right") - 1
            columns = [batch.column(c) for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences[run] + rank - firsts[run]), pa.array(offsets[run])],
                [*(c for c in batch.schema.names if c != "rank"), "sequence_id", "offset"],
            )

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and an end id. Only documents longer than
    `capacity` are cut, into pieces of `capacity` ids and a last one.
    """

    def cut(batches):
        encoder = WordEncoder.of(tokenizer)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            names, rows = batch.column("doc_id"), []
            for i, j in blocks(offsets):
                ids, before = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                for k in range(j - i):
                    own = np.append(ids[before[k] : before[k + 1]], np.uint32(END_ID)).astype("<u4")
                    rows += [
                        (i + k, at // capacity, at, min(capacity, len(own) - at), zlib.crc32(own[at : at + capacity]))
                        for at in range(0, len(own), capacity)
                    ]
            if rows:
                row, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    ship_package(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Packs all documents into as few sequences of `capacity` tokens as the plan finds.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset (place in the sequence, without gaps).

    A null or empty text is a single end id. Repeated rows are packed each time.
    A document without an id keeps the null. Other columns are not read. An
    empty table gives an empty table.
    """
    pieces = staged(token_pieces(docs, tokenizer, text, doc_id, capacity), "token_pieces")
    return pack_lengths(pieces, "length", ("doc_id", "piece", "ids_crc32"), capacity)

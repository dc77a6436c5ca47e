"""Fixed-width token matrices by best-fit-decreasing packing.

Each task encodes its documents and packs them by itself, so no text or ids
are shuffled. Pieces are placed from the longest to the shortest, each into the
sequence with the least room that still holds it. A segment tree over room sizes
finds that sequence: its leaves count the open sequences by the room they have
left, and one walk down the tree gives the smallest sufficient room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.histogram_packing import CAPACITY, END_ID
from aquastat.llm.text_arrays import blocks, text_buffer
from aquastat.llm.token_ids import WordEncoder
from aquastat.session import ship_package

# Tokens that a task packs at a time. It bounds memory, and at this size the
# few sequences of each round that stay partly empty hardly count.
ROUND_TOKENS = 8_000_000
ROWS_PER_BATCH = 256


class RoomTree:
    """How many open sequences have each amount of room left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1).bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def smallest(self, length: int) -> int | None:
        """The smallest room of at least `length` that some sequence has."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:  # up to the first right-hand neighbour that has any
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Places pieces into sequences; returns the piece numbers of each sequence."""
    tree, by_room, sequences = RoomTree(capacity), {}, []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tree.smallest(length)
        if room is None:
            room, sequence = capacity, len(sequences)
            sequences.append([])
        else:
            sequence = by_room[room].pop()
            tree.add(room, -1)
        sequences[sequence].append(piece)
        if room > length:
            by_room.setdefault(room - length, []).append(sequence)
            tree.add(room - length, 1)
    return sequences


def packed_matrices(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of `capacity` token ids that hold every document whole.

    One row per sequence:
    input_ids     `capacity` ids as little-endian 32-bit numbers; the end id fills what stays free
    position_ids  the place of each id in its segment, 16 or 32 bits wide by capacity; restarts at 0 with each segment
    n_tokens      ids in use
    cu_seqlens    where segments begin, and where the last one ends
    doc_ids       the document of each segment
    doc_starts    ids of the document that come before the segment

    A document is its ids and an end id; one longer than `capacity` is cut into
    segments that together hold all its ids, so joining them by `doc_starts`
    gives it back. A null or empty text is a single end id. Repeated rows are
    packed each time, a missing document id stays null, other columns are not
    read, and an empty table gives an empty table.
    """
    small = np.dtype("<u2" if capacity <= 1 << 16 else "<u4")

    def rows(names: list, starts: list[int], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        packed = best_fit_decreasing(lengths, capacity)
        for at in range(0, len(packed), ROWS_PER_BATCH):
            out = []
            for sequence in packed[at : at + ROWS_PER_BATCH]:
                bounds = np.concatenate([[0], np.cumsum(lengths[sequence])])
                matrix = np.full(capacity, END_ID, "<u4")
                matrix[: bounds[-1]] = np.concatenate([ids[k] for k in sequence])
                used = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths[sequence])
                places = np.concatenate([used, np.arange(capacity - bounds[-1])]).astype(small)
                out.append(
                    (matrix.tobytes(), places.tobytes(), int(bounds[-1]), bounds.tolist(), [names[k] for k in sequence], [starts[k] for k in sequence])
                )
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=pa.schema(fields))

    def pack(batches):
        encoder, names, starts, ids, waiting = WordEncoder.of(tokenizer), [], [], [], 0
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            own = batch.column("doc_id").to_pylist()
            for i, j in blocks(offsets):
                flat, before = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                for k in range(j - i):
                    document = np.append(flat[before[k] : before[k + 1]], np.uint32(END_ID))
                    for at in range(0, len(document), capacity):
                        names.append(own[i + k])
                        starts.append(at)
                        ids.append(document[at : at + capacity])
                    waiting += len(document)
                if waiting >= ROUND_TOKENS:
                    yield from rows(names, starts, ids)
                    names, starts, ids, waiting = [], [], [], 0
        if ids:
            yield from rows(names, starts, ids)

    ship_package(docs.sparkSession)
    wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = wanted.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    fields = [
        pa.field("input_ids", pa.binary()), pa.field("position_ids", pa.binary()), pa.field("n_tokens", pa.int32()),
        pa.field("cu_seqlens", pa.list_(pa.int32())), pa.field("doc_ids", pa.list_(to_arrow_type(kind))), pa.field("doc_starts", pa.list_(pa.int64())),
    ]
    return wanted.mapInArrow(
        pack,
        "input_ids binary, position_ids binary, n_tokens int, cu_seqlens array<int>, "
        f"doc_ids array<{kind.simpleString()}>, doc_starts array<long>",
    )

"""Finding long runs of text that occur more than once, anywhere in a corpus.

A window is `length` consecutive units (words or bytes) of one document. To find
windows that occur twice without listing every window, each one is filed under an
anchor: the short run of units inside it with the lowest hash. Equal windows have
equal anchors. Neighbouring windows mostly share theirs, so a document turns into
a few stretches, each with the windows of one anchor. Only stretches whose anchor
occurs elsewhere go further. If all stretches of an anchor are the same string, all their
windows occur again. The others are cut out of the texts once per different string
and handed to a `solve` function, which gets all strings of an anchor together.

An anchor that very many different stretches share would gather them in one task.
Such anchors are few, since each takes up many stretches. Their windows are filed
under themselves instead, and counted with map-side combining.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from aquastat.llm.tables import staged
from aquastat.llm.text_arrays import blocks, byte_codes, mix, range_hashes, spread, text_buffer, word_bounds, word_hashes
from aquastat.session import ship_package

# An anchor is crowded if more stretches than this, and more than this share of all, have it.
CROWD = 100_000
CROWD_SHARE = 1e-4
SLICE_BYTES = 4_000_000  # stretches that a task solves at a time

STRETCH = "doc long, start int, windows int, bucket long, digest long, alone boolean"


@dataclass(frozen=True)
class Units:
    """What a text is made of, how many units a window has, and how many an anchor has."""

    words: bool
    length: int
    anchor: int  # a power of two

    def split(self, data: np.ndarray, ends: np.ndarray):
        """Start and end byte of every unit, units before each document, and a code per unit."""
        if self.words:
            starts, stops, before = word_bounds(data, ends)
            return starts, stops, before, word_hashes(data, starts, stops)
        places = np.arange(len(data))
        return places, places + 1, ends, byte_codes(data)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, 1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def stretches(codes: np.ndarray, before: np.ndarray, units: Units, crowded: np.ndarray):
    """Document, first window, number of windows, bucket and digest of each stretch."""
    length, n = units.length, np.diff(before)
    windows = np.maximum(n - length + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams, step = codes, 1
    while step < units.anchor:
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + grams[step:]
        step *= 2
    grams = mix(grams)
    low = np.uint64(0xFFFFFFFF)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = spread(before[:-1], windows)
    anchor = (_lowest(ranked, length - units.anchor + 1)[at] & low).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start, bucket = at[first], mix(grams[anchor[first]] + np.uint64(1)).view(np.int64)
    alone = np.isin(bucket, crowded) if len(crowded) else np.zeros(len(first), bool)
    if alone.any():  # one stretch per window
        start = np.concatenate([start[~alone], spread(start[alone], count[alone])])
        bucket = np.concatenate([bucket[~alone], np.zeros(len(start) - (~alone).sum(), np.int64)])
        count = np.concatenate([count[~alone], np.ones(len(start) - (~alone).sum(), np.int64)])
        alone = np.arange(len(start)) >= (~alone).sum()
    digest = range_hashes(codes, start, start + count + length - 1).view(np.int64)
    bucket = np.where(alone, digest, bucket)
    document = np.searchsorted(before, start, "right") - 1
    return document, start - before[document], count, bucket, digest, alone


def _scan(docs: DataFrame, units: Units, crowded: np.ndarray) -> DataFrame:
    def scan(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            names = batch.column("doc").to_numpy()
            for i, j in blocks(offsets):
                _, _, before, codes = units.split(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                document, start, count, bucket, digest, alone = stretches(codes, before, units, crowded)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[i + document]), pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(bucket), pa.array(digest), pa.array(alone.astype(bool))],
                    ["doc", "start", "windows", "bucket", "digest", "alone"],
                )

    return docs.mapInArrow(scan, STRETCH)


def _counts(found: DataFrame) -> DataFrame:
    """Buckets that occur more than once; `mixed` if their stretches are not all the same string."""
    return (
        found.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1")
        .select("bucket", "n", (F.col("low") != F.col("high")).alias("mixed"))
    )


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cuts rows sorted by bucket into tables of about SLICE_BYTES that hold whole buckets."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < SLICE_BYTES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        bucket = table.column("bucket").to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        size = sum(b.nbytes for b in held) if cut else 0  # a large bucket is looked at again only after as many bytes more
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()


def repeated_windows(docs: DataFrame, units: Units, solve: Callable) -> DataFrame:
    """Where repeated windows start in each document of `docs` (doc, text).

    Returns doc and `runs`, an array of (first, last) window starts, in any
    order; documents without repeated windows are left out. Rows with the same
    `doc` must have the same text; each counts as an occurrence.

    `solve(strings, copies, windows)` gets strings as an Arrow column, how often
    each occurs and how many windows each has. It returns which windows occur
    more than once, as one boolean per window, string after string.
    """
    ship_package(docs.sparkSession)
    nobody = np.zeros(0, np.int64)
    counts = staged(_counts(_scan(docs, units, nobody)), "anchors")
    total = counts.agg(F.sum("n")).first()[0] or 0
    crowd = max(CROWD, CROWD_SHARE * total)  # so at most 1 / CROWD_SHARE anchors are crowded
    crowded = np.array([r[0] for r in counts.where(F.col("mixed") & (F.col("n") > crowd)).select("bucket").collect()], np.int64)
    found = _scan(docs, units, crowded)
    shared = found.where("not alone").join(counts, "bucket")
    if len(crowded):
        single = found.where("alone")
        shared = shared.unionByName(single.join(_counts(single), "bucket"))
    shared = staged(shared.select("doc", "start", "windows", "bucket", "digest", "mixed"), "shared_stretches")

    mixed = shared.where("mixed")
    cuts = (
        mixed.groupBy("bucket", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("at"))
        .groupBy(F.col("at.doc").alias("doc"))
        .agg(F.collect_list(F.struct("at.start", "at.windows", "bucket", "digest", "copies")).alias("cuts"))
    )

    def cut(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            lists = batch.column("cuts")
            bounds, fields = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
            start, count = (fields.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            for i, j in blocks(offsets):
                text, ends = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                starts, stops, before, _ = units.split(text, ends)
                rows = slice(bounds[i], bounds[j])
                first = start[rows] + np.repeat(before[:-1], np.diff(bounds[i : j + 1]))
                a, b = starts[first], stops[first + count[rows] + units.length - 2]
                sizes = np.concatenate([[0], np.cumsum(b - a)])
                strings = pa.Array.from_buffers(
                    pa.large_binary(), len(a), [None, pa.py_buffer(sizes), pa.py_buffer(text[spread(a, b - a)])]
                ).cast(pa.binary())
                own = fields.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [own.field(2), own.field(3), own.field(4), own.field(1), strings], ["bucket", "digest", "copies", "windows", "string"]
                )

    def search(batches):
        for table in slices(batches):
            windows = table.column("windows").to_numpy().astype(np.int64)
            again = solve(table.column("string").combine_chunks(), table.column("copies").to_numpy(), windows)
            edge = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
            ends = np.cumsum(windows)
            edge_at = np.zeros(len(again) + 1, bool)
            edge_at[edge != 0] = True
            edge_at[ends[:-1]] |= again[ends[:-1]]  # runs stop where a string ends
            begin = np.flatnonzero(edge_at[:-1] & again)
            stop = np.flatnonzero(edge_at[1:] & again)
            owner = np.searchsorted(ends, begin, "right")
            base = (ends - windows)[owner]
            yield pa.RecordBatch.from_arrays(
                [table.column(c).combine_chunks().take(pa.array(owner)) for c in ("bucket", "digest")]
                + [pa.array(begin - base, pa.int32()), pa.array(stop - base, pa.int32())],
                ["bucket", "digest", "first", "last"],
            )

    solved = (
        docs.join(cuts, "doc").dropDuplicates(["doc"]).select("text", "cuts")
        .mapInArrow(cut, "bucket long, digest long, copies long, windows int, string binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(search, "bucket long, digest long, first int, last int")
    )
    runs = shared.where("not mixed").select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")).union(
        mixed.join(solved, ["bucket", "digest"]).select("doc", F.col("start") + F.col("first"), F.col("start") + F.col("last"))
    )
    return runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def covered(runs: pa.ListArray, before: np.ndarray, length: int) -> np.ndarray:
    """Which units the windows in `runs` cover; one list per document, may be null."""
    steps = np.zeros(before[-1] + 1, np.int64)
    lists = runs.offsets.to_numpy()
    if lists[-1] > lists[0]:
        fields = runs.flatten()
        base = np.repeat(before[:-1], np.diff(lists))
        np.add.at(steps, base + fields.field(0).to_numpy(), 1)
        np.add.at(steps, base + fields.field(1).to_numpy() + length, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, text: str, doc_id: str, units: Units, solve: Callable, names: tuple[str, str, str, str]) -> DataFrame:
    """All rows of `docs` without the units that repeated windows cover.

    `names` are those of the added columns: units, removed units, separate
    removed runs, and what is kept (words joined by one space, or bytes).
    """
    carried = [c for c in docs.columns if c not in names]
    key = F.xxhash64(F.col(doc_id), F.col(text)).alias("doc")
    runs = repeated_windows(docs.select(key, F.col(text).alias("text")), units, solve)
    rows = docs.select(key, F.col(text).alias("text"), F.struct(F.lit(0).alias("-"), *[F.col(c) for c in carried if c != text]).alias("row"))

    def remove(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for i, j in blocks(offsets):
                part, ends = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                starts, stops, before, _ = units.split(part, ends)
                gone = covered(batch.column("runs").slice(i, j - i), before, units.length)
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                first[before[:-1][np.diff(before) > 0]] = gone[before[:-1][np.diff(before) > 0]]
                count = lambda flags: pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[before]), pa.int64())
                kept, sizes = _kept(part, starts, stops, before, ~gone, units.words)
                kept = pa.Array.from_buffers(pa.large_binary(), j - i, [None, pa.py_buffer(sizes), pa.py_buffer(kept)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(i, j - i), batch.column("text").slice(i, j - i),
                        pa.array(np.diff(before), pa.int64()), count(gone), count(first), kept.cast(pa.string()) if units.words else kept,
                    ],
                    ["row", "text", "n_units", "n_removed", "n_runs", "kept"],
                )

    joined = rows.join(runs, "doc", "left").select("row", "text", "runs")
    schema = StructType(
        [joined.schema["row"], joined.schema["text"], *(StructField(c, LongType()) for c in ("n_units", "n_removed", "n_runs")),
         StructField("kept", StringType() if units.words else BinaryType())]
    )
    return joined.mapInArrow(remove, schema).select(
        *[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in carried],
        *[F.col(c).alias(n) for c, n in zip(("n_units", "n_removed", "n_runs", "kept"), names)],
    )


def _kept(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, before: np.ndarray, keep: np.ndarray, words: bool):
    """Bytes of the kept units, document after document, and where each document starts."""
    left = np.concatenate([[0], np.cumsum(keep)])[before]
    if not words:
        return data[keep], left
    sizes = stops[keep] - starts[keep] + 1  # a space after every word but a document's last
    out = np.append(data, np.uint8(32))[spread(starts[keep], sizes)]
    ends = np.cumsum(sizes)
    out[ends - 1] = 32
    full = np.diff(left) > 0
    stay = np.ones(len(out), bool)
    stay[ends[left[1:][full] - 1] - 1] = False
    return out[stay], np.concatenate([[0], np.cumsum(stay)])[np.concatenate([[0], ends])[left]]

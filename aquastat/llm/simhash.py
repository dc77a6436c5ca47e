"""Near duplicates by SimHash: fingerprints joined with themselves in a binary trie.

Documents that share most of their shingles have fingerprints that differ in
few bits. Fingerprints are leaves of a binary trie, and pairs of its nodes are
followed down together: a pair adds up the bits in which its paths differ, and
ends as soon as these exceed the limit. Two fingerprints within two bits agree
in one of any three separate stretches of bits, so three tries that begin with
different stretches need only follow pairs that start at one common node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.components import connected_components
from aquastat.llm.tables import staged
from aquastat.session import ship_package

BITS = 64
SEED = 42
LIMIT = 2  # bits that linked fingerprints may differ in
STRETCH = BITS // (LIMIT + 1)  # bits that a pair agrees in at the start of one of the tries
CROWD = 100_000  # fingerprints below one pair of nodes that a task may hold; a pair with more is split
SPLIT = 6  # levels by which it is split
BLOCK_ROWS = 200_000
FRONTIER = 1_000_000  # pairs of nodes followed down at once
NODES = "turn int, depth int, low long, high long, value long"
PAIR = ["turn", "depth", "low", "high"]


def fingerprint(text: bytes, size: int = 3) -> int:
    """A bit is 1 if more than half of the text's shingles have it in their hash; without words, all are 0."""
    import xxhash

    words = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`labels` (of each item, the smallest item it is connected with) after linking a[k] with b[k]."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(further := labels[labels], labels):
            labels = further


def linked(values: np.ndarray, starts: np.ndarray, depths: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Follows pairs of trie nodes down; labels each value with the first one that it is connected with.

    A node is a range of `values`, which are sorted below it. `starts` has the
    first pairs of nodes as (start, end, start, end, differing bits); they lie
    at `depths`. Nodes of one value each are compared at once.
    """
    labels = np.arange(len(values))
    ones: dict[int, np.ndarray] = {}

    def split(level: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if level not in ones:
            ones[level] = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - level)) & np.uint64(1), dtype=np.int32)])
        return end - (ones[level][end] - ones[level][start])

    waiting = [(int(d), starts[:, depths == d]) for d in np.unique(depths)[::-1]]
    while waiting:
        level, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            waiting += [(level, part) for part in np.array_split(nodes, -(-nodes.shape[1] // FRONTIER), axis=1)]
            continue
        a, a_end, b, b_end, spent = nodes
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= limit
        labels = merge(labels, x[near], y[near])
        a, a_end, b, b_end, spent = nodes[:, ~leaves]
        if not len(a):
            continue
        a_mid, b_mid, same = split(level, a, a_end), split(level, b, b_end), a == b
        children = np.concatenate([
            [a, a_mid, b, b_mid, spent],
            [a_mid, a_end, b_mid, b_end, spent],
            [a, a_mid, b_mid, b_end, spent + 1],
            np.array([a_mid, a_end, b, b_mid, spent + 1])[:, ~same],
        ], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= limit)
        alive &= (children[0] != children[2]) | (children[1] - children[0] > 1)
        if alive.any():
            waiting.append((level + 1, children[:, alive]))
    return labels


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of sorted NODES rows, whole pairs of nodes at a time: each fingerprint with the first of its group."""

    def found(rows: np.ndarray, bounds: np.ndarray):
        turn, depth, low, high, value = rows
        values = value.astype(np.uint64)
        first, end = bounds[:-1], bounds[1:]
        # Of two different nodes, the values of the lower one come first.
        inside = (values >> (BITS - depth).astype(np.uint64)).astype(np.int64) == low
        middle = first + np.add.reduceat(inside, first)
        one = low[first] == high[first]
        spent = np.bitwise_count(low[first] ^ high[first]).astype(np.int64)
        starts = np.array([first, np.where(one, end, middle), np.where(one, first, middle), end, spent])
        some = (starts[0] < starts[1]) & (starts[2] < starts[3]) & (end - first > 1)
        labels = linked(values, starts[:, some], depth[first][some])
        joined = np.flatnonzero(labels != np.arange(len(labels)))
        back = (turn[joined] * STRETCH).astype(np.uint64)

        def straight(v):
            return np.where(back > 0, (v >> back) | (v << ((BITS - back) % BITS).astype(np.uint64)), v).astype(np.int64)

        return pa.RecordBatch.from_arrays([pa.array(straight(values[joined])), pa.array(straight(values[labels[joined]]))], ["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(np.array([c.to_numpy().astype(np.int64) for c in batch.columns]))
        n += batch.num_rows
        if n >= BLOCK_ROWS:
            rows = np.concatenate(held, axis=1)
            bounds = np.concatenate([[0], np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0)) + 1])
            if len(bounds) > 1:
                yield found(rows[:, : bounds[-1]], bounds)
            held, n = [rows[:, bounds[-1] :]], rows.shape[1] - bounds[-1]
    if n:
        rows = np.concatenate(held, axis=1)
        yield found(rows, np.concatenate([[0], np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0)) + 1, [n]]))


def _deeper(crowded: DataFrame, depth: int) -> DataFrame:
    """Deals the values below crowded pairs of nodes to the pairs of nodes SPLIT levels further down."""
    side = F.expr(f"shiftrightunsigned(value, {BITS - depth})")
    path = F.expr(f"shiftrightunsigned(value, {BITS - depth - SPLIT})")
    other = F.when(side == F.col("low"), F.col("high")).otherwise(F.col("low"))
    flips = F.array(*[F.lit(m) for m in range(1 << SPLIT) if m.bit_count() <= LIMIT])
    within = F.expr("bit_count(flip) + bit_count(low ^ high)") <= LIMIT
    end = path.bitwiseAND(F.lit((1 << SPLIT) - 1)).bitwiseXOR(F.col("flip"))
    moved = crowded.select("*", F.explode(flips).alias("flip")).where(within).select(
        "turn", "value", path.alias("own"), (F.shiftleft(other, SPLIT) + end).alias("met")
    )
    return moved.select("turn", F.lit(depth + SPLIT).alias("depth"), F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "value")


def trie_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of `prints` (print) that differ in two bits or fewer.

    Connected fingerprints get links along a tree, not one per pair. A pair of
    nodes with too many fingerprints below it for one task is split until
    none is left; only counts are looked at for that.
    """
    turned = [
        prints.select(F.lit(k).alias("turn"), (F.expr(f"(print << {k * STRETCH}) | shiftrightunsigned(print, {BITS - k * STRETCH})") if k else F.col("print")).alias("value"))
        for k in range(LIMIT + 1)
    ]
    node = F.expr(f"shiftrightunsigned(value, {BITS - STRETCH})")
    rows = turned[0].union(turned[1]).union(turned[2]).select("turn", F.lit(STRETCH).alias("depth"), node.alias("low"), node.alias("high"), "value")
    fitting, depth = None, STRETCH
    while True:
        side = F.expr(f"shiftrightunsigned(value, {BITS - depth})")
        full = rows.groupBy(PAIR).agg(F.count("*").alias("n"), (F.min(side) < F.max(side)).alias("both")).where(F.col("n") > CROWD)
        full = staged(full.select(*PAIR, (F.col("both") | (F.col("low") == F.col("high"))).alias("both")), "crowded_nodes")
        crowded = not full.isEmpty()
        fits = rows.join(full, PAIR, "left_anti") if crowded else rows
        fitting = fits if fitting is None else fitting.union(fits)
        if not crowded:
            break
        rows = staged(_deeper(rows.join(full.where("both"), PAIR, "left_semi"), depth), "split_nodes")
        depth += SPLIT
    ordered = fitting.repartition(*PAIR).sortWithinPartitions(*PAIR, "value")
    return ordered.mapInArrow(_links, "a long, b long")


def simhash_components(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 3) -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked if their fingerprints differ in two bits or fewer;
    component_id is the smallest id that can be reached over links. A null or
    blank text has the fingerprint 0 and is linked like any other. Rows
    that repeat come back as often as they occur. A row without an id is
    linked too; where no row of a component has one, component_id is null. Other
    columns play no part. An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint((t.as_py() or "").encode(), size) for t in texts], np.uint64).astype(np.int64))

    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), print_of(F.col(text)).alias("print")), "fingerprints")
    known = staged(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected_components(trie_links(known))
    members = known.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    found = staged(members.join(lowest, "root").select("print", "component_id"), "fingerprint_components")
    return prints.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

"""Near duplicates by DartMinHash signatures and banded joining.

A document is a weighted set of word shingles. Each shingle owns a region as high
as its weight, and a fixed, hashed rain of darts falls on all regions alike. Each
dart belongs to one coordinate of the signature and has an arrival time; the
earliest dart per coordinate is the signature. Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity. Only
darts up to a time that suits the document's total weight are thrown, so long
documents cost little more than reading them.

Documents whose signatures agree in a whole band are candidates. Exact copies are
folded first. In each bucket the document with the most neighbours is the centre,
and every other one is compared with it on whole texts. Where a bucket then still
holds several classes, its documents are described by how they differ from what
most of them have in common. Documents that differ little from it are linked to the
one that differs least; any other link joins documents that differ from it in the
same shingles, so joining on these finds every link that is left, without comparing
all documents of the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from aquastat.llm.components import connected_components
from aquastat.llm.tables import bundled, staged, unbundled
from aquastat.llm.text_arrays import LOWER, blocks, mix, text_buffer, word_bounds, word_hashes
from aquastat.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES = 120
ROWS = 9
# Bands are seeded draws of ROWS coordinates. Documents with a similarity of 0.8
# agree in all of them with a chance of 0.13, and in some of 64 bands almost surely.
BANDS = np.stack([np.random.default_rng(band).permutation(COORDINATES)[:ROWS] for band in range(64)])


def shingles(column: pa.Array, size: int = SHINGLE):
    """Yields, block by block, the shingle hashes of each text and their counts.

    (hashes, counts, shingles before each text). Words are compared in lower
    case (A-Z). A text of fewer than `size` words is one shingle, one without words none.
    """
    data, offsets = text_buffer(column)
    for i, j in blocks(offsets):
        text, ends = LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        starts, stops, before = word_bounds(text, ends)
        words, n = word_hashes(text, starts, stops), np.diff(before)
        owner = np.repeat(np.arange(j - i), n)
        left = np.repeat(before[1:], n) - np.arange(len(words))  # words from here to the end of the text
        whole = np.zeros(len(words) + size, np.uint64)
        whole[: len(words)] = words
        h = np.zeros(len(words), np.uint64)
        for k in range(size):
            h = h * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, whole[k : k + len(words)], np.uint64(0))
        first = np.zeros(len(words), bool)
        first[before[:-1][n > 0]] = True
        use = (left >= size) | first
        h, owner = mix(h[use]), owner[use]
        order = np.lexsort((h, owner))
        h, owner = h[order], owner[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        yield h[at], np.diff(np.append(at, len(h))), np.searchsorted(owner[at], np.arange(j - i + 1))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, before: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures (sets x coordinates) of weighted sets; a set without elements gets zeros."""
    n = len(before) - 1
    out = np.zeros((n, coordinates), np.uint64)
    owner = np.repeat(np.arange(n), np.diff(before))
    weight = np.bincount(owner, weights, n)
    # Regions are cut into slabs of height 1, each with a rain of its own.
    height = np.ceil(weights).astype(np.int64)
    slab = np.arange(height.sum()) - np.repeat(np.cumsum(height) - height, height)
    region = mix(np.repeat(elements, height) + slab.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    top, owner = np.repeat(weights, height) - slab, np.repeat(owner, height)
    until = coordinates * (np.log(coordinates) + 4) / np.maximum(weight, 1e-12)
    todo = weight > 0
    while todo.any():
        use = todo[owner]
        source, room, doc = region[use], top[use], owner[use]
        time, found, number = np.zeros(len(source)), [], 0
        while len(source):
            number += 1
            dart = mix(source + np.uint64(number * 0xA24BAED4963EE407 % 2**64))
            time = time - np.log(_uniform(dart))
            falls = time < until[doc]
            source, room, doc, time, dart = source[falls], room[falls], doc[falls], time[falls], mix(dart[falls])
            hit = _uniform(mix(dart)) < room
            found.append((doc[hit], time[hit], dart[hit]))
        doc, time, dart = (np.concatenate(c) for c in zip(*found))
        late_first = np.argsort(-time, kind="stable")
        doc, dart = doc[late_first], dart[late_first]
        out[doc, (dart % np.uint64(coordinates)).astype(np.int64)] = dart | np.uint64(1)  # the earliest is written last
        todo &= (out == 0).any(1)
        until = until * 2
    return out


def _text_key(body: Column) -> list[Column]:
    """Two independent hashes that stand for a text."""
    return [F.xxhash64(F.lit(1), body).alias("t1"), F.xxhash64(F.lit(2), body).alias("t2")]


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    ident = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"))
    return docs.select(*_text_key(body), F.xxhash64(F.col(doc_id)).alias("key"), ident.alias("ident"), body.alias("text"))


def _signature_bands(batches):
    for batch in batches:
        bands = []
        for elements, counts, before in shingles(batch.column("text")):
            signature = dart_signatures(elements, np.ones(len(elements)), before, COORDINATES)
            key = np.repeat(np.arange(len(BANDS), dtype=np.uint64)[None, :], len(signature), 0)
            for column in BANDS.T:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, column])
            full = np.diff(before) > 0
            bands += [k if f else None for k, f in zip(key.view(np.int64), full)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("t1", "t2", "key", "ident")), pa.array(bands, pa.list_(pa.int64()))],
            ["t1", "t2", "key", "ident", "bands"],
        )


def _shingle_sets(batches):
    for batch in batches:
        sets = [h[before[k] : before[k + 1]].view(np.int64) for h, _, before in shingles(batch.column("text")) for k in range(len(before) - 1)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _compared(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) with both shingle sets (sa, sb) and a `same` flag: whether these are similar enough."""
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").withColumn("same", common >= similarity * (F.size("sa") + F.size("sb") - common))


def _differences(grouped: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """How each document (group, node, root) differs from the core of its group.

    The core holds the shingles that more than half of the group's documents have.
    `differing` lists the shingles that only the document has, then those that only
    the core has, each in order of hash. `excess` is their number less what two
    similar documents may differ in for each shingle of this one.
    """
    members = grouped.join(sets, "node")
    counts = members.select("group", F.explode("shingles").alias("shingle")).groupBy("group", "shingle").agg(F.count(F.lit(1)).alias("n"))
    core = (
        counts.join(grouped.groupBy("group").agg(F.count(F.lit(1)).alias("members")), "group").where("2 * n > members")
        .groupBy("group").agg(F.collect_list("shingle").alias("core"))
    )
    none = F.array().cast("array<bigint>")
    return (
        members.join(core, "group", "left").withColumn("core", F.coalesce("core", none))
        .select(
            "group", "node", "root", F.size("shingles").alias("size"), F.size("core").alias("core_size"),
            F.array_sort(F.array_except("shingles", "core")).alias("added"), F.array_sort(F.array_except("core", "shingles")).alias("removed"),
        )
        .select(
            "group", "node", "root", "size", "core_size",
            F.size("added").alias("n_added"), F.size("removed").alias("n_removed"), F.concat("added", "removed").alias("differing"),
        )
        .withColumn("excess", F.col("n_added") + F.col("n_removed") - (1 - similarity) / (1 + similarity) * F.col("size"))
    )


def _candidates_by_difference(differences: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that connect all similar documents of a group which are of different classes.

    Sets of sizes x and y are similar if they differ in at most t * (x + y) shingles,
    with t = (1 - similarity) / (1 + similarity). Let u and v differ from the core in
    the sets U and V. They differ from each other in |U| + |V| - 2 |U & V| shingles, so
    they are similar if excess(u) + excess(v) <= 2 |U & V|.

    Let m be the document with the least excess. Documents with excess(u) <= -excess(m)
    are similar to m, and so connected. A link of any other u needs at least
    (excess(u) + excess(v)) / 2 common shingles in U and V. The first of these is then
    among so many of the first of either list that the rest can be left out. If it is
    one that only the core has, u and v have added nothing in common, and differ at
    least in all that they added and in how many more one lacks than the other.
    """
    t, slack = (1 - similarity) / (1 + similarity), 1e-6
    least = differences.groupBy("group").agg(F.min(F.struct("excess", "node")).alias("m"))
    rows = differences.join(least.select("group", F.col("m.excess").alias("least"), F.col("m.node").alias("nearest")), "group")
    total, far = F.col("n_added") + F.col("n_removed"), F.col("excess") + F.col("least") > slack
    common_u = F.greatest(F.lit(1), F.ceil((F.col("excess") - t * F.col("core_size")) / (1 + t) - slack))
    common_v = F.greatest(F.lit(1), F.ceil((F.col("excess") - F.col("least")) / 2 - slack))

    def side(documents: DataFrame, common: Column, name: str) -> DataFrame:
        first = F.slice("differing", F.lit(1), F.greatest(total - common + 1, F.lit(0)).cast("int"))
        kept = ["group", "node", "root", "size", "n_added", "n_removed", "excess"]
        shingle = F.posexplode(first).alias(f"place_{name}", f"shingle_{name}")
        return documents.select(*[F.col(c).alias(f"{c}_{name}") for c in kept], shingle)

    alike = F.expr("group_u = group_v and shingle_u = shingle_v and root_u != root_v")
    enough = F.expr("excess_u + excess_v") <= 2 * F.expr("least(n_added_u + n_removed_u, n_added_v + n_removed_v)") + slack
    apart = F.expr("n_added_u + n_added_v + abs(n_removed_u - n_removed_v)")
    possible = F.expr("place_u < n_added_u") | (apart <= t * F.expr("size_u + size_v") + slack)
    met = side(rows.where(far), common_u, "u").join(side(rows, common_v, "v"), alike & enough & possible)
    near = rows.where(~far & (F.col("node") != F.col("nearest"))).select(F.col("node").alias("node_u"), F.col("nearest").alias("node_v"))
    pairs = met.select("node_u", "node_v").union(near)
    return pairs.select(F.least("node_u", "node_v").alias("a"), F.greatest("node_u", "node_v").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """All rows of `docs` with the class of near duplicates that each belongs to.

    Adds `class_id` (smallest document id of the class), `class_size` (rows) and
    `kept` (true for the document with that id).
    Documents are linked if at least `similarity` of their distinct five-word
    shingles are shared (Jaccard, words in lower case); classes are the connected
    groups. Texts of fewer than five words are linked only if all words agree.

    Null texts count as empty; texts without words are linked only if equal. Rows
    without an id rank above all others. Rows repeated with the same id and text
    are one document, and all of them are kept or none.
    Input columns with the added names are replaced. An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    added = {"class_id", "class_size", "kept"}
    carried = [c for c in docs.columns if c not in added]
    texts = _texts(docs, text, doc_id)
    schema = StructType([*(texts.schema[c] for c in ("t1", "t2", "key", "ident")), StructField("bands", ArrayType(LongType()))])
    nodes = staged(
        texts.mapInArrow(_signature_bands, schema)
        .groupBy("t1", "t2")
        .agg(F.min(F.struct("ident", "key")).alias("best"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .select("t1", "t2", "best.*", "copies", "bands", F.monotonically_increasing_id().alias("node")),
        "distinct_texts",
    )
    buckets = nodes.where("bands is not null").select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    open_rows = staged(buckets.join(shared, "bucket"), "shared_buckets")
    neighbours = open_rows.groupBy("node").agg(F.sum("n").alias("neighbours"))
    sets = staged(
        texts.join(nodes.join(neighbours, "node").select("t1", "t2", "key", "node"), ["t1", "t2", "key"])
        .dropDuplicates(["node"]).select("node", "text")
        .mapInArrow(_shingle_sets, "node long, shingles array<long>"),
        "shingle_sets",
    )
    ranked = open_rows.join(neighbours, "node")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("neighbours", "node"))["node"].alias("centre"))
    pairs = open_rows.join(centres, "bucket").where("node != centre")
    pairs = pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    edges = staged(_compared(pairs, sets, similarity).select("a", "b", "same"), "compared_pairs").where("same").select("a", "b")
    roots = connected_components(edges)

    # Documents of buckets that still hold several classes, grouped by the largest class there.
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    labelled = open_rows.join(roots.join(sizes, "root"), "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"), F.coalesce("members", F.lit(1)).alias("members")
    )
    several = labelled.groupBy("bucket").agg(
        F.max(F.struct("members", "root"))["root"].alias("group"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    grouped = staged(labelled.join(several.where("low != high"), "bucket").select("group", "node", "root").distinct(), "mixed_groups")
    differences = staged(_differences(grouped, sets, similarity), "differences")
    candidates = _candidates_by_difference(differences, similarity)
    late = staged(_compared(candidates, sets, similarity).select("a", "b", "same"), "compared_pairs").where("same").select("a", "b")
    roots = connected_components(edges.union(late))
    members = nodes.join(roots, "node", "left").select("t1", "t2", "ident", "copies", F.coalesce("root", "node").alias("root"))
    classes = members.groupBy("root").agg(F.min(F.struct("ident", "t1", "t2")).alias("first"), F.sum("copies").alias("class_size"))
    found = members.join(classes, "root").select(
        "t1", "t2", F.col("first.ident.id").alias("class_id"), "class_size",
        ((F.col("first.t1") == F.col("t1")) & (F.col("first.t2") == F.col("t2"))).alias("leads"),
    )
    return (
        docs.select(*bundled(carried, text), F.col(doc_id).alias("id"), *_text_key(F.coalesce(F.col(text), F.lit(""))))
        .join(found, ["t1", "t2"])
        .select(*unbundled(carried, text), "class_id", "class_size", (F.col("leads") & F.col("id").eqNullSafe(F.col("class_id"))).alias("kept"))
    )

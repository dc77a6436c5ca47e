"""Validation splits with exact sizes and stable membership.

Random splits order rows by a seeded hash of their key, so membership
depends only on the seed and the rows. Sizes are exact, unlike the per-row
coin flips of randomSplit: the hash at which a part ends is found from
counts per hash prefix, and rows are then labelled by comparing their hash
with it, without a sort or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquastat.functions import row_hash
from aquastat.operators.ordering import global_position

PREFIX_STEP = 3  # hex digits added per pass: 4,096 counts for each open prefix
HASH_DIGITS = 32


def _with_total(pos: DataFrame) -> DataFrame:
    return pos.crossJoin(F.broadcast(pos.agg(F.count(F.lit(1)).alias("_n"))))


def _hash_at_ranks(keyed: DataFrame, ranks: Callable[[int], list[int]]) -> dict[int, tuple[str, int]]:
    """For each 0-based rank `ranks(n)` in the order of `_h`: the hash there and the rows below that hash.

    A prefix is taken further until it holds one hash. Only counts per prefix
    reach the driver.
    """
    found: dict[int, tuple[str, int]] = {}
    wanted: dict[int, tuple[str, int]] | None = None  # rank -> (prefix that holds it, rows below the prefix)
    digits = 0
    while wanted is None or wanted:
        rows = keyed if wanted is None else keyed.where(F.substring("_h", 1, digits).isin([p for p, _ in wanted.values()]))
        digits = min(HASH_DIGITS, digits + PREFIX_STEP)
        by_prefix = rows.groupBy(F.substring("_h", 1, digits).alias("p"))
        counts = sorted(by_prefix.agg(F.count(F.lit(1)).alias("n"), F.min("_h").alias("lo"), F.max("_h").alias("hi")).collect())
        if wanted is None:
            n = sum(r["n"] for r in counts)
            wanted = {rank: ("", 0) for rank in ranks(n) if rank < n}
        still = {}
        for rank, (prefix, below) in wanted.items():
            for r in counts:
                if not r["p"].startswith(prefix):
                    continue
                if rank < below + r["n"]:
                    if r["lo"] == r["hi"]:
                        found[rank] = (r["lo"], below)
                    else:
                        still[rank] = (r["p"], below)
                    break
                below += r["n"]
        wanted = still
    return found


def _hash_split(df: DataFrame, key: str, seed: int, parts: Callable[[int], list[tuple[str, int]]], rest: str) -> DataFrame:
    """Labels rows in hash order: `parts(n)` lists (label, rank at which the part ends), `rest` is for all others."""
    keyed = df.withColumn("_h", F.coalesce(row_hash(key, seed), F.lit("")))
    ends: list[tuple[str, int]] = []

    def ranks(n: int) -> list[int]:
        ends.extend(parts(n))
        return [end for _, end in ends]

    cuts = _hash_at_ranks(keyed, ranks)

    def label(before: Callable[[int], object]):
        out = F.lit(rest)
        for name, end in reversed(ends):
            out = F.when(before(end), name).otherwise(out)
        return out

    # A part that ends past the last row takes every row that is left.
    by_hash = label(lambda end: F.col("_h") < cuts[end][0] if end in cuts else F.lit(True))
    # Only where a key is repeated can a part end between rows of one hash; those copies are numbered.
    shared = dict(sorted({cuts[end] for _, end in ends if end in cuts and end > cuts[end][1]}))
    if not shared:
        return keyed.withColumn("split", by_hash).drop("_h")
    split = keyed.where(~F.col("_h").isin(list(shared))).withColumn("split", by_hash)
    for h, below in shared.items():
        copies = global_position(keyed.where(F.col("_h") == h), [F.xxhash64(*df.columns)], name="_pos")
        split = split.unionByName(copies.withColumn("split", label(lambda end, below=below: F.col("_pos") + below < end)).drop("_pos"))
    return split.drop("_h")


def random_split(df: DataFrame, test: float = 0.2, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Exactly ceil(test * n) rows get 'test', the rest 'train'."""
    return _hash_split(df, key, seed, lambda n: [("test", math.ceil(n * test))], "train")


def train_val_test_split(df: DataFrame, test: float = 0.1, val: float = 0.1, seed: int = 42, key: str = "row_id") -> DataFrame:
    """ceil(test n) rows 'test'; of the remaining m, ceil(val m) 'val'; the rest 'train'."""

    def parts(n: int) -> list[tuple[str, int]]:
        n_test = math.ceil(n * test)
        return [("test", n_test), ("val", n_test + math.ceil((n - n_test) * val))]

    return _hash_split(df, key, seed, parts, "train")


def temporal_split(df: DataFrame, cutoff: str, date_col: str = "obs_date") -> DataFrame:
    """'train' before the cutoff day, 'test' on or after it; undated rows left out."""
    dated = df.where(F.col(date_col).isNotNull())
    return dated.withColumn("split", F.when(F.col(date_col) < F.lit(cutoff).cast("date"), "train").otherwise("test"))


def ordered_tail_split(df: DataFrame, order: list, keep: float = 0.85, head: str = "train", tail: str = "val") -> DataFrame:
    """The first floor(keep n) rows in `order` get `head`, the rest `tail`."""
    pos = _with_total(global_position(df, order, name="_pos"))
    split = F.when(F.col("_pos") < F.floor(F.col("_n") * F.lit(keep)), head).otherwise(tail)
    return pos.withColumn("split", split).drop("_pos", "_n")


def cap_per_class(df: DataFrame, label: str, cap: int, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Exactly min(count, cap) rows of each class, drawn without replacement by seeded hash.

    The rank filter lets Spark cut each class to `cap` rows inside every map
    task before the shuffle (a window group limit), so a large class never
    travels whole to one task.
    """
    w = Window.partitionBy(label).orderBy("_h", key)
    keyed = df.withColumn("_h", row_hash(key, seed))
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= cap).drop("_h", "_r")


def rebalance_classes(df: DataFrame, label: str, minority: list[str], majority: list[str], cap: int, seed: int = 42) -> DataFrame:
    """All minority rows plus at most `cap` seeded rows of each majority class."""
    keep = df.where(F.col(label).isin(minority))
    capped = cap_per_class(df.where(F.col(label).isin(majority)), label, cap, seed)
    return keep.unionByName(capped)

"""Global order positions without a single-partition window.

A window with no partitioning, or one partitioned by station when one station
holds a large share of the lines, sends that share through one task. These
helpers range-partition on the full order key instead (the key ends in a
unique column, so a hot station is split across many tasks), number rows
within each sorted partition, and add the row counts of the partitions before
it through a broadcast of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquastat.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_position(
    df: DataFrame,
    order: list,
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds `name`, the 0-based position of each row in `order`.

    `order` must end in a unique key so that the position is the same on every
    run and partitioning. The range exchange is shared by the row-count branch
    and the main branch of the plan, so both see the same partition bounds.
    """
    cols = list(df.columns)
    shared_dir(df.sparkSession)
    # The sorted, numbered partitions are checkpointed to the shared folder:
    # the row counts and the rows then come from the same files, so the
    # partition bounds cannot differ between the two, even after a lost
    # executor forces recomputation.
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_mid", 33))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    return ranged.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias(name)
    )


def hash_order(key: str, seed: int) -> Column:
    """Seeded shuffle order: md5 of 'seed:key'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def previous_rows(positioned: DataFrame, group: str, lags: list[int], carry: list[str], pos: str = "pos") -> DataFrame:
    """Pairs each row with the rows `k` places earlier in the same group.

    `positioned` carries a global position ordered by (group, ...). For every
    k in `lags` the earlier row is found by an equi-join on position, which
    shuffles on a unique key and so stays balanced however skewed the groups.
    Output: the row's columns plus `lag` and `prev_<c>` for each carried c.
    """
    lag_values = F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag")
    shifted = positioned.select(
        F.col(group).alias("_g"), F.col(pos).alias("_p"), lag_values, *[F.col(c).alias(f"prev_{c}") for c in carry]
    ).select("_g", "lag", (F.col("_p") + F.col("lag")).alias(pos), *[f"prev_{c}" for c in carry])
    return positioned.join(shifted, on=pos).where(F.col("_g") == F.col(group)).drop("_g")

"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a number of words to deliver (its target) and a schedule: how
strongly it is drawn on at each moment of training, from 0 to 1. A schedule is a
piecewise-linear curve, so its integral up to a moment is known in closed form,
and so is the inverse: the moment by which a given share of the source's words
is due. Documents of a source are put in a seeded random order; the running
total of their words is the demand that they meet, and inverting it gives each
copy of a document its position in training. The result is range-sorted by
position.

Everything is DataFrame code. Running totals come from bucket sums plus a window
inside small buckets, so one source may hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquastat.llm.tables import WORD, bundled, unbundled

WEIGHTS = (5.0, 2.0, 1.0)
# One schedule for each weight, as (moment, strength) points: heavy sources
# fade, middling ones stay level, light ones gain towards the end of training.
SCHEDULES = (
    ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)),
)
BUDGET = 1.5
MAX_REPEATS = 2.0
BUCKETS = 4096
ADDED = ("size", "source_size", "target", "taken", "positions")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Splits `budget` times all words over the sources by weight.

    `sizes` has one row per source: source, source_size. Sources take the
    weights in turn, in code-point order with the null source last. No target
    exceeds `max_repeats` times its source; what is above goes to the others by
    weight. That is the level at which sum(min(cap, level * weight)) meets the
    budget, found by going through the sources in the order in which they fill.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("rank", place.cast("int"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") + 1))
        .withColumn("cap", max_repeats * F.col("source_size"))
        .withColumn("budget", budget * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", "rank", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def due_moment(share: Column, schedule) -> Column:
    """The moment by which `share` (0 to 1) of a schedule's whole demand is due."""
    pieces = [(t0, w0, t1 - t0, w1 - w0) for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    areas = [dt * (w0 + dw / 2) for _, w0, dt, dw in pieces]
    moment, done = F.lit(float(schedule[-1][0])), sum(areas)
    for (t0, w0, dt, dw), area in reversed(list(zip(pieces, areas))):
        done -= area
        need = F.greatest(share * sum(areas) - done, F.lit(0.0))
        # need = w0 x + dw x^2 / (2 dt), solved for the time x into this piece.
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * need * (dw / dt), F.lit(0.0)))
        moment = F.when(share * sum(areas) <= done + area, t0 + 2 * need / (w0 + root)).otherwise(moment)
    return moment


def curriculum_mix(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    weights=WEIGHTS,
    schedules=SCHEDULES,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = 17,
    buckets: int = BUCKETS,
    in_order: bool = True,
) -> DataFrame:
    """All rows of `docs` with what the mix takes from them and when.

    Adds `size` (words; a null text has none), `source_size`, `target` (words
    that the source is to deliver), `taken` (words taken from this row, repeats
    counted; the last document of a source may be taken in part, so that the
    source meets its target to the word) and `positions`: one moment from 0 to 1
    for each copy of the document, in order; empty if it is not taken. Rows are
    range-sorted by their first position, untaken ones last, unless `in_order` is
    false.

    The order of documents is a seeded hash of id and text, so reruns agree.
    A null source is a source of its own, ranked last. Repeated rows count each
    time; which of two equal rows comes first does not matter, as they are
    equal. Texts without words take part with size 0 and are never taken. Input
    columns with the added names are replaced. An empty table gives an empty one.
    """
    carried = [c for c in docs.columns if c not in ADDED]
    shuffle = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    rows = docs.select(
        *bundled(carried, text),
        F.col(source).alias("source"),
        # A key without nulls, so that the running totals and the join below share one shuffle.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("home"),
        word_count(text).alias("size"),
        shuffle.alias("turn"),
        F.pmod(F.shiftright(shuffle, 20), F.lit(buckets)).cast("int").alias("bucket"),
    )
    sums = rows.groupBy("source", "home", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("home").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, budget, max_repeats)
    targets = targets.withColumnRenamed("source", "s")
    plan = sums.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "home", "bucket", "bucket_start", "source_size", "rank", "target"
    )
    running = Window.partitionBy("home", "bucket").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("start", F.coalesce(F.sum("size").over(running), F.lit(0)))
        .join(plan, ["home", "bucket"])
        .withColumn("start", F.col("start") + F.col("bucket_start"))
        .withColumn("due", F.round("target").cast("long"))
    )
    passes = F.sequence(F.lit(0), F.lit(int(max_repeats)))
    copies = F.transform(
        passes,
        lambda p: F.struct(
            (F.col("start") + p * F.col("source_size")).alias("at"),
            F.greatest(F.least(F.col("due") - F.col("start") - p * F.col("source_size"), F.col("size")), F.lit(0)).alias("words"),
        ),
    )
    def moments_of(schedule):
        return F.transform("copies", lambda c: due_moment((c["at"] + c["words"] / 2) / F.col("target"), schedule))

    moments = [moments_of(schedule) for schedule in schedules]
    positions = moments[-1]
    for k in range(len(schedules) - 1):
        positions = F.when(F.col("rank") % len(schedules) == k, moments[k]).otherwise(positions)
    mixed = (
        placed.withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))
        .select(
            *unbundled(carried, text), "size", "source_size", "target",
            F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
            positions.alias("positions"),
        )
    )
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last()) if in_order else mixed


def training_copies(mixed: DataFrame) -> DataFrame:
    """One row for each whole copy that `curriculum_mix` takes, sorted by its position in training.

    A copy that is taken in part counts if at least half of its words are.
    Columns that the mix added are left out.
    """
    copies = F.slice("positions", F.lit(1), F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int"))
    columns = [c for c in mixed.columns if c not in ADDED]
    return mixed.select(*columns, F.explode(copies).alias("-position")).orderBy("-position").select(*columns)

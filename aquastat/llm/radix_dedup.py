"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split by successive digits of their text until each group is a
single document or has no bytes left. The first digit is the length together
with the first bytes; every later digit is the next run of bytes, each run four
times as long as the one before, so the number of passes grows with the
logarithm of the longest repeated text. Only groups that still hold two or more
documents go on to the next pass. Texts are compared byte by byte through their
digits; no digest decides equality.

Group sizes are counted with map-side combining and joined back to the
documents, so a group that holds a large share of all rows is never gathered in
one task: the join splits it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.tables import staged

FIRST_DIGIT = 64
GROWTH = 4
INT_MAX = 2**31 - 1


def radix_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """Every row of `docs` with the group of equal texts that it belongs to.

    Adds `keep_id` (largest id of the group), `group_size` (rows in the group)
    and `kept` (true for one row of each group, one that has the largest id).
    Null texts count as empty, and all empty texts are equal. Rows without an
    id rank below all others. If rows repeat with the same id and text, one of
    them is kept. Columns of `docs` that have the added names are replaced. An
    empty table gives an empty table. `keep_text=False` leaves the text out.
    """
    added = {"keep_id", "group_size", "kept"}
    carried = [c for c in docs.columns if c not in added and (keep_text or c != text)]
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    length, digit = F.octet_length(body), F.substring(body, 1, FIRST_DIGIT)
    state = docs.select(
        F.struct(*[F.col(c) for c in carried if c != text]).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text")
    ).select("*", length.alias("length"), digit.alias("digit"))
    # Group numbers are written once, so every later reader sees the same ones.
    groups = staged(
        state.groupBy("length", "digit").count().where("count > 1")
        .select("length", "digit", F.monotonically_increasing_id().alias("parent")),
        "radix_groups",
    )
    # The groups grow with the corpus, so documents always travel to them.
    step = staged(
        state.join(groups.hint("shuffle_merge"), ["length", "digit"], "left").select(
            "row",
            "id",
            *([F.col("text")] if keep_text and text in docs.columns else []),
            "parent",
            F.when(F.col("parent").isNotNull(), F.substring(body, FIRST_DIGIT + 1, INT_MAX)).alias("rest"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "radix_rows",
    )
    carry = [c for c in step.columns if c not in ("parent", "rest")]
    one = F.lit(1).cast("long")
    finished = [step.where("parent is null").select(*carry, F.col("id").alias("keep_id"), one.alias("group_size"), F.lit(True).alias("kept"))]
    state, width = step.where("parent is not null"), FIRST_DIGIT
    while not state.isEmpty():
        width *= GROWTH
        state = state.withColumn("digit", F.substring("rest", 1, width))
        groups = state.groupBy("parent", "digit").agg(
            F.count(one).alias("size"), F.max(F.struct("id", "place")).alias("best")
        )
        step = staged(
            state.join(groups, ["parent", "digit"]).select(
                *carry, "size", "best",
                F.when((F.col("size") > 1) & (F.octet_length("rest") > width), F.substring("rest", width + 1, INT_MAX)).alias("rest"),
            ),
            "radix_rows",
        )
        finished.append(
            step.where("rest is null").select(
                *carry, F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
                (F.col("place") == F.col("best.place")).alias("kept"),
            )
        )
        state = step.where("rest is not null").select(*carry, F.col("best.place").alias("parent"), "rest")
    return reduce(DataFrame.union, finished).select(
        *["text" if c == text else F.col("row")[c].alias(c) for c in carried], "keep_id", "group_size", "kept"
    ).withColumnRenamed("text", text)

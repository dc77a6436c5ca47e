"""How a corpus's filters interact: what each removes first, again, or alone, in every order.

A document that fails several filters is removed by whichever runs first, so a
filter's count says little about its worth. Here every document is reduced to
the set of filters that it fails. Documents with the same set behave alike in
every order, so a few dozen counts per part of the corpus answer for all
orders at once.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquastat.llm.tables import staged

SPACE = r"[\x20\x09-\x0D]+"
COPY = "E"  # the filter that fails later copies of a text


def text_rules(text: Column, words: Column) -> dict[str, Column]:
    """The filters that judge a document by its own text and its words.

    A: fewer than 200 words; B: fewer than half of the words are distinct; C:
    more than 3% of the characters are capitals A-Z; D: holds one of #$%&*|.
    """
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (id, text, hash, ...) whose exact text a smaller id has too.

    Only texts whose hash occurs twice are moved and compared. The side that is
    searched holds one row per text, however many copies there are.
    """
    repeated = staged(docs.groupBy("hash").count().where("count > 1").select("hash"), "repeated_hashes")
    suspects = staged(docs.join(repeated, "hash"), "repeated_texts")
    first = suspects.groupBy(F.col("hash").alias("h"), F.col("text").alias("t")).agg(F.min("id").alias("first"))
    first = staged(first, "first_copies")
    return suspects.join(first, (F.col("hash") == F.col("h")) & (F.col("text") == F.col("t")) & (F.col("first") < F.col("id")), "left_semi")


def _steps(filters: str) -> Column:
    """Every order of the filters with each of its steps: the filter's bit, and the bits of those before it."""
    bit = {f: 1 << k for k, f in enumerate(filters)}
    steps = [
        f"named_struct('filter_order', '{''.join(order)}', 'step', {k + 1}, 'own', {bit[f]}, 'before', {sum(bit[g] for g in order[:k])})"
        for order in permutations(filters)
        for k, f in enumerate(order)
    ]
    return F.expr(f"explode(array({', '.join(steps)}))")


def filter_audit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part of the corpus, order of the five filters, and step.

    kept and removed count the documents after and at that step; redundant
    those that fail its filter but went earlier; unique_fails those that fail
    no other filter; good_lost and toxic_lost the removed ones that `labels`
    (doc_id, quality, toxic) marks; shapley what the filter removes, summed
    over all orders.

    A null text counts as empty, a null part as the empty string. Rows that
    repeat in id and text count as often as they occur, and aren't copies of
    each other; a row without an id has no smaller id and no label. An id
    with several labels has each mark that one of them has. No rows give none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("text"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.xxhash64(content).alias("hash"))
    rules = text_rules(F.col("text"), F.col("words"))
    filters = "".join(rules) + COPY
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(rules.values())), F.lit(0))
    key = ["id", "hash", "part"]
    words = F.array_remove(F.split("text", SPACE), "")
    failures = rows.select("*", words.alias("words")).select(*key, bits.alias("failed"), F.lit(1).alias("n")).union(
        later_copies(rows).select(*key, F.lit(1 << filters.index(COPY)), F.lit(0))
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    documents = failures.groupBy(key).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).join(marks, "id", "left")
    count = lambda mark: F.sum(F.col("n") * F.coalesce(F.col(mark), F.lit(0)))
    sets = documents.groupBy("part", "failed").agg(F.sum("n").alias("n"), count("good").alias("good"), count("toxic").alias("toxic"))

    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda value, when: F.sum(F.when(when, F.col(value)).otherwise(0))
    orders = len(list(permutations(filters)))
    # Of a document's failed filters, each comes first in an equal share of all orders.
    share = F.when(fails, F.col("n") * F.expr(f"{orders} div bit_count(failed)")).otherwise(0)
    return (
        sets.select("*", _steps(filters).alias("s")).select("part", "failed", "n", "good", "toxic", "s.*")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", ~fails & ~earlier).alias("kept"),
            total("n", fails & ~earlier).alias("removed"),
            total("n", fails & earlier).alias("redundant"),
            total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
            total("good", fails & ~earlier).alias("good_lost"),
            total("toxic", fails & ~earlier).alias("toxic_lost"),
            F.sum(share).alias("shapley"),
        )
    )

"""Spelling variants: words one character apart, each with the common form it belongs to.

Two words differ by one character when they are equal once that character is
skipped. A word is marked with a terminator and turned until the character to
skip stands last; what comes before it is then a prefix that the other word's
rotation has too. With all rotations in order, words that share such a prefix
lie side by side, so no word is ever compared with the whole vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.tables import staged

RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"  # the terminator; no word holds it


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of letters occurs, A-Z counted as a-z. A null text has none."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0))).alias("run")).groupBy("run").count()
    return runs.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("count").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Each word (word, n) turned to every position, as prefixes to sort by.

    `skipped` rows leave out the character at that position, the others are
    the whole word. Skipping any of several equal neighbours gives the same
    shorter word; `first` marks one of them, so that it is found once.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    before, after = F.expr("left(word, at)"), F.expr("substr(word, at + 1)")
    turned = words.select("word", "n", at).select("word", "n", "at", before.alias("before"), after.alias("after"))
    whole = F.struct(F.concat("after", F.lit(END), "before").alias("prefix"), F.lit(False).alias("skipped"), F.lit(False).alias("first"))
    rest = F.struct(
        F.concat(F.expr("substr(after, 2)"), F.lit(END), "before").alias("prefix"),
        F.lit(True).alias("skipped"),
        (F.expr("left(after, 1)") != F.expr("right(before, 1)")).alias("first"),
    )
    return turned.select("word", "n", F.explode(F.when(F.col("after") == "", F.array(whole)).otherwise(F.array(whole, rest))).alias("r")).select("word", "n", "r.*")


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced character apart, both ways round: word, near, near_n.

    Words that share a prefix differ in the skipped character alone, so a
    group has no more words than the alphabet has letters, and one.
    """
    ordered = rotations(words).repartitionByRange("prefix")
    groups = ordered.groupBy("prefix").agg(F.collect_list(F.struct("word", "n", "skipped", "first")).alias("members")).where(F.size("members") > 1)
    pairs = groups.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
    replaced = F.col("a.skipped") & F.col("b.skipped") & (F.col("a.word") != F.col("b.word"))
    one_longer = (F.col("a.first") & ~F.col("b.skipped")) | (F.col("b.first") & ~F.col("a.skipped"))
    return pairs.where(replaced | one_longer).select(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def roots(forms: DataFrame, highest: int, ratio: int) -> DataFrame:
    """Follows the forms of `forms` (word, form) to the last one: word, root.

    Each form is `ratio` times as frequent as its word, which bounds the
    length of a chain by the count of the most frequent word. Every round
    doubles the distance covered.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    steps = math.log(max(highest, ratio), ratio)
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = staged(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return reached


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of at least `min_length` characters that occurs `min_count` times or more.

    n_near counts the words one character apart. form is the most frequent of
    them (of equals, the first in code-point order) where it occurs `ratio`
    times as often as the word or more, else null; root follows the forms to
    the last. Null and empty texts have no words; other columns play no part,
    and rows that repeat count as often as they occur.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could point at each other")
    words = staged(word_counts(docs, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "word_forms",
    )
    highest = found.agg(F.max("form_n")).first()[0] or 0
    chains = roots(found.where("form IS NOT NULL"), highest, ratio)
    return found.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

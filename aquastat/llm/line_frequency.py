"""Quality rules from how often lines recur across the documents of a host.

Boilerplate (menus, notices, footers) recurs in many documents of one host.
Lines are normalised and hashed, the distinct documents that hold each line are
counted per host, lines above the limit are removed, and documents that lose
most of their words are rejected. Repetition inside a document is measured too,
and documents that are too short or repeat themselves fail at once.

Everything is DataFrame code: counts use map-side combining, and the join that
marks lines splits a line that a large share of all documents hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquastat.llm.tables import WORD, bundled, row_key, unbundled

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line is boilerplate if more documents of the host hold it, however large the host is.
MAX_LINE_DOCS = 10
MIN_WORDS_LEFT = 0.5


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once per row, however often they are used later."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur twice or more.

    `windows` holds (hash, place) sorted by hash, so equal ones are neighbours.
    """
    h = lambda i: F.get(windows, i)["h"]
    twins = F.filter(windows, lambda w, i: w["h"].eqNullSafe(h(i + 1)) | w["h"].eqNullSafe(h(i - 1)))
    return F.aggregate(
        F.array_sort(F.transform(twins, lambda w: w["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, place: F.struct((a["n"] + F.least(place - a["last"], F.lit(3))).alias("n"), place.alias("last")),
        lambda a: a["n"],
    )


def repetition(docs: DataFrame, text: str) -> DataFrame:
    """One row per row of `docs`: its key and how much its text repeats itself."""
    body = F.coalesce(F.col(text), F.lit(""))
    word = lambda i: F.get("_words", i)
    last = F.size("_words") - 3
    hashes = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    docs = _once(docs, _words=F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
    docs = _once(docs, _n_words=F.size("_words").cast("long"), _hashes=hashes)
    pairs = F.transform("_hashes", lambda x, i: F.struct(x.alias("h"), i.alias("i")))
    docs = _once(docs, _twins=F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.array_sort(pairs)))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    docs = _once(docs, _lines=lines)
    return docs.withColumns(
        {
            "n_words": F.col("_n_words"),
            "word_chars": (F.char_length(body) - F.regexp_count(body, F.lit(SPACE))).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_repeated_words("_twins"), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_n_words", "_hashes", "_twins", "_lines")


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with digits and runs of white space made equal."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.trim(F.lower(line)), SPACE + "+", " "), "[0-9]+", "0"))


def line_frequency_rules(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    host: str = "source",
    max_line_docs: int = MAX_LINE_DOCS,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """All rows of `docs`, with boilerplate lines removed and a verdict.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found twice or more), base_failed, n_boilerplate_words,
    kept, and `clean_text`, the text without its boilerplate lines.

    A line is boilerplate if more than `max_line_docs` documents of its host
    hold it. The limit doesn't grow with the host, so a footer is found in a
    large host as in a small one. Documents with equal texts count as one, so a
    much copied document does not turn into boilerplate. A document is rejected
    if it has fewer than 50 words, repeats more than half of its words, or keeps
    less than `min_words_left` of its words.

    A null text has no words and fails; its clean text is null. Rows without a
    host form a host of their own. Repeated rows get the same verdict. Input
    columns with the added names are replaced. An empty table gives an empty one.
    """
    added = {
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "n_boilerplate_words", "kept", "clean_text",
    }
    carried = [c for c in docs.columns if c not in added]
    base = docs.select(
        *bundled(carried, text),
        F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"),
        *row_key(doc_id, text),
    )
    lines = base.where("text is not null").select(
        "host", "key_id", "key_text", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    ).where(F.regexp_like("line", F.lit(WORD))).select(
        "host", "key_id", "key_text", "place", _line_hash(F.col("line")).alias("line"),
        F.regexp_count("line", F.lit(WORD)).alias("words"),
    )
    spread = lines.select("host", "line", "key_text").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("docs"))
    boilerplate = spread.where(F.col("docs") > max_line_docs).select("host", "line")
    removed = (
        lines.join(boilerplate, ["host", "line"])
        .dropDuplicates(["key_id", "key_text", "place"])  # repeated rows hold the same lines
        .groupBy("key_id", "key_text")
        .agg(F.sum("words").alias("n_gone"), F.collect_set("line").alias("gone"))
    )
    left = F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("gone", _line_hash(line)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        repetition(base, "text")
        .join(removed, ["key_id", "key_text"], "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_gone", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .select(
            *unbundled(carried, text), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~failed & (F.col("n_words") - F.col("n_boilerplate_words") >= min_words_left * F.col("n_words"))).alias("kept"),
            "n_boilerplate_words",
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("clean_text"),
        )
    )

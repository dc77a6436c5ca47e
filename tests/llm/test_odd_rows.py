"""Every corpus operator accepts nulls, empty and very long texts, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

from aquastat.llm.curriculum import curriculum_mix
from aquastat.llm.dart_minhash import near_duplicates
from aquastat.llm.factorization_machine import fit_toxicity, toxicity_scores
from aquastat.llm.filter_audit import filter_audit
from aquastat.llm.histogram_packing import pack_documents
from aquastat.llm.jobs import vocabulary_file
from aquastat.llm.katz_backoff import katz_scores
from aquastat.llm.line_frequency import line_frequency_rules
from aquastat.llm.radix_dedup import radix_groups
from aquastat.llm.simhash import simhash_components
from aquastat.llm.spelling_variants import spelling_variants
from aquastat.llm.suffix_buckets import remove_repeated_bytes
from aquastat.llm.suffix_trees import remove_repeated_passages
from aquastat.llm.token_matrices import packed_matrices

# Column names that operators add or use inside; here they come with the input.
SCHEMA = (
    "doc_id long, text string, source string, row string, id int, rest string, size double, kept string, words int, "
    "doc string, runs int, node int, score string, n_words string, class_id string, keep_id string, target int"
)
LONG = " ".join(f"w{i % 977}x{i % 89}" for i in range(60_000))


def odd_rows():
    """Made-up documents, with every kind of irregular row."""
    texts = [
        (1, "one two three four five six seven", "a"), (1, "one two three four five six seven", "a"), (2, None, "a"), (3, "", None),
        (None, "no id here", "b"), (4, "   \n\t ", "b"), (5, LONG, "b"), (6, LONG, None), (6, "same id, other text", "a"), (None, None, None),
        (7, "één häuser 漢字 \x00   end", "c"),
    ]
    return [(i, t, s, *[None] * 14) if k % 2 else (i, t, s, "x", 1, "x", 1.0, "x", 1, "x", 1, 1, "x", "x", "x", "x", 1) for k, (i, t, s) in enumerate(texts)]


def toxicity(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (5, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    return toxicity_scores(docs, fit_toxicity(docs, labels))


PER_ROW = {
    "line_frequency": line_frequency_rules,
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "exact": radix_groups,
    "near": near_duplicates,
    "mix": curriculum_mix,
    "toxicity": toxicity,
}
OTHERS = {
    "katz": lambda docs: katz_scores(docs, F.lit(True)),
    "pieces": lambda docs: pack_documents(docs, vocabulary_file()),
    "fingerprints": simhash_components,
    "spelling": lambda docs: spelling_variants(docs, min_length=3, min_count=2),
    "audit": lambda docs: filter_audit(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic")), part="source"),
    "matrices": lambda docs: packed_matrices(docs, vocabulary_file()),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_comes_back_with_its_own_columns(spark, name):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    out = PER_ROW[name](docs)
    assert len(set(out.columns)) == len(out.columns)
    same = ["doc_id", "text", "source", "row", "id", "rest", "words", "doc", "runs", "node"]
    key = lambda r: tuple((v is not None, v) for v in r)
    got, given = ([tuple(r) for r in df.select(same).collect()] for df in (out, docs))
    assert sorted(got, key=key) == sorted(given, key=key)


@pytest.mark.parametrize("name", OTHERS)
def test_odd_rows_are_accepted(spark, name):
    assert OTHERS[name](spark.createDataFrame(odd_rows(), SCHEMA)).count() > 0


@pytest.mark.parametrize("name", [*PER_ROW, *OTHERS])
def test_an_empty_table_gives_an_empty_one(spark, name):
    assert (PER_ROW | OTHERS)[name](spark.createDataFrame([], SCHEMA)).count() == 0

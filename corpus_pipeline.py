"""Turns a table of raw documents into packed training sequences.

STAGES are applied in order. Every stage takes (spark, docs, tables_dir) and
returns the documents that go on; the last one returns the packed pieces. `run`
writes each stage's result before the next one reads it, so a lost executor or a
failed stage costs only that stage. An empty table gives an empty one at every
stage, and columns beyond doc_id, text and source pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.llm.curriculum import curriculum_mix, training_copies
from aquastat.llm.dart_minhash import near_duplicates
from aquastat.llm.factorization_machine import toxicity_scores
from aquastat.llm.histogram_packing import pack_documents
from aquastat.llm.jobs import toxicity_model, vocabulary_file
from aquastat.llm.radix_dedup import radix_groups
from aquastat.llm.tables import read_documents, staged


READ = ["doc_id", "text", "source"]  # the columns that the operators work on


def _set_aside(docs: DataFrame) -> DataFrame:
    """The other columns of `docs` as one, so that none is taken for a column that an operator adds."""
    return docs.select(*READ, F.struct(F.lit(0).alias("-"), *[F.col(c) for c in docs.columns if c not in READ]).alias("others"))


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*[F.col(c) if c in READ else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that are toxic rather than not.

    Null and empty texts say nothing toxic and stay; equal rows go or stay
    together. Without labels, every document stays.
    """
    return _restored(toxicity_scores(_set_aside(docs), toxicity_model(spark, tables_dir)).where("score < 0.5"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text: the one with the largest id. Null and empty texts are the same text."""
    return _restored(radix_groups(_set_aside(docs)).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates: the one with the smallest id."""
    return _restored(near_duplicates(_set_aside(docs)).where("kept"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents, some more than once, until every source meets its target, in training order.

    A null source is a source of its own. Documents without words are never taken.
    """
    return _restored(training_copies(curriculum_mix(_set_aside(docs), in_order=False)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a full sequence. A document taken twice is packed twice."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""The named corpus jobs. Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.llm.curriculum import curriculum_mix
from aquastat.llm.dart_minhash import near_duplicates
from aquastat.llm.factorization_machine import fit_toxicity, toxicity_scores
from aquastat.llm.filter_audit import filter_audit
from aquastat.llm.histogram_packing import pack_documents
from aquastat.llm.katz_backoff import katz_scores
from aquastat.llm.line_frequency import line_frequency_rules
from aquastat.llm.radix_dedup import radix_groups
from aquastat.llm.simhash import simhash_components
from aquastat.llm.suffix_buckets import remove_repeated_bytes
from aquastat.llm.suffix_trees import remove_repeated_passages
from aquastat.llm.tables import fold, read_documents
from aquastat.llm.token_matrices import packed_matrices


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what the job `name` returns."""
    return resources.files("aquastat.llm").joinpath(f"{name}.sql").read_text()


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level BPE file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules once their host's boilerplate is gone?"""
    return line_frequency_rules(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_words"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, and how many copies there are."""
    docs = read_documents(spark, tables_dir)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return radix_groups(docs.select("doc_id", "text", digest.alias("text_sha256")), keep_text=False).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a weighted, time-varying mix takes, and when."""
    return curriculum_mix(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in full training sequences."""
    return pack_documents(read_documents(spark, tables_dir), vocabulary_file())


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids, ready to be fed to a model."""
    return packed_matrices(read_documents(spark, tables_dir), vocabulary_file())


def toxicity_model(spark: SparkSession, tables_dir: str):
    """The toxicity model, fitted on labels outside the held-out fold."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet")).where(fold(F.col("doc_id"), 5) != 0)
    return fit_toxicity(read_documents(spark, tables_dir), labels)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic? One fifth of the documents is held out from training."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return toxicity_scores(docs, toxicity_model(spark, tables_dir)).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of them stays?"""
    return near_duplicates(read_documents(spark, tables_dir)).select("doc_id", "class_id", "class_size", "kept")


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have nearly equal SimHash fingerprints, directly or through others?"""
    return simhash_components(read_documents(spark, tables_dir))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each quality filter remove, depending on which filters ran before it?"""
    return filter_audit(read_documents(spark, tables_dir), spark.read.parquet(os.path.join(tables_dir, "labels.parquet")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "n_passages")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes or more that occur elsewhere."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable is each document under a language model learned from the others?

    One fifth of the documents is held out from training; these show what the
    model makes of text that it hasn't seen.
    """
    held_out = fold(F.col("doc_id"), 5) == 1
    return katz_scores(read_documents(spark, tables_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

"""Reading document tables and staging intermediate ones."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.session import new_output_dir

# A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Writes `df` to the cluster's shared folder and reads it back.

    What follows then starts from files that every executor can reach, so a
    lost executor costs only its own tasks, and values that depend on row
    order (row numbers, for example) stay as they were written.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Within this context, Python workers get their rows in Arrow batches of about `size` bytes."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def bundled(columns: list[str], text: str) -> list[Column]:
    """The columns of a row in one struct, and its text apart, so that a text nobody asks for is not moved."""
    return [F.struct(F.lit(0).alias("-"), *[F.col(c) for c in columns if c != text]).alias("row"), F.col(text).alias("text")]


def unbundled(columns: list[str], text: str) -> list[Column]:
    return [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns]


def fold(key: Column, parts: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo `parts`."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def row_key(doc_id: str, text: str) -> list[Column]:
    """Two numbers, never null, that tell rows apart by their id and text."""
    return [F.xxhash64(F.col(doc_id)).alias("key_id"), F.xxhash64(F.col(text)).alias("key_text")]

"""Cleaning, validation splits, scaling, label encoding and projections."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquastat.config import MEASUREMENTS, SEED, TARGET, TEMPORAL_CUTOFF
from aquastat.operators import splits as S
from aquastat.operators.cleaning import iqr_filter_sequential
from aquastat.operators.profile import coverage
from aquastat.operators.scaling import MinMaxScale, StandardScale
from aquastat.session import new_output_dir, shared_dir
from aquastat.sources.tables import samples
from aquastat.sources.writers import write_parquet


def random_split(spark: SparkSession, tables_dir: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """A seeded fifth of the scored lines as 'test', exact in size and stable."""
    s = samples(spark, tables_dir).where(F.col(TARGET).isNotNull()).select("row_id")
    return S.random_split(s, test, seed).select("row_id", "split")


def temporal_split(spark: SparkSession, tables_dir: str, cutoff: str = TEMPORAL_CUTOFF) -> DataFrame:
    """Dated lines: 'train' before the cutoff, 'test' on or after it."""
    s = samples(spark, tables_dir).select("row_id", "station", "obs_date")
    return S.temporal_split(s, cutoff)


def ordered_tail_split(spark: SparkSession, tables_dir: str, cutoff: str = TEMPORAL_CUTOFF, keep: float = 0.85) -> DataFrame:
    """The last 15% of pre-cutoff scored lines in station and date order become 'val'."""
    s = samples(spark, tables_dir).where(
        (F.col("obs_date") < F.lit(cutoff).cast("date")) & F.col(TARGET).isNotNull()
    ).select("row_id", "station", "obs_date")
    return S.ordered_tail_split(s, ["station", "obs_date", "row_id"], keep).select("row_id", "split")


def clean_samples(s: DataFrame, features: list[str] = MEASUREMENTS, k: float = 1.5) -> tuple[DataFrame, list[dict]]:
    """Scored lines kept by the sequential interquartile fences."""
    return iqr_filter_sequential(s.where(F.col(TARGET).isNotNull()), features, k)


def clean_and_split(s: DataFrame, seed: int = SEED) -> DataFrame:
    """Sequential fences, then the seeded 81/9/10 train / val / test split."""
    kept, _ = clean_samples(s)
    return S.train_val_test_split(kept, 0.1, 0.1, seed)


def clean_report(s: DataFrame) -> DataFrame:
    """Rows kept, lost and share kept by the sequential fences."""
    scored = s.where(F.col(TARGET).isNotNull())
    kept, _ = clean_samples(s)
    return coverage(scored, kept, "rows", "kept")


def clean_and_split_samples(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the cleaned lines partitioned by split and returns (row_id, split)."""
    out = clean_and_split(samples(spark, tables_dir))
    path = output_dir or new_output_dir(spark, "clean_and_split_samples")
    write_parquet(out.select("row_id", "split"), path, ["split"])
    return spark.read.parquet(path).select("row_id", "split")


def rebalance_classes(spark: SparkSession, tables_dir: str, region: str = "ireland", cap: int = 1000, seed: int = SEED) -> DataFrame:
    """Every Marginal and Poor line plus at most `cap` seeded lines of each other class."""
    s = samples(spark, tables_dir).where((F.col("region") == region) & F.col("category").isNotNull())
    out = S.rebalance_classes(s.select("row_id", "category"), "category", ["Marginal", "Poor"], ["Excellent", "Fair", "Good"], cap, seed)
    return out.select("row_id", "category")


def _before(s: DataFrame, cutoff: str) -> DataFrame:
    return s.where(F.col("obs_date") < F.lit(cutoff).cast("date"))


def standard_scale(spark: SparkSession, tables_dir: str, cutoff: str = TEMPORAL_CUTOFF) -> DataFrame:
    """Measurements standardised with statistics of the pre-cutoff lines only."""
    s = samples(spark, tables_dir)
    model = StandardScale(inputCols=MEASUREMENTS).fit(_before(s, cutoff))
    return model.transform(s).select("row_id", *MEASUREMENTS)


def minmax_scale(spark: SparkSession, tables_dir: str, cutoff: str = TEMPORAL_CUTOFF) -> DataFrame:
    """Score and measurements rescaled to the pre-cutoff range, with the score inverted back."""
    s = samples(spark, tables_dir)
    cols = [*MEASUREMENTS, TARGET]
    model = MinMaxScale(inputCols=cols).fit(_before(s, cutoff))
    out = model.transform(s)
    return out.select("row_id", *cols, model.inverse(TARGET, TARGET).alias("score_back"))


def encode_labels(spark: SparkSession, tables_dir: str, train_region: str = "ireland", region: str = "china") -> DataFrame:
    """Labels of one region encoded with another region's alphabetical dictionary.

    An unknown label makes the job fail rather than return rows.
    """
    s = samples(spark, tables_dir).where(F.col("category").isNotNull())
    indexer = StringIndexer(inputCol="category", outputCol="_idx", stringOrderType="alphabetAsc", handleInvalid="error")
    model = indexer.fit(s.where(F.col("region") == train_region))
    target = model.transform(s.where(F.col("region") == region).select("row_id", "category"))
    back = IndexToString(inputCol="_idx", outputCol="decoded", labels=model.labels).transform(target)
    return back.select("row_id", "category", F.col("_idx").cast("int").alias("label_index"), "decoded")


def principal_components(df: DataFrame, cols: list[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Leading unit eigenvectors of the population covariance and the eigenvalue shares.

    One aggregate returns the covariance matrix (len(cols) squared numbers);
    the eigen decomposition of that small matrix runs on the driver. Each
    vector is signed so its largest-magnitude loading is positive.
    """
    n = len(cols)
    aggs = [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i, n)]
    row = df.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :k].copy()
    for c in range(k):
        j = int(np.argmax(np.abs(comps[:, c]) >= np.abs(comps[:, c]).max() - 1e-12))
        if comps[j, c] < 0:
            comps[:, c] = -comps[:, c]
    total = vals.sum()
    shares = vals[:k] / total if total > 0 else np.zeros(k)
    return comps, shares


def pca_projection(spark: SparkSession, tables_dir: str, region: str = "ireland", k: int = 2) -> DataFrame:
    """Standardised measurements of one region projected on two principal components."""
    s = samples(spark, tables_dir).where(F.col("region") == region).dropna(subset=MEASUREMENTS)
    z = StandardScale(inputCols=MEASUREMENTS).fit(s).transform(s)
    comps, shares = principal_components(z, MEASUREMENTS, k)
    proj = [sum(F.col(m) * float(comps[i, c]) for i, m in enumerate(MEASUREMENTS)).alias(f"pc{c + 1}") for c in range(k)]
    return z.select(
        "row_id", *proj, *[F.lit(float(shares[c])).alias(f"share{c + 1}") for c in range(k)]
    )


# Classes the minority analysis embeds whole, and the classes it caps.
EMBED_MINORITY = ["Fair", "Marginal", "Poor"]
EMBED_MAJORITY = ["Excellent", "Good"]


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored lines kept, lost and share kept by the sequential interquartile fences."""
    return clean_report(samples(spark, tables_dir))

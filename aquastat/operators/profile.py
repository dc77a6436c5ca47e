"""Counts, profiles and summaries of the sample lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquastat.operators.ordering import global_position


def per_group_and_all(df: DataFrame, group: str, aggs: list, all_label: str = "all") -> DataFrame:
    """Aggregates per group plus one row over every line, in one scan (ROLLUP)."""
    out = df.rollup(group).agg(*aggs, F.grouping_id().alias("_gid"))
    return out.select(
        F.when(F.col("_gid") == 1, F.lit(all_label)).otherwise(F.col(group)).alias(group),
        *[c for c in out.columns if c not in (group, "_gid")],
    )


def dataset_profile(samples: DataFrame) -> DataFrame:
    """Lines, dated lines, date range and distinct stations per region and overall."""
    return per_group_and_all(
        samples,
        "region",
        [
            F.count(F.lit(1)).alias("n_lines"),
            F.count("obs_date").alias("n_dated"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count_distinct("station").alias("n_stations"),
        ],
    )


def target_summary(samples: DataFrame, target: str = "score") -> DataFrame:
    """Count, mean, population deviation and extremes of the target per region and overall."""
    return per_group_and_all(
        samples,
        "region",
        [
            F.count(target).alias("n"),
            F.avg(target).alias("mean"),
            F.stddev_pop(target).alias("std_pop"),
            F.min(target).alias("min"),
            F.max(target).alias("max"),
        ],
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Line count per distinct value, null included as its own row."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def class_counts(samples: DataFrame, group: str = "region", col: str = "category") -> DataFrame:
    """Lines per group and class, with the class's share of the group's lines."""
    counts = samples.groupBy(group, col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(group)))


def lines_per_station(df: DataFrame, station: str = "station") -> DataFrame:
    return df.groupBy(station).agg(F.count(F.lit(1)).alias("n"))


def station_count_summary(samples: DataFrame) -> DataFrame:
    """Number of stations and the median, mean and maximum lines per station."""
    from aquastat.operators.statistics import exact_quantiles

    counts = lines_per_station(samples).withColumn("_g", F.lit(0))
    median = exact_quantiles(counts, ["_g"], "n", {"median_lines": 0.5}).select("_g", F.col("median_lines").cast("double"))
    summary = counts.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("n").alias("mean_lines"),
        F.max("n").alias("max_lines"),
    )
    return summary.join(median, "_g").select("n_stations", "median_lines", "mean_lines", "max_lines")


def dated_scores(samples: DataFrame, target: str = "score") -> DataFrame:
    """Lines with a sampling date and a score: the points of a station's series."""
    return samples.where(F.col("obs_date").isNotNull() & F.col(target).isNotNull())


def dense_stations(samples: DataFrame, min_obs: int = 30) -> DataFrame:
    """Stations with at least min_obs dated, scored lines."""
    return lines_per_station(dated_scores(samples)).where(F.col("n") >= min_obs)


def top_stations(counts: DataFrame, k: int, count_col: str = "n") -> DataFrame:
    """The k stations with most lines, ranked; ties by station code point."""
    top = counts.orderBy(F.desc(count_col), F.asc("station")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(count_col), F.asc("station"))).alias("rank"),
        "station",
        count_col,
    )


def top_dense_stations(samples: DataFrame, k: int = 6) -> DataFrame:
    return top_stations(lines_per_station(dated_scores(samples)), k)


def station_catalog(samples: DataFrame, min_obs: int = 20, type_col: str = "raw_waterbody_type") -> DataFrame:
    """Stations with at least min_obs lines: count, first recorded type, busyness rank.

    The type is the one on the smallest row_id that has a type; the rank
    orders by line count descending, then station, and is computed without a
    single-partition window.
    """
    per_station = samples.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by(type_col, F.when(F.col(type_col).isNotNull(), F.col("row_id"))).alias("waterbody_type"),
    ).where(F.col("n_lines") >= min_obs)
    ranked = global_position(per_station, [F.desc("n_lines"), F.asc("station")], name="_pos")
    return ranked.select("station", "n_lines", "waterbody_type", (F.col("_pos") + 1).alias("rank"))


def station_timeline(samples: DataFrame) -> DataFrame:
    """Dated lines numbered 1, 2, ... within their station by day, then row_id."""
    dated = samples.where(F.col("obs_date").isNotNull()).select("row_id", "station", "obs_date")
    pos = global_position(dated, ["station", "obs_date", "row_id"])
    first = pos.groupBy("station").agg(F.min("pos").alias("_first"), F.count(F.lit(1)).alias("n_station"))
    return pos.join(first, "station").select(
        "row_id", "station", "obs_date", (F.col("pos") - F.col("_first") + 1).alias("seq"), "n_station"
    )


def coverage(total: DataFrame, kept: DataFrame, level: str, kept_name: str = "located") -> DataFrame:
    """Rows kept, lost and share kept, given the full and the kept rows."""
    t = total.agg(F.count(F.lit(1)).alias("total"))
    k = kept.agg(F.count(F.lit(1)).alias(kept_name))
    return t.crossJoin(k).select(
        F.lit(level).alias("level"),
        "total",
        kept_name,
        (F.col("total") - F.col(kept_name)).alias("lost"),
        F.try_divide(F.col(kept_name), F.col("total")).alias("share"),
    )

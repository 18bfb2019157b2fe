"""Profiles of bar and feature tables: medians, histograms, joint densities, correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, value: Column, key: str = "symbol") -> DataFrame:
    """Per-key bar count and exact interpolated median (mean of the middle pair for even counts)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.median(value).alias("median_range"))


def approx_median(df: DataFrame, value: Column, key: str = "symbol", accuracy: int = 10000) -> DataFrame:
    """Per-key count and an approximate median from a bounded-memory quantile sketch.

    ``percentile_approx`` returns an actual value whose rank is within n/accuracy
    of the middle, and merges partial sketches before the shuffle, so a very
    long series never needs its values in one place.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx(value, 0.5, accuracy).alias("median_range"))


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin over [lo, hi]; the maximum falls in the last bin."""
    width = (hi - lo) / F.lit(bins)
    return F.least(F.floor((x - lo) / width) + 1, F.lit(bins)).cast("int")


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    """A zero range is widened by 0.5 on each side."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50, key: str = "symbol") -> DataFrame:
    """Per-key histogram with ``bins`` equal-width bins over [min, max], empty bins kept.

    One exchange on ``key``: the range comes from a window over the key, the
    bin counts aggregate without re-shuffling (the partitioning already
    clusters the key), and the empty bins are filled from a per-key map of at
    most ``bins`` entries.  Rows with a NULL value are ignored.
    """
    w = Window.partitionBy(key)
    x = F.col(value)
    d = df.where(x.isNotNull()).select(key, x.alias("_x"))
    lo, hi = _widened(F.min("_x").over(w), F.max("_x").over(w))
    d = d.select(key, "_x", lo.alias("_lo"), hi.alias("_hi"))
    d = d.withColumn("bin", _bin(F.col("_x"), F.col("_lo"), F.col("_hi"), bins))
    counts = d.groupBy(key, "bin").agg(F.count(F.lit(1)).alias("_c"), F.first("_lo").alias("_lo"),
                                       F.first("_hi").alias("_hi"))
    per_key = counts.groupBy(key).agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
                                      F.map_from_entries(F.collect_list(F.struct("bin", "_c"))).alias("_m"))
    grid = per_key.select(key, "_lo", "_hi", "_m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return grid.select(
        key, F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("count"))


def pairwise_density(df: DataFrame, columns: list[str], bins: int = 10, key: str = "symbol") -> DataFrame:
    """Joint bin counts of every unordered column pair per key (non-empty cells only).

    Each column is binned over the key's own range; the pairs are unpivoted
    with ``stack`` and counted in one aggregation that reuses the key's
    partitioning.
    """
    w = Window.partitionBy(key)
    binned = []
    for c in columns:
        lo, hi = _widened(F.min(c).over(w), F.max(c).over(w))
        binned.append(_bin(F.col(c), lo, hi, bins).alias(f"_b_{c}"))
    d = df.select(key, *binned)
    pairs = list(combinations(columns, 2))
    stack = ", ".join(f"'{x}', '{y}', _b_{x}, _b_{y}" for x, y in pairs)
    long = d.select(key, F.expr(f"stack({len(pairs)}, {stack}) as (x, y, x_bin, y_bin)"))
    return long.groupBy(key, "x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("count")) \
        .select(key, "x", "y", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "count")


def pearson(x: str, y: str) -> Column:
    """Sample covariance over the product of sample deviations; NULL for a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair (diagonal included), long format.

    All pairs come from one aggregation pass; each unordered pair is computed
    once and emitted in both orders, so the matrix is exactly symmetric.
    """
    both = [c for c in columns]
    rows = df.where(F.lit(True))
    pairs = [(a, b) for i, a in enumerate(both) for b in both[i:]]
    aggs = [pearson(a, b).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)]
    one = rows.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(f"'{a}', '{b}', _c{i}")
        if a != b:
            entries.append(f"'{b}', '{a}', _c{i}")
    return one.select(F.expr(f"stack({len(entries)}, {', '.join(entries)}) as (x, y, corr)"))


def target_correlations(df: DataFrame, features: list[str], targets: list[str]) -> DataFrame:
    """Pearson correlation of each feature with each target, one row per feature."""
    aggs = [pearson(f, t).alias(f"_c_{i}_{j}") for i, f in enumerate(features) for j, t in enumerate(targets)]
    one = df.agg(*aggs)
    cols = ", ".join([f"'{f}', " + ", ".join(f"_c_{i}_{j}" for j in range(len(targets)))
                      for i, f in enumerate(features)])
    names = ", ".join(f"corr_{t}" for t in targets)
    return one.select(F.expr(f"stack({len(features)}, {cols}) as (feature, {names})"))

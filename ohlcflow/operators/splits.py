"""Seeded, partitioning-independent splits and folds with exact sizes.

Each row gets a 64-bit hash of its key and a seed, so membership is a pure
function of (key, seed): it does not depend on partitioning, input order or
cluster size.  Exact sizes ("ceil(0.2 n) test rows", "fold sizes differ by at
most one") need the rank of a row in hash order.  A global ``row_number`` would
put the whole table in one task, so the rank cut-offs are found by radix
selection instead: each pass counts rows per 16-bit slice of the hash (one
grouped count, partially aggregated), the driver reads at most 65,536 bucket
counts and narrows to the bucket holding each wanted rank, and four passes at
most pin the exact row.  Usually the first pass already ends it.  Rows then
compare their (hash, key) tuple with the cut-offs - a plain projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHIFTS = (48, 32, 16, 0)


def seeded_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _order_struct(h: str, ties: list[str]) -> Column:
    return F.struct(F.col(h).alias("h"), *[F.col(t).cast("string").alias(f"t{i}") for i, t in enumerate(ties)])


def rank_cutoffs(df: DataFrame, h: str, ties: list[str], wanted: dict, group: str | None = None) -> dict:
    """Order tuples of the rows at the wanted 1-based ranks, per group.

    ``wanted`` maps a group value (``None`` when ungrouped) to a list of ranks.
    The result maps (group, rank) to the tuple ``(h, tie_1, ...)`` of that row
    in (hash, ties) order; rank 0 maps to ``None`` (nothing selected).
    """
    keyed = df.select(F.lit(None).alias("_g") if group is None else F.col(group).alias("_g"),
                      F.col(h).alias("_h"), _order_struct(h, ties).alias("_o"))
    result: dict = {}
    # open targets: (group, rank) -> (prefix or None, residual rank)
    open_: dict = {}
    for g, ranks in wanted.items():
        for r in ranks:
            if r <= 0:
                result[(g, r)] = None
            else:
                open_[(g, r)] = (None, r)
    prev_shift = None
    for shift in _SHIFTS:
        if not open_:
            break
        prefixes = {(g, p) for (g, _), (p, _) in open_.items()}
        cond = F.lit(False)
        for g, p in prefixes:
            gc = F.col("_g").isNull() if g is None else (F.col("_g") == F.lit(g))
            pc = F.lit(True) if p is None else (F.shiftright("_h", prev_shift) == F.lit(p))
            cond = cond | (gc & pc)
        buckets = (keyed.where(cond)
                   .groupBy("_g", F.shiftright("_h", shift).alias("_b"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.max("_o").alias("_max"))
                   .collect())
        by_prefix: dict = {}
        for row in buckets:
            p = None if prev_shift is None else (row["_b"] >> (prev_shift - shift))
            by_prefix.setdefault((row["_g"], p), []).append(row)
        still: dict = {}
        for (g, r), (p, resid) in open_.items():
            rows = sorted(by_prefix.get((g, p), []), key=lambda x: x["_b"])
            cum = 0
            for row in rows:
                if cum + row["_n"] >= resid:
                    inside = resid - cum
                    if inside == row["_n"]:
                        result[(g, r)] = tuple(row["_max"])
                    elif shift == 0:
                        result[(g, r)] = _resolve_ties(keyed, g, row["_b"], inside)
                    else:
                        still[(g, r)] = (row["_b"], inside)
                    break
                cum += row["_n"]
            else:
                raise ValueError(f"rank {r} exceeds the row count of group {g!r}")
        open_ = still
        prev_shift = shift
    return result


def _resolve_ties(keyed: DataFrame, g, hval: int, inside: int) -> tuple:
    """Rows sharing one full 64-bit hash (a collision): order them by the key."""
    gc = F.col("_g").isNull() if g is None else (F.col("_g") == F.lit(g))
    rows = keyed.where(gc & (F.col("_h") == F.lit(hval))).select("_o").collect()
    ordered = sorted(tuple(r["_o"]) for r in rows)
    return ordered[inside - 1]


def _le(o: Column, cutoff: tuple | None) -> Column:
    if cutoff is None:
        return F.lit(False)
    lit = F.struct(F.lit(cutoff[0]).cast("bigint").alias("h"),
                   *[F.lit(v).cast("string").alias(f"t{i}") for i, v in enumerate(cutoff[1:])])
    return o <= lit


def test_count(n: int, fraction: float) -> int:
    return int(math.ceil(fraction * n - 1e-9))


def random_split(df: DataFrame, key: list[str], test: float = 0.2, seed: int = 42, out: str = "split") -> DataFrame:
    """'test' for exactly ceil(test * n) rows chosen by seeded hash order, 'train' otherwise."""
    d = df.withColumn("_h", seeded_hash(seed, *key))
    n = d.count()
    k = test_count(n, test)
    cut = rank_cutoffs(d, "_h", key, {None: [k]})[(None, k)]
    return d.withColumn(out, F.when(_le(_order_struct("_h", key), cut), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_h")


def stratified_test_counts(class_counts: dict, test: float) -> dict:
    """Per-class test counts summing to ceil(test * n), each within 1 of test * n_c."""
    n = sum(class_counts.values())
    total = test_count(n, test)
    base = {c: int(math.floor(test * m + 1e-9)) for c, m in class_counts.items()}
    extra = total - sum(base.values())
    by_frac = sorted(class_counts, key=lambda c: (-(test * class_counts[c] - base[c]), str(c)))
    for c in by_frac[:max(extra, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: list[str], label: str, test: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Hold-out keeping class proportions: each class contributes its own exact share."""
    d = df.withColumn("_h", seeded_hash(seed, *key))
    counts = {r[label]: r["n"] for r in d.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    ks = stratified_test_counts(counts, test)
    cuts = rank_cutoffs(d, "_h", key, {c: [k] for c, k in ks.items()}, group=label)
    o = _order_struct("_h", key)
    cond = F.lit(False)
    for c, k in ks.items():
        cond = cond | ((F.col(label) == F.lit(c)) & _le(o, cuts[(c, k)]))
    return d.withColumn(out, F.when(cond, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def fold_sizes(n: int, k: int) -> list[int]:
    q, rem = divmod(n, k)
    return [q + 1 if i < rem else q for i in range(k)]


def kfold(df: DataFrame, key: list[str], k: int = 5, seed: int = 42, out: str = "fold",
          label: str | None = None) -> DataFrame:
    """Seeded shuffled fold ids 0..k-1 with sizes differing by at most one.

    With ``label`` the folds are stratified: each class is cut into k folds of
    its own, so every fold keeps the class proportions.
    """
    d = df.withColumn("_h", seeded_hash(seed, *key))
    if label is None:
        counts = {None: d.count()}
    else:
        counts = {r[label]: r["n"] for r in d.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {}
    for g, n in counts.items():
        sizes = fold_sizes(n, k)
        wanted[g] = [sum(sizes[:i + 1]) for i in range(k - 1)]
    cuts = rank_cutoffs(d, "_h", key, wanted, group=label)
    o = _order_struct("_h", key)
    fold = F.lit(0)
    for g, ranks in wanted.items():
        in_g = F.lit(True) if g is None else (F.col(label) == F.lit(g))
        for r in ranks:
            c = cuts[(g, r)]
            past = ~_le(o, c) if c is not None else F.lit(True)
            fold = fold + F.when(in_g & past, 1).otherwise(0)
    return d.withColumn(out, fold.cast("int")).drop("_h")


def time_holdout(df: DataFrame, test: float = 0.2, key: str = "symbol", order: str = "ts",
                 out: str = "split") -> DataFrame:
    """Per symbol, the last ceil(test * n) rows by time are 'test', the rest 'train'."""
    w = Window.partitionBy(key)
    newest = Window.partitionBy(key).orderBy(F.col(order).desc())
    n = F.count(F.lit(1)).over(w)
    k = F.ceil(n * F.lit(test) - F.lit(1e-9))
    return df.withColumn(out, F.when(F.row_number().over(newest) <= k, F.lit("test")).otherwise(F.lit("train")))


def walk_forward_folds(df: DataFrame, k: int = 5, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Expanding-window folds per symbol: b = floor(n / (k + 1)); test block f (1..k) holds
    positions n - (k + 1 - f) * b .. n - (k - f) * b - 1; leading rows get NULL."""
    w = Window.partitionBy(key).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    d = df.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn("_n", n)
    b = F.floor(F.col("_n") / (k + 1))
    start = F.col("_n") - k * b
    fold = F.when((b > 0) & (F.col("position") >= start),
                  F.floor((F.col("position") - start) / b) + 1)
    return d.withColumn("test_fold", fold.cast("int")).drop("_n")

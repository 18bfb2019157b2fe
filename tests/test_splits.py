import math

import pytest
from pyspark.sql import functions as F

from ohlcflow.operators import splits


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.range(0, 5003).select(F.concat(F.lit("S"), (F.col("id") % 7).cast("string")).alias("symbol"),
                                       F.col("id").alias("ts"), (F.col("id") % 3 == 0).cast("int").alias("label"))


def test_random_split_exact_and_stable(keyed):
    a = splits.random_split(keyed, ["symbol", "ts"], 0.2, 42)
    n_test = a.where("split = 'test'").count()
    assert n_test == math.ceil(0.2 * 5003)
    b = splits.random_split(keyed.repartition(13).orderBy(F.rand(1)), ["symbol", "ts"], 0.2, 42)
    x = a.select("symbol", "ts", F.col("split").alias("x"))
    y = b.select("symbol", "ts", F.col("split").alias("y"))
    assert x.join(y, ["symbol", "ts"]).where("x <> y").count() == 0


def test_stratified_split_keeps_proportions(keyed):
    s = splits.stratified_split(keyed, ["symbol", "ts"], "label", 0.2, 42)
    total = s.where("split = 'test'").count()
    assert total == math.ceil(0.2 * 5003)
    for r in s.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) < 1


def test_kfold_sizes(keyed):
    f = splits.kfold(keyed, ["symbol", "ts"], 5, 42)
    sizes = sorted(r["count"] for r in f.groupBy("fold").count().collect())
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 5003


def test_rank_cutoffs_with_hash_collisions(spark):
    # a deliberately coarse hash: many rows share each value, forcing every radix level and tie handling
    df = spark.range(0, 997).select(F.col("id").cast("string").alias("k"), (F.col("id") % 5).alias("h"))
    cuts = splits.rank_cutoffs(df, "h", ["k"], {None: [1, 200, 201, 500, 997]})
    rows = sorted((r["h"], str(r["k"])) for r in df.collect())
    for r in (1, 200, 201, 500, 997):
        assert tuple(cuts[(None, r)]) == rows[r - 1]


def test_stratified_counts_rule():
    ks = splits.stratified_test_counts({0: 661, 1: 694}, 0.2)
    assert sum(ks.values()) == math.ceil(0.2 * 1355)
    assert all(abs(ks[c] - 0.2 * n) < 1 for c, n in {0: 661, 1: 694}.items())


def test_walk_forward_folds(spark):
    df = spark.range(0, 20).select(F.lit("A").alias("symbol"), F.col("id").alias("ts"))
    out = splits.walk_forward_folds(df).orderBy("ts").collect()
    # n = 20, b = 3, first test position 5
    assert [r["test_fold"] for r in out[:5]] == [None] * 5
    assert [r["test_fold"] for r in out[5:]] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 5, 5, 5]

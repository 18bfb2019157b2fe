import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ohlcflow.operators.profile import equal_width_histogram, pairwise_density
from ohlcflow.operators.series import bar_gaps, count_at_or_before, newest_bars, slices_ending_at, with_positions

T0 = dt.datetime(2024, 1, 1)


def test_count_at_or_before_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    bars = []
    for sym in ("AAA", "BBB"):
        t = T0 + dt.timedelta(hours=int(rng.integers(0, 5)))
        for _ in range(60):
            bars.append((sym, t, 1.0))
            t += dt.timedelta(hours=int(rng.integers(1, 4)))
    # a bar off the hour
    bars.append(("AAA", T0 + dt.timedelta(hours=400, minutes=30), 1.0))
    bdf = spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, close double")
    reqs = [(i, sym, T0 + dt.timedelta(minutes=int(m))) for i, (sym, m) in enumerate(
        zip(rng.choice(["AAA", "BBB", "ZZZ"], 200), rng.integers(-600, 14000, 200)))]
    rdf = spark.createDataFrame(reqs, "request_id long, symbol string, as_of timestamp_ntz")
    got = {r["request_id"]: r["n_before"] for r in count_at_or_before(bdf, rdf, "as_of").collect()}
    for i, sym, at in reqs:
        assert got[i] == sum(1 for s, t, _ in bars if s == sym and t <= at), (i, sym, at)


def test_slices_return_the_newest_positions(spark):
    bars = [("A", T0 + dt.timedelta(hours=i), float(i)) for i in range(10)]
    b = with_positions(spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, close double"))
    anchors = spark.createDataFrame([("A", 7), ("A", 2), ("A", 0)], "symbol string, n_before int")
    got = sorted((r["n_before"], r["rank"], r["close"]) for r in slices_ending_at(b, anchors, 3).collect())
    assert got == [(2, 1, 1.0), (2, 2, 0.0), (7, 1, 6.0), (7, 2, 5.0), (7, 3, 4.0)]


def test_newest_bars_and_gaps(spark):
    hours = [0, 1, 2, 5, 6, 20]
    bars = [("A", T0 + dt.timedelta(hours=h), 1.0) for h in hours]
    df = spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, close double")
    assert [r["recency"] for r in newest_bars(df, 2).orderBy("recency").collect()] == [1, 2]
    gaps = sorted((r["gap_start"], r["missing_hours"]) for r in bar_gaps(df).collect())
    assert gaps == [(T0 + dt.timedelta(hours=3), 2), (T0 + dt.timedelta(hours=7), 13)]


def test_histogram_constant_and_empty_bins(spark):
    df = spark.createDataFrame([("A", 2.0)] * 4 + [("B", 0.0), ("B", 10.0)], "symbol string, v double")
    h = {(r["symbol"], r["bin"]): r for r in equal_width_histogram(df, "v", 5).collect()}
    assert h[("A", 3)]["count"] == 4 and h[("A", 1)]["lower"] == 1.5 and h[("A", 5)]["upper"] == 2.5
    assert h[("B", 5)]["count"] == 1 and h[("B", 1)]["count"] == 1 and h[("B", 3)]["count"] == 0
    assert sum(r["count"] for k, r in h.items() if k[0] == "B") == 2


def test_pairwise_density_counts_sum_to_rows(spark):
    rng = np.random.default_rng(1)
    rows = [("A", *map(float, rng.normal(size=4))) for _ in range(50)]
    df = spark.createDataFrame(rows, "symbol string, close double, volume double, high double, low double")
    out = pairwise_density(df, ["close", "volume", "high", "low"], 10)
    per_pair = {(r["x"], r["y"]): r["s"] for r in out.groupBy("x", "y").agg(F.sum("count").alias("s")).collect()}
    assert len(per_pair) == 6 and set(per_pair.values()) == {50}

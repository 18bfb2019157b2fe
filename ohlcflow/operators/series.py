"""Slicing bar series by position and by point in time.

Row positions are per symbol (0 for the earliest bar).  Top-k per symbol uses
``row_number() <= k`` so Spark inserts a per-partition group limit before the
shuffle.  Point-in-time lookups ("the bars at or before as_of") become
equi-joins on (symbol, hour) against a dense hour index, never a range join:
each request touches O(1) index rows plus the k bars it returns, however hot
its symbol is, and AQE splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.functions.columns import hour_floor, seconds_between, series_window
from ohlcflow.schema import BAR_COLUMNS

def _hour():
    return F.expr("INTERVAL 1 HOUR")


def newest_bars(bars: DataFrame, n: int = 100, key: str = "symbol", order: str = "ts",
                out: str = "recency") -> DataFrame:
    """The n bars with the greatest time per symbol; ``recency`` 1 is the newest."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return bars.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def oldest_bars(bars: DataFrame, n: int = 5, key: str = "symbol", order: str = "ts",
                out: str = "position") -> DataFrame:
    """The n earliest bars per symbol; ``position`` 1 is the earliest."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return bars.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def bar_gaps(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Missing hours between consecutive bars more than one hour apart."""
    nxt = F.lead(order).over(series_window(key, order))
    g = bars.select(key, F.col(order).alias("_t"), nxt.alias("_next")) \
        .where(F.col("_next") > F.col("_t") + _hour())
    start = F.col("_t") + _hour()
    end = F.col("_next") - _hour()
    secs = seconds_between(start, end)
    return g.select(key, start.alias("gap_start"), end.alias("gap_end"),
                    (F.floor(secs / 3600) + 1).cast("bigint").alias("missing_hours"))


def with_positions(bars: DataFrame, key: str = "symbol", order: str = "ts", out: str = "pos") -> DataFrame:
    return bars.withColumn(out, F.row_number().over(series_window(key, order)) - 1)


def count_at_or_before(bars: DataFrame, requests: DataFrame, at: str, key: str = "symbol",
                       order: str = "ts", out: str = "n_before") -> DataFrame:
    """For every request row, the number of its symbol's bars with time <= ``at``.

    Requests for the same symbol and time share one count.

    ``n_before`` is also the position just after the newest such bar, so the
    bars at or before ``at`` are exactly positions 0 .. n_before - 1.  Built as

    * a dense hour index per symbol, from its first bar's hour to one hour past
      its last, holding the count of bars strictly before each hour;
    * plus the bars inside the request's own hour with time <= ``at``.

    Requests outside a symbol's span are clamped to its first or last hour;
    requests for unknown symbols get 0.
    """
    hour = hour_floor(order)
    per_hour = bars.groupBy(key, hour.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    span = per_hour.groupBy(key).agg(F.min("_h").alias("_h0"), F.max("_h").alias("_h1"))
    dense = span.select(key, "_h0", "_h1", F.explode(
        F.sequence("_h0", F.col("_h1") + _hour(), _hour())).alias("_h"))
    dense = dense.join(per_hour, [key, "_h"], "left").select(
        key, "_h", "_h0", "_h1",
        (F.coalesce(F.sum(F.coalesce("_n", F.lit(0))).over(
            Window.partitionBy(key).orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).alias("_before"))
    bounds = span.select(key, F.col("_h0").alias("_lo"), (F.col("_h1") + _hour()).alias("_hi"))
    req_hour = hour_floor(at)
    r = requests.join(bounds, key, "left") \
        .withColumn("_rh", F.least(F.greatest(req_hour, F.col("_lo")), F.col("_hi")))
    d = dense.select(F.col(key).alias("_dk"), "_h", "_before")
    r = r.join(d, (F.col(key) == F.col("_dk")) & (F.col("_rh") == F.col("_h")), "left").drop("_dk", "_h")
    in_hour = bars.select(F.col(key).alias("_k"), hour.alias("_bh"), F.col(order).alias("_bt"))
    same = r.select(key, "_rh", at).distinct().join(
        in_hour, (F.col(key) == F.col("_k")) & (F.col("_rh") == F.col("_bh")) & (F.col("_bt") <= F.col(at)),
        "inner").groupBy(key, at).agg(F.count(F.lit(1)).alias("_same"))
    return (r.join(same, [key, at], "left")
            .withColumn(out, (F.coalesce("_before", F.lit(0)) + F.coalesce("_same", F.lit(0))).cast("int"))
            .drop("_lo", "_hi", "_rh", "_before", "_same"))


def slices_ending_at(bars_pos: DataFrame, anchors: DataFrame, n: int, key: str = "symbol",
                     end: str = "n_before", pos: str = "pos", rank: str = "rank") -> DataFrame:
    """For each anchor row, its symbol's bars at positions ``end - n`` .. ``end - 1``.

    ``rank`` 1 is the newest bar of the slice.  The anchor is exploded into at
    most n wanted positions and equi-joined on (symbol, position): each anchor
    reads exactly the bars it returns.
    """
    wanted = anchors.where(F.col(end) > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.least(F.lit(n), F.col(end)))).alias(rank))
    wanted = wanted.withColumn("_want", F.col(end) - F.col(rank))
    b = bars_pos.select(F.col(key).alias("_bk"), F.col(pos).alias("_bp"),
                        *[c for c in bars_pos.columns if c not in (key, pos)])
    return wanted.join(b, (F.col(key) == F.col("_bk")) & (F.col("_want") == F.col("_bp")), "inner") \
        .drop("_bk", "_bp", "_want")

"""Data-quality audits of the two bar sources: fetch landing latency and candle/bar agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.columns import seconds_between
from ohlcflow.plans.bars import load_bars
from ohlcflow.sources.klines import classify_payloads, closed_candles
from ohlcflow.sources.tables import read_table

PRICES = ["open", "high", "low", "close", "volume"]


def fetch_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: landed records, fetches landed more than once, unusable payloads, landing delay.

    Delay is landed_at - fetched_at in seconds.  Quantiles come from a
    mergeable sketch (``percentile_approx``) and every statistic is a grouped
    aggregate that combines map-side, so neither a hot symbol nor a fetch
    landed many times ever gathers its records in one place.
    """
    f = classify_payloads(read_table(spark, data_dir, "kline_fetches"))
    delay = seconds_between("fetched_at", "landed_at")
    f = f.select("symbol", "fetch_id", "_reason", delay.alias("delay_s"))
    records = f.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("_reason").isNotNull()).cast("bigint").alias("unusable_records"),
        F.avg((F.col("delay_s") > 3600).cast("double")).alias("late_share"),
        F.percentile_approx("delay_s", 0.5, 10000).alias("delay_p50_s"),
        F.percentile_approx("delay_s", 0.95, 10000).alias("delay_p95_s"),
        F.max("delay_s").alias("delay_max_s"))
    fetches = f.groupBy("symbol", "fetch_id").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("symbol").agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("relanded_fetches"))
    return records.join(fetches, "symbol").select(
        "symbol", "records", "relanded_fetches", "unusable_records", "late_share",
        "delay_p50_s", "delay_p95_s", "delay_max_s")


def candle_bar_agreement(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Per symbol, exchange candles against bar-file bars over the candles' time span.

    Both sides are already hash-partitioned on (symbol, ts) by their own
    de-duplication, so the full outer join needs no further exchange of the
    bar table.  ``missing_in_bars``: closed candles whose hour has no valid
    bar; ``missing_in_candles``: bars inside the candle span with no candle;
    ``mismatched``: hours present in both with any price or volume differing
    beyond ``rel_tol``.
    """
    c = closed_candles(read_table(spark, data_dir, "kline_fetches")).select(
        "symbol", "ts", *[F.col(p).alias(f"c_{p}") for p in PRICES])
    b = load_bars(spark, data_dir).select("symbol", "ts", *[F.col(p).alias(f"b_{p}") for p in PRICES])
    span = c.groupBy("symbol").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    j = c.join(b, ["symbol", "ts"], "full_outer").join(span, "symbol", "inner") \
        .where(F.col("ts").between(F.col("_lo"), F.col("_hi")))
    differ = F.lit(False)
    for p in PRICES:
        x, y = F.col(f"c_{p}"), F.col(f"b_{p}")
        differ = differ | (F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y), F.lit(1.0)))
    has_c, has_b = F.col("c_close").isNotNull(), F.col("b_close").isNotNull()
    return j.groupBy("symbol").agg(
        F.count_if(has_c).cast("bigint").alias("candles"),
        F.count_if(has_b).cast("bigint").alias("bars"),
        F.count_if(has_c & has_b & ~differ).cast("bigint").alias("matched"),
        F.count_if(has_c & ~has_b).cast("bigint").alias("missing_in_bars"),
        F.count_if(has_b & ~has_c).cast("bigint").alias("missing_in_candles"),
        F.count_if(has_c & has_b & differ).cast("bigint").alias("mismatched"))

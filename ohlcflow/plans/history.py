"""Jobs over the whole bar history: gaps filled from exchange candles, and which instruments move together."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.operators.correlation import pairwise_correlations
from ohlcflow.plans.bars import CLEAN_BARS_SQL, load_bars
from ohlcflow.plans.klines import DECODED_CANDLES_SQL
from ohlcflow.session import output_dir
from ohlcflow.sources.klines import candle_rows
from ohlcflow.sources.store import materialize
from ohlcflow.sources.tables import read_table

VALUES = ["open", "high", "low", "close", "volume"]


def agreed_candles(fetches: DataFrame) -> DataFrame:
    """Closed candles with all five values, on which all records that carry them agree."""
    sums = [f(v).alias(f"{name}_{v}") for v in VALUES for name, f in (("least", F.min), ("most", F.max), ("count", F.count))]
    found = candle_rows(fetches).groupBy("symbol", "ts").agg(F.count("*").alias("copies"), *sums)
    for v in VALUES:
        found = found.where((F.col(f"least_{v}") == F.col(f"most_{v}")) & (F.col(f"count_{v}") == F.col("copies")) & ~F.isnan(f"most_{v}"))
    return found.select("symbol", "ts", *(F.col(f"least_{v}").alias(v) for v in VALUES))


def fill_gaps(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """All bars as they are, and a candle for every hour without a bar that has one."""
    files, exchange = bars.withColumn("source", F.lit("file")), candles.withColumn("source", F.lit("exchange"))
    missing = exchange.join(bars.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    return files.unionByName(missing).select("symbol", "ts", *VALUES, "source")


def complete_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one history from both sources: bars of the files, their missing hours from the exchange.

    ``source`` says where a bar comes from.  Hours that neither source has stay missing, as do
    hours for which the exchange reported different values.
    """
    filled = fill_gaps(load_bars(spark, data_dir), agreed_candles(read_table(spark, data_dir, "kline_fetches")))
    return materialize(filled, output_dir(spark, data_dir, "complete_bars", uuid4().hex))


def hourly_returns(bars: DataFrame) -> DataFrame:
    """Change of close since exactly one hour earlier, where there is one."""
    before = Window.partitionBy("symbol").orderBy("ts")
    change = F.when(F.lag("ts").over(before) == F.col("ts") - F.expr("INTERVAL 1 HOUR"), F.try_divide("close", F.lag("close").over(before)) - 1)
    found = bars.select("symbol", "ts", change.alias("change"))
    return found.where(F.col("change").isNotNull() & ~F.isnan("change") & (F.abs("change") < float("inf")))


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly returns between every two instruments over their common hours."""
    found = pairwise_correlations(hourly_returns(load_bars(spark, data_dir)), "symbol", "ts", "change")
    return found.withColumnsRenamed({"series_a": "symbol_a", "series_b": "symbol_b"})


# Reference SQL (DuckDB).
SYMBOL_CORRELATIONS_SQL = """
WITH bars AS (""" + CLEAN_BARS_SQL + """),
changes AS (
  SELECT b.symbol, b.ts, b.close / a.close - 1 AS change
  FROM bars b JOIN bars a ON a.symbol = b.symbol AND a.ts = b.ts - INTERVAL 1 HOUR
  WHERE a.close <> 0 AND isfinite(b.close / a.close)
)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(x.change) < max(x.change) AND min(y.change) < max(y.change) THEN corr(x.change, y.change) END AS corr
FROM changes x JOIN changes y ON x.ts = y.ts AND x.symbol < y.symbol
GROUP BY ALL HAVING count(*) >= 2
"""

COMPLETE_BAR_HISTORY_SQL = """
WITH bars AS (""" + CLEAN_BARS_SQL + """),
candles AS (""" + DECODED_CANDLES_SQL + """)
SELECT symbol, ts, open, high, low, close, volume, 'file' AS source FROM bars
UNION ALL
SELECT symbol, ts, open, high, low, close, volume, 'exchange' FROM candles c
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = c.symbol AND b.ts = c.ts)
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

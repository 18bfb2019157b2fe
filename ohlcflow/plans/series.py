"""Series slicing jobs: newest and earliest bars, point-in-time history, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators import series
from ohlcflow.plans.bars import CLEAN_BARS_SQL, load_bars
from ohlcflow.schema import BAR_COLUMNS
from ohlcflow.session import output_dir
from ohlcflow.sources.store import materialize
from ohlcflow.sources.tables import read_table


def latest_bar_table(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest n bars of every symbol, recency 1 for the newest."""
    return series.newest_bars(load_bars(spark, data_dir), n).select(*BAR_COLUMNS, F.col("recency").cast("int"))


def first_bar_table(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The earliest n bars of every symbol, position 1 for the earliest."""
    return series.oldest_bars(load_bars(spark, data_dir), n).select(*BAR_COLUMNS, F.col("position").cast("int"))


def gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hours inside each symbol's series."""
    return series.bar_gaps(load_bars(spark, data_dir))


def positioned_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with their series position, written once to the work folder.

    Point-in-time jobs read the bars several times (hour index, same-hour
    bars, slices); reading the stored table keeps the cleaning plan from
    running once per use and cuts the lineage.
    """
    return materialize(series.with_positions(load_bars(spark, data_dir)),
                       output_dir(spark, data_dir, "bars_positioned"))


def request_history(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """For each request with an as-of time, the newest n bars of its symbol at or before it."""
    bars = positioned_bars(spark, data_dir)
    req = read_table(spark, data_dir, "forecast_requests").where(F.col("as_of").isNotNull()) \
        .select("request_id", "symbol", "as_of")
    anchored = series.count_at_or_before(bars, req, "as_of")
    sl = series.slices_ending_at(bars, anchored, n)
    return sl.select("request_id", "symbol", "as_of", F.col("rank").cast("int"), "ts",
                     "open", "high", "low", "close", "volume")


# Reference SQL (DuckDB).
LATEST_BARS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL})
SELECT symbol, ts, open, high, low, close, volume, recency::INT AS recency FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency FROM bars)
WHERE recency <= 100
"""

FIRST_BARS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL})
SELECT symbol, ts, open, high, low, close, volume, position::INT AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS position FROM bars)
WHERE position <= 5
"""

BAR_GAPS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
n AS (SELECT symbol, ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS nxt FROM bars)
SELECT symbol, ts + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       (floor(epoch(nxt - ts) / 3600) - 1)::BIGINT AS missing_hours
FROM n WHERE nxt > ts + INTERVAL 1 HOUR
"""

TRAILING_HISTORY_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
r AS (SELECT request_id, symbol, as_of FROM forecast_requests WHERE as_of IS NOT NULL),
j AS (
  SELECT r.request_id, r.symbol, r.as_of, b.ts, b.open, b.high, b.low, b.close, b.volume,
         row_number() OVER (PARTITION BY r.request_id ORDER BY b.ts DESC) AS rank
  FROM r JOIN bars b ON b.symbol = r.symbol AND b.ts <= r.as_of
)
SELECT request_id, symbol, as_of, rank::INT AS rank, ts, open, high, low, close, volume FROM j WHERE rank <= 25
"""

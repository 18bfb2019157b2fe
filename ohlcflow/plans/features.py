"""Feature jobs: each per-bar feature family, and the written feature tables."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.columns import series_window
from ohlcflow.functions.ewm import Ewm, span_alpha, with_ewm
from ohlcflow.operators import features as feat
from ohlcflow.plans.bars import CLEAN_BARS_SQL, load_bars
from ohlcflow.schema import CAUSAL_TABLE_COLUMNS, FEATURE_TABLE_COLUMNS
from ohlcflow.session import output_dir
from ohlcflow.sources.store import write_manifest, write_table


def bar_shape_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bar change, range, relative range, high/low ratio and price interaction."""
    return feat.with_bar_shape(load_bars(spark, data_dir)).select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "price_change", "close_open_diff",
        "vol_1h", "volatility", "high_low_ratio", "price_volatility_interaction")


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each bar time and their cyclical encodings."""
    return feat.with_calendar(load_bars(spark, data_dir)).select(
        "symbol", "ts", "hour", "dayofweek", "day", "hour_sin", "hour_cos", "day_sin", "day_cos")


def rolling_close_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bar rolling mean and sample deviation of close per symbol."""
    return feat.with_rolling_close_stats(load_bars(spark, data_dir)).select(
        "symbol", "ts", "close", "rolling_mean_close", "rolling_std_close")


def rolling_close_extrema_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-bar rolling max and min of close per symbol."""
    return feat.with_rolling_close_extrema(load_bars(spark, data_dir)).select(
        "symbol", "ts", "close", "rolling_max_6h", "rolling_min_6h")


def rolling_range_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-bar rolling mean, deviation, max and min of the bar range per symbol."""
    return feat.with_rolling_range_stats(load_bars(spark, data_dir)).select(
        "symbol", "ts", "vol_1h", "vol_mean_6h", "vol_std_6h", "vol_max_6h", "vol_min_6h")


def lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous bar's close and volume per symbol."""
    return feat.with_lags(load_bars(spark, data_dir)).select(
        "symbol", "ts", "close_lag_1", "volume_lag_1")


def next_bar_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels per bar: next close, its direction and the next-bar return."""
    return feat.with_next_bar_targets(load_bars(spark, data_dir)).select(
        "symbol", "ts", "close", "target_close", F.col("target_movement").cast("int"), "return_1h")


def forward_return_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-bar statistics of next-bar returns (look one bar ahead; kept for compatibility)."""
    return feat.with_forward_return_stats(load_bars(spark, data_dir)).select(
        "symbol", "ts", "return_1h", "return_mean_6h", "return_std_6h")


def trailing_return_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causal six-bar statistics of the returns ending at each bar."""
    return feat.with_trailing_return_stats(load_bars(spark, data_dir)).select(
        "symbol", "ts", "return_prev", "return_mean_6h", "return_std_6h")


def volatility_regime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each bar's next range is above the symbol's median next range."""
    return feat.with_volatility_regime(load_bars(spark, data_dir)).select(
        "symbol", "ts", "vol_1h_next", "median", F.col("vol_regime").cast("int"))


def bollinger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar Bollinger bands at two population deviations."""
    return feat.with_bollinger(load_bars(spark, data_dir)).select(
        "symbol", "ts", "close", "bb_high", "bb_low")


def _ewm_table(spark: SparkSession, data_dir: str, specs: list[Ewm]) -> DataFrame:
    bars = feat.with_position(load_bars(spark, data_dir))
    return with_ewm(bars, specs).select("symbol", "ts", "close", *[s.out for s in specs])


def ema_adjusted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted exponential averages of close, spans 10 and 30."""
    return _ewm_table(spark, data_dir, [Ewm("ema_10", "close", span_alpha(10), True),
                                        Ewm("ema_30", "close", span_alpha(30), True)])


def ema_recursive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive exponential averages of close seeded by the first close, spans 10 and 30."""
    return _ewm_table(spark, data_dir, [Ewm("ema_rec_10", "close", span_alpha(10), False),
                                        Ewm("ema_rec_30", "close", span_alpha(30), False)])


def macd_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line: recursive 12-span minus 26-span average of close."""
    bars = feat.with_position(load_bars(spark, data_dir))
    return feat.with_indicators(bars, ema_spans=()).select("symbol", "ts", "close", "macd")


def rsi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar relative strength index of close."""
    bars = feat.with_position(load_bars(spark, data_dir))
    return feat.with_indicators(bars, ema_spans=()).select("symbol", "ts", "close", "rsi")


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the full feature frame, before incomplete rows are dropped."""
    frame = feat.feature_frame(load_bars(spark, data_dir))
    cols = frame.columns
    counts = frame.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.select(F.expr(f"stack({len(cols)}, {stack}) as (column, nulls)"), F.col("_rows").alias("rows")) \
        .select("column", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint"))


def feature_table_path(spark: SparkSession, data_dir: str, causal: bool) -> str:
    """A new folder on every call, so a table that is still being read is never replaced."""
    return output_dir(spark, data_dir, "features", "causal" if causal else "standard", uuid4().hex)


def write_feature_table(spark: SparkSession, data_dir: str, causal: bool = False,
                        out: str | None = None, fmt: str = "parquet") -> str:
    """Build the feature table from the raw bar rows and write it at ``out``.

    A manifest next to the table records the column list and whether the
    features are causal, so training and scoring jobs can refuse a table built
    with look-ahead.
    """
    out = out or feature_table_path(spark, data_dir, causal)
    table = feat.build_features(load_bars(spark, data_dir), causal=causal)
    write_table(table, out, fmt)
    write_manifest(spark, out + "_manifest", {
        "causal": causal,
        "columns": CAUSAL_TABLE_COLUMNS if causal else FEATURE_TABLE_COLUMNS,
        "format": fmt,
    })
    return out


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: raw bar rows -> written standard feature table (34 derived columns), re-read."""
    out = write_feature_table(spark, data_dir, causal=False)
    return spark.read.parquet(out).select(*FEATURE_TABLE_COLUMNS)


def prepare_causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: the causal, unlabelled feature table, newest bar included, re-read."""
    out = write_feature_table(spark, data_dir, causal=True)
    return spark.read.parquet(out).select(*CAUSAL_TABLE_COLUMNS)


def feature_rows(spark: SparkSession, data_dir: str, causal: bool = False) -> DataFrame:
    """The feature table as a lazy plan (not written)."""
    return feat.build_features(load_bars(spark, data_dir), causal=causal)


def stored_feature_rows(spark: SparkSession, data_dir: str, causal: bool = False) -> DataFrame:
    """The feature table written to the work folder and re-read.

    Multi-pass consumers (exact splits, model fits) read the stored table, so
    the window plan runs once.
    """
    return spark.read.parquet(write_feature_table(spark, data_dir, causal=causal))


def labelled_causal_rows(spark: SparkSession, data_dir: str, until: datetime | None = None) -> DataFrame:
    """Causal features with next-bar labels and that bar's time; each symbol's last bar left out.

    The labels come from the same window pass: the causal features never
    look ahead, the labels are the only forward-looking columns.  Bars after ``until`` are as if
    they had not happened yet.
    """
    bars = load_bars(spark, data_dir)
    if until is not None:
        bars = bars.where(F.col("ts") <= F.lit(until).cast("timestamp_ntz"))
    frame = feat.feature_frame(bars, causal=True)
    w = series_window()
    labelled = frame.select("*", F.lead("close", 1).over(w).alias("target_close"), F.lead("ts", 1).over(w).alias("target_ts"))
    labelled = labelled.withColumn(
        "target_movement", F.when(F.col("target_close") > F.col("close"), 1).otherwise(0))
    return feat.drop_incomplete(labelled)


# Reference SQL (DuckDB).  FEATURE_FRAME_SQL derives every column with plain
# window aggregates and list_reduce recurrences over the whole history, an
# independent formulation of the blocked window sums used above.
FEATURE_FRAME_SQL = r"""
WITH bars AS (""" + CLEAN_BARS_SQL + r"""),
b1 AS (
  SELECT *, row_number() OVER w - 1 AS pos,
         close - lag(close) OVER w AS diff, lead(close) OVER w AS nxt, lag(close) OVER w AS prv,
         lead(high - low) OVER w AS vol_1h_next
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), b2 AS (
  SELECT *, coalesce(greatest(diff, 0.0), 0.0) AS gain, coalesce(greatest(-diff, 0.0), 0.0) AS loss,
         CASE WHEN close <> 0 THEN nxt / close - 1 END AS return_1h,
         CASE WHEN prv <> 0 THEN close / prv - 1 END AS return_prev
  FROM b1
), e AS (
  SELECT *,
    list_reduce(list(close) OVER wu, lambda acc, x: acc * (1 - 2.0 / 11) + x) AS s10,
    list_reduce(list(close) OVER wu, lambda acc, x: acc * (1 - 2.0 / 31) + x) AS s30,
    list_reduce(list(close) OVER wu, lambda acc, x: acc * (1 - 2.0 / 11) + x * (2.0 / 11)) AS rec10,
    list_reduce(list(close) OVER wu, lambda acc, x: acc * (1 - 2.0 / 31) + x * (2.0 / 31)) AS rec30,
    list_reduce(list(close) OVER wu, lambda acc, x: acc * (1 - 2.0 / 13) + x * (2.0 / 13)) AS rec12,
    list_reduce(list(close) OVER wu, lambda acc, x: acc * (1 - 2.0 / 27) + x * (2.0 / 27)) AS rec26,
    list_reduce(list(gain) OVER wu, lambda acc, x: acc * (13.0 / 14) + x / 14.0) AS avg_gain,
    list_reduce(list(loss) OVER wu, lambda acc, x: acc * (13.0 / 14) + x / 14.0) AS avg_loss
  FROM b2 WINDOW wu AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, open, high, low, close, volume,
  close - open AS price_change,
  CASE WHEN open <> 0 THEN (high - low) / open END AS volatility,
  CASE WHEN low <> 0 THEN high / low END AS high_low_ratio,
  close - open AS close_open_diff,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS rolling_mean_close,
  CASE WHEN count(close) OVER w5 = 5 THEN stddev_samp(close) OVER w5 END AS rolling_std_close,
  CASE WHEN count(close) OVER w6 = 6 THEN max(close) OVER w6 END AS rolling_max_6h,
  CASE WHEN count(close) OVER w6 = 6 THEN min(close) OVER w6 END AS rolling_min_6h,
  nxt AS target_close,
  CASE WHEN nxt > close THEN 1 ELSE 0 END AS target_movement,
  high - low AS vol_1h,
  CASE WHEN count(high - low) OVER w6 = 6 THEN avg(high - low) OVER w6 END AS vol_mean_6h,
  CASE WHEN count(high - low) OVER w6 = 6 THEN stddev_samp(high - low) OVER w6 END AS vol_std_6h,
  CASE WHEN count(high - low) OVER w6 = 6 THEN max(high - low) OVER w6 END AS vol_max_6h,
  CASE WHEN count(high - low) OVER w6 = 6 THEN min(high - low) OVER w6 END AS vol_min_6h,
  return_1h,
  CASE WHEN count(return_1h) OVER w6 = 6 THEN avg(return_1h) OVER w6 END AS return_mean_6h,
  CASE WHEN count(return_1h) OVER w6 = 6 THEN stddev_samp(return_1h) OVER w6 END AS return_std_6h,
  hour(ts) AS hour, isodow(ts) - 1 AS dayofweek, day(ts) AS day,
  sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(ts) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS day_cos,
  CASE WHEN pos >= 13 THEN CASE WHEN avg_loss = 0 THEN 100.0
                                ELSE 100 - 100 / (1 + avg_gain / avg_loss) END END AS rsi,
  CASE WHEN pos >= 25 THEN rec12 - rec26 END AS macd,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS bb_high,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS bb_low,
  s10 * (2.0 / 11) / (1 - pow(1 - 2.0 / 11, pos + 1)) AS ema_10,
  s30 * (2.0 / 31) / (1 - pow(1 - 2.0 / 31, pos + 1)) AS ema_30,
  prv AS close_lag_1,
  lag(volume) OVER w AS volume_lag_1,
  close * CASE WHEN open <> 0 THEN (high - low) / open END AS price_volatility_interaction,
  pos, return_prev,
  CASE WHEN count(return_prev) OVER w6 = 6 THEN avg(return_prev) OVER w6 END AS trailing_return_mean_6h,
  CASE WHEN count(return_prev) OVER w6 = 6 THEN stddev_samp(return_prev) OVER w6 END AS trailing_return_std_6h,
  rec10 AS ema_rec_10, rec30 AS ema_rec_30, vol_1h_next
FROM e
WINDOW w AS (PARTITION BY symbol ORDER BY ts),
       w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def _from_frame(select: str, where: str = "") -> str:
    return f"WITH frame AS ({FEATURE_FRAME_SQL})\nSELECT {select} FROM frame {where}"


_STANDARD_COLS = ", ".join(FEATURE_TABLE_COLUMNS)
_CAUSAL_COLS = ", ".join(
    c if c not in ("return_mean_6h", "return_std_6h") else f"trailing_{c} AS {c}"
    for c in CAUSAL_TABLE_COLUMNS)

BAR_SHAPE_SQL = _from_frame("symbol, ts, open, high, low, close, volume, price_change, close_open_diff, "
                            "vol_1h, volatility, high_low_ratio, price_volatility_interaction")
CALENDAR_SQL = _from_frame("symbol, ts, hour, dayofweek, day, hour_sin, hour_cos, day_sin, day_cos")
ROLLING_CLOSE_STATS_SQL = _from_frame("symbol, ts, close, rolling_mean_close, rolling_std_close")
ROLLING_CLOSE_EXTREMA_SQL = _from_frame("symbol, ts, close, rolling_max_6h, rolling_min_6h")
ROLLING_RANGE_STATS_SQL = _from_frame("symbol, ts, vol_1h, vol_mean_6h, vol_std_6h, vol_max_6h, vol_min_6h")
LAG_SQL = _from_frame("symbol, ts, close_lag_1, volume_lag_1")
NEXT_BAR_TARGETS_SQL = _from_frame("symbol, ts, close, target_close, target_movement, return_1h")
FORWARD_RETURN_STATS_SQL = _from_frame("symbol, ts, return_1h, return_mean_6h, return_std_6h")
TRAILING_RETURN_STATS_SQL = _from_frame(
    "symbol, ts, return_prev, trailing_return_mean_6h AS return_mean_6h, "
    "trailing_return_std_6h AS return_std_6h")
VOLATILITY_REGIME_SQL = _from_frame(
    "symbol, ts, vol_1h_next, median(vol_1h_next) OVER (PARTITION BY symbol) AS median, "
    "CASE WHEN vol_1h_next > median(vol_1h_next) OVER (PARTITION BY symbol) THEN 1 ELSE 0 END AS vol_regime")
BOLLINGER_SQL = _from_frame("symbol, ts, close, bb_high, bb_low")
EMA_ADJUSTED_SQL = _from_frame("symbol, ts, close, ema_10, ema_30")
EMA_RECURSIVE_SQL = _from_frame("symbol, ts, close, ema_rec_10, ema_rec_30")
MACD_SQL = _from_frame("symbol, ts, close, macd")
RSI_SQL = _from_frame("symbol, ts, close, rsi")
STANDARD_FEATURES_SQL = _from_frame(_STANDARD_COLS, "WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in FEATURE_TABLE_COLUMNS))
CAUSAL_FEATURES_SQL = f"WITH t AS ({_from_frame(_CAUSAL_COLS)})\nSELECT * FROM t WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in CAUSAL_TABLE_COLUMNS)
FEATURE_NULL_COUNTS_SQL = (
    f"WITH frame AS ({FEATURE_FRAME_SQL})\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, count_if({c} IS NULL)::BIGINT AS nulls, count(*)::BIGINT AS rows FROM frame"
        for c in FEATURE_TABLE_COLUMNS))


def prepare_feature_files(spark: SparkSession, src: str, dst: str, src_format: str = "csv",
                          dst_format: str = "parquet", symbol: str | None = None, causal: bool = False) -> str:
    """File-to-file job: raw bar files (headed CSV by default) -> written feature table.

    The bar files are cleaned like landed bar rows (parsing, validation,
    corrections), every feature is derived in one window plan, incomplete rows
    are dropped and the table is written to ``dst`` (CSV with a header, or
    Parquet) with a manifest beside it.  ``dst`` must not exist yet.
    """
    from ohlcflow.sources.bars import clean_bars, read_bar_files
    bars = clean_bars(read_bar_files(spark, src, src_format, symbol))
    table = feat.build_features(bars, causal=causal)
    write_table(table, dst, dst_format)
    write_manifest(spark, dst.rstrip("/") + "_manifest", {
        "causal": causal, "columns": table.columns, "format": dst_format}, mode="errorifexists")
    return dst

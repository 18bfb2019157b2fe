"""What-if bars typed in without history: model inputs with the stand-in values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.columns import is_missing
from ohlcflow.operators.features import calendar_columns, shape_columns
from ohlcflow.sources.tables import read_table

SCENARIO_COLUMNS = [
    "scenario_id", "asked_at", "volume", "price_change", "volatility", "rolling_mean_close",
    "rolling_std_close", "vol_mean_6h", "vol_std_6h", "vol_max_6h", "vol_min_6h", "return_mean_6h",
    "return_std_6h", "hour", "dayofweek", "day", "rsi", "macd", "bb_high", "bb_low", "ema_10", "ema_30",
    "high_low_ratio", "close_open_diff", "close_lag_1", "volume_lag_1", "rolling_max_6h", "rolling_min_6h",
    "price_volatility_interaction", "hour_sin", "hour_cos", "day_sin", "day_cos", "vol_1h",
]


def scenario_features(scenarios: DataFrame) -> DataFrame:
    """Feature rows for stand-alone bars, with the stand-ins for history-based columns.

    A bar with no history has no rolling spread (0), its averages, bands, EMAs
    and lag equal its own close, its six-bar extremes are its own high and low,
    RSI is 100 (no losses) and MACD 0.  Bars with a missing number, or a zero
    open or low, cannot be scored and are left out.
    """
    ok = F.lit(True)
    for c in ("open", "high", "low", "close", "volume"):
        ok = ok & ~is_missing(c)
    ok = ok & (F.col("open") != 0) & (F.col("low") != 0)
    base = scenarios.where(ok)
    cols = {**shape_columns(), **calendar_columns("asked_at")}
    zero, close = F.lit(0.0), F.col("close")
    cols.update({
        "rolling_mean_close": close, "rolling_std_close": zero,
        "vol_mean_6h": zero, "vol_std_6h": zero, "vol_max_6h": zero, "vol_min_6h": zero,
        "return_mean_6h": zero, "return_std_6h": zero,
        "rsi": F.lit(100.0), "macd": zero, "bb_high": close, "bb_low": close,
        "ema_10": close, "ema_30": close, "close_lag_1": close, "volume_lag_1": F.col("volume"),
        "rolling_max_6h": F.col("high"), "rolling_min_6h": F.col("low"),
    })
    out = base.select("scenario_id", "asked_at", "volume", *[v.alias(k) for k, v in cols.items()])
    return out.select(*[F.col(c).cast("int") if c in ("hour", "dayofweek", "day")
                        else (F.col(c) if c in ("scenario_id", "asked_at") else F.col(c).cast("double"))
                        for c in SCENARIO_COLUMNS])


def scenario_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for every scorable what-if bar."""
    return scenario_features(read_table(spark, data_dir, "scenario_inputs"))


# Reference SQL (DuckDB).
SCENARIO_FEATURES_SQL = """
SELECT scenario_id, asked_at, volume, close - open AS price_change, (high - low) / open AS volatility,
  close AS rolling_mean_close, 0.0 AS rolling_std_close, 0.0 AS vol_mean_6h, 0.0 AS vol_std_6h,
  0.0 AS vol_max_6h, 0.0 AS vol_min_6h, 0.0 AS return_mean_6h, 0.0 AS return_std_6h,
  hour(asked_at)::INT AS hour, (isodow(asked_at) - 1)::INT AS dayofweek, day(asked_at)::INT AS day,
  100.0 AS rsi, 0.0 AS macd, close AS bb_high, close AS bb_low, close AS ema_10, close AS ema_30,
  high / low AS high_low_ratio, close - open AS close_open_diff, close AS close_lag_1, volume AS volume_lag_1,
  high AS rolling_max_6h, low AS rolling_min_6h, close * (high - low) / open AS price_volatility_interaction,
  sin(2 * pi() * hour(asked_at) / 24) AS hour_sin, cos(2 * pi() * hour(asked_at) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(asked_at) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(asked_at) - 1) / 7) AS day_cos,
  high - low AS vol_1h
FROM scenario_inputs
WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume) AND open <> 0 AND low <> 0
"""

"""Declared schemas of the landed tables and the ordered column lists of the bar features."""

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

BAR_ROWS_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("timestamp", StringType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("ingested_at", TimestampNTZType()),
])

KLINE_FETCHES_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("symbol", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("payload", StringType()),
])

SCENARIO_INPUTS_SCHEMA = StructType([
    StructField("scenario_id", LongType()),
    StructField("symbol", StringType()),
    StructField("asked_at", TimestampNTZType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
])

FORECAST_REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("symbol", StringType()),
    StructField("as_of", TimestampNTZType()),
    StructField("requested_at", TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "bar_rows": BAR_ROWS_SCHEMA,
    "kline_fetches": KLINE_FETCHES_SCHEMA,
    "scenario_inputs": SCENARIO_INPUTS_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
}

# Clean bar table, unique on (symbol, ts).
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

# The 34 derived columns of the feature table, in table order.
FEATURE_COLUMNS = [
    "price_change", "volatility", "high_low_ratio", "close_open_diff",
    "rolling_mean_close", "rolling_std_close", "rolling_max_6h", "rolling_min_6h",
    "target_close", "target_movement",
    "vol_1h", "vol_mean_6h", "vol_std_6h", "vol_max_6h", "vol_min_6h",
    "return_1h", "return_mean_6h", "return_std_6h",
    "hour", "dayofweek", "day", "hour_sin", "hour_cos", "day_sin", "day_cos",
    "rsi", "macd", "bb_high", "bb_low", "ema_10", "ema_30",
    "close_lag_1", "volume_lag_1", "price_volatility_interaction",
]

LABEL_COLUMNS = ["target_close", "target_movement", "return_1h"]

# Causal tables drop the labels and the next-bar return.
CAUSAL_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c not in LABEL_COLUMNS]

FEATURE_TABLE_COLUMNS = BAR_COLUMNS + FEATURE_COLUMNS
CAUSAL_TABLE_COLUMNS = BAR_COLUMNS + CAUSAL_FEATURE_COLUMNS

INT_FEATURES = {"target_movement", "hour", "dayofweek", "day"}

# Inputs of the next-close regressor, in model order.
REG_FEATURES = [
    "volume", "price_change", "rolling_std_close", "vol_1h", "vol_mean_6h", "vol_std_6h",
    "vol_max_6h", "vol_min_6h", "hour", "dayofweek", "day", "rsi", "high_low_ratio",
    "hour_sin", "hour_cos", "day_sin", "day_cos",
]

# Inputs of the next-direction classifier, in model order.
CLF_FEATURES = [
    "volume", "price_change", "volatility", "rolling_mean_close", "rolling_std_close",
    "vol_mean_6h", "vol_std_6h", "vol_max_6h", "vol_min_6h", "return_mean_6h",
    "return_std_6h", "hour", "dayofweek", "day", "rsi", "macd", "bb_high", "bb_low",
    "ema_10", "ema_30", "high_low_ratio", "close_open_diff", "close_lag_1", "volume_lag_1",
    "rolling_max_6h", "rolling_min_6h", "price_volatility_interaction", "hour_sin",
    "hour_cos", "day_sin", "day_cos",
]


def feature_table_schema(causal: bool = False) -> StructType:
    """Declared schema of a written feature table (needed to re-read it from CSV)."""
    from pyspark.sql.types import IntegerType
    cols = CAUSAL_TABLE_COLUMNS if causal else FEATURE_TABLE_COLUMNS
    types = {"symbol": StringType(), "ts": TimestampNTZType()}
    return StructType([StructField(c, types.get(c, IntegerType() if c in INT_FEATURES else DoubleType()))
                       for c in cols])

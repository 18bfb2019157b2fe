"""Profiling jobs over bars and the feature table, and the naive baselines any model must beat."""

from __future__ import annotations

from math import isnan

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators import metrics, profile
from ohlcflow.operators.features import with_volatility_regime
from ohlcflow.plans.bars import CLEAN_BARS_SQL, load_bars
from ohlcflow.plans.features import STANDARD_FEATURES_SQL, feature_rows
from ohlcflow.schema import FEATURE_TABLE_COLUMNS


# The nine price, volume and basic feature columns of the correlation matrix.
MATRIX_COLUMNS = ["open", "high", "low", "close", "volume", "price_change", "volatility",
                  "rolling_mean_close", "rolling_std_close"]

# The 27 screened features, in report order.
SCREENED_FEATURES = [
    "open", "high", "low", "close", "volume", "price_change", "volatility", "rolling_mean_close",
    "rolling_std_close", "rsi", "macd", "ema_10", "ema_30", "high_low_ratio", "close_open_diff",
    "close_lag_1", "volume_lag_1", "rolling_max_6h", "rolling_min_6h", "price_volatility_interaction",
    "hour", "dayofweek", "day", "hour_sin", "hour_cos", "day_sin", "day_cos",
]

DENSITY_COLUMNS = ["close", "volume", "high", "low"]


def _range():
    return F.col("high") - F.col("low")


def range_median_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the bar range per symbol."""
    return profile.exact_median(load_bars(spark, data_dir), _range()).select(
        "symbol", F.col("n").cast("bigint"), "median_range")


def approx_range_median_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of the bar range per symbol from a mergeable quantile sketch."""
    return profile.approx_median(load_bars(spark, data_dir), _range()).select(
        "symbol", F.col("n").cast("bigint"), "median_range")


def close_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin equal-width histogram of close per symbol."""
    return profile.equal_width_histogram(load_bars(spark, data_dir), "close", 50)


def pairwise_density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten joint bin counts for each pair of close, volume, high and low per symbol."""
    return profile.pairwise_density(load_bars(spark, data_dir), DENSITY_COLUMNS, 10)


def correlation_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the nine basic columns over all feature rows."""
    return profile.correlation_matrix(feature_rows(spark, data_dir), MATRIX_COLUMNS)


def full_correlation_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of every numeric column of the feature table, with next range and its regime.

    Rows with a value in every column count; a constant column has null correlations.
    """
    regimes = with_volatility_regime(load_bars(spark, data_dir)).select("symbol", "ts", "vol_1h_next", "vol_regime")
    columns = [c for c in FEATURE_TABLE_COLUMNS if c not in ("symbol", "ts")] + ["vol_1h_next", "vol_regime"]
    rows = feature_rows(spark, data_dir).join(regimes, ["symbol", "ts"]).select(columns)
    values = VectorAssembler(inputCols=columns, outputCol="values", handleInvalid="skip").transform(rows).select("values")
    matrix = Correlation.corr(values, "values").first()[0].toArray()
    # a constant column correlates with nothing, itself included
    constant = {x for k, x in enumerate(columns) if all(isnan(r) for j, r in enumerate(matrix[k]) if j != k)}
    return spark.createDataFrame([(x, y, None if isnan(r) or x in constant else float(r)) for x, line in zip(columns, matrix)
                                  for y, r in zip(columns, line)], "x string, y string, corr double")


def target_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of 27 features with next close and next direction."""
    return profile.target_correlations(feature_rows(spark, data_dir), SCREENED_FEATURES,
                                       ["target_close", "target_movement"])


def persistence_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol error of the no-change forecast (next close equals this close)."""
    return metrics.regression_metrics(feature_rows(spark, data_dir), "target_close", "close", key="symbol")


def naive_direction_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of 'the next move repeats this bar's direction'."""
    rows = feature_rows(spark, data_dir).select(
        "target_movement", F.when(F.col("close") > F.col("open"), 1).otherwise(0).alias("predicted"))
    return metrics.classification_report(rows, "target_movement", "predicted")


def naive_residual_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram per symbol of next close minus close."""
    rows = feature_rows(spark, data_dir).select(
        "symbol", (F.col("target_close") - F.col("close")).alias("residual"))
    return profile.equal_width_histogram(rows, "residual", 50)


# Reference SQL (DuckDB).
RANGE_MEDIAN_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL})
SELECT symbol, count(*)::BIGINT AS n, median(high - low) AS median_range FROM bars GROUP BY symbol
"""


def _histogram_sql(source: str, value: str, bins: int) -> str:
    return f"""
WITH src AS ({source}),
v AS (SELECT symbol, {value} AS x FROM src WHERE {value} IS NOT NULL),
r AS (SELECT symbol, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                     CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY symbol),
b AS (SELECT v.symbol, least(floor((x - lo) / ((hi - lo) / {bins})) + 1, {bins})::INT AS bin
      FROM v JOIN r USING (symbol)),
c AS (SELECT symbol, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT symbol, lo, hi, unnest(range(1, {bins + 1}))::INT AS bin FROM r)
SELECT g.symbol, g.bin, lo + (g.bin - 1) * ((hi - lo) / {bins}) AS lower,
       CASE WHEN g.bin = {bins} THEN hi ELSE lo + g.bin * ((hi - lo) / {bins}) END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.bin = c.bin
"""


CLOSE_HISTOGRAM_SQL = _histogram_sql(CLEAN_BARS_SQL, "close", 50)
NAIVE_RESIDUAL_HISTOGRAM_SQL = _histogram_sql(STANDARD_FEATURES_SQL, "target_close - close", 50)


def _density_sql() -> str:
    cols = DENSITY_COLUMNS
    ranges = ", ".join(
        f"CASE WHEN min({c}) OVER s = max({c}) OVER s THEN min({c}) OVER s - 0.5 ELSE min({c}) OVER s END AS lo_{c}, "
        f"CASE WHEN min({c}) OVER s = max({c}) OVER s THEN max({c}) OVER s + 0.5 ELSE max({c}) OVER s END AS hi_{c}"
        for c in cols)
    bins = ", ".join(f"least(floor(({c} - lo_{c}) / ((hi_{c} - lo_{c}) / 10)) + 1, 10)::INT AS b_{c}" for c in cols)
    parts = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            parts.append(f"SELECT symbol, '{x}' AS x, '{y}' AS y, b_{x} AS x_bin, b_{y} AS y_bin FROM binned")
    return f"""
WITH bars AS ({CLEAN_BARS_SQL}),
ranged AS (SELECT *, {ranges} FROM bars WINDOW s AS (PARTITION BY symbol)),
binned AS (SELECT symbol, {bins} FROM ranged),
pairs AS ({' UNION ALL '.join(parts)})
SELECT symbol, x, y, x_bin, y_bin, count(*)::BIGINT AS count FROM pairs GROUP BY ALL
"""


PAIRWISE_DENSITY_SQL = _density_sql()


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
            f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


CORRELATION_MATRIX_SQL = f"WITH f AS ({STANDARD_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, {_corr(x, y)} AS corr FROM f" for x in MATRIX_COLUMNS for y in MATRIX_COLUMNS)

TARGET_CORRELATIONS_SQL = f"WITH f AS ({STANDARD_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_corr(c, 'target_close')} AS corr_target_close, "
    f"{_corr(c, 'target_movement')} AS corr_target_movement FROM f" for c in SCREENED_FEATURES)

PERSISTENCE_METRICS_SQL = f"""
WITH f AS ({STANDARD_FEATURES_SQL})
SELECT symbol, count(*)::BIGINT AS n, avg(abs(target_close - close)) AS mae,
       avg((target_close - close) ^ 2) AS mse, sqrt(avg((target_close - close) ^ 2)) AS rmse,
       CASE WHEN sum((target_close - m) ^ 2) > 0
            THEN 1 - sum((target_close - close) ^ 2) / sum((target_close - m) ^ 2) END AS r2
FROM (SELECT *, avg(target_close) OVER (PARTITION BY symbol) AS m FROM f) GROUP BY symbol
"""


def report_sql(source: str, actual: str, predicted: str) -> str:
    """DuckDB classification report over ``source`` (0/0 gives 0)."""
    return f"""
WITH s AS (SELECT {actual} AS y, {predicted} AS p FROM ({source})),
c AS (SELECT k, count_if(y = k AND p = k) AS tp, count_if(p = k) AS pp, count_if(y = k) AS ap,
             (SELECT count(*) FROM s) AS n
      FROM s, (VALUES (0), (1)) t(k) GROUP BY k),
m AS (SELECT k, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS pr, CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS rc,
             ap, n FROM c),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m)
SELECT k::VARCHAR AS label, pr AS precision, rc AS recall, f1, ap::BIGINT AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, (SELECT count_if(y = p) / count(*) FROM s), (SELECT count(*) FROM s)::BIGINT
UNION ALL
SELECT 'macro avg', avg(pr), avg(rc), avg(f1), max(n)::BIGINT FROM f
UNION ALL
SELECT 'weighted avg', sum(pr * ap) / max(n), sum(rc * ap) / max(n), sum(f1 * ap) / max(n), max(n)::BIGINT FROM f
"""


NAIVE_DIRECTION_REPORT_SQL = report_sql(STANDARD_FEATURES_SQL, "target_movement",
                                        "CASE WHEN close > open THEN 1 ELSE 0 END")

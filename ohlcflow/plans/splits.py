"""Split, fold and standardization jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.models.stages import PopulationScaler
from ohlcflow.operators import splits
from ohlcflow.plans.features import STANDARD_FEATURES_SQL, stored_feature_rows
from ohlcflow.schema import CLF_FEATURES, REG_FEATURES
from ohlcflow.session import output_dir
from ohlcflow.sources.store import write_table

KEY = ["symbol", "ts"]


def random_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 hold-out of the feature rows, exactly ceil(0.2 n) test rows."""
    rows = stored_feature_rows(spark, data_dir)
    return splits.random_split(rows.select(*KEY), KEY, 0.2, 42).select(*KEY, "split")


def stratified_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 hold-out keeping the up/down proportions of target_movement."""
    rows = stored_feature_rows(spark, data_dir).select(*KEY, "target_movement")
    return splits.stratified_split(rows, KEY, "target_movement", 0.2, 42).select(*KEY, "target_movement", "split")


def kfold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded shuffled five-fold assignment, fold sizes within one of each other."""
    rows = stored_feature_rows(spark, data_dir).select(*KEY)
    return splits.kfold(rows, KEY, 5, 42).select(*KEY, "fold")


def time_series_fold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window walk-forward folds per symbol."""
    rows = stored_feature_rows(spark, data_dir).select(*KEY)
    return splits.walk_forward_folds(rows).select(*KEY, "position", "test_fold")


def time_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with 'train'/'test' by the per-symbol time hold-out (last 20% are test)."""
    return splits.time_holdout(stored_feature_rows(spark, data_dir))


def standardized_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier features z-scored with training-row statistics, one row per (bar, feature)."""
    rows = time_holdout_rows(spark, data_dir)
    scaler = PopulationScaler(inputCols=CLF_FEATURES).fit(rows.where(F.col("split") == "train"))
    z = scaler.transform(rows)
    stack = ", ".join(f"'{c}', `{c}_z`" for c in CLF_FEATURES)
    return z.select(*KEY, "split", F.expr(f"stack({len(CLF_FEATURES)}, {stack}) as (feature, value)")) \
        .select(*KEY, "feature", "split", "value")


def design_matrix_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ordered regression and classifier matrices as two tables; return both."""
    rows = stored_feature_rows(spark, data_dir)
    base = output_dir(spark, data_dir, "design")
    mats = {
        "reg": rows.select(F.lit("reg").alias("matrix"), *KEY,
                           F.array(*[F.col(c).cast("double") for c in REG_FEATURES]).alias("features"),
                           F.col("target_close").cast("double").alias("label")),
        "clf": rows.select(F.lit("clf").alias("matrix"), *KEY,
                           F.array(*[F.col(c).cast("double") for c in CLF_FEATURES]).alias("features"),
                           F.col("target_movement").cast("double").alias("label")),
    }
    for name, df in mats.items():
        write_table(df, f"{base}/{name}", mode="overwrite")
    return spark.read.parquet(f"{base}/reg").unionByName(spark.read.parquet(f"{base}/clf"))


# Reference SQL (DuckDB).
TIME_SERIES_FOLDS_SQL = f"""
WITH f AS ({STANDARD_FEATURES_SQL}),
p AS (SELECT symbol, ts, (row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1)::INT AS position,
             count(*) OVER (PARTITION BY symbol) AS n FROM f),
b AS (SELECT *, n // 6 AS b FROM p)
SELECT symbol, ts, position,
       CASE WHEN b > 0 AND position >= n - 5 * b THEN ((position - (n - 5 * b)) // b + 1)::INT END AS test_fold
FROM b
"""

_HOLDOUT_SQL = f"""
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)
                      <= ceil(count(*) OVER (PARTITION BY symbol) * 0.2 - 1e-9) THEN 'test' ELSE 'train' END AS split
  FROM ({STANDARD_FEATURES_SQL})
"""


def _standardized_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
                      for c in CLF_FEATURES)
    rows = "\nUNION ALL\n".join(
        f"SELECT symbol, ts, '{c}' AS feature, split, ({c} - m_{c}) / s_{c} AS value FROM h, st" for c in CLF_FEATURES)
    return f"""
WITH h AS ({_HOLDOUT_SQL}),
st AS (SELECT {stats} FROM h WHERE split = 'train')
{rows}
"""


STANDARDIZED_SQL = _standardized_sql()

DESIGN_MATRICES_SQL = f"""
WITH f AS ({STANDARD_FEATURES_SQL})
SELECT 'reg' AS matrix, symbol, ts, [{', '.join(f'{c}::DOUBLE' for c in REG_FEATURES)}] AS features,
       target_close::DOUBLE AS label FROM f
UNION ALL
SELECT 'clf' AS matrix, symbol, ts, [{', '.join(f'{c}::DOUBLE' for c in CLF_FEATURES)}] AS features,
       target_movement::DOUBLE AS label FROM f
"""

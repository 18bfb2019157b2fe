"""Jobs over the landed bar rows: clean bars, quarantine, time texts, profiles of the raw rows."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.session import output_dir
from ohlcflow.sources import bars as bar_source
from ohlcflow.sources.store import materialize
from ohlcflow.sources.tables import read_table, table_path


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bar table (symbol, ts, open, high, low, close, volume), unique on (symbol, ts)."""
    return bar_source.clean_bars(read_table(spark, data_dir, "bar_rows"))


def clean_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bar rows -> the written table of one valid bar per symbol and hour, later corrections applied."""
    return materialize(load_bars(spark, data_dir), output_dir(spark, data_dir, "bars", uuid4().hex))


def quarantined_bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar row that cannot become a bar, with its reason."""
    return bar_source.bar_quarantine(read_table(spark, data_dir, "bar_rows"))


def parsed_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct bar time text and how it parses in the colon-dated format."""
    return bar_source.bar_time_texts(read_table(spark, data_dir, "bar_rows"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the raw bar rows, as stored.

    The file's own schema is profiled (no declared schema), so a type drift in
    the landed files shows up here.  One aggregation pass: ``count(col)`` per
    column plus ``count(*)``; NaN counts as present.
    """
    raw = spark.read.parquet(table_path(data_dir, "bar_rows"))
    fields = raw.schema.fields
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"{i}, '{f.name}', '{f.dataType.simpleString()}', _nn{i}" for i, f in enumerate(fields))
    return counts.select(F.expr(f"stack({len(fields)}, {stack}) as (position, column, data_type, non_null)"),
                         F.col("_rows").alias("rows")) \
        .select(F.col("position").cast("int"), "column", "data_type",
                F.col("non_null").cast("bigint"), F.col("rows").cast("bigint"))


def duplicate_bar_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the number of rows repeating an earlier row in every column.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  The group-by
    aggregates partially before its shuffle, so a row copied many times is
    collapsed map-side.
    """
    raw = read_table(spark, data_dir, "bar_rows")
    groups = raw.groupBy(*raw.columns).count()
    return groups.agg(F.sum("count").cast("bigint").alias("rows"),
                      F.sum(F.col("count") - 1).cast("bigint").alias("duplicates")) \
        .select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"))


# Reference SQL (DuckDB) for the jobs above, over views named like the landed tables.
# CLEAN_BARS_SQL is also the ``bars`` building block of the feature SQL.
CLEAN_BARS_SQL = r"""
WITH parsed AS (
  SELECT *, regexp_extract(timestamp, '^(\d+):(\d+):(\d+) (\d+):(\d+):(\d+)$',
                           ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
  FROM bar_rows
), fields AS (
  SELECT *, TRY_CAST(p.y AS BIGINT) AS y, TRY_CAST(p.mo AS BIGINT) AS mo, TRY_CAST(p.d AS BIGINT) AS d,
         TRY_CAST(p.h AS BIGINT) AS h, TRY_CAST(p.mi AS BIGINT) AS mi, TRY_CAST(p.s AS BIGINT) AS s
  FROM parsed
), stamped AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '(\d+):(\d+):(\d+) (\d+):(\d+):(\d+)')
                  AND y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
                  AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND s BETWEEN 0 AND 59
             THEN TRY(make_timestamp(y, mo, d, h, mi, s::DOUBLE)) END AS ts0
  FROM fields
), timed AS (
  SELECT *, CASE WHEN year(ts0) = y AND month(ts0) = mo AND day(ts0) = d THEN ts0 END AS ts
  FROM stamped
), valid AS (
  SELECT symbol, ts, open, high, low, close, volume, ingested_at FROM timed
  WHERE ts IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)
), latest AS (
  SELECT symbol, ts, max(ingested_at) AS m FROM valid GROUP BY symbol, ts
), winners AS (
  SELECT DISTINCT v.symbol, v.ts, v.open, v.high, v.low, v.close, v.volume
  FROM valid v JOIN latest l ON v.symbol = l.symbol AND v.ts = l.ts AND v.ingested_at = l.m
)
SELECT symbol, ts, open, high, low, close, volume FROM winners
QUALIFY count(*) OVER (PARTITION BY symbol, ts) = 1
"""

BAR_TIME_TEXTS_SQL = r"""
WITH parsed AS (
  SELECT DISTINCT timestamp FROM bar_rows WHERE timestamp IS NOT NULL
), fields AS (
  SELECT timestamp, regexp_extract(timestamp, '^(\d+):(\d+):(\d+) (\d+):(\d+):(\d+)$',
                                   ['y', 'mo', 'd', 'h', 'mi', 's']) AS p FROM parsed
), nums AS (
  SELECT timestamp, TRY_CAST(p.y AS BIGINT) AS y, TRY_CAST(p.mo AS BIGINT) AS mo, TRY_CAST(p.d AS BIGINT) AS d,
         TRY_CAST(p.h AS BIGINT) AS h, TRY_CAST(p.mi AS BIGINT) AS mi, TRY_CAST(p.s AS BIGINT) AS s
  FROM fields
), stamped AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '(\d+):(\d+):(\d+) (\d+):(\d+):(\d+)')
                  AND y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
                  AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND s BETWEEN 0 AND 59
             THEN TRY(make_timestamp(y, mo, d, h, mi, s::DOUBLE)) END AS ts0
  FROM nums
)
SELECT timestamp, CASE WHEN year(ts0) = y AND month(ts0) = mo AND day(ts0) = d THEN ts0 END AS ts
FROM stamped
"""

BAR_QUARANTINE_SQL = r"""
WITH texts AS (""" + BAR_TIME_TEXTS_SQL + r""")
SELECT r.symbol, r.timestamp, r.open, r.high, r.low, r.close, r.volume, r.ingested_at,
       CASE WHEN t.ts IS NULL THEN 'bad_time'
            WHEN r.open IS NULL OR isnan(r.open) OR r.high IS NULL OR isnan(r.high)
              OR r.low IS NULL OR isnan(r.low) OR r.close IS NULL OR isnan(r.close) THEN 'missing_price'
            WHEN r.volume IS NULL OR isnan(r.volume) THEN 'missing_volume' END AS reason
FROM bar_rows r LEFT JOIN texts t ON r.timestamp = t.timestamp
WHERE t.ts IS NULL
   OR r.open IS NULL OR isnan(r.open) OR r.high IS NULL OR isnan(r.high)
   OR r.low IS NULL OR isnan(r.low) OR r.close IS NULL OR isnan(r.close)
   OR r.volume IS NULL OR isnan(r.volume)
"""

DUPLICATE_BAR_ROWS_SQL = r"""
WITH g AS (
  SELECT count(*) AS n FROM bar_rows
  GROUP BY symbol, timestamp, open, high, low, close, volume, ingested_at
)
SELECT sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicates FROM g
"""

"""Raw bar rows: time parsing, validation, quarantine and later-row corrections.

Landed bar rows carry their bar time as text in the files' own colon-dated
format (``2024:01:07 05:00:00``; fields may be unpadded).  A row becomes a bar
when its time parses and all five numbers are present (NaN counts as missing);
the rest is kept aside with a reason.  A bar may land more than once: exact
repeats and corrections (a later ``ingested_at`` with revised values) collapse
to the latest row per (symbol, ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.functions.columns import col, is_missing
from ohlcflow.schema import BAR_COLUMNS, PRICE_COLUMNS

# Bar time text: year:month:day hour:minute:second, each field one or more digits.
BAR_TIME_PATTERN = r"^(\d+):(\d+):(\d+) (\d+):(\d+):(\d+)\z"


def parse_bar_time(c: str | Column) -> Column:
    """Parse colon-dated bar time text to ``timestamp_ntz``; NULL for anything else.

    Only the exact shape ``y:m:d H:M:S`` is accepted, with every field in range
    (year 1-9999, real calendar day, hour < 24, minute and second < 60).  No
    trimming: surrounding spaces, dashes or other text give NULL.
    """
    text = col(c)
    part = [F.regexp_extract(text, BAR_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = part
    in_range = (text.rlike(BAR_TIME_PATTERN)
                & year.between(1, 9999) & hour.between(0, 23)
                & minute.between(0, 59) & second.between(0, 59))
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def with_bar_time(raw: DataFrame, text_col: str = "timestamp", out: str = "ts") -> DataFrame:
    return raw.withColumn(out, parse_bar_time(text_col))


def invalid_reason(ts: str = "ts") -> Column:
    """First failing rule of a raw row, or NULL when the row is a valid bar."""
    return (F.when(F.col(ts).isNull(), F.lit("bad_time"))
            .when(is_missing("open") | is_missing("high") | is_missing("low") | is_missing("close"),
                  F.lit("missing_price"))
            .when(is_missing("volume"), F.lit("missing_volume")))


def clean_bars(raw: DataFrame) -> DataFrame:
    """Raw bar rows -> one bar per (symbol, ts), latest valid row winning.

    One aggregation per (symbol, ts) with map-side partial aggregation, so a bar
    landed many times is collapsed before the shuffle however many copies there
    are.  Two lexicographic maxima of (ingested_at, values) and of
    (ingested_at, -values) coincide exactly when every latest row carries the
    same values; distinct rows tied on the latest ``ingested_at`` leave the key
    out, since neither can be trusted.
    """
    valid = with_bar_time(raw).where(invalid_reason().isNull())
    vals = PRICE_COLUMNS
    best = valid.groupBy("symbol", "ts").agg(
        F.max(F.struct(F.col("ingested_at"), *[F.col(v) for v in vals])).alias("hi"),
        F.max(F.struct(F.col("ingested_at"), *[(-F.col(v)).alias(v) for v in vals])).alias("lo"),
    )
    same = F.lit(True)
    for v in vals:
        same = same & (F.col(f"hi.{v}") == -F.col(f"lo.{v}"))
    return best.where(same).select("symbol", "ts", *[F.col(f"hi.{v}").alias(v) for v in vals])


def bar_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot become a bar, with the first failing reason."""
    return (with_bar_time(raw)
            .withColumn("reason", invalid_reason())
            .where(F.col("reason").isNotNull())
            .select("symbol", "timestamp", "open", "high", "low", "close", "volume",
                    "ingested_at", "reason"))


def bar_time_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null bar time text with its parsed time (NULL if it does not parse)."""
    return (raw.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
            .withColumn("ts", parse_bar_time("timestamp")))


def bars_from_frame(df: DataFrame, symbol: str | None = None) -> DataFrame:
    """Project any frame with a parsed ``ts`` to the clean bar columns.

    A frame for a single instrument carries no symbol; give it a literal one.
    """
    if "symbol" not in df.columns:
        df = df.withColumn("symbol", F.lit(symbol or "UNKNOWN"))
    return df.select(*BAR_COLUMNS)


def read_bar_files(spark, path: str, fmt: str = "csv", symbol: str | None = None,
                   ingested_at=None):
    """Raw bar files as bar rows: headed CSV (or Parquet) with a colon-dated ``timestamp``.

    Files of one instrument carry no symbol column: ``symbol`` names it, or,
    when omitted, the file name (without extension, upper-cased) does.  Columns
    are read by name with a declared schema; extra columns are ignored.  Rows
    get an ``ingested_at`` (the file's modification time when not given) so
    the usual cleaning and corrections apply.
    """
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType
    file_schema = StructType([StructField("timestamp", StringType()),
                              *[StructField(c, DoubleType()) for c in PRICE_COLUMNS],
                              StructField("symbol", StringType())])
    reader = spark.read.schema(file_schema)
    df = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    name = F.upper(F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1))
    sym = F.lit(symbol) if symbol else F.coalesce(F.col("symbol"), name)
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz") if ingested_at is None \
        else F.lit(ingested_at).cast("timestamp_ntz")
    return df.select(sym.alias("symbol"), "timestamp", *PRICE_COLUMNS, landed.alias("ingested_at"))

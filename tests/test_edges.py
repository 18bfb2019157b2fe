"""Inputs at the edge of what the parsers and running averages accept."""

import pytest
from pyspark.sql import functions as F

from ohlcflow.functions.ewm import Ewm, with_ewm
from ohlcflow.sources.bars import parse_bar_time

CANDLE = '["1","2","3","4","5","6","7","8","9","10","11","12"]'


def test_bar_time_takes_nothing_after_the_seconds(spark):
    texts = spark.createDataFrame([("2024:01:07 05:00:00\n",), ("2024:01:07 05:00:00",)], "t string")
    assert [r.x is None for r in texts.select(parse_bar_time("t").alias("x")).collect()] == [True, False]


def test_averages_keep_what_came_before_a_long_flat_stretch(spark):
    rows = spark.range(2000).select(F.lit("A").alias("symbol"), F.col("id").alias("ts"), F.col("id").alias("_pos"),
                                    F.when(F.col("id") == 3, 1.0).otherwise(0.0).alias("up"),
                                    F.when(F.col("id") == 5, 2.0).otherwise(0.0).alias("down"))
    specs = [Ewm("u", "up", 1 / 14, False), Ewm("d", "down", 1 / 14, False)]
    last = with_ewm(rows, specs).where("ts = 1999").first()
    # 1 * d**1996 against 2 * d**1994, d = 13 / 14
    assert last["u"] / last["d"] == pytest.approx((13 / 14) ** 2 / 2, rel=1e-9)

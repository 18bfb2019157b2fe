import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ohlcflow.schema import BAR_ROWS_SCHEMA
from ohlcflow.sources.bars import bar_quarantine, bar_time_texts, clean_bars, parse_bar_time

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


@pytest.mark.parametrize("text,expected", [
    ("2024:01:07 05:00:00", dt.datetime(2024, 1, 7, 5)),
    ("2024:1:7 5:00:00", dt.datetime(2024, 1, 7, 5)),
    ("2024:1:7 5:0:0", dt.datetime(2024, 1, 7, 5)),
    ("2024-01-07 05:00:00", None),
    ("2024:01:07 05:00:00 ", None),
    (" 2024:01:07 05:00:00", None),
    ("2024:02:30 05:00:00", None),
    ("2024:13:01 05:00:00", None),
    ("2024:01:07 24:00:00", None),
    ("2024:01:07 05:00:60", None),
    ("2024:01:07", None),
    (None, None),
])
def test_parse_bar_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_bar_time("t").alias("ts")).collect()[0][0]
    assert got == expected


def raw(spark, rows):
    return spark.createDataFrame(rows, BAR_ROWS_SCHEMA)


def test_clean_bars_corrections_repeats_and_ties(spark):
    nan = float("nan")
    rows = [
        # a plain bar, landed twice (exact repeat)
        ("AAA", "2024:01:01 00:00:00", 1.0, 2.0, 0.5, 1.5, 10.0, T0),
        ("AAA", "2024:01:01 00:00:00", 1.0, 2.0, 0.5, 1.5, 10.0, T0),
        # a corrected bar: the later row wins
        ("AAA", "2024:1:1 1:00:00", 1.5, 2.0, 1.0, 1.8, 11.0, T0),
        ("AAA", "2024:01:01 01:00:00", 1.5, 2.1, 1.0, 1.9, 12.0, T0 + dt.timedelta(days=2)),
        # two different rows tied on the latest landing time: the key is left out
        ("AAA", "2024:01:01 02:00:00", 1.9, 2.0, 1.0, 1.2, 5.0, T0),
        ("AAA", "2024:01:01 02:00:00", 1.9, 2.0, 1.0, 1.3, 5.0, T0),
        # invalid rows never become bars, even when later
        ("AAA", "2024:01:01 00:00:00", 9.0, 9.0, 9.0, nan, 9.0, T0 + dt.timedelta(days=9)),
        ("AAA", "2024-01-01 03:00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0),
        ("AAA", "2024:01:01 04:00:00", 1.0, 1.0, 1.0, 1.0, None, T0),
        ("AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, T0),
        # zero low and swapped high/low are kept as given
        ("BBB", "2024:01:01 00:00:00", 1.0, 0.5, 2.0, 1.0, 1.0, T0),
        ("BBB", "2024:01:01 01:00:00", 1.0, 2.0, 0.0, 1.0, 1.0, T0),
    ]
    df = raw(spark, rows)
    got = {(r["symbol"], r["ts"]): r for r in clean_bars(df).collect()}
    assert set(got) == {("AAA", dt.datetime(2024, 1, 1, 0)), ("AAA", dt.datetime(2024, 1, 1, 1)),
                        ("BBB", dt.datetime(2024, 1, 1, 0)), ("BBB", dt.datetime(2024, 1, 1, 1))}
    assert got[("AAA", dt.datetime(2024, 1, 1, 1))]["close"] == 1.9
    assert got[("BBB", dt.datetime(2024, 1, 1, 0))]["high"] == 0.5
    q = bar_quarantine(df).collect()
    reasons = sorted(r["reason"] for r in q)
    assert reasons == ["bad_time", "bad_time", "missing_price", "missing_volume"]
    # every raw row is either valid or quarantined
    valid = df.count() - len(q)
    assert valid == 8


def test_bar_time_texts_are_distinct(spark):
    df = raw(spark, [("A", "2024:1:7 5:00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0),
                     ("B", "2024:1:7 5:00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0),
                     ("B", None, 1.0, 1.0, 1.0, 1.0, 1.0, T0)])
    out = bar_time_texts(df).collect()
    assert len(out) == 1 and out[0]["ts"] == dt.datetime(2024, 1, 7, 5)


def candle(open_ms, close=100.0):
    return (f'[{open_ms}, "{close}", "{close + 1}", "{close - 1}", "{close}", "10.5", {open_ms + 3599999}, '
            f'"1050.0", 7, "5.0", "500.0", "0"]')

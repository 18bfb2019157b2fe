import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from conftest import BAR_SCHEMA, golden_rows, series_rows
from ohlcflow.operators.features import build_features, feature_frame, with_indicators, with_position
from ohlcflow.schema import CAUSAL_TABLE_COLUMNS, FEATURE_TABLE_COLUMNS


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_golden_series_values(spark):
    out = build_features(bars(spark, golden_rows())).orderBy("ts").collect()
    assert len(out) == 14
    first, last = out[0], out[-1]
    assert first["ts"] == dt.datetime(2024, 1, 2, 1)
    expected_first = {"target_close": 126, "target_movement": 1, "volatility": 0.094488,
                      "rolling_mean_close": 123, "rolling_std_close": 4.183300, "vol_mean_6h": 11,
                      "vol_std_6h": 1.549193, "return_1h": 0.058824, "return_mean_6h": 0.018487,
                      "rsi": 53.742836, "macd": 5.719206, "bb_high": 128.953624, "bb_low": 102.046376,
                      "ema_10": 119.984312, "ema_30": 115.783630}
    for k, v in expected_first.items():
        assert first[k] == pytest.approx(v, abs=1e-6), k
    expected_last = {"rsi": 55.279079, "macd": 6.633301, "bb_high": 142.817821, "ema_10": 133.505943,
                     "ema_30": 126.609953, "return_mean_6h": 0.016182}
    for k, v in expected_last.items():
        assert last[k] == pytest.approx(v, abs=1e-6), k
    assert list(out[0].asDict().keys()) == FEATURE_TABLE_COLUMNS


def test_recursive_ema_golden(spark):
    df = with_indicators(with_position(bars(spark, golden_rows())), recursive_spans=(30,)).orderBy("ts").collect()
    assert df[25]["ema_rec_30"] == pytest.approx(111.937055, abs=1e-6)
    assert df[38]["ema_rec_30"] == pytest.approx(124.190228, abs=1e-6)


@pytest.mark.parametrize("n,expected", [(26, 0), (27, 1)])
def test_short_series_row_counts(spark, n, expected):
    assert build_features(bars(spark, golden_rows(n=n))).count() == expected


def test_causal_keeps_newest_bar(spark):
    out = build_features(bars(spark, golden_rows()), causal=True)
    assert out.count() == 15
    assert out.columns == CAUSAL_TABLE_COLUMNS
    assert out.agg({"ts": "max"}).collect()[0][0] == dt.datetime(2024, 1, 2, 15)


def test_constant_prices(spark):
    rows = [("FLAT", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), 5.0, 5.0, 5.0, 5.0, 10.0) for i in range(40)]
    out = build_features(bars(spark, rows)).collect()
    assert len(out) == 14
    for r in out:
        assert r["rolling_std_close"] == 0 and r["vol_std_6h"] == 0
        assert r["macd"] == pytest.approx(0, abs=1e-12)
        assert r["rsi"] == 100
        assert r["bb_high"] == pytest.approx(5.0) and r["bb_low"] == pytest.approx(5.0)
        assert r["ema_10"] == pytest.approx(5.0) and r["target_movement"] == 0


def test_rising_and_falling_rsi(spark):
    up = series_rows("UP", [100 + i for i in range(40)])
    down = series_rows("DOWN", [200 - i for i in range(40)])
    out = {(r["symbol"]): r["rsi"] for r in build_features(bars(spark, up + down)).collect()}
    assert out["UP"] == 100
    assert out["DOWN"] == pytest.approx(0.0, abs=1e-9)


def test_order_and_interleaving_do_not_matter(spark):
    a = golden_rows("A")
    b = series_rows("B", [50 + 3 * np.sin(i / 3) for i in range(60)])
    mixed = a + b
    random.Random(7).shuffle(mixed)
    together = build_features(bars(spark, mixed).repartition(5)).toPandas().sort_values(["symbol", "ts"])
    alone = pd.concat([build_features(bars(spark, a)).toPandas(), build_features(bars(spark, b)).toPandas()])
    alone = alone.sort_values(["symbol", "ts"])
    pd.testing.assert_frame_equal(together.reset_index(drop=True), alone.reset_index(drop=True))


def test_gaps_count_rows_not_hours(spark):
    steps = [1] * 40
    steps[10] = 7
    rows = series_rows("GAP", [100 + (i % 7) for i in range(40)], step_hours=steps)
    plain = series_rows("GAP", [100 + (i % 7) for i in range(40)])
    a = build_features(bars(spark, rows)).drop("ts").toPandas()
    b = build_features(bars(spark, plain)).drop("ts").toPandas()
    for c in ["rolling_mean_close", "rsi", "macd", "ema_30", "bb_high"]:
        np.testing.assert_allclose(a[c], b[c])


def test_zero_low_row_is_dropped(spark):
    rows = golden_rows()
    s, t, o, h, _, c, v = rows[30]
    rows[30] = (s, t, o, h, 0.0, c, v)
    out = build_features(bars(spark, rows)).collect()
    assert len(out) == 13
    assert all(r["ts"] != t for r in out)


def test_causal_features_ignore_future_bars(spark):
    base = golden_rows(n=60)
    edited = list(base)
    s, t, o, h, lo, c, v = edited[45]
    edited[45] = (s, t, o, h + 50, lo, c + 40, v * 3)
    a = build_features(bars(spark, base), causal=True).where(f"ts < '{t}'").toPandas()
    b = build_features(bars(spark, edited), causal=True).where(f"ts < '{t}'").toPandas()
    pd.testing.assert_frame_equal(a.sort_values("ts").reset_index(drop=True),
                                  b.sort_values("ts").reset_index(drop=True))


def test_exponential_averages_match_pandas_on_long_series(spark):
    rng = np.random.default_rng(3)
    closes = 100 + np.cumsum(rng.normal(0, 1, 5000))
    rows = series_rows("LONG", list(closes))
    out = with_indicators(with_position(bars(spark, rows)), recursive_spans=(10,)).orderBy("ts").toPandas()
    s = pd.Series(closes)
    np.testing.assert_allclose(out["ema_10"], s.ewm(span=10, adjust=True).mean(), rtol=1e-9)
    np.testing.assert_allclose(out["ema_30"], s.ewm(span=30, adjust=True).mean(), rtol=1e-9)
    np.testing.assert_allclose(out["ema_rec_10"], s.ewm(span=10, adjust=False).mean(), rtol=1e-9)
    macd = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    np.testing.assert_allclose(out["macd"][25:], macd[25:], rtol=1e-7, atol=1e-9)
    diff = s.diff()
    gain = diff.clip(lower=0).fillna(0.0)
    loss = (-diff).clip(lower=0).fillna(0.0)
    g = gain.ewm(alpha=1 / 14, adjust=False).mean()
    lo = loss.ewm(alpha=1 / 14, adjust=False).mean()
    rsi = 100 - 100 / (1 + g / lo)
    np.testing.assert_allclose(out["rsi"][13:], rsi[13:], rtol=1e-8)
    assert out["rsi"][:13].isna().all()


def test_feature_frame_has_all_columns_before_dropping(spark):
    frame = feature_frame(bars(spark, golden_rows()))
    assert frame.count() == 40
    assert frame.columns == FEATURE_TABLE_COLUMNS

"""Retrained backtests, the trading simulation, and forecasts by a second process; all bars are made up."""

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest

from ohlcflow.plans import production
from ohlcflow.plans.bars import clean_bar_table
from ohlcflow.plans.features import prepare_causal_features, prepare_features
from ohlcflow.session import output_pattern

START = dt.datetime(2024, 1, 1)


def _write_bars(folder, changed=None):
    rng, rows = np.random.default_rng(7), []
    for symbol, hours in (("AAA", 80), ("BBB", 64), ("CCC", 30)):
        close = 100.0
        for h in range(hours):
            before, close = close, close * float(np.exp(rng.normal(scale=0.02)))
            shown = 2 * close if changed == (symbol, h) else close
            at = START + dt.timedelta(hours=h)
            rows.append((symbol, at.strftime("%Y:%m:%d %H:%M:%S"), before, max(before, close) * 1.01, min(before, close) * 0.99, shown,
                         1000.0 + h, at))
    frame = pd.DataFrame(rows, columns=["symbol", "timestamp", "open", "high", "low", "close", "volume", "ingested_at"])
    frame["ingested_at"] = frame["ingested_at"].astype("datetime64[us]")
    folder.mkdir()
    frame.to_parquet(folder / "bar_rows.parquet")
    return str(folder)


@pytest.fixture
def few_trees(monkeypatch):
    whole = production.price_pipeline

    def small():
        pipeline = whole()
        pipeline.getStages()[-1].setMaxIter(3)
        return pipeline
    monkeypatch.setattr(production, "price_pipeline", small)


def test_a_second_process_forecasts_from_the_saved_models(spark, tmp_path, few_trees):
    data_dir = _write_bars(tmp_path / "bars")
    with pytest.raises(LookupError):
        production.forecast_unseen_bars(spark, data_dir)
    until = production.train_models_until_yesterday(spark, data_dir)
    assert until == START + dt.timedelta(hours=79 - 24)
    here = production.forecast_unseen_bars(spark, data_dir).toPandas().sort_values(["symbol", "ts"])
    feats = prepare_causal_features(spark, data_dir).where(f"ts > timestamp_ntz'{until}'").toPandas().sort_values(["symbol", "ts"])
    assert list(zip(here.symbol, here.ts)) == list(zip(feats.symbol, feats.ts))
    work = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    code = ("import sys; from ohlcflow.session import local_session; from ohlcflow.plans import production\n"
            "production.fit_price_model = production.fit_direction_model = None  # training would fail\n"
            "spark = local_session('second', cores=2, checkpoint_dir=sys.argv[1])\n"
            "production.forecast_unseen_bars(spark, sys.argv[2]).toPandas().to_pickle(sys.argv[3])")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_", "SPARK_"))} | {"PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", code, work, data_dir, str(tmp_path / "there")], check=True, env=env, cwd=root, timeout=300)
    there = pd.read_pickle(tmp_path / "there").sort_values(["symbol", "ts"])
    pd.testing.assert_frame_equal(here.reset_index(drop=True), there.reset_index(drop=True))


def test_a_table_survives_the_next_one(spark, tmp_path):
    data_dir = _write_bars(tmp_path / "bars")
    first = prepare_features(spark, data_dir)
    prepare_features(spark, data_dir)
    assert first.count() == 80 + 64 + 30 - 3 * 26


def test_scores_are_written_and_replayed_against_the_next_bar(spark, tmp_path, few_trees):
    data_dir = _write_bars(tmp_path / "bars")
    scores = production.score_feature_rows(spark, data_dir).toPandas().sort_values(["symbol", "ts"])
    written = spark.read.parquet(output_pattern(spark, data_dir, "scores", "*")).toPandas().sort_values(["symbol", "ts"])
    pd.testing.assert_frame_equal(scores.reset_index(drop=True), written.reset_index(drop=True))
    bars = clean_bar_table(spark, data_dir).toPandas()
    assert len(spark.read.parquet(output_pattern(spark, data_dir, "bars", "*")).toPandas()) == len(bars) == 80 + 64 + 30
    bars = bars.set_index(["symbol", "ts"])
    wanted = {}
    for symbol, own in scores.groupby("symbol"):
        own = own.reset_index(drop=True)
        for p in range(25, len(own) - 1):
            now, after = bars.loc[symbol, own.ts[p]], bars.loc[symbol, own.ts[p + 1]]
            up_bar, up_close, said = after.close > after.open, after.close > now.close, own.predicted_movement[p]
            wanted[symbol, own.ts[p + 1]] = (own.predicted_close[p], after.close, said, up_bar, up_close, said == up_bar, said == up_close)
    found = {(r.symbol, r.ts): (r.predicted_close, r.actual_close, r.predicted_movement, r.actual_bar_movement, r.actual_close_movement,
                                r.correct_bar, r.correct_close) for r in production.backtest(spark, data_dir).toPandas().itertuples()}
    assert found == wanted and wanted
    summary = {r["symbol"]: r for r in production.backtest_summary(spark, data_dir).collect()}
    own = [v for (symbol, _), v in wanted.items() if symbol == "AAA"]
    assert summary["AAA"]["n"] == len(own) and summary["AAA"]["hit_rate_close"] == pytest.approx(np.mean([v[6] for v in own]))
    assert summary["AAA"]["mae"] == pytest.approx(np.mean([abs(v[0] - v[1]) for v in own]))

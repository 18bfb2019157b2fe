import datetime as dt

import pytest

from conftest import golden_rows
from ohlcflow.plans.features import prepare_feature_files
from ohlcflow.schema import feature_table_schema
from ohlcflow.sources.bars import clean_bars, read_bar_files
from ohlcflow.sources.store import read_table_at


def _write_csv(path, rows, dashed_row=None):
    with open(path, "w") as fh:
        fh.write("timestamp,open,high,low,close,volume\n")
        for _, t, o, h, lo, c, v in rows:
            fh.write(f"{t:%Y:%m:%d %H:%M:%S},{o},{h},{lo},{c},{v}\n")
        if dashed_row:
            fh.write(dashed_row + "\n")


def test_csv_bar_file_to_feature_table_round_trip(spark, tmp_path):
    src = tmp_path / "goldusdt.csv"
    _write_csv(src, golden_rows(), dashed_row="2024-03-01 00:00:00,1,1,1,1,1")
    bars = clean_bars(read_bar_files(spark, str(src))).collect()
    assert len(bars) == 40 and {b["symbol"] for b in bars} == {"GOLDUSDT"}
    for fmt in ("csv", "parquet"):
        dst = str(tmp_path / f"features_{fmt}")
        prepare_feature_files(spark, str(src), dst, dst_format=fmt)
        back = read_table_at(spark, dst, feature_table_schema(), fmt).orderBy("ts").collect()
        assert len(back) == 14
        assert back[0]["ts"] == dt.datetime(2024, 1, 2, 1)
        assert back[0]["rsi"] == pytest.approx(53.742836, abs=1e-6)
        assert back[0]["target_movement"] == 1

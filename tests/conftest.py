import datetime as dt
import os
import tempfile

import pytest

from ohlcflow.session import local_session

BAR_SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ohlcflow-tests-")
    session = local_session("ohlcflow-tests", cores="*", checkpoint_dir=work, shuffle_partitions=8)
    yield session


def golden_rows(symbol: str = "GOLD", n: int = 40, start: dt.datetime = dt.datetime(2024, 1, 1)):
    """The 40-bar golden series: known closes with a saw-tooth, opens at the previous close."""
    rows, prev = [], 100.0
    for i in range(n):
        close = 100 + i + 3 * ((7 * i) % 5 - 2)
        op = 100.0 if i == 0 else prev
        high = max(op, close) + 1 + (i % 3)
        low = min(op, close) - 1 - (i % 2)
        rows.append((symbol, start + dt.timedelta(hours=i), float(op), float(high), float(low), float(close),
                     1000.0 + 10 * i))
        prev = close
    return rows


def series_rows(symbol: str, closes, start: dt.datetime = dt.datetime(2024, 1, 1), step_hours=None):
    """Bars with the given closes; opens at the previous close, +-1 wicks."""
    rows, prev = [], closes[0]
    t = start
    for i, c in enumerate(closes):
        op = prev
        rows.append((symbol, t, float(op), float(max(op, c) + 1), float(min(op, c) - 1), float(c), 100.0 + i))
        prev = c
        t = t + dt.timedelta(hours=(step_hours[i] if step_hours else 1))
    return rows

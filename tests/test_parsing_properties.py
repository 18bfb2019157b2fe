"""Bar-time parsing against Python's calendar on generated texts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ohlcflow.sources.bars import parse_bar_time


def _expected(y, mo, d, h, mi, s):
    if not (1 <= y <= 9999 and h < 24 and mi < 60 and s < 60):
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


fields = st.tuples(st.integers(1, 9999), st.integers(0, 14), st.integers(0, 33), st.integers(0, 26),
                   st.integers(0, 61), st.integers(0, 61))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(fields, st.booleans(), st.sampled_from(["", " ", "x"])), min_size=200, max_size=200))
def test_parse_matches_calendar(spark, cases):
    texts, expected = [], []
    for (y, mo, d, h, mi, s), pad, junk in cases:
        f = "{:02d}" if pad else "{}"
        text = f"{y}:{f.format(mo)}:{f.format(d)} {f.format(h)}:{f.format(mi)}:{f.format(s)}" + junk
        texts.append((text,))
        expected.append(None if junk else _expected(y, mo, d, h, mi, s))
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(parse_bar_time("t")).collect()]
    assert got == expected

"""Per-bar features of each symbol's series, as window operators.

All operators take a clean bar table (``symbol, ts, open, high, low, close,
volume``, unique on (symbol, ts)) and add columns.  Windows count rows, not
hours: a k-row window is the row and the k-1 rows before it of the same
symbol, and a windowed value is NULL unless all k values are present.

Every window is partitioned by symbol and ordered by time, so a whole feature
table costs one hash exchange on symbol; Catalyst merges the windows that share
a specification into one Window operator.  The exchange is safe against skew
because the key is unique on (symbol, hour): a series holds at most one row per
hour of its span, whatever the total data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ohlcflow.functions.columns import full_window, ratio, series_window
from ohlcflow.functions.ewm import Ewm, span_alpha, with_ewm
from ohlcflow.schema import (BAR_COLUMNS, CAUSAL_FEATURE_COLUMNS, FEATURE_COLUMNS,
                             INT_FEATURES)

TWO_PI = 2.0 * math.pi


def _add(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns in one projection, so windows sharing a spec share one Window operator."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[c.alias(name) for name, c in cols.items()])


def position_column(w: WindowSpec) -> Column:
    return F.row_number().over(w) - 1


def with_position(df: DataFrame, key: str = "symbol", order: str = "ts", out: str = "_pos") -> DataFrame:
    """Zero-based row position of each bar within its symbol."""
    return _add(df, {out: position_column(series_window(key, order))})


def shape_columns() -> dict[str, Column]:
    """Change, range, relative range, high/low ratio and price interaction of each bar.

    ``vol_1h`` is the bar's price range (not traded volume); a division by zero
    gives NULL, and swapped high and low are used as given.
    """
    rng = F.col("high") - F.col("low")
    volatility = ratio(rng, "open")
    return {
        "price_change": F.col("close") - F.col("open"),
        "close_open_diff": F.col("close") - F.col("open"),
        "vol_1h": rng,
        "volatility": volatility,
        "high_low_ratio": ratio("high", "low"),
        "price_volatility_interaction": F.col("close") * volatility,
    }


def calendar_columns(ts: str = "ts") -> dict[str, Column]:
    """Hour, weekday (Monday 0) and day of month, with cyclical encodings.

    ``day_sin``/``day_cos`` encode the weekday, not the day of the month.
    """
    t = F.col(ts)
    hour, dow = F.hour(t), F.weekday(t)
    return {
        "hour": hour,
        "dayofweek": dow,
        "day": F.dayofmonth(t),
        "hour_sin": F.sin(F.lit(TWO_PI) * hour / 24.0),
        "hour_cos": F.cos(F.lit(TWO_PI) * hour / 24.0),
        "day_sin": F.sin(F.lit(TWO_PI) * dow / 7.0),
        "day_cos": F.cos(F.lit(TWO_PI) * dow / 7.0),
    }


def rolling_close_stat_columns(w: WindowSpec, n: int = 5) -> dict[str, Column]:
    """Mean and sample standard deviation of close over the trailing n rows."""
    return {"rolling_mean_close": full_window(F.avg, "close", w, n),
            "rolling_std_close": full_window(F.stddev_samp, "close", w, n)}


def rolling_close_extrema_columns(w: WindowSpec, n: int = 6) -> dict[str, Column]:
    """Largest and smallest close (not high or low) over the trailing n rows."""
    return {"rolling_max_6h": full_window(F.max, "close", w, n),
            "rolling_min_6h": full_window(F.min, "close", w, n)}


def rolling_range_columns(w: WindowSpec, n: int = 6) -> dict[str, Column]:
    """Mean, sample deviation, max and min of the bar range over the trailing n rows."""
    rng = F.col("high") - F.col("low")
    return {"vol_mean_6h": full_window(F.avg, rng, w, n),
            "vol_std_6h": full_window(F.stddev_samp, rng, w, n),
            "vol_max_6h": full_window(F.max, rng, w, n),
            "vol_min_6h": full_window(F.min, rng, w, n)}


def lag_columns(w: WindowSpec, k: int = 1) -> dict[str, Column]:
    """Close and volume of the k-th previous bar (the previous row, however far back)."""
    return {f"close_lag_{k}": F.lag("close", k).over(w),
            f"volume_lag_{k}": F.lag("volume", k).over(w)}


def target_columns(w: WindowSpec) -> dict[str, Column]:
    """Labels: next close, whether it rises (ties and the last bar give 0), next-bar return."""
    nxt = F.lead("close", 1).over(w)
    return {"target_close": nxt,
            "target_movement": F.when(nxt > F.col("close"), 1).otherwise(0),
            "return_1h": ratio(nxt, "close") - 1.0}


def previous_return_column(w: WindowSpec) -> Column:
    """close / previous close - 1; NULL on the first bar or after a zero close."""
    return ratio("close", F.lag("close", 1).over(w)) - 1.0


def return_stat_columns(w: WindowSpec, ret: str, n: int = 6) -> dict[str, Column]:
    """Mean and sample deviation of a return column over the trailing n rows."""
    return {"return_mean_6h": full_window(F.avg, ret, w, n),
            "return_std_6h": full_window(F.stddev_samp, ret, w, n)}


def bollinger_columns(w: WindowSpec, n: int = 20, k: float = 2.0) -> dict[str, Column]:
    """Bands at the n-row mean plus and minus k population standard deviations."""
    m = full_window(F.avg, "close", w, n)
    s = full_window(F.stddev_pop, "close", w, n)
    return {"bb_high": m + F.lit(k) * s, "bb_low": m - F.lit(k) * s}


def gain_loss_columns(w: WindowSpec) -> dict[str, Column]:
    diff = F.col("close") - F.lag("close", 1).over(w)
    return {"_gain": F.coalesce(F.greatest(diff, F.lit(0.0)), F.lit(0.0)),
            "_loss": F.coalesce(F.greatest(-diff, F.lit(0.0)), F.lit(0.0))}


def with_bar_shape(df: DataFrame) -> DataFrame:
    return _add(df, shape_columns())


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    return _add(df, calendar_columns(ts))


def with_rolling_close_stats(df: DataFrame, n: int = 5, key: str = "symbol", order: str = "ts") -> DataFrame:
    return _add(df, rolling_close_stat_columns(series_window(key, order), n))


def with_rolling_close_extrema(df: DataFrame, n: int = 6, key: str = "symbol", order: str = "ts") -> DataFrame:
    return _add(df, rolling_close_extrema_columns(series_window(key, order), n))


def with_rolling_range_stats(df: DataFrame, n: int = 6, key: str = "symbol", order: str = "ts") -> DataFrame:
    return _add(df, {"vol_1h": F.col("high") - F.col("low"),
                     **rolling_range_columns(series_window(key, order), n)})


def with_lags(df: DataFrame, k: int = 1, key: str = "symbol", order: str = "ts") -> DataFrame:
    return _add(df, lag_columns(series_window(key, order), k))


def with_next_bar_targets(df: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    return _add(df, target_columns(series_window(key, order)))


def with_forward_return_stats(df: DataFrame, n: int = 6, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Mean and sample deviation of ``return_1h`` (the next bar's return) over n rows.

    These statistics look one bar ahead; they are kept for compatibility with
    existing feature tables.  Use :func:`with_trailing_return_stats` for
    training and scoring.
    """
    w = series_window(key, order)
    df = _add(df, {"return_1h": target_columns(w)["return_1h"]})
    return _add(df, return_stat_columns(w, "return_1h", n))


def with_trailing_return_stats(df: DataFrame, n: int = 6, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Causal mean and sample deviation of the returns ending at each bar (keeps ``return_prev``)."""
    w = series_window(key, order)
    df = _add(df, {"return_prev": previous_return_column(w)})
    return _add(df, return_stat_columns(w, "return_prev", n))


def with_volatility_regime(df: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Next bar's range and whether it exceeds the symbol's exact median next range.

    The median spans the whole series, future included: a descriptive label,
    never a model input.  The per-symbol median is an exact grouped aggregate
    joined back on symbol (one row per symbol on the small side).
    """
    w = series_window(key, order)
    df = _add(df, {"vol_1h_next": F.lead(F.col("high") - F.col("low"), 1).over(w)})
    med = df.groupBy(key).agg(F.median("vol_1h_next").alias("median"))
    return (df.join(med, key, "left")
            .withColumn("vol_regime",
                        F.when(F.col("vol_1h_next") > F.col("median"), 1).otherwise(0)))


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, key: str = "symbol", order: str = "ts") -> DataFrame:
    return _add(df, bollinger_columns(series_window(key, order), n, k))


def with_indicators(df: DataFrame, key: str = "symbol", order: str = "ts", pos: str = "_pos",
                    ema_spans: tuple[int, ...] = (10, 30), macd_spans: tuple[int, int] = (12, 26),
                    rsi_n: int = 14, recursive_spans: tuple[int, ...] = ()) -> DataFrame:
    """Adjusted EMAs, MACD line and RSI, sharing one pass of exponential sums.

    * ``ema_<s>``: bias-adjusted average with alpha 2/(s+1); never NULL.
    * ``ema_rec_<s>``: recursive average seeded by the first close (optional).
    * ``macd``: recursive fast minus slow average; NULL before row ``slow - 1``.
    * ``rsi``: gains and losses (0 on the first row) smoothed recursively with
      alpha 1/n; 100 when the loss average is 0; NULL before row ``n - 1``.

    ``pos`` must hold the zero-based row position (see :func:`with_position`).
    """
    w = series_window(key, order)
    fast, slow = macd_spans
    if "_gain" not in df.columns:
        df = _add(df, gain_loss_columns(w))
    specs = [Ewm(f"ema_{s}", "close", span_alpha(s), True) for s in ema_spans]
    specs += [Ewm(f"ema_rec_{s}", "close", span_alpha(s), False) for s in recursive_spans]
    specs += [Ewm("_macd_fast", "close", span_alpha(fast), False),
              Ewm("_macd_slow", "close", span_alpha(slow), False),
              Ewm("_avg_gain", "_gain", 1.0 / rsi_n, False),
              Ewm("_avg_loss", "_loss", 1.0 / rsi_n, False)]
    df = with_ewm(df, specs, key=key, order=order, pos=pos)
    p = F.col(pos)
    rsi = (F.when(F.col("_avg_loss") == 0, F.lit(100.0))
           .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_avg_gain") / F.col("_avg_loss"))))
    df = _add(df, {"macd": F.when(p >= slow - 1, F.col("_macd_fast") - F.col("_macd_slow")),
                   "rsi": F.when(p >= rsi_n - 1, rsi)})
    return df.drop("_gain", "_loss", "_macd_fast", "_macd_slow", "_avg_gain", "_avg_loss")


def feature_frame(bars: DataFrame, causal: bool = False, key: str = "symbol", order: str = "ts",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """All derived columns of every bar, before incomplete rows are dropped.

    ``causal=False`` gives the 34 standard columns (labels included, with the
    look-ahead return statistics).  ``causal=True`` drops the labels and uses
    trailing return statistics, so no value depends on a later bar.  ``carry``
    names extra input columns passed through unchanged.

    Plan: one exchange on ``key``; one Window operator for every trailing
    frame, lag and lead; one for the return statistics; two for the
    exponential sums.
    """
    w = series_window(key, order)
    first: dict[str, Column] = {"_pos": position_column(w)}
    first.update(shape_columns())
    first.update(rolling_close_stat_columns(w))
    first.update(rolling_close_extrema_columns(w))
    first.update(rolling_range_columns(w))
    first.update(calendar_columns())
    first.update(bollinger_columns(w))
    first.update(lag_columns(w))
    first.update(gain_loss_columns(w))
    if causal:
        first["_ret"] = previous_return_column(w)
    else:
        first.update(target_columns(w))
        first["_ret"] = first["return_1h"]
    keep = (BAR_COLUMNS if key in BAR_COLUMNS else [key, *BAR_COLUMNS]) + [c for c in carry if c not in BAR_COLUMNS]
    df = _add(bars.select(*keep), first)
    df = _add(df, return_stat_columns(w, "_ret"))
    df = with_indicators(df, key=key, order=order)
    cols = CAUSAL_FEATURE_COLUMNS if causal else FEATURE_COLUMNS
    return df.select(*keep, *[F.col(c).cast("int" if c in INT_FEATURES else "double").alias(c)
                              for c in cols])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL in ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def build_features(bars: DataFrame, causal: bool = False, key: str = "symbol", order: str = "ts",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """The feature table: every derived column, complete rows only.

    Standard form: a symbol with N bars keeps positions 25..N-2 (N-26 rows).
    Causal form: positions 25..N-1, newest bar included.
    """
    return drop_incomplete(feature_frame(bars, causal, key, order, carry))

"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN: NaN counts as a missing value, as in pandas."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 (ANSI mode would raise instead)."""
    return F.try_divide(col(num), col(den))


def series_window(key: str | list[str] = "symbol", order: str = "ts") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def full_window(agg, c: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the trailing n-row frame, NULL unless all n values are present.

    Spark aggregates partial frames; rolling statistics here are defined only on
    full windows, and a NULL inside the frame also makes the result NULL.
    """
    frame = trailing(w, n)
    x = col(c)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def direction_label(c: str | Column) -> Column:
    """'Upward' for a predicted movement of 1, otherwise 'Downward'."""
    return F.when(col(c) == 1, F.lit("Upward")).otherwise(F.lit("Downward"))


def round6(c: str | Column) -> Column:
    """Half-up rounding to 6 decimals, identical in Spark and DuckDB (display only)."""
    return F.floor(col(c) * F.lit(1e6) + F.lit(0.5)) / F.lit(1e6)


def right_sized(df, rows: int, rows_per_partition: int = 200_000, side_by_side: int = 1):
    """Fewer partitions for small inputs of iterative fits (one task per partition per iteration).

    Never raises the partition count; large inputs keep their parallelism.  Two tasks for each core
    are enough, up to two million rows a task: more would only send more results in every iteration.
    Fits that run ``side_by_side`` share the cores, and so these tasks.
    """
    import math
    busy = math.ceil(2 * df.sparkSession.sparkContext.defaultParallelism / side_by_side)
    want = max(1, min(math.ceil(rows / rows_per_partition), busy), math.ceil(rows / 2_000_000))
    have = df.rdd.getNumPartitions()
    return df.coalesce(want) if want < have else df


def hour_floor(c: str | Column) -> Column:
    """Start of the hour of a zone-less time, independent of the session time zone."""
    t = col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (zone-less times, fractional)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1e6)

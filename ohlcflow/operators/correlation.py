"""Correlations between all pairs of many series, block by block."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _matrix(table: pa.Table, names: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Values by time and series, centred per series; NaN where a series has none."""
    found = np.full((len(times), len(names)), np.nan)
    found[np.searchsorted(times, table.column("time").to_numpy()), np.searchsorted(names, table.column("series").to_numpy(zero_copy_only=False))] = \
        table.column("value").to_numpy()
    return found - np.nanmean(found, axis=0)


def _correlate_blocks(table: pa.Table) -> pa.Table:
    """All pairs of one pair of blocks: counts and moments of the common times as matrix products."""
    times = np.unique(table.column("time").to_numpy())
    first = table.column("first")[0].as_py()
    sides = []
    for block in dict.fromkeys([first, table.column("second")[0].as_py()]):
        own = table.filter(pc.equal(table.column("block"), block))
        names = np.array(sorted(set(own.column("series").to_pylist())), object)
        sides.append((names, _matrix(own, names, times)) if len(names) else (names, np.zeros((len(times), 0))))
    (a, x), (b, y) = sides[0], sides[-1]
    in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    n = in_x.T @ in_y
    with np.errstate(all="ignore"):
        sum_x, sum_y = x0.T @ in_y, in_x.T @ y0
        square_x, square_y = (x0 ** 2).T @ in_y, in_x.T @ y0 ** 2
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        corr = (x0.T @ y0 - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    wanted = (n >= 2) & (np.triu(np.ones_like(n), 1) > 0 if len(sides) == 1 else True)
    # where next to nothing is left of a series' spread, rounding decides: look at the values themselves
    unsure = wanted & ~((spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y))
    for i, j in np.argwhere(unsure):
        both = (in_x[:, i] * in_y[:, j]) > 0
        own, other = x[both, i], y[both, j]
        if np.ptp(own) == 0 or np.ptp(other) == 0:
            corr[i, j] = np.nan
        else:
            own, other = own - own.mean(), other - other.mean()
            corr[i, j] = own @ other / math.sqrt((own @ own) * (other @ other))
    i, j = np.nonzero(wanted)
    swap = a[i] > b[j]
    return pa.table({"series_a": pa.array(np.where(swap, b[j], a[i]), pa.string()), "series_b": pa.array(np.where(swap, a[i], b[j]), pa.string()),
                     "n": n[i, j].astype(np.int64), "corr": pa.array(corr[i, j], from_pandas=True)})


def pairwise_correlations(rows: DataFrame, series: str, time: str, value: str, block_size: int = 64) -> DataFrame:
    """Pearson correlation of every two series over the times that both have.

    Returns series_a, series_b (the larger name), n and corr for pairs with two common times or
    more; corr is null where either series is constant over them.  A series has one value per time
    at most; null values are as good as none.

    Series are dealt to blocks of about ``block_size``, and one task correlates two blocks, so no
    task holds more than two blocks however many series there are.
    """
    full = rows.where(F.col(value).isNotNull()).select(F.col(series).alias("series"), F.col(time).alias("time"), F.col(value).alias("value"))
    blocks = max(1, math.ceil(full.select("series").distinct().count() / block_size))
    block = F.pmod(F.xxhash64("series"), F.lit(blocks)).cast("int")
    dealt = full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.select("series", "time", "value", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return pairs.groupBy("first", "second").applyInArrow(_correlate_blocks, "series_a string, series_b string, n long, corr double")

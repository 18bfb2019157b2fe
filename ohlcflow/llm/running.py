"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: str, key: str, amount: Column, name: str = "before",
                   cells: int = 1024, position: str | None = None) -> DataFrame:
    """Add to every row the total ``amount`` of the rows of its group that come before it.

    The order is by the hash of ``key``, then ``key``; with ``position``, a column of numbers
    spread from 0 to 1, it is by that first, nulls last.  A group is cut into ``cells`` ranges of
    the hash or position: totals per range are summed first, so no task orders more than one range
    of a group, however large the group is.  ``group`` must not be null.
    """
    hashed = F.xxhash64(F.col(key))
    cell, order = F.shiftrightunsigned(hashed, 32) % F.lit(cells), [hashed, F.col(key)]
    if position is not None:
        cell = F.greatest(F.lit(0), F.least(F.lit(cells - 1), F.floor(F.col(position) * cells)))
        order = [F.col(position).asc_nulls_last(), *order]
    rows = rows.withColumn("_amount", amount).withColumn("_cell", cell)
    start = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_cell").agg(F.sum("_amount").alias("_total"))
              .select(group, "_cell", F.coalesce(F.sum("_total").over(start), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_cell").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop("_amount", "_cell", "_start"))

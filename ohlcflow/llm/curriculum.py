"""Mixing sources to target weights that change over the training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.running import running_totals


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """Words that the mix takes from every source: (source, source_size, weight, target).

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, get the
    ``weights`` in turn and share the total size by weight; a target stops at ``most`` times its
    source's size, and what it leaves is shared again until no target is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    table = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # a source is limited once the words per unit of weight reach most * size / weight: in that
    # order, the first source that the rest of the words cannot fill ends the limited ones
    table = table.withColumn("_full", F.col("source_size") * most / F.col("weight"))
    every = Window.partitionBy()
    earlier = Window.orderBy("_full", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    table = (table.withColumn("_words", F.sum("source_size").over(every)
                              - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
             .withColumn("_weight", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
             .withColumn("_share", F.col("_words") / F.col("_weight"))
             .withColumn("_share", F.max(F.when(F.col("_share") <= F.col("_full"), F.col("_share"))).over(every)))
    limit = F.col("source_size") * F.lit(most)
    target = F.least(limit, F.coalesce(F.col("weight") * F.col("_share"), limit))
    return table.select("source", "source_size", "weight", target.cast("double").alias("target"))


def plan_mix(docs: DataFrame, size: str = "size", key: str = "doc_id", source: str = "source",
             weights: tuple[float, ...] = (1.0, 2.0, 3.0), starts: tuple[float, ...] = (1.5, 1.0, 0.5),
             most: float = 3.0) -> DataFrame:
    """Decide how many words of every document the mix takes, and when.

    A source's weight runs in a straight line from ``start * weight`` to ``(2 - start) * weight``
    over the run, so its integral is the weight itself.  Documents of a source follow each other
    in a fixed pseudo-random order, again from the first once all are used, and the time at
    which the source's cumulative demand reaches a document is its training position (0 to 1).

    Returns ``key``, size, source, source_size, target, taken (words, repeats counted; the one
    document that meets the target's end gives a part) and positions, one for every use.
    Null sizes count as 0; a document without words is never taken, nor is a source without any.  Rows that repeat a key are
    documents of their own.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                       F.col(source).alias("source"))
    # few rows, one for each source; the text key keeps the null source apart from every other
    targets = source_targets(rows, weights, most).withColumn("_start", _start_of(weights, starts))
    group = F.concat(F.when(F.col("source").isNull(), "0").otherwise("1"), F.coalesce("source", F.lit("")))
    targets = targets.select(group.alias("_group"), "source_size", "target", "_start")
    planned = running_totals(rows.withColumn("_group", group), "_group", "_key", F.col("size"), "_before")
    planned = planned.join(targets, "_group")
    whole = F.floor(F.try_divide("target", "source_size"))
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    planned = (planned.withColumn("_whole", F.coalesce(whole, F.lit(0)).cast("int"))
               .withColumn("_part", F.coalesce(part, F.lit(0)))
               .withColumn("taken", F.col("_whole") * F.col("size") + F.col("_part"))
               .withColumn("_uses", F.when(F.col("size") > 0, F.col("_whole") + (F.col("_part") > 0).cast("int"))
                           .otherwise(0)))

    def position(use):
        demand = F.least(F.lit(1.0), (use * F.col("source_size") + F.col("_before")) / F.col("target"))
        a = F.col("_start")
        bend = F.lit(1.0) - a
        return F.when(a == 1.0, demand).otherwise((F.sqrt(a * a + 4 * bend * demand) - a) / (2 * F.nullif(bend, F.lit(0.0))))

    uses = F.when(F.col("_uses") > 0, F.sequence(F.lit(0), F.col("_uses") - 1)).otherwise(F.array().cast("array<int>"))
    return planned.select(F.col("_key").alias(key), "size", "source", "source_size", "target",
                          F.col("taken").cast("long").alias("taken"), F.transform(uses, position).alias("positions"))


def _start_of(weights: tuple[float, ...], starts: tuple[float, ...]):
    pairs = [F.lit(x) for pair in dict(zip(weights, starts)).items() for x in pair]
    return F.element_at(F.create_map(*pairs), F.col("weight"))

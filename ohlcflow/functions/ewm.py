"""Exponential recurrences over ordered series as window aggregates.

For a series x with decay d = 1 - alpha and zero-based row position i, both
exponential averages follow from the decayed sum

    S[i] = sum over m <= i of d**(i - m) * x[m]

* bias-adjusted average:  alpha * S[i] / (1 - d**(i + 1))
* recursive average:      alpha * S[i] + d**(i + 1) * x[0]
  (the recursion y0 = x0, y[t] = d * y[t-1] + alpha * x[t], unrolled).

A running sum of x * d**(-i) overflows on long series, so rows are cut into
blocks of B rows, B chosen so that d**B < 1e-16.  Within a block, with j the
position inside it, ``d**j * sum(x * d**(-j))`` is a running window sum; the last
local sums of all earlier blocks, each weighing d**B less than the next, are
carried in with weight d**(j + 1).  So nothing is forgotten: where recent inputs
are all zero, as gains and losses are in a flat market, the old ones still
decide.  Everything stays in JVM window operators, without a Python worker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPS_LOG = math.log(1e-16)


@dataclass(frozen=True)
class Ewm:
    """One exponential average: ``out`` from column ``x`` with weight ``alpha``."""

    out: str
    x: str
    alpha: float
    adjust: bool

    @property
    def decay(self) -> float:
        return 1.0 - self.alpha


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def block_rows(decay: float) -> int:
    """Smallest power of two B with decay**B <= 1e-16."""
    if decay <= 0.0:
        return 1
    need = _EPS_LOG / math.log(decay)
    b = 1
    while b < need:
        b *= 2
    return b


def _groups(specs: list[Ewm]) -> dict[int, list[Ewm]]:
    """Share one block size between specs when decay**(-B) stays far from overflow."""
    out: dict[int, list[Ewm]] = {}
    for s in sorted(specs, key=lambda s: -block_rows(s.decay)):
        placed = False
        for b, members in out.items():
            if s.decay > 0 and b * -math.log(s.decay) < 600:
                members.append(s)
                placed = True
                break
        if not placed:
            out.setdefault(block_rows(s.decay), []).append(s)
    return out


def _fading(weight: float):
    return lambda total, end: total * F.lit(weight) + end


def with_ewm(df: DataFrame, specs: list[Ewm], key: str = "symbol", order: str = "ts",
             pos: str = "_pos") -> DataFrame:
    """Add exponential averages per ``key`` in ``order``.

    ``pos`` must hold the zero-based row position of each row within its key
    (``row_number() - 1``).  Inputs must be non-null.  Costs two window passes
    per block size (block-local sums, then the carry), with no extra exchange:
    both windows are partitioned by ``key`` or by ``key`` plus the block.
    """
    w_key = Window.partitionBy(key).orderBy(order)
    before = w_key.rowsBetween(Window.unboundedPreceding, -1)
    upto = w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = F.col(pos)
    temps: list[str] = []
    groups = _groups([s for s in specs if s.decay > 0])
    for b in groups:
        df = df.withColumn(f"_blk{b}", F.floor(p / F.lit(b))).withColumn(f"_j{b}", p % F.lit(b))
        temps += [f"_blk{b}", f"_j{b}"]
    # Block-local decayed sums: one window pass per block size.
    for b, members in groups.items():
        jc = F.col(f"_j{b}")
        w_blk = (Window.partitionBy(key, f"_blk{b}").orderBy(order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        df = df.select("*", *[
            (F.pow(F.lit(s.decay), jc) * F.sum(F.col(s.x) * F.pow(F.lit(s.decay), -jc)).over(w_blk))
            .alias(f"_loc_{s.out}") for s in members])
        temps += [f"_loc_{s.out}" for s in members]
    # Carry the previous block's sum in, and add the seed of recursive averages.
    outs = []
    for b, members in groups.items():
        jc = F.col(f"_j{b}")
        for s in members:
            a, d = F.lit(s.alpha), F.lit(s.decay)
            ends = F.collect_list(F.when(jc == b - 1, F.col(f"_loc_{s.out}"))).over(before)
            carry = F.aggregate(ends, F.lit(0.0), _fading(s.decay ** b))
            total = F.col(f"_loc_{s.out}") + F.pow(d, jc + 1) * carry
            if s.adjust:
                value = a * total / (F.lit(1.0) - F.pow(d, p + 1))
            else:
                value = a * total + F.pow(d, p + 1) * F.first(F.col(s.x)).over(upto)
            outs.append(value.alias(s.out))
    outs += [F.col(s.x).cast("double").alias(s.out) for s in specs if s.decay <= 0]
    return df.select("*", *outs).drop(*temps)

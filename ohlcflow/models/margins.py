"""Support-vector machines fitted many at a time: one pass over the rows serves all of them.

Every fit minimizes ``0.5 |w|^2 + C * sum(loss)`` over its rows, with the hinge loss for classes and
the epsilon-insensitive loss for numbers.  A pass adds up each fit's loss, gradient and curvature,
so a search over settings and folds takes as many passes as its slowest fit, about twenty, and not
thousands of small jobs.  Both losses have a corner; it is rounded over a width that shrinks from
step to step, which lets Newton's method follow the solution down to the sharp loss.

Over many rows, every fit is first solved for a sample of them within one task.  That only says
where to start: the passes over all rows go on until nothing is left to gain, but few are needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.models.stages import fourier_weights

STEPS = np.array([1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05, 0.02, 0.0])
_BLOCK = 8192  # rows mapped at once
START_ROWS = 32768  # in the sample that gives the first weights, about


@dataclass(frozen=True)
class MarginFit:
    """One fit: its strength, the width of its radial kernel (None: linear) and the fold it leaves out."""
    C: float
    gamma: float | None = None
    without: int | None = None


@dataclass
class _State:
    weights: np.ndarray
    direction: np.ndarray
    width: float  # over which the corner of the loss is rounded
    open: bool = True

    def packed(self) -> np.ndarray:
        return np.concatenate([self.weights, self.direction, [self.width, self.open]])

    def unpack(self, values: np.ndarray) -> None:
        self.weights, self.direction = values[:-2].reshape(2, -1).copy()
        self.width, self.open = float(values[-2]), bool(values[-1])


def kernel_map(x: np.ndarray, gamma: float | None, features: int, seed: int) -> np.ndarray:
    """Rows in the space where the kernel is a plain product, with a 1 for the intercept."""
    if gamma is not None:
        w, b = fourier_weights(x.shape[1], features, gamma, seed)
        x = np.sqrt(2.0 / features) * np.cos(x @ w + b)
    return np.column_stack([x, np.ones(len(x))])


def _slack(y: np.ndarray, f: np.ndarray, epsilon: float | None) -> np.ndarray:
    return 1 - y * f if epsilon is None else np.abs(y - f) - epsilon


def _loss(slack: np.ndarray, width: float) -> np.ndarray:
    """The rounded loss: a parabola over ``width``, then a straight line."""
    part = np.clip(slack / width + 0.5, 0, 1)
    return part * (slack + width / 2 * (1 - part))


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(start, _BLOCK)
            x = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
            yield x, part.column("y").to_numpy(), part.column("fold").to_numpy()


def _sums(z: np.ndarray, y: np.ndarray, fold: np.ndarray, fits: list[tuple[MarginFit, _State]], epsilon: float | None) -> list[np.ndarray]:
    """What the next steps of fits in one space need to know of some rows.

    For every fit these are the number of its rows, the losses of all steps, slope and curvature.
    The products with all weights, and those that give the slopes, are taken for all fits together.
    """
    here, ahead = (z @ np.column_stack(x) for x in ([state.weights for _, state in fits], [state.direction for _, state in fits]))
    slopes, found = np.zeros(here.shape), []
    upper = np.triu_indices(z.shape[1])
    for k, (fit, state) in enumerate(fits):
        mine = np.flatnonzero(fold != fit.without) if fit.without is not None else np.arange(len(y))
        own, start, step = y[mine], here[mine, k], ahead[mine, k]
        steps = STEPS if state.direction.any() else STEPS[:1]
        losses = np.array([_loss(_slack(own, start + size * step, epsilon), state.width).sum() for size in steps])
        f = start + STEPS[0] * step
        part = np.clip(_slack(own, f, epsilon) / state.width + 0.5, 0, 1)
        slopes[mine, k] = part * (-own if epsilon is None else np.sign(f - own))
        near = z[mine[(part > 0) & (part < 1)]]
        found.append((len(own), np.broadcast_to(losses, len(STEPS)) if len(steps) == 1 else losses, (near.T @ near)[upper] / state.width))
    return [np.concatenate([[rows], losses, slope, curve]) for (rows, losses, curve), slope in zip(found, slopes.T @ z)]


def _pass(fits: dict[int, tuple[MarginFit, _State]], epsilon: float | None, features: int, seed: int):
    spaces: dict[float | None, list[int]] = {}
    for k, (fit, _) in fits.items():
        spaces.setdefault(fit.gamma, []).append(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for x, y, fold in row_blocks(batches):
            for gamma, own in spaces.items():
                for k, new in zip(own, _sums(kernel_map(x, gamma, features, seed), y, fold, [fits[k] for k in own], epsilon)):
                    sums[k] = sums[k] + new if k in sums else new
        yield pa.RecordBatch.from_pydict({"fit": pa.array(sums.keys(), pa.int32()), "total": pa.array((s.tobytes() for s in sums.values()), pa.binary())})
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, total in zip(batch.column("fit").to_pylist(), batch.column("total").to_pylist()):
            sums[k] = sums.get(k, 0) + np.frombuffer(total)
    yield pa.RecordBatch.from_pydict({"fit": pa.array(sums.keys(), pa.int32()), "total": pa.array((s.tobytes() for s in sums.values()), pa.binary())})


def totals_by_fit(parts: DataFrame, partitions: int, finish: Callable | None = None) -> dict[int, np.ndarray]:
    """Sums over all partitions, added by tasks in several levels: the driver gets one row for each fit.

    With ``finish``, the task that has a fit's sums makes of them what the driver gets.
    """
    while partitions > 32:
        partitions = math.ceil(partitions / 32)
        parts = parts.repartition(partitions).mapInArrow(_added, parts.schema)
    if partitions > 1:
        parts = parts.repartition(min(partitions, 8), "fit").mapInArrow(_added, parts.schema)
    if finish:
        parts = parts.mapInArrow(finish, parts.schema)
    return {row["fit"]: np.frombuffer(row["total"]) for row in parts.collect()}


def _advance(fits: dict[int, tuple[MarginFit, _State]], sharp: float):
    """The state of every fit after its next step: a hundredth of the size of the curvature it is found from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, total in zip(batch.column("fit").to_pylist(), batch.column("total").to_pylist()):
                fit, state = fits[k][0], replace(fits[k][1])
                _step(fit, state, np.frombuffer(total), sharp)
                yield pa.RecordBatch.from_pydict({"fit": pa.array([k], pa.int32()), "total": pa.array([state.packed().tobytes()], pa.binary())})
    return run


def margin_rows(data: DataFrame, features: str, label: str, fold: str | None = None) -> DataFrame:
    """The columns x, y and fold that fits read, cached; the caller releases them."""
    return data.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"),
                       (F.col(fold).cast("int") if fold else F.lit(-1)).alias("fold")).persist()


def _start_from_sample(rows: DataFrame, count: int, states: dict[MarginFit, _State], sharp: float, epsilon: float | None,
                       features: int, seed: int, passes: int) -> None:
    """Move every fit to the solution for a sample of the rows, each solved in a task of its own."""
    part = rows.sample(START_ROWS / count, seed).toPandas()
    if not len(part):
        return
    x, y, fold = np.stack(part["x"].to_numpy()), part["y"].to_numpy(), part["fold"].to_numpy()
    fits, scale = list(states.items()), count / len(part)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                fit, state = fits[k]
                mine = fold != fit.without if fit.without is not None else slice(None)
                z = kernel_map(x[mine], fit.gamma, features, seed)
                for _ in range(passes):
                    if len(z) and state.open:
                        _step(replace(fit, C=fit.C * scale), state, _sums(z, y[mine], fold[mine], [(fit, state)], epsilon)[0], sharp)
                yield pa.RecordBatch.from_pydict({"id": [k], "weights": [state.weights.tobytes()], "width": [float(state.width)]})

    jobs = rows.sparkSession.range(0, len(fits), 1, len(fits))
    for row in jobs.mapInArrow(solve, "id long, weights binary, width double").collect():
        state = fits[row["id"]][1]
        state.weights, state.width = np.frombuffer(row["weights"]).copy(), row["width"]


def fit_margins(rows: DataFrame, fits: list[MarginFit], epsilon: float | None = None, features: int = 128, seed: int = 42,
                passes: int = 80) -> dict[MarginFit, np.ndarray]:
    """Weights of every fit, the intercept last; ``rows`` come from ``margin_rows``.

    Without ``epsilon`` y is a class, 0 or 1; with it y is a number and errors up to ``epsilon``
    cost nothing.  The intercept is not held back.
    """
    if epsilon is None:
        rows = rows.withColumn("y", 2 * F.col("y") - 1)
        start, widest, sharp = 0.0, 4.0, 0.02
    else:
        start, spread = rows.agg(F.avg("y"), F.stddev_pop("y")).first()
        widest, sharp = 2 * (spread or 0.0) + epsilon, epsilon / 5
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("no rows to fit")
    partitions = rows.rdd.getNumPartitions()
    sizes = {fit: (first[0] if fit.gamma is None else features) + 1 for fit in fits}
    states = {fit: _State(np.append(np.zeros(n - 1), start), np.zeros(n), widest) for fit, n in sizes.items()}
    count = rows.count()
    if count > 4 * START_ROWS:
        _start_from_sample(rows, count, states, sharp, epsilon, features, seed, passes)
    for _ in range(passes):
        going = {k: (fit, states[fit]) for k, fit in enumerate(fits) if states[fit].open}
        if not going:
            break
        found = totals_by_fit(rows.mapInArrow(_pass(going, epsilon, features, seed), "fit int, total binary"), partitions,
                              _advance(going, sharp))
        for k, (fit, state) in going.items():
            if k in found:
                state.unpack(found[k])
            else:  # no rows at all
                _step(fit, state, np.zeros(1 + len(STEPS) + sizes[fit] * (sizes[fit] + 3) // 2), sharp)
    return {fit: state.weights for fit, state in states.items()}


def _step(fit: MarginFit, state: _State, total: np.ndarray, least: float) -> None:
    """Take the best of the steps tried and aim anew, or sharpen the loss once little is left to gain."""
    n = len(state.weights)
    rows, losses, total = total[0], total[1: 1 + len(STEPS)], total[1 + len(STEPS):]
    held = np.ones(n)
    held[-1] = 0  # the intercept costs nothing
    tried = state.weights + np.outer(STEPS, state.direction)
    costs = fit.C * losses + 0.5 * (tried ** 2 @ held)
    best = int(np.argmin(costs)) if state.direction.any() else 0
    state.weights = tried[best]
    # rounding a tenth of the mean error away changes the cost by far less than a thousandth
    sharp = max(least, 0.1 * losses[best] / max(1.0, rows))
    if best == 0:
        slope = fit.C * total[:n] + held * state.weights
        curve = np.zeros((n, n))
        curve[np.triu_indices(n)] = total[n:]  # the lower half mirrors the upper one
        curve = fit.C * (curve + np.triu(curve, 1).T) + np.diag(held)
        curve[-1, -1] += 1e-6 * max(1.0, np.trace(curve) / n)
        state.direction = -np.linalg.solve(curve, slope)
        gain = -slope @ state.direction / 2
        if gain > (1e-5 if state.width <= 1.5 * sharp else 1e-3) * (1e-9 + abs(costs[0])):
            return
    elif STEPS[best] > 0:
        state.direction = np.zeros(n)  # the slope is known for full steps only: measure it here
        return
    state.open = state.width > 1.5 * sharp
    state.width = max(sharp, state.width / 4)
    state.direction = np.zeros(n)


class MarginModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the weights of one fit; a classifier also writes ``rawPrediction``, the margins of both classes."""
    weights = Param(Params._dummy(), "weights", "weights, the intercept last", typeConverter=TypeConverters.toListFloat)
    gamma = Param(Params._dummy(), "gamma", "radial kernel width, negative for a linear model", typeConverter=TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of the random map", typeConverter=TypeConverters.toInt)
    classifier = Param(Params._dummy(), "classifier", "whether the sign of the margin is a class", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", weights: list[float] | None = None, gamma: float = -1.0, seed: int = 42,
                 classifier: bool = True):
        super().__init__()
        self._setDefault(gamma=-1.0, seed=42, classifier=True)
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, fit: MarginFit, weights: np.ndarray, features: str, seed: int = 42, classifier: bool = True) -> MarginModel:
        return cls(featuresCol=features, weights=weights.tolist(), gamma=-1.0 if fit.gamma is None else fit.gamma, seed=seed,
                   classifier=classifier)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights, gamma = np.array(self.getOrDefault(self.weights)), self.getOrDefault(self.gamma)
        seed = self.getOrDefault(self.seed)

        @F.pandas_udf("double")
        def margin(x: pd.Series) -> pd.Series:
            if not len(x):
                return pd.Series([], dtype=float)
            return pd.Series(kernel_map(np.stack(x.to_numpy()), None if gamma < 0 else gamma, len(weights) - 1, seed) @ weights)

        found = dataset.withColumn("_margin", margin(vector_to_array(self.getFeaturesCol())))
        if not self.getOrDefault(self.classifier):
            return found.withColumnRenamed("_margin", "prediction")
        return (found.withColumn("rawPrediction", array_to_vector(F.array(-F.col("_margin"), "_margin")))
                .withColumn("prediction", (F.col("_margin") > 0).cast("double")).drop("_margin"))


def fold_accuracy(rows: DataFrame, fitted: dict[MarginFit, np.ndarray], seed: int = 42) -> dict[MarginFit, float]:
    """Share of right classes of every fit in the fold that it left out, from one pass."""
    order = list(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, all_ = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for x, y, fold in row_blocks(batches):
            for k, fit in enumerate(order):
                mine = fold == fit.without
                if mine.any():
                    margin = kernel_map(x[mine], fit.gamma, len(fitted[fit]) - 1, seed) @ fitted[fit]
                    right[k] += ((margin > 0) == (y[mine] > 0)).sum()
                    all_[k] += mine.sum()
        yield pa.RecordBatch.from_pydict({"fit": np.arange(len(order)), "right": right, "n": all_})

    sums = rows.mapInArrow(run, "fit long, right long, n long").groupBy("fit").agg(F.sum("right"), F.sum("n")).collect()
    return {order[k]: right / n if n else 0.0 for k, right, n in sums}

"""Ridge logistic regressions of all folds of a cross-validation, fitted in the same passes.

Every fit minimizes ``0.5 |w|^2 + sum(log loss)`` times its strength, with a free intercept.  Newton's
method needs about eight passes over the rows, whatever their number, and one pass serves all folds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ohlcflow.models.margins import row_blocks, totals_by_fit

Scale = tuple[np.ndarray, np.ndarray]  # means and deviations of a fold's training rows


def _inputs(x: np.ndarray, scale: Scale) -> np.ndarray:
    return np.column_stack([(x - scale[0]) / scale[1], np.ones(len(x))])


def _summed(rows: DataFrame, scales: list[Scale], part) -> dict[int, np.ndarray]:
    """For each fold, the sum over all blocks of rows of what ``part(fold, x, y, folds)`` gives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = dict.fromkeys(range(len(scales)), 0)
        for x, y, folds in row_blocks(batches):
            for f in sums:
                sums[f] = sums[f] + part(f, x, y, folds)
        sums = {f: total for f, total in sums.items() if np.ndim(total)}
        yield pa.RecordBatch.from_pydict({"fit": pa.array(sums.keys(), pa.int32()), "total": pa.array((s.tobytes() for s in sums.values()), pa.binary())})

    return totals_by_fit(rows.mapInArrow(run, "fit int, total binary"), rows.rdd.getNumPartitions())


def fit_logistic_folds(rows: DataFrame, scales: list[Scale], c: float = 1.0, passes: int = 100) -> list[np.ndarray]:
    """Weights of every fold's fit to the other folds, the intercept last; ``rows`` have x, y (0 or 1) and fold."""
    n = len(scales[0][0]) + 1
    held = np.append(np.ones(n - 1), 0)  # the intercept costs nothing
    weights = [np.zeros(n) for _ in scales]
    before = [(np.inf, w) for w in weights]
    going = set(range(len(scales)))
    for _ in range(passes):
        def part(f: int, x: np.ndarray, y: np.ndarray, folds: np.ndarray) -> np.ndarray:
            if f not in going:
                return np.zeros(1 + n + n * n)
            mine = folds != f
            z, own = _inputs(x[mine], scales[f]), y[mine]
            margin = z @ weights[f]
            p = 0.5 + 0.5 * np.tanh(margin / 2)
            return np.concatenate([[(np.logaddexp(0, margin) - own * margin).sum()], (p - own) @ z, ((z * (p * (1 - p))[:, None]).T @ z).ravel()])

        found = _summed(rows, scales, part)
        for f in list(going):
            total = c * found.get(f, np.zeros(1 + n + n * n))
            cost = total[0] + 0.5 * weights[f] ** 2 @ held
            if cost > before[f][0] * (1 + 1e-12):  # too long a step
                weights[f] = (weights[f] + before[f][1]) / 2
                continue
            slope, curve = total[1: n + 1] + held * weights[f], total[n + 1:].reshape(n, n) + np.diag(held)
            curve[-1, -1] += 1e-9
            step = np.linalg.solve(curve, slope)
            before[f], weights[f] = (cost, weights[f]), weights[f] - step
            if slope @ step <= 1e-12 * (1 + cost):
                going.remove(f)
        if not going:
            break
    return weights


def logistic_fold_accuracy(rows: DataFrame, scales: list[Scale], weights: list[np.ndarray]) -> dict[int, tuple[int, float]]:
    """Rows of every fold and the share of them that the fold's fit, which has not seen them, classifies right."""
    def part(f: int, x: np.ndarray, y: np.ndarray, folds: np.ndarray) -> np.ndarray:
        mine = folds == f
        return np.array([mine.sum(), ((_inputs(x[mine], scales[f]) @ weights[f] > 0) == (y[mine] > 0)).sum()], float)

    return {f: (int(n), float(right / n)) for f, (n, right) in _summed(rows, scales, part).items() if n}

"""Support-vector fits: how few passes they take, who adds up their sums, and where they end."""

import numpy as np

from ohlcflow.functions.columns import right_sized
from ohlcflow.models import margins
from ohlcflow.models.margins import MarginFit, fit_margins


def test_the_driver_gets_one_row_for_each_fit(spark, monkeypatch):
    rng = np.random.default_rng(4)
    data = [(x.tolist(), float(x[0] > 0), k % 2) for k, x in enumerate(rng.normal(size=(400, 3)))]
    rows = spark.createDataFrame(data, "x array<double>, y double, fold int").repartition(12)
    fits, received = [MarginFit(1.0), MarginFit(10.0, 0.1), MarginFit(1.0, None, 0)], []
    sizes = []
    frame = type(rows)
    for name in ("collect", "toLocalIterator"):
        def counted(self, *args, _take=getattr(frame, name), **options):
            found = list(_take(self, *args, **options))
            received.append(len(found))
            sizes.extend(len(row["total"]) for row in found if "total" in row)
            return found
        monkeypatch.setattr(frame, name, counted)
    weights = fit_margins(rows, fits)
    assert max(received) <= len(fits)
    assert max(sizes) <= 8 * (2 * 129 + 2)  # weights and direction, not the curvature between all pairs of inputs
    assert np.argmax(np.abs(weights[fits[0]][:-1])) == 0


def test_a_fit_over_many_rows_takes_few_passes_and_ends_at_the_same_cost(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 3))
    y = 100 + 20 * np.sin(x[:, 0]) + 5 * x[:, 1] + rng.normal(size=6000)
    rows = spark.createDataFrame([(a.tolist(), float(b), k % 3) for k, (a, b) in enumerate(zip(x, y))],
                                 "x array<double>, y double, fold int").repartition(4).persist()
    passes, add = [], margins.totals_by_fit
    monkeypatch.setattr(margins, "totals_by_fit", lambda *args: passes.append(1) or add(*args))
    fit = MarginFit(1.0, 0.2)

    def cost(weights):
        errors = np.abs(margins.kernel_map(x, fit.gamma, 32, 42) @ weights - y)
        return 0.5 * (weights[:-1] ** 2).sum() + np.maximum(errors - 0.1, 0).sum()

    plain = cost(fit_margins(rows, [fit], epsilon=0.1, features=32)[fit])
    before = len(passes)
    monkeypatch.setattr(margins, "START_ROWS", 1000)
    started = cost(fit_margins(rows, [fit], epsilon=0.1, features=32)[fit])
    rows.unpersist()
    assert len(passes) - before <= before / 2
    assert abs(started - plain) < 1e-3 * plain


def test_iterative_fits_run_at_most_two_tasks_a_core(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 8 * cores)
    assert right_sized(rows, 10).rdd.getNumPartitions() == 1
    assert right_sized(rows, 200_000 * 6 * cores).rdd.getNumPartitions() == 2 * cores
    assert right_sized(rows, 2_000_000 * 3 * cores).rdd.getNumPartitions() == 3 * cores
    assert right_sized(rows, 200_000 * 6 * cores, side_by_side=2).rdd.getNumPartitions() == cores

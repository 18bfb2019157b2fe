import datetime as dt
import time

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from ohlcflow.models.stages import PlattCalibrationModel, PopulationScaler, RandomFourierFeatures
from ohlcflow.models.svc import SupportVectorClassifier


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "a double, c double")
    model = PopulationScaler(inputCols=["a", "c"]).fit(df)
    out = model.transform(df).toPandas()
    a = np.array([1, 2, 3, 6.0])
    np.testing.assert_allclose(out["a_z"], (a - a.mean()) / a.std())
    assert (out["c_z"] == 0).all()


def test_rbf_features_separate_xor_better_than_linear(spark, tmp_path):
    rng = np.random.default_rng(5)
    pts = []
    for cx, cy, lab in [(-2, -2, 0), (2, 2, 0), (-2, 2, 1), (2, -2, 1)]:
        for _ in range(120):
            pts.append((float(cx + rng.normal(scale=0.5)), float(cy + rng.normal(scale=0.5)), float(lab)))
    df = VectorAssembler(inputCols=["x", "y"], outputCol="f").transform(
        spark.createDataFrame(pts, "x double, y double, label double"))
    train, test = df.randomSplit([0.7, 0.3], seed=3)

    def acc(model):
        return model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]

    rbf = SupportVectorClassifier(featuresCol="f", labelCol="label", C=10.0, kernel="rbf", gamma=0.5,
                                  numFeatures=64).fit(train)
    lin = SupportVectorClassifier(featuresCol="f", labelCol="label", C=10.0, kernel="linear").fit(train)
    assert acc(rbf) > 0.95 and acc(rbf) > acc(lin) + 0.2
    path = str(tmp_path / "svc")
    rbf.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = rbf.transform(test).select("prediction").collect()
    b = again.transform(test).select("prediction").collect()
    assert a == b


def test_platt_probability_is_monotone(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([-m, m]),) for m in np.linspace(-3, 3, 13)], ["rawPrediction"])
    out = PlattCalibrationModel(a=-1.7, b=0.2).transform(df).orderBy("margin").toPandas()
    assert (np.diff(out["p_up"]) >= 0).all() and out["p_up"].between(0, 1).all()


@pytest.mark.parametrize("epsilon", [None, 0.1])
@pytest.mark.parametrize("gamma", [None, 0.2])
def test_margin_fits_are_optimal(spark, epsilon, gamma):
    """The dual problem bounds the cost from below: a small gap proves that little is left to gain."""
    from ohlcflow.models.margins import MarginFit, fit_margins, kernel_map, margin_rows
    rng = np.random.default_rng(0)
    x = rng.normal(size=(800, 4))
    y = x[:, 0] * x[:, 1] + 0.5 * x[:, 2] + rng.normal(size=800) * 0.5
    y = (y > 0).astype(float) if epsilon is None else 100 * y + 3000
    data = VectorAssembler(inputCols=list("abcd"), outputCol="f").transform(
        spark.createDataFrame([(*map(float, row), float(v), k % 3) for k, (row, v) in enumerate(zip(x, y))],
                              "a double, b double, c double, d double, y double, fold int")).repartition(3)
    fits = [MarginFit(1.0, gamma), MarginFit(1.0, gamma, without=1)]
    found = fit_margins(margin_rows(data, "f", "y", "fold"), fits, epsilon)
    for fit in fits:
        mine = np.arange(800) % 3 != (-1 if fit.without is None else fit.without)
        z, w = kernel_map(x, gamma, 128, 42)[mine], found[fit]
        target = y[mine] if epsilon is not None else 2 * y[mine] - 1
        error = np.abs(target - z @ w) - epsilon if epsilon is not None else 1 - target * (z @ w)
        sign = np.sign(target - z @ w) if epsilon is not None else target
        cost = np.maximum(error, 0).sum() + (w[:-1] ** 2).sum() / 2
        width = max(0.02, 0.1 * np.maximum(error, 0).mean())
        force = sign * np.clip(error / width + 0.5, 0, 1)
        bound = force @ target - (epsilon or 0) * np.abs(force).sum() - ((force @ z)[:-1] ** 2).sum() / 2 - force.sum() * w[-1]
        assert bound <= cost * 1.001 and cost - bound < 0.01 * cost


def test_the_newest_complete_model_of_any_run_is_found(spark, tmp_path):
    from ohlcflow.models.persist import load_model, newest_model, save_model
    pattern = f"{tmp_path}/*/price"
    assert newest_model(spark, pattern) is None
    assembler = PipelineModel([VectorAssembler(inputCols=["a"], outputCol="x")])
    for run in ("run-b", "run-a"):
        save_model(spark, assembler, f"{tmp_path}/{run}/price", {"run": run})
        time.sleep(1.1)
    assembler.write().save(f"{tmp_path}/run-c/price")
    assert load_model(spark, newest_model(spark, pattern))[1] == {"run": "run-a"}


def test_random_starts_of_all_cluster_counts_run_side_by_side(spark, monkeypatch):
    from threading import Barrier
    from types import SimpleNamespace
    from ohlcflow.plans import experiments
    from ohlcflow.schema import CLF_FEATURES
    rng, together = np.random.default_rng(6), Barrier(2, timeout=60)
    rows = spark.createDataFrame([(*x.tolist(), "train") for x in rng.normal(1e6, 1, size=(60, len(CLF_FEATURES)))],
                                 ", ".join(f"{c} double" for c in CLF_FEATURES) + ", split string")

    def start(k, **options):
        def fit(train):
            together.wait()
            return SimpleNamespace(clusterCenters=lambda: rng.normal(size=(k, len(CLF_FEATURES))))
        return SimpleNamespace(fit=fit)

    monkeypatch.setattr(experiments, "time_split", lambda *args: rows)
    monkeypatch.setattr(experiments, "KMeans", start)
    found = experiments.kmeans_elbow(spark, "unused", ks=(2, 3)).collect()
    assert [sum(r["size"] for r in found if r["k"] == k) for k in (2, 3)] == [60, 60]


def test_both_models_of_the_round_trip_train_side_by_side(spark, monkeypatch, tmp_path):
    from threading import Barrier
    from ohlcflow.plans import production
    together = Barrier(2, timeout=30)

    def train(*args):
        together.wait()
        raise LookupError("both have started")

    monkeypatch.setattr(production, "train_price_model", train)
    monkeypatch.setattr(production, "train_direction_model", train)
    with pytest.raises(LookupError):
        production.model_round_trip(spark, str(tmp_path))

"""Logistic regressions of all folds at once against Spark ML's, fitted one by one."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from ohlcflow.models.logistic import fit_logistic_folds


def test_folds_fitted_together_reach_the_optimum_in_few_passes(spark):
    rng = np.random.default_rng(6)
    data = [(x.tolist(), float(x[0] - x[1] + rng.normal() > 0.3), k % 3) for k, x in enumerate(rng.normal(size=(600, 4)))]
    rows = spark.createDataFrame(data, "x array<double>, y double, fold int").repartition(5).persist()
    found = fit_logistic_folds(rows, [(np.zeros(4), np.ones(4))] * 3, passes=10)
    for fold, weights in enumerate(found):
        train = rows.where(rows.fold != fold).withColumn("features", array_to_vector("x"))
        model = LogisticRegression(labelCol="y", regParam=1.0 / train.count(), maxIter=1000, tol=1e-12, standardization=False).fit(train)
        np.testing.assert_allclose(weights, [*model.coefficients, model.intercept], atol=1e-5)

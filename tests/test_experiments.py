"""Model experiment jobs against NumPy on the feature table of the small data set."""

import numpy as np
import pandas as pd
import pytest

from ohlcflow.plans import experiments as ex
from ohlcflow.plans.features import stored_feature_rows
from ohlcflow.schema import CLF_FEATURES, REG_FEATURES


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _lstsq(X, y):
    mx, my = X.mean(0), y.mean()
    beta = np.linalg.lstsq(X - mx, y - my, rcond=None)[0]
    return beta, my - mx @ beta


def test_linear_regression_fit_matches_numpy(spark, data_dir):
    got = {r["term"]: r for r in ex.linear_regression_fit(spark, data_dir).collect()}
    rows = ex.time_split(spark, data_dir).toPandas()
    tr, te = rows[rows.split == "train"], rows[rows.split == "test"]
    X = tr[REG_FEATURES].to_numpy(float)
    sd = X.std(0)
    sd[sd == 0] = 1
    z = lambda d: (d[REG_FEATURES].to_numpy(float) - X.mean(0)) / sd
    beta, b0 = _lstsq(z(tr), tr.target_close.to_numpy())
    np.testing.assert_allclose([got[f]["coefficient"] for f in REG_FEATURES], beta, rtol=1e-6, atol=1e-6)
    assert got["intercept"]["coefficient"] == pytest.approx(b0, rel=1e-9)
    pred = z(te) @ beta + b0
    y = te.target_close.to_numpy()
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got["intercept"]["test_r2"] == pytest.approx(r2, abs=1e-9)


def test_per_symbol_fits_match_numpy(spark, data_dir):
    got = {r["symbol"]: r for r in ex.per_symbol_linear_fits(spark, data_dir).collect()}
    rows = stored_feature_rows(spark, data_dir).toPandas()
    for sym, g in rows.groupby("symbol"):
        X, y = g[REG_FEATURES].to_numpy(float), g.target_close.to_numpy()
        beta, b0 = _lstsq(X, y)
        res = y - (X @ beta + b0)
        assert got[sym]["n"] == len(g)
        assert got[sym]["rmse"] == pytest.approx(np.sqrt((res ** 2).mean()), rel=1e-5, abs=1e-9)


def test_logistic_coefficients_are_at_the_optimum(spark, data_dir):
    got = ex.logistic_classifier(spark, data_dir).toPandas()
    w = got.set_index("term").coefficient
    rows = ex.standard_split(spark, data_dir).toPandas()
    tr = rows[rows.split == "train"]
    X = tr[CLF_FEATURES].to_numpy(float)
    sd = X.std(0)
    sd[sd == 0] = 1
    Z = (X - X.mean(0)) / sd
    y = tr.target_movement.to_numpy(float)
    coef, b = w[CLF_FEATURES].to_numpy(), w["intercept"]
    p = 1 / (1 + np.exp(-(Z @ coef + b)))
    # gradient of 0.5|w|^2 + C * sum(log loss) with C = 1; intercept unpenalized
    grad_w = coef + Z.T @ (p - y)
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 * max(1.0, len(y) ** 0.5)
    assert abs(grad_b) < 1e-3 * max(1.0, len(y) ** 0.5)


def test_gaussian_nb_moments(spark, data_dir):
    got = ex.gaussian_nb(spark, data_dir).toPandas()
    assert len(got) == 62
    priors = got.groupby("class").prior.first()
    assert priors.sum() == pytest.approx(1.0)

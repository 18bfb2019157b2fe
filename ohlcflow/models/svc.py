"""Support-vector direction classifiers as a Spark ML estimator and as a search over settings.

``SupportVectorClassifier`` minimizes ``0.5 |w|^2 + C * sum(hinge)``; ``kernel='rbf'`` maps the
inputs to random Fourier features first, an approximation of the radial kernel.  Fitting returns a
PipelineModel, so the result saves and loads like any other Spark model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import DataFrame

from ohlcflow.functions.columns import right_sized
from ohlcflow.models.margins import MarginFit, MarginModel, fit_margins, fold_accuracy, margin_rows


class SupportVectorClassifier(Estimator, HasFeaturesCol, HasLabelCol):
    C = Param(Params._dummy(), "C", "inverse regularization strength", typeConverter=TypeConverters.toFloat)
    kernel = Param(Params._dummy(), "kernel", "'linear' or 'rbf'", typeConverter=TypeConverters.toString)
    gamma = Param(Params._dummy(), "gamma", "rbf width", typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "random features for rbf", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random map", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", C: float = 1.0,
                 kernel: str = "rbf", gamma: float = 0.1, numFeatures: int = 128, seed: int = 42):
        super().__init__()
        self._setDefault(C=1.0, kernel="rbf", gamma=0.1, numFeatures=128, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        fit = MarginFit(self.getOrDefault(self.C), self.getOrDefault(self.gamma) if self.getOrDefault(self.kernel) == "rbf" else None)
        rows, seed = margin_rows(dataset, self.getFeaturesCol(), self.getLabelCol()), self.getOrDefault(self.seed)
        try:
            found = fit_margins(rows, [fit], features=self.getOrDefault(self.numFeatures), seed=seed)
        finally:
            rows.unpersist()
        return PipelineModel([MarginModel.of(fit, found[fit], self.getFeaturesCol(), seed)])


@dataclass
class SvcSearch:
    """Candidates (C, gamma, kernel) with their mean accuracy over the folds, and the best one refitted."""
    scores: dict[tuple[float, float | None, str], float]
    best: tuple[float, float | None, str]
    model: MarginModel
    fold_models: dict[int, MarginModel]


def search_svc(data: DataFrame, candidates: list[tuple[float, float | None, str]], folds: int,
               features: str = "features", label: str = "label", fold: str = "fold", seed: int = 42) -> SvcSearch:
    """Cross-validate all candidates at once; the first of the best ones is fitted to all rows.

    All folds of all candidates, and every candidate on all rows, are fitted in the same passes.  A
    linear kernel has no width, so linear candidates that differ in gamma alone are one fit.
    ``fold_models`` are the best candidate's models of the folds that they left out.
    """
    rows = margin_rows(right_sized(data, data.count(), 20_000), features, label, fold)

    def fit_of(candidate, without=None) -> MarginFit:
        c, gamma, kernel = candidate
        return MarginFit(float(c), gamma if kernel == "rbf" else None, without)

    try:
        fits = dict.fromkeys(fit_of(candidate, f) for candidate in candidates for f in [None, *range(folds)])
        found = fit_margins(rows, list(fits), seed=seed)
        right = fold_accuracy(rows, {fit: w for fit, w in found.items() if fit.without is not None}, seed)
    finally:
        rows.unpersist()
    scores = {x: float(np.mean([right[fit_of(x, f)] for f in range(folds) if fit_of(x, f) in right])) for x in candidates}
    best = max(candidates, key=lambda x: scores[x])  # the first, if several are equal
    return SvcSearch(scores, best, MarginModel.of(fit_of(best), found[fit_of(best)], features, seed),
                     {f: MarginModel.of(fit_of(best, f), found[fit_of(best, f)], features, seed) for f in range(folds)})

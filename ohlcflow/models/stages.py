"""Spark ML stages the built-in library lacks, all persistable inside a PipelineModel.

* :class:`PopulationScaler` - z-scores with the training mean and *population*
  deviation (a constant column gets scale 1), as plain SQL expressions.
  Spark's ``StandardScaler`` divides by the sample deviation instead.
* :class:`RandomFourierFeatures` - the random feature map of Rahimi and Recht
  (2007), ``sqrt(2/D) * cos(x W + b)`` with ``W ~ N(0, 2 gamma)`` and
  ``b ~ U(0, 2 pi)``, whose inner products approximate the radial kernel
  ``exp(-gamma |x - y|^2)``.  A linear model on these features is an
  approximate kernel machine that trains with distributed gradient
  aggregates instead of a single-machine quadratic solver.  W and b are
  regenerated from the seed, so only four numbers are stored.
* :class:`PlattCalibrationModel` - calibrated probability ``1 / (1 + exp(a m + b))``
  of a classifier margin m.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType


class _ScalerParams(HasInputCols):
    suffix = Param(Params._dummy(), "suffix", "suffix of the standardized output columns",
                   typeConverter=TypeConverters.toString)

    def getSuffix(self) -> str:
        return self.getOrDefault(self.suffix)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit means and population deviations of ``inputCols`` in one aggregation pass."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, suffix: str = "_z"):
        super().__init__()
        self._setDefault(suffix="_z")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
        means = [float(row[f"m{i}"]) for i in range(len(cols))]
        scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        model = PopulationScalerModel(inputCols=cols, suffix=self.getSuffix(), means=means, scales=scales)
        return model


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training population deviations (0 stored as 1)",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, suffix: str = "_z",
                 means: list[float] | None = None, scales: list[float] | None = None):
        super().__init__()
        self._setDefault(suffix="_z")
        self._set(**self._input_kwargs)

    def outputCols(self) -> list[str]:
        return [c + self.getSuffix() for c in self.getInputCols()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        out = [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c + self.getSuffix())
               for c, m, s in zip(cols, means, scales)]
        return dataset.select("*", *out)


def fourier_weights(dim_in: int, dim_out: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim_in, dim_out))
    b = rng.uniform(0.0, 2.0 * np.pi, size=dim_out)
    return w, b


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    gamma = Param(Params._dummy(), "gamma", "radial kernel width", typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "output dimension D", typeConverter=TypeConverters.toInt)
    inputDim = Param(Params._dummy(), "inputDim", "input dimension", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random map", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "rff", gamma: float = 1.0,
                 numFeatures: int = 128, inputDim: int = 1, seed: int = 42):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="rff", gamma=1.0, numFeatures=128, inputDim=1, seed=42)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dim_in = self.getOrDefault(self.inputDim)
        dim_out = self.getOrDefault(self.numFeatures)
        w, b = fourier_weights(dim_in, dim_out, self.getOrDefault(self.gamma), self.getOrDefault(self.seed))
        scale = np.sqrt(2.0 / dim_out)

        @pandas_udf(ArrayType(DoubleType()))
        def feature_map(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            m = np.stack(x.to_numpy())
            z = scale * np.cos(m @ w + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(feature_map(arr)))


class PlattCalibrationModel(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """p = 1 / (1 + exp(a * margin + b)), margin = rawPrediction[1] of a binary classifier."""

    a = Param(Params._dummy(), "a", "slope", typeConverter=TypeConverters.toFloat)
    b = Param(Params._dummy(), "b", "intercept", typeConverter=TypeConverters.toFloat)
    marginCol = Param(Params._dummy(), "marginCol", "output margin column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "rawPrediction", outputCol: str = "p_up", marginCol: str = "margin",
                 a: float = -1.0, b: float = 0.0):
        super().__init__()
        self._setDefault(inputCol="rawPrediction", outputCol="p_up", marginCol="margin", a=-1.0, b=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = vector_to_array(F.col(self.getInputCol()))[1]
        a, b = self.getOrDefault(self.a), self.getOrDefault(self.b)
        return (dataset.withColumn(self.getOrDefault(self.marginCol), m)
                .withColumn(self.getOutputCol(),
                            F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * m + F.lit(b)))))

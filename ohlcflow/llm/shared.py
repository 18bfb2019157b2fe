"""Objects of bounded size that every task of a job reads."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def shared(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value; the function returned gives a task its copy.

    The value's code travels with it, so executors need not have this package installed.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)

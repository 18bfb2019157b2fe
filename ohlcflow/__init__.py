"""ohlcflow: Spark-native features, profiling, forecasting and backtesting for hourly market bars.

Every job is a DataFrame plan: raw landed rows are validated and de-duplicated,
bars of each symbol are ordered by time, window functions derive rolling,
calendar and indicator features, and Spark ML fits and applies the price and
direction models.  The subpackages are

* ``sources``   – declared-schema readers for the landed tables, bar-time
  parsing, exchange payload decoding and quarantine of bad input;
* ``functions`` – column-level helpers (safe ratios, full-window aggregates,
  exponential recurrences);
* ``operators`` – DataFrame -> DataFrame operators (features, profiles,
  series slicing, splits, metrics, linear algebra over aggregates);
* ``models``    – Spark ML stages (scaler, random Fourier features, SVC wrapper)
  and model persistence;
* ``plans``     – whole jobs taking ``(spark, data_dir)`` that read the landed
  tables and return a result DataFrame;
* ``streaming`` – Structured Streaming ingestion, stateful features and
  forecasts.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value inside Spark tasks.

    Arrow-batch functions (least-squares solves, random features, neighbour
    search) then run on executors that do not have the package installed.
    """
    try:
        import sys

        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_code_with_tasks()

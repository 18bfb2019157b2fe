"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import SparkSession

_WORK_LOCK = threading.Lock()


def local_session(app_name: str = "ohlcflow", cores: int | str = "*", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    The session time zone is pinned to UTC because bar times are zone-less wall
    clock times; AQE is on so shuffle partitions coalesce and skewed joins split
    at run time.  On a cluster use the cluster's own session instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _session_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _session_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, saved models and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``).  Executors may be lost at any
    time, so intermediate tables live there, never on a machine-local disk.
    A local master (one machine) with no folder configured gets a fresh
    temporary one; on a cluster an unset folder is an error.
    """
    with _WORK_LOCK:
        found = _session_checkpoint_dir(spark)
        if not found:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: point it at a shared folder "
                    "(HDFS, S3, ABFS, ...) before running ohlcflow jobs")
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ohlcflow-work-"))
            # Spark checkpoints into a fresh subfolder of the given one; every
            # later lookup returns that subfolder, so use it from the start
            found = _session_checkpoint_dir(spark)
    return found.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable tag naming the outputs derived from one input folder."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def run_id(spark: SparkSession) -> str:
    """Identifier of this Spark application; each run writes under its own folder."""
    return spark.sparkContext.applicationId


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder of this run, under the work folder, for outputs derived from ``data_dir``.

    Derived tables and models of a run live in a folder named by the run, so a
    job only ever replaces what the same run wrote; earlier runs' outputs are
    left alone.
    """
    return "/".join([work_dir(spark), "ohlcflow", run_id(spark), dataset_tag(data_dir), *parts])


def output_pattern(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path pattern of what ``output_dir`` names, in this run and all earlier ones."""
    return "/".join([work_dir(spark), "ohlcflow", "*", dataset_tag(data_dir), *parts])

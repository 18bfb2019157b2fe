"""Saving and loading production models with their manifests."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ohlcflow.sources.store import read_manifest, write_manifest


def save_model(spark: SparkSession, model: PipelineModel, path: str, manifest: dict,
               overwrite: bool = False) -> None:
    """Save the model folder and its manifest (features in order, mode, parameters).

    ``overwrite`` is for folders of the calling run only; by default an
    existing folder is an error.
    """
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)
    write_manifest(spark, path + "_manifest", manifest, mode="overwrite" if overwrite else "errorifexists")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    return PipelineModel.load(path), read_manifest(spark, path + "_manifest")


def newest_model(spark: SparkSession, pattern: str) -> str | None:
    """Folder of the model saved last among those a path pattern names, or None if there is none.

    A manifest is written after its model, so a model without one was never completed.  Only
    missing files count as "none": any other failure to read is raised.
    """
    try:
        manifests = spark.read.text(pattern + "_manifest").select("_metadata.file_path", "_metadata.file_modification_time")
        last = manifests.orderBy(F.desc("file_modification_time"), "file_path").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last["file_path"].rsplit("/", 1)[0].removesuffix("_manifest") if last else None

"""Writing and re-reading derived tables in the shared work folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a table folder (Parquet by default; ``csv`` writes a headed CSV).

    A caller's path is never replaced: the default mode fails if it exists.
    Jobs pass ``mode="overwrite"`` only for folders of their own run.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Re-read a written table; CSV needs the schema it was written with."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a folder of this run) and read it back, cutting the lineage.

    Used before multi-pass work (exact splits, model searches) so that every
    pass reads the stored table instead of recomputing the plan, and so that
    a lost executor only costs a re-read.
    """
    write_table(df, path, mode="overwrite")
    return df.sparkSession.read.parquet(path)


def write_manifest(spark: SparkSession, path: str, manifest: dict, mode: str = "overwrite") -> None:
    """Store a small JSON manifest (feature list, mode, parameters) next to a table or model."""
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.mode(mode).text(path)


def read_manifest(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0])

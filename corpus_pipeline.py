"""A training corpus from raw documents: rules, near duplicates, test passages, mixing and sharding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.llm.curriculum import plan_mix
from ohlcflow.llm.decontamination import find_passages
from ohlcflow.llm.near_duplicates import near_duplicates
from ohlcflow.llm.repetition import few_repeats, repetition, too_short_or_repeated
from ohlcflow.llm.sharding import assign_shards
from ohlcflow.llm.texts import WORD_PATTERN
from ohlcflow.session import output_dir, work_dir

SHARDS = 16
DUE = "_due_position"  # when in the run (0 to 1) a use of a document is due


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; a null text is too short."""
    measured = docs.select("*", repetition(F.col("text")).alias("_measures"))
    good = ~too_short_or_repeated(F.col("_measures")) & few_repeats(F.col("_measures"))
    return measured.where(good).drop("_measures")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and of a repeated row one."""
    gone = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(F.lit(1)))
    kept = docs.join(gone, "doc_id", "left_anti").select("*", copy.alias("_copy"))
    return kept.where("_copy = 1").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    gone = found.where((hit > 0) & (20 * hit >= F.col("n_words"))).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their targets, in training order.

    A column named ``DUE`` says when in the run each use of a document is due.
    Documents are taken whole: the one that meets the end of a source's target is used once more
    if half of it or more is still wanted.
    """
    work_dir(spark)
    sizes = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD_PATTERN)).alias("size")).checkpoint()
    uses = F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    plan = (plan_mix(sizes).where("taken > 0").select(F.col("doc_id").alias("_id"), uses.alias("_uses"))
            .groupBy("_id").agg(F.max("_uses").alias("_uses")))
    used = docs.join(plan, docs["doc_id"].eqNullSafe(plan["_id"])).select(*(docs[c] for c in docs.columns), F.explode("_uses").alias(DUE))
    return used.orderBy(DUE)


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its slot there, in training order."""
    return assign_shards(docs, SHARDS, position=DUE).drop(DUE)


STAGES = [
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = output_dir(spark, data_dir, "corpus", f"stage-{number}")
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs

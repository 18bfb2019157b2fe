"""The text operators applied to whole tables: each function takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm.curriculum import plan_mix
from ohlcflow.llm.decontamination import find_passages
from ohlcflow.llm.language_id import fit_languages, identify_languages
from ohlcflow.llm.lexical_search import rank_documents
from ohlcflow.llm.near_duplicates import near_duplicates
from ohlcflow.llm.packing import pack, token_pieces
from ohlcflow.llm.paragraphs import repeated_paragraphs
from ohlcflow.llm.phrases import collocations
from ohlcflow.llm.quality_classifier import fit_quality, score_quality
from ohlcflow.llm.repetition import MEASURES, few_repeats, repetition, too_short_or_repeated
from ohlcflow.llm.sharding import assign_shards, shard_of
from ohlcflow.llm.substring_dedup import remove_repeated_substrings
from ohlcflow.llm.texts import WORD_PATTERN
from ohlcflow.session import work_dir

SHARDS = 16


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out() -> Column:
    """A third of the documents, by checksum of the id, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once 50-byte strings of earlier documents are removed."""
    cut = remove_repeated_substrings(_documents(spark, data_dir))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                              F.crc32(text).alias("text_crc32"))
    placed = assign_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    found = _documents(spark, data_dir).select("doc_id", repetition(F.col("text")).alias("m"))
    failed = too_short_or_repeated(F.col("m"))
    base, more = MEASURES[:5], MEASURES[5:]
    return found.select("doc_id", *(f"m.{x}" for x in base), failed.alias("base_failed"),
                        (~failed & few_repeats(F.col("m"))).alias("kept"), *(f"m.{x}" for x in more))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of a group is kept."""
    found = near_duplicates(_documents(spark, data_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a network trained on the labels that are not held out."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id").where(~_held_out()))
    return score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _documents(spark, data_dir)
    model = fit_languages(docs.where(~_held_out()))
    return identify_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text; from a twentieth of its words on it is contaminated."""
    found = find_passages(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return (found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes and at which points of the run, in that order."""
    work_dir(spark)
    sizes = _documents(spark, data_dir).select("doc_id", "source", F.regexp_count("text", F.lit(WORD_PATTERN)).alias("size"))
    return (plan_mix(sizes.checkpoint())
            .select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)), "doc_id"))


def passages_in_several_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that several documents have, exactly or nearly, and which of them go."""
    return repeated_paragraphs(_documents(spark, data_dir))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit every benchmark item best by the words they share."""
    return rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(_documents(spark, data_dir), tokenizer))


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words occur together far more than apart."""
    return collocations(_documents(spark, data_dir))

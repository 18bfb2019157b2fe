"""Near-duplicate documents: MinHash signatures, banding, verification and connected components."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.key_filter import key_filter, slot
from ohlcflow.llm.links import bucket_components
from ohlcflow.llm.texts import pieces, shingle_sets
from ohlcflow.session import work_dir

BANDS, ROWS = 32, 4


def _universal(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 1 << 63, count, dtype=np.uint64))


def signatures(sets: list[np.ndarray], count: int = BANDS * ROWS) -> np.ndarray:
    """Minimum of every set under ``count`` multiply-shift universal hashes, 32 bits each; empty sets get zeros."""
    result = np.zeros((len(sets), count), np.uint32)
    full = [k for k, s in enumerate(sets) if len(s)]
    if full:
        first = np.cumsum([0] + [len(sets[k]) for k in full[:-1]])
        values = np.concatenate([sets[k] for k in full])
        for column, (a, b) in enumerate(zip(*_universal(count))):
            result[full, column] = np.minimum.reduceat((values * a + b) >> np.uint64(32), first)
    return result


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set; equal sets share it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(kept: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None):
    """Name, signature and number of shingles of every text, or the shingles of those that a filter keeps."""
    with_sets = kept is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(map(kept, batches) if kept else batches, limit=2 << 20):
            sets = shingle_sets(piece.column("text"))
            signed = [x.tobytes() for x in signatures(sets)]
            last = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())) if with_sets else pa.array(list(map(len, sets)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [piece.column("_key"), pa.array(list(map(set_name, sets)), pa.int64()), pa.array(signed, pa.binary()), last],
                names=["_key", "node", "signature", "shingles" if with_sets else "n_shingles"])
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``key``, n_shingles and component_id, the smallest key that is reachable over such
    links, its own included.  Texts without words are linked with nothing.  Equal sets are one
    node from the start, so any number of copies costs one row each.  Rows with a null key are
    their own component (null); rows that repeat a key are linked by their texts as all others.
    """
    work_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    described = rows.mapInArrow(_describe(), f"_key {kind}, node long, signature binary, n_shingles long").checkpoint()
    full = described.where("n_shingles > 0")
    distinct = full.groupBy("node").agg(F.first("signature").alias("signature"), F.min("_key").alias("_key"))
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("signature", 4 * ROWS * k + 1, 4 * ROWS)) for k in range(BANDS)))
    banded = distinct.select("node", "_key", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared.select("bucket"), "bucket").checkpoint()
    nodes = (rows.withColumn("slot", slot(F.col("_key")))
             .mapInArrow(_describe(key_filter(members, "_key")), f"_key {kind}, node long, signature binary, shingles array<long>")
             .drop("_key").join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))
    joined = bucket_components(members.select("bucket", "node"), nodes, threshold)
    labelled = (described.select("_key", "node", "n_shingles").join(joined, "node", "left")
                .withColumn("_group", F.coalesce("component", "node")))
    smallest = labelled.where("n_shingles > 0").groupBy("_group").agg(F.min("_key").alias("_least"))
    alone = (F.col("n_shingles") == 0) | F.col("_key").isNull()
    return (labelled.join(smallest, "_group", "left")
            .select(F.col("_key").alias(key), "n_shingles", F.when(alone, F.col("_key")).otherwise(F.col("_least")).alias("component_id")))

"""Confirmed links among candidates that share MinHash buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.components import connected_components

_WORDS = 16  # 64-bit words of parities a node


def _similar(threshold: float):
    def sets(column: pa.ListArray) -> list[np.ndarray]:
        values, ends = column.flatten().to_numpy(), np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))
        return np.split(values, ends[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            signs = (batch.column(x).to_pylist() for x in ("sign_a", "sign_b"))
            for s, t, a, b in zip(*signs, *(sets(batch.column(x)) for x in ("set_a", "set_b"))) if batch.num_rows else ():
                first, second = np.frombuffer(s, np.uint32), np.frombuffer(t, np.uint32)
                if len(first) and np.mean(first == second) < _floor(threshold, len(first)):
                    keep.append(False)
                    continue
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both >= threshold * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _floor(threshold: float, minima: int) -> float:
    """Six standard deviations below the threshold: no true link has fewer equal minima."""
    return threshold - 6 * math.sqrt(threshold * (1 - threshold) / minima)


def _estimate(threshold: float) -> Column:
    """Whether the signatures of a pair leave a link possible, as they do if there are none."""
    size = F.length("signature")
    same = F.aggregate(F.sequence(F.lit(1), size, F.lit(4)), F.lit(0), lambda n, at: n + (
        F.substring("signature", at, F.lit(4)) == F.substring("its_signature", at, F.lit(4))).cast("int"))
    spread = 6 * F.sqrt(F.lit(threshold * (1 - threshold)) / (size / 4))
    return F.when(size == 0, True).otherwise(same / (size / 4) >= threshold - spread)


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every shingle set, which of ``64 * _WORDS`` hash cells hold an odd number of its shingles."""
    cells = 64 * _WORDS
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets, rows = part.column("shingles"), part.num_rows
            owner = np.repeat(np.arange(rows), pc.list_value_length(sets).to_numpy(zero_copy_only=False))
            held = np.bincount(owner * cells + (sets.flatten().to_numpy() & (cells - 1)), minlength=rows * cells)
            packed = np.packbits((held & 1).astype(np.uint8)).view(np.int64)
            offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * _WORDS)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(packed))], names=["node", "parity"])


def _near_enough(threshold: float) -> Column:
    """Whether the parities of a pair leave a link possible; this never refuses a true link.

    A cell whose parity differs holds at least one shingle that only one of the two sets has, and
    similar sets differ in at most (1 - threshold) / (1 + threshold) of their sizes together.
    """
    differing = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("its_parity")[k])) for k in range(_WORDS)), F.lit(0))
    return differing <= (1 - threshold) / (1 + threshold) * (F.col("size") + F.col("its_size")) + 1e-6


def confirmed(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose signatures and then whole shingle sets agree to ``threshold``.

    ``nodes`` has node, signature (packed 32-bit minima, may be empty) and shingles (distinct
    64-bit hashes).
    """
    side = {x: nodes.select(F.col("node").alias(x), F.col("signature").alias(f"sign_{x}"), F.col("shingles").alias(f"set_{x}"))
            for x in "ab"}
    return pairs.join(side["b"], "b").join(side["a"], "a").mapInArrow(_similar(threshold), "a long, b long")


def linkable(nodes: DataFrame, threshold: float, rounds: int = 2) -> DataFrame:
    """The nodes that can have a link at all, with two more columns: size and shared.

    A shingle that no other node has lowers the best similarity its set can reach: with ``shared``
    of ``size`` shingles left, that is shared / size.  Nodes below the threshold are set aside,
    which may leave others with shingles of their own, so this is done ``rounds`` times.
    """
    for _ in range(rounds):
        # half a hash is enough: where two meet, a shingle only counts as shared
        half = F.explode(F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int"))).alias("shingle")
        single = (nodes.select("node", half).groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
                  .where("n = 1").groupBy("node").agg(F.count("*").alias("single")))
        size = F.size("shingles")
        nodes = (nodes.select("node", "signature", "shingles").join(single, "node", "left")
                 .withColumns({"size": size, "shared": size - F.coalesce("single", F.lit(0))}).drop("single")
                 .where(F.col("shared") >= threshold * F.col("size")).checkpoint())
    return nodes


def bucket_components(members: DataFrame, nodes: DataFrame, threshold: float = 0.75, stars: int = 1) -> DataFrame:
    """Components of the graph that links nodes of a common bucket with similar shingle sets.

    Nodes whose own shingles rule out any link are set aside first, and no pair is compared that
    its two nodes' own shingles rule out.
    ``members`` has bucket and node.  In each of the first ``stars`` rounds the members of a
    bucket are compared with one of them, another in each round, unless they are already
    connected.  What is then still unconnected within a bucket is compared pair by pair, so every
    link counts, while a bucket of thousands of copies costs one comparison for each of them.
    These last comparisons look at 128 bytes a node; only pairs that may be links by them meet
    with their whole sets.
    Returns (node, component) as ``connected_components`` does.
    """
    nodes = linkable(nodes.checkpoint(), threshold)
    members = members.join(nodes.select("node", "size", "shared"), "node").checkpoint()
    known = (members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
             .join(nodes.select("node", "signature"), "node")
             .join(nodes.select("node", "shingles").mapInArrow(_parities, "node long, parity array<long>"), "node"))
    most = F.least(F.col("shared"), F.col("its_shared"))
    possible = most >= threshold * (F.col("size") + F.col("its_size") - most)
    joined = None
    for turn in range(stars + 1):
        labelled = members.withColumn("label", F.col("node"))
        if joined is not None:
            labelled = members.join(joined, "node", "left").withColumn("label", F.coalesce("component", "node"))
        label = F.col("label")
        if turn < stars:
            # the member with the fewest shingles of its own is the likeliest to be like all others
            central = F.col("shared") / F.col("size") if turn == 0 else F.xxhash64("node", F.lit(turn))
            chosen = F.max(F.struct(central, F.col("node").alias("b"), label.alias("its"), F.col("size").alias("its_size"),
                                    F.col("shared").alias("its_shared")))
            heads = (labelled.groupBy("bucket").agg(chosen.alias("head"), F.min(label).alias("low"), F.max(label).alias("high"))
                     .where("low < high").select("bucket", "head.b", "head.its", "head.its_size", "head.its_shared"))
            pairs = labelled.join(heads, "bucket").where((label != F.col("its")) & possible).select(F.col("node").alias("a"), "b")
        else:
            open_ones = labelled.groupBy("bucket").agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low < high")
            rest = labelled.join(open_ones.select("bucket"), "bucket").join(known, "node")
            other = rest.select("bucket", F.col("node").alias("b"), label.alias("its"), F.col("size").alias("its_size"),
                                F.col("shared").alias("its_shared"), F.col("buckets").alias("its_buckets"),
                                F.col("signature").alias("its_signature"), F.col("parity").alias("its_parity"))
            # a pair counts in the first of the buckets that it shares
            here = F.col("bucket") == F.array_min(F.array_intersect("buckets", "its_buckets"))
            pairs = rest.join(other, "bucket").where((label < F.col("its")) & possible & _near_enough(threshold) & _estimate(threshold) & here)
            pairs = pairs.select(F.col("node").alias("a"), "b")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = confirmed(pairs, nodes, threshold)
        # what is known so far is a forest of stars; new links are added to it
        edges = found if joined is None else found.union(joined.select("node", "component"))
        joined = connected_components(edges)
    return joined

"""Repeated passages across documents: MinHash banding over content-defined paragraphs, and exact runs of words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.key_filter import BITS, key_filter, slot
from ohlcflow.llm.links import bucket_components
from ohlcflow.llm.texts import mixed, pieces, shingles
from ohlcflow.session import work_dir

_SENTENCE = re.compile(r"[^.!?\n]*[.!?]*\s*")
BANDS = 8
_SHINGLE = 5
_REACH = 21  # of so many runs of words in a row, one is looked up in other documents
_SEEDS = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def paragraphs(text: str | None) -> list[tuple[int, int]]:
    """Start and end (in characters) of the paragraphs of a text.

    A paragraph ends with its line, and within a line before each sentence whose checksum is
    lower than the sentence's before.  A passage copied into the middle of another line so falls
    into the same paragraphs there, whatever stands around it.
    """
    found, start, before, broken = [], 0, -1, True
    for match in _SENTENCE.finditer(text or ""):
        own = match[0]
        if not own:
            continue
        value = zlib.crc32(own.strip().encode())
        if (broken or value < before) and match.start() > start:
            found.append((start, match.start()))
            start = match.start()
        before, broken = value, "\n" in own
    if text and len(text) > start:
        found.append((start, len(text)))
    return found


def units(text: str | None, least: int) -> list[tuple[int, int]]:
    """From the start of every paragraph, as many paragraphs as have ``least`` words together.

    Short lines, as in lists, verse and code, so are parts of overlapping units.
    """
    spans = paragraphs(text)
    total = np.cumsum([0] + [len(text[a:b].encode().split()) for a, b in spans])
    last = np.searchsorted(total, total[:-1] + least) - 1
    return [(a, spans[k][1]) for (a, _), k in zip(spans, last.tolist()) if k < len(spans)]


def _split(batch: pa.RecordBatch, least: int):
    """The units of at least ``least`` words: document row, start, end, and their shingles."""
    texts = batch.column("text").to_pylist()
    spans = [(row, a, b) for row, text in enumerate(texts) for a, b in units(text, least)]
    hashes, rolled, first = shingles(pa.array([texts[row][a:b] for row, a, b in spans], pa.string()), _SHINGLE)
    lengths = np.diff(first)
    long_enough = np.flatnonzero(lengths >= least)
    return np.array(spans, np.int64).reshape(-1, 3)[long_enough], hashes, rolled, first[:-1][long_enough], lengths[long_enough]


def _names(hashes: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit name of every paragraph's sequence of lower-case words."""
    if not len(first):
        return np.zeros(0, np.int64)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    placed = mixed(hashes[inside + np.repeat(first, lengths)] + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mixed(np.add.reduceat(placed, np.cumsum(lengths) - lengths)).view(np.int64)


def _outline(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=2 << 20):
            spans, hashes, rolled, first, lengths = _split(piece, least)
            columns = [piece.column("_key").take(pa.array(spans[:, 0])), pa.array(spans[:, 1].astype(np.int32)),
                       pa.array(spans[:, 2].astype(np.int32)), pa.array(lengths.astype(np.int32)),
                       pa.array(_names(hashes, first, lengths))]
            counts = lengths - _SHINGLE + 1
            starts = np.cumsum(counts) - counts
            at = np.arange(counts.sum()) + np.repeat(first - starts, counts)
            for band in range(BANDS):
                keyed = mixed(rolled[at] + _SEEDS[band])
                columns.append(pa.array((np.minimum.reduceat(keyed, starts) if len(starts) else keyed).view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, names=["_key", "start", "end", "n_words", "node", *(f"band{k}" for k in range(BANDS))])
    return run


def _sets(least: int, kept: Callable[[pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(map(kept, batches), limit=2 << 20):
            _, hashes, rolled, first, lengths = _split(piece, least)
            sets = [np.unique(rolled[a: a + n - _SHINGLE + 1]).view(np.int64) for a, n in zip(first, lengths)]
            yield pa.RecordBatch.from_arrays([pa.array(_names(hashes, first, lengths)), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])
    return run


def _runs(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all runs of ``least`` words of every text, and which of them are looked up.

    Those are the smallest of any ``_REACH`` runs in a row, so that two texts with a passage of
    ``least + _REACH - 1`` words in common look up the same runs in it.
    """
    _, rolled, first = shingles(batch.column("text"), least)
    for row, (a, b) in enumerate(zip(first[:-1], first[1:] - least + 1)):
        if b > a:
            own = rolled[a:b]
            windows = np.lib.stride_tricks.sliding_window_view(own, min(_REACH, len(own)))
            yield row, own, np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _looked_up(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=2 << 20):
            found = [(row, np.unique(own[at])) for row, own, at in _runs(piece, least)]
            rows = np.repeat(np.array([row for row, _ in found], np.int64), np.array([len(x) for _, x in found], np.int64))
            values = np.concatenate([np.zeros(0, np.uint64), *(x for _, x in found)])
            yield pa.RecordBatch.from_arrays([piece.column("_key").take(pa.array(rows)), pa.array(values.view(np.int64))], names=["_key", "run"])
    return run


def _word_edges(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (in characters) of every word."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = np.concatenate([[True], (letters == 32) | ((letters >= 9) & (letters <= 13)), [True]])
    return np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])


def _around(least: int, kept: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """All runs of words within reach of one that other documents may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=2 << 20):
            parts = [np.zeros((5, 0), np.int64)]
            for row, own, at in _runs(piece, least):
                slots = pa.array((own[at] % np.uint64(BITS)).view(np.int64))
                at = kept(pa.RecordBatch.from_arrays([slots, pa.array(at)], names=["slot", "at"])).column("at").to_numpy()
                if len(at):
                    near = np.unique(at[:, None] + np.arange(1 - _REACH, _REACH))
                    near = near[(near >= 0) & (near < len(own))]
                    starts, ends = _word_edges(piece.column("text")[row].as_py())
                    parts.append(np.stack([np.full(len(near), row), near, starts[near], ends[near + least - 1], own[near].view(np.int64)]))
            rows, near, starts, ends, values = np.concatenate(parts, axis=1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("_key").take(pa.array(rows)), piece.column("_row").take(pa.array(rows)),
                 *(pa.array(x.astype(np.int32)) for x in (near, starts, ends)), pa.array(values)],
                names=["_key", "_row", "at", "start", "end", "run"])
    return run


def repeated_runs(rows: DataFrame, least: int) -> DataFrame:
    """Exact passages, to the word, that several documents have: _key, start, end, n_words, first_id.

    ``rows`` has _key and text.  Every passage of ``least + _REACH - 1`` words or more is found
    wherever it stands, and most shorter ones down to ``least`` words.
    """
    kind = rows.schema["_key"].dataType.simpleString()

    def several(runs: DataFrame) -> DataFrame:
        return runs.groupBy("run").agg(F.min("_key").alias("first_id"), F.max("_key").alias("last_id")).where("first_id < last_id").drop("last_id")

    common = several(rows.mapInArrow(_looked_up(least), f"_key {kind}, run long"))
    near = (rows.withColumn("_row", F.monotonically_increasing_id())
            .mapInArrow(_around(least, key_filter(common, "run", hashed=True)), f"_key {kind}, _row long, at int, start int, end int, run long")
            .checkpoint())
    place = F.row_number().over(Window.partitionBy("_row", "first_id").orderBy("at"))
    return (near.join(several(near), "run").withColumn("_passage", F.col("at") - place)
            .groupBy("_row", "_key", "first_id", "_passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.count("*") + least - 1).cast("int").alias("n_words"))
            .select("_key", "start", "end", "n_words", "first_id"))


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 10,
                        threshold: float = 0.75) -> DataFrame:
    """Passages that another document has too, exactly or nearly.

    Paragraphs, short ones joined with those after them to ``least`` words, are alike if their
    five-word shingles have a Jaccard similarity of ``threshold`` or more; groups are the connected
    components of alike paragraphs.  Exact copies are also followed word by word to their edges,
    across lines and sentences: none of ``least`` + 20 words or more is missed.
    Every band is a single minimum, so a pair at similarity s meets with probability
    1 - (1 - s)^8: all but 2 in 100,000 at 0.75.

    Returns one row for each paragraph of a group that spans documents and for each exact passage:
    ``key``, start and end (characters), n_words, first_id (the smallest key that has it) and
    removed (false in that document alone).  Rows of a document may overlap.  Null and empty texts and rows with a null key have none; rows that repeat a
    key count as one document.
    """
    work_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where("_key is not null")
    outline = rows.mapInArrow(_outline(least), f"_key {kind}, start int, end int, n_words int, node long, "
                              + ", ".join(f"band{k} long" for k in range(BANDS))).checkpoint()
    banded = outline.select("node", "_key", F.explode(F.array(*(f"band{k}" for k in range(BANDS)))).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = (banded.join(shared.select("bucket"), "bucket").groupBy("bucket", "node").agg(F.min("_key").alias("_key"))
               .checkpoint())
    nodes = (rows.withColumn("slot", slot(F.col("_key")))
             .mapInArrow(_sets(least, key_filter(members, "_key")), "node long, shingles array<long>")
             .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
             .withColumn("signature", F.lit(b"")))
    joined = bucket_components(members.select("bucket", "node"), nodes, threshold)
    ends = outline.groupBy("node").agg(F.min("_key").alias("low"), F.max("_key").alias("high"))
    groups = ends.join(joined, "node", "left").select("node", "low", "high", F.coalesce("component", "node").alias("group"))
    across = (groups.groupBy("group").agg(F.min("low").alias("first_id"), F.max("high").alias("last_id"))
              .where("first_id < last_id").join(groups.select("group", "node"), "group").select("node", "first_id"))
    alike = outline.join(across, "node").select("_key", "start", "end", "n_words", "first_id")
    return (alike.union(repeated_runs(rows, least)).distinct()
            .select(F.col("_key").alias(key), "start", "end", "n_words", "first_id", (F.col("_key") != F.col("first_id")).alias("removed")))

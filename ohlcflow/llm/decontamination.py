"""Benchmark decontamination: find test passages in documents by Wu-Manber search over words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.shared import shared
from ohlcflow.llm.texts import pieces

# Words are runs of letters, digits and non-ASCII bytes, with A-Z lower-cased.
_FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TABLE = 1 << 20
_SEGMENT = 2048


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text; null has none."""
    return (text or "").encode().translate(_FOLD).split()


class PassageSearch:
    """All windows of ``window`` words of the test items, ready to be searched for at once.

    An item of fewer words is one window.  Windows of one length are searched together: the
    shift table tells how far the search may move on after reading a block of two words, and
    where it may not, the windows that end in that block are compared word by word.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = 13):
        self.codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            codes = tuple(self.codes.setdefault(w, len(self.codes) + 1) for w in split_words(text))
            for k in range(max(1, len(codes) - window + 1) if codes else 0):
                owners.setdefault(codes[k: k + window], set()).add(str(item))
        self.lengths = []
        for length in sorted({len(w) for w in owners}):
            some = sorted(w for w in owners if len(w) == length)
            self.lengths.append(self._prepared(np.array(some, np.int64), [sorted(owners[w]) for w in some]))

    @staticmethod
    def _block(before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before * 1000003 + last * 8191) % _TABLE

    def _prepared(self, windows: np.ndarray, owners: list[list[str]]):
        length = windows.shape[1]
        shift = np.full(_TABLE, max(1, length - 1), np.int16)
        for end in range(1, length):
            block = self._block(windows[:, end - 1], windows[:, end])
            np.minimum.at(shift, block, np.int16(length - 1 - end))
        last = self._block(windows[:, -2] if length > 1 else 0 * windows[:, 0], windows[:, -1])
        if length == 1:
            shift[last] = 0
        order = np.argsort(last, kind="stable")
        return windows[order], [owners[k] for k in order], shift, last[order]

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, list[list[str]]]]:
        """Starts of occurrences, their length, which window each is, and the windows' items."""
        for windows, owners, shift, buckets in self.lengths:
            length = windows.shape[1]
            ends = np.arange(length - 1, len(text), _SEGMENT)
            stops = np.minimum(ends + _SEGMENT, len(text))
            starts, which = [], []
            while len(ends):
                block = self._block(text[ends - 1] if length > 1 else 0, text[ends])
                step = shift[block]
                halted = step == 0
                if halted.any():
                    at, block = ends[halted] - length + 1, block[halted]
                    low = np.searchsorted(buckets, block)
                    many = np.searchsorted(buckets, block, side="right") - low
                    at = np.repeat(at, many)
                    window = np.arange(len(at)) + np.repeat(low - np.cumsum(many) + many, many)
                    same = (text[at[:, None] + np.arange(length)] == windows[window]).all(axis=1)
                    starts.append(at[same])
                    which.append(window[same])
                ends = ends + np.maximum(step, 1)
                going = ends < stops
                ends, stops = ends[going], stops[going]
            if starts:
                yield np.concatenate(starts), length, np.concatenate(which), owners


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 13,
                  block_words: int = 5_000_000) -> DataFrame:
    """Occurrences of benchmark windows in whole documents.

    Returns ``key``, n_words, ``spans`` (start word and end word, exclusive, of every maximal run
    of words inside occurrences) and ``items`` (ids, as text, of the items with an occurring
    window, sorted as strings).  Null or empty documents have no words and no spans; null or
    empty items are never found; rows that repeat a key are judged one by one.

    The benchmark is searched in blocks of about ``block_words`` words, each small enough for
    every executor, so neither the driver nor an executor ever holds more than one block.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 6 / block_words))
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("starts"), F.array().cast("array<int>").alias("ends"),
                        F.array().cast("array<string>").alias("items"))
    kind = docs.schema[key].dataType.simpleString()
    for k in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).toLocalIterator()
        search = shared(spark, PassageSearch(((r["item"], r["text"]) for r in rows), window))
        found = found.mapInArrow(_searcher(search, last=k == blocks - 1),
                                 f"_key {kind}, text string, n_words long, starts array<int>, ends array<int>, "
                                 "items array<string>")
    return found.select(F.col("_key").alias(key), "n_words", "items",
                        F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias("spans"))


def _searcher(search, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = search()
        for piece in pieces(batches):
            yield _search_piece(passages, piece, last)
    return run


def _search_piece(passages: PassageSearch, piece: pa.RecordBatch, last: bool) -> pa.RecordBatch:
    coded, first = [], [0]
    for text in piece.column("text").to_pylist():
        own = split_words(text)
        # a 0 stands for every word that no item has, and ends each document
        coded.append(np.fromiter(map(passages.codes.get, own, repeat(0)), np.int64, len(own)))
        coded.append(np.zeros(1, np.int64))
        first.append(first[-1] + len(own) + 1)
    words = np.concatenate(coded) if coded else np.zeros(0, np.int64)
    first = np.array(first)
    cover = np.zeros(len(words) + 1, np.int64)
    items: list[set[str]] = [set(x or ()) for x in piece.column("items").to_pylist()]
    for column, sign in (("starts", 1), ("ends", -1)):
        for doc, places in enumerate(piece.column(column).to_pylist()):
            np.add.at(cover, first[doc] + np.array(places or [], np.int64), sign)
    for starts, length, which, owners in passages.find(words):
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + length, -1)
        for doc, window in set(zip((np.searchsorted(first, starts, side="right") - 1).tolist(), which.tolist())):
            items[doc].update(owners[window])
    inside = np.concatenate([[0], (np.cumsum(cover[:-1]) > 0).astype(np.int8)])
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    doc = np.searchsorted(first, starts, side="right") - 1
    bounds = np.searchsorted(doc, np.arange(piece.num_rows + 1))
    runs = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((x - first[doc]).astype(np.int32)))
            for x in (starts, ends)]
    texts = pa.nulls(piece.num_rows, piece.column("text").type) if last else piece.column("text")
    return pa.RecordBatch.from_arrays(
        [piece.column("_key"), texts, pa.array(np.diff(first) - 1, pa.int64()), *runs,
         pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        names=["_key", "text", "n_words", "starts", "ends", "items"])

"""Ranked lexical search without an index: Aho-Corasick scans of the documents score every item at once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ohlcflow.llm.decontamination import split_words
from ohlcflow.llm.shared import shared
from ohlcflow.llm.texts import pieces

_CELLS = 1 << 22  # scores held at once: documents times items
_TASKS = 256  # tasks whose best documents are ranked together first


class ItemTerms:
    """The terms of a block of items: an automaton that finds them all, and the items of each.

    Terms are guarded by a space on either side, so the automaton reports whole terms only, and
    one output for each occurrence.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]]):
        self.items: list[object] = []
        numbers: dict[bytes, int] = {}
        pairs = []
        for item, text in items:
            pairs += [(numbers.setdefault(term, len(numbers)), len(self.items)) for term in set(split_words(text))]
            self.items.append(item)
        self.count = len(numbers)
        self.automaton = ahocorasick.Automaton()
        for term, number in numbers.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.owners = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(self.count + 1))

    def found(self, text: str | None) -> tuple[int, Iterator[int]]:
        """How many terms a text has, and the items' terms among them in order, with repeats."""
        own = split_words(text)
        if not own or not self.count:
            return len(own), iter(())
        return len(own), map(itemgetter(1), self.automaton.iter(f" {b' '.join(own).decode('latin-1')} "))


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", top: int = 50, block_chars: int = 10_000_000) -> DataFrame:
    """The ``top`` best documents for every item by BM25-like scores in whole numbers.

    Returns ``item``, rank (from 1), ``key`` and score; equal scores are ranked by ascending key,
    null keys last.  Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Only scores above 0 count, so empty items and documents without a common term are absent.
    Every row is an item or a document of its own, also where ids repeat.

    All documents are scanned twice, first for the collection's statistics, then for the scores.
    A task keeps only its best documents of each item, so the shuffle is small.  Items are
    searched in blocks of about ``block_chars`` characters, which bounds what tasks must hold.
    """
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    ranked = None
    for k in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toLocalIterator()
        found = _ranked(texts, ItemTerms((r["item"], r["text"]) for r in rows), items.schema[item].dataType, top)
        ranked = found if ranked is None else ranked.union(found)
    return ranked.select(F.col("item").alias(item), "rank", F.col("_key").alias(key), "score")


def _ranked(texts: DataFrame, terms: ItemTerms, item_type, top: int) -> DataFrame:
    spark = texts.sparkSession
    held = shared(spark, terms)
    counts = (texts.select("text").mapInArrow(_counter(held), "term long, docs long, terms long")
              .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")))
    holding = np.zeros(terms.count, np.int64)
    scanned = total = 0
    for row in counts.toLocalIterator():
        if row["term"] < 0:
            scanned, total = row["docs"], row["terms"]
        else:
            holding[row["term"]] = row["docs"]
    weights = np.array([math.floor(1000 * math.log((2 * scanned + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    kinds = item_type.simpleString(), texts.schema["_key"].dataType.simpleString()
    best = texts.mapInArrow(_scorer(held, shared(spark, weights), scanned, total, to_arrow_type(item_type), top),
                            f"number int, item {kinds[0]}, _key {kinds[1]}, score long")
    order = [F.col("score").desc(), F.col("_key").asc_nulls_last()]
    place = F.row_number().over(Window.partitionBy("number", "tasks").orderBy(*order))
    last = F.row_number().over(Window.partitionBy("number").orderBy(*order))
    return (best.withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS))
            .withColumn("place", place).where(F.col("place") <= top)
            .withColumn("rank", last).where(F.col("rank") <= top).select("item", "rank", "_key", "score"))


def _counter(held: Callable[[], ItemTerms]):
    """For every term the documents that hold it; as term -1 the documents with terms and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = held()
        docs, scanned, total = np.zeros(terms.count, np.int64), 0, 0
        for piece in pieces(batches):
            for text in piece.column("text").to_pylist():
                n, own = terms.found(text)
                docs[list(set(own))] += 1
                scanned += n > 0
                total += n
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_pydict({
            "term": np.concatenate([[-1], seen]), "docs": np.concatenate([[scanned], docs[seen]]),
            "terms": np.concatenate([[total], np.zeros(len(seen), np.int64)])})
    return run


def _scorer(held: Callable[[], ItemTerms], weighed: Callable[[], np.ndarray], scanned: int, total: int,
            item_type: pa.DataType, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = held(), weighed()
        items = pa.array(terms.items, item_type)
        best, least = None, np.ones(len(items), np.int64)
        step = max(1, _CELLS // max(1, len(items)))
        for piece in pieces(batches):
            for start in range(0, piece.num_rows, step):
                part = piece.slice(start, step)
                scores = _scores(part.column("text").to_pylist(), terms, weights, scanned, total)
                doc, number = np.nonzero(scores >= least)
                new = pa.table({"number": pa.array(number.astype(np.int32)), "_key": part.column("_key").take(pa.array(doc)),
                                "score": scores[doc, number]})
                best = new if best is None else pa.concat_tables([best, new])
                if best.num_rows > 4 * top * len(items):
                    best, least = _best(best, least, top)
        if best is not None and len(items):
            best, _ = _best(best, least, top)
            best = best.add_column(1, "item", items.take(best.column("number")))
            yield from best.combine_chunks().to_batches(max_chunksize=100_000)
    return run


def _best(found: pa.Table, least: np.ndarray, top: int) -> tuple[pa.Table, np.ndarray]:
    """The first ``top`` rows of each item, and the score that a further document needs."""
    found = found.sort_by([("number", "ascending"), ("score", "descending"), ("_key", "ascending")])
    number = found.column("number").to_numpy()
    place = np.arange(len(number)) - np.searchsorted(number, number)
    least = least.copy()
    full = place == top - 1
    least[number[full]] = found.column("score").to_numpy()[full]
    return found.filter(pa.array(place < top)), least


def _scores(texts: list[str | None], terms: ItemTerms, weights: np.ndarray, scanned: int, total: int) -> np.ndarray:
    """Score of every text for every item."""
    scores = np.zeros((len(texts), len(terms.items)), np.int64)
    for doc, text in enumerate(texts):
        n, own = terms.found(text)
        own, tf = np.unique(np.fromiter(own, np.int64), return_counts=True)
        if not len(own):
            continue
        length = 100 - 50 + 50 * n * scanned // total
        parts = weights[own] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
        many = terms.first[own + 1] - terms.first[own]
        places = np.arange(many.sum()) + np.repeat(terms.first[own] - np.cumsum(many) + many, many)
        np.add.at(scores[doc], terms.owners[places], np.repeat(parts, many))
    return scores

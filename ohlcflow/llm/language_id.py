"""Language identification by known words, backing off to character n-grams for unseen ones."""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.shared import shared
from ohlcflow.llm.texts import letter_runs, pieces

UNDETERMINED = "und"
LONGEST = 5
_REMEMBERED = 500_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, with its ends marked."""
    marked = f"<{word}>"
    return [marked[k: k + size] for k in range(len(marked) - size + 1)]


class LanguageModel:
    """Per-language log frequencies of words and of n-grams of each length."""

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        """``counts``: (language, 0 for words or the n-gram length, word or n-gram, count)."""
        self.languages = sorted({c[0] for c in counts})
        column = {lang: k for k, lang in enumerate(self.languages)}
        totals: dict[int, list[int]] = defaultdict(lambda: [0] * len(column))
        tables: dict[int, dict[str, list[int]]] = defaultdict(dict)
        for lang, size, gram, count in counts:
            totals[size][column[lang]] += count
            tables[size].setdefault(gram, [0] * len(column))[column[lang]] += count
        self.tables = {size: {gram: tuple(math.log((c + 0.5) / (t + 0.5 * len(table)))
                                          for c, t in zip(found, totals[size])) for gram, found in table.items()}
                       for size, table in tables.items()}
        self.unknown = (0.0,) * len(column)

    def word_scores(self, word: str) -> tuple[float, ...]:
        """Log frequency of a word in every language, from its longest n-grams known if it is unseen itself."""
        known = self.tables.get(0, {}).get(word)
        for size in range(LONGEST, 0, -1):
            if known:
                return known
            table = self.tables.get(size, {})
            found = [x for x in map(table.get, grams(word, size)) if x]
            known = tuple(sum(x) / len(found) for x in zip(*found)) if found else None
        return known or self.unknown


class _SeenWords(dict):
    """Words met so far, each with its place in the table of scores; a new word is scored when first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.scores = model, array("d")

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.scores.extend(self.model.word_scores(word))
        return place

    def of(self, words: pa.Array) -> np.ndarray:
        """Scores of words: one row for each, one column per language."""
        places = np.fromiter(map(self.__getitem__, words.to_pylist()), np.int64, len(words))
        return np.frombuffer(self.scores).reshape(len(self), -1)[places]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        langs = piece.column("lang").dictionary_encode()
        codes, words, first = letter_runs(piece.column("text"))
        owner = np.repeat(langs.indices.to_numpy(), np.diff(first)).astype(np.int64)
        pairs, counts = np.unique(owner * len(words) + codes, return_counts=True)
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(pairs // max(1, len(words)))),
                                          words.take(pa.array(pairs % max(1, len(words)))), pa.array(counts)], names=["lang", "word", "n"])


def _sized_grams(word: Column) -> Column:
    """A word with size 0, and its n-grams of each length, as ``grams`` makes them."""
    marked = F.concat(F.lit("<"), word, F.lit(">"))
    parts = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1))),
                         lambda k, size=size: F.struct(F.lit(size).alias("size"), F.substr(marked, k, F.lit(size)).alias("gram")))
             for size in range(1, LONGEST + 1)]
    whole = F.array(F.struct(F.lit(0).alias("size"), word.alias("gram")))
    return F.concat(whole, *(F.filter(part, lambda g: F.length(g["gram"]) == g["size"]) for part in parts))


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  most_docs: int = 2_500, most_grams: int = 20_000) -> LanguageModel:
    """Learn the languages of labelled documents; rows without a label are left out.

    At most about ``most_docs`` documents of each language, chosen by a hash of their key, are
    counted, so a rare language is learned from all of its documents.  Every language keeps its
    ``most_grams`` most frequent words and n-grams of each length, so the model that is sent to
    the executors has a fixed limit for a given number of languages.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = F.shiftrightunsigned(F.xxhash64("key", F.lit("languages")), 11) / F.lit(float(1 << 53))
    sample = rows.join(F.broadcast(sizes), "lang").where(drawn * F.col("size") < most_docs)
    words = (sample.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    counts = (words.select("lang", F.inline(_sized_grams(F.col("word"))), "n")
              .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram"))
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= most_grams)
    return LanguageModel([(r["lang"], r["size"], r["gram"], r["n"]) for r in kept.collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: (``key``, lang_pred, score).

    The score is the language's probability, all languages being equally likely before the text
    is read.  A null text or one without a letter is ``und`` with score 0; equal scores go to the
    first language in code-point order.  Without labelled documents everything is ``und``.
    """
    learned = shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = learned()
        seen = _SeenWords(known)
        for piece in pieces(batches):
            codes, words, first = letter_runs(piece.column("text"))
            names, scores = np.full(piece.num_rows, UNDETERMINED, object), np.zeros(piece.num_rows)
            written = np.flatnonzero(np.diff(first)) if known.languages else []
            if len(written):
                totals = np.add.reduceat(seen.of(words)[codes], first[written], axis=0)
                names[written] = np.array(known.languages, object)[totals.argmax(axis=1)]
                scores[written] = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([piece.column("_key"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["_key", "lang_pred", "score"])
            if len(seen) > _REMEMBERED:
                seen = _SeenWords(known)

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).mapInArrow(
        run, f"_key {kind}, lang_pred string, score double")
    return found.select(F.col("_key").alias(key), "lang_pred", "score")

"""Quality rules on repetition inside a text, found with a suffix array over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ohlcflow.llm.texts import SEPARATORS, pieces, words

SYMBOLS = "#*$%&|<>"


def repeat_lengths(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every word, how many words the longest repeat starting there has.

    A repeat is a run of words that also starts elsewhere in the same text; ``first`` holds where
    each text begins in ``codes``.  All texts are sorted at once by prefix doubling, and the
    longest common prefix of neighbouring suffixes comes from the ranks of each doubling: a
    suffix lies in its deepest common-prefix interval with one of its two neighbours.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][doc]
    rank = np.zeros(n, np.int64)
    active, key, levels, step = np.arange(n), doc * (int(codes.max()) + 1) + codes, [], 0
    while True:
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        place = np.arange(len(active))
        group = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], place, 0))
        old = rank[active]
        base = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        rank = rank.copy()
        rank[active] = old + group - base
        levels.append(rank.astype(np.int32))
        tied = np.r_[group[1:] == group[:-1], False]
        active = active[tied | np.r_[False, tied[:-1]]]
        if not len(active):
            break
        step = step * 2 or 1
        after = active + step
        inside = after < end[active]
        key = rank[active] * (n + 1) + np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n + 1, np.int64)
    pair = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right, same = left[pair].copy(), right[pair].copy(), np.zeros(len(pair), np.int64)
    for level in reversed(range(len(levels))):
        fits = np.maximum(left, right) < n
        equal = fits & (levels[level][np.minimum(left, n - 1)] == levels[level][np.minimum(right, n - 1)])
        same += equal * (1 << level)
        left += equal * (1 << level)
        right += equal * (1 << level)
    common[pair + 1] = same
    return np.maximum(common[:-1], common[1:])[rank]


def covered(lengths: np.ndarray, least: int, fixed: bool = False) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words; ``fixed``: cut repeats to that length."""
    starts = np.flatnonzero(lengths >= least)
    cover = np.zeros(len(lengths) + 1, np.int64)
    cover[starts] += 1
    np.add.at(cover, starts + (least if fixed else lengths[starts]), -1)
    return np.cumsum(cover[:-1]) > 0


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")


def _measured(column: pa.Array, least: int) -> pa.StructArray:
    codes, _, first = words(column)
    lengths = repeat_lengths(codes.astype(np.int64), first)
    total = [np.concatenate([[0], np.cumsum(x)]) for x in (covered(lengths, 3, fixed=True), covered(lengths, least))]
    longest = np.maximum.reduceat(np.append(lengths, 0), first[:-1]) * (np.diff(first) > 0)
    texts = [t or "" for t in column.to_pylist()]
    lines = [[x for x in t.split("\n") if x.strip(SEPARATORS)] for t in texts]
    counts = (np.diff(first), [len(t) - sum(map(t.count, SEPARATORS)) for t in texts],
              [sum(map(t.count, SYMBOLS)) for t in texts], [len(x) - len(set(x)) for x in lines],
              *(t[first[1:]] - t[first[:-1]] for t in total), longest)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in counts], names=MEASURES)


def repetition(text: Column, least: int = 8) -> Column:
    """Measure every whole text's words, symbols, repeated lines and repeated passages.

    A struct of n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in three-word windows found twice or
    more), n_covered (words in repeats of at least ``least`` words, every copy counted) and
    longest_repeat (words).  Null and empty texts get zeros.
    """
    @F.arrow_udf(", ".join(f"{x} long" for x in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.concat_arrays([_measured(piece.column("text"), least) for piece in pieces([batch])])

    return measure(text)


def too_short_or_repeated(measures: Column) -> Column:
    """The base rule: fewer than 50 words, or over half of them in repeated three-word windows."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def few_repeats(measures: Column, most_covered: float = 0.3, longest: int = 200) -> Column:
    """The repetition rule: at most this share of words in long repeats, and none longer than ``longest`` words."""
    return (measures["n_covered"] <= most_covered * measures["n_words"]) & (measures["longest_repeat"] <= longest)

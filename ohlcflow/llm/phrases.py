"""Phrase mining: suffix trees of a few words' depth, built group by group of word prefixes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.shared import shared
from ohlcflow.llm.texts import pieces
from ohlcflow.session import work_dir

DEPTH, KEY = 4, 16  # words in the longest phrase, and bytes of their four codes
_END = b"."  # stands for every character that ends a piece of text
_FOLD = bytes(46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _tokens(texts: Iterable[str | None]) -> list[bytes]:
    """Lower-case words of the texts, with ``_END`` wherever no phrase may run on."""
    joined = b"\n".join((text or "").encode() for text in texts)
    return joined.translate(_FOLD).replace(_END, b" . ").split()


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for piece in pieces(batches, limit=8 << 20):
        texts, langs = piece.column("text").to_pylist(), piece.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            yield lang, _tokens(text for text, own in zip(texts, langs) if own == lang)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(own)), pa.array(own.keys(), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64())],
                names=["lang", "phrase", "f"])

    counts: dict[str, Counter] = {}
    for lang, tokens in _by_language(batches):
        counts.setdefault(lang, Counter()).update(tokens)
        counts[lang].pop(_END, None)
        if sum(map(len, counts.values())) > 500_000:
            yield from rows(counts)
            counts = {}
    yield from rows(counts)


class Codebook:
    """Codes, from 1 in byte order, for the frequent words of every language."""

    def __init__(self, words: Iterable[tuple[str, str, int]]):
        own: dict[str, list[tuple[bytes, int]]] = {}
        for lang, word, f in words:
            own.setdefault(lang, []).append((word.encode(), f))
        self.words = {lang: pa.array([w for w, _ in sorted(pairs)], pa.binary()) for lang, pairs in own.items()}
        self.counts = {lang: [f for _, f in sorted(pairs)] for lang, pairs in own.items()}

    def codes(self, lang: str, tokens: list[bytes]) -> np.ndarray:
        """The code of every token, or 0 if it has none."""
        if lang not in self.words:
            return np.zeros(len(tokens), np.uint64)
        places = pc.index_in(pa.array(tokens, pa.binary()), value_set=self.words[lang])
        return (pc.fill_null(places, -1).to_numpy(zero_copy_only=False) + 1).astype(np.uint64)


def _distinct(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, each in two halves, and how often each occurs."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate([[len(high) > 0], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(high)])
    totals = np.arange(len(high) + 1) if counts is None else np.concatenate([[0], np.cumsum(counts[order], dtype=np.int64)])
    return high[first], low[first], np.diff(totals[np.append(first, len(high))])


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes of two words or more, cut to ``DEPTH`` words, and how often each occurs.

    A word without a code ends a suffix: no frequent phrase of coded words runs over it.
    """
    n, half = len(codes), np.uint64(32)
    codes = np.concatenate([codes, np.zeros(DEPTH, np.uint64)])
    start = np.flatnonzero((codes[:n] > 0) & (codes[1: n + 1] > 0))
    third = codes[start + 2]
    fourth = np.where(third > 0, codes[start + 3], np.uint64(0))
    return _distinct(codes[start] << half | codes[start + 1], third << half | fourth)


def _key_bytes(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Keys as rows of bytes, the most significant first: four for each word."""
    return np.stack([high, low], 1).astype(">u8").view(np.uint8).reshape(-1, KEY)


def _prefixes(keys: np.ndarray, words: int) -> np.ndarray:
    """The first words of every key, as strings of bytes that compare like the keys."""
    return np.ascontiguousarray(keys[:, :4 * words]).view(f"S{4 * words}").ravel()


def _heavy_children(book, heavy: dict[str, np.ndarray], depth: int):
    """How often each word follows the prefixes of ``depth`` words that are too heavy for one group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = book()
        for lang, tokens in _by_language(batches):
            if len(heavy.get(lang, ())):
                high, low, counts = _suffixes(codes.codes(lang, tokens))
                keys = _key_bytes(high, low)
                mine = np.isin(_prefixes(keys, depth), heavy[lang])
                child, which = np.unique(_prefixes(keys[mine], depth + 1), return_inverse=True)
                f = np.bincount(which, counts[mine], len(child)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(child)), pa.array(child.tolist(), pa.binary()), pa.array(f)],
                                                 names=["lang", "key", "f"])
    return run


def _deal_suffixes(book, bounds):
    """The suffixes of all texts, packed by group of prefixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, cuts = book(), bounds()
        for lang, tokens in _by_language(batches):
            high, low, counts = _suffixes(codes.codes(lang, tokens))
            if not len(high):
                continue
            keys = _key_bytes(high, low)
            ends = [0, *np.searchsorted(_prefixes(keys, DEPTH), cuts[lang][1:]).tolist(), len(keys)]
            full = [(group, slice(a, b)) for group, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
            # bytes of equal weight side by side compress well, as sorted keys hardly differ in the first ones
            packed = [keys[part].T.tobytes() for _, part in full]
            often = [counts[part].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for _, part in full]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(full)), pa.array([group for group, _ in full], pa.int32()),
                 pa.array(packed, pa.binary()), pa.array(often, pa.binary())],
                names=["lang", "group", "keys", "counts"])
    return run


def _group_bounds(texts: DataFrame, held, book: Codebook, budget: int) -> dict[str, np.ndarray]:
    """First keys of the groups of prefixes, each with about ``budget`` suffixes or less.

    Words that follow each other in the codebook share a group as long as they fit.  The range of
    a heavier word is cut evenly, and the words that follow it are counted: where one of them is
    still too heavy, its range is cut in turn, and so on down to whole phrases.
    """
    bounds, heavy = {}, {}
    for lang, counts in book.counts.items():
        bounds[lang], heavy[lang], filled = {0}, {}, 0
        for code, f in enumerate(counts, 1):
            if filled and filled + f > budget:
                bounds[lang].add(code << 96)
                filled = 0
            filled += f
            if f > budget:
                heavy[lang][code << 96] = f
    for depth in range(1, DEPTH):
        size = 32 * (DEPTH - depth)
        for lang, prefixes in heavy.items():
            # only so many of the next word's codes are in use
            span = (len(book.counts[lang]) + 1) << size - 32
            for key, f in prefixes.items():
                cuts = -(-f // budget)
                bounds[lang] |= {key + k * span // cuts for k in range(cuts)} | {key + (1 << size)}
        if depth == DEPTH - 1 or not any(heavy.values()):
            break  # equal phrases are one key, which is never cut
        known = {lang: np.array([key.to_bytes(KEY)[:4 * depth] for key in prefixes], f"S{4 * depth}") for lang, prefixes in heavy.items()}
        children = (texts.mapInArrow(_heavy_children(held, known, depth), "lang string, key binary, f long")
                    .groupBy("lang", "key").agg(F.sum("f").alias("f")).where(F.col("f") > budget))
        heavy = {lang: {} for lang in heavy}
        for row in children.toLocalIterator():
            heavy[row["lang"]][int.from_bytes(row["key"].ljust(KEY, b"\0"))] = row["f"]
    return {lang: np.array([key.to_bytes(KEY) for key in sorted(keys)], f"S{KEY}") for lang, keys in bounds.items()}


def _grow_tree(book, bounds, least: int):
    """Totals of all frequent phrases of one group, and of phrases that other groups share with it."""
    def unpacked(column: pa.ChunkedArray, size: int) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T for x in column])

    def run(table: pa.Table) -> pa.Table:
        lang, group = table.column("lang")[0].as_py(), table.column("group")[0].as_py()
        cuts = [int.from_bytes(bytes(key).ljust(KEY, b"\0")) for key in bounds()[lang][group: group + 2]]
        halves = np.ascontiguousarray(unpacked(table.column("keys"), KEY)).view(">u8").astype(np.uint64)
        high, low, counts = _distinct(halves[:, 0], halves[:, 1], np.ascontiguousarray(unpacked(table.column("counts"), 4)).view("<u4").ravel())
        totals, words = np.concatenate([[0], np.cumsum(counts)]), book().words[lang]
        found = []
        for depth in range(2, DEPTH + 1):
            rest = (1 << 32 * (DEPTH - depth)) - 1  # what comes after a prefix in the lower half
            ends = low & np.uint64((1 << 64) - 1 - rest)
            first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (ends[1:] != ends[:-1])]))
            f, start, end = np.diff(totals[np.append(first, len(high))]), high[first], ends[first]
            # a range that a bound cuts is counted in several groups, so its part counts however small
            chosen = f >= least
            for cut in cuts:
                inner = cut & ((1 << 64) - 1)
                if inner & rest:
                    chosen |= (start == cut >> 64) & (end == inner - (inner & rest))
            codes = [start >> np.uint64(32), start, end >> np.uint64(32), end][:depth]
            codes = [x & np.uint64(0xFFFFFFFF) for x in codes]
            chosen &= codes[-1] > 0
            parts = [words.take(pa.array(x[chosen] - np.uint64(1))) for x in codes]
            found.append(pa.table({"phrase": pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), "f": f[chosen]}))
        result = pa.concat_tables(found)
        return result.add_column(0, "lang", pa.repeat(lang, len(result)))
    return run


def _count_uncoded(book):
    """Phrases with a word outside the codebook, counted one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = book()
        for lang, tokens in _by_language(batches):
            found: Counter = Counter()
            last = -1  # the uncoded word before: a phrase counts at its first one
            for at in [k for k in np.flatnonzero(codes.codes(lang, tokens) == 0).tolist() if tokens[k] != _END]:
                for start in range(max(last + 1, at - DEPTH + 1), at + 1):
                    if _END in tokens[start:at]:
                        continue
                    for stop in range(max(at + 1, start + 2), min(start + DEPTH, len(tokens)) + 1):
                        if tokens[stop - 1] == _END:
                            break
                        found[b" ".join(tokens[start:stop])] += 1
                last = at
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                names=["lang", "phrase", "f"])
    return run


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, budget: int = 1 << 21,
                  coded: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``least`` times or more in a language, with their counts.

    Returns (lang, phrase, f) and (lang, n): n counts all words of a language.  Words are runs of
    other characters than blanks and ``.,;:!?`` or line ends; the latter also end a phrase.  A-Z
    are lower-cased; a null language is ``und``; null texts have no words.

    The corpus is one long string of words.  Its suffixes, cut to four words, are dealt to groups
    of common prefixes that hold about ``budget`` suffixes each; every group sorts its own and
    reads all counts from running totals, independently of the others.  The ``coded`` commonest
    words that are frequent have codes, which every task holds.  Where there are more frequent words,
    phrases with one of the others are counted row by row.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    seen = texts.mapInArrow(_count_words, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    # one row holds the rare words of a language together, as only their number matters
    words = (seen.groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase")).agg(F.sum("f").alias("f")).checkpoint())
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where("phrase is not null")
    common = frequent.orderBy(F.desc("f"), "lang", "phrase").limit(coded)
    book = Codebook((r["lang"], r["phrase"], r["f"]) for r in common.toLocalIterator())
    held = shared(spark, book)
    cuts = _group_bounds(texts, held, book, budget)
    bounds = shared(spark, cuts)
    coded_texts = texts.where(F.col("lang").isin(list(cuts)))
    trees = (coded_texts.mapInArrow(_deal_suffixes(held, bounds), "lang string, group int, keys binary, counts binary")
             .groupBy("lang", "group").applyInArrow(_grow_tree(held, bounds, least), "lang string, phrase string, f long"))
    if frequent.count() > coded:
        trees = trees.union(texts.mapInArrow(_count_uncoded(held), "lang string, phrase string, f long"))
    phrases = trees.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return frequent.union(phrases), sizes


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000,
                 absorbed: int = 80, **options) -> DataFrame:
    """Phrases of two to four words whose words belong together, best first in each language.

    A phrase is cut in two where its parts, with l and r occurrences, make it look weakest: the
    least floor(2,000,000 * f / (l + r)) is its score.  Phrases of which
    ``absorbed`` percent or more occur inside one longer phrase are left out.  Returns lang, rank,
    phrase, a (occurrences), l, r, n (words of the language) and score for the first ``top``.
    ``options`` go to ``phrase_counts``, which also says what words and phrases are.
    """
    counts, sizes = phrase_counts(docs, text, lang, least, **options)
    counts = counts.withColumn("words", F.split("phrase", " ")).checkpoint()
    candidates = counts.where(F.size("words") > 1)
    # a phrase inside a longer one is also inside one that is a single word longer and as frequent or more
    longer = candidates.where(F.size("words") > 2)
    inner = F.explode(F.array(*(F.slice("words", F.lit(k), F.size("words") - 1) for k in (1, 2))))
    around = (longer.select("lang", inner.alias("part"), "f")
              .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("f").alias("around")))
    free = (candidates.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("f"))))
    cut = free.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (l + r)")
    weakest = (cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

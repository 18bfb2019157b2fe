"""Arrow helpers shared by the text operators: memory-bounded pieces, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds at most ``limit`` bytes of text, or one longer text.

    Working memory is then set by ``limit`` and the longest single text, not by how many
    rows Spark puts into a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of every text: codes into a dictionary, the dictionary, and each text's first word.

    The last array has one entry more than there are texts; null texts have no words.
    """
    return _coded(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Lower-case runs of letters of every text, in the form that ``words`` has."""
    return _coded(pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+"))


def _coded(lists: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    counted = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    encoded = flat.filter(full).dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, counted[ends]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words and of the ``size`` words from each on, and each text's first word.

    Only A-Z are lower-cased.  A text of fewer than ``size`` words has its whole sequence as its
    one shingle, at its first word.  Entries that would run over a text's end mean nothing.
    """
    codes, dictionary, first = words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(dictionary.to_numpy(zero_copy_only=False), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        rolled = rolled * factor + padded[k: k + len(hashes)]
    lengths = np.diff(first)
    for text in np.flatnonzero((lengths > 0) & (lengths < size)):
        short = np.array([lengths[text]], np.uint64)
        for h in hashes[first[text]: first[text + 1]]:
            short = short * factor + h
        rolled[first[text]] = short[0]
    return hashes, mixed(rolled), first


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text without words has none."""
    _, rolled, first = shingles(texts, size)
    return [np.unique(rolled[a: max(min(b, a + 1), b - size + 1)]) for a, b in zip(first[:-1], first[1:])]

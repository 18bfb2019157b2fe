"""Remove byte strings that an earlier document has too."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.suffixes import smallest_owners
from ohlcflow.llm.texts import mixed, pieces

_GRAM = 16
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_SPAN = pa.schema([("part", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("bytes", pa.binary())])
_SPAN_SQL = "part long, doc long, start long, end long, bytes binary"


def _anchors(piece: pa.RecordBatch, length: int):
    """Runs of windows of ``length`` bytes with the same smallest 16-byte hash.

    Equal windows have equal hashes wherever they stand.  Returns the joined bytes, where each
    text begins, and for every run its hash, first window and end.
    """
    texts = [(t or "").encode() for t in piece.column("text").to_pylist()]
    first = np.cumsum([0] + list(map(len, texts)))
    joined = b"".join(texts)
    if len(joined) < length:
        return joined, first, *(np.zeros(0, x) for x in (np.uint64, np.int64, np.int64))
    hashes = _BYTE_VALUES[np.frombuffer(joined, np.uint8)]
    width = 1
    while width < _GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashes[width:] ^ (hashes[width:] >> np.uint64(29)))
        width *= 2
    hashes ^= hashes >> np.uint64(32)
    wanted, width = length - _GRAM + 1, 1
    while width < wanted:
        step = min(width, wanted - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    room = np.repeat(first[1:], np.diff(first))[: len(hashes)] - np.arange(len(hashes))
    windows = np.flatnonzero(room >= length)
    if not len(windows):
        return joined, first, *(np.zeros(0, x) for x in (np.uint64, np.int64, np.int64))
    values = hashes[windows]
    new = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (np.diff(windows) > 1)])
    # minima are small numbers; scrambled, they spread evenly over the parts
    return joined, first, mixed(values[new]), windows[new], windows[np.r_[new[1:], len(windows)] - 1] + length


def _anchor_table(length: int, parts: int):
    def run(table: pa.Table) -> pa.Table:
        found = []
        for piece in pieces(table.to_batches(), limit=1 << 19):
            docs = piece.column("doc").to_numpy(zero_copy_only=False)
            _, first, hashes, starts, _ = _anchors(piece, length)
            found.append((_names(hashes, parts), docs[np.searchsorted(first, starts, side="right") - 1]))
        hashes, docs = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        # once for a hash that one document of the block has, twice for one that more have
        new = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, bool)
        other = np.r_[True, docs[1:] != docs[:-1]] | new if len(hashes) else new
        turn = np.cumsum(other) - np.maximum.accumulate(np.where(new, np.cumsum(other), 0)) if len(hashes) else new
        hashes = hashes[other & (turn < 2)]
        part, block = _part(hashes), table.column("block")[0].as_py()
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)] if len(part) else [0]
        return pa.table({"part": pa.array(part[cuts[:-1]] if len(part) else [], pa.int64()),
                         "block": pa.array([block] * (len(cuts) - 1), pa.int64()),
                         "hashes": pa.array([hashes[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})
    return run


def _names(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that handles a hash, followed by the lower half of the hash.

    Within a part, whose size does not depend on the corpus, 32 bits tell nearly all hashes apart;
    those that share a name are looked at in vain, as texts are compared in the end.
    """
    half = np.uint64(32)
    return (((hashes >> half) * np.uint64(parts)) >> half) << half | (hashes & np.uint64(0xFFFFFFFF))


def _part(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(32)).astype(np.int64)


def _shared_table(table: pa.Table) -> pa.Table:
    """Of the hashes of every block, those that several documents of the corpus have."""
    own = [np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(own))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    kept = []
    for hashes in own:
        at = np.minimum(np.searchsorted(shared, hashes), max(0, len(shared) - 1))
        kept.append(np.unique(hashes[shared[at] == hashes]).tobytes() if len(shared) else b"")
    result = pa.table({"part": table.column("part"), "block": table.column("block"), "hashes": pa.array(kept, pa.binary())})
    return result.filter(pc.greater(pc.binary_length(result.column("hashes")), 0))


def _merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching spans of each document."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    turn = np.cumsum(np.r_[0, docs[1:] != docs[:-1]])
    far = int(ends.max()) + 2
    reach = np.maximum.accumulate(ends + turn * far)
    new = np.flatnonzero(np.r_[True, (starts + turn * far)[1:] > reach[:-1]])
    last = np.r_[new[1:], len(docs)] - 1
    return docs[new], starts[new], reach[last] - turn[new] * far


def _spans(parts: int, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Removed spans as rows; a document's number spreads them over the parts."""
    docs, starts, ends = _merged(docs, starts, ends)
    return pa.table([pa.array(docs % parts), pa.array(docs), pa.array(starts), pa.array(ends), pa.nulls(len(docs), pa.binary())],
                    schema=_SPAN)


def _snippet_table(length: int, parts: int):
    """Cut out the runs that may repeat; those that the block itself settles become removed spans."""
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(docs) or not len(shared):
            return _SPAN.empty_table()
        wanted = np.sort(np.concatenate([np.frombuffer(x, np.uint32) | np.uint64(part << 32) for part, x in
                                         zip(shared.column("part").to_pylist(), shared.column("hashes").to_pylist())]))
        found, snippets = [], []
        for piece in pieces(docs.to_batches(), limit=1 << 19):
            ids = piece.column("doc").to_numpy(zero_copy_only=False)
            joined, first, hashes, starts, ends = _anchors(piece, length)
            hashes = _names(hashes, parts)
            hit = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
            row = np.searchsorted(first, starts[hit], side="right") - 1
            found.append((_part(hashes[hit]), ids[row], starts[hit] - first[row], ends[hit] - first[row]))
            snippets.append(pa.array([joined[a:b] for a, b in zip(starts[hit].tolist(), ends[hit].tolist())], pa.binary()))
        part, doc, start, end = (np.concatenate(x) for x in zip(*found))
        snippet = pa.concat_arrays(snippets)
        code, owners = _owners(snippet, doc)
        first_one = doc == owners[code]
        kept = pa.table([pa.array(x[first_one]) for x in (part, doc, start, end)] + [snippet.filter(pa.array(first_one))], schema=_SPAN)
        return pa.concat_tables([kept, _spans(parts, *(x[~first_one] for x in (doc, start, end)))])
    return run


def _owners(snippets: pa.Array, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text each snippet is, and the smallest document that has that text."""
    code = snippets.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    owners = np.full(int(code.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owners, code, docs)
    return code, owners


def _sorted_table(length: int, parts: int):
    """Sort the suffixes of a part's snippets and turn repeats of smaller documents into removed spans."""
    def run(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.is_null(table.column("bytes")))
        rest = table.filter(pc.is_valid(table.column("bytes")))
        if not len(rest):
            return settled
        snippets = pa.concat_arrays(rest.column("bytes").chunks)
        doc, start, end = (rest.column(x).to_numpy() for x in ("doc", "start", "end"))
        code, owners = _owners(snippets, doc)
        least, first = smallest_owners(snippets.dictionary_encode().dictionary.to_pylist(), owners, length)
        whole = doc > owners[code]
        # the smallest document of a snippet loses the windows that a smaller one has elsewhere
        earlier = np.flatnonzero(least < np.repeat(owners, np.diff(first)))
        new = np.flatnonzero(np.r_[True, np.diff(earlier) > 1][: len(earlier)])
        low, high = earlier[new], earlier[np.r_[new[1:], len(earlier)][: len(new)] - 1] + length
        text = np.searchsorted(first, low, side="right") - 1
        own = np.flatnonzero(~whole)
        own = own[np.argsort(code[own], kind="stable")]
        at = np.searchsorted(code[own], text)
        many = np.searchsorted(code[own], text, side="right") - at
        row = own[np.arange(many.sum()) + np.repeat(at - np.cumsum(many) + many, many)]
        begin = start[row] - np.repeat(first[text], many)
        spans = _spans(parts, np.r_[doc[whole], doc[row]], np.r_[start[whole], begin + np.repeat(low, many)],
                       np.r_[end[whole], begin + np.repeat(high, many)])
        return pa.concat_tables([settled, spans])
    return run


def _cut_table(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Take the removed spans out of the texts of a block."""
    ids, starts, ends = _merged(*(spans.column(x).to_numpy() for x in ("doc", "start", "end")))
    sizes, kept, removed = [], [], []
    for doc, text in zip(docs.column("doc").to_pylist(), docs.column("text").to_pylist()):
        own = (text or "").encode()
        low, high = np.searchsorted(ids, doc), np.searchsorted(ids, doc, side="right")
        cuts = [(int(a), min(int(b), len(own))) for a, b in zip(starts[low:high], ends[low:high]) if a < len(own)]
        edges = [0, *(x for cut in cuts for x in cut), len(own)]
        sizes.append(len(own))
        kept.append(b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "end": b} for a, b in cuts])
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc": docs.column("doc"), "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()),
                     "removed": pa.array(removed, span)})


def remove_repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                               block_bytes: int = 8 << 20) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that a document with a smaller key has.

    Returns ``key`` (an integer), n_bytes, ``kept`` (the remaining bytes, joined) and ``removed``
    (start and end byte of the maximal removed runs).  Matches never cross documents, and strings
    are judged on the input, not on what is left.  Null and empty texts have no bytes.  Rows that
    repeat a key never lose anything to each other, but each loses what either of them repeats.
    Rows with a null key are left out.

    Documents are handled in blocks of about ``block_bytes``.  First, strings that cannot repeat
    are set aside: windows are named by the smallest hash inside them, and a name that one
    document alone has needs no further look.  The rest is cut out, put together by name, and its
    suffixes are sorted.  A block passes on each text that its documents share only once, so a
    passage that very many documents have does not gather in one task.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(64))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block")
    rows = rows.select("*", block).repartition(blocks, "block")
    by_block, parts = rows.groupBy("block"), 4 * blocks
    anchors = by_block.applyInArrow(_anchor_table(length, parts), "part long, block long, hashes binary")
    shared = anchors.groupBy("part").applyInArrow(_shared_table, "part long, block long, hashes binary")
    snippets = by_block.cogroup(shared.groupBy("block")).applyInArrow(_snippet_table(length, parts), _SPAN_SQL)
    spans = snippets.groupBy("part").applyInArrow(_sorted_table(length, parts), _SPAN_SQL)
    cut = by_block.cogroup(spans.select("doc", "start", "end", block).groupBy("block")).applyInArrow(
        _cut_table, "doc long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    return cut.withColumnRenamed("doc", key)

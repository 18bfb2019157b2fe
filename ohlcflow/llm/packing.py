"""Packing documents into training sequences: dominance reduction first, best fit for what is left."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ohlcflow.llm.running import running_totals
from ohlcflow.llm.shared import shared
from ohlcflow.llm.texts import pieces, words
from ohlcflow.session import work_dir


class WordIds:
    """Ids of single words, packed into 32 bits each and worked out once as long as they are remembered.

    The tokenizer must be a byte-level one that ignores case and for which white space and the
    change from letters to other characters are nothing but borders, so that a word's ids are the
    same wherever it stands.  Words of Latin letters, with a mark behind them or not, go straight
    to the tokenizer's model.
    """

    _plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
    # byte-level models write printable bytes as themselves and the others as characters from 256 on
    _odd = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    _letters = {b: 256 + k for k, b in enumerate(_odd)}

    def __init__(self, tokenizer: Tokenizer, remembered: int = 500_000):
        self.tokenizer, self.model, self.remembered = tokenizer, tokenizer.model, remembered
        self.known: dict[str, bytes] = {}
        self._encode(["", *".,;:!?"])
        self.marks = dict(self.known)

    def _encode(self, chunks: list[str]) -> None:
        for chunk, found in zip(chunks, self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)):
            self.known[chunk] = array("I", found.ids).tobytes()

    def find(self, chunks: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        others = []
        for chunk in chunks:
            if chunk not in known:
                plain = self._plain.fullmatch(chunk)
                if plain is None:
                    others.append(chunk)
                else:
                    word = plain[1].lower()
                    if not word.isascii():
                        word = word.encode().decode("latin-1").translate(self._letters)
                    known[chunk] = array("I", [token.id for token in self.model.tokenize(word)]).tobytes() + self.marks[plain[2]]
        self._encode(others)
        return [known[chunk] for chunk in chunks]


def token_ids(texts: pa.Array, encoder: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, end to end, and where each text's ids begin; null texts have none."""
    codes, dictionary, first = words(texts)
    encoded = encoder.find(dictionary.to_pylist())
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4)])
    many = np.diff(starts)[codes] if len(codes) else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(many)])
    return flat[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], many)] if ends[-1] else flat[:0], ends[first]


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Cut documents that are longer than a sequence: ``key``, piece, start, length and ids_crc32.

    ``tokenizer`` is the path of a tokenizer file on the machine that starts the job; tasks get its
    content.  Every document ends with ``end_id``, so null and empty texts have one id.  Only the
    last piece of a document may be shorter than ``capacity``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = shared(docs.sparkSession, file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        encoder = WordIds(Tokenizer.from_str(content()))
        for batch in pieces(batches, limit=8 << 20):
            ids, first = token_ids(batch.column("text"), encoder)
            rows = []
            for doc, (start, stop) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                own = np.append(ids[start:stop], np.uint32(end_id)).astype("<u4")
                rows += [(doc, k, at, len(own[at: at + capacity]), zlib.crc32(own[at: at + capacity].tobytes()))
                         for k, at in enumerate(range(0, len(own), capacity))]
            doc, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(pa.array(doc)), pa.array(columns[0], pa.int32()),
                 *(pa.array(x, pa.int64()) for x in columns[1:])],
                names=["_key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    cut = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).mapInArrow(
        run, f"_key {kind}, piece int, start long, length long, ids_crc32 long")
    return cut.withColumnRenamed("_key", key)


def _dominating(left: np.ndarray, largest: int, capacity: int) -> list[int] | None:
    """A bin with ``largest`` that is at least as good as every other bin with it, if one is found.

    One bin is as good as another if the other's pieces can be split so that each part fits into
    the place of one of its own.  ``left`` has the number of pieces left of every size.
    """
    sizes = np.flatnonzero(left)

    def others(size: int) -> int:
        return int(left[size]) - (size == largest)

    def fitting(room: int, taken: int = 0) -> int:
        """The largest size that fits into the room beside the pieces taken so far."""
        at = int(np.searchsorted(sizes, room, side="right")) - 1
        while at >= 0 and others(int(sizes[at])) - (sizes[at] == taken) <= 0:
            at -= 1
        return int(sizes[at]) if at >= 0 else 0

    room = capacity - largest
    one = fitting(room)
    if not one:
        return [largest]
    if one == room:
        return [largest, one]
    few: list[int] = []
    for size in sizes[:4].tolist():
        few += [size] * min(3, others(size))
    if sum(few[:2]) > room or len(few) < 2:
        return [largest, one]
    if len(few) > 2 and sum(few[:3]) <= room:
        return None
    # two more pieces fit at most: compare the best single piece with all pairs
    small = sizes[sizes <= room]
    lower = np.array([s for s in small.tolist() if others(s)])
    mates = np.array([s if others(s) > 1 else 0 for s in lower.tolist()])
    nearest = np.where(mates > 0, mates, np.append(lower[1:], capacity))
    possible = lower[lower + nearest <= room]
    upper = [fitting(room - s, s) for s in possible.tolist()]
    if not len(possible) or one >= max(int(s) + u for s, u in zip(possible, upper)):
        return [largest, one]
    second = fitting(room - one, one)
    return [largest, one, second] if second and possible.max() <= second else None


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill bins with pieces of which only the number of each size is known.

    Returns kinds of bins: how many there are, and the (size, copies) in each.  Bins that dominate
    all others with the same largest piece are fixed until none is left, many equal ones at a
    time; the rest goes, largest first, where it leaves the least room.  The work depends on the
    number of sizes, which ``capacity`` bounds, and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    kinds: list[tuple[int, list[tuple[int, int]]]] = []
    shrunk = True
    while shrunk:
        shrunk = False
        for largest in np.flatnonzero(left)[::-1].tolist():
            while left[largest]:
                chosen = _dominating(left, largest, capacity)
                if chosen is None:
                    break
                copies = Counter(chosen)
                bins = min(int(left[s]) // n for s, n in copies.items())
                kinds.append((bins, list(copies.items())))
                for s, n in copies.items():
                    left[s] -= bins * n
                shrunk = True
    rooms: list[int] = []  # distinct rooms of open bins, ascending
    opened: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def put(bins: int, room: int, held: list[tuple[int, int]]) -> None:
        if bins:
            if room not in opened:
                opened[room] = []
                insort(rooms, room)
            opened[room].append((bins, held))

    for size in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[size])
        while rest:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                bins, held = opened[room].pop()
                if not opened[room]:
                    del opened[room]
                    rooms.pop(at)
            else:
                room, held = capacity, []
                bins = max(1, rest // (capacity // size))
            # equal pieces fill a bin before the next one, as it has the least room
            copies = min(room // size, rest)
            used = min(bins, rest // copies)
            put(bins - used, room, held)
            put(used, room - copies * size, [*held, (size, copies)])
            rest -= used * copies
    return kinds + [kind for same in opened.values() for kind in same]


class BinPlaces:
    """Where the n-th piece of a size goes: its bin and how much lies before it there."""

    def __init__(self, kinds: list[tuple[int, list[tuple[int, int]]]]):
        taken: Counter = Counter()
        rows, first = [], 0
        for bins, held in kinds:
            offset = 0
            for size, copies in held:
                rows.append((size, taken[size], first, copies, offset))
                taken[size] += bins * copies
                offset += size * copies
            first += bins
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.size, self.start, self.first, self.copies, self.offset = table.T
        self.sizes, self.rows = np.unique(self.size, return_index=True)

    def find(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bin_, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        ends = np.append(self.rows[1:], len(self.size))
        for one in np.unique(size):
            at = np.searchsorted(self.sizes, one)
            low, high = self.rows[at], ends[at]
            mine = size == one
            row = low + np.searchsorted(self.start[low:high], number[mine], side="right") - 1
            place = number[mine] - self.start[row]
            bin_[mine] = self.first[row] + place // self.copies[row]
            offset[mine] = self.offset[row] + place % self.copies[row] * one
        return bin_, offset


def pack(pieces_: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """Give every piece a sequence and its offset there, in as few sequences as the method finds.

    Adds sequence_id and offset; sequences are filled from 0 without gaps.  ``length`` is at least
    1 and at most ``capacity``.  Only the number of pieces of each length reaches the driver.
    Pieces of one length are numbered in the order of a hash of the whole row, over many tasks.
    """
    work_dir(pieces_.sparkSession)
    rows = pieces_.checkpoint()
    counts = {r[0]: r[1] for r in rows.groupBy(length).count().collect()}
    places = shared(rows.sparkSession, BinPlaces(plan_bins(counts, capacity)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = places()
        for batch in batches:
            bins, offsets = found.find(*(batch.column(x).to_numpy() for x in (length, "_number")))
            kept = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(bins), pa.array(offsets)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    hashed = rows.withColumn("_row", F.xxhash64(*rows.columns))
    numbered = running_totals(hashed, length, "_row", F.lit(1), "_number").select(*rows.columns, "_number")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return numbered.mapInArrow(run, f"{kinds}, sequence_id long, offset long")

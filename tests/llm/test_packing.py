"""Packing: bins against the best possible number, ids against the tokenizer, gapless sequences."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ohlcflow.llm.packing import WordIds, pack, plan_bins, token_ids, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)


def _fewest(sizes, capacity):
    """The least number of bins by exhaustive search."""
    sizes, least = sorted(sizes, reverse=True), len(sizes)

    def place(k, rooms):
        nonlocal least
        if len(rooms) >= least:
            return
        if k == len(sizes):
            least = len(rooms)
            return
        for room in set(r for r in rooms if r >= sizes[k]):
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, [*rest, room - sizes[k]])
        place(k + 1, [*rooms, capacity - sizes[k]])

    place(0, [])
    return least


def test_bins_hold_everything_in_nearly_the_fewest():
    rng, more = random.Random(4), 0
    for _ in range(400):
        capacity = rng.choice([10, 20, 31])
        sizes = [rng.randint(rng.choice([1, capacity // 4, capacity // 3]), capacity) for _ in range(rng.randint(1, 8))]
        kinds = plan_bins(Counter(sizes), capacity)
        assert all(sum(size * n for size, n in held) <= capacity for _, held in kinds)
        assert Counter(size for bins, held in kinds for size, n in held for _ in range(bins * n)) == Counter(sizes)
        more += sum(bins for bins, _ in kinds) - _fewest(sizes, capacity)
    assert more <= 2


def test_many_pieces_cost_no_more_than_few():
    counts = {size: 10 ** 12 + size for size in range(1, 4097)}
    kinds = plan_bins(counts, 4096)
    assert sum(bins for bins, _ in kinds) <= 1.0001 * sum(size * n for size, n in counts.items()) / 4096


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text("aB 'st\t\n\x0b\x0c\r\x1c\x85\xa0́é1.,<|endoftext|>Σ"),
                         st.lists(st.sampled_from(["<|endoftext|>", "<|ENDOFTEXT|>", "It's", "Word", ",", ". ", " ", "É", "n't"])).map("".join))))
def test_ids_equal_those_of_whole_texts(texts):
    ids, first = token_ids(pa.array(texts, pa.string()), WordIds(TOKENIZER))
    for text, start, stop in zip(texts, first[:-1], first[1:]):
        assert ids[start:stop].tolist() == TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_sequences_have_no_gaps(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "  ", "same", "same", "one " * 500]  # made-up rows, one far longer than a sequence
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, length long").repartition(4)
    rows = pack(token_pieces(docs, PATH, capacity=64), 64).toPandas()
    for k, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*TOKENIZER.encode(texts[k] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.piece.tolist() == list(range(-(-len(ids) // 64)))
        assert own.start.tolist() == list(range(0, len(ids), 64))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 64].tobytes()) for a in own.start]
        assert own.length.sum() == len(ids)
    assert rows.doc_id.nunique() == len(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert sorted(rows.sequence_id.unique()) == list(range(rows.sequence_id.nunique()))
    assert rows.sequence_id.nunique() <= 1.02 * rows.length.sum() / 64 + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, PATH)).count() == 0

"""The text operators against brute force, on small rows made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ohlcflow.llm.curriculum import plan_mix
from ohlcflow.llm.components import connected_components
from ohlcflow.llm.decontamination import find_passages, split_words
from ohlcflow.llm.language_id import fit_languages, identify_languages
from ohlcflow.llm.near_duplicates import near_duplicates
from ohlcflow.llm.paragraphs import repeated_paragraphs
from ohlcflow.llm.quality_classifier import fit_quality, score_quality
from ohlcflow.llm.quotes import link_quotations
from ohlcflow.llm.repetition import repeat_lengths, repetition
from ohlcflow.llm.sharding import assign_shards, jump_hash
from ohlcflow.llm.substring_dedup import _anchor_table, _anchors, remove_repeated_substrings

SCHEMA = "doc_id long, text string, kept string, source string"


def _prose(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Prose with exact copies, edited copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    found = [_prose(rng, rng.randrange(40, 200)) for _ in range(25)]
    for k in range(12):
        words = found[k].split()
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "edited"
        found.append(" ".join(words))
    passage = _prose(rng, 60) + "."
    found += [f"{_prose(rng, 30)}. {passage}", f"{_prose(rng, 50)}.\nAnd {_prose(rng, 9)}. {passage}"]
    return found + [None, "", "  \n", "One two", "one TWO", "é" * 3000, "a " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", f"s{k % 3}" if k % 7 else None) for k, t in enumerate(texts)], SCHEMA).repartition(5)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_removed_substrings_match_a_dictionary_of_all_windows(docs, texts):
    seen, expected = {}, {}
    for k, text in enumerate(texts):
        own = (text or "").encode()
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 49):
            if seen.setdefault(own[i:i + 50], k) < k:
                gone[i:i + 50] = True
        expected[k] = bytes(np.frombuffer(own, np.uint8)[~gone])
    for size in (8 << 20, 5000):
        got = {r.doc_id: bytes(r.kept) for r in remove_repeated_substrings(docs, block_bytes=size).collect()}
        assert got == expected


def test_names_of_windows_take_four_bytes_each():
    table = pa.table({"block": [0], "doc": [7], "text": [_prose(random.Random(3), 4000)]})
    found = _anchor_table(50, 8)(table)
    names = np.unique(_anchors(table.to_batches()[0], 50)[2])
    assert sum(map(len, found.column("hashes").to_pylist())) == 4 * len(names) > 4000


def test_passage_inside_other_lines_is_found(docs):
    flagged = {r.doc_id: r.first_id for r in repeated_paragraphs(docs).where("removed").collect()}
    assert flagged[38] == 37 and flagged[25] == 0 and 24 not in flagged


def test_copied_passages_are_found_to_the_word(spark):
    rng = random.Random(8)
    verse = "\n".join(_prose(rng, 6) for _ in range(9))
    inside = f"{_prose(rng, 24)}. {_prose(rng, 27)}"
    short = f"{_prose(rng, 7)}\n{_prose(rng, 8)}\n"
    rows = [(2 * k + n, f"é {_prose(rng, 30)} {part} {_prose(rng, 30)}") for k, part in enumerate([verse, inside]) for n in (0, 1)]
    rows += [(k, f"{_prose(rng, 30)}\n{short}{_prose(rng, 30)}") for k in (4, 5)] + [(6, None), (7, ""), (8, _prose(rng, 10))]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    texts = dict(rows)
    got = {(r.doc_id, r.first_id, texts[r.doc_id][r.start:r.end].strip()) for r in found}
    assert {(1, 0, verse), (3, 2, inside), (5, 4, short.strip())} <= got
    assert {r.doc_id for r in found} == {1, 3, 5}


def test_no_edited_paragraph_is_missed(spark):
    # 48 of 64 shingles in common: similarity 0.75
    rng = random.Random(9)
    rows = []
    for k in range(400):
        own = _prose(rng, 60, 10**6).split()
        rows += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(own[:28] + _prose(rng, 4, 10**6).split() + own[32:]))]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).where("removed and n_words = 60").collect()
    assert sorted((r.doc_id, r.first_id) for r in found) == [(2 * k + 1, 2 * k) for k in range(400)]


def test_repeat_lengths_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(50):
        own = [rng.integers(0, 3, rng.integers(0, 12)).tolist() for _ in range(3)]
        expected = []
        for d in own:
            for i in range(len(d)):
                expected.append(max((next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0)
                                     for j in range(len(d)) if j != i), default=0))
        assert repeat_lengths(np.array(sum(own, []), np.int64), np.cumsum([0, *map(len, own)])).tolist() == expected


def test_repetition_of_odd_texts(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "a b c x a b c\nline\nline\n\n"), (3, "#")], "k int, text string")
    got = {r.k: r.m for r in rows.select("k", repetition(F.col("text")).alias("m")).collect()}
    assert set(got[0]) == set(got[1]) == {0}
    assert (got[2].n_words, got[2].n_repeat_words, got[2].n_dup_lines, got[2].word_chars) == (9, 6, 1, 15)
    assert got[3].n_symbols == 1


def test_benchmark_passages(spark):
    rng = random.Random(3)
    item = _prose(rng, 20)
    tests = spark.createDataFrame([(1, item), (2, "Short one"), (3, None), (4, ""), (5, item)], "item_id int, text string")
    rows = [(0, f"x {item.upper()}! y"), (1, " ".join(item.split()[:12])), (2, "a short-ONE b"), (3, None), (4, "short"), (5, "one short")]
    for block in (5_000_000, 5):
        found = find_passages(spark.createDataFrame(rows, "doc_id int, text string"), tests, block_words=block)
        got = {r.doc_id: (r.n_words, [(s.start, s.end) for s in r.spans], r["items"]) for r in found.collect()}
        assert got == {0: (22, [(1, 21)], ["1", "5"]), 1: (12, [], []), 2: (4, [(1, 3)], ["2"]), 3: (0, [], []), 4: (1, [], []), 5: (2, [], [])}
    assert split_words("Ab-c é9") == [b"ab", b"c", "é9".encode()]


def test_shards_only_gain_from_growth(docs):
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 20000)
    for n in (1, 7, 16):
        before, after = jump_hash(keys, n), jump_hash(keys, n + 1)
        assert set(after[before != after]) == {n} and abs((before != after).mean() - 1 / (n + 1)) < 0.02
    placed = assign_shards(docs.withColumn("shard", F.lit(9)), 4).toPandas()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_shards_keep_the_training_order(spark):
    rows = [(k, _prose(random.Random(k), 20), "abc"[k % 3]) for k in range(300)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").checkpoint()
    placed = corpus_pipeline.shard_documents(spark, mixed, "").toPandas()
    due = mixed.toPandas().sort_values(corpus_pipeline.DUE)
    assert len(placed) == len(due) and due.doc_id.duplicated().any()
    for _, own in placed.groupby("shard"):
        own = own.sort_values("slot")
        assert own.slot.tolist() == list(range(len(own)))
        assert own.doc_id.tolist() == due.doc_id[due.doc_id.isin(own.doc_id)].tolist()


def test_mix_meets_targets(spark):
    rows = [(k, "abc"[k % 3] if k % 10 else None, 10 + k % 17) for k in range(600)] + [(900, "tiny", 5), (901, "a", None)]
    plan = plan_mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert (plan.taken <= 3 * plan["size"]).all() and len(plan) == len(rows)
    sources = plan.fillna({"source": "-"}).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sources.taken - sources.target) <= 1).all()
    assert sources.target.sum() == pytest.approx(plan["size"].sum()) and sources.target["tiny"] == 15
    assert all(0 <= p <= 1 for own in plan.positions for p in own)


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 120)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quotations_rebuild_a_conversation(spark):
    rows = [(1, "a", 1, "Hello there\nHow are you?"), (2, "a", 2, "Ann wrote:\n> Hello  THERE\nFine thanks"),
            (3, "a", 3, ">> Hello there\n> Fine thanks\nGood"), (4, "b", 4, "> Hello there\nNo"), (5, "a", 5, None), (6, None, None, "> x")]
    got = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, channel string, sent long, text string")).collect()}
    assert {k: (r.parent_id, r.conversation_id, r.depth, r.own_text) for k, r in got.items()} == {
        1: (None, 1, 0, "Hello there\nHow are you?"), 2: (1, 1, 1, "Fine thanks"), 3: (2, 1, 2, "Good"), 4: (None, 4, 0, "No"),
        5: (None, 5, 0, ""), 6: (None, 6, 0, "")}
    assert [(q.level, q.message) for q in got[3].quotes] == [(1, 2), (2, 1)]


def test_replies_to_texts_that_occurred_before(spark):
    # made-up messages: 3, 4 and 8 say the same, as do 1 and 7
    rows = [(1, "a", 1, "Shall we meet?\nAt noon?"), (2, "a", 2, "Is it raining?"), (3, "a", 3, "> Shall we meet?\n> At noon?\nYes"),
            (4, "a", 4, "> Is it raining?\nYes"), (5, "a", 5, "> Yes\n>> Shall we meet?\n>> At noon?\nFine"),
            (6, "a", 6, "> Yes\n>> Is it raining?\nPity"), (7, "a", 7, "Shall we meet?\nAt noon?"), (8, "a", 8, "Yes"),
            (9, "a", 9, "> Shall we meet?\n> At noon?\nNo"), (10, "a", 10, "> Yes\nWhat?"), (11, "a", 11, "> Yes\n>> Is it raining?\nYes")]
    got = link_quotations(spark.createDataFrame(rows, "message_id long, channel string, sent long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: None, 8: None, 9: 7, 10: 8, 11: 4}


def test_repeated_keys_that_quote_in_a_circle(spark):
    # made-up messages: 1 was sent twice, and its second text answers 2, which answers the first
    rows = [(1, "a", 1, "First words"), (2, "a", 2, "> First words\nSecond words"), (1, "a", 3, "> Second words\nThird words"),
            (3, "a", 4, "> Third words\nEnd"), (4, "a", 5, "Apart"), (4, "a", 5, "Apart")]
    got = link_quotations(spark.createDataFrame(rows, "message_id long, channel string, sent long, text string")).collect()
    assert sorted((r.message_id, r.parent_id or 0, r.conversation_id, r.depth) for r in got) == [
        (1, 2, 1, 0), (1, 2, 1, 0), (2, 1, 2, 0), (3, 1, 3, 0), (4, 0, 4, 0), (4, 0, 4, 0)]
    nothing = spark.createDataFrame([], "message_id long, channel string, sent long, text string")
    assert link_quotations(nothing).count() == 0


def test_models_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id < 3000")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, fit_languages(docs.where(~held_out))).join(docs.where(held_out), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    labelled = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    scores = score_quality(docs, fit_quality(labelled.where(~held_out))).join(labelled.where(held_out), "doc_id").toPandas()
    good, bad = scores.score[scores.quality == 1], scores.score[scores.quality == 0]
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(odd, fit_languages(docs)).collect()} == {"und"}

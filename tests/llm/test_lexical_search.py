"""Ranked lexical search against a plain scoring of every document for every item; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from ohlcflow.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain(docs, items, top):
    own = {k: Counter(_terms(text)) for k, text in docs}
    lengths = {k: sum(tf.values()) for k, tf in own.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in own.items():
            score = 0
            for term in set(_terms(text)) & set(counts):
                df = sum(term in x for x in own.values())
                m = 100 - 50 + 50 * lengths[doc] * n // total
                tf = counts[term]
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("block_chars", [10_000_000, 60])
def test_ranks_equal_plain_scoring(spark, block_chars):
    rng = random.Random(3)
    words = ["Aa", "aa", "b2", "É", "é", "naïve", "x", "aab", "b", "日本", "zz", "long" * 20]
    docs = [(k, rng.choice([" ", ", ", "--", "\x00", "_"]).join(rng.choices(words, k=rng.randrange(1, 40)))) for k in range(120)]
    docs += [(500, None), (501, ""), (502, " .,\n"), (503, "aa " * 3000), *((600 + k, docs[0][1]) for k in range(5))]
    items = [(k, " ".join(rng.choices(words, k=3))) for k in range(8)] + [(20, None), (21, ""), (22, "absent"), (23, "aa AA")]
    table = spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, item_id string, score int").repartition(5)
    found = rank_documents(table, spark.createDataFrame(items, "item_id int, text string"), top=7, block_chars=block_chars)
    assert sorted(map(tuple, found.collect())) == _plain(docs, items, 7)


def test_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (1, "alpha beta"), (None, "alpha"), (2, "gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "alpha")], "item_id long, text string")
    found = rank_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(None, 1, None), (None, 2, 1), (None, 3, 1)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    full = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(full, items).count() == 0
    assert rank_documents(docs, full.withColumnRenamed("doc_id", "item_id")).count() == 0

"""Phrase mining against counting every phrase; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from ohlcflow.llm.phrases import collocations


def _plain(rows, least, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[a:a + k]) for k in range(1, 5) for a in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        n = sum(f for phrase, f in own.items() if len(phrase) == 1)
        candidates = {phrase: f for phrase, f in own.items() if len(phrase) > 1 and f >= least}
        kept = []
        for phrase, a in candidates.items():
            if any(100 * f >= 80 * a and len(q) > len(phrase) and any(q[k:k + len(phrase)] == phrase for k in range(len(q)))
                   for q, f in candidates.items()):
                continue
            cuts = [(2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank + 1, phrase.decode(), -a, l, r, n, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(found)


@pytest.mark.parametrize("options", [{}, {"budget": 40}, {"budget": 3}, {"coded": 12}, {"coded": 9, "budget": 10}, {"coded": 1}])
def test_phrases_equal_plain_counts(spark, options):
    rng = random.Random(6)
    words = ["a", "A", "b", "c'est", "été", "ÉTÉ", "日", "d", "e", "f-g", "h", "\x00"]
    rows = [(rng.choice(["en", "fr", None, "und"]),
             rng.choice([" ", "\t", "  "]).join(rng.choices([*words, ".", "x,", "\x0b", "new york city hall"], [9, 9, 5, 5, 3, 1, 2, 2, 2, 1, 1, 1, 2, 2, 1, 6],
                                                            k=rng.randrange(1, 60)))) for _ in range(150)]
    rows += [("en", None), ("de", None), ("de", ""), ("it", " . "), ("en", "hot pair " * 400), ("en", "b c " * 200)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string").repartition(6)
    found = collocations(docs, least=6, top=40, **options)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 6, 40)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

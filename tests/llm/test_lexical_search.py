"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from gridseq.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    filled, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = {}
    for item, text in items:
        found.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in found.items():
        scores = []
        for doc_id, count in counts:
            score = 0
            for term in wanted & set(count):
                held = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held + 1)))
                norm = 50 + 50 * count.total() * filled // total
                score += weight * (10 ** 9 * count[term] // (1000 * count[term] + 20 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        order = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(order, 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["Ka", "lo-lo", "über", "9x", "MI", "ter_un", "es", "şu", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(pick.choices(words, weights=range(68, 0, -1), k=pick.randint(0, 80)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [docs[3], (None, docs[7][1]), (400, None), (401, " -- ")]
    docs += [(402, " ".join(pick.choices(words, k=400_000)))]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(25)]
    return docs, items + [(3, "w59 w58"), (90, None), (91, "unheard"), (92, docs[7][1]), (None, "w1")]


@pytest.mark.parametrize("top,term_pairs", [(5, 1_000_000), (50, 40)])
def test_search_matches_scores_of_all_documents(spark, texts, top, term_pairs):
    docs, items = texts
    frame = spark.createDataFrame([(*d, 1, "s") for d in docs], "doc_id long, text string, rank int, score string")
    asked = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, doc_id int")
    found = search(frame.repartition(4), asked, top=top, term_pairs=term_pairs).collect()
    assert sorted((tuple(r) for r in found), key=str) == ranked(docs, items, top)


def test_nothing_to_search(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0

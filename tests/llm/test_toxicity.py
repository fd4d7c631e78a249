"""Toxicity scores on texts and insults made up for the test."""

import random
import zlib

import numpy as np
import pytest

from gridseq.llm import toxicity

INSULTS = ["gruntwit", "blorfhead", "snagtooth", "mudbrain"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    syllables = ["ka", "lo", "mi", "ter", "un", "es", "ra", "vo"]
    rows = []
    for number in range(900):
        words = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(20, 200))]
        toxic = number % 6 == 0
        for _ in range(3 * toxic):
            words[pick.randrange(len(words))] = pick.choice(INSULTS)
        label = None if number % 4 == 1 else int(toxic)
        rows.append((number, " ".join(words).capitalize() + ".", toxic, label if pick.random() > 0.02 else 0))
    return rows


def test_held_out_documents(spark, texts):
    rows = [(n, t, "s", 1) for n, t, _, _ in texts]
    rows += [(1000, None, "", 0), (1001, "", "", 0), (1002, "!!!", "", 0), (1003, "lo " * 400_000 + "gruntwit", "", 0),
             (1004, "lo " * 400_000, "", 0), rows[6]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int").repartition(4)
    labels = spark.createDataFrame([(n, y, 3) for n, _, _, y in texts] + [(5000, 1, 3), (0, 7, 3)],
                                   "doc_id long, toxic int, text int")
    model = toxicity.train(docs, labels)
    assert {i.encode() for i in INSULTS} <= set(model[0])
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == len(rows)
    score = {r["doc_id"]: r["score"] for r in found}
    assert all(0 <= s <= 1 for s in score.values())
    unseen = [(score[n] >= 0.7, toxic) for n, _, toxic, _ in texts if zlib.crc32(str(n).encode()) % 3 == 1]
    assert np.mean([guess == toxic for guess, toxic in unseen]) > 0.97
    assert score[1000] == score[1001] < 0.5
    assert score[1003] > score[1004] + 0.3  # the only insult is the last of 400,001 words


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 0) for n, *_ in texts], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        model = toxicity.train(docs, marks)
        assert {r["score"] for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_dependent_voters_count_once():
    random = np.random.default_rng(2)
    toxic = random.random(4000) < 0.3
    votes = random.random((4000, 6)) < np.where(toxic[:, None], 0.7, 0.2)
    votes[:, 1:4] = votes[:, :1]
    label = np.where(random.random(4000) < 0.2, toxic, -1)
    found = toxicity.posterior(votes, label, np.ones(4000))
    copied = votes[:, 0] & ~votes[:, 4] & ~votes[:, 5] & (label < 0)
    assert abs(found[copied].mean() - toxic[copied].mean()) < 0.15

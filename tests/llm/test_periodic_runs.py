"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
import pyarrow as pa

from gridseq.llm import periodic_runs as module


def every_run(words, least=0):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for place, equal in enumerate(same):
            if not equal:
                if place - start >= period:
                    found.setdefault((start, place + period), period)
                start = place + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= least)


def looping_words(pick):
    words = [str(pick.randrange(pick.choice([1, 2, 3, 30]))) for _ in range(pick.randint(0, 120))]
    for _ in range(pick.randint(0, 3)):
        at, period = pick.randint(0, len(words)), pick.randint(1, 50)
        unit = words[at:at + period] or ["x"]
        if pick.random() < 0.5:
            unit = (words[at:at + pick.randint(1, 3)] * 60)[:period] + ["z"]
        words[at:at] = (unit * 200)[:pick.randint(1, 200)]
    return words


def test_runs_of_random_texts():
    pick = random.Random(3)
    for _ in range(150):
        texts = [looping_words(pick) for _ in range(pick.randint(1, 5))]
        row, starts = module.word_numbers(pa.array([" ".join(t) or None for t in texts]))
        found = module.runs(row, int(np.diff(starts).max()) - 1)
        owner = np.searchsorted(starts, found[:, 0], "right") - 1
        for number, words in enumerate(texts):
            mine = found[owner == number]
            assert [(s - starts[number], e - s, p) for s, e, p in mine.tolist()] == every_run(words)


def test_two_loops_of_the_same_words_out_of_step():
    words = ["a", "b"] * 60 + ["a"] + ["a", "b"] * 40
    row, starts = module.word_numbers(pa.array([" ".join(words)]))
    assert [(s - 1, e - s, p) for s, e, p in module.runs(row, len(words)).tolist()] == every_run(words)


def test_periodic_runs_of_odd_rows(spark):
    long = " ".join(str(i % 70_001) for i in range(900_000))
    texts = [None, "", " \n ", "one two", "x " * 11, "x " * 12, "a b\tc\n" * 6 + "d", long, "Ü ß " * 9, "a b\tc\n" * 6 + "d"]
    rows = [(n, t, "r", 5, "c") for n, t in enumerate(texts)] + [(5, "x " * 12, "r", 5, "c"), (None, "y " * 20, "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int, collapsed string").repartition(3)
    found = module.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for number, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 900_000, 70_001)] if text == long else every_run(words, 12)
        assert [tuple(r) for r in by_id[number]["runs"]] == runs
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert by_id[number]["collapsed"] == " ".join(kept)
    assert by_id[None]["collapsed"] == "y"
    assert module.periodic_runs(docs.limit(0)).count() == 0

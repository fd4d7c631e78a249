"""Score texts with a maximum-entropy language model trained on the corpus.

A word's probability is that of its class given the words before it, times
that of the word within its class. Class probabilities are a softmax over
hashed features: the word before, the one before that, and both together.
Within a class the only feature is the word itself, for which the best
softmax weights are the smoothed relative counts; those come from counting
all training documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import LOWER, documents, remainder, slices, utf8
from gridseq.session import materialize

CLASSES = 32
END_CLASS = CLASSES - 1
BUCKETS = 1 << 13
FEATURES = 3
BATCH = 1 << 14
RATE = 0.5
ROUNDS = 2
FREQUENT_WORDS = 500_000
HELD_COUNTS = 2_000_000
FOLDS, HELD_OUT = 7, 2
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def token_ids(texts) -> tuple[np.ndarray, np.ndarray]:
    """64-bit ids of all tokens of the texts, and the number of tokens of each.

    Tokens are words with A-Z in lower case, then one end per text. An id's
    lowest bits are the token's class, which depends on the word's last two
    bytes. Words are hashed by differences of a running polynomial sum.
    """
    data, offsets = utf8(texts)
    data = np.frombuffer(LOWER, np.uint8)[data]
    space = np.append(SPACE[data], True)
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.append(True, space[:-1]) | border
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space[:-1] & (space[1:] | border[1:])) + 1
    power = np.full(len(data) + 1, BASE)
    power[0] = 1
    power = np.cumprod(power)
    total = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1]))
    back = np.full(len(data) + 1, INVERSE)
    back[0] = 1
    ids = _mixed((total[ends] - total[starts]) * np.cumprod(back)[starts])
    last = data[ends - 1].astype(np.uint64)
    other = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64)
    kind = ((last * np.uint64(257) + other) * np.uint64(2654435761) >> np.uint64(16)) % np.uint64(END_CLASS)
    ids = (ids & ~np.uint64(CLASSES - 1)) | kind
    words = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
    return np.insert(ids, np.cumsum(words), np.uint64(END_CLASS)).view(np.int64), words + 1


def _histories(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Buckets of each token's features, one column per feature."""
    ids = ids.view(np.uint64)
    inside = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    one = np.where(inside > 0, np.roll(ids, 1), np.uint64(1))
    two = np.where(inside > 1, np.roll(ids, 2), np.uint64(2))
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    keys = (one, two + np.uint64(3), one * np.uint64(3) + two)
    return np.column_stack([(_mixed(k) >> shift).astype(np.int64) + at * BUCKETS for at, k in enumerate(keys)])


def _class_shares(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    logits = weights[history[:, 0]] + weights[-1]
    for at in range(1, FEATURES):
        logits += weights[history[:, at]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def _train_on(weights: np.ndarray, seen: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
    """Gradient steps over batches of tokens, scaled by each bucket's past gradients."""
    history, kind = _histories(ids, counts), ids & (CLASSES - 1)
    for at in range(0, len(ids), BATCH):
        rows, own = history[at:at + BATCH], kind[at:at + BATCH]
        error = _class_shares(weights, rows)
        error[np.arange(len(own)), own] -= 1
        columns = [rows[:, k] for k in range(FEATURES)] + [np.full(len(rows), len(weights) - 1)]
        for column in columns:
            order = np.argsort(column)
            column = column[order]
            first = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
            step = np.add.reduceat(error[order], first)
            bucket = column[first]
            seen[bucket] += step * step
            weights[bucket] -= RATE * step / np.sqrt(seen[bucket] + 1)


def _average(parts: DataFrame) -> np.ndarray | None:
    """Mean of the tasks' weights by tokens seen, combined 64 at a time."""
    schema = "part long, block int, tokens double, weights binary"

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        tokens = frame["tokens"].sum()
        total = sum(np.frombuffer(w, np.float32) * (t / tokens) for w, t in zip(frame["weights"], frame["tokens"]))
        return pd.DataFrame({"part": frame["part"].iloc[:1] // 64, "block": frame["block"].iloc[:1],
                             "tokens": tokens, "weights": [total.astype(np.float32).tobytes()]})

    most = parts.agg(F.max("part")).first()[0]
    while most is not None:
        parts = parts.groupBy(F.floor(F.col("part") / 64), "block").applyInPandas(combine, schema)
        if most < 64:
            found = sorted((r["block"], bytes(r["weights"])) for r in parts.collect())
            return np.frombuffer(b"".join(w for _, w in found), np.float32).reshape(-1, CLASSES)
        most //= 64
    return None


def train_classes(docs: DataFrame, doc_id: str, text: str, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the class model, learned from every row of ``docs``.

    Each round takes its share of the documents. Every task starts from the
    shared weights, makes gradient steps over its documents, and the results
    are averaged.
    """
    weights = np.zeros((FEATURES * BUCKETS + 1, CLASSES), np.float32)
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def learn(batches):
            own, tokens, part = shared.value.copy(), 0, 0
            seen = np.zeros_like(own)
            for batch in slices(batches, 0):
                ids, counts = token_ids(batch.column(0))
                _train_on(own, seen, ids, counts)
                tokens, part = tokens + len(ids), batch.column(1)[0].as_py()
            if tokens:
                blocks = np.array_split(own, 16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * 16), pa.array(range(16), pa.int32()), pa.array([float(tokens)] * 16),
                     pa.array([b.tobytes() for b in blocks])], ["part", "block", "tokens", "weights"])

        rows = (docs.filter(F.pmod(F.xxhash64(doc_id), F.lit(rounds)) == turn)
                .select(F.col(text).alias("text"), F.spark_partition_id().cast("long").alias("part")))
        parts = materialize(rows.mapInArrow(learn, "part long, block int, tokens double, weights binary"))
        found = _average(parts)
        weights = weights if found is None else found
    return weights


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """token and its count ``c`` over all rows of ``docs``."""

    def count(batches):
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches, 0):
            new, times = np.unique(token_ids(batch.column(0))[0], return_counts=True)
            keys, sums = np.append(keys, new), np.append(sums, times)
            if len(keys) > HELD_COUNTS:
                keys, place = np.unique(keys, return_inverse=True)
                sums = np.bincount(place, sums).astype(np.int64)
                if len(keys) > HELD_COUNTS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["token", "c"])
                    keys, sums = keys[:0], sums[:0]
        keys, place = np.unique(keys, return_inverse=True)
        sums = np.bincount(place, sums, len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["token", "c"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "token long, c long")
    return found.groupBy("token").agg(F.sum("c").alias("c"))


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The tokens above the lowest count that at most ``most`` tokens reach."""
    level = F.floor(F.log2("c") * 8)
    left, lowest = most, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["level"]
    return counts.filter(level >= lowest) if lowest is not None else counts.limit(0)


def language_scores(docs: DataFrame, learn_from, doc_id: str = "doc_id", text: str = "text",
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probability of every text under a model learned from some of them.

    ``learn_from`` is a condition on ``docs``. Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram model) and score (this model). A null text is an empty one and
    consists of its end. Repeated rows are scored separately. Counts of up to
    ``frequent_words`` words go to every task; the rest are joined.
    """
    training = docs.filter(learn_from)
    counts = materialize(count_tokens(training, text))
    kinds = counts.groupBy(F.col("token").bitwiseAND(F.lit(CLASSES - 1)).alias("kind")).agg(
        F.sum("c").alias("n"), F.count("*").alias("v")).collect()
    sizes = np.ones(CLASSES)
    for row in kinds:
        sizes[row["kind"]] += row["n"] + row["v"]
    train_tokens = sum(r["n"] for r in kinds)
    base = float(np.log10(train_tokens + sum(r["v"] for r in kinds) + 1))
    often = _frequent(counts, frequent_words).toPandas().sort_values("token")
    shared = docs.sparkSession.sparkContext.broadcast(
        (train_classes(training, doc_id, text), sizes, often["token"].to_numpy(), often["c"].to_numpy()))

    def score(batches):
        weights, sizes, known, times = shared.value
        for batch in slices(batches, 1):
            ids, counts = token_ids(batch.column(1))
            history, kind = _histories(ids, counts), ids & (CLASSES - 1)
            value = -np.log10(sizes)[kind]
            for at in range(0, len(ids), BATCH):
                part = slice(at, at + BATCH)
                shares = _class_shares(weights, history[part])
                value[part] += np.log10(np.maximum(shares[np.arange(len(shares)), kind[part]], 1e-30))
            place = np.minimum(np.searchsorted(known, ids), max(len(known) - 1, 0))
            found = known[place] == ids if len(known) else np.zeros(len(ids), bool)
            logs = np.where(found, np.log10(1.0 + times[place]), 0) if len(known) else np.zeros(len(ids))
            starts = np.cumsum(counts) - counts
            rare = np.append(0, np.cumsum(np.add.reduceat(~found, starts, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(np.add.reduceat(found, starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(logs, starts)), pa.array(np.add.reduceat(value, starts)),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(ids[~found]))],
                ["doc_id", "n_tokens", "often_known", "often", "classes", "rare"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored = materialize(rows.mapInArrow(
        score, f"doc_id {kind}, n_tokens long, often_known long, often double, classes double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("c") + 1)).alias("rare_logs")))
    own = F.col("often") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("often_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * F.lit(base)).alias("base_score"), (own + F.col("classes")).alias("score"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is never learned from."""
    docs = documents(spark, folder)
    held_out = remainder("doc_id", FOLDS) == HELD_OUT
    return language_scores(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_with_tasks(__name__)

"""Text quality by attention over passages.

Labels mark whole documents, while a few bad passages may be what makes one
bad. Every passage is encoded by itself; a gated attention learned from the
document labels weighs the passages, and the weighted encoding is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import bounded_sample, documents, remainder, slices, utf8

PASSAGE_BYTES = 400
PIECE_BYTES = 2500 * PASSAGE_BYTES
LEARNED_PASSAGES = 64
BUCKETS = 512
RUNS = 4096
WIDTH = 32
SAMPLE_PER_LABEL = 1500
EPOCHS = 30
BATCH = 64
FOLDS, HELD_OUT = 3, 1


def passages(texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the texts, and each text's number of passages.

    A passage has PASSAGE_BYTES bytes, the last one of a text what is left. An
    empty text is one passage. Features: shares of hashed byte pairs, how
    uneven they are, and how much of the passage repeats itself.
    """
    return _features(*utf8(texts))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    inside = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    passage = np.repeat(first, sizes) + inside // PASSAGE_BYTES
    inside %= PASSAGE_BYTES
    pair = data.astype(np.uint32)
    pair[1:] += np.where(inside[1:] > 0, pair[:-1], 0) << np.uint32(8)
    bucket = (pair * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    total = int(counts.sum())
    shares = np.bincount(passage * BUCKETS + bucket, minlength=total * BUCKETS).reshape(total, BUCKETS)
    length = np.maximum(shares.sum(axis=1, keepdims=True), 1)
    shares = shares / length
    run = pair.copy()
    for back in (2, 4):
        run[back:] = run[back:] * np.uint32(40503) + run[:-back]
    seen = np.zeros((total, RUNS), bool)
    whole = inside >= 7
    seen.ravel()[(passage * RUNS + (run * np.uint32(2654435761) >> np.uint32(33 - RUNS.bit_length())))[whole]] = True
    runs = np.bincount(passage[whole], minlength=total)
    fresh = (seen.sum(axis=1) + 1) / (RUNS * (1 - np.exp(-runs / RUNS)) + 1)
    extra = [3 * fresh, 3 * (shares ** 2).sum(axis=1), np.log1p(length[:, 0]) / 6]
    return np.column_stack([np.sqrt(shares) * 4, *extra]).astype(np.float32), counts


def _joined(data: np.ndarray, spans) -> tuple[np.ndarray, np.ndarray]:
    """The spans (start, end) of ``data`` end to end, and the offsets between them."""
    parts = [data[start:end] for start, end in spans]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def learned_passages(texts) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`passages`, with at most LEARNED_PASSAGES of a text, evenly spread over it."""
    data, offsets = utf8(texts)
    spans, counts = [], []
    for start, end in zip(offsets[:-1], offsets[1:]):
        counts.append(max(1, -(-(end - start) // PASSAGE_BYTES)))
        if counts[-1] > LEARNED_PASSAGES:
            at = start + PASSAGE_BYTES * np.linspace(0, counts[-1] - 1, LEARNED_PASSAGES).astype(np.int64)
            spans += [(s, min(s + PASSAGE_BYTES, end)) for s in at]
            counts[-1] = LEARNED_PASSAGES
        else:
            spans.append((start, end))
    return _features(*_joined(data, spans))[0], np.array(counts)


def _attention(p: dict, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each passage's encoding, the two factors of its attention, and the attention before softmax."""
    h = np.tanh(x @ p["encode"] + p["encode_bias"])
    a, g = np.tanh(h @ p["attend"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    return h, a, g, (a * g) @ p["weigh"]


def _forward(p: dict, x: np.ndarray, counts: np.ndarray) -> dict:
    starts = np.cumsum(counts) - counts
    h, a, g, e = _attention(p, x)
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
    w = e / np.repeat(np.add.reduceat(e, starts), counts)
    z = np.add.reduceat(w[:, None] * h, starts)
    return {"h": h, "a": a, "g": g, "w": w, "z": z, "starts": starts,
            "score": 1 / (1 + np.exp(-(z @ p["score"] + p["score_bias"])))}


def predict(p: dict, texts, piece_bytes: int = PIECE_BYTES) -> np.ndarray:
    """Scores of the texts, each over all its passages.

    Texts are encoded ``piece_bytes`` (whole passages) at a time. The sums of
    the softmax are kept relative to the highest attention so far, so memory
    does not grow with a text's number of passages.
    """
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    top, total = np.full(len(sizes), -np.inf), np.zeros(len(sizes))
    z = np.zeros((len(sizes), WIDTH))
    for at in range(0, max(1, sizes.max(initial=0)), piece_bytes):
        left = np.flatnonzero((sizes > at) | (at == 0))
        starts = offsets[left] + at
        x, counts = _features(*_joined(data, zip(starts, np.minimum(starts + piece_bytes, offsets[left + 1]))))
        h, _, _, e = _attention(p, x)
        first = np.cumsum(counts) - counts
        highest = np.maximum(top[left], np.maximum.reduceat(e, first))
        e = np.exp(e - np.repeat(highest, counts))
        keep = np.exp(top[left] - highest)
        total[left] = total[left] * keep + np.add.reduceat(e, first)
        z[left] = z[left] * keep[:, None] + np.add.reduceat(e[:, None] * h, first)
        top[left] = highest
    return 1 / (1 + np.exp(-(z / total[:, None] @ p["score"] + p["score_bias"])))


def _gradients(p: dict, x: np.ndarray, counts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
    f = _forward(p, x, counts)
    out = (f["score"] - label) * weight / weight.sum()
    z = np.repeat(out[:, None] * p["score"], counts, axis=0)
    by_weight = (z * f["h"]).sum(axis=1)
    mean = np.repeat(np.add.reduceat(f["w"] * by_weight, f["starts"]), counts)
    e = f["w"] * (by_weight - mean)
    both = e[:, None] * p["weigh"]
    a = both * f["g"] * (1 - f["a"] ** 2)
    g = both * f["a"] * f["g"] * (1 - f["g"])
    h = (f["w"][:, None] * z + a @ p["attend"].T + g @ p["gate"].T) * (1 - f["h"] ** 2)
    return {"encode": x.T @ h, "encode_bias": h.sum(axis=0), "attend": f["h"].T @ a, "gate": f["h"].T @ g,
            "weigh": (f["a"] * f["g"]).T @ e, "score": f["z"].T @ out, "score_bias": out.sum()}


def fit(examples: list[tuple[int, np.ndarray]]) -> dict | None:
    """Train on (label, passage features) by Adam; both labels weigh the same.

    Returns None without examples. With one label only, that label's share is
    all there is to learn.
    """
    if not examples:
        return None
    random = np.random.default_rng(7)
    size = examples[0][1].shape[1]
    shapes = {"encode": (size, WIDTH), "encode_bias": (WIDTH,), "attend": (WIDTH, WIDTH),
              "gate": (WIDTH, WIDTH), "weigh": (WIDTH,), "score": (WIDTH,), "score_bias": ()}
    p = {k: random.normal(0, 1 / np.sqrt(s[0]) if len(s) == 2 else 0.1 * bool(s), s).astype(np.float32)
         for k, s in shapes.items()}
    mean, square = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    labels = np.array([e[0] for e in examples], np.float32)
    weights = np.where(labels == 1, 1 / max(1, labels.sum()), 1 / max(1, (1 - labels).sum()))
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(examples))
        rate = 0.003 * (1 - epoch / EPOCHS)
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            x = np.concatenate([examples[i][1] for i in chosen]).astype(np.float32)
            counts = np.array([len(examples[i][1]) for i in chosen])
            step += 1
            for k, g in _gradients(p, x, counts, labels[chosen], weights[chosen]).items():
                g = g + 1e-4 * p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                p[k] = p[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return {k: np.asarray(v, np.float32) for k, v in p.items()}


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality", sample_per_label: int = SAMPLE_PER_LABEL) -> dict | None:
    """Fit on about ``sample_per_label`` documents of each label, 0 or 1.

    Documents of the held-out fold are never used. The driver receives at most
    LEARNED_PASSAGES feature rows per example.
    """
    marks = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & (remainder("id", FOLDS) != HELD_OUT)).distinct())
    chosen = bounded_sample(marks, "label", "id", sample_per_label)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def encode(batches):
        for batch in slices(batches, 1, most_rows=512):
            rows, counts = learned_passages(batch.column(1))
            ends = np.cumsum(counts)
            found = [rows[e - c:e].astype(np.float16).tobytes() for e, c in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())],
                                             ["id", "label", "rows"])

    kind = docs.schema[doc_id].dataType.simpleString()
    # The sample has a fixed expected size, so its side of the join can be broadcast.
    found = (texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
             .mapInArrow(encode, f"id {kind}, label int, rows binary").collect())
    examples = sorted((r[0], r[1], bytes(r[2])) for r in found)
    return fit([(e[1], np.frombuffer(e[2], np.float16).reshape(-1, BUCKETS + 3)) for e in examples])


def score_quality(docs: DataFrame, model: dict | None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row.

    Null texts score like empty ones. Without any labelled example to learn
    from, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches, 1, most_bytes=PIECE_BYTES):
            if shared.value is None:
                scores = np.full(len(batch), 0.5)
            else:
                scores = predict(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never learned from."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_quality(docs, train(docs, labels)).select(
        "doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


ship_with_tasks(__name__)

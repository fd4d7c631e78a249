"""Toxic texts, learned from few and partly wrong labels.

Many simple voters look at a text: lexicons of word families that are
frequent in texts labelled toxic, and patterns such as shouting. A generative
model estimates how accurate each voter is and which ones depend on each
other, with the given label as one more voter. Its posterior replaces the
labels, and a linear classifier learns from it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import bounded_sample, documents, remainder, slices

FOLDS, HELD_OUT = 3, 1
SAMPLE_PER_LABEL = 4000
SIGNS = 1000
LEAST_TOXIC = 3
LEXICONS = 40
FAMILY_BYTES = 4
STARTS = range(4, 11)
WORDS_KEPT = 500_000
SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
LOUD, SHOUTED, DULL = 0.02, 0.5, 0.2
PATTERNS = 4
PADDING = 100
RIDGE = 1e-4
DENSE = 0.012
TELLING = 2.5
#: Texts without a label count this much when the voters are judged.
UNLABELLED = 0.1
#: At most this share of toxic texts is labelled clean; clean ones are labelled toxic ten times more rarely.
LABELS_WRONG = 0.1
CAPITALS = bytes(range(65, 91))


def signs(word: bytes) -> list[bytes]:
    """The word itself and its proper beginnings, which stand for whole families of words."""
    return [word, *(word[:size] + b"*" for size in STARTS if size < len(word))]


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(SPACED).split()


def patterns(text: str, words: Counter) -> list[bool]:
    """Many exclamation marks, mostly capitals, one word all over, and hardly any words."""
    count = words.total()
    capitals = len(text) - len(text.encode().translate(None, CAPITALS).decode())
    return [text.count("!") > LOUD * len(text), capitals > SHOUTED * len(text),
            count > 20 and max(words.values()) > DULL * count, 20 * count < len(text)]


class SignFinder(dict):
    """Numbers of the known signs of a word, remembered for the words seen lately."""

    def __init__(self, known: list[bytes]):
        super().__init__()
        self.known = {sign: number for number, sign in enumerate(known)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = self[word] = tuple(self.known[s] for s in signs(word) if s in self.known)
        return found

    def features(self, text: str) -> tuple[list[int], list[float], list[bool]]:
        """The text's known signs, how dense each is among its words, and the patterns.

        Density counts as if the text had PADDING more words, so that one word
        of a short text says less than several of a longer one.
        """
        if len(self) > WORDS_KEPT:
            self.clear()
        words, found = Counter(words_of(text)), Counter()
        for word, times in words.items():
            for number in self[word]:
                found[number] += times
        return list(found), [n / (words.total() + PADDING) for n in found.values()], patterns(text, words)


def telling_signs(examples: DataFrame, most: int = SIGNS) -> list[bytes]:
    """Signs found far more often in texts labelled toxic, the most telling first.

    ``examples`` has text and label. Counting is spread over the cluster; only
    the chosen signs reach the driver.
    """
    def count(batches):
        for batch in slices(batches, 0):
            found = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[label].update({s for word in set(words_of(text or "")) for s in signs(word)})
            toxic = pa.array([found[1][s] for s in found[0] | found[1]], pa.int64())
            clean = pa.array([found[0][s] for s in found[0] | found[1]], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(found[0] | found[1]), pa.binary()), toxic, clean],
                                             ["sign", "toxic", "clean"])

    sizes = {r[0]: r[1] for r in examples.groupBy("label").count().collect()}
    toxic, clean = (F.sum(name) for name in ("toxic", "clean"))
    rates = (toxic / max(1, sizes.get(1, 0)), clean / max(1, sizes.get(0, 0)))
    spread = F.sqrt(rates[0] / max(1, sizes.get(1, 0)) + (rates[1] + 1 / max(1, sizes.get(0, 0))) / max(1, sizes.get(0, 0)))
    found = (examples.select("text", "label").mapInArrow(count, "sign binary, toxic long, clean long")
             .groupBy("sign").agg(toxic.alias("toxic"), ((rates[0] - rates[1]) / spread).alias("telling"),
                                  (rates[0] / (rates[1] + 0.5 / max(1, sizes.get(0, 0)))).alias("lift"))
             .filter((F.col("toxic") >= LEAST_TOXIC) & (F.col("lift") > 4) & (F.col("telling") > TELLING)))
    return [bytes(r[0]) for r in found.orderBy(F.desc("telling"), "sign").limit(most).collect()]


def votes(density: np.ndarray, shapes: np.ndarray, known: list[bytes]) -> np.ndarray:
    """Votes of the lexicons and patterns, one row per text.

    A lexicon holds the signs with the same first bytes; the strongest
    families come first, and the rest share the last lexicon. Each has a voter
    for any of its words, one for some and one for many.
    """
    families = {}
    lexicon = np.array([families.setdefault(sign[:FAMILY_BYTES], min(len(families), LEXICONS - 1)) for sign in known])
    strongest = np.column_stack([density[:, lexicon == n].max(axis=1, initial=0) for n in range(LEXICONS)])
    return np.column_stack([strongest >= DENSE, strongest >= DENSE / 2, strongest > 0, shapes])


def _tree(v: np.ndarray, weight: np.ndarray) -> list[int]:
    """Each voter's closest earlier voter in a spanning tree of strongest dependence; the first has none.

    Dependence is mutual information given the class, so voters that agree
    only because both are right do not count as dependent.
    """
    count, shared = v.shape[1], 0
    for w in weight.T:
        total = w.sum() + 1
        one = ((v * w[:, None]).sum(axis=0) + 0.5) / total
        both = (v.T @ (v * w[:, None]) + 0.25) / total
        for cell, a, b in ((both, one, one), (one[:, None] - both, one, 1 - one),
                           (one[None] - both, 1 - one, one), (1 - one[:, None] - one[None] + both, 1 - one, 1 - one)):
            cell = np.maximum(cell, 1e-12)
            shared = shared + total * cell * np.log(cell / np.maximum(np.outer(a, b), 1e-12))
    parent, best, inside = [-1] * count, shared[0].copy(), np.zeros(count, bool)
    link, inside[0] = np.zeros(count, int), True
    for _ in range(count - 1):
        new = int(np.argmax(np.where(inside, -np.inf, best)))
        parent[new], inside[new] = int(link[new]), True
        closer = shared[new] > best
        best, link = np.where(closer, shared[new], best), np.where(closer, new, link)
    return parent


def posterior(v: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation.

    ``v`` holds the votes, ``label`` the given labels or -1, and ``weight``
    how many texts each stands for. Texts without a label are
    told apart by the voters alone and count less when these are judged.
    """
    v = v.astype(np.float64)
    toxic = np.where(label >= 0, np.where(label == 1, 0.9, 0.05), np.where(v[:, :LEXICONS].any(axis=1), 0.9, 0.02))
    given = label >= 0
    for _ in range(rounds):
        each = np.column_stack([1 - toxic, toxic]) * (weight * np.where(given, 1, UNLABELLED))[:, None]
        parent = _tree(v, each)
        score = np.zeros((len(v), 2))
        for y in (0, 1):
            w = each[:, y]
            score[:, y] = np.log(w.sum() + 1)
            right = (w[given & (label == 1)].sum() + 0.5) / (w[given].sum() + 1)
            right = max(right, 1 - LABELS_WRONG) if y else min(right, LABELS_WRONG / 10)
            score[given, y] += np.log(np.where(label[given] == 1, right, 1 - right))
            for voter, above in enumerate(parent):
                context = v[:, above] if above >= 0 else np.zeros(len(v))
                for value in (0, 1):
                    here = context == value
                    rate = (w[here] @ v[here, voter] + 0.1) / (w[here].sum() + 1)
                    score[here, y] += np.where(v[here, voter] == 1, np.log(rate), np.log(1 - rate))
        toxic = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return toxic


def fit_linear(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 600) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on probabilities, by Adam."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    weight = (weight / weight.sum()).astype(np.float32)
    p, mean, square = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        wrong = (1 / (1 + np.exp(-np.clip(x @ p, -30, 30))) - toxic) * weight
        slope = (wrong @ x + RIDGE * np.append(p[:-1], 0)).astype(np.float32)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        p -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return p


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", sample_per_label: int = SAMPLE_PER_LABEL) -> tuple[list[bytes], np.ndarray] | None:
    """Learn from about ``sample_per_label`` texts labelled 0, labelled 1, and unlabelled each.

    Documents of the held-out fold are never used. Returns the known signs and
    the classifier's weights, or None if no text is labelled toxic.
    """
    marks = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1)).distinct())
    learned = (docs.select(F.col(doc_id).alias("id")).filter(remainder("id", FOLDS) != HELD_OUT).distinct()
               .join(marks, "id", "left").withColumn("label", F.coalesce("label", F.lit(-1))))
    sizes = {r[0]: r[1] for r in learned.groupBy("label").count().collect()}
    chosen = bounded_sample(learned, "label", "id", sample_per_label)
    # The sample has a fixed expected size, so its side of the join can be broadcast.
    examples = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "id").select("text", "label", "id"))
    known = telling_signs(examples.filter("label >= 0"))
    if not known:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def find(batches):
        finder = SignFinder(shared.value)
        for batch in slices(batches, 0):
            found = zip(*(finder.features(t or "") for t in batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(1),
                 *(pa.array(f, pa.list_(t)) for f, t in zip(found, (pa.int32(), pa.float64(), pa.bool_())))],
                ["id", "label", "signs", "density", "shapes"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = sorted(examples.mapInArrow(find, f"id {kind}, label int, signs array<int>, density array<double>, "
                                            "shapes array<boolean>").collect())
    label, shapes = np.array([r[1] for r in rows]), np.array([r[4] for r in rows])
    density = np.zeros((len(rows), len(known)), np.float32)
    for row, (_, _, numbers, dense, _) in enumerate(rows):
        density[row, numbers] = dense
    weight = np.array([sizes[n] / (label == n).sum() for n in label])
    toxic = posterior(votes(density, shapes, known), label, weight)
    return known, fit_linear(np.column_stack([density > 0, np.minimum(1, density / DENSE), shapes]), toxic, weight)


def score_toxicity(docs: DataFrame, model: tuple[list[bytes], np.ndarray] | None, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every row's whole text.

    Null texts score like empty ones, repeated rows alike. Without a model,
    every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known, p = shared.value or ([], np.zeros(PATTERNS + 1))
        finder = SignFinder(known)
        for batch in slices(batches, 1):
            total = np.full(len(batch), float(p[-1]))
            for row, value in enumerate(batch.column(1).to_pylist()):
                found, density, shapes = finder.features(value or "")
                found = np.array(found, int)
                total[row] += (p[found].sum() + np.minimum(1, np.array(density) / DENSE) @ p[len(known) + found]
                               + p[2 * len(known):-1][shapes].sum())
            scores = 1 / (1 + np.exp(-total)) if known else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is never learned from."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_toxicity(docs, train(docs, labels)).select(
        "doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


ship_with_tasks(__name__)

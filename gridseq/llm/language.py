"""Language identification with a string kernel.

Two texts are as alike as the sets of byte n-grams they contain. A text is
compared with a fixed set of landmark texts, and one ridge regression per
language on these likenesses (in the Nystrom feature space) scores it. The
likeness is a sum over shared n-grams, so a fitted model is a table of weights
of the landmarks' n-grams, and a text looks up those it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import LOWER, bounded_sample, documents, remainder, slices, utf8

GRAMS = (2, 3, 4)
PIECE_BYTES = 1 << 20
LANDMARKS = 128
LANDMARK_BYTES = 1 << 16
SAMPLE_PER_LANGUAGE = 500
RIDGE = 0.1
UNDETERMINED = "und"
FOLDS, HELD_OUT = 3, 1


def grams(data: np.ndarray) -> np.ndarray:
    """The distinct byte n-grams of a text, A-Z in lower case, as sorted numbers.

    A number consists of the n-gram's length and bytes, so no two n-grams share one.
    """
    found = np.zeros(0, np.uint64)
    for at in range(0, len(data), PIECE_BYTES):
        piece = np.frombuffer(LOWER, np.uint8)[data[at:at + PIECE_BYTES + max(GRAMS) - 1]].astype(np.uint64)
        value, parts = piece, [found]
        for size in range(2, max(GRAMS) + 1):
            value = value[:-1] << np.uint64(8) | piece[size - 1:]
            if size in GRAMS:
                parts.append(value | np.uint64(size << 32))
        found = np.sort(np.concatenate(parts))
        found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
    return found


def each_grams(texts, most_bytes: int | None = None):
    """The n-grams of every text of an Arrow array, or of its first ``most_bytes``."""
    data, offsets = utf8(texts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield grams(data[start:end][:most_bytes])


def places(own: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where in ``known`` the n-grams stand that ``own`` shares with it."""
    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return place[known[place] == own]


def likeness(texts, landmarks: list[np.ndarray]):
    """For each text's n-grams, the part shared with each landmark; 1 with itself."""
    sizes = np.array([len(m) for m in landmarks])
    known, place = np.unique(np.concatenate(landmarks), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    for own in texts:
        has = np.zeros(len(known), bool)
        has[places(own, known)] = True
        yield np.add.reduceat(has[place], starts, dtype=np.int64) / np.sqrt(sizes * max(len(own), 1))


def fit(labels: list[str], features: np.ndarray, landmarks: list[np.ndarray]) -> dict | None:
    """Weights per language of every n-gram of the landmarks; None without examples.

    ``features`` has each example's likeness to the landmarks.
    """
    if not labels or not landmarks:
        return None
    names = sorted(set(labels))
    labels = np.array(labels)
    values, vectors = np.linalg.eigh(np.array(list(likeness(landmarks, landmarks))))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    mapped = features @ root
    wanted = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    # Every language weighs the same, however many examples it has.
    weight = 1.0 / (wanted > 0).sum(axis=0)[np.argmax(wanted, axis=1)]
    weight *= len(labels) / weight.sum()
    mapped = np.column_stack([mapped, np.ones(len(mapped))])
    inner = mapped.T @ (mapped * weight[:, None]) + RIDGE * np.eye(mapped.shape[1])
    solved = np.linalg.solve(inner, mapped.T @ (wanted * weight[:, None]))
    sizes = np.array([len(m) for m in landmarks])
    known, place = np.unique(np.concatenate(landmarks), return_inverse=True)
    shares = np.repeat(root @ solved[:-1] / np.sqrt(sizes)[:, None], sizes, axis=0)
    weights = np.column_stack([np.bincount(place, column) for column in shares.T])
    return {"names": names, "grams": known, "weights": weights.astype(np.float32), "bias": solved[-1]}


def has_letter(texts) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def predict(model: dict | None, texts) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1) of each text of an Arrow string array."""
    lettered = has_letter(texts)
    if model is None or not len(texts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    margins = np.tile(model["bias"], (len(texts), 1))
    for row, own in zip(margins, each_grams(texts)):
        row += model["weights"][places(own, model["grams"])].sum(axis=0) / np.sqrt(max(len(own), 1))
    best = margins.argmax(axis=1)
    score = np.clip((margins[np.arange(len(best)), best] + 1) / 2, 0, 1)
    names = [model["names"][b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    return names, np.where(lettered, score, 0.0)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict | None:
    """Fit on about ``sample_per_language`` documents of each language.

    Only documents with a language and outside the held-out fold are used.
    The landmarks are about LANDMARKS of them, evenly from all languages; of a
    long one its first LANDMARK_BYTES serve, as they only are what texts are
    compared with. Of the other examples the driver receives their likenesses.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    usable = rows.filter(F.col("lang").isNotNull() & (remainder("id", FOLDS) != HELD_OUT))

    def collected(per_language, encode):
        def encoded(batches):
            for batch in slices(batches, 1, most_rows=256):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([e.tobytes() for e in encode(batch.column(1))], pa.binary())],
                    ["lang", "found"])

        sample = bounded_sample(usable, "lang", "id", per_language).select("lang", "text")
        return sorted((r[0], bytes(r[1])) for r in sample.mapInArrow(encoded, "lang string, found binary").collect())

    languages = usable.select("lang").distinct().count()
    heads = collected(-(-LANDMARKS // max(languages, 1)), lambda texts: each_grams(texts, LANDMARK_BYTES))
    landmarks = [np.frombuffer(h[1], np.uint64) for h in heads if h[1]]
    if not landmarks:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(landmarks)
    found = collected(sample_per_language, lambda texts: likeness(each_grams(texts), shared.value))
    features = np.frombuffer(b"".join(f[1] for f in found), np.float64).reshape(len(found), -1)
    return fit([f[0] for f in found], features, landmarks)


def predict_languages(docs: DataFrame, model: dict | None, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score for every document.

    Null texts and texts without a letter are UNDETERMINED with score 0, and so
    is everything if there was no example to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches, 1, most_rows=256):
            names, scores = predict(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, text: str = "text", lang: str = "lang", **columns) -> DataFrame:
    """The documents whose language can be told, with it filled in where ``lang`` is null.

    All columns are kept, and so are the languages already given. Null texts
    and texts without a letter go. Where no document has a language to learn
    from, the others stay as they are. Repeated rows are treated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text=text, lang=lang, **columns))
    at, lang_at = docs.columns.index(text), docs.columns.index(lang)

    def keep(batches):
        for batch in slices(batches, at, most_rows=256):
            known = np.array(batch.column(lang_at).is_valid())
            stays, names = has_letter(batch.column(at)), np.full(len(batch), None, object)
            asked = np.flatnonzero(stays & ~known)
            if shared.value is not None and len(asked):
                names[asked] = predict(shared.value, batch.column(at).take(pa.array(asked)))[0]
            given = batch.column(lang_at)
            filled = pc.coalesce(given, pa.array(names, given.type))
            yield batch.set_column(lang_at, batch.schema.field(lang_at), filled).filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is never learned from."""
    docs = documents(spark, folder)
    found = predict_languages(docs, train(docs))
    return found.select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                        "lang_pred", "score")


ship_with_tasks(__name__)

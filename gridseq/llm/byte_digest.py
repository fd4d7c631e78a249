"""Fingerprints of documents from their statistically improbable byte windows.

Every 16-byte window is ranked by how rare its entropy is in the corpus. The
windows that are rarest within their neighbourhood are hashed into a chain of
Bloom filters, and two documents are as alike as their filters overlap beyond
chance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import documents, slices, utf8

WINDOW = 16
LEVELS = 1000
WEAKEST = 100
NEIGHBOURHOOD = 32
LEAST_VOTES = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
CHUNK = 1 << 17
NO_ID = (1 << 63) - 1
GAIN = np.array([0] + [round(65536 * ((c + 1) * np.log2(c + 1) - c * np.log2(c))) for c in range(1, WINDOW)],
                np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the WINDOW bytes from each position on, in LEVELS steps.

    From one window to the next, one byte leaves and one enters; what changes
    depends only on how often each of them occurs among the bytes between.
    """
    found = [np.zeros(0, np.int16)]
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        x = data[at:at + CHUNK + WINDOW - 1]
        before, after = np.zeros(len(x), np.uint8), np.zeros(len(x), np.uint8)
        for back in range(1, WINDOW):
            same = (x[back:] == x[:-back]).view(np.uint8)
            before[back:] += same
            after[:-back] += same
        total = np.append(GAIN[before[:WINDOW]].sum(), GAIN[before[WINDOW:]] - GAIN[after[:-WINDOW]])
        level = LEVELS - np.cumsum(total) * LEVELS // round(65536 * WINDOW * np.log2(WINDOW))
        found.append(level.astype(np.int16))
    return np.concatenate(found)


def _inside(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which window starts have their whole window in one text."""
    inside = np.ones(len(data), bool)
    tails = offsets[1:, None] - np.arange(1, WINDOW)
    inside[tails[tails >= offsets[:-1, None]]] = False
    return inside[:max(0, len(data) - WINDOW + 1)]


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy level over all windows of all texts, the rarest first."""

    def count(batches):
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in slices(batches, 0, most_bytes=1 << 20):
            data, offsets = utf8(batch.column(0))
            total += np.bincount(entropy_levels(data)[_inside(data, offsets)], minlength=LEVELS + 1)
        level = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(total[level])], ["level", "windows"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "level long, windows long")
    windows = np.zeros(LEVELS + 1, np.int64)
    for level, found in rows.groupBy("level").agg(F.sum("windows")).collect():
        windows[level] = found
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    words = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))
    found = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64)
    for at in range(0, WINDOW, 8):
        found = (found ^ words[starts + at]) * np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
    return found


def digest(texts: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, one row of 256 bytes per filter.

    A window is chosen if it is the rarest of its NEIGHBOURHOOD for at least
    LEAST_VOTES neighbourhoods. A text of a few words, too short for that, is
    one feature as a whole, as is one whose windows all repeat a byte or two;
    an empty text has none.
    """
    data, offsets = utf8(texts)
    inside = _inside(data, offsets)
    level = entropy_levels(data)
    never = np.int64(1) << 62
    key = (ranks[level] << 40) + np.arange(len(level))
    key[~inside | (level < WEAKEST)] = never
    # Windows that run into the next text separate the neighbourhoods of two texts.
    best = np.append(key, np.full(NEIGHBOURHOOD, never))
    for step in 2 ** np.arange(NEIGHBOURHOOD.bit_length() - 1):
        best = np.minimum(best[:-step], best[step:])
    best = best[:len(key)][inside]
    best = best[best < never] & ((1 << 40) - 1)
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1])) if len(best) else np.zeros(0, np.int64)
    chosen = best[first][np.diff(np.append(first, len(best))) >= LEAST_VOTES]
    owner = np.searchsorted(offsets, chosen, "right") - 1
    hashes = _hashes(data, chosen)
    missing = np.setdiff1d(np.flatnonzero(np.diff(offsets)), owner)
    whole = [int.from_bytes(hashlib.sha1(data[offsets[i]:offsets[i + 1]]).digest()[:8], "big")
             for i in missing]
    owner = np.append(owner, missing)
    hashes = np.append(hashes, np.array(whole, np.uint64))
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    features = np.bincount(owner, minlength=len(texts))
    filters = np.maximum(1, -(-features // FILTER_FEATURES))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(features) - features, features)
    row = (np.cumsum(filters) - filters)[owner] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Overlap of two chains of filters: 0 for what chance explains, 1 for equal ones.

    Every filter of the shorter chain counts by its best match in the other.
    """
    if len(one) > len(other):
        one, other = other, one
    sizes, theirs = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one, other))
    if not sizes.sum() or not theirs.sum():
        return float(sizes.sum() == theirs.sum())
    best = []
    for row, size in zip(one, sizes):
        shared = np.bitwise_count(row & other).sum(axis=1, dtype=np.int64)
        chance = size * theirs / FILTER_BITS
        best.append(((shared - chance) / np.maximum(np.minimum(size, theirs) - chance, 1e-9)).max())
    return float(np.clip(np.average(np.clip(best, 0, 1), weights=sizes), 0, 1))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents sorted by id within parts that each end with the next part's first one.

    Columns: part, copy (true for that extra document), id, text. The last
    part ends with the first document of all. Rows without an id come last.
    The text is shuffled once; only one small row per part reaches the driver.
    """
    if not isinstance(docs.schema[doc_id].dataType, LongType):
        raise TypeError("document ids must be of type long")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.col(doc_id).isNull().alias("no_id"))
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    edges = np.unique(np.array(cuts or [0], np.int64))

    @F.pandas_udf("int")
    def part_of(ids):
        return pd.Series(np.searchsorted(edges, ids.to_numpy()), dtype="int32")

    rows = rows.withColumn("part", part_of("id"))
    rank = F.struct("id", F.xxhash64("text").alias("tie"))
    firsts = sorted((r["part"], *r["first"]) for r in
                    rows.groupBy("part").agg(F.min(rank).alias("first")).collect())
    before = [(found[1], found[2], firsts[at - 1][0]) for at, found in enumerate(firsts)]
    extra = docs.sparkSession.createDataFrame(before, "id long, tie long, before int")
    copies = (rows.withColumn("tie", F.xxhash64("text")).join(F.broadcast(extra), ["id", "tie"])
              .select("id", "text", "no_id", F.col("before").alias("part")).withColumn("copy", F.lit(True)))
    every = rows.withColumn("copy", F.lit(False)).unionByName(copies)
    return (every.repartition(parts, "part").withColumn("tie", F.xxhash64("text"))
            .sortWithinPartitions("part", "copy", "id", "tie").select("part", "copy", "id", "no_id", "text"))


def compare_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it.

    The edited text has its second half (rounded down) replaced by the
    beginning of the next document by id; the first follows the last. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex) and
    the likenesses near_edited and near_next. Null texts are empty. Of rows
    that share an id, a hash of the text decides the order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(entropy_ranks(docs, text))

    def compare(batches):
        ranks, held = shared.value, None
        for batch in slices(batches, 4, most_bytes=1 << 20):
            batch = pa.Table.from_batches(([held] if held is not None else []) + [batch]).combine_chunks().to_batches()[0]
            held = batch.slice(len(batch) - 1)
            part, copy, _, _, texts = (c.to_pylist() for c in batch.columns)
            own = digest(batch.column(4), ranks)
            rows = [i for i in range(len(batch) - 1) if not copy[i]]
            if not rows:
                continue
            changed = [edited(texts[i], texts[i + 1]) for i in rows]
            theirs = digest(pa.array(changed, pa.string()), ranks)
            ids = batch.select(["id", "no_id"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([
                ids.column(0), ids.column(1), pa.array([len(texts[i]) for i in rows], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                pa.array([own[i].tobytes().hex() for i in rows]), pa.array([f.tobytes().hex() for f in theirs]),
                pa.array([likeness(own[i], f) for i, f in zip(rows, theirs)]),
                pa.array([likeness(own[i], own[i + 1]) for i in rows])],
                ["id", "no_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])

    found = with_following(docs, doc_id, text).mapInArrow(
        compare, "id long, no_id boolean, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
    return found.select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), *found.columns[2:])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and the next document."""
    return compare_documents(documents(spark, folder))


ship_with_tasks(__name__)

"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Fingerprints are cut into blocks. Two that differ in at most ``distance`` bits
agree in all but ``distance`` blocks, so every choice of agreeing blocks gives
groups within which all links are found. A group is searched by walking a
binary trie against itself: pairs of nodes go down together, collect the bits
in which they differ, and are dropped once these exceed the distance.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.components import components, local_roots
from gridseq.llm.text import LOWER, documents, slices
from gridseq.session import materialize

SHINGLE = 4
DISTANCE = 4
SEED = 42
GROUP_ROWS = 2000
TASK_ROWS = 50_000
NO_ID = (1 << 63) - 1


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash over shingles of words, repeats included; no words give 0."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in
                           zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number, one row per input row."""

    def compute(batches):
        for batch in slices(batches, 1):
            found = [simhash(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def trie_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries of the same group that differ in at most ``distance`` bits.

    ``group`` and ``prints`` are sorted together and hold no entry twice. All
    groups' tries are walked at once, one bit deeper in each step.
    """
    def heads(depth):
        prefix = prints >> np.uint64(64 - depth) if depth else np.zeros_like(prints)
        new = np.append(True, (group[1:] != group[:-1]) | (prefix[1:] != prefix[:-1]))
        return np.flatnonzero(new)

    nodes = heads(0)
    one = other = np.arange(len(nodes))
    apart = np.zeros(len(nodes), np.int8)
    for depth in range(1, 65):
        below = heads(depth)
        first = np.searchsorted(below, nodes)
        two = np.diff(np.append(first, len(below))) == 2
        bit = (prints[below] >> np.uint64(64 - depth)) & np.uint64(1)
        kept = []
        for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
            there = (two[one] if i else True) & (two[other] if j else True)
            if (i, j) == (1, 0):  # a node against itself has this pair already
                there = there & (one != other)
            x, y, d = (first[one] + i, first[other] + j, apart)
            if there is not True:
                x, y, d = x[there], y[there], d[there]
            d = d + (bit[x] != bit[y]).astype(np.int8)
            near = d <= distance
            kept.append((x[near], y[near], d[near]))
        one, other, apart = (np.concatenate(k) for k in zip(*kept))
        nodes = below
    apart = one != other
    return one[apart], other[apart]


def _block_choices(rows: int, distance: int) -> list[int]:
    """Bit masks of the blocks that must agree, fine enough for groups of GROUP_ROWS."""
    for blocks in range(distance + 1, 65):
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
        agreeing = blocks - distance
        if rows >> (64 * agreeing // blocks) <= GROUP_ROWS or blocks >= 2 * distance:
            return [sum(chosen) for chosen in itertools.combinations(masks, agreeing)]
    return [0]


def near_links(prints: DataFrame, distance: int = DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has one row per distinct fingerprint with its first_id. Returns
    (a, b), both structs of id and fingerprint: enough links to connect what is
    near, not every near pair. Groups of more than ``group_rows`` are split
    into parts, and each pair of parts is searched by itself.
    """
    rows = prints.count()
    choices = _block_choices(rows, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    keyed = prints.select("first_id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "block"))
    large = keyed.groupBy("choice", "block").count().filter(F.col("count") > group_rows)
    parts = F.coalesce(F.ceil(F.col("count") / group_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = (keyed.join(large, ["choice", "block"], "left").withColumn("parts", parts)
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                math.ceil(rows * len(choices) / TASK_ROWS))
    key = F.xxhash64("choice", "block", "low", "high")
    pairs = pairs.select("first_id", "fingerprint", key.alias("key"), F.pmod(key, F.lit(tasks)).alias("task"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        ids, keys = frame["first_id"].to_numpy(), frame["key"].to_numpy()
        prints = frame["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, keys))
        ids, keys, prints = ids[order], keys[order], prints[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        work = np.cumsum(np.diff(np.append(starts, len(keys))) ** 2) // (4 * group_rows ** 2)
        found = []
        for run in np.split(starts, np.flatnonzero(np.diff(work)) + 1):
            stop = np.searchsorted(starts, run[-1], "right")
            part = slice(run[0], starts[stop] if stop < len(starts) else len(keys))
            one, other = trie_links(keys[part], prints[part], distance)
            if len(one):
                rank = np.lexsort((prints[part], ids[part]))
                place = np.argsort(rank)
                root = local_roots(len(rank), place[one], place[other])
                linked = np.flatnonzero(root != np.arange(len(root)))
                found.append(np.column_stack([ids[part][rank[linked]], prints[part][rank[linked]].view(np.int64),
                                              ids[part][rank[root[linked]]],
                                              prints[part][rank[root[linked]]].view(np.int64)]))
        return pd.DataFrame(np.concatenate(found or [np.zeros((0, 4), np.int64)]), columns=list("abcd"))

    links = pairs.groupBy("task").applyInPandas(search, "a long, b long, c long, d long")
    return links.select(F.struct(F.col("a").alias("id"), F.col("b").alias("fingerprint")).alias("a"),
                        F.struct(F.col("c").alias("id"), F.col("d").alias("fingerprint")).alias("b"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE, distance: int = DISTANCE,
                          group_rows: int = GROUP_ROWS) -> DataFrame:
    """For every document its fingerprint and the smallest id it is linked to.

    Returns doc_id, fingerprint (16 hex digits) and component_id. Texts
    without words, null ones included, have fingerprint 0 and link like any
    other. Repeated rows give repeated results. Rows without an id take part
    in links; a component made of such rows alone has a null component_id.
    """
    rows = materialize(fingerprints(docs, doc_id, text, shingle))
    first = F.coalesce(F.min("doc_id").cast("long"), F.lit(NO_ID))
    distinct = materialize(rows.groupBy("fingerprint").agg(first.alias("first_id")))
    roots = components(near_links(distinct, distance, group_rows))
    moved = roots.select(F.col("node.fingerprint").alias("fingerprint"), F.col("root.id").alias("root_id"))
    component = (distinct.join(moved, "fingerprint", "left")
                 .select("fingerprint", F.coalesce("root_id", "first_id").alias("component_id")))
    return rows.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without those linked to one with a smaller id, all columns kept.

    Rows without an id stay. Rows that repeat an id stay or go together, so
    drop exact copies first.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, distance)
    dropped = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs[doc_id] == dropped["dropped_id"], "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, folder))


ship_with_tasks(__name__)

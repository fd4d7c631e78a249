"""Ranked search of whole documents for the terms of given texts.

Documents are stored in blocks of bounded size. Within a block, the grid of
terms and documents is a quadtree that keeps only cells with an occurrence,
each with the highest impact below it. A search follows its terms' rows down
the tree together, one range of documents at a time and the most promising
first, and stops when no range left can hold a better document.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import documents, slices, utf8
from gridseq.session import materialize

TOP = 50
TERM_PAIRS = 1_000_000
PARTS = 100
#: ASCII letters (as lower case), digits and all other characters stay; the rest separates terms.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the number of the text each is from."""
    data, offsets = utf8(texts)
    folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)),
                                              pa.py_buffer(FOLD[data]))
    lists = pc.ascii_split_whitespace(folded)
    found = pc.list_flatten(lists)
    there = pc.greater(pc.binary_length(found), 0)
    return found.filter(there), pc.list_parent_indices(lists).to_numpy()[there.to_numpy(zero_copy_only=False)]


class Quadtree:
    """Occurrences (row, column, impact) as nested squares; node 0 is empty, node 1 the root.

    ``top`` is the highest impact in a node's square, ``mask`` tells which of
    its four quarters hold anything, and ``first`` is the node of the first of
    these; the others follow it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            code |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(code)
        code, top = code[order], impacts[order]
        levels = [(top, np.zeros(len(top), np.uint8), np.zeros(len(top), np.int64))]
        for _ in range(self.depth):
            first = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            mask = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first)
            top, code = np.maximum.reduceat(top, first), code[first] >> 2
            levels.append((top, mask, first))
        base = np.cumsum([1] + [len(level[0]) for level in levels[::-1]])
        self.top = np.concatenate([[0], *(level[0] for level in levels[::-1])])
        self.mask = np.concatenate([[0], *(level[1] for level in levels[::-1])]).astype(np.uint8)
        self.first = np.concatenate([[0], *(level[2] + b for level, b in zip(levels[::-1], base[1:]))])


#: How many quarters before each quarter are present, for every mask.
BEFORE = np.array([[bin(mask & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for mask in range(16)])


def best_columns(tree: Quadtree, rows: np.ndarray, count: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Columns with the highest sums over the given rows, and these sums.

    Holds the ``count`` best, if they reach ``floor``, with all columns that
    tie with the last of them, and possibly further ones.
    """
    columns, sums = [], []
    depth, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
    nodes, bound, width = np.ones((1, len(rows)), np.int64), np.full(1, np.iinfo(np.int64).max), 64
    best = np.zeros(0, np.int64)
    while len(bound):
        chosen = np.zeros(len(bound), bool)
        chosen[np.argpartition(-bound, width)[:width] if len(bound) > width else slice(None)] = True
        below = depth[chosen] + 1
        side = (rows[None, :] >> (tree.depth - below)[:, None] & 1) * 2
        parents, parts = nodes[chosen], []
        mask, first = tree.mask[parents], tree.first[parents]
        for half in (0, 1):
            quarter = side + half
            child = np.where(mask >> quarter & 1, first + BEFORE[mask, quarter], 0)
            parts.append((below, column[chosen] * 2 + half, child, tree.top[child].sum(axis=1)))
        new = [np.concatenate(p) for p in zip(*parts)]
        done = (new[0] == tree.depth) & (new[3] >= floor)
        columns.append(new[1][done])
        sums.append(new[3][done])
        best = np.concatenate([best, new[3][done]])
        if len(best) > count:
            best = np.partition(best, len(best) - count)[-count:]
        if len(best) == count:
            floor = max(floor, int(best.min()))
        open_ = new[0] < tree.depth
        depth, column, nodes, bound = (np.concatenate([old[~chosen], n[open_]])
                                       for old, n in zip((depth, column, nodes, bound), new))
        there = bound >= floor
        depth, column, nodes, bound = depth[there], column[there], nodes[there], bound[there]
        width *= 2
    columns, sums = np.concatenate(columns), np.concatenate(sums)
    return columns[sums >= floor], sums[sums >= floor]


def _item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    def split(batches):
        for batch in slices(batches, 1):
            found, owner = terms(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), found.cast(pa.string())],
                                             ["item_id", "term"])

    kind = items.schema[item_id].dataType.simpleString()
    return (items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
            .mapInArrow(split, f"item_id {kind}, term string").distinct())


def _blocks(docs: DataFrame, doc_id: str, text: str, vocabulary: pa.Array) -> DataFrame:
    """Occurrences of the vocabulary's terms, one row per some megabytes of documents.

    Each row has the documents' ids and lengths in terms, and per occurrence
    the term's and the document's number and how often it occurs there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in slices(batches, 1, most_bytes=8 << 20, most_rows=1 << 14):
            found, owner = terms(batch.column(1))
            lengths = np.bincount(owner, minlength=len(batch))
            number = pc.fill_null(pc.index_in(found, shared.value), -1).to_numpy()
            key, times = np.unique(number[number >= 0] * len(batch) + owner[number >= 0], return_counts=True)
            term, doc = key // len(batch), key % len(batch)
            used, held = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0)),
                 *(pa.array([v.tolist()], pa.list_(pa.int64())) for v in (used, held)),
                 *(pa.array([v.astype(np.int32).tobytes()]) for v in (lengths, term, doc, times)),
                 pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])],
                ["doc_ids", "used", "held", "lengths", "term", "doc", "times", "filled", "total"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, f"doc_ids array<{kind}>, used array<bigint>, held array<bigint>, lengths binary, term binary, "
               "doc binary, times binary, filled bigint, total bigint")


def _best_of_parts(blocks: DataFrame, items: list[np.ndarray], weights: np.ndarray, rows: np.ndarray,
                   filled: int, total: int, top: int, kind: str) -> DataFrame:
    """The best documents of each task's blocks for every item.

    ``weights`` and ``rows`` hold the weight and the place in the grid of each
    term of the vocabulary; an item is the rows of its terms. What a task has
    found in one block spares it ranges of the next ones.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((items, weights, rows))

    def search_blocks(batches):
        items, weights, rows = shared.value
        kept = [(np.zeros(0, np.int64), None)] * len(items)
        for ids, *numbers in (row for batch in batches for row in zip(*batch.columns)):
            length, term, doc, times = (np.frombuffer(n.as_buffer(), np.int32).astype(np.int64) for n in numbers)
            norm = 50 + 50 * length * filled // max(total, 1)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[doc]))
            tree = Quadtree(rows[term], doc, impact)
            for number, item in enumerate(items):
                sums, had = kept[number]
                columns, new = best_columns(tree, item, top, int(sums[-1]) if len(sums) == top else 1)
                if len(new):
                    found = ids.values.take(pa.array(columns))
                    found = pa.concat_arrays([had, found]) if len(sums) else found
                    sums = np.concatenate([sums, new])
                    order = pc.sort_indices(pa.table({"score": sums, "id": found}), sort_keys=[
                        ("score", "descending"), ("id", "ascending")])[:top]
                    kept[number] = sums[order.to_numpy()], found.take(order)
        for number, (sums, found) in enumerate(kept):
            if len(sums):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), number)), found, pa.array(sums)],
                                                 ["item", "doc_id", "score"])

    return blocks.select("doc_ids", "lengths", "term", "doc", "times").mapInArrow(
        search_blocks, f"item bigint, doc_id {kind}, score bigint")


def _search_group(docs: DataFrame, wanted: DataFrame, doc_id: str, text: str, top: int) -> DataFrame:
    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    pairs = wanted.toArrow().combine_chunks()
    pairs = pairs.set_column(1, "term", pairs["term"].cast(pa.large_string()))
    ids, vocabulary = (pc.unique(pairs[name]) for name in ("item_id", "term"))
    blocks = materialize(_blocks(docs, doc_id, text, vocabulary))
    filled, total = (n or 0 for n in blocks.agg(F.sum("filled"), F.sum("total")).first())
    held = np.zeros(len(vocabulary), np.int64)
    for number, count in (blocks.select(F.explode(F.arrays_zip("used", "held")).alias("term"))
                          .groupBy("term.used").agg(F.sum("term.held")).collect()):
        held[number] = count
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(h) + 1))) for h in held], np.int64)
    # Terms of similar weight are neighbours in the grid, so a square's highest impact is close to each of theirs.
    rows = np.argsort(np.argsort(held, kind="stable"), kind="stable")
    term = pc.index_in(pairs["term"], vocabulary).to_numpy()
    item = pc.index_in(pairs["item_id"], ids).to_numpy()
    items = [rows[term[(item == number) & (held[term] > 0)]] for number in range(len(ids))]
    found = _best_of_parts(blocks.filter("total > 0"), items, weights, rows, filled, total, top, kind)
    # Two steps, so that one item's candidates from very many tasks never meet at once.
    found = found.withColumn("part", F.spark_partition_id() % PARTS)
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"item": np.arange(len(ids)), "item_id": ids}),
                                  f"item bigint, item_id {wanted.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", top: int = TOP,
           term_pairs: int = TERM_PAIRS) -> DataFrame:
    """The ``top`` documents of every item by BM25 in whole numbers, equal scores by ascending doc_id.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0. Each
    row of ``docs`` is a document, repeated rows too; those without an id come
    after others of equal score. Rows of ``items`` with the same id, or none,
    are one item with the terms of all its texts. Null and empty texts have no
    terms. Texts of any length are counted whole. Items are sent to tasks in
    groups of about ``term_pairs`` terms, so their number is not bounded.
    """
    wanted = materialize(_item_terms(items, item_id, item_text))
    groups = max(1, math.ceil(wanted.count() / term_pairs))
    found = [_search_group(docs, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group),
                           doc_id, text, top) for group in range(groups)]
    return functools.reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item, to judge what of it the corpus holds."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, folder), items)


ship_with_tasks(__name__)

"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length decides how sequences are filled, so
the packing is planned on that histogram, which has at most ``capacity``
entries at any corpus size, and pieces are then placed in parallel by their
number among the pieces of equal length.
"""

from __future__ import annotations

import bisect
import sys
import zlib
from array import array
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import documents, kept_in_worker, slices, tokenizer_file
from gridseq.session import materialize

CAPACITY = 2048
END_ID = 0
REMEMBERED_WORDS = 1_000_000


def marked_letters(tokenizer) -> frozenset[str]:
    """Letters that the tokenizer's normalizing does not turn into letters alone."""
    if tokenizer.normalizer is None:
        return frozenset()
    letters = [c for c in map(chr, range(128, sys.maxunicode)) if c.isalpha()]
    normal = tokenizer.normalizer.normalize_str("\n".join(f"a{c}" for c in letters)).split("\n")
    if len(normal) != len(letters):
        normal = map(tokenizer.normalizer.normalize_str, letters)
    return frozenset(c for c, n in zip(letters, normal) if not n.isalpha())


class WordIds(dict):
    """Token ids of words, encoded once per distinct word.

    The tokenizer splits at white space, and between letters and punctuation,
    before anything else. So a text's ids are those of its words in order, and
    a word with a full stop or comma behind it has the ids of both. That holds
    for words that are still letters alone after the tokenizer's normalizing,
    which turns some letters into a letter and a mark.
    ``self[word]`` is the word's number. Each word consists of a core and a
    mark, words themselves; only those that are their own core are encoded.
    """

    MARKS = ("", ".", ",")

    def __init__(self, tokenizer, marked: frozenset[str] | None = None):
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.marked = marked_letters(tokenizer) if marked is None else marked
        self.closes = np.zeros(tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.core, self.mark, self.new, self.new_at = array("q"), array("q"), [], []
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.slices_with = np.zeros(0, np.int32)
        for mark in self.MARKS:
            self[mark]

    def forget(self):
        """Drop the words that a single slice has used since the last time; common ones stay encoded."""
        core, mark = (np.frombuffer(side, np.int64) for side in (self.core, self.mark))
        used = np.flatnonzero(self.slices_with > 1)
        kept = np.unique(np.concatenate([np.arange(len(self.MARKS)), core[used], used]))
        words, core, mark = list(self), np.searchsorted(kept, core[kept]), mark[kept]
        self.clear()
        self.update(zip([words[at] for at in kept.tolist()], range(len(kept))))
        self.core, self.mark = array("q", core.tobytes()), array("q", mark.tobytes())
        self.ids, self.sizes = self._ids_of(kept), self.sizes[kept]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.slices_with = np.zeros(len(kept), np.int32)

    def _ids_of(self, parts: np.ndarray) -> np.ndarray:
        sizes = self.sizes[parts]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[parts] - (ends - sizes), sizes) + np.arange(sizes.sum())]

    def _letters(self, core: str) -> bool:
        return core.isalpha() and (core.isascii() or self.marked.isdisjoint(core))

    def __missing__(self, word):
        core, mark = word, 0
        if word[-1:] in (".", ",") and self._letters(word[:-1]):
            core, mark = word[:-1], self[word[-1]]
        if core.isascii() and core.isalpha():
            core = core.lower()
        number = len(self) if core == word else self[core]
        at = len(self)
        if number == at:
            self.new.append(word)
            self.new_at.append(at)
        self.core.append(number)
        self.mark.append(mark)
        self[word] = at
        return at

    def _encode_new(self):
        """Encode new cores.

        Lower-case ASCII words skip normalizing and splitting, which leave them
        as they are. Others of letters alone are encoded together and told
        apart by their closing tokens.
        """
        starts, sizes = np.zeros(len(self.new), np.int64), np.zeros(len(self.new), np.int64)
        letters = np.fromiter(map(self._letters, self.new), bool, len(self.new))
        ascii_ = letters & np.fromiter(map(str.isascii, self.new), bool, len(self.new))
        tokens = [self.tokenize(self.new[at]) for at in np.flatnonzero(ascii_)]
        sizes[ascii_] = list(map(len, tokens))
        starts[ascii_] = len(self.ids) + np.cumsum(sizes[ascii_]) - sizes[ascii_]
        found = [self.ids, np.fromiter((t.id for t in chain.from_iterable(tokens)), np.uint32)]
        made = sum(map(len, found))
        plain, other = np.flatnonzero(letters & ~ascii_), np.flatnonzero(~letters).tolist()
        for start in range(0, len(plain), 1000):
            chosen = plain[start:start + 1000]
            joined = " ".join([self.new[at] for at in chosen])
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(chosen):
                sizes[chosen] = np.diff(ends, prepend=0)
                starts[chosen] = made + ends - sizes[chosen]
                found.append(ids)
                made += len(ids)
            else:
                other += chosen.tolist()
        for start in range(0, len(other), 1000):
            chosen = other[start:start + 1000]
            for at, e in zip(chosen, self.tokenizer.encode_batch_fast([self.new[at] for at in chosen],
                                                                      add_special_tokens=False)):
                found.append(np.array(e.ids, np.uint32))
                starts[at], sizes[at] = made, len(found[-1])
                made += len(found[-1])
        self.ids = np.concatenate(found)
        more = np.zeros(len(self) - len(self.sizes), np.int64)
        self.starts, self.sizes = np.append(self.starts, more), np.append(self.sizes, more)
        self.starts[self.new_at], self.sizes[self.new_at] = starts, sizes
        self.new, self.new_at = [], []

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text."""
        if len(self) > REMEMBERED_WORDS:
            self.forget()
        split = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        words = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self) > len(self.sizes):
            self._encode_new()
        used = (np.bincount(words, minlength=len(self)) > 0).astype(np.int32)
        used[:len(self.slices_with)] += self.slices_with
        self.slices_with = used
        parts = np.column_stack([np.frombuffer(side, np.int64)[words] for side in (self.core, self.mark)]
                                ).ravel() if len(words) else words
        ends = np.append(0, np.cumsum(self.sizes[parts]))
        text_ends = 2 * np.cumsum([0] + [len(s) for s in split])
        return self._ids_of(parts), np.diff(ends[text_ends])


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, doc_id: str = "doc_id",
                 text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    Each document is its token ids followed by END_ID; a null or empty text is
    END_ID alone. Returns one row per piece: doc_id, piece, start, length,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and, if asked for,
    the ids themselves.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    marked = marked_letters(Tokenizer.from_str(tokenizer.decode()))

    def cut(batches):
        words = kept_in_worker(("words", zlib.crc32(tokenizer)),
                               lambda: WordIds(Tokenizer.from_str(tokenizer.decode()), marked))
        for batch in slices(batches, 1, most_bytes=512 << 10):
            ids, counts = words.encode(batch.column(1).to_pylist())
            out, at = [], 0
            for row, count in enumerate(counts):
                own = np.append(ids[at:at + count], np.uint32(END_ID)).astype("<u4")
                at += count
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    out.append((row, piece, start, len(part), zlib.crc32(part.tobytes()), part))
            row, *numbers, parts = zip(*out)
            columns = [batch.column(0).take(pa.array(row)), *(pa.array(n, pa.int64()) for n in numbers)]
            if with_ids:
                sizes = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                columns.append(pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                                        pa.array(np.concatenate(parts).astype(np.int32))))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    columns = schema + ", ids array<int>" * with_ids
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, columns.replace("piece int", "piece long")).withColumn(
        "piece", F.col("piece").cast("int"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Assign ``counts[length]`` pieces of each length to sequences.

    Pieces above a third of the capacity go at most two to a sequence: the
    longest left takes the longest that still fits beside it. Shorter pieces,
    longest first, fill the smallest gap that holds them. Whole runs of equal
    sequences are filled in one step. Returns runs (length, first, last,
    each, sequence, offset): pieces number first to last of that length lie
    ``each`` to a sequence, from ``sequence`` on, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = defaultdict(int)
    runs, made = [], 0
    gaps: dict[int, list] = {}
    widths: list[int] = []

    def place(length, n, each, sequence, offset):
        runs.append((length, used[length], used[length] + n - 1, each, sequence, offset))
        used[length] += n
        left[length] -= n

    def leave(gap, sequence, n):
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(widths, gap)
            gaps[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fitting = large[:bisect.bisect_right(large, capacity - length)]
        mate = next((m for m in reversed(fitting) if left[m] > (m == length)), 0)
        if mate == length:
            n = left[length] // 2
            place(length, 2 * n, 2, made, 0)
        elif mate:
            n = min(left[length], left[mate])
            place(length, n, 1, made, 0)
            place(mate, n, 1, made, length)
        else:
            n = left[length]
            place(length, n, 1, made, 0)
        leave(capacity - length - mate, made, n)
        made += n
    for length in sorted((k for k, n in left.items() if n), reverse=True):
        while left[length]:
            at = bisect.bisect_left(widths, length)
            if at == len(widths):
                each = min(capacity // length, left[length])
                n = left[length] // each
                sequence, gap = made, capacity
                made += n
            else:
                gap = widths[at]
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    gaps.pop(gap)
                    widths.pop(at)
                each = min(gap // length, left[length])
                filled = min(n, left[length] // each)
                leave(gap, sequence + filled, n - filled)
                n = filled
            place(length, n * each, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, n)
    return runs


def _plan(counts: dict[str, dict[int, int]], capacity: int) -> list[tuple]:
    """The runs of ``plan_sequences`` for each group, with sequences numbered on from group to group."""
    plan, made = [], 0
    for group, own in sorted(counts.items()):
        runs = [(group, of, first, last, each, made + sequence, place)
                for of, first, last, each, sequence, place in plan_sequences(own, capacity)]
        made = max((sequence + (last - first) // each + 1 for _, _, first, last, each, sequence, _ in runs),
                   default=made)
        plan += runs
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length",
         within: str | None = None) -> DataFrame:
    """Give every row of ``pieces`` a sequence_id and its offset in that sequence.

    Only rows with the same text in ``within`` (null counts as empty) share a
    sequence; it should have few values, such as languages.

    Lengths must lie between 1 and ``capacity``. Rows of equal length are
    interchangeable; repeated rows are placed separately. Columns of the input
    stay as they are. No rows give no rows.
    """
    size = F.col(length)
    inside = F.assert_true((size >= 1) & (size <= capacity), "a piece must be 1 to capacity long")
    rows = materialize(pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"),
        F.coalesce(inside.cast("long"), size).alias("size"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("nth")))
    group = F.coalesce(F.col(f"row.{within}"), F.lit("")) if within else F.lit("")
    rows = rows.withColumn("group", group)
    counts = rows.groupBy("part", "group", "size").count()
    totals = {}
    for found, length_, n in counts.groupBy("group", "size").agg(F.sum("count")).collect():
        totals.setdefault(found, {})[length_] = n
    runs = _plan(totals, capacity)
    schema = "in_group string, of long, first long, last long, each long, sequence long, place long"
    plan = rows.sparkSession.createDataFrame(runs, schema)
    before = Window.partitionBy("group", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "group", "size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("part", "group", "size").orderBy("nth")) - 1
    placed = (rows.withColumn("inside", number).join(starts, ["part", "group", "size"])
              .withColumn("number", F.col("start") + F.col("inside"))
              # One run per group, length and gap at most, however many pieces there are.
              .join(F.broadcast(plan), (F.col("group") == F.col("in_group")) & (F.col("size") == F.col("of"))
                    & F.col("number").between(F.col("first"), F.col("last"))))
    nth = F.col("number") - F.col("first")
    return placed.select("row.*", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + nth % F.col("each") * F.col("size")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: bytes | None = None, capacity: int = CAPACITY,
                   doc_id: str = "doc_id", text: str = "text", with_ids: bool = False,
                   within: str | None = None) -> DataFrame:
    """Tokenize ``docs``, cut what is longer than a sequence, and pack the pieces.

    ``within`` names a column of the pieces, such as a field of ``doc_id``; see :func:`pack`.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, capacity, doc_id, text, with_ids), capacity, within=within)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie when the corpus is packed for training."""
    return pack_documents(documents(spark, folder))


ship_with_tasks(__name__)

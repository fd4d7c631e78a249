"""Count the tokens of texts under a SentencePiece BPE model.

Texts are cut where no piece of the vocabulary can reach across. The distinct
parts of a slice lie end to end in one ragged array of symbols, and in every
round each part merges its best pair, all parts at once.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import documents, slices, tokenizer_file

LIMIT = 4096
REMEMBERED_PARTS = 600_000
SPACE = "▁"
NEVER = np.iinfo(np.int32).max
PARTS = re.compile(r" *[^ \n]+| +|\n")


class Merges:
    """The vocabulary as arrays: symbols of characters and ranks of pairs."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        if sp.normalize("a  b") != f"{SPACE}a{SPACE}{SPACE}b" or not any(map(sp.is_byte, range(sp.vocab_size()))):
            raise ValueError("the model must keep spaces and spell unknown characters as bytes")
        ids = [i for i in range(sp.vocab_size())
               if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        score = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in score):
            raise ValueError("pieces must not reach across a line end or into the next word")
        rank_of = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        names = list(score) + sorted(set("".join(score)) - set(score))
        number = {name: at for at, name in enumerate(names)}
        self.known = len(score)
        rank = np.array([rank_of[score[n]] for n in names[:self.known]] + [NEVER] * (len(names) - self.known))
        single = sorted((ord(n), at) for n, at in number.items() if len(n) == 1)
        self.characters = np.array([c for c, _ in single], np.uint32)
        self.symbols = np.array([at for _, at in single], np.int32)
        pairs = sorted(((number[p[:i]] << 32) + number[p[i:]], number[p]) for p in score
                       for i in range(1, len(p)) if p[:i] in number and p[i:] in number)
        self.pairs = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.merged = np.array([m for _, m in pairs] + [0], np.int32)
        self.rank = np.append(rank[self.merged[:-1]], NEVER).astype(np.int32)
        # A piece is settled if no pair with it as one side ranks before it, nor
        # another piece beside it: all its occurrences can then be merged at once.
        self.settled = np.append(np.bincount(rank[:self.known])[rank[:self.known]] == 1,
                                 np.zeros(len(names) - self.known, bool))
        for side in (self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF):
            self.settled[side[self.rank[:-1] < rank[side]]] = False

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in ``pairs``; the last place if it never merges."""
        key = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[np.minimum(at, len(self.pairs) - 1)] == key) & (left >= 0) & (right >= 0),
                        at, len(self.pairs) - 1)

    def count(self, parts: list[str]) -> np.ndarray:
        """Tokens of each (non-empty) part."""
        code = np.frombuffer("".join(parts).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        part = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        at = np.minimum(np.searchsorted(self.characters, code), len(self.characters) - 1)
        symbol = np.where(self.characters[at] == code, self.symbols[at], -1)
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        loose = (symbol < 0) | (symbol >= self.known)
        # Characters without a piece count once per byte; the rest count as what is left of them.
        total = np.bincount(part[loose], width[loose] - 1, len(parts)).astype(np.int64)
        pair = np.full(len(symbol), len(self.pairs) - 1)
        same = part[1:] == part[:-1]
        pair[:-1][same] = self.find(symbol[:-1][same], symbol[1:][same])
        while len(part):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sizes = np.diff(np.append(starts, len(part)))
            rank = self.rank[pair]
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = best == NEVER
            total += np.bincount(part[ended], minlength=len(total))
            if ended.any():
                going = ~ended
                part, symbol, pair, rank, best = (x[going] for x in (part, symbol, pair, rank, best))
                continue
            chosen = np.flatnonzero(rank == best)
            owner = part[chosen]
            first = np.append(True, owner[1:] != owner[:-1])
            apart = first | np.append(True, np.diff(chosen) > 1)
            runs = np.flatnonzero(apart)
            inside = np.arange(len(chosen)) - np.repeat(runs, np.diff(np.append(runs, len(chosen))))
            chosen = chosen[np.where(self.settled[self.merged[pair[chosen]]], inside % 2 == 0, first)]
            symbol[chosen] = self.merged[pair[chosen]]
            stays = np.ones(len(part), bool)
            stays[chosen + 1] = False
            moved = np.cumsum(stays)[chosen] - 1
            part, symbol, pair = part[stays], symbol[stays], pair[stays]
            for left in (moved, moved[moved > 0] - 1):
                right = np.minimum(left + 1, len(part) - 1)
                joined = (part[left] == part[right]) & (left != right)
                pair[left] = np.where(joined, self.find(symbol[left], symbol[right]), len(self.pairs) - 1)
        return total


class PartCounts(dict):
    """Numbers of the parts seen so far, with the token count of each."""

    def __init__(self, merges: Merges):
        self.merges, self.new, self.tokens = merges, [], np.zeros(0, np.int64)

    def __missing__(self, part):
        self.new.append(part)
        self[part] = at = len(self)
        return at

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED_PARTS:
            self.clear()
            self.tokens = np.zeros(0, np.int64)
        split = [cut(t) for t in texts]
        parts = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64)
        if self.new:
            self.tokens = np.append(self.tokens, self.merges.count(self.new))
            self.new = []
        ends = np.cumsum([0] + [len(s) for s in split])
        return np.diff(np.append(0, np.cumsum(self.tokens[parts]))[ends])


def cut(text: str) -> list[str]:
    """Parts that tokenize independently: words with the spaces before them, and line ends."""
    if not text:
        return []
    text = " " + text.replace(SPACE, " ")
    if "  " in text or " \n" in text or text[-1] == " " or "\0" in text:
        return PARTS.findall(text)
    return [p for p in text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if p]


def token_counts(docs: DataFrame, model: bytes | None = None, limit: int = LIMIT, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more tokens than ``limit``) of every row.

    Counts equal those of the model's own library without begin and end
    tokens. Null and empty texts have no bytes and no tokens.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")

    def count(batches):
        known = PartCounts(Merges(model))
        for batch in slices(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known.count(texts))],
                                             ["doc_id", "n_tokens"]).append_column(
                "n_bytes", pa.array([len(t.encode()) for t in texts], pa.int64()))

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return (rows.mapInArrow(count, f"doc_id {kind}, n_tokens long, n_bytes long")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a training context."""
    return token_counts(documents(spark, folder))


ship_with_tasks(__name__)

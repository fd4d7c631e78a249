"""Stretches of a text that repeat with a period, such as looping boilerplate.

A run is a maximal stretch of words that are identical ``period`` words apart
and that holds at least two periods. Short periods are found by comparing the
text with itself shifted. For longer ones, a synchronising set is chosen at
each scale: positions picked by the hashes around them, so that equal passages
have theirs at equal places. Two chosen positions with equal context propose
their distance as a period, and the words themselves decide. Regions that
repeat with a much shorter period would have no such positions or far too
many; they are known from the scales below, are left out of the set, and
propose periods from their ends instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import slices

SHIFTED = 5
NOWHERE = np.uint64((1 << 64) - 1)


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One number per distinct word, text after text, and each text's first place.

    Before, between and after the texts stands a number that occurs once.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = pc.list_flatten(lists)
    there = pc.greater(pc.binary_length(words), 0)
    parent = pc.list_parent_indices(lists).to_numpy()[there.to_numpy(zero_copy_only=False)]
    numbers = words.filter(there).dictionary_encode().indices.to_numpy()
    sizes = np.bincount(parent, minlength=len(texts))
    starts = np.cumsum(np.append(0, sizes + 1)) + 1
    row = np.full(starts[-1], -1, np.int64)
    row[np.arange(len(parent)) + parent + 1] = numbers
    row[starts - 1] = -1 - np.arange(len(starts))
    return row, starts


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places further on, going round at the end."""
    return np.concatenate([values[by:], values[:by]]) if by < len(values) else np.roll(values, -by)


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """For each place the least value among it and the next ``width - 1``."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values, _ahead(values, step)), have + step
    return values


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _matching(row: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many places from ``at`` on, going by ``step``, equal the one a period later."""
    reach, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(active):
        place = (at[active] + step * reach[active])[:, None] + step * np.arange(width)
        same = (row[np.clip(place, 0, len(row) - 1)]
                == row[np.clip(place + period[active][:, None], 0, len(row) - 1)])
        whole = same.all(axis=1)
        reach[active] += np.where(whole, width, same.argmin(axis=1))
        active, width = active[whole], min(2 * width, 4096)
    return reach


def _joined(row: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Stretches (start, end, period) known to match themselves a period later.

    Places proposed for the same period form one stretch where all words
    between them match too.
    """
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    gap = np.where(period[1:] == period[:-1], at[1:] - at[:-1], 0)
    near = np.flatnonzero((gap > 0) & (gap <= period[1:]))
    same = np.zeros(len(gap), bool)
    if len(near):
        place = _spread(at[near], gap[near])
        equal = row[place] == row[place + np.repeat(period[near], gap[near])]
        same[near] = np.logical_and.reduceat(equal, np.cumsum(gap[near]) - gap[near])
    first = np.flatnonzero(np.append(True, ~same))
    return np.column_stack([at[first], at[np.append(first[1:], len(at)) - 1], period[first]])


def _between(rapid: np.ndarray, once: np.ndarray, t: int) -> np.ndarray:
    """Stretches that start in one rapidly repeating region and match another one."""
    first = rapid[rapid[:, 1] - rapid[:, 0] >= 3 * t]
    at = first[:, 1] - t - t // 3
    later = np.minimum(at[:, None] + np.arange(3 * t, 6 * t), len(once) - 1)
    which, by = np.nonzero(once[later] == once[at][:, None])
    by += 3 * t
    order = rapid[np.argsort(rapid[:, 0], kind="stable")]
    other = order[np.searchsorted(order[:, 0], at[which] + by, "right") - 1]
    return np.column_stack([np.maximum(first[which, 0], other[:, 0] - by),
                            np.minimum(first[which, 1], other[:, 1] - by), by])


def _whole_runs(row: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) from matching stretches, followed to both ends word by word."""
    start, end, period = known.T
    start = start - _matching(row, start - 1, period, -1)
    end = end + _matching(row, end, period, 1)
    return np.column_stack([start, end + period, period])[end - start >= period]


def _shifted_runs(row: np.ndarray, period: int) -> np.ndarray:
    same = np.concatenate([[False], row[:-period] == row[period:], [False]]) if len(row) > period else [False]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= period]
    return np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])


def runs(row: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, smallest period) of the numbers, ordered by start, then period.

    ``longest`` is the length of the longest text. Each scale ``t`` finds
    periods from 3t to 6t - 1. Any stretch of 3t words holds a chosen position
    unless it repeats with a period of at most t / 3.
    """
    found = np.concatenate([_shifted_runs(row, p) for p in range(1, SHIFTED + 1)])
    ids = row.astype(np.uint64)
    once, t = _mixed(_mixed(ids, ids), _ahead(_mixed(ids, ids), 1)), 2
    while 6 * t <= longest:
        twice = _mixed(once, _ahead(once, t))
        rapid = found[(found[:, 2] <= t // 3) & (found[:, 1] - found[:, 0] >= t)]
        value = once
        if len(rapid):
            inside = np.zeros(len(row) + 1, np.int64)
            np.add.at(inside, rapid[:, 0], 1)
            np.add.at(inside, rapid[:, 1] - t + 1, -1)
            value = np.where(np.cumsum(inside[:-1]) > 0, NOWHERE, once)
        least = _least_within(value, t + 1)
        chosen = np.flatnonzero((least != NOWHERE) & ((least == value) | (least == _ahead(value, t))))
        context = twice[chosen]
        at, period = [], []
        for on in range(1, len(chosen)):
            apart = chosen[on:] - chosen[:-on]
            if apart.min() >= 6 * t:
                break
            pair = np.flatnonzero((context[on:] == context[:-on]) & (apart >= 3 * t) & (apart < 6 * t))
            at.append(chosen[pair])
            period.append(apart[pair])
        known = []
        if sum(map(len, at)):
            known.append(_joined(row, np.concatenate(at), np.concatenate(period)))
        if len(rapid):
            known.append(_between(rapid, once, t))
        if known:
            found = np.concatenate([found, _whole_runs(row, np.concatenate(known))])
        once, t = twice, 2 * t
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(text: bytes, found: np.ndarray) -> bytes:
    """The text's words joined by single spaces, each run cut to its first period."""
    words = text.split()
    if len(found):
        cut = np.zeros(len(words) + 1, np.int64)
        np.add.at(cut, found[:, 0] + found[:, 2], 1)
        np.add.at(cut, found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(cut[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_length: int = 12) -> DataFrame:
    """The runs of at least ``min_length`` words of every text, and the text without their repeats.

    Returns doc_id, runs (array of start, length and period, counted in words
    and ordered by start, then period) and collapsed (see :func:`collapsed`).
    Words are separated by ASCII white space and compared byte by byte. Null
    and empty texts have no runs and collapse to an empty text. Repeated rows
    give repeated results; other columns are not looked at. Texts of any
    length are searched whole, in memory proportional to the longest one.
    """
    def search(batches):
        for batch in slices(batches, 1):
            row, starts = word_numbers(batch.column(1))
            found = runs(row, int(np.diff(starts).max()) - 1)
            found = found[found[:, 1] - found[:, 0] >= min_length]
            owner = np.searchsorted(starts, found[:, 0], "right") - 1
            found[:, :2] -= starts[owner][:, None]
            cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
            texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()
            kept = [collapsed(t, found[a:b]).decode() for t, a, b in zip(texts, cuts[:-1], cuts[1:])]
            entries = pa.StructArray.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), entries), pa.array(kept)],
                ["doc_id", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


ship_with_tasks(__name__)

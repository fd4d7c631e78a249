"""Remove passages that an earlier document already has.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id goes. Equal strings are found by sorting suffixes: first by their
first 16 bytes, all at once, then, where long common prefixes remain, by tries
that store only where strings branch.

Only strings that can repeat are sorted. Each 50-byte string is filed under the
least hash among its 24-byte parts, which equal strings share; parts that occur
in a single document are left out before any text moves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.llm.text import documents, utf8

LENGTH = 50
PART = 24
SHALLOW = 16
PART_BYTES = 8 << 20
SORTED_AT_ONCE = 1 << 19
HOT_DOCUMENTS = 1000
CHUNK = 1 << 19
NO_ID = (1 << 63) - 1
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# A piece of text; without a size it is a covered span and key is where that ends.
PIECE = np.dtype([("key", "i8"), ("id", "i8"), ("row", "u4"), ("start", "u4"), ("size", "u4")])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def runs_by_part(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts filed under the same part: its hash, first and last start.

    Strings lie within one text each. Of equal least hashes the leftmost counts.
    """
    inside = np.ones(len(data), bool)
    tails = offsets[1:, None] - np.arange(1, LENGTH)
    inside[tails[tails >= offsets[:-1, None]]] = False
    found = []
    place = np.uint64((1 << 20) - 1)
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        x = data[at:at + CHUNK + LENGTH - 1].astype(np.uint64)
        power, back = np.full(len(x), BASE), np.full(len(x), INVERSE)
        power[0] = back[0] = 1
        total = np.append(np.uint64(0), np.cumsum((x + np.uint64(1)) * np.cumprod(power)))
        hashes = _mixed((total[PART:] - total[:-PART]) * np.cumprod(back)[:len(x) - PART + 1])
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        for step in (1, 2, 4, 8):
            least = np.minimum(least[:-step], least[step:])
        rest = LENGTH - PART + 1 - 16
        least = (np.minimum(least[:-rest], least[rest:]) & place).astype(np.int64)
        valid = inside[at:at + len(least)]
        same = np.append(False, (least[1:] == least[:-1]) & valid[1:] & valid[:-1])
        first = np.flatnonzero(valid & ~same)
        last = np.flatnonzero(valid & ~np.append(same[1:], False))
        found.append((hashes[least[first]].view(np.int64), first + at, last + at))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(f) for f in zip(*found))


def equal_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the LENGTH-byte strings at ``starts`` within their groups.

    Returns the indexes of strings that have an equal in their group and a
    number for each set of equals.
    """
    index = np.arange(len(starts))

    def refined(index, *keys):
        """Order by the keys, number the runs of equal keys, drop runs of one."""
        order = np.lexsort(keys[::-1])
        index, keys = index[order], [k[order] for k in keys]
        new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[:len(index)]
        run = np.cumsum(new) - 1
        several = np.bincount(run)[run] > 1 if len(run) else new
        return index[several], run[several]

    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    for depth in range(0, SHALLOW, 8):
        index, group = refined(index, group, words[starts[index] + depth].astype(np.uint64))
    deep = np.ndarray((len(data) - LENGTH + 1, LENGTH - SHALLOW), np.uint8, data[SHALLOW:], strides=(1, 1))
    equals, numbers, made = [], [], 0
    while len(index):
        # Each group's first string is the trie's spine; the others branch off it.
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        spine = np.repeat(starts[index[heads]], np.diff(np.append(heads, len(index))))
        branch, byte = np.full(len(index), LENGTH), np.zeros(len(index), np.int64)
        for at in range(0, len(index), 1 << 16):
            own = deep[starts[index[at:at + (1 << 16)]]]
            differs = own != deep[spine[at:at + (1 << 16)]]
            rows = np.flatnonzero(differs.any(axis=1))
            where = differs[rows].argmax(axis=1)
            branch[at + rows], byte[at + rows] = where, own[rows, where]
        equal = branch == LENGTH
        several = equal & (np.bincount(group[equal], minlength=group[-1] + 1)[group] > 1)
        equals.append(index[several])
        numbers.append(group[several] + made)
        made += group[-1] + 1
        index, group = refined(index[~equal], group[~equal], branch[~equal], byte[~equal])
    return (np.concatenate(equals), np.concatenate(numbers)) if equals else (index, group)


def _part_texts(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """A part's documents in a fixed order, with their bytes end to end."""
    frame = frame.sort_values(["id", "text"], kind="stable", ignore_index=True)
    return frame, *utf8(pa.array(frame["text"], pa.large_string()))


def _file_parts(buckets: int):
    def file(frame: pd.DataFrame) -> pd.DataFrame:
        """For each bucket the part hashes of these documents and in how many they occur."""
        part = frame["part"].iloc[0]
        _, data, offsets = _part_texts(frame)
        hashes, first, _ = runs_by_part(data, offsets)
        row = np.searchsorted(offsets, first, "right")
        order = np.lexsort((row, hashes))
        hashes, row = hashes[order], row[order]
        new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        starts = np.flatnonzero(new)
        other = new | np.append(True, row[1:] != row[:-1])[:len(hashes)]
        times = np.add.reduceat(other, starts, dtype=np.int64) if len(starts) else starts
        hashes, times = hashes[starts], np.minimum(times, 65535).astype(np.uint16)
        bucket = hashes % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [(int(bucket[o[0]]), part, hashes[o].tobytes(), times[o].tobytes())
                for o in np.split(order, cuts) if len(o)]
        return pd.DataFrame(rows, columns=["bucket", "part", "hashes", "times"])
    return file


def _shared_parts(frame: pd.DataFrame) -> pd.DataFrame:
    """Return to each part the hashes that occur in several documents, the hot ones apart."""
    hashes = np.concatenate([np.frombuffer(h, np.int64) for h in frame["hashes"]])
    times = np.concatenate([np.frombuffer(t, np.uint16) for t in frame["times"]])
    _, place = np.unique(hashes, return_inverse=True)
    total = np.bincount(place, times)[place]
    rows, at = [], 0
    for part, size in zip(frame["part"], frame["hashes"].map(len) // 8):
        own, seen = hashes[at:at + size], total[at:at + size]
        at += size
        hot = seen > HOT_DOCUMENTS
        rows.append((part, own[(seen > 1) & ~hot].tobytes(), own[hot].tobytes()))
    return pd.DataFrame(rows, columns=["part", "shared", "hot"])


def _packed(part: int, buckets: int, fields: np.ndarray, texts: list[bytes]) -> pd.DataFrame:
    """Pieces in one compressed row per bucket."""
    from zstandard import ZstdCompressor
    # What is covered already has no text and may go to any bucket.
    bucket = np.where(fields["size"] > 0, fields["key"], part) % buckets
    order = np.argsort(bucket, kind="stable")
    pack, rows = ZstdCompressor(level=1).compress, []
    for chosen in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(chosen):
            rows.append((int(bucket[chosen[0]]), part, fields[chosen].tobytes(),
                         pack(b"".join([texts[i] for i in chosen.tolist()]))))
    return pd.DataFrame(rows, columns=["bucket", "part", "fields", "texts"])


def _find_pieces(buckets: int):
    def find(docs: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        """The text around shared parts, and spans already known to be covered.

        Documents with an equal one of smaller id are covered as a whole. Of
        equal pieces only the one with the smallest id moves on. Where a part
        is hot, every string is a piece filed under its own hash, so that no
        task gets all the documents around a very common passage.
        """
        if not len(docs):
            return pd.DataFrame(columns=["bucket", "part", "fields", "texts"])
        import xxhash
        part = int(docs["part"].iloc[0])
        frame, data, offsets = _part_texts(docs)
        hashes, first, last = runs_by_part(data, offsets)
        shared, hot = (np.sort(np.frombuffer(b"".join(parts[c].dropna()), np.int64)) for c in ("shared", "hot"))
        copies = np.sort(np.frombuffer(b"".join(parts["copy"].dropna()), ">i8").astype(np.int64))

        def among(known, values):
            if not len(known):
                return np.zeros(len(values), bool)
            return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values

        copied = among(copies, frame["mark"].to_numpy())
        owner = np.searchsorted(offsets, first, "right") - 1
        hot = among(hot, hashes)
        chosen = np.flatnonzero((among(shared, hashes) | hot) & ~copied[owner])
        whole, ids, begins = data.tobytes(), frame["id"].tolist(), offsets.tolist()
        seen, fields = {}, [(begins[row + 1] - begins[row], 0, row, 0, 0) for row in np.flatnonzero(copied).tolist()]
        texts = [b""] * len(fields)
        for row, key, low, high, common in zip(*(x[chosen].tolist() for x in (owner, hashes, first, last, hot))):
            own, begin = ids[row], begins[row]
            for start, final in [(low, high)] if not common else [(s, s) for s in range(low, high + 1)]:
                piece = whole[start:final + LENGTH]
                if seen.setdefault(piece, own) < own:
                    before = fields[-1] if fields else None
                    if before and before[2] == row and not before[4] and before[0] >= start - begin:
                        fields[-1] = (final - begin + LENGTH, *before[1:])
                    else:
                        fields.append((final - begin + LENGTH, 0, row, start - begin, 0))
                        texts.append(b"")
                else:
                    filed = xxhash.xxh64_intdigest(piece) - (1 << 63) if common else key
                    fields.append((filed, own, row, start - begin, len(piece)))
                    texts.append(piece)
        return _packed(part, buckets, np.array(fields, PIECE), texts)
    return find


def _covered(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans of the pieces whose strings start in a document with a smaller id, too."""
    from zstandard import ZstdDecompressor
    unpack = ZstdDecompressor().decompress
    fields = np.frombuffer(b"".join(frame["fields"]), PIECE)
    data = np.frombuffer(b"".join(map(unpack, frame["texts"])) + bytes(8), np.uint8)
    part = np.repeat(frame["part"].to_numpy(), frame["fields"].map(len) // PIECE.itemsize)
    offset = np.cumsum(fields["size"], dtype=np.int64) - fields["size"]
    known = np.flatnonzero(fields["size"] == 0)
    owners, starts, stops = [known], [fields["start"][known]], [fields["key"][known]]
    pieces = np.flatnonzero(fields["size"])
    pieces = pieces[np.argsort(fields["key"][pieces], kind="stable")]
    key = fields["key"][pieces]
    group = np.cumsum(np.append(0, key[1:] != key[:-1]))[:len(key)]
    counts = fields["size"][pieces].astype(np.int64) - LENGTH + 1
    # Groups are sorted together as long as they stay below SORTED_AT_ONCE strings.
    ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))[:len(key)]
    work = np.cumsum(counts)[ends] // SORTED_AT_ONCE if len(ends) else ends
    cuts = ends[np.flatnonzero(np.diff(work))] + 1
    for chosen in np.split(np.arange(len(pieces)), cuts):
        if not len(chosen):
            continue
        n = counts[chosen]
        piece = np.repeat(chosen, n)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        index, number = equal_strings(data, offset[pieces[piece]] + inside, group[piece])
        ids = fields["id"][pieces[piece[index]]]
        least = np.full(number.max() + 1 if len(number) else 0, NO_ID)
        np.minimum.at(least, number, ids)
        index = np.sort(index[ids > least[number]])
        if len(index):
            joined = (np.diff(index) == 1) & (np.diff(piece[index]) == 0)
            first, final = index[np.append(True, ~joined)], index[np.append(~joined, True)]
            owner = pieces[piece[first]]
            owners.append(owner)
            starts.append(fields["start"][owner] + inside[first])
            stops.append(fields["start"][owner] + inside[final] + LENGTH)
    owners, starts, stops = map(np.concatenate, (owners, starts, stops))
    spans = np.column_stack([fields["row"][owners], starts, stops]).astype(np.int64)
    order = np.argsort(part[owners], kind="stable")
    split = np.split(order, np.flatnonzero(np.diff(part[owners][order])) + 1)
    rows = [(int(part[owners[o[0]]]), spans[o].tobytes()) for o in split if len(o)]
    return pd.DataFrame(rows, columns=["part", "spans"])


def _cut(docs: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """The documents without the covered bytes."""
    columns = ["id", "no_id", "n_bytes", "n_removed", "n_spans", "kept"]
    if not len(docs):
        return pd.DataFrame(columns=columns)
    frame, data, offsets = _part_texts(docs)
    edges = np.zeros(len(data) + 1, np.int32)
    row, start, stop = np.frombuffer(b"".join(spans["spans"]), np.int64).reshape(-1, 3).T
    np.add.at(edges, offsets[row] + start, 1)
    np.add.at(edges, offsets[row] + stop, -1)
    gone = np.cumsum(edges[:-1]) > 0
    out = []
    for at, (own, no_id) in enumerate(zip(frame["id"], frame["no_id"])):
        part = slice(offsets[at], offsets[at + 1])
        cut = gone[part]
        starts = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
        out.append((own, no_id, len(cut), int(cut.sum()), starts, data[part][~cut].tobytes()))
    return pd.DataFrame(out, columns=columns)


def _copies(rows: DataFrame) -> DataFrame:
    """Marks of the documents that repeat one with a smaller id as a whole, by part."""
    digests = rows.filter(F.octet_length("text") >= LENGTH).select(
        "part", "mark", "id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    later = digests.join(first.filter("last > first"), "digest").filter("id > first")
    return later.select("part", F.to_binary(F.lpad(F.hex("mark"), 16, "0"), F.lit("hex")).alias("copy"))


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every text what a document with a smaller id has, too.

    Returns doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining
    UTF-8 bytes. Null texts are empty. Documents that share an id do not cut
    each other; those without an id come last. Matches never cross documents
    and are judged on the texts as they were.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / PART_BYTES))
    rows = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("id"), F.col(doc_id).isNull().alias("no_id"),
                       F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("id", "text")).withColumn("part", F.pmod("mark", F.lit(parts)))
    # All three passes over the texts read this one shuffle.
    filed = rows.groupBy("part").applyInPandas(
        _file_parts(parts), "bucket long, part long, hashes binary, times binary")
    shared = filed.groupBy("bucket").applyInPandas(_shared_parts, "part long, shared binary, hot binary")
    known = shared.unionByName(_copies(rows), allowMissingColumns=True)
    pieces = rows.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(
        _find_pieces(parts), "bucket long, part long, fields binary, texts binary")
    covered = pieces.groupBy("bucket").applyInPandas(_covered, "part long, spans binary")
    kept = rows.groupBy("part").cogroup(covered.groupBy("part")).applyInPandas(
        _cut, "id long, no_id boolean, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), *kept.columns[2:])


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return remove_repeated_text(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_with_tasks(__name__)

"""Text helpers shared by the corpus operators.

Functions that run in tasks work on Arrow record batches cut into slices of
bounded size, so memory does not grow with the length of a partition; a
single longer text forms a slice of its own.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks

SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file, read once on the driver and sent to tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def remainder(doc_id, folds: int) -> Column:
    """Stable fold number of a document: crc32 of its id's decimal text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def fraction_of(*keys) -> Column:
    """A repeatable number in [0, 1) derived from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def bounded_sample(rows: DataFrame, label: str, doc_id: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the id.

    Labels with fewer rows give all of theirs. The rates come from one count
    per label, so no label's rows have to meet in one task.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    rate = F.lit(0.0)
    for value, count in counts.items():
        rate = F.when(F.col(label).eqNullSafe(F.lit(value)), per_label / count).otherwise(rate)
    return rows.filter(fraction_of(F.lit("sample"), doc_id) < rate)


def kept_in_worker(key, make):
    """What ``make`` returned for ``key`` in an earlier task of this Python process, or now.

    Task code arrives anew with every task, so what is costly to build is kept
    in a module of its own.
    """
    store = vars(sys.modules.setdefault("gridseq_kept", types.ModuleType("gridseq_kept")))
    if key not in store:
        store[key] = make()
    return store[key]


def slices(batches, text_at: int, most_bytes: int = 4 << 20, most_rows: int = 4096):
    """Cut record batches into runs of rows holding at most ``most_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            start = ends[at - 1] if at else 0
            stop = int(np.searchsorted(ends, start + most_bytes, "right"))
            stop = min(max(stop, at + 1), at + most_rows)
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the n + 1 offsets between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


ship_with_tasks(__name__)

"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.session import materialize


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 .. count - 1 linked by pairs (a, b), the smallest node each reaches."""
    root = np.arange(count)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered.
    Returns ``node`` and ``root`` for nodes other than the roots. Each pass
    hangs the neighbours of a node on the smallest of them, first the larger
    ones, then the smaller ones, until nothing moves; the links are written to
    the checkpoint folder after each pass. Neither components nor links are
    ever gathered in one task, and passes grow with the logarithm of a
    component's size.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = materialize(pairs.distinct()), None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        larger = (both.join(least, F.col("a") == F.col("node")).filter("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        smaller = (larger.join(least, F.col("a") == F.col("node")).filter("b != low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = materialize(smaller.unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
                            .distinct())


ship_with_tasks(__name__)

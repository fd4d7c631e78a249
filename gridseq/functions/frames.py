"""DataFrame-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach(rows: DataFrame, facts: DataFrame, keys, cols) -> DataFrame:
    """Copy per-key values of ``facts`` (at most one row per key) onto ``rows``.

    Rows of keys missing from ``facts`` get nulls, as in a left join. The two
    inputs are unioned and the values spread by a whole-partition window over
    ``keys``; when both inputs are already clustered by a prefix of ``keys``
    (for example ``game_id`` for keys ``(game_id, round)``) no shuffle is
    added, where an equi-join would re-shuffle both sides on all its keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [cols] if isinstance(cols, str) else list(cols)
    marker = "_attach_fact"
    left = rows.withColumn(marker, F.lit(False))
    right = facts.select(*keys, *cols).withColumn(marker, F.lit(True))
    for c in cols:
        if c in rows.columns:
            left = left.drop(c)
    union = left.unionByName(right, allowMissingColumns=True)
    w = Window.partitionBy(*keys)
    for c in cols:
        union = union.withColumn(c, F.max(c).over(w))
    return union.filter(~F.col(marker)).drop(marker)

"""Sampling and reconciliation operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseq.functions.columns import md5_rank_key


def _names(cols) -> list:
    if cols is None:
        return []
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def sample_exact(df: DataFrame, keys, id_col: str, k: int, seed, mark: bool = False,
                 rank_col: str = "rank", mark_col: str = "sampled") -> DataFrame:
    """Pick exactly ``min(k, n)`` rows per key without replacement, repeatably.

    Rows are ranked by the hex md5 of ``'<seed>:<id>'`` and then by id, which
    does not depend on partitioning or row order (``rand(seed)`` does).
    ``id_col`` must be unique within a key. ``mark=True`` keeps every row and
    adds a boolean ``mark_col`` instead of filtering.

    With keys, Spark pushes the per-key limit below the shuffle
    (``WindowGroupLimit``), so even a huge key ships only ``k`` rows per task.
    """
    keys = _names(keys)
    hashed = md5_rank_key(F.lit(str(seed)), id_col)
    ranked = df.withColumn("_se_h", hashed)
    if not keys and not mark:
        return (ranked.orderBy("_se_h", id_col).limit(k)
                      .withColumn(rank_col, F.row_number().over(Window.orderBy("_se_h", id_col)))
                      .drop("_se_h"))
    w = Window.partitionBy(*keys).orderBy("_se_h", id_col)
    ranked = ranked.withColumn(rank_col, F.row_number().over(w).cast("long")).drop("_se_h")
    if mark:
        return ranked.withColumn(mark_col, F.col(rank_col) <= k)
    return ranked.filter(F.col(rank_col) <= k)


CORRECT, FALSE_FLAG, MISSED, CLEAR = "correct", "false_flag", "missed", "clear"


def reconcile_flags(flags: DataFrame | Column, truth: DataFrame | Column, on, universe: DataFrame | None = None,
                    label_col: str = "label") -> DataFrame:
    """Label ids ``correct`` (flagged and true), ``false_flag``, ``missed`` or ``clear``.

    Inputs are treated as sets of ``on`` values. Ids of ``universe`` that are
    in neither set are ``clear``. Built as one union and one aggregation (a
    single shuffle, partially aggregated) rather than two outer joins.

    Where ``universe`` has one row per id that tells whether it is in the sets,
    give ``flags`` and ``truth`` as conditions on it: nothing is then shuffled.
    """
    on = _names(on)
    if isinstance(flags, Column):
        return universe.select(*on, _label(flags, truth).alias(label_col))
    parts = [flags.select(*on).withColumn("_rf_f", F.lit(1)).withColumn("_rf_t", F.lit(0)),
             truth.select(*on).withColumn("_rf_f", F.lit(0)).withColumn("_rf_t", F.lit(1))]
    if universe is not None:
        parts.append(universe.select(*on).withColumn("_rf_f", F.lit(0)).withColumn("_rf_t", F.lit(0)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    marks = union.groupBy(*on).agg(F.max("_rf_f").alias("_rf_f"), F.max("_rf_t").alias("_rf_t"))
    return marks.select(*on, _label(F.col("_rf_f") == 1, F.col("_rf_t") == 1).alias(label_col))


def _label(flagged: Column, true: Column) -> Column:
    return F.when(flagged & true, CORRECT).when(flagged, FALSE_FLAG).when(true, MISSED).otherwise(CLEAR)

"""Operators over ordered event logs.

Each operator takes ``keys`` (the columns naming one sequence) and ``order``
(columns that totally order a key's rows) and is built from window functions
partitioned by ``keys``. Spark therefore shuffles once by ``keys``, sorts each
partition by ``keys + order`` and streams the frames, spilling when a key is
large; consecutive operators over the same keys reuse that shuffle and sort.

A ``NULL`` predicate counts as false everywhere.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseq.functions.columns import col_of, lit_or_col, seconds_between
from gridseq.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def _names(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def _window(keys, order=None):
    w = Window.partitionBy(*_names(keys))
    return w.orderBy(*_names(order)) if order is not None else w


def _flag(pred) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(col_of(pred), F.lit(False))


def first_write_wins(df: DataFrame, keys, order, count_col: str | None = None) -> DataFrame:
    """Keep the earliest row of every key; later writes are ignored.

    With ``count_col`` the kept row also carries how many rows the key had.
    """
    w = _window(keys, order)
    out = df.withColumn("_fww_rn", F.row_number().over(w))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(_window(keys)))
    return out.filter(F.col("_fww_rn") == 1).drop("_fww_rn")


def take_until(df: DataFrame, keys, order, stop, mark_col: str | None = None) -> DataFrame:
    """Keep each key's rows up to and including the first row meeting ``stop``.

    Keys where ``stop`` never holds keep all rows. ``mark_col`` names an
    optional boolean column set on the stopping row.
    """
    before = _window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    stopped_before = F.count_if(_flag(stop)).over(before)
    out = df.withColumn("_tu_prior", stopped_before)
    if mark_col:
        out = out.withColumn(mark_col, _flag(stop))
    return out.filter(F.col("_tu_prior") == 0).drop("_tu_prior")


def split_on_reset(df: DataFrame, keys, order, reset, episode_col: str = "episode",
                   flag_col: str = "is_reset", reset_opens: bool = True, bucket=None) -> DataFrame:
    """Number the episodes of each key, a reset row separating them.

    ``episode`` starts at 0. With ``reset_opens`` a reset row counts itself,
    so it carries the number of the episode it opens; otherwise it carries the
    number of resets strictly before it, i.e. the episode it closes. With
    ``bucket`` (see ``running_counts``) a large key is spread over tasks.
    """
    is_reset = _flag(reset)
    if bucket is not None:
        counted = running_counts(df.withColumn(flag_col, is_reset), keys, order, bucket,
                                 {episode_col: F.col(flag_col)})
        own = F.lit(0) if reset_opens else F.col(flag_col).cast("long")
        return counted.withColumn(episode_col, F.col(episode_col) - own)
    frame_end = Window.currentRow if reset_opens else -1
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, frame_end)
    return (df.withColumn(flag_col, is_reset)
              .withColumn(episode_col, F.count_if(F.col(flag_col)).over(w).cast("long")))


def running_counts(df: DataFrame, keys, order, bucket, counts: dict[str, Column]) -> DataFrame:
    """Count, per key, the rows meeting each condition up to and including every row in ``order``.

    ``counts`` maps new columns to conditions. ``bucket`` is a column that
    never decreases along ``order``. Rows are ordered within ``(keys, bucket)``
    only, and one sum per bucket gives what each starts from, so a key with
    very many rows is spread over tasks.
    """
    keys = _names(keys)
    rows = df.withColumn("_rc_bucket", col_of(bucket))
    parts = keys + ["_rc_bucket"]
    before = _window(keys, "_rc_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*parts).agg(*[F.count_if(_flag(c)).alias(f"_rc_n_{n}") for n, c in counts.items()])
                  .select(*[F.col(k).alias(f"_rc_key{i}") for i, k in enumerate(parts)],
                          *[F.coalesce(F.sum(f"_rc_n_{n}").over(before), F.lit(0)).alias(f"_rc_start_{n}")
                            for n in counts]))
    same = [F.col(k).eqNullSafe(F.col(f"_rc_key{i}")) for i, k in enumerate(parts)]
    upto = _window(parts, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumns({f"_rc_in_{n}": F.count_if(_flag(c)).over(upto) for n, c in counts.items()})
    return inside.join(starts, same).select(*[F.col(c) for c in df.columns if c not in counts], *[
        (F.col(f"_rc_start_{n}") + F.col(f"_rc_in_{n}")).cast("long").alias(n) for n in counts])


def row_numbers(df: DataFrame, keys, order, bucket, number_col: str) -> DataFrame:
    """Number each key's rows from 1 in ``order``; ``bucket`` spreads a large key, see ``running_counts``."""
    return running_counts(df, keys, order, bucket, {number_col: F.lit(True)})


def funnel_times(df: DataFrame, keys, ts, steps: dict[str, Column]) -> DataFrame:
    """When each key first got through every step of a funnel, later than the step before.

    ``steps`` maps new columns to the conditions of the steps, in order.
    Returns keys that took the first step; steps not reached are null. Each
    step is one minimum per key, combined before the shuffle, so no key's rows
    are ever ordered.
    """
    keys, reached, last = _names(keys), None, None
    for name, condition in steps.items():
        rows = df.filter(condition).select(*keys, col_of(ts).alias("_ft_at")).distinct()
        if reached is not None:
            rows = rows.join(reached.select(*keys, F.col(last).alias("_ft_after")), keys).filter("_ft_at > _ft_after")
        found = rows.groupBy(*keys).agg(F.min("_ft_at").alias(name))
        reached, last = found if reached is None else reached.join(found, keys, "left"), name
    return reached


def round_robin(df: DataFrame, keys, order, n: int = 2, base: int = 0,
                slot_col: str = "slot", bucket=None) -> DataFrame:
    """Deal each key's rows to ``n`` slots in turn, starting at ``base``.

    With ``bucket`` (see ``row_numbers``) a large key is spread over tasks.
    """
    if bucket is None:
        numbered = df.withColumn("_rr", F.row_number().over(_window(keys, order)))
    else:
        numbered = row_numbers(df, keys, order, bucket, "_rr")
    return numbered.withColumn(slot_col, ((F.col("_rr") - 1) % n + base).cast("long")).drop("_rr")


def ordered_steps(df: DataFrame, keys, order, step_index, n_steps: int,
                  seq_col: str = "_os_seq", index_col: str = "step_index") -> DataFrame:
    """Accept step ``i`` at its earliest row after the row accepted for ``i - 1``.

    ``step_index`` is a column giving each row's step (0 .. n_steps - 1, or
    null for rows that are no step). Rows before their step's turn and repeats
    are ignored. Returns one row per accepted step, with ``index_col``.

    Implemented as ``n_steps`` chained whole-partition ``min`` windows over the
    same partitioning: one shuffle, one sort, no Python.
    """
    whole = _window(keys)
    out = (df.withColumn(index_col, col_of(step_index).cast("long"))
             .withColumn(seq_col, F.row_number().over(_window(keys, order))))
    prev = None
    accepted = []
    for s in range(n_steps):
        cond = F.col(index_col) == s
        if prev is not None:
            cond = cond & (F.col(seq_col) > F.col(prev))
        name = f"_os_at{s}"
        out = out.withColumn(name, F.min(F.when(cond, F.col(seq_col))).over(whole))
        accepted.append(name)
        prev = name
    at_step = F.try_element_at(F.array(*[F.col(a) for a in accepted]), (F.col(index_col) + 1).cast("int"))
    keep = (F.col(index_col).between(0, n_steps - 1)) & (F.col(seq_col) == at_step)
    out = out.filter(keep).drop(*accepted)
    if seq_col == "_os_seq":
        out = out.drop(seq_col)
    return out


def coverage_completion(df: DataFrame, keys, order, item, target,
                        count_col: str | None = None) -> DataFrame:
    """Return the row at which a key first has seen ``target`` distinct items.

    Null items never count. Keys that never reach ``target`` give no row.
    ``target`` may be a number or a column that is constant within a key.
    ``count_col`` adds how many rows of the key lie up to and including it.
    """
    keys = _names(keys)
    item_c = col_of(item)
    base = df.withColumn("_cc_item", item_c)
    if count_col:
        base = base.withColumn(count_col, F.row_number().over(_window(keys, order)).cast("long"))
    firsts = first_write_wins(base.filter(F.col("_cc_item").isNotNull()),
                              keys + ["_cc_item"], order)
    nth = F.row_number().over(_window(keys, order))
    return (firsts.withColumn("_cc_n", nth)
                  .filter(F.col("_cc_n") == lit_or_col(target))
                  .drop("_cc_n", "_cc_item"))


def episode_summary(df: DataFrame, keys, order, ts, success, failure,
                    max_steps: int | Column | None = None) -> DataFrame:
    """One row per key: outcome, steps, started, ended and elapsed seconds.

    Rows count up to the first terminal row. On one row failure beats success,
    which beats ``exhausted`` (the row numbered ``max_steps``); a key with no
    terminal row is ``open`` and measured to its last row. ``elapsed_s`` is
    floored whole seconds between the smallest and largest non-null ``ts``.
    """
    keys = _names(keys)
    w = _window(keys, order)
    step = F.row_number().over(w)
    fail_c, succ_c = _flag(failure), _flag(success)
    out = df.withColumn("_es_step", step)
    label = F.when(fail_c, "failure").when(succ_c, "success")
    if max_steps is not None:
        label = label.when(F.col("_es_step") == lit_or_col(max_steps), "exhausted")
    out = out.withColumn("_es_label", label)
    out = take_until(out, keys, order, F.col("_es_label").isNotNull())
    return (out.groupBy(*keys).agg(
                F.coalesce(F.max("_es_label"), F.lit("open")).alias("outcome"),
                F.count(F.lit(1)).alias("steps"),
                F.min(col_of(ts)).alias("started"),
                F.max(col_of(ts)).alias("ended"))
               .withColumn("elapsed_s", seconds_between("started", "ended")))


# --- capped toggle ------------------------------------------------------------

ON, OFF, REJECTED = "on", "off", "rejected"


class CappedToggleState:
    """The quota fold: a row turns its item off if active, else on below the cap.

    Kept as a small class so the batch operator and its streaming form apply
    exactly the same transition.
    """

    __slots__ = ("active", "cap")

    def __init__(self, cap: int, active=None):
        self.cap = int(cap)
        self.active = set(active or ())

    def apply(self, item):
        if item in self.active:
            self.active.discard(item)
            action = OFF
        elif len(self.active) < self.cap:
            self.active.add(item)
            action = ON
        else:
            action = REJECTED
        return action, len(self.active)


def capped_toggle(df: DataFrame, keys, order, item, cap,
                  item_col: str = "_ct_item") -> DataFrame:
    """Switch items on and off under a per-key quota of ``cap`` active items.

    Each row turns its item ``off`` if active, else ``on`` if fewer than
    ``cap`` are active, else is ``rejected``. Adds ``action``, ``active_count``
    (after the row) and ``remaining`` (``cap - active_count``). Rows with a null
    item are dropped. ``keys`` and ``order`` are column names; ``cap`` is a
    number or a column constant within a key.

    The fold is not associative, so it runs in Python: rows are shuffled once
    by ``keys``, sorted by ``keys + order`` within each partition, and folded
    by ``mapInArrow`` one batch at a time, resetting the state when the key
    changes; all other columns pass through untouched. Memory is one key's active set (at most ``cap`` items) and
    the per-row cost carries no per-group pandas overhead.
    """
    keys = _names(keys)
    order = _names(order)
    prepared = (df.withColumn(item_col, col_of(item))
                  .filter(F.col(item_col).isNotNull())
                  .withColumn("_ct_cap", lit_or_col(cap).cast("long")))
    ordered = prepared.repartition(*keys).sortWithinPartitions(*keys, *order)
    kept = [f for f in prepared.schema.fields if f.name not in (item_col, "_ct_cap")]
    out_schema = T.StructType(kept + [
        T.StructField("action", T.StringType()), T.StructField("active_count", T.LongType()),
        T.StructField("remaining", T.LongType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        for batch in batches:
            acts, counts, remaining = [], [], []
            of_key = zip(*[batch.column(k).to_pylist() for k in keys])
            for key, it, cap_v in zip(of_key, batch.column(item_col).to_pylist(),
                                      batch.column("_ct_cap").to_pylist()):
                if key != current:
                    current, state = key, CappedToggleState(cap_v)
                a, c = state.apply(it)
                acts.append(a)
                counts.append(c)
                remaining.append(state.cap - c)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [pa.array(acts, pa.string()), pa.array(counts, pa.int64()), pa.array(remaining, pa.int64())],
                names=out_schema.fieldNames())

    return ordered.mapInArrow(fold, out_schema)


def flag_streaks(df: DataFrame, keys, order, flag, min_len: int, bucket,
                 start_cols=()) -> DataFrame:
    """Maximal runs of consecutive rows (per key, in ``order``) where ``flag`` holds.

    Returns ``(keys, length, start)`` for runs of at least ``min_len`` rows;
    ``start`` is a struct of ``order`` and ``start_cols`` of the run's first
    row. A null flag ends a run like false.

    ``bucket`` is a column that never decreases along ``order`` (for example
    the hour of a timestamp leading the order). Runs are found inside
    ``(keys, bucket)`` partitions, so one huge key is spread over its buckets;
    runs that cross bucket edges are stitched on a per-bucket summary (one row
    per key and bucket), which is all that is ever ordered per key.
    """
    keys, order = _names(keys), _names(order)
    start = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in start_cols])
    rows = (df.withColumn("_fs_on", _flag(flag)).withColumn("_fs_b", col_of(bucket))
              .withColumn("_fs_start", start))
    in_bucket = Window.partitionBy(*keys, "_fs_b").orderBy(*order)
    rows = rows.withColumn("_fs_breaks", F.count_if(~F.col("_fs_on")).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (rows.filter(F.col("_fs_on"))
                .groupBy(*keys, "_fs_b", "_fs_breaks")
                .agg(F.count(F.lit(1)).alias("length"), F.min("_fs_start").alias("start")))
    per_bucket = rows.groupBy(*keys, "_fs_b").agg(
        F.count_if(~F.col("_fs_on")).alias("_fs_nb"), F.min("_fs_start").alias("_fs_first"))
    runs = runs.join(per_bucket, keys + ["_fs_b"])
    lead = F.col("_fs_breaks") == 0
    trail = F.col("_fs_breaks") == F.col("_fs_nb")
    inner = runs.filter(~lead & ~trail & (F.col("length") >= min_len))
    # Stitch runs touching bucket edges: chain c collects the trailing run of the
    # c-th bucket that has a break, every all-true bucket after it and the leading
    # run of the next bucket with a break.
    edges = per_bucket.withColumn("_fs_chain", F.count_if(F.col("_fs_nb") > 0).over(
        Window.partitionBy(*keys).orderBy("_fs_b").rowsBetween(Window.unboundedPreceding, -1)))
    edge_runs = runs.filter(lead | trail).join(edges.select(*keys, "_fs_b", "_fs_chain"),
                                               keys + ["_fs_b"])
    chain = F.when(trail & (F.col("_fs_nb") > 0), F.col("_fs_chain") + 1).otherwise(F.col("_fs_chain"))
    stitched = (edge_runs.withColumn("_fs_c", chain)
                         .groupBy(*keys, "_fs_c")
                         .agg(F.sum("length").alias("length"), F.min("start").alias("start")))
    return (inner.select(*keys, "length", "start")
                 .unionByName(stitched.filter(F.col("length") >= min_len).select(*keys, "length", "start")))

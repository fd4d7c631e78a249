"""Event-time stateful operators on streams, with Python state per key.

The operators share ``event_time_fold``: each key keeps a small Python state and the rows not yet final. A row is final once the watermark (largest
event time seen minus ``delay``) passes it; final rows are applied in
``order`` (which starts with the event time), so disorder within ``delay``
does not change the result. Rows arriving behind the watermark are dropped by
Spark. An event-time timeout wakes a key whose pending rows become final
while it receives nothing new. A finite input needs a last row far in the
future to move the watermark past the real data.

State grows with the number of keys (and, for ``stream_first_run``, with the
cells of a grid), so these suit many bounded keys.
"""

from __future__ import annotations

import pickle
from typing import Any, Callable, Iterator, Tuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridseq.functions.columns import utc_instant
from gridseq.functions.shipping import ship_with_tasks
from gridseq.operators.sequence import CappedToggleState

ship_with_tasks(__name__)

STATE_SCHEMA = T.StructType([
    T.StructField("state", T.BinaryType()), T.StructField("pending", T.BinaryType())])

EXACT_LONG = T.DecimalType(20, 0)


def _exact_longs(prepared: DataFrame, source: T.StructType,
                 out_schema: T.StructType) -> tuple[DataFrame, T.StructType]:
    """Turn the source's BIGINT columns into decimals, in the rows and in the output schema."""
    wide = {f.name for f in source.fields if f.dataType == T.LongType()}
    return (prepared.withColumns({name: F.col(name).cast(EXACT_LONG) for name in wide}),
            T.StructType([T.StructField(f.name, EXACT_LONG if f.name in wide else f.dataType)
                          for f in out_schema.fields]))


def _cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def event_time_fold(sdf: DataFrame, keys, order, ts: str, delay: str,
                    prepare: dict[str, Column], init: Callable[[pd.Series], Any],
                    apply: Callable[[Any, pd.DataFrame], tuple[Any, pd.DataFrame | None]],
                    out_schema: T.StructType) -> DataFrame:
    """Fold each key's rows in event-time order, emitting rows as they become final.

    ``prepare`` adds helper columns; ``init(first_ready_row)`` builds a key's
    state and ``apply(state, ready_rows)`` returns the new state and the rows
    to emit (or None). Rows without an event time have nothing to wait for and
    are folded as soon as they arrive. BIGINT columns reach ``apply`` as
    decimals: pandas would turn one with nulls into floats and alter large ids.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    event = utc_instant(ts) if dict(sdf.dtypes)[ts] == "timestamp_ntz" else F.col(ts)
    prepared = sdf
    for name, column in prepare.items():
        prepared = prepared.withColumn(name, column)
    prepared = (prepared.withColumn("_ef_event", event)
                        .withColumn("_ef_ms", F.unix_millis(F.col("_ef_event")))
                        .withWatermark("_ef_event", delay))
    prepared, folded_schema = _exact_longs(prepared, sdf.schema, out_schema)

    def step(key: Tuple[Any, ...], pdfs: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        folded, pending = None, None
        if state.exists:
            folded, pending = (pickle.loads(v) for v in state.get)
        frames = [p for p in pdfs if not p.empty]
        if pending is not None:
            frames.insert(0, pending)
        rest = None
        if frames:
            rows = pd.concat(frames, ignore_index=True)
            watermark = state.getCurrentWatermarkMs()
            waits = rows["_ef_ms"] > watermark
            ready = rows[~waits].sort_values(order, kind="stable")
            rest = rows[waits]
            if not ready.empty:
                if folded is None:
                    folded = init(ready.iloc[0])
                folded, out = apply(folded, ready)
                if out is not None and not out.empty:
                    yield out
            rest = None if rest.empty else rest
        # cloudpickle, because the state classes travel with the task by value.
        state.update((cloudpickle.dumps(folded), cloudpickle.dumps(rest)))
        if rest is not None:
            state.setTimeoutTimestamp(int(rest["_ef_ms"].min()) + 1)

    folded_rows = prepared.groupBy(*keys).applyInPandasWithState(
        step, folded_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return _cast_to(folded_rows, out_schema)


# --- quota ---------------------------------------------------------------------


def stream_capped_toggle(sdf: DataFrame, keys, order, ts: str, item: Column, cap: Column,
                         delay: str) -> DataFrame:
    """Streaming ``capped_toggle``: each final row turns its item on, off or is rejected.

    Emits the row with ``action``, ``active_count`` and ``remaining``; rows
    with a null item are dropped. ``cap`` is constant within a key.
    """
    names = [f.name for f in sdf.schema.fields]
    out_schema = T.StructType(list(sdf.schema.fields) + [
        T.StructField("action", T.StringType()), T.StructField("active_count", T.LongType()),
        T.StructField("remaining", T.LongType())])

    def apply(quota: CappedToggleState, ready: pd.DataFrame):
        acts, counts = [], []
        for it in ready["_ct_item"].tolist():
            a, c = quota.apply(it)
            acts.append(a)
            counts.append(c)
        return quota, ready[names].assign(action=acts, active_count=counts,
                                           remaining=[quota.cap - c for c in counts])

    return event_time_fold(
        sdf.filter(item.isNotNull()), keys, order, ts, delay,
        {"_ct_item": item.cast("string"), "_ct_cap": cap.cast("long")},
        lambda row: CappedToggleState(int(row["_ct_cap"])), apply, out_schema)


# --- episodes --------------------------------------------------------------------


class EpisodeState:
    """Counters of the open episode of one key."""

    def __init__(self):
        self.episode, self.steps, self.done = 0, 0, False
        self.started = self.ended = None


def _summary_row(key_vals: dict, ep: EpisodeState, outcome: str) -> dict:
    elapsed = None
    if ep.started is not None and ep.ended is not None:
        elapsed = int((ep.ended - ep.started) // pd.Timedelta(seconds=1))
    return {**key_vals, "episode": ep.episode, "outcome": outcome, "steps": ep.steps,
            "started": ep.started, "ended": ep.ended, "elapsed_s": elapsed}


def stream_episodes(sdf: DataFrame, keys, order, ts: str, reset: Column, success: Column,
                    failure: Column, max_steps: int | None, delay: str) -> DataFrame:
    """Streaming ``split_on_reset`` then ``episode_summary``.

    Emits an episode's summary when it ends (failure beats success beats
    ``exhausted`` at ``max_steps``), or with outcome ``open`` when a reset
    cuts it short; rows after the end are ignored until the next reset, and an
    episode with no steps emits nothing. ``episode`` counts from 0 per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = {f.name: f for f in sdf.schema.fields}
    out_schema = T.StructType([fields[k] for k in keys] + [
        T.StructField("episode", T.LongType()), T.StructField("outcome", T.StringType()),
        T.StructField("steps", T.LongType()), T.StructField("started", T.TimestampNTZType()),
        T.StructField("ended", T.TimestampNTZType()), T.StructField("elapsed_s", T.LongType())])
    flag = lambda c: F.coalesce(c, F.lit(False))

    def apply(ep: EpisodeState, ready: pd.DataFrame):
        out = []
        key_vals = {k: ready[k].iloc[0] for k in keys}
        for r, s, f, t in zip(ready["_ep_reset"], ready["_ep_ok"], ready["_ep_fail"], ready[ts]):
            if r:
                if ep.steps > 0 and not ep.done:
                    out.append(_summary_row(key_vals, ep, "open"))
                nxt = EpisodeState()
                nxt.episode = ep.episode + 1
                ep = nxt
                continue
            if ep.done:
                continue
            ep.steps += 1
            if not pd.isna(t):
                ep.started = t if ep.started is None else min(ep.started, t)
                ep.ended = t if ep.ended is None else max(ep.ended, t)
            label = ("failure" if f else "success" if s else
                     "exhausted" if max_steps is not None and ep.steps == max_steps else None)
            if label:
                out.append(_summary_row(key_vals, ep, label))
                ep.done = True
        return ep, (pd.DataFrame(out, columns=out_schema.fieldNames()) if out else None)

    return event_time_fold(
        sdf, keys, order, ts, delay,
        {"_ep_reset": flag(reset), "_ep_ok": flag(success), "_ep_fail": flag(failure)},
        lambda row: EpisodeState(), apply, out_schema)


# --- first run on a grid -------------------------------------------------------------


class GridState:
    """Occupied cells of one grid, and whether its alert was raised."""

    def __init__(self):
        self.cells: dict[tuple[int, int], Any] = {}
        self.done = False

    def longest_through(self, r: int, c: int, v) -> int:
        best = 0
        for dr, dc in ((0, 1), (1, 0), (1, 1), (1, -1)):
            n = 1
            for sign in (1, -1):
                rr, cc = r + sign * dr, c + sign * dc
                while self.cells.get((rr, cc), object()) == v:
                    n += 1
                    rr, cc = rr + sign * dr, cc + sign * dc
            best = max(best, n)
        return best


def stream_first_run(sdf: DataFrame, keys, order, ts: str, value: str, k: int,
                     delay: str) -> DataFrame:
    """One alert per grid when a run of ``k`` equal values first completes.

    Input rows are raw cell writes (``row``, ``col``, ``value``); the first
    write of a cell wins. The alert carries the completing row; later writes
    to the grid change nothing (the state keeps a done flag).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    names = [f.name for f in sdf.schema.fields]
    out_schema = T.StructType(list(sdf.schema.fields))

    def apply(grid: GridState, ready: pd.DataFrame):
        if grid.done:
            return grid, None
        for i, (r, c, v) in enumerate(zip(ready["row"], ready["col"], ready[value])):
            if pd.isna(r) or pd.isna(c) or pd.isna(v) or (int(r), int(c)) in grid.cells:
                continue
            cell = (int(r), int(c))
            grid.cells[cell] = v
            if grid.longest_through(cell[0], cell[1], v) >= k:
                grid.done = True
                grid.cells = {}
                return grid, ready.iloc[[i]][names]
        return grid, None

    return event_time_fold(sdf, keys, order, ts, delay, {}, lambda row: GridState(), apply,
                           out_schema)

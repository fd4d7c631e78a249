"""Stateful stream operators that apply each key's numbered rows without gaps.

Clients number their rows, so the right order is known whatever order the rows
arrive in. A row is applied once all rows with smaller numbers have been; rows
behind a gap wait in the key's list in the state store. What is emitted
therefore never changes. All state lives in Spark's state store, typed and
per key, so a micro-batch costs what its own rows cost, not what was seen
before.

A gap that never fills would hold rows back for ever. ``patience`` ends the
wait once the stream's event time is that far past a key's last row, and then
forgets the key. Without it, rows wait until the input is closed by a row
dated ``CLOSED`` or later.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from gridseq.functions.columns import utc_instant
from gridseq.functions.shipping import ship_with_tasks
from gridseq.operators.sequence import CappedToggleState
from gridseq.streaming.stateful import GridState

CLOSED = dt.datetime(9000, 1, 1)
CLOSED_MS = int(CLOSED.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which these operators need."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def timed(sdf: DataFrame, ts: str, delay: str = "0 seconds") -> DataFrame:
    """The stream with its watermark moving by ``ts`` and that time in ``_at``, in microseconds.

    The watermarked column itself is dropped: rows then count however late they
    are. Call it on the rows as read, so that rows a later join drops still
    move the time on.
    """
    event = utc_instant(ts) if dict(sdf.dtypes)[ts] == "timestamp_ntz" else F.col(ts)
    return (sdf.withColumn("_event", event).withWatermark("_event", delay)
            .withColumn("_at", F.unix_micros("_event")).drop("_event"))


class Rule:
    """What happens to a key's rows once it is their turn; subclasses hold the state variables."""

    def init(self, handle) -> None:
        """Declare the state variables."""

    def load(self, key: tuple) -> None:
        """Read the key's state."""

    def apply(self, row: Row) -> Iterator[tuple]:
        """Take the next row; yield the rows to emit."""

    def save(self) -> None:
        """Write the key's state back."""

    def clear(self) -> None:
        """Forget the key."""


class InSequence(StatefulProcessor):
    def __init__(self, rule: Rule, schema: T.StructType, emitted: list[str], number: str, tie: str,
                 patience_ms: int | None):
        self.rule, self.schema, self.emitted = rule, schema, emitted
        self.at = [schema.fieldNames().index(name) for name in (number, tie, "_at")]
        self.patience_ms = patience_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.progress = handle.getValueState("progress", "next long, timer long, waits boolean")
        self.waiting = handle.getListState("waiting", self.schema)
        self.rule.init(handle)

    def _applied(self, key: tuple, rows: list) -> Iterator[Row]:
        if rows:
            out = Row(*self.emitted)
            self.rule.load(key)
            for row in rows:
                for found in self.rule.apply(row):
                    yield out(*found)
            self.rule.save()

    def _stored(self) -> list:
        make = Row(*self.schema.fieldNames())
        return [make(*row) for row in self.waiting.get()]

    def _first_copies(self, rows: list) -> dict:
        """The rows by their place; of several copies, the one with the earliest time."""
        number, tie, at = self.at
        return {(row[number], row[tie]): row for row in sorted(rows, key=lambda r: r[at] or 0, reverse=True)}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        number, tie, at = self.at
        next_, timer, waits = self.progress.get() or (1, None, False)
        rows = [row for row in rows if row[number] is not None and row[number] >= next_]
        if not rows:
            return
        latest = max(row[at] or 0 for row in rows) // 1000
        if waits and any(row[number] == next_ for row in rows):
            rows += self._stored()
            self.waiting.clear()
            waits = False
        new = self._first_copies(rows)
        ready, upto = [], next_ - 1
        for place in sorted(new):
            if place[0] > upto + 1:
                break
            upto = place[0]
            ready.append(new.pop(place))
        if new:
            self.waiting.appendList([tuple(row) for row in new.values()])
            waits = True
        due = latest + self.patience_ms if self.patience_ms is not None else CLOSED_MS if waits else None
        if timer is not None and due is not None and self.patience_ms is not None:
            due = max(due, timer)
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        self.progress.update((upto + 1, due, waits))
        yield from self._applied(key, ready)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """Apply what still waits, without its missing predecessors."""
        rows = self._first_copies(self._stored())
        yield from self._applied(key, [rows[place] for place in sorted(rows)])
        self.waiting.clear()
        if self.patience_ms is None:
            self.progress.update((max(rows)[0] + 1, None, False))
        else:
            self.progress.clear()
            self.rule.clear()

    def close(self) -> None:
        pass


def fold_in_sequence(sdf: DataFrame, keys, number: str, tie: str, rule: Rule, schema: T.StructType,
                     patience: str | None = None) -> DataFrame:
    """Apply ``rule`` to each key's rows in the order of ``number``, which counts from 1, then ``tie``.

    Of copies that arrive together the earliest by event time counts. A row
    whose number was applied in an earlier micro-batch is a copy and is
    ignored, as are rows without a number. The stream comes from
    :func:`timed`. Emits rows of ``schema``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    wait = None if patience is None else int(pd.Timedelta(patience).total_seconds() * 1000)
    # Spark hands a key's rows over with the key's columns first.
    columns = T.StructType([sdf.schema[n] for n in [*keys, *(c for c in sdf.columns if c not in keys)]])
    processor = InSequence(rule, columns, schema.fieldNames(), number, tie, wait)
    return sdf.select(*columns.fieldNames()).groupBy(*keys).transformWithState(processor, schema, "Append", "EventTime")


# --- quota ---------------------------------------------------------------------


class Toggle(Rule):
    def __init__(self, passed: list[str]):
        self.passed = passed

    def init(self, handle) -> None:
        self.state = handle.getValueState("active", "episode long, items array<string>")

    def load(self, key: tuple) -> None:
        self.episode, items = self.state.get() or (0, [])
        self.quota = CappedToggleState(0, items)

    def apply(self, row: Row) -> Iterator[tuple]:
        if row._item is not None:
            self.quota.cap = row._cap
            action, active = self.quota.apply(row._item)
            yield (*(row[name] for name in self.passed), self.episode, action, active, row._cap - active)
        if row._reset:
            self.episode, self.quota = self.episode + 1, CappedToggleState(0)

    def save(self) -> None:
        self.state.update((self.episode, sorted(self.quota.active)))

    def clear(self) -> None:
        self.state.clear()


def toggles_in_sequence(sdf: DataFrame, keys, number: str, tie: str, item: Column, cap: Column,
                        reset: Column, passed: list[str], patience: str | None = None) -> DataFrame:
    """Turn each row's item on or off under a quota, as ``capped_toggle`` does, as rows arrive.

    A ``reset`` row ends the episode and turns everything off. Emits the
    ``passed`` columns of rows with an item, with ``episode`` (resets before
    the row), ``action``, ``active_count`` and ``remaining``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = sdf.select(*dict.fromkeys([*keys, number, tie, "_at", *passed]), item.cast("string").alias("_item"),
                      cap.cast("long").alias("_cap"), F.coalesce(reset, F.lit(False)).alias("_reset"))
    schema = T.StructType([sdf.schema[name] for name in passed])
    for name, kind in (("episode", T.LongType()), ("action", T.StringType()),
                       ("active_count", T.LongType()), ("remaining", T.LongType())):
        schema = schema.add(name, kind)
    return fold_in_sequence(rows, keys, number, tie, Toggle(passed), schema, patience)


# --- episodes --------------------------------------------------------------------


class Episodes(Rule):
    """Keeps the open episode's attributes, plain values all, as one state value."""

    def __init__(self, kind: type):
        self.kind = kind

    def init(self, handle) -> None:
        self.state = handle.getValueState("episode", "number long, ended boolean, attributes binary")

    def load(self, key: tuple) -> None:
        self.key = tuple(key)
        self.number, self.ended, attributes = self.state.get() or (0, False, None)
        self.fold = None
        if attributes is not None:
            self.fold = self.kind.__new__(self.kind)
            vars(self.fold).update(pickle.loads(bytes(attributes)))

    def apply(self, row: Row) -> Iterator[tuple]:
        if row._reset:
            if self.fold is not None:
                yield (*self.key, self.number, *self.fold.summary())
            self.number, self.ended, self.fold = self.number + 1, False, None
        elif not self.ended:
            self.fold = self.fold or self.kind.begin(self.number, row)
            self.ended = self.fold is None or self.fold.step(row)
            if self.ended:
                if self.fold is not None:
                    yield (*self.key, self.number, *self.fold.summary())
                self.fold = None

    def save(self) -> None:
        self.state.update((self.number, self.ended, None if self.fold is None else pickle.dumps(vars(self.fold))))

    def clear(self) -> None:
        self.state.clear()


def episodes_in_sequence(sdf: DataFrame, keys, number: str, tie: str, reset: Column, kind: type,
                         summary: T.StructType, patience: str | None = None) -> DataFrame:
    """Summarise each episode of a key the moment it ends, or when a ``reset`` row cuts it short.

    ``kind`` is the class of an episode. ``kind.begin(episode, row)`` makes one
    from its first row, or returns None to skip it; ``step(row)`` tells whether
    the row, its first one included, ends it; ``summary()`` gives the values of
    the ``summary`` columns. Rows between the end and the next reset change
    nothing. Emits the keys, ``episode`` (from 0) and the summary.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    schema = T.StructType([sdf.schema[k] for k in keys]).add("episode", T.LongType())
    rows = sdf.withColumn("_reset", F.coalesce(reset, F.lit(False)))
    return fold_in_sequence(rows, keys, number, tie, Episodes(kind),
                            T.StructType(schema.fields + summary.fields), patience)


# --- first run on a grid -------------------------------------------------------------


class FirstRun(Rule):
    """The grid is a map in the state store: a placed piece writes one cell."""

    def __init__(self, place: Callable[[dict, Row], object | None], passed: list[str]):
        self.place, self.passed = place, passed

    def init(self, handle) -> None:
        self.state = handle.getValueState("round", "episode long, done boolean")
        self.cells = handle.getMapState("cells", "row long, col long", "value long")

    def load(self, key: tuple) -> None:
        self.episode, self.done = self.state.get() or (0, False)
        self.grid = GridState()
        if not self.done:
            self.grid.cells = {tuple(cell): value[0] for cell, value in self.cells.iterator()}
        self.stored = set(self.grid.cells)

    def apply(self, row: Row) -> Iterator[tuple]:
        if row._reset:
            self.episode, self.done, self.grid.cells = self.episode + 1, False, {}
        elif not self.done and (value := self.place(self.grid.cells, row)) is not None:
            cell = (row.row, row.col)
            self.grid.cells[cell] = value
            if self.grid.longest_through(*cell, value) >= row._k:
                self.done, self.grid.cells = True, {}
                yield (*(row[name] for name in self.passed), self.episode, value)

    def save(self) -> None:
        if not self.stored <= set(self.grid.cells):
            self.cells.clear()
            self.stored = set()
        for cell in self.grid.cells.keys() - self.stored:
            self.cells.updateValue(cell, (self.grid.cells[cell],))
        self.state.update((self.episode, self.done))

    def clear(self) -> None:
        self.state.clear()
        self.cells.clear()


def first_run_in_sequence(sdf: DataFrame, keys, number: str, tie: str, reset: Column, k: Column,
                          place: Callable[[dict, Row], object | None], passed: list[str],
                          patience: str | None = None) -> DataFrame:
    """Emit, once per episode of a grid, the row that completes a run of ``k`` equal values.

    ``place(cells, row)`` decides which value a row puts on its ``row`` and
    ``col``, given the values placed before, or None if it places nothing. A
    ``reset`` row clears the grid. Emits the ``passed`` columns of the
    completing row, ``episode`` (from 0) and ``value``.
    """
    rows = sdf.withColumns({"_reset": F.coalesce(reset, F.lit(False)), "_k": k.cast("long")})
    schema = T.StructType([sdf.schema[name] for name in passed]).add("episode", T.LongType()).add(
        "value", T.LongType())
    return fold_in_sequence(rows, keys, number, tie, FirstRun(place, passed), schema, patience)


# --- everything a key has received -------------------------------------------------


def with_history(sdf: DataFrame, keys) -> DataFrame:
    """For every key with new rows, all its rows so far, marked by ``is_new``.

    Serves results that a late row can change at any place. The state is every
    row received, one list per key, and only keys with new rows are read. No
    row passes through Python. Start the query in update mode.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in sdf.columns if c not in keys]
    # Within a micro-batch the current time is one value, also when it is run again.
    kept = (sdf.withColumn("_arrived", F.current_timestamp()).groupBy(*keys)
            .agg(F.collect_list(F.struct(*columns, "_arrived")).alias("_rows")))
    return (kept.select(*keys, F.inline("_rows"))
            .select(*keys, *columns, (F.col("_arrived") == F.current_timestamp()).alias("is_new")))


# --- distinct items per key --------------------------------------------------------


def new_items(sdf: DataFrame, key: str, item: str) -> DataFrame:
    """How many items (BIGINT) a micro-batch adds to each key, and whether the key is new (1 or 0).

    Sums of both over all output are the exact distinct counts, however often
    items are repeated. The state is the items of each key with the time of
    their arrival; Spark gathers a key's items before the shuffle, so no task
    sorts single rows. Start the query in update mode.
    """
    # Within a micro-batch the current time is one value, also when it is run again.
    kept = (sdf.filter(F.col(item).isNotNull())
            .select(F.col(key).alias("key"), F.col(item).alias("item"), F.current_timestamp().alias("at"))
            .groupBy("key").agg(F.collect_set(F.struct("item", "at")).alias("_items"))
            .withColumn("_now", F.current_timestamp()))
    before = F.filter("_items", lambda i: i["at"] != F.col("_now"))["item"]
    new = F.array_except(F.filter("_items", lambda i: i["at"] == F.col("_now"))["item"], before)
    return kept.select("key", F.size(new).cast("long").alias("new_items"),
                       (F.size(before) == 0).cast("long").alias("new_keys"))


# --- first row per key -----------------------------------------------------------


class FirstSeen(StatefulProcessor):
    """One time per key, forgotten when the watermark has left it behind."""

    def __init__(self, span: int):
        self.span = span

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.last.get()
        last = stored and stored[0]
        for row in sorted(rows, key=lambda r: r["_at"]):
            if last is None or abs(row["_at"] - last) > self.span:
                last = max(row["_at"], last or row["_at"])
                yield row
        if stored != (last,):
            if stored:
                self.handle.deleteTimer(self._due(stored[0]))
            self.last.update((last,))
            self.handle.registerTimer(self._due(last))

    def _due(self, at: int) -> int:
        return (at + self.span) // 1000 + 1

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.last.clear()
        return iter(())

    def close(self) -> None:
        pass


def stream_first_seen(sdf: DataFrame, keys, ts: str, delay: str) -> DataFrame:
    """Emit a key's row unless one emitted before lies within ``delay`` of it.

    ``ts`` is the event time (TIMESTAMP, or TIMESTAMP_NTZ read as UTC). A
    micro-batch is taken in ``ts`` order, whatever the order of its files, and
    copies further apart than ``delay`` are emitted again. Rows without a time
    cannot be placed and are left out. The state is one time per key and leaves
    once the watermark is ``delay`` past it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = timed(sdf, ts, delay).filter(F.col("_at").isNotNull())
    span = int(pd.Timedelta(delay).total_seconds() * 1_000_000)
    return (rows.groupBy(*keys).transformWithState(FirstSeen(span), rows.schema, "Append", "EventTime")
            .select(*sdf.columns))


ship_with_tasks(__name__)

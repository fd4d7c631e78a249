"""Minesweeper: mine layouts, the round replay and everything derived from it.

Layouts arrive as nested boolean arrays, one row per upload. The layout that
was played is the round's earliest upload (ties to the smaller id); it is
valid when it has the board's shape, no null cell and exactly ``mines_num``
mines. Rounds without a valid played layout are left out of every replay.

The replay (reveals blocked by flags, flags blocked by reveals, flags capped
at ``mines_num``, the round ending on a mine or on the last safe reveal) is a
non-associative fold, so it runs in Python: the clean clicks keep their
partitioning by game, are sorted by round, and are folded by ``mapInArrow`` one
batch at a time. A round's memory is its board (at most ``height x width``
cells), never its click count, and there is no per-round pandas overhead.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseq.functions.columns import share
from gridseq.functions.frames import attach
from gridseq.operators.audit import reconcile_flags
from gridseq.operators.grid import explode_grid, grid_cells, neighbor_count
from gridseq.operators.sequence import capped_toggle, coverage_completion, take_until
from gridseq.plans.clicks import CLEAN_CLICKS_SQL, GAME_ORDER, clean_clicks, known_games, on_board
from gridseq.session import materialize
from gridseq.sources.tables import Tables, job
from gridseq.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

ROUND = ["game_id", "round"]
MINESWEEPER = ("minesweeper",)


# --- layouts -----------------------------------------------------------------


def _layout_checks(mines, height, width, mines_num):
    shape_ok = F.coalesce(
        (F.size(mines) == height)
        & F.forall(mines, lambda r: F.coalesce(
            (F.size(r) == width) & F.forall(r, lambda x: x.isNotNull()), F.lit(False))),
        F.lit(False))
    mine_count = F.aggregate(F.flatten(mines), F.lit(0).cast("long"),
                             lambda acc, x: acc + F.when(x, 1).otherwise(0))
    return shape_ok, mine_count


def layout_choices(t: Tables) -> DataFrame:
    """Per Minesweeper round with a layout: the played upload and its checks."""
    games = known_games(t, variants=MINESWEEPER).select(
        "game_id", "board_id", "height", "width", "mines_num")
    lay = t.mine_layouts.join(games, "game_id")
    w_ord = Window.partitionBy(*ROUND).orderBy("created_ts", "layout_id")
    w_all = Window.partitionBy(*ROUND)
    lay = (lay.withColumn("_rn", F.row_number().over(w_ord))
              .withColumn("copies", F.count(F.lit(1)).over(w_all))
              .withColumn("_chosen", F.first("mines").over(w_ord)))
    lay = lay.withColumn("_conflict", F.max((~F.col("mines").eqNullSafe(F.col("_chosen")))
                                            .cast("int")).over(w_all))
    shape_ok, mine_count = _layout_checks(F.col("mines"), F.col("height"), F.col("width"),
                                          F.col("mines_num"))
    return (lay.filter(F.col("_rn") == 1)
               .withColumn("shape_ok", shape_ok)
               .withColumn("mine_count", mine_count)
               .withColumn("valid", F.col("shape_ok") & (F.col("mine_count") == F.col("mines_num")))
               .withColumn("conflicting", F.col("_conflict") == 1)
               .drop("_rn", "_chosen", "_conflict"))


@job
def validate_mine_layouts(t: Tables) -> DataFrame:
    """The played layout of every Minesweeper round, whether it is valid, and its copies."""
    return layout_choices(t).select(*ROUND, "layout_id", "created_ts", "valid", "copies",
                                    "mine_count", "conflicting")


@job
def mine_layout_quarantine(t: Tables) -> DataFrame:
    """Played layouts that fail validation, with the reason."""
    c = layout_choices(t).filter(~F.col("valid"))
    reason = F.when(~F.col("shape_ok"), "bad_shape").otherwise("wrong_mine_count")
    return c.select(*ROUND, "layout_id", "created_ts", "mines", reason.alias("reason"))


def played_layouts(t: Tables) -> DataFrame:
    """Valid played layouts with board size and ``mine_idx`` (row-major mine cells)."""
    c = layout_choices(t).filter(F.col("valid"))
    flat = F.flatten(F.col("mines"))
    idx = F.filter(F.sequence(F.lit(0).cast("long"), F.size(flat).cast("long") - 1),
                   lambda i: F.element_at(flat, (i + 1).cast("int")))
    return c.select(*ROUND, "layout_id", "board_id", "height", "width", "mines_num", "mines",
                    idx.alias("mine_idx"))


def truth_cells(t: Tables) -> DataFrame:
    """Every cell of every valid played layout with ``is_mine``."""
    p = played_layouts(t)
    cells = explode_grid(p, ROUND + ["board_id", "height", "width"], "mines", "is_mine")
    return cells


@job
def mine_layout_cells(t: Tables) -> DataFrame:
    """One row per element of every uploaded layout, repeated uploads and nulls kept."""
    return explode_grid(t.mine_layouts, ["layout_id"], "mines", "is_mine")


@job
def mine_neighbor_counts(t: Tables) -> DataFrame:
    """Mines around every safe cell of each played layout."""
    cells = truth_cells(t)
    counted = neighbor_count(cells, ROUND, F.col("is_mine"), F.col("height"), F.col("width"))
    return counted.filter(~F.col("is_mine")).select(*ROUND, "row", "col", "neighbors")


# --- the replay ----------------------------------------------------------------

KIND_OTHER, KIND_CLICK, KIND_FLAG = 0, 1, 2

REPLAY_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("round", T.LongType()),
    T.StructField("board_id", T.LongType()), T.StructField("height", T.LongType()),
    T.StructField("width", T.LongType()), T.StructField("mines_num", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("reveals", T.LongType()),
    T.StructField("flags", T.LongType()), T.StructField("end_seq", T.LongType()),
    T.StructField("elapsed_s", T.LongType()),
    T.StructField("revealed", T.ArrayType(T.LongType())),
    T.StructField("flagged", T.ArrayType(T.LongType())),
    T.StructField("mine_idx", T.ArrayType(T.LongType())),
])


class MinesweeperRound:
    """State of one round: revealed and flagged cells, outcome, clock."""

    def __init__(self, height, width, mines_num, mines):
        self.cells = int(height) * int(width)
        self.cap = int(mines_num)
        self.mines = set(int(m) for m in mines)
        self.revealed: set[int] = set()
        self.flagged: set[int] = set()
        self.outcome = "open"
        self.end_seq = None
        self.start_us = None
        self.end_us = None
        self.last_us = None
        self.seen_click = False

    def apply(self, kind, idx, seq, ts_us):
        if kind == KIND_CLICK:
            if ts_us is not None:
                self.last_us = ts_us
            if not self.seen_click:
                self.seen_click = True
                self.start_us = ts_us
            if self.outcome == "open":
                self.end_us = self.last_us
        if self.outcome != "open":
            return
        if kind == KIND_CLICK:
            if idx in self.revealed or idx in self.flagged:
                return
            self.revealed.add(idx)
            if idx in self.mines:
                self.outcome, self.end_seq = "fail", seq
            elif len(self.revealed) == self.cells - self.cap:
                self.outcome, self.end_seq = "win", seq
        elif kind == KIND_FLAG and idx not in self.revealed:
            if idx in self.flagged:
                self.flagged.discard(idx)
            elif len(self.flagged) < self.cap:
                self.flagged.add(idx)

    def elapsed_s(self):
        if self.start_us is None or self.end_us is None:
            return None
        return (self.end_us - self.start_us) // 1_000_000


def _summary(key, header, state) -> dict:
    return {
        "game_id": int(key[0]), "round": int(key[1]), "board_id": int(header["board_id"]),
        "height": int(header["height"]), "width": int(header["width"]),
        "mines_num": int(header["mines_num"]), "outcome": state.outcome,
        "reveals": len(state.revealed), "flags": len(state.flagged),
        "end_seq": state.end_seq, "elapsed_s": state.elapsed_s(),
        "revealed": sorted(state.revealed), "flagged": sorted(state.flagged),
        "mine_idx": sorted(state.mines),
    }


def _replay_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold clicks in game order, one round at a time.

    A round's first click carries its played layout; rounds without one are skipped.
    """
    current, header, state = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        out = []
        games, rounds = (batch.column(c).to_numpy(zero_copy_only=False) for c in ROUND)
        starts = np.flatnonzero((games[1:] != games[:-1]) | (rounds[1:] != rounds[:-1])) + 1
        clicks = list(zip(*(batch.column(c).to_pylist() for c in ("kind", "idx", "seq", "ts_us"))))
        for first, end in zip([0, *starts.tolist()], [*starts.tolist(), batch.num_rows]):
            key = (int(games[first]), int(rounds[first]))
            if key != current:
                if state is not None:
                    out.append(_summary(current, header, state))
                current, header, state = key, batch.column("layout")[first].as_py(), None
                if header is not None:
                    state = MinesweeperRound(header["height"], header["width"], header["mines_num"], header["mine_idx"])
            if state is not None:
                for click in clicks[first:end]:
                    if state.outcome != "open":  # later clicks change nothing
                        break
                    state.apply(*click)
        if out:
            yield _summary_batch(out)
    if state is not None:
        yield _summary_batch([_summary(current, header, state)])


def _summary_batch(rows: list) -> pa.RecordBatch:
    kinds = {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.ArrayType(T.LongType()): pa.list_(pa.int64())}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(f.name, kinds[f.dataType]) for f in REPLAY_SCHEMA]))


def minesweeper_clicks(t: Tables) -> DataFrame:
    """Non-restart clean clicks of Minesweeper games with ``kind`` and cell ``idx``."""
    c = clean_clicks(t, variants=MINESWEEPER).filter(~F.col("is_restart"))
    kind = (F.when((F.col("action") == "click") & on_board(), KIND_CLICK)
             .when((F.col("action") == "flag") & on_board(), KIND_FLAG)
             .otherwise(KIND_OTHER))
    return (c.withColumn("kind", kind)
             .withColumn("idx", F.when(F.col("kind") != KIND_OTHER,
                                       F.col("row") * F.col("width") + F.col("col"))))


def replay(t: Tables) -> DataFrame:
    """Replay every Minesweeper round that has a valid played layout.

    One row per round with a non-restart click: the REPLAY_SCHEMA columns.
    Several jobs use the result in more than one branch, so it is built once
    per ``Tables`` and written to the checkpoint folder (one small row per
    round) instead of being replayed per branch.
    """
    return t.derived("minesweeper_replay", lambda: materialize(_replay(t), keep_partitions=True))


def _replay(t: Tables) -> DataFrame:
    before = F.lag("round").over(Window.partitionBy("game_id").orderBy(*GAME_ORDER))
    clicks = minesweeper_clicks(t).select(
        *ROUND, "seq", "move_id", "kind", "idx", F.coalesce(before != F.col("round"), F.lit(True)).alias("opens"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col("ts")).alias("ts_us"))
    layouts = played_layouts(t).groupBy("game_id").agg(F.collect_list(F.struct(
        "round", "board_id", "height", "width", "mines_num", "mine_idx")).alias("layouts"))
    of_round = F.filter("layouts", lambda layout: layout["round"] == F.col("round"))
    # Clicks are in game order already, and looking up hashed layouts keeps it: Spark then leaves out this sort.
    rows = (clicks.join(layouts.hint("shuffle_hash"), "game_id")
                  .select(*ROUND, "seq", "move_id", "kind", "idx", "ts_us",
                          F.when(F.col("opens"), F.get(of_round, F.lit(0))).alias("layout"))
                  .sortWithinPartitions("game_id", *GAME_ORDER))
    return rows.mapInArrow(_replay_partitions, REPLAY_SCHEMA)


@job
def minesweeper_results(t: Tables) -> DataFrame:
    """Outcome, reveals, flags, mines left, ending seq and elapsed seconds per round."""
    return replay(t).select(*ROUND, "board_id", "outcome", "reveals", "flags",
                            (F.col("mines_num") - F.col("flags")).alias("mines_left"),
                            "end_seq", "elapsed_s")


def _round_grid(r: DataFrame) -> DataFrame:
    """Every cell of each replayed round's grid with the round's columns."""
    grid = grid_cells(r, ROUND, F.col("height"), F.col("width"), [c for c in r.columns if c not in ROUND])
    return grid.withColumn("idx", F.col("row") * F.col("width") + F.col("col"))


@job
def flag_reconciliation(t: Tables) -> DataFrame:
    """Label every cell of each round: correct, false_flag, missed or clear.

    A round's flags and mines are bounded by its board and stay in the round's
    row, so its cells are labelled where they are made: none is shuffled.
    """
    cells = _round_grid(replay(t).select(*ROUND, "height", "width", "flagged", "mine_idx"))
    return reconcile_flags(F.array_contains("flagged", F.col("idx")), F.array_contains("mine_idx", F.col("idx")),
                           ROUND + ["row", "col"], cells)


@job
def minesweeper_final_display(t: Tables) -> DataFrame:
    """Each round's final board as shown: counts, flags, wrong flags and mines."""
    r = replay(t)
    g = _round_grid(r)
    has = lambda arr: F.array_contains(F.col(arr), F.col("idx"))
    mine, flagged, revealed = has("mine_idx"), has("flagged"), has("revealed")
    out = F.col("outcome")
    status = (F.when((out == "fail") & flagged & mine, "flag")
               .when((out == "fail") & flagged, "wrong_flag")
               .when((out == "fail") & mine, "mine")
               .when((out == "win") & mine, "flag")
               .when(revealed, "revealed")
               .when(flagged, "flag")
               .otherwise("hidden"))
    cells = g.select(*ROUND, "row", "col", "height", "width", status.alias("status"),
                     mine.alias("is_mine"))
    counted = neighbor_count(cells, ROUND, F.col("is_mine"), F.col("height"), F.col("width"))
    return counted.select(*ROUND, "row", "col", "status",
                          F.when(F.col("status") == "revealed", F.col("neighbors")).alias("neighbors"))


@job
def flag_actions(t: Tables) -> DataFrame:
    """Each flag click under the round's flag quota: on, off or rejected."""
    c = minesweeper_clicks(t).filter(F.col("kind") == KIND_FLAG)
    decided = capped_toggle(c.select("move_id", *ROUND, "seq", "row", "col", "idx", "mines_num"),
                            ROUND, GAME_ORDER, F.col("idx"), F.col("mines_num"))
    return decided.select("move_id", *ROUND, "seq", "row", "col", "action", "active_count",
                          "remaining")


def _click_rows_with_truth(t: Tables) -> DataFrame:
    """On-board reveal clicks of rounds with a valid layout, with ``is_mine``."""
    c = minesweeper_clicks(t).filter(F.col("kind") == KIND_CLICK)
    p = played_layouts(t).select(*ROUND, "mine_idx").repartition("game_id")
    c = attach(c, p, ROUND, ["mine_idx"]).filter(F.col("mine_idx").isNotNull())
    return c.withColumn("is_mine", F.array_contains(F.col("mine_idx"), F.col("idx")))


@job
def clicks_until_mine(t: Tables) -> DataFrame:
    """Each round's reveal clicks up to and including the first click on a mine."""
    c = _click_rows_with_truth(t)
    kept = take_until(c, ROUND, GAME_ORDER, F.col("is_mine"))
    return kept.select("move_id", *ROUND, "seq", "row", "col", "is_mine")


@job
def minesweeper_clear_point(t: Tables) -> DataFrame:
    """The click at which a round had first touched every safe cell."""
    c = _click_rows_with_truth(t)
    target = F.col("height") * F.col("width") - F.col("mines_num")
    hit = coverage_completion(c, ROUND, GAME_ORDER, F.when(~F.col("is_mine"), F.col("idx")),
                              target, count_col="clicks")
    return hit.select(*ROUND, "move_id", "seq", "clicks")


@job
def first_click_deaths(t: Tables) -> DataFrame:
    """Per board: rounds lost on their very first reveal click."""
    c = _click_rows_with_truth(t)
    first = F.min_by(F.col("is_mine"), F.struct(*GAME_ORDER))
    per_round = c.groupBy(*ROUND, "board_id").agg(first.alias("dead"))
    return (per_round.groupBy("board_id")
                     .agg(F.count(F.lit(1)).alias("rounds"),
                          F.count_if(F.col("dead")).alias("deaths"))
                     .withColumn("share", share("deaths", "rounds")))


# --- layout structure -------------------------------------------------------------

REGION_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("region_id", T.LongType()), T.StructField("zeros", T.LongType()),
    T.StructField("border", T.LongType())]))


def zero_regions_of(mines: list, width: int) -> list[dict]:
    """Connected regions (8-way) of zero-count safe cells of one layout, with borders."""
    h = len(mines)
    grid = np.array([[bool(x) for x in row] for row in mines], dtype=bool).reshape(h, width)
    padded = np.pad(grid.astype(np.int8), 1)
    counts = sum(padded[1 + dr:1 + dr + h, 1 + dc:1 + dc + width]
                 for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0))
    zero = (~grid) & (counts == 0)
    seen = np.zeros_like(zero)
    regions = []
    for r0 in range(h):
        for c0 in range(width):
            if not zero[r0, c0] or seen[r0, c0]:
                continue
            stack, members, border = [(r0, c0)], 0, set()
            seen[r0, c0] = True
            while stack:
                r, c = stack.pop()
                members += 1
                for dr in (-1, 0, 1):
                    for dc in (-1, 0, 1):
                        rr, cc = r + dr, c + dc
                        if (dr or dc) and 0 <= rr < h and 0 <= cc < width:
                            if zero[rr, cc]:
                                if not seen[rr, cc]:
                                    seen[rr, cc] = True
                                    stack.append((rr, cc))
                            elif not grid[rr, cc]:
                                border.add((rr, cc))
            regions.append({"region_id": r0 * width + c0, "zeros": members, "border": len(border)})
    return regions


@F.pandas_udf(REGION_SCHEMA)
def _zero_regions_udf(mines: pd.Series, width: pd.Series) -> pd.Series:
    return pd.Series([zero_regions_of(m, int(w)) for m, w in zip(mines, width)])


@job
def layout_zero_regions(t: Tables) -> DataFrame:
    """Connected regions of zero-count safe cells in each played layout, with borders.

    A layout is one bounded row (at most ``height x width`` cells), so the
    flood fill is a per-row vectorised helper; Spark spreads the layouts
    over tasks and no shuffle is involved.
    """
    p = played_layouts(t)
    regions = p.select(*ROUND, F.explode(_zero_regions_udf("mines", "width")).alias("r"))
    return regions.select(*ROUND, "r.region_id", "r.zeros", "r.border")


@job
def layout_difficulty(t: Tables) -> DataFrame:
    """Fewest reveal clicks that clear each played layout without flags."""
    p = played_layouts(t)
    openings = (layout_zero_regions(t).groupBy(*ROUND)
                .agg(F.count(F.lit(1)).alias("openings")))
    cells = truth_cells(t)
    counted = neighbor_count(cells, ROUND, F.col("is_mine"), F.col("height"), F.col("width"))
    zero = (~F.col("is_mine")) & (F.col("neighbors") == 0)
    flagged_zero = counted.withColumn("is_zero", zero)
    near_zero = neighbor_count(flagged_zero, ROUND, F.col("is_zero"), F.col("height"),
                               F.col("width"), neighbors_col="zero_neighbors")
    isolated = (near_zero.filter((~F.col("is_mine")) & (F.col("neighbors") > 0)
                                 & (F.col("zero_neighbors") == 0))
                         .groupBy(*ROUND).agg(F.count(F.lit(1)).alias("isolated")))
    out = (p.select(*ROUND, "board_id", (F.col("height") * F.col("width") - F.col("mines_num"))
                    .alias("safe"))
            .join(openings, ROUND, "left").join(isolated, ROUND, "left")
            .select(*ROUND, "board_id",
                    F.coalesce("openings", F.lit(0)).cast("long").alias("openings"),
                    F.coalesce("isolated", F.lit(0)).cast("long").alias("isolated"), "safe"))
    return out.withColumn("clicks_needed", F.col("openings") + F.col("isolated")) \
              .select(*ROUND, "board_id", "openings", "isolated", "clicks_needed", "safe")


@job
def seeded_mine_layouts(t: Tables) -> DataFrame:
    """Repeatable stand-in layouts from each game's seed: ``mines_num`` cells per round.

    Each round's cells are ranked inside the row (the grid is bounded by the
    board), so drawing needs no shuffle: the hex md5 of ``seed:round:i``
    orders the cells, ties to the smaller index.
    """
    games = (known_games(t, variants=MINESWEEPER).filter(F.col("seed").isNotNull())
             .select("game_id", "seed", "height", "width", "mines_num"))
    restarts = (clean_clicks(t, variants=MINESWEEPER).filter(F.col("is_restart"))
                .groupBy("game_id").agg(F.count(F.lit(1)).alias("restarts")))
    g = games.join(restarts, "game_id", "left").withColumn(
        "round", F.explode(F.sequence(F.lit(0).cast("long"),
                                      F.coalesce(F.col("restarts"), F.lit(0)).cast("long"))))
    ranked = F.array_sort(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("height") * F.col("width") - 1),
        lambda i: F.struct(F.md5(F.concat_ws(":", F.col("seed").cast("string"),
                                             F.col("round").cast("string"),
                                             i.cast("string"))).alias("h"),
                           i.alias("i"))))
    picked = F.slice(ranked, 1, F.col("mines_num").cast("int"))
    mines = g.select("game_id", "round", "width", F.explode(picked).alias("m"))
    return mines.select("game_id", "round",
                        F.floor(F.col("m.i") / F.col("width")).cast("long").alias("row"),
                        (F.col("m.i") % F.col("width")).alias("col"))


# --- time reports -----------------------------------------------------------------


def nearest_rank(values: DataFrame, keys, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per key from a frequency table.

    Values are first counted per ``(keys, value)`` (partial aggregation; a
    key's distinct values, not its rows, reach the window), then the running
    count picks the smallest value reaching ``ceil(X / 100 * n)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    freq = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_f"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = freq.withColumn("_cum", F.sum("_f").over(w)) \
              .withColumn("_n", F.sum("_f").over(Window.partitionBy(*keys)))
    aggs = [F.sum("_f").alias("n")]
    for name, x in percents.items():
        need = F.floor((F.col("_n") * x + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    aggs += [F.min(value).alias("min_v"), F.max(value).alias("max_v")]
    return cum.groupBy(*keys).agg(*aggs)


@job
def minesweeper_time_percentiles(t: Tables) -> DataFrame:
    """Exact median and 90th percentile of winning times per board."""
    won = minesweeper_results(t).filter((F.col("outcome") == "win") & F.col("elapsed_s").isNotNull())
    p = nearest_rank(won, "board_id", "elapsed_s", {"p50": 50, "p90": 90})
    return p.select("board_id", F.col("n").cast("long").alias("wins"), "p50", "p90",
                    F.col("min_v").alias("min_s"), F.col("max_v").alias("max_s"))


# --- DuckDB SQL stating the expected results, used by the tests ---------------

VALIDATE_MINE_LAYOUTS_SQL = """
WITH kg AS (SELECT g.game_id, b.height, b.width, b.mines_num FROM games g
            JOIN boards b USING (board_id) WHERE b.variant = 'minesweeper'),
l AS (SELECT ml.*, kg.height, kg.width, kg.mines_num,
             row_number() OVER (PARTITION BY ml.game_id, ml.round ORDER BY ml.created_ts, ml.layout_id) AS rn,
             count(*) OVER (PARTITION BY ml.game_id, ml.round) AS copies,
             first(ml.mines) OVER (PARTITION BY ml.game_id, ml.round
                                   ORDER BY ml.created_ts, ml.layout_id) AS chosen
      FROM mine_layouts ml JOIN kg USING (game_id)),
c AS (SELECT game_id, round, bool_or(mines IS DISTINCT FROM chosen) AS conflicting FROM l GROUP BY ALL),
m AS (SELECT *, list_sum(list_transform(mines, lambda r: coalesce(len(list_filter(r, lambda x: x)), 0)))::BIGINT
                  AS mine_count,
             len(mines) = height AND NOT list_bool_or(list_transform(mines, lambda r:
                 r IS NULL OR len(r) != width OR len(list_filter(r, lambda x: x IS NULL)) > 0)) AS shape_ok
      FROM l WHERE rn = 1)
SELECT m.game_id, m.round, layout_id, created_ts, coalesce(shape_ok, false) AND mine_count = mines_num AS valid,
       copies::BIGINT AS copies, mine_count, conflicting
FROM m JOIN c USING (game_id, round)
"""

MINE_LAYOUT_CELLS_SQL = """
WITH r AS (SELECT layout_id, unnest(mines) AS inner_arr, generate_subscripts(mines, 1) - 1 AS row_i
           FROM mine_layouts)
SELECT layout_id, row_i::BIGINT AS "row", (generate_subscripts(inner_arr, 1) - 1)::BIGINT AS col,
       unnest(inner_arr) AS is_mine
FROM r
"""

SEEDED_MINE_LAYOUTS_SQL = "WITH " + CLEAN_CLICKS_SQL + """,
sg AS (SELECT g.game_id, g.seed, b.height, b.width, b.mines_num FROM games g JOIN boards b USING (board_id)
       WHERE b.variant = 'minesweeper' AND g.seed IS NOT NULL),
rs AS (SELECT game_id, count(*) FILTER (WHERE is_restart) AS restarts FROM clean GROUP BY game_id),
rounds AS (SELECT sg.*, unnest(range(0, coalesce(rs.restarts, 0) + 1)) AS round
           FROM sg LEFT JOIN rs USING (game_id)),
cells AS (SELECT game_id, seed, round, width, mines_num, unnest(range(0, height * width)) AS i
          FROM rounds),
ranked AS (SELECT *, row_number() OVER (PARTITION BY game_id, round ORDER BY
             md5(seed::VARCHAR || ':' || round::VARCHAR || ':' || i::VARCHAR), i) AS rk FROM cells)
SELECT game_id, round::BIGINT AS round, (i // width)::BIGINT AS "row", (i % width)::BIGINT AS col
FROM ranked WHERE rk <= mines_num
"""

_TRUTH_CLICKS_SQL = "WITH " + CLEAN_CLICKS_SQL + """,
lay AS (SELECT game_id, round, mines FROM (
          SELECT ml.*, row_number() OVER (PARTITION BY ml.game_id, ml.round
                                          ORDER BY ml.created_ts, ml.layout_id) AS rn
          FROM mine_layouts ml) WHERE rn = 1),
valid AS (SELECT lay.*, kg.height, kg.width, kg.mines_num, kg.board_id FROM lay
          JOIN kg USING (game_id)
          WHERE kg.variant = 'minesweeper' AND len(mines) = kg.height
            AND NOT list_bool_or(list_transform(mines, lambda r: r IS NULL OR len(r) != kg.width
                                   OR len(list_filter(r, lambda x: x IS NULL)) > 0))
            AND list_sum(list_transform(mines, lambda r: len(list_filter(r, lambda x: x))))
                = kg.mines_num),
cr AS (SELECT c.move_id, c.game_id, c.round, c.seq, c."row", c.col, v.board_id, v.height,
              v.width, v.mines_num, v.mines[c."row" + 1][c.col + 1] AS is_mine
       FROM clean c JOIN valid v USING (game_id, round)
       WHERE c.action = 'click' AND c."row" BETWEEN 0 AND v.height - 1
         AND c.col BETWEEN 0 AND v.width - 1)
"""

CLICKS_UNTIL_MINE_SQL = _TRUTH_CLICKS_SQL + """
SELECT move_id, game_id, round, seq, "row", col, is_mine FROM (
  SELECT *, coalesce(sum(is_mine::INT) OVER (PARTITION BY game_id, round ORDER BY seq, move_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mines_before FROM cr)
WHERE mines_before = 0
"""

FIRST_CLICK_DEATHS_SQL = _TRUTH_CLICKS_SQL + """
SELECT board_id, count(*)::BIGINT AS rounds, count(*) FILTER (WHERE is_mine)::BIGINT AS deaths,
       count(*) FILTER (WHERE is_mine)::DOUBLE / count(*) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, round ORDER BY seq, move_id) AS rn FROM cr)
WHERE rn = 1 GROUP BY board_id
"""

MINESWEEPER_CLEAR_POINT_SQL = _TRUTH_CLICKS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY game_id, round ORDER BY seq, move_id) AS clicks,
             row_number() OVER (PARTITION BY game_id, round, "row", col ORDER BY seq, move_id) AS touch
      FROM cr),
firsts AS (SELECT *, row_number() OVER (PARTITION BY game_id, round ORDER BY seq, move_id) AS k
           FROM n WHERE touch = 1 AND NOT is_mine)
SELECT game_id, round, move_id, seq, clicks::BIGINT AS clicks FROM firsts
WHERE k = height * width - mines_num
"""

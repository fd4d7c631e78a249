"""Connect Four and tic-tac-toe adjudication from raw clicks.

A click of a two-player round is accepted when it is a ``click`` on an empty
on-board cell (in Connect Four also on the bottom row or above a filled cell)
and no earlier accepted move has won. Accepted moves alternate values
(1, 2, ... in Connect Four; 0, 1, ... in tic-tac-toe) and a move wins when its
value then has a run of ``connect`` (tic-tac-toe: ``n``, a full line) through
it, bridged runs included.

No per-round Python fold is needed; every rule is a window or aggregation on
the ``game_id`` partitioning of the clean clicks:

* A tic-tac-toe cell fills at its first valid click (a later click finds it
  occupied), so acceptance is a whole-partition ``min`` per cell.
* A Connect Four column fills bottom-up: the cell at level ``L`` fills at the
  first valid click on it after level ``L - 1`` filled. That is an
  ordered-steps chain, one ``min`` window per level of the tallest board.
* Until the first win, acceptance does not depend on values, so steps and
  values are running counts, and the winning step is the earliest completed
  run among the accepted cells (``run_completions``). Rows after the winning
  move are refused as ``after_end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseq.functions.columns import computed_once, share
from gridseq.functions.frames import attach
from gridseq.operators.grid import grid_cells, line_runs, run_completions
from gridseq.session import materialize
from gridseq.plans.clicks import GAME_ORDER, clean_clicks, known_games, on_board
from gridseq.sources.tables import Tables, job

TWO_PLAYER = ("connect4", "tictactoe")
ROUND = ["game_id", "round"]


def _is_c4():
    return F.col("variant") == "connect4"


def first_value():
    """Value of the first player's pieces: 1 in Connect Four, 0 in tic-tac-toe."""
    return F.when(_is_c4(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def _chain_levels(t: Tables, variants) -> int:
    """Rows of the tallest Connect Four board (from the fixed board catalogue)."""
    if "connect4" not in variants:
        return 0
    row = t.boards.filter(F.col("variant") == "connect4").agg(F.max("height")).first()
    return int(row[0] or 0)


def judged_moves(t: Tables, variants=TWO_PLAYER) -> DataFrame:
    """Every non-restart clean click of a two-player round with its verdict.

    Adds ``ord`` (position in the game), ``accepted``, ``reason``, ``value``,
    ``step``, ``wins``, ``win_step`` (the round's winning step, if any) and
    ``line_step`` (the step the move would have if no win ended the round).
    ``variants`` restricts the games (the board filter reaches the scan, so a
    one-game job never shuffles the other game's clicks). Built once per
    ``Tables`` and variant set.
    """
    variants = tuple(sorted(variants))
    return t.derived("judged_moves:" + ",".join(variants), lambda: _judge(t, variants))


def _judge(t: Tables, variants) -> DataFrame:
    # Only what verdicts and their readers need goes through the sorts and to disk.
    clicks = clean_clicks(t, variants=variants).select(
        "move_id", *ROUND, "seq", "player_id", "action", "is_restart", "row", "col",
        "board_id", "variant", "height", "width", "connect")
    game_w = Window.partitionBy("game_id").orderBy(*GAME_ORDER)
    rows = (clicks.withColumn("ord", F.row_number().over(game_w))
                  .filter(~F.col("is_restart")).drop("is_restart")
                  .withColumn("valid", F.coalesce((F.col("action") == "click") & on_board(),
                                                  F.lit(False))))
    is_c4 = _is_c4()
    level = F.col("height") - 1 - F.col("row")

    # Tic-tac-toe: a cell fills at its first valid click.
    # Keyed (game_id, round, col, row) so its sort also serves the column windows below.
    cell_w = Window.partitionBy("game_id", "round", "col", "row")
    rows = rows.withColumn("_first_on_cell",
                           F.min(F.when(F.col("valid"), F.col("ord"))).over(cell_w))

    # Connect Four: level L of a column fills at its first valid click after L - 1.
    col_w = Window.partitionBy("game_id", "round", "col")
    fills = []
    for s in range(_chain_levels(t, variants)):
        cond = F.col("valid") & is_c4 & (level == s)
        if fills:
            cond = cond & (F.col("ord") > F.col(fills[-1]))
        name = f"_fill{s}"
        rows = rows.withColumn(name, F.min(F.when(cond, F.col("ord"))).over(col_w))
        fills.append(name)
    chain = F.array(*[F.col(c) for c in fills]) if fills else F.array().cast("array<int>")
    filled_at = F.when(F.col("valid") & is_c4, F.try_element_at(chain, (level + 1).cast("int"))) \
                 .when(F.col("valid"), F.col("_first_on_cell"))
    rows = (rows.withColumn("_filled_at", filled_at)
                .withColumn("_cand", F.coalesce(F.col("_filled_at") == F.col("ord"), F.lit(False)))
                .withColumn("_occupied", F.coalesce(F.col("_filled_at") < F.col("ord"), F.lit(False)))
                .drop("_first_on_cell", *fills))

    # Steps and values among the accepted cells, in game order.
    round_w = Window.partitionBy(*ROUND).orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_cstep", F.when(F.col("_cand"),
                                            F.count_if(F.col("_cand")).over(round_w).cast("long")))
    rows = rows.withColumn("_cvalue", ((F.col("_cstep") - 1) % 2 + first_value()).cast("long"))
    # The rows feed both the win search and the verdicts: write them once
    # (keeping the game_id partitioning) rather than recompute the windows.
    rows = materialize(rows, keep_partitions=True)
    run_len = F.when(is_c4, F.col("connect")).otherwise(F.col("height"))
    cands = rows.filter(F.col("_cand")).select(*ROUND, "row", "col", F.col("_cvalue").alias("value"),
                                               F.col("_cstep").alias("step"),
                                               run_len.alias("k")).repartition("game_id")
    wins = (run_completions(cands, ROUND, "value", "step", F.col("k"))
            .groupBy(*ROUND).agg(F.min("completed_seq").alias("win_step")))
    rows = attach(rows, wins, ROUND, ["win_step"])
    end_ord = F.min(F.when(F.col("_cstep") == F.col("win_step"), F.col("ord"))).over(
        Window.partitionBy(*ROUND))
    rows = rows.withColumn("_end_ord", end_ord)

    reason = (F.when(F.col("ord") > F.col("_end_ord"), "after_end")
               .when(~F.coalesce(F.col("action") == "click", F.lit(False)), "not_click")
               .when(~F.coalesce(on_board(), F.lit(False)), "bad_cell")
               .when(F.col("_occupied"), "occupied")
               .when(~F.col("_cand"), "unsupported"))
    rows = rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = F.col("accepted")
    return (rows.withColumn("value", F.when(acc, F.col("_cvalue")))
                .withColumn("step", F.when(acc, F.col("_cstep")))
                .withColumn("wins", F.when(acc, F.coalesce(F.col("_cstep") == F.col("win_step"),
                                                           F.lit(False))))
                .withColumnRenamed("_cstep", "line_step")
                .drop("_cand", "_occupied", "_filled_at", "_cvalue", "_end_ord", "valid"))


@job
def move_validation(t: Tables) -> DataFrame:
    """Verdict for every click of a two-player round: accepted or the refusal reason."""
    return judged_moves(t).select("move_id", "game_id", "round", "seq", "accepted", "reason",
                                  "value", "step", "wins")


def round_results(t: Tables, variants=TWO_PLAYER) -> DataFrame:
    """One row per two-player round with a non-restart click: outcome and counts."""
    j = judged_moves(t, variants)
    first = F.col("accepted") & (F.col("step") == 1)
    agg = (j.groupBy(*ROUND, "board_id", "variant", "height", "width")
            .agg(F.count_if(F.col("accepted")).alias("steps"), F.count_if(~F.col("accepted")).alias("refused"),
                 F.max(F.when(F.col("wins"), F.col("value"))).alias("winner"),
                 F.max(F.when(F.col("wins"), F.col("seq"))).alias("win_seq"),
                 F.max(F.when(first, F.col("row"))).alias("_first_row"),
                 F.max(F.when(first, F.col("col"))).alias("first_column")))
    outcome = (F.when(F.col("win_seq").isNotNull(), "win")
                .when(F.col("steps") == F.col("height") * F.col("width"), "draw")
                .otherwise("open"))
    return (agg.withColumn("outcome", outcome)
               .withColumn("first_cell", F.col("_first_row") * F.col("width") + F.col("first_column")))


@job
def connect_four_results(t: Tables) -> DataFrame:
    """Outcome, winner, steps, winning seq and opening column of every Connect Four round."""
    r = round_results(t, ("connect4",))
    return r.select("game_id", "round", "board_id", "outcome", "winner", "steps", "win_seq",
                    "first_column")


@job
def tic_tac_toe_results(t: Tables) -> DataFrame:
    """Outcome, winner, steps, winning seq and opening cell of every tic-tac-toe round."""
    r = round_results(t, ("tictactoe",))
    return r.select("game_id", "round", "board_id", "outcome", "winner", "steps", "win_seq",
                    "first_cell")


# --- boards of a round ----------------------------------------------------------


def round_boards(t: Tables) -> DataFrame:
    """Per two-player round: board size, ``winner``, ``moves`` (accepted moves by step)
    and ``board_cells`` (row-major, one entry per cell: the move on it or null).
    A move's first field is its step, so sorted moves are in the order played.

    One aggregation on the ``game_id`` partitioning; both arrays are bounded
    by the board (each cell is accepted at most once).
    """
    j = judged_moves(t)
    mv = F.struct(F.col("step"), (F.col("row") * F.col("width") + F.col("col")).alias("idx"),
                  F.col("value"), F.col("seq"), F.col("row"), F.col("col"))
    b = (j.groupBy(*ROUND, "board_id", "variant", "height", "width")
          .agg(F.collect_list(F.when(F.col("accepted"), mv)).alias("_moves"),
               F.max(F.when(F.col("wins"), F.col("value"))).alias("winner"))
          .withColumn("moves", F.sort_array("_moves"))
          .drop("_moves"))
    spots = F.sequence(F.lit(0).cast("long"), F.col("height") * F.col("width") - 1)
    cells = computed_once(F.col("moves"), lambda moves: computed_once(
        moves["idx"], lambda taken: F.transform(
            spots, lambda i: F.get(moves, (F.array_position(taken, i) - 1).cast("int")))))
    return b.withColumn("board_cells", cells)


def _cell_at(cells, idx):
    return F.try_element_at(cells, (idx + 1).cast("int"))


def board_matrix(cells, height, width, upto=None):
    """``height x width`` matrix of the values in ``cells`` (optionally steps <= upto)."""
    shown = (lambda m: m["value"]) if upto is None else (lambda m: F.when(m["step"] <= upto, m["value"]))
    return computed_once(F.transform(cells, shown), lambda values: F.transform(
        F.sequence(F.lit(0).cast("long"), height - 1),
        lambda r: F.slice(values, (r * width + 1).cast("int"), width.cast("int"))))


@job
def final_board_matrix(t: Tables) -> DataFrame:
    """Each two-player round's final board as a dense matrix, null where empty."""
    b = round_boards(t)
    return b.select(*ROUND, "board_id",
                    board_matrix(F.col("board_cells"), F.col("height"), F.col("width")).alias("board"))


@job
def board_replay(t: Tables) -> DataFrame:
    """The board after every accepted two-player move, for move-by-move review."""
    b = round_boards(t)
    per_move = b.select(*ROUND, "height", "width", "board_cells", F.explode("moves").alias("m"))
    return per_move.select(*ROUND, F.col("m.step").alias("step"), F.col("m.seq").alias("seq"),
                           board_matrix(F.col("board_cells"), F.col("height"), F.col("width"),
                                        upto=F.col("m.step")).alias("board"))


def accepted_cells(t: Tables, variants=TWO_PLAYER) -> DataFrame:
    """Accepted moves as a cell table keyed by (game_id, round)."""
    return (judged_moves(t, variants).filter(F.col("accepted"))
            .select(*ROUND, "board_id", "variant", "height", "width", "connect",
                    "row", "col", "value", "step", "seq"))


@job
def connect_four_runs(t: Tables) -> DataFrame:
    """Every maximal run of two or more equal pieces on each Connect Four final board."""
    cells = accepted_cells(t, ("connect4",))
    return line_runs(cells, ROUND, "value", 2)


@job
def first_threat(t: Tables) -> DataFrame:
    """Per round and value, the first move completing a run one short of winning."""
    cells = accepted_cells(t)
    k = F.when(_is_c4(), F.col("connect")).otherwise(F.col("height")) - 1
    comps = run_completions(cells, ROUND, "value", "step", k)
    first = comps.groupBy(*ROUND, "value").agg(F.min("completed_seq").alias("step"))
    return (first.join(cells.select(*ROUND, "value", "step", "seq", "row", "col"),
                       ROUND + ["value", "step"])
                 .select(*ROUND, "value", "seq", "step", "row", "col"))


def _run_cell(dir_c, line_c, pos_c):
    row = F.when(dir_c == "h", line_c).otherwise(pos_c)
    col = (F.when(dir_c == "h", pos_c).when(dir_c == "v", line_c)
             .when(dir_c == "d", pos_c - line_c).otherwise(line_c - pos_c))
    return row, col


@job
def win_cell_frequency(t: Tables) -> DataFrame:
    """How often each cell of each two-player board lies on a winning line.

    The winning cells of a round are the maximal runs, of length at least the
    run needed to win, that pass through the winning move; tic-tac-toe's are
    its full lines (runs of ``n``). The winning move's cell is spread to the
    round's accepted moves by a window on the existing partitioning, so only
    won rounds reach the run search and no join is needed. Counted once per
    round, then laid over each board's full grid from the catalogue.
    """
    k = F.when(_is_c4(), F.col("connect")).otherwise(F.col("height"))
    per_round = Window.partitionBy(*ROUND)
    cells = (judged_moves(t).filter(F.col("accepted"))
             .withColumn("wr", F.max(F.when(F.col("wins"), F.col("row"))).over(per_round))
             .withColumn("wc", F.max(F.when(F.col("wins"), F.col("col"))).over(per_round))
             .filter(F.col("wr").isNotNull())
             .select(*ROUND, "board_id", "row", "col", "value", k.alias("k"), "wr", "wc"))
    runs = line_runs(cells, ROUND, "value", F.col("k"), extra_cols=["k", "board_id", "wr", "wc"])
    wr, wc = F.col("wr"), F.col("wc")
    win_pos = F.when(F.col("dir") == "h", wc).otherwise(wr)
    on_line = (F.when(F.col("dir") == "h", wr == F.col("line"))
                .when(F.col("dir") == "v", wc == F.col("line"))
                .when(F.col("dir") == "d", wr - wc == F.col("line"))
                .otherwise(wr + wc == F.col("line")))
    hit = runs.filter(on_line & win_pos.between(F.col("start_pos"),
                                                F.col("start_pos") + F.col("length") - 1))
    pos = hit.withColumn("pos", F.explode(F.sequence(F.col("start_pos"),
                                                     F.col("start_pos") + F.col("length") - 1)))
    r, c = _run_cell(F.col("dir"), F.col("line"), F.col("pos"))
    win_cells = pos.select(*ROUND, "board_id", r.alias("row"), c.alias("col")).distinct()
    on_win = win_cells.groupBy("board_id", "row", "col").agg(F.count(F.lit(1)).alias("on_win"))
    won_rounds = (cells.select(*ROUND, "board_id").distinct()
                  .groupBy("board_id").agg(F.count(F.lit(1)).alias("won_rounds")))
    boards = t.boards.filter(F.col("variant").isin(*TWO_PLAYER)).select("board_id", "height", "width")
    grid = grid_cells(boards, "board_id", F.col("height"), F.col("width"))
    out = (grid.join(won_rounds, "board_id", "left")
               .join(on_win, ["board_id", "row", "col"], "left")
               .select("board_id", "row", "col",
                       F.coalesce("won_rounds", F.lit(0)).cast("long").alias("won_rounds"),
                       F.coalesce("on_win", F.lit(0)).cast("long").alias("on_win")))
    return out.withColumn("share", share("on_win", "won_rounds"))


# --- reports over round results -------------------------------------------------


@job
def first_mover_advantage(t: Tables) -> DataFrame:
    """Per two-player board: first and second player wins, draws, open rounds."""
    r = round_results(t)
    fv = first_value()
    first_w = F.count_if((F.col("outcome") == "win") & (F.col("winner") == fv))
    second_w = F.count_if((F.col("outcome") == "win") & (F.col("winner") != fv))
    return (r.groupBy("board_id")
             .agg(F.count(F.lit(1)).alias("rounds"), first_w.alias("first_wins"),
                  second_w.alias("second_wins"),
                  F.count_if(F.col("outcome") == "draw").alias("draws"),
                  F.count_if(F.col("outcome") == "open").alias("open"))
             .withColumn("first_share",
                         share("first_wins", F.col("first_wins") + F.col("second_wins"))))


@job
def connect_four_opening_stats(t: Tables) -> DataFrame:
    """How the first column played in a Connect Four round relates to who wins."""
    r = connect_four_results(t).filter(F.col("first_column").isNotNull())
    return (r.groupBy("board_id", "first_column")
             .agg(F.count(F.lit(1)).alias("rounds"),
                  F.count_if(F.col("winner") == 1).alias("first_wins"),
                  F.count_if(F.col("winner") == 2).alias("second_wins"),
                  F.count_if(F.col("outcome") == "draw").alias("draws"),
                  F.count_if(F.col("outcome") == "open").alias("open"))
             .withColumn("first_win_rate", share("first_wins", "rounds")))


@job
def rejected_click_rates(t: Tables) -> DataFrame:
    """How often each player's two-player clicks are refused, by reason.

    Aggregated with partial (map-side) aggregation, so a player holding a
    large share of all clicks does not concentrate rows in one task.
    """
    j = judged_moves(t).filter(F.col("player_id").isNotNull())
    reasons = ["after_end", "not_click", "bad_cell", "occupied", "unsupported"]
    return (j.groupBy("player_id", "variant")
             .agg(F.count(F.lit(1)).alias("judged"),
                  F.count_if(F.col("accepted")).alias("accepted"),
                  *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
             .withColumn("refused_share",
                         share(F.col("judged") - F.col("accepted"), "judged")))


# --- saved snapshots -------------------------------------------------------------


def _snapshot_games(t: Tables) -> DataFrame:
    return (t.snapshots.join(known_games(t, variants=TWO_PLAYER)
                             .select("game_id", "board_id", "variant", "height", "width"),
                             "game_id"))


@job
def snapshot_consistency(t: Tables) -> DataFrame:
    """Compare each saved two-player board with the board replayed from the clicks."""
    snaps = _snapshot_games(t)
    boards = round_boards(t).select(*ROUND, "moves", "board_cells")
    j = snaps.join(boards, ROUND, "left").withColumn(
        "moves", F.coalesce(F.col("moves"), F.array().cast(boards.schema["moves"].dataType)))
    replay_steps = F.least(F.col("steps"), F.size("moves").cast("long"))
    j = j.withColumn("replay_steps", replay_steps)
    h, w = F.col("height"), F.col("width")

    def differs(i):
        r, c = (i / w).cast("long"), i % w
        m = _cell_at(F.col("board_cells"), i)
        replayed = F.when(m["step"] <= F.col("replay_steps"), m["value"])
        inner = F.try_element_at(F.col("cells"), (r + 1).cast("int"))
        saved = F.try_element_at(inner, (c + 1).cast("int"))
        return F.when(~saved.eqNullSafe(replayed), 1).otherwise(0)

    mismatched = F.aggregate(F.transform(F.sequence(F.lit(0).cast("long"), h * w - 1), differs),
                             F.lit(0).cast("long"), lambda acc, x: acc + x)
    fv = first_value()
    next_value = fv + F.col("replay_steps") % 2
    return j.select("snapshot_id", *ROUND, "replay_steps",
                    mismatched.alias("mismatched_cells"),
                    ((mismatched == 0) & (F.col("replay_steps") == F.col("steps"))).alias("matches"),
                    (F.col("turn") == next_value).alias("turn_ok"))

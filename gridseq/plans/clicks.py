"""Clean clicks, rounds and the activity reports built on them.

Clean clicks are the service's canonical click log: ``moves`` rows of a known
game, one per ``move_id`` (an upload retry repeats a click with a later
``received_ts``; the earliest copy is kept), with ``action`` trimmed and
lower-cased and ``round`` numbered (restart rows strictly before the click).

Physical plan: ``moves`` is shuffled once, by ``game_id``, and joined with
``games`` there. One sort in ``(seq, move_id, received_ts)`` order then serves
the copy removal (the earliest ``received_ts`` of a click stays) and the round
numbering. Every per-game or per-round step downstream reuses the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseq.functions.columns import date_of, norm_text, seconds_between, share
from gridseq.operators.grid import densify_grid
from gridseq.operators.sequence import first_write_wins, split_on_reset
from gridseq.sources.tables import Tables, job

GAME_ORDER = ["seq", "move_id"]
BOARD_COLS = ["board_id", "variant", "height", "width", "connect", "mines_num"]


def known_games(t: Tables, require_board: bool = True, variants=None) -> DataFrame:
    """Games, joined to their board when ``require_board`` (unknown boards dropped)."""
    games = t.games.select("game_id", "player_id", "board_id", "opened_ts",
                           "client", "app_version", "seed")
    if not require_board:
        return games
    boards = t.boards.select(*BOARD_COLS)
    if variants is not None:
        boards = boards.filter(F.col("variant").isin(*variants))
    return games.join(boards, "board_id")


def clean_clicks(t: Tables, require_board: bool = True, variants=None,
                 extra_cols=()) -> DataFrame:
    """One row per ``move_id`` of a known game, in game order, with ``round``.

    Columns: move_id, game_id, seq, ts, received_ts, action (normalised), row,
    col, is_restart, round, the game's player_id and opened_ts, and with
    ``require_board`` the board columns. ``variants`` keeps only games on
    boards of those variants (filtered on the board catalogue, before the
    join, so other games' clicks never reach the sort).
    """
    moves = t.moves.select("move_id", "game_id", "seq", "ts", "received_ts",
                           "action", "row", "col", *extra_cols)
    # A task's games are few beside its clicks: hashed, they need no sort of the clicks.
    known = moves.join(known_games(t, require_board, variants).hint("shuffle_hash"), "game_id")
    # One row per move_id: its earliest copy. Copies differ in received_ts only,
    # so they are neighbours in game order and the rounds need no other sort.
    before = F.lag("move_id").over(Window.partitionBy("game_id").orderBy(*GAME_ORDER, "received_ts"))
    first_copy = (known.withColumn("_cc_first", F.coalesce(before != F.col("move_id"), F.lit(True)))
                       .filter("_cc_first")
                       .drop("_cc_first")
                       .withColumn("action", norm_text("action")))
    return split_on_reset(first_copy, "game_id", GAME_ORDER, F.col("action") == "restart",
                          episode_col="round", flag_col="is_restart", reset_opens=False)


# --- reports -----------------------------------------------------------------


@job
def daily_activity(t: Tables) -> DataFrame:
    """Games, rounds, clicks and players per day and variant.

    Every count belongs to the day the game was opened, however late its
    clicks arrive. Per-game click and round counts are aggregated on the
    ``game_id`` partitioning, then joined to the games of known boards.
    """
    clicks = clean_clicks(t)
    per_round = clicks.groupBy("game_id", "round").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(~F.col("is_restart")).alias("plays"))
    per_game = per_round.groupBy("game_id").agg(
        F.sum("clicks").alias("clicks"), F.count_if(F.col("plays") > 0).alias("rounds"))
    games = known_games(t).join(per_game, "game_id", "left")
    return (games.groupBy(date_of("opened_ts").alias("day"), "variant")
                 .agg(F.count(F.lit(1)).alias("games"),
                      F.coalesce(F.sum("rounds"), F.lit(0)).cast("long").alias("rounds"),
                      F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
                      F.count_distinct("player_id").alias("players"),
                      F.count_if(F.col("player_id").isNull()).alias("guest_games")))


@job
def round_assignment(t: Tables) -> DataFrame:
    """Every clean click with its round, restart flag and step within the round.

    ``step`` counts the non-restart rows of the round from 1. It is computed
    with running windows in game order (non-restart rows so far, minus those
    before the round's opening restart), so no second sort is needed.
    """
    clicks = clean_clicks(t, require_board=False)
    w = Window.partitionBy("game_id").orderBy(*GAME_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    plays = F.count_if(~F.col("is_restart")).over(w)
    out = clicks.withColumn("_plays", plays)
    at_restart = F.max(F.when(F.col("is_restart"), F.col("_plays"))).over(w)
    out = out.withColumn("_base", F.coalesce(at_restart, F.lit(0)))
    step = F.when(~F.col("is_restart"), F.col("_plays") - F.col("_base")).cast("long")
    return out.select("move_id", "game_id", "seq", "action", "round", "is_restart",
                      step.alias("step"))


def round_spans(t: Tables, variants=None) -> DataFrame:
    """Per round with a non-restart click: clicks, first/last ts, restarted."""
    clicks = clean_clicks(t, variants=variants)
    restarts = F.count_if(F.col("is_restart")).over(Window.partitionBy("game_id"))
    clicks = clicks.withColumn("_restarts", restarts)
    return (clicks.filter(~F.col("is_restart"))
                  .groupBy("game_id", "round", "board_id", "variant")
                  .agg(F.count(F.lit(1)).alias("clicks"),
                       F.min("ts").alias("started"), F.max("ts").alias("ended"),
                       F.max("_restarts").alias("_restarts"))
                  .withColumn("elapsed_s", seconds_between("started", "ended"))
                  .withColumn("restarted", F.col("_restarts") > F.col("round")))


@job
def round_summary(t: Tables) -> DataFrame:
    """Clicks, first and last click time, duration and restart flag per round."""
    return round_spans(t).select("game_id", "round", "variant", "clicks", "started",
                                 "ended", "elapsed_s", "restarted")


@job
def missing_clicks(t: Tables) -> DataFrame:
    """Ranges of click numbers that never arrived, with the round they fall into.

    Clients number a game's clicks from 1, so a step of more than one between
    neighbours is a gap. It runs in the game order already used for the rounds.
    """
    before = F.lag("seq").over(Window.partitionBy("game_id").orderBy(*GAME_ORDER))
    clicks = clean_clicks(t, require_board=False).withColumn(
        "first_seq", F.greatest(F.coalesce(before, F.lit(0)), F.lit(0)) + 1)
    return clicks.filter(F.col("seq") > F.col("first_seq")).select(
        "game_id", "first_seq", (F.col("seq") - 1).alias("last_seq"),
        (F.col("seq") - F.col("first_seq")).alias("missing"), "round")


@job
def arrival_lag_profile(t: Tables) -> DataFrame:
    """How late raw click rows arrive, per arrival day (every raw row counts)."""
    m = t.moves.select("ts", "received_ts")
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_ts"))
    late = F.count_if(lag_micros > 60_000_000)
    with_ts = F.count("ts")
    return (m.groupBy(date_of("received_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("ts").isNull()).alias("null_ts"),
                  late.alias("late"),
                  F.max(seconds_between("ts", "received_ts")).alias("max_lag_s"),
                  with_ts.alias("_with_ts"))
             .withColumn("late_share", share("late", "_with_ts"))
             .drop("_with_ts"))


@job
def duplicate_click_report(t: Tables) -> DataFrame:
    """Resent and doubly stored click rows per day of each move's first arrival.

    Rows equal in ``move_id`` and ``received_ts`` are copies, so only these two
    columns are read. They are shuffled once, by ``move_id``, and sorted, so
    that a row is compared with the one before it and no task keeps a table of
    its moves.
    """
    m = t.moves.select("move_id", "received_ts").repartition("move_id")
    w = Window.partitionBy("move_id").orderBy(F.asc_nulls_last("received_ts"))
    rows = m.select(
        (F.row_number().over(w) == 1).alias("_first"),
        F.col("received_ts").eqNullSafe(F.lag("received_ts").over(w)).alias("_same"),
        date_of(F.first("received_ts").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("day"))
    return rows.groupBy("day").agg(
        F.count_if("_first").alias("moves"), F.count(F.lit(1)).alias("stored"),
        F.count_if(~F.col("_first") & F.col("_same")).alias("exact_repeats"),
        F.count_if(~F.col("_first") & ~F.col("_same")).alias("resends"))


def on_board(c_row="row", c_col="col") -> "F.Column":
    """Row and col non-null and inside the joined board's height and width."""
    return (F.col(c_row).isNotNull() & F.col(c_col).isNotNull()
            & F.col(c_row).between(0, F.col("height") - 1)
            & F.col(c_col).between(0, F.col("width") - 1))


@job
def first_click_per_cell(t: Tables) -> DataFrame:
    """The first touch (click or flag) of every cell in every round, with touch count."""
    touches = clean_clicks(t).filter(F.col("action").isin("click", "flag") & on_board())
    first = first_write_wins(touches, ["game_id", "round", "row", "col"], GAME_ORDER,
                             count_col="touches")
    return first.select("game_id", "round", "row", "col", "move_id", "seq", "action",
                        "ts", "touches")


def counted_clicks(t: Tables) -> DataFrame:
    """Clean on-board ``click`` rows of known boards: what heat maps count."""
    return clean_clicks(t).filter((F.col("action") == "click") & on_board())


@job
def click_heatmap(t: Tables) -> DataFrame:
    """Clicks per cell for every board as a gap-free grid, zeros included.

    Counts are aggregated per (board, cell) first -- a few thousand rows per
    board whatever the data size -- and only then densified against the board
    catalogue, so the dense grid never touches the click volume.
    """
    counts = (counted_clicks(t).groupBy("board_id", "row", "col")
                               .agg(F.count(F.lit(1)).alias("clicks")))
    boards = t.boards.select("board_id", "height", "width")
    # A marker cell per board guarantees boards without clicks still densify.
    marker = boards.select("board_id", F.lit(-1).cast("long").alias("row"),
                           F.lit(-1).cast("long").alias("col"),
                           F.lit(None).cast("long").alias("clicks"))
    cells = counts.unionByName(marker).join(boards, "board_id")
    dense = densify_grid(cells, "board_id", "clicks", F.col("height"), F.col("width"), fill=0)
    total = F.sum("clicks").over(Window.partitionBy("board_id"))
    return dense.select("board_id", "row", "col", "clicks",
                        share(F.col("clicks"), total).alias("share"))


# --- DuckDB SQL stating the expected results, used by the tests ---------------

CLEAN_CLICKS_SQL = """
clean AS (
  SELECT move_id, game_id, seq, ts, received_ts, act AS action, "row", col,
         coalesce(act = 'restart', false) AS is_restart,
         coalesce(sum(CASE WHEN act = 'restart' THEN 1 ELSE 0 END) OVER (
           PARTITION BY game_id ORDER BY seq, move_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS round
  FROM (
    SELECT m.*, lower(trim(m.action)) AS act,
           row_number() OVER (PARTITION BY m.move_id ORDER BY m.received_ts) AS copy_rn
    FROM moves m WHERE m.game_id IN (SELECT game_id FROM games)
  ) WHERE copy_rn = 1
),
kg AS (SELECT g.*, b.variant, b.height, b.width, b.connect, b.mines_num
       FROM games g JOIN boards b USING (board_id)),
kclean AS (SELECT c.*, kg.board_id, kg.variant, kg.height, kg.width, kg.connect,
                  kg.mines_num, kg.player_id, kg.opened_ts
           FROM clean c JOIN kg USING (game_id))
"""

DAILY_ACTIVITY_SQL = "WITH " + CLEAN_CLICKS_SQL + """,
pg AS (SELECT game_id, count(*) AS clicks,
              count(DISTINCT CASE WHEN NOT is_restart THEN round END) AS rounds
       FROM kclean GROUP BY game_id)
SELECT CAST(opened_ts AS DATE) AS day, variant, count(*)::BIGINT AS games,
       coalesce(sum(rounds), 0)::BIGINT AS rounds, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       count(DISTINCT player_id)::BIGINT AS players,
       count(*) FILTER (WHERE player_id IS NULL)::BIGINT AS guest_games
FROM kg LEFT JOIN pg USING (game_id) GROUP BY 1, 2
"""

ROUND_ASSIGNMENT_SQL = "WITH " + CLEAN_CLICKS_SQL + """
SELECT move_id, game_id, seq, action, round, is_restart,
       CASE WHEN NOT is_restart THEN row_number() OVER (
         PARTITION BY game_id, round, is_restart ORDER BY seq, move_id) END::BIGINT AS step
FROM clean
"""

ROUND_SUMMARY_SQL = "WITH " + CLEAN_CLICKS_SQL + """,
rs AS (SELECT game_id, count(*) AS restarts FROM clean WHERE is_restart GROUP BY game_id)
SELECT game_id, round, variant, count(*)::BIGINT AS clicks, min(ts) AS started, max(ts) AS ended,
       floor(date_diff('microsecond', min(ts), max(ts)) / 1e6)::BIGINT AS elapsed_s,
       coalesce(max(rs.restarts), 0) > round AS restarted
FROM kclean LEFT JOIN rs USING (game_id)
WHERE NOT is_restart GROUP BY game_id, round, variant
"""

ARRIVAL_LAG_PROFILE_SQL = """
SELECT CAST(received_ts AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS null_ts,
       count(*) FILTER (WHERE date_diff('microsecond', ts, received_ts) > 60000000)::BIGINT AS late,
       max(floor(date_diff('microsecond', ts, received_ts) / 1e6))::BIGINT AS max_lag_s,
       CASE WHEN count(ts) > 0 THEN
         (count(*) FILTER (WHERE date_diff('microsecond', ts, received_ts) > 60000000))::DOUBLE
         / count(ts) END AS late_share
FROM moves GROUP BY 1
"""

DUPLICATE_CLICK_REPORT_SQL = """
WITH d AS (SELECT move_id, received_ts, count(*) AS n FROM (SELECT DISTINCT * FROM moves) x
           GROUP BY ALL),
r AS (SELECT move_id, count(*) AS stored FROM moves GROUP BY move_id),
pm AS (SELECT move_id, min(received_ts) AS first_rt, count(DISTINCT received_ts) AS arrivals,
              sum(n) AS distinct_rows FROM d GROUP BY move_id)
SELECT CAST(first_rt AS DATE) AS day, count(*)::BIGINT AS moves, sum(stored)::BIGINT AS stored,
       sum(stored - distinct_rows)::BIGINT AS exact_repeats, sum(arrivals - 1)::BIGINT AS resends
FROM pm JOIN r USING (move_id) GROUP BY 1
"""

FIRST_CLICK_PER_CELL_SQL = "WITH " + CLEAN_CLICKS_SQL + """,
t AS (SELECT *, row_number() OVER (PARTITION BY game_id, round, "row", col ORDER BY seq, move_id) AS rn,
             count(*) OVER (PARTITION BY game_id, round, "row", col) AS touches
      FROM kclean WHERE action IN ('click', 'flag') AND "row" BETWEEN 0 AND height - 1
        AND col BETWEEN 0 AND width - 1)
SELECT game_id, round, "row", col, move_id, seq, action, ts, touches::BIGINT AS touches
FROM t WHERE rn = 1
"""

CLICK_HEATMAP_SQL = "WITH " + CLEAN_CLICKS_SQL + """,
cnt AS (SELECT board_id, "row", col, count(*) AS clicks FROM kclean
        WHERE action = 'click' AND "row" BETWEEN 0 AND height - 1 AND col BETWEEN 0 AND width - 1
        GROUP BY ALL),
grid AS (SELECT board_id, r AS "row", c AS col FROM boards,
         range(0, height) t1(r), range(0, width) t2(c))
SELECT board_id, "row", col, coalesce(clicks, 0)::BIGINT AS clicks,
       CASE WHEN sum(coalesce(clicks, 0)) OVER (PARTITION BY board_id) > 0 THEN
         coalesce(clicks, 0)::DOUBLE / sum(coalesce(clicks, 0)) OVER (PARTITION BY board_id) END AS share
FROM grid LEFT JOIN cnt USING (board_id, "row", col)
"""

MISSING_CLICKS_SQL = """
WITH c AS (SELECT move_id, game_id, seq, lower(trim(action)) = 'restart' AS restart FROM (
             SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY received_ts) AS rn
             FROM moves WHERE game_id IN (SELECT game_id FROM games)) WHERE rn = 1),
n AS (SELECT game_id, unnest(range(1, max(seq) + 1)) AS seq FROM c GROUP BY game_id),
m AS (SELECT game_id, seq, seq - row_number() OVER (PARTITION BY game_id ORDER BY seq) AS grp
      FROM n ANTI JOIN c USING (game_id, seq)),
g AS (SELECT game_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS missing FROM m
      GROUP BY game_id, grp)
SELECT g.game_id, first_seq, last_seq, missing,
       (SELECT count(*) FROM c WHERE c.game_id = g.game_id AND c.restart AND c.seq < g.first_seq)::BIGINT AS round
FROM g
"""

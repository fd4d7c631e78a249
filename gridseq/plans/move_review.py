"""Review of two-player moves: chances taken and missed, and an opening explorer.

Connect Four boards are kept as whole numbers with one bit per cell, column
by column from the bottom up, and an always empty bit above each column. All
cells that would complete a run are then found at once by shifts. One row per
round reaches Python, with at most as many moves as the board has cells.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.plans.two_player import ROUND, judged_moves, round_boards
from gridseq.sources.tables import Tables, job

ship_with_tasks(__name__)

QUALITY_SCHEMA = ("move_id long, game_id long, round long, step long, value long, chances long, "
                  "threats long, wins boolean, blocks boolean, left_open long")
MISSED_SCHEMA = ("game_id long, round long, board_id long, winner long, win_seq long, "
                 "client_outcome string, client_winner long, client_win_seq long, extra_moves long")


def column_bits(height: int, width: int) -> int:
    """The bottom cell of every column."""
    return sum(1 << (c * (height + 1)) for c in range(width))


def completing_cells(pieces: int, connect: int, steps, board: int) -> int:
    """Cells where one more piece makes a run of ``connect`` or longer along ``steps``."""
    found = 0
    for step in steps:
        above, below = [board], [board]
        for i in range(1, connect):
            above.append(above[-1] & (pieces >> i * step))
            below.append(below[-1] & (pieces << i * step))
        for i in range(connect):
            found |= above[i] & below[connect - 1 - i]
    return found


def adjoining(pieces: int, cell: int, step: int, most: int) -> int:
    """Pieces next to each other from ``cell`` on in direction ``step``, counted up to ``most``."""
    count = 0
    while count < most:
        cell += step
        if cell < 0 or not pieces >> cell & 1:
            break
        count += 1
    return count


def _connect_four_lines(t: Tables, step: str) -> DataFrame:
    """One row per Connect Four round with its moves in the order of ``step``."""
    j = judged_moves(t, ("connect4",))
    move = F.struct(F.col(step).alias("step"), "move_id", "seq",
                    (F.col("col") * (F.col("height") + 1) + F.col("height") - 1 - F.col("row")).alias("bit"))
    lines = (j.groupBy(*ROUND, "board_id", "height", "width", "connect")
              .agg(F.array_sort(F.collect_list(F.when(F.col(step).isNotNull(), move))).alias("moves"),
                   F.max(F.when(F.col("wins"), F.col("step"))).alias("win_step")))
    return lines.select(*ROUND, "board_id", "height", "width", "connect", "win_step",
                        F.col("moves.move_id").alias("move_ids"), F.col("moves.seq").alias("seqs"),
                        F.col("moves.bit").alias("bits"))


def _grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rounds in batches:
        rows = []
        for r in rounds.itertuples(index=False):
            height, connect = int(r.height), int(r.connect)
            bottom = column_bits(height, int(r.width))
            board = bottom * ((1 << height) - 1)
            steps = (1, height, height + 1, height + 2)
            mine = theirs = 0
            for at, (move_id, bit) in enumerate(zip(r.move_ids, r.bits)):
                cell = 1 << int(bit)
                open_now = ((mine | theirs) + bottom) & board
                chances = completing_cells(mine, connect, steps, board) & open_now
                answers = completing_cells(theirs, connect, steps, board)
                wins = bool(chances & cell)
                mine |= cell
                open_next = ((mine | theirs) + bottom) & board
                rows.append((move_id, r.game_id, r.round, at + 1, 1 + at % 2, chances.bit_count(),
                             (answers & open_now).bit_count(), wins, bool(answers & open_now & cell),
                             0 if wins else (answers & open_next).bit_count()))
                mine, theirs = theirs, mine
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in QUALITY_SCHEMA.split(", ")])


@job
def connect_four_move_quality(t: Tables) -> DataFrame:
    """Grade every accepted Connect Four move: wins taken, threats blocked or left open.

    ``chances`` and ``threats`` count the cells where the mover and the
    opponent could win at once before the move, ``left_open`` the opponent's
    after it.
    """
    return _connect_four_lines(t, "step").mapInPandas(_grade, QUALITY_SCHEMA)


def _overlooked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rounds in batches:
        rows = []
        for r in rounds.itertuples(index=False):
            height, need, win_at = int(r.height), int(r.connect) - 1, int(r.win_step) - 1
            board = column_bits(height, int(r.width)) * ((1 << height) - 1)
            sides, seen = [0, 0], None
            for at, bit in enumerate(map(int, r.bits)):
                own = sides[at % 2]
                if at >= win_at:
                    left, right = (adjoining(own, bit, s, need) for s in (-height - 1, height + 1))
                    upright = completing_cells(own, need + 1, (1, height, height + 2), board)
                    if right == need or left + right == need or upright >> bit & 1:
                        seen = at
                        break
                sides[at % 2] |= 1 << bit
            if seen == win_at:
                continue
            last = len(r.bits) - 1 if seen is None else seen
            outcome = "win" if seen is not None else "draw" if len(r.bits) == board.bit_count() else "open"
            rows.append((r.game_id, r.round, r.board_id, 1 + win_at % 2, r.seqs[win_at], outcome,
                         None if seen is None else 1 + seen % 2, None if seen is None else r.seqs[seen],
                         last - win_at))
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in MISSED_SCHEMA.split(", ")])
        yield found.astype({"client_winner": "Int64", "client_win_seq": "Int64"})


@job
def missed_wins(t: Tables) -> DataFrame:
    """Connect Four rounds in which the client's win check overlooked a win.

    Along the row, the client sees a win only if the pieces right of the move
    suffice, or those on both sides add up to exactly the missing number. Such
    rounds went on for the players; the replay tells how they ended.
    """
    won = _connect_four_lines(t, "line_step").filter(F.col("win_step").isNotNull())
    return won.mapInPandas(_overlooked, MISSED_SCHEMA)


@job
def position_book(t: Tables) -> DataFrame:
    """For every two-player position reached: the moves made there and how their rounds ended.

    ``position`` spells the board before the move, row by row from the top,
    with a dot for each empty cell. Frequent positions are counted in part
    before the shuffle.
    """
    b = round_boards(t)
    per_move = b.select("board_id", "winner", (F.size("moves") == F.col("height") * F.col("width")).alias("full"),
                        "board_cells", F.explode("moves").alias("m"))
    earlier = lambda c: F.coalesce(F.when(c["step"] < F.col("m.step"), c["value"].cast("string")), F.lit("."))
    won = F.col("winner").isNotNull()
    return (per_move.select("board_id", F.array_join(F.transform("board_cells", earlier), "").alias("position"),
                            "m.row", "m.col", "m.value", "winner", "full")
            .groupBy("board_id", "position", "row", "col")
            .agg(F.count(F.lit(1)).alias("rounds"),
                 F.count_if(F.col("winner") == F.col("value")).alias("mover_wins"),
                 F.count_if(F.col("winner") != F.col("value")).alias("mover_losses"),
                 F.count_if(~won & F.col("full")).alias("draws"),
                 F.count_if(~won & ~F.col("full")).alias("open")))

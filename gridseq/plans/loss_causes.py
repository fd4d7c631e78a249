"""Why Minesweeper rounds were lost: what the player could have known."""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.plans.minesweeper import ROUND, replay
from gridseq.sources.tables import Tables, job

ship_with_tasks(__name__)

CAUSES_SCHEMA = ("game_id long, round long, board_id long, row long, col long, cause string, "
                 "revealed long, known_safe long, known_mines long")


@lru_cache(maxsize=64)
def neighborhoods(height: int, width: int) -> list[int]:
    """The up to eight neighbours of every cell, as bits of row-major cell numbers."""
    found = []
    for cell in range(height * width):
        r, c = divmod(cell, width)
        found.append(sum(1 << (i * width + j) for i in range(max(0, r - 1), min(height, r + 2))
                         for j in range(max(0, c - 1), min(width, c + 2)) if (i, j) != (r, c)))
    return found


def deduce(height: int, width: int, mines: int, revealed: list[int]) -> tuple[int, int]:
    """Cells known to be safe and known to be mines, given the revealed cells' counts."""
    near = neighborhoods(height, width)
    board = (1 << height * width) - 1
    covered = board & ~sum(1 << c for c in revealed)
    facts = [(near[c] & covered, (near[c] & mines).bit_count()) for c in revealed]
    facts = [f for f in facts if f[0]] + [(covered, mines.bit_count())]
    safe = known = 0
    before = None
    while before != (safe, known):
        before, undecided = (safe, known), []
        for cells, count in facts:
            if (cells & known).bit_count() == count:
                safe |= cells & ~known
            elif (cells & ~safe).bit_count() == count:
                known |= cells & ~safe
            else:
                undecided.append((cells, count))
        facts = undecided
    return safe, known


def _explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rounds in batches:
        rows = []
        for r in rounds.itertuples(index=False):
            mines = sum(1 << int(m) for m in r.mine_idx)
            shown = [int(c) for c in r.revealed]
            fatal = next(c for c in shown if mines >> c & 1)
            shown.remove(fatal)
            safe, known = deduce(int(r.height), int(r.width), mines, shown)
            cause = "known_mine" if known >> fatal & 1 else "needless_guess" if safe else "forced_guess"
            rows.append((r.game_id, r.round, r.board_id, *divmod(fatal, int(r.width)), cause, len(shown),
                         safe.bit_count(), known.bit_count()))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CAUSES_SCHEMA.split(", ")])


@job
def minesweeper_loss_causes(t: Tables) -> DataFrame:
    """Whether each lost round ended on a provable mine, a needless guess or a forced one.

    A shown count equal to the known mines around it makes the other covered
    neighbours safe; one equal to the neighbours not known safe makes them all
    mines. Both rules also hold for the whole board and its number of mines,
    and are applied until nothing changes.
    """
    lost = replay(t).filter(F.col("outcome") == "fail")
    return lost.select(*ROUND, "board_id", "height", "width", "revealed", "mine_idx").mapInPandas(
        _explain, CAUSES_SCHEMA)

"""Causes of lost Minesweeper rounds against rules applied to plain sets of cells."""

import pytest

from gridseq.plans import loss_causes, minesweeper
from gridseq.sources.tables import Tables
from tests.oracle import rows_of, spark_rows


def around(cell, h, w):
    r, c = cell
    return {(i, j) for i in range(r - 1, r + 2) for j in range(c - 1, c + 2)
            if (i, j) != cell and 0 <= i < h and 0 <= j < w}


def known_cells(h, w, mines, revealed):
    covered = {(r, c) for r in range(h) for c in range(w)} - revealed
    facts = [(around(c, h, w) & covered, len(around(c, h, w) & mines)) for c in revealed] + [(covered, len(mines))]
    safe, known, before = set(), set(), None
    while before != (len(safe), len(known)):
        before = len(safe), len(known)
        for cells, count in facts:
            if len(cells & known) == count:
                safe |= cells - known
            if len(cells - safe) == count:
                known |= cells - safe
    return safe, known


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_causes_match_plain_rules(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    expected = []
    for r in minesweeper.replay(t).filter("outcome = 'fail'").collect():
        cells = lambda numbers: {divmod(i, r.width) for i in numbers}
        mines = cells(r.mine_idx)
        (fatal,) = cells(r.revealed) & mines
        revealed = cells(r.revealed) - mines
        safe, known = known_cells(r.height, r.width, mines, revealed)
        cause = "known_mine" if fatal in known else "needless_guess" if safe else "forced_guess"
        expected.append((r.game_id, r.round, r.board_id, *fatal, cause, len(revealed), len(safe), len(known)))
    assert expected
    assert spark_rows(loss_causes.minesweeper_loss_causes(t)) == rows_of(expected)


def test_a_shown_count_proves_mines_and_safe_cells():
    # A 1 x 4 board with mines in cells 1 and 3; cells 0 and 2 are revealed.
    assert loss_causes.deduce(1, 4, 0b1010, [0, 2]) == (0, 0b1010)
    # Cell 0 shows no mine around it, so cell 1 is safe.
    assert loss_causes.deduce(1, 4, 0b0100, [0]) == (0b0010, 0)

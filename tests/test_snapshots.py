"""Saved-board checks on small hand-built boards (board 102 is 6 x 7)."""

from gridseq.plans import snapshots
from tests.tables import game, make_tables, ts


def test_snapshot_checks(spark):
    board = [[None] * 7 for _ in range(5)] + [[1, 2] + [None] * 5]
    floating = [[None] * 7 for _ in range(4)] + [[1] + [None] * 6, [None, 2] + [None] * 5]
    ragged = [[None] * 7 for _ in range(4)] + [[1, 2, 1], [2, 1]]
    snaps = [(1, 1, 0, ts(0), 2, 1, board), (2, 1, 0, ts(1), 2, 1, floating),
             (3, 1, 0, ts(2), 5, 1, ragged), (4, 1, 0, ts(3), 2, 1, board)]
    t = make_tables(spark, games=[game(1, 102)], snapshots=snaps)
    v = {r.snapshot_id: r for r in snapshots.validate_snapshots(t).collect()}
    assert v[1].valid and v[1].duplicate_of is None and v[4].duplicate_of == 1
    assert not v[2].gravity_ok and v[2].shape_ok
    assert v[3].gravity_ok and not v[3].shape_ok and v[3].pieces == 5
    assert v[3].balance_ok and v[3].steps_ok


def test_validate_snapshots_matches_python(spark, sf001):
    import pandas as pd

    from gridseq.sources.tables import Tables

    read = lambda n: pd.read_parquet(f"{sf001}/{n}.parquet", dtype_backend="numpy_nullable")
    games = read("games").merge(read("boards"), on="board_id")
    games = games[games.variant.isin(["connect4", "tictactoe"])].set_index("game_id")
    snaps = read("snapshots")
    expected = {}
    groups = {}
    for s in snaps.itertuples():
        key = (s.game_id, s.round, s.steps, repr([None if r is None else list(r) for r in s.cells]))
        groups.setdefault(key, []).append(s.snapshot_id)
    for s in snaps.itertuples():
        if s.game_id not in games.index:
            continue
        g = games.loc[s.game_id]
        c4 = g.variant == "connect4"
        cells = [None if r is None else [None if pd.isna(x) else int(x) for x in r] for r in s.cells]
        shape = len(cells) == g.height and all(r is not None and len(r) == g.width for r in cells)
        present = [x for r in cells if r is not None for x in r if x is not None]
        values = all(x in ((1, 2) if c4 else (0, 1)) for x in present)
        first = sum(x == (1 if c4 else 0) for x in present)
        second = sum(x == (2 if c4 else 1) for x in present)
        gravity = True
        if c4:
            for i in range(len(cells) - 1):
                row, below = cells[i], cells[i + 1]
                if row is None or below is None:
                    continue
                for j in range(min(len(row), len(below))):
                    if row[j] is not None and below[j] is None:
                        gravity = False
        key = (s.game_id, s.round, s.steps, repr([None if r is None else list(r) for r in s.cells]))
        smaller = [i for i in groups[key] if i < s.snapshot_id]
        balance = first in (second, second + 1)
        steps_ok = len(present) == s.steps
        expected[s.snapshot_id] = (shape, values, balance, steps_ok, gravity, len(present),
                                   min(smaller) if smaller else None,
                                   shape and values and balance and steps_ok and gravity)
    got = {r.snapshot_id: (r.shape_ok, r.values_ok, r.balance_ok, r.steps_ok, r.gravity_ok,
                           r.pieces, r.duplicate_of, r.valid)
           for r in snapshots.validate_snapshots(Tables(spark, sf001)).collect()}
    assert got == expected

import math

import pandas as pd
import pytest

from gridseq.plans import minesweeper
from tests.replay import MinesweeperReplay
from tests.tables import game, make_tables, moves_from, ts


def _read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def clean_rounds(folder, variant):
    """Clean clicks of games on boards of one variant, from raw files with pandas."""
    games, boards = _read(folder, "games"), _read(folder, "boards")
    moves = _read(folder, "moves")
    g = games.merge(boards, on="board_id")
    g = g[g["variant"] == variant]
    m = moves[moves["game_id"].isin(games["game_id"])]
    m = m.sort_values(["move_id", "received_ts"]).drop_duplicates("move_id")
    m = m[m["game_id"].isin(g["game_id"])].copy()
    m["action"] = m["action"].map(lambda a: a.strip(" ").lower() if isinstance(a, str) else a)
    m = m.sort_values(["game_id", "seq", "move_id"])
    restart = (m["action"] == "restart").astype(int)
    m["round"] = restart.groupby(m["game_id"]).cumsum() - restart
    return m.merge(g[["game_id", "board_id", "height", "width", "mines_num"]], on="game_id")


def chosen_layouts(folder):
    games, boards = _read(folder, "games"), _read(folder, "boards")
    lay = _read(folder, "mine_layouts")
    g = games.merge(boards, on="board_id")
    g = g[g["variant"] == "minesweeper"]
    lay = lay.merge(g[["game_id", "height", "width", "mines_num"]], on="game_id")
    lay = lay.sort_values(["game_id", "round", "created_ts", "layout_id"])
    out = {}
    for (gid, rnd), grp in lay.groupby(["game_id", "round"], sort=False):
        first = grp.iloc[0]
        rows = [list(r) if r is not None else None for r in first["mines"]]
        ok = len(rows) == first["height"] and all(
            r is not None and len(r) == first["width"] and all(x is not None for x in r)
            for r in rows)
        mines = {(i, j) for i, r in enumerate(rows) if r is not None
                 for j, x in enumerate(r) if x}
        out[(gid, rnd)] = (ok and len(mines) == first["mines_num"], mines)
    return out


def replayed_results(folder):
    clicks = clean_rounds(folder, "minesweeper")
    layouts = chosen_layouts(folder)
    expected = {}
    for (gid, rnd), rows in clicks[clicks["action"] != "restart"].groupby(["game_id", "round"]):
        valid, mines = layouts.get((gid, rnd), (False, None))
        if not valid:
            continue
        r0 = rows.iloc[0]
        h, w, cap = int(r0["height"]), int(r0["width"]), int(r0["mines_num"])
        game_state = MinesweeperReplay(h, w, cap, mines)
        click_ts, end_idx = [], None
        for row in rows.itertuples():
            rr = None if pd.isna(row.row) else int(row.row)
            cc = None if pd.isna(row.col) else int(row.col)
            on = rr is not None and cc is not None and 0 <= rr < h and 0 <= cc < w
            before = game_state.outcome
            game_state.apply(row.action, rr, cc, int(row.seq))
            if row.action == "click" and on:
                click_ts.append(None if pd.isna(row.ts) else row.ts)
                if before == "open" and game_state.outcome != "open":
                    end_idx = len(click_ts) - 1

        def effective(i):
            while i >= 0 and click_ts[i] is None:
                i -= 1
            return click_ts[i] if i >= 0 else None

        elapsed = None
        if click_ts:
            start = click_ts[0]
            end = effective(end_idx if end_idx is not None else len(click_ts) - 1)
            if start is not None and end is not None:
                elapsed = math.floor((end - start).total_seconds())
        expected[(gid, rnd)] = (game_state.outcome, len(game_state.revealed),
                                len(game_state.flagged), cap - len(game_state.flagged),
                                game_state.end_seq, elapsed)
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_match_replay(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = replayed_results(path)
    got = {(r.game_id, r.round): (r.outcome, r.reveals, r.flags, r.mines_left, r.end_seq, r.elapsed_s)
           for r in minesweeper.minesweeper_results(spark, path).collect()}
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flag_actions_match_capped_toggle(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    clicks = clean_rounds(path, "minesweeper")
    expected = {}
    for _, rows in clicks.groupby(["game_id", "round"]):
        active = set()
        for row in rows.itertuples():
            if row.action != "flag" or pd.isna(row.row) or pd.isna(row.col):
                continue
            if not (0 <= row.row < row.height and 0 <= row.col < row.width):
                continue
            cell = (row.row, row.col)
            if cell in active:
                active.discard(cell)
                act = "off"
            elif len(active) < row.mines_num:
                active.add(cell)
                act = "on"
            else:
                act = "rejected"
            expected[row.move_id] = (act, len(active), row.mines_num - len(active))
    got = {r.move_id: (r.action, r.active_count, r.remaining)
           for r in minesweeper.flag_actions(spark, path).collect()}
    assert got == expected


def test_final_display_and_reconciliation(spark):
    # Board 301 is 3 x 4 with 3 mines at (0,0), (1,1) and (2,3).
    mines = [[True, False, False, False], [False, True, False, False],
             [False, False, False, True]]
    layouts = [(1, 1, 0, ts(0), mines)]
    cells = [("flag", 0, 0), ("flag", 0, 1), ("click", 0, 2), ("click", 0, 1),
             ("click", 2, 3)]
    t = make_tables(spark, games=[game(1, 301)], moves=moves_from(1, cells),
                    mine_layouts=layouts)
    res = minesweeper.minesweeper_results(t).collect()
    assert [(r.outcome, r.reveals, r.flags, r.mines_left, r.end_seq) for r in res] == \
        [("fail", 2, 2, 1, 5)]
    disp = {(r.row, r.col): (r.status, r.neighbors)
            for r in minesweeper.minesweeper_final_display(t).collect()}
    assert disp[(0, 0)] == ("flag", None)
    assert disp[(0, 1)] == ("wrong_flag", None)
    assert disp[(0, 2)] == ("revealed", 1)
    assert disp[(1, 1)] == ("mine", None)
    assert disp[(2, 3)] == ("mine", None)
    assert disp[(2, 0)] == ("hidden", None)
    labels = {(r.row, r.col): r.label for r in minesweeper.flag_reconciliation(t).collect()}
    assert labels[(0, 0)] == "correct" and labels[(0, 1)] == "false_flag"
    assert labels[(1, 1)] == "missed" and labels[(2, 3)] == "missed"
    assert sum(v == "clear" for v in labels.values()) == 8
    counts = {(r.row, r.col): r.neighbors for r in minesweeper.mine_neighbor_counts(t).collect()}
    assert counts[(0, 1)] == 2 and counts[(1, 0)] == 2 and counts[(2, 2)] == 2
    assert (0, 0) not in counts and len(counts) == 9


def replayed_cells(folder):
    """Per-cell display status, neighbour count and flag label of every replayed round."""
    clicks = clean_rounds(folder, "minesweeper")
    layouts = chosen_layouts(folder)
    display, labels = {}, {}
    for (gid, rnd), rows in clicks[clicks["action"] != "restart"].groupby(["game_id", "round"]):
        valid, mines = layouts.get((gid, rnd), (False, None))
        if not valid:
            continue
        r0 = rows.iloc[0]
        h, w, cap = int(r0["height"]), int(r0["width"]), int(r0["mines_num"])
        game_state = MinesweeperReplay(h, w, cap, mines)
        for row in rows.itertuples():
            rr = None if pd.isna(row.row) else int(row.row)
            cc = None if pd.isna(row.col) else int(row.col)
            game_state.apply(row.action, rr, cc, int(row.seq))
        out = game_state.outcome
        for r in range(h):
            for c in range(w):
                cell = (r, c)
                mine, flag = cell in mines, cell in game_state.flagged
                if out == "fail" and flag:
                    status = "flag" if mine else "wrong_flag"
                elif out == "fail" and mine:
                    status = "mine"
                elif out == "win" and mine:
                    status = "flag"
                elif cell in game_state.revealed:
                    status = "revealed"
                elif flag:
                    status = "flag"
                else:
                    status = "hidden"
                near = sum((r + a, c + b) in mines for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b)
                display[(gid, rnd, r, c)] = (status, near if status == "revealed" else None)
                labels[(gid, rnd, r, c)] = ("correct" if flag and mine else "false_flag" if flag
                                            else "missed" if mine else "clear")
    return display, labels


def test_final_display_and_labels_match_replay(spark, data_root):
    path = f"{data_root}/sf0.01"
    display, labels = replayed_cells(path)
    got = {(r.game_id, r.round, r.row, r.col): (r.status, r.neighbors)
           for r in minesweeper.minesweeper_final_display(spark, path).collect()}
    assert got == display
    got = {(r.game_id, r.round, r.row, r.col): r.label
           for r in minesweeper.flag_reconciliation(spark, path).collect()}
    assert got == labels


def test_neighbor_counts_match_layouts(spark, data_root):
    path = f"{data_root}/sf0.01"
    expected = {}
    lay = chosen_layouts(path)
    dims = _read(path, "games").merge(_read(path, "boards"), on="board_id").set_index("game_id")
    for (gid, rnd), (valid, mines) in lay.items():
        if not valid:
            continue
        h, w = int(dims.loc[gid, "height"]), int(dims.loc[gid, "width"])
        for r in range(h):
            for c in range(w):
                if (r, c) not in mines:
                    expected[(gid, rnd, r, c)] = sum((r + a, c + b) in mines for a in (-1, 0, 1)
                                                     for b in (-1, 0, 1) if a or b)
    got = {(x.game_id, x.round, x.row, x.col): x.neighbors
           for x in minesweeper.mine_neighbor_counts(spark, path).collect()}
    assert got == expected

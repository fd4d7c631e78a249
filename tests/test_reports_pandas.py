"""Aggregate jobs recomputed with pandas from their inputs (sf0.01)."""

import math
import unicodedata
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from gridseq.plans import minesweeper, snapshots, two_player
from gridseq.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def pd_tables(sf001):
    # Nullable integer dtypes keep 64-bit ids exact where a column has nulls.
    return {n: pd.read_parquet(f"{sf001}/{n}.parquet", dtype_backend="numpy_nullable")
            for n in ("boards", "games", "players", "snapshots", "mine_layouts")}


@pytest.fixture(scope="module")
def ms_results(t):
    return minesweeper.minesweeper_results(t).toPandas()


@pytest.fixture(scope="module")
def two_results(t):
    return two_player.round_results(t).toPandas()


def rows(df, cols):
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else
                        (round(v, 9) if isinstance(v, float) else v) for v in r)
                  for r in df[cols].itertuples(index=False))


def spark_rows(sdf, cols):
    return rows(sdf.toPandas(), cols)


def test_time_percentiles(t, ms_results):
    won = ms_results[(ms_results.outcome == "win") & ms_results.elapsed_s.notna()]
    exp = []
    for b, g in won.groupby("board_id"):
        v = sorted(int(x) for x in g.elapsed_s)
        n = len(v)
        exp.append((b, n, v[math.ceil(0.5 * n) - 1], v[math.ceil(0.9 * n) - 1], v[0], v[-1]))
    cols = ["board_id", "wins", "p50", "p90", "min_s", "max_s"]
    assert spark_rows(minesweeper.minesweeper_time_percentiles(t), cols) == sorted(exp)


def test_two_player_reports(t, two_results, pd_tables):
    r = two_results
    first = np.where(r.variant == "connect4", 1, 0)
    r = r.assign(first=first)
    exp = []
    for b, g in r.groupby("board_id"):
        wins = g[g.outcome == "win"]
        fw = int((wins.winner == wins["first"]).sum())
        sw = len(wins) - fw
        exp.append((b, len(g), fw, sw, int((g.outcome == "draw").sum()),
                    int((g.outcome == "open").sum()), fw / (fw + sw) if fw + sw else None))
    cols = ["board_id", "rounds", "first_wins", "second_wins", "draws", "open", "first_share"]
    assert spark_rows(two_player.first_mover_advantage(t), cols) == rows(pd.DataFrame(exp, columns=cols), cols)

    c4 = r[(r.variant == "connect4") & r.first_column.notna()]
    exp = []
    for (b, fc), g in c4.groupby(["board_id", "first_column"]):
        fw = int((g.winner == 1).sum())
        exp.append((b, int(fc), len(g), fw, int((g.winner == 2).sum()),
                    int((g.outcome == "draw").sum()), int((g.outcome == "open").sum()), fw / len(g)))
    cols = ["board_id", "first_column", "rounds", "first_wins", "second_wins", "draws", "open",
            "first_win_rate"]
    assert spark_rows(two_player.connect_four_opening_stats(t), cols) == \
        rows(pd.DataFrame(exp, columns=cols), cols)


def test_rejected_click_rates(t):
    j = (two_player.judged_moves(t).filter("player_id is not null")
         .select("player_id", "variant", "accepted", "reason").toPandas())
    exp = []
    reasons = ["after_end", "not_click", "bad_cell", "occupied", "unsupported"]
    for (pid, v), g in j.groupby(["player_id", "variant"]):
        acc = int(g.accepted.sum())
        exp.append((pid, v, len(g), acc, *[int((g.reason == x).sum()) for x in reasons],
                    (len(g) - acc) / len(g)))
    cols = ["player_id", "variant", "judged", "accepted", *reasons, "refused_share"]
    assert spark_rows(two_player.rejected_click_rates(t), cols) == \
        rows(pd.DataFrame(exp, columns=cols), cols)


def _zero_regions(grid, w):
    h = len(grid)
    mine = {(r, c) for r in range(h) for c in range(w) if grid[r][c]}
    near = lambda r, c: [(r + a, c + b) for a in (-1, 0, 1) for b in (-1, 0, 1)
                         if (a or b) and 0 <= r + a < h and 0 <= c + b < w]
    count = {(r, c): sum(p in mine for p in near(r, c)) for r in range(h) for c in range(w)}
    zeros = {p for p, n in count.items() if n == 0 and p not in mine}
    parent = {p: p for p in zeros}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p
    for p in zeros:
        for q in near(*p):
            if q in zeros:
                parent[find(p)] = find(q)
    groups = defaultdict(list)
    for p in zeros:
        groups[find(p)].append(p)
    regions = {}
    for members in groups.values():
        border = {q for p in members for q in near(*p) if q not in zeros and q not in mine}
        regions[min(r * w + c for r, c in members)] = (len(members), len(border))
    adjacent_zero = {q for p in zeros for q in near(*p)}
    isolated = sum(1 for p, n in count.items()
                   if p not in mine and n > 0 and p not in adjacent_zero)
    return regions, isolated


def test_layout_regions_and_difficulty(t):
    played = minesweeper.played_layouts(t).select("game_id", "round", "width", "mines",
                                                  "height", "mines_num").collect()
    exp_regions, exp_diff = set(), set()
    for p in played:
        regions, isolated = _zero_regions([list(r) for r in p.mines], p.width)
        for rid, (zeros, border) in regions.items():
            exp_regions.add((p.game_id, p["round"], rid, zeros, border))
        exp_diff.add((p.game_id, p["round"], len(regions), isolated, len(regions) + isolated,
                      p.height * p.width - p.mines_num))
    got = {tuple(r) for r in minesweeper.layout_zero_regions(t).collect()}
    assert got == exp_regions
    got = {(r.game_id, r.round, r.openings, r.isolated, r.clicks_needed, r.safe)
           for r in minesweeper.layout_difficulty(t).collect()}
    assert got == exp_diff

"""Ratings against their optimality conditions; accounts without rest."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from gridseq.plans import ratings
from gridseq.plans.minesweeper import minesweeper_results
from gridseq.sources.tables import Tables
from tests.tables import make_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_are_the_most_likely_ones(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    owner = {g.game_id: g.player_id for g in t.games.collect() if g.player_id is not None}
    played, won = Counter(), Counter()
    for r in minesweeper_results(t).collect():
        if r.outcome != "open" and r.game_id in owner:
            played[owner[r.game_id], r.board_id] += 1
            won[owner[r.game_id], r.board_id] += r.outcome == "win"
    got = {r.player_id: r for r in ratings.player_skill_ratings(t).collect()}
    players, boards = sorted({p for p, _ in played}), sorted({b for _, b in played})
    n = np.array([[played[p, b] for b in boards] for p in players])
    w = np.array([[won[p, b] for b in boards] for p in players])
    assert sorted(got) == players
    assert [(got[p].rounds, got[p].wins) for p in players] == list(zip(n.sum(axis=1), w.sum(axis=1)))
    # The sum to maximise is concave, so only its best point is flat in every direction.
    skill = np.log([got[p].odds for p in players])
    low, high = np.full(len(boards), -1e4), np.full(len(boards), 1e4)
    for _ in range(100):
        mid = (low + high) / 2
        chance = 1 / (1 + np.exp(np.clip(mid - skill[:, None], -700, 700)))
        rising = (n * chance - w).sum(axis=0) - mid > 0
        low, high = np.where(rising, mid, low), np.where(rising, high, mid)
    assert np.abs((w - n * chance).sum(axis=1) - skill).max() < 1e-4


def test_only_accounts_without_rest_are_reported(spark):
    def click(player, at):
        return (player * 10_000 + at, player, player, at, start + dt.timedelta(hours=at), start, "click", 0, 0, None)

    start = dt.datetime(2026, 3, 1)
    always = [click(1, at) for at in range(0, 24 * 20, 5)]
    sleeper = [click(2, at) for at in range(24 * 20) if at % 24 < 16]
    rare = [click(3, at) for at in range(0, 24 * 5, 7)]
    t = make_tables(spark, moves=always + sleeper + rare, players=[(1, "auto", None, start)])
    assert [(r.player_id, r.handle, r.active_hours) for r in ratings.automated_accounts(t).collect()] == \
        [(1, "auto", 96)]

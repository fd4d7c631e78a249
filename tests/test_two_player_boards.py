"""Board-derived two-player jobs against plain-Python walks over the accepted moves."""

import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridseq.plans import two_player
from gridseq.sources.tables import Tables
from tests.tables import game, make_tables, moves_from

DIRS = {"h": (0, 1), "v": (1, 0), "d": (1, 1), "a": (1, -1)}


@pytest.fixture(scope="module")
def data(spark, sf001):
    t = Tables(spark, sf001)
    acc = (two_player.judged_moves(t).filter("accepted")
           .select("game_id", "round", "board_id", "variant", "height", "width", "connect",
                   "step", "seq", "row", "col", "value", "wins").collect())
    rounds = defaultdict(list)
    for m in acc:
        rounds[(m.game_id, m.round)].append(m)
    for ms in rounds.values():
        ms.sort(key=lambda m: m.step)
    return t, rounds


def run_through(board, h, w, r, c, v, d):
    dr, dc = DIRS[d]
    cells = [(r, c)]
    for sign in (1, -1):
        rr, cc = r + sign * dr, c + sign * dc
        while 0 <= rr < h and 0 <= cc < w and board.get((rr, cc)) == v:
            cells.append((rr, cc))
            rr, cc = rr + sign * dr, cc + sign * dc
    return cells


def test_first_threat(spark, data):
    t, rounds = data
    expected = {}
    for (g, rnd), ms in rounds.items():
        k = (ms[0].connect if ms[0].variant == "connect4" else ms[0].height) - 1
        board = {}
        for m in ms:
            board[(m.row, m.col)] = m.value
            key = (g, rnd, m.value)
            if key in expected:
                continue
            if any(len(run_through(board, m.height, m.width, m.row, m.col, m.value, d)) >= k
                   for d in DIRS):
                expected[key] = (m.seq, m.step, m.row, m.col)
    got = {(r.game_id, r.round, r.value): (r.seq, r.step, r.row, r.col)
           for r in two_player.first_threat(t).collect()}
    assert got == expected


def test_connect_four_runs(spark, data):
    t, rounds = data
    expected = set()
    for (g, rnd), ms in rounds.items():
        if ms[0].variant != "connect4":
            continue
        board = {(m.row, m.col): m.value for m in ms}
        h, w = ms[0].height, ms[0].width
        for (r, c), v in board.items():
            for d, (dr, dc) in DIRS.items():
                if board.get((r - dr, c - dc)) == v:
                    continue  # not the start of the run
                n = 0
                rr, cc = r, c
                while board.get((rr, cc)) == v:
                    n += 1
                    rr, cc = rr + dr, cc + dc
                if n >= 2:
                    line = {"h": r, "v": c, "d": r - c, "a": r + c}[d]
                    pos = c if d == "h" else r
                    expected.add((g, rnd, v, d, line, pos, n))
    got = {(r.game_id, r.round, r.value, r.dir, r.line, r.start_pos, r.length)
           for r in two_player.connect_four_runs(t).collect()}
    assert got == expected


def test_win_cell_frequency_and_boards(spark, data):
    t, rounds = data
    on_win, won = defaultdict(int), defaultdict(int)
    finals = {}
    for (g, rnd), ms in rounds.items():
        h, w = ms[0].height, ms[0].width
        board = {(m.row, m.col): m.value for m in ms}
        finals[(g, rnd)] = [[board.get((r, c)) for c in range(w)] for r in range(h)]
        winner = [m for m in ms if m.wins]
        if not winner:
            continue
        m = winner[0]
        k = m.connect if m.variant == "connect4" else m.height
        won[m.board_id] += 1
        cells = set()
        for d in DIRS:
            run = run_through(board, h, w, m.row, m.col, m.value, d)
            if len(run) >= k:
                cells.update(run)
        for cell in cells:
            on_win[(m.board_id, cell)] += 1
    got = two_player.win_cell_frequency(t).collect()
    for r in got:
        assert r.won_rounds == won.get(r.board_id, 0)
        assert r.on_win == on_win.get((r.board_id, (r.row, r.col)), 0)
    assert sum(r.on_win for r in got) == sum(on_win.values())
    boards = {(r.game_id, r.round): r.board for r in two_player.final_board_matrix(t).collect()}
    for key, board in finals.items():
        assert boards[key] == board


def test_board_replay(spark, data):
    t, rounds = data
    expected = {}
    for (g, rnd), ms in rounds.items():
        h, w = ms[0].height, ms[0].width
        board = [[None] * w for _ in range(h)]
        for m in ms:
            board[m.row][m.col] = m.value
            expected[(g, rnd, m.step)] = (m.seq, [row[:] for row in board])
    got = {(r.game_id, r.round, r.step): (r.seq, r.board)
           for r in two_player.board_replay(t).collect()}
    assert got == expected


def test_large_final_board_takes_time_by_its_cells(spark):
    n = 30
    order = [(r, c) for r in range(n) for c in range(n)]
    random.Random(5).shuffle(order)
    t = make_tables(spark, boards=[(1, "tictactoe", n, n, n, None, "Large")], games=[game(1, 1)],
                    moves=moves_from(1, order))
    started = time.monotonic()
    board = two_player.final_board_matrix(t).first().board
    assert time.monotonic() - started < 60
    value = {cell: i % 2 for i, cell in enumerate(order)}
    assert board == [[value[r, c] for c in range(n)] for r in range(n)]

"""Move grades, overlooked wins and the position book against naive board walks."""

from collections import Counter

import pytest

from gridseq.plans import move_review, two_player
from gridseq.plans.clicks import clean_clicks
from gridseq.sources.tables import Tables
from tests.oracle import rows_of, spark_rows
from tests.replay import _run_through, group_rounds, replay_two_player
from tests.tables import game, make_tables, moves_from


def rounds_of(t, variants):
    clicks = clean_clicks(t, variants=variants).collect()
    for key, rows in group_rounds([r.asDict() for r in clicks]).items():
        moves = {r["move_id"]: r for r in rows}
        first = rows[0]
        judged = replay_two_player(rows, first["variant"], first["height"], first["width"], first["connect"])
        yield key, first, rows, [(moves[v["move_id"]], v) for v in judged if v["accepted"]]


def open_wins(board, h, w, k, v):
    found = set()
    for c in range(w):
        r = max((r for r in range(h) if (r, c) not in board), default=None)
        if r is not None and _run_through(board, h, w, r, c, v) >= k:
            found.add((r, c))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_move_quality_matches_a_board_walk(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    expected = []
    for (game_id, number), first, _, accepted in rounds_of(t, ("connect4",)):
        h, w, k, board = first["height"], first["width"], first["connect"], {}
        for m, v in accepted:
            cell, own, other = (m["row"], m["col"]), v["value"], 3 - v["value"]
            chances, threats = open_wins(board, h, w, k, own), open_wins(board, h, w, k, other)
            board[cell] = own
            left = 0 if v["wins"] else len(open_wins(board, h, w, k, other))
            expected.append((m["move_id"], game_id, number, v["step"], own, len(chances), len(threats),
                             v["wins"], cell in threats, left))
    assert expected
    assert spark_rows(move_review.connect_four_move_quality(t)) == rows_of(expected)


def client_sees(board, h, w, k, cell, v):
    r, c = cell
    sides = []
    for way in (-1, 1):
        n = 0
        while n < k - 1 and board.get((r, c + way * (n + 1))) == v:
            n += 1
        sides.append(n)
    others = {p: x for p, x in board.items() if p[0] != r or p == cell}
    return sides[1] == k - 1 or sum(sides) == k - 1 or _run_through(others, h, w, r, c, v) >= k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_wins_match_a_replay_with_the_clients_check(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    expected = []
    for (game_id, number), first, rows, accepted in rounds_of(t, ("connect4",)):
        if not accepted or not accepted[-1][1]["wins"]:
            continue
        h, w, k, board, played, seen = first["height"], first["width"], first["connect"], {}, [], None
        for m in rows:
            cell = (m["row"], m["col"])
            if (m["action"] != "click" or None in cell or not (0 <= cell[0] < h and 0 <= cell[1] < w)
                    or cell in board or (cell[0] < h - 1 and (cell[0] + 1, cell[1]) not in board)):
                continue
            value = 1 + len(played) % 2
            board[cell] = value
            played.append(m["seq"])
            if client_sees(board, h, w, k, cell, value):
                seen = value, m["seq"]
                break
        if len(played) == len(accepted) and seen:
            continue
        outcome = "win" if seen else "draw" if len(played) == h * w else "open"
        expected.append((game_id, number, first["board_id"], accepted[-1][1]["value"], accepted[-1][0]["seq"],
                         outcome, *(seen or (None, None)), len(played) - len(accepted)))
    assert spark_rows(move_review.missed_wins(t)) == rows_of(expected)


def test_a_win_the_client_overlooks(spark):
    # (7, 3) joins three pieces on its left and one on its right, which the client
    # overlooks; (7, 5) then has exactly three counted beside it, which it sees.
    cells = [(7, 0), (6, 0), (7, 1), (6, 1), (7, 2), (6, 2), (7, 4), (6, 4), (7, 3), (6, 3), (7, 5)]
    t = make_tables(spark, games=[game(1, 101)], moves=moves_from(1, cells))
    assert [tuple(r) for r in move_review.missed_wins(t).collect()] == [(1, 0, 101, 1, 9, "win", 1, 11, 2)]
    t = make_tables(spark, games=[game(1, 101)], moves=moves_from(1, cells[:-1]))
    assert [tuple(r) for r in move_review.missed_wins(t).collect()] == [(1, 0, 101, 1, 9, "open", None, None, 1)]


def test_position_book_matches_a_board_walk(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    counts = Counter()
    for _, first, _, accepted in rounds_of(t, two_player.TWO_PLAYER):
        h, w, board = first["height"], first["width"], {}
        winner = next((v["value"] for _, v in accepted if v["wins"]), None)
        for m, v in accepted:
            text = "".join(str(board.get((r, c), ".")) for r in range(h) for c in range(w))
            end = ("draws" if len(accepted) == h * w else "open") if winner is None else winner == v["value"]
            counts[first["board_id"], text, m["row"], m["col"], end] += 1
            board[m["row"], m["col"]] = v["value"]
    keys = {k[:4] for k in counts}
    expected = [(*k, sum(counts[(*k, e)] for e in (True, False, "draws", "open")),
                 *(counts[(*k, e)] for e in (True, False, "draws", "open"))) for k in keys]
    assert spark_rows(move_review.position_book(t)) == rows_of(expected)

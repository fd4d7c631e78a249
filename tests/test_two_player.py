import pytest
from pyspark.sql import functions as F

from gridseq.plans import two_player
from gridseq.plans.clicks import clean_clicks
from gridseq.sources.tables import Tables
from tests.replay import group_rounds, replay_two_player
from tests.tables import game, make_tables, moves_from


def verdicts(df):
    return {r["seq"]: (r["accepted"], r["reason"], r["value"], r["step"], r["wins"])
            for r in df.collect()}


def test_bridged_connect_four_win(spark):
    # A piece dropped into a gap joins two shorter runs into five in a row.
    cells = [(7, 0), (6, 0), (7, 1), (6, 1), (7, 3), (6, 3), (7, 4), (6, 4), (7, 2)]
    t = make_tables(spark, games=[game(1, 101)], moves=moves_from(1, cells))
    res = two_player.connect_four_results(t).collect()
    assert [(r.outcome, r.winner, r.steps, r.win_seq, r.first_column) for r in res] == \
        [("win", 1, 9, 9, 0)]
    runs = two_player.connect_four_runs(t).filter(F.col("length") >= 4).collect()
    assert [(r.value, r.dir, r.line, r.start_pos, r.length) for r in runs] == [(1, "h", 7, 0, 5)]


def test_connect_four_refusals(spark):
    cells = [(5, 0), (7, 0), (7, 0), ("flag", 6, 0), (6, None), (9, 0), (6, 0), (7, 1), (5, 0)]
    t = make_tables(spark, games=[game(1, 101)], moves=moves_from(1, cells))
    v = verdicts(two_player.move_validation(t))
    assert v[1] == (False, "unsupported", None, None, None)
    assert v[2] == (True, None, 1, 1, False)
    assert v[3] == (False, "occupied", None, None, None)
    assert v[4] == (False, "not_click", None, None, None)
    assert v[5] == (False, "bad_cell", None, None, None)
    assert v[6] == (False, "bad_cell", None, None, None)
    assert v[7] == (True, None, 2, 2, False)
    assert v[8] == (True, None, 1, 3, False)
    assert v[9] == (True, None, 2, 4, False)


def test_vertical_connect_four(spark):
    cells = [(7, 0), (7, 1), (6, 0), (6, 1), (5, 0), (5, 1), (4, 0), (4, 1)]
    t = make_tables(spark, games=[game(1, 101)], moves=moves_from(1, cells))
    v = verdicts(two_player.move_validation(t))
    assert v[7] == (True, None, 1, 7, True)
    assert v[8][:2] == (False, "after_end")


def test_tic_tac_toe_duplicate_and_restart(spark):
    cells = [(0, 0), (1, 0), (1, 0), (1, 1), (2, 0), (2, 2), (0, 2), "restart", (1, 1)]
    t = make_tables(spark, games=[game(1, 201)], moves=moves_from(1, cells))
    v = verdicts(two_player.move_validation(t))
    assert v[3] == (False, "occupied", None, None, None)
    assert v[6] == (True, None, 0, 5, True)
    assert v[7][:2] == (False, "after_end")
    assert v[9] == (True, None, 0, 1, False)
    res = {(r.round): (r.outcome, r.winner, r.win_seq, r.first_cell)
           for r in two_player.tic_tac_toe_results(t).collect()}
    assert res == {0: ("win", 0, 6, 0), 1: ("open", None, None, 4)}
    boards = {r.round: r.board for r in two_player.final_board_matrix(t).collect()}
    assert boards[1] == [[None, None, None], [None, 0, None], [None, None, None]]
    assert boards[0] == [[0, None, None], [1, 0, None], [1, None, 0]]


def test_tic_tac_toe_draw_and_empty_round(spark):
    cells = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 0), (1, 2), (2, 1), (2, 0), (2, 2),
             "restart", (5, 5)]
    t = make_tables(spark, games=[game(1, 201)], moves=moves_from(1, cells))
    res = {r.round: (r.outcome, r.steps) for r in two_player.tic_tac_toe_results(t).collect()}
    assert res == {0: ("draw", 9), 1: ("open", 0)}
    replay = two_player.board_replay(t).filter("round = 0").orderBy("step").collect()
    assert len(replay) == 9
    assert replay[0].board == [[0, None, None], [None] * 3, [None] * 3]
    assert sum(v is not None for row in replay[-1].board for v in row) == 9


def _replayed(spark, path):
    t = Tables(spark, path)
    clicks = clean_clicks(t, variants=two_player.TWO_PLAYER).collect()
    expected = {}
    for (_, _), rows in group_rounds([r.asDict() for r in clicks]).items():
        r0 = rows[0]
        for v in replay_two_player(rows, r0["variant"], r0["height"], r0["width"], r0["connect"]):
            expected[v["move_id"]] = (v["accepted"], v["reason"], v["value"], v["step"], v["wins"])
    return t, expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_move_validation_matches_replay(spark, data_root, folder):
    t, expected = _replayed(spark, f"{data_root}/{folder}")
    got = {r.move_id: (r.accepted, r.reason, r.value, r.step, r.wins)
           for r in two_player.move_validation(t).collect()}
    assert len(got) == len(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got.get(k) != expected[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_results_consistent_with_validation(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    res = two_player.round_results(t)
    mv = two_player.move_validation(t).filter("accepted")
    steps = {(r.game_id, r.round): r.n for r in mv.groupBy("game_id", "round")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in res.collect():
        assert r.steps == steps.get((r.game_id, r.round), 0)
        assert (r.outcome == "win") == (r.win_seq is not None)


def test_snapshot_consistency_matches_python_replay(spark, sf001):
    t = Tables(spark, sf001)
    j = two_player.judged_moves(t).filter("accepted").select(
        "game_id", "round", "step", "row", "col", "value").collect()
    moves = {}
    for m in j:
        moves.setdefault((m.game_id, m.round), []).append(m)
    games = {g.game_id: (g.variant, g.height, g.width) for g in
             t.games.join(t.boards, "board_id").filter(F.col("variant").isin("connect4", "tictactoe"))
             .select("game_id", "variant", "height", "width").collect()}
    expected = {}
    for s in t.snapshots.collect():
        if s.game_id not in games:
            continue
        variant, h, w = games[s.game_id]
        ms = sorted(moves.get((s.game_id, s.round), []), key=lambda m: m.step)[:s.steps]
        board = {(m.row, m.col): m.value for m in ms}
        bad = 0
        for r in range(h):
            for c in range(w):
                row = s.cells[r] if r < len(s.cells) else None
                saved = row[c] if row is not None and c < len(row) else None
                bad += saved != board.get((r, c))
        first = 1 if variant == "connect4" else 0
        expected[s.snapshot_id] = (len(ms), bad, bad == 0 and len(ms) == s.steps,
                                   s.turn == first + len(ms) % 2)
    got = {r.snapshot_id: (r.replay_steps, r.mismatched_cells, r.matches, r.turn_ok)
           for r in two_player.snapshot_consistency(t).collect()}
    assert got == expected

"""Build small table folders for tests from Python rows."""

import datetime as dt
import tempfile

from gridseq.sources.tables import SCHEMAS, Tables

BOARDS = [
    (101, "connect4", 8, 10, 4, None, "Connect 8x10"),
    (102, "connect4", 6, 7, 4, None, "Classic 6x7"),
    (201, "tictactoe", 3, 3, 3, None, "Tic-tac-toe 3x3"),
    (301, "minesweeper", 3, 4, None, 3, "Mini 3x4"),
]

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def moves_from(game_id, cells, start_seq=1, first_id=None, action="click"):
    """Click rows for a list of (row, col) or 'restart' entries, one second apart."""
    rows = []
    base = first_id if first_id is not None else game_id * 1000
    for i, cell in enumerate(cells):
        seq = start_seq + i
        if cell == "restart":
            act, r, c = "restart", None, None
        elif len(cell) == 3:
            act, r, c = cell
        else:
            act, (r, c) = action, cell
        rows.append((base + seq, game_id, 7, seq, ts(seq), ts(seq + 1), act, r, c, None))
    return rows


def make_tables(spark, **tables):
    """Write the given row lists (plus the default boards) and return Tables."""
    folder = tempfile.mkdtemp(prefix="gridseq-t-")
    tables.setdefault("boards", BOARDS)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def game(game_id, board_id, player_id=7, seed=None, opened=0, client="web"):
    return (game_id, player_id, board_id, ts(opened), client, "1.0", seed)

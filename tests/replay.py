"""Plain-Python, one-click-at-a-time replays of the game rules.

These are deliberately naive expected-result builders for the Spark jobs: they walk every
round in order and mutate a board, exactly as a game client would.
"""

from collections import defaultdict


def group_rounds(clicks):
    """clicks: dicts with game_id, round, seq, move_id, ... -> {(game, round): [rows]}."""
    rounds = defaultdict(list)
    for c in clicks:
        rounds[(c["game_id"], c["round"])].append(c)
    for rows in rounds.values():
        rows.sort(key=lambda r: (r["seq"], r["move_id"]))
    return rounds


def _run_through(board, h, w, r, c, v):
    best = 0
    for dr, dc in ((0, 1), (1, 0), (1, 1), (1, -1)):
        n = 1
        for sign in (1, -1):
            rr, cc = r + sign * dr, c + sign * dc
            while 0 <= rr < h and 0 <= cc < w and board.get((rr, cc)) == v:
                n += 1
                rr += sign * dr
                cc += sign * dc
        best = max(best, n)
    return best


def _full_line(board, n, r, c, v):
    lines = [[(r, j) for j in range(n)], [(i, c) for i in range(n)]]
    if r == c:
        lines.append([(i, i) for i in range(n)])
    if r + c == n - 1:
        lines.append([(i, n - 1 - i) for i in range(n)])
    return any(all(board.get(p) == v for p in line) for line in lines)


def replay_two_player(rows, variant, h, w, connect):
    """Verdicts for the non-restart rows of one round, in order."""
    board = {}
    won = False
    step = 0
    out = []
    first = 1 if variant == "connect4" else 0
    for r in rows:
        if r["is_restart"]:
            continue
        v = {"move_id": r["move_id"], "accepted": False, "reason": None,
             "value": None, "step": None, "wins": None}
        row, col = r["row"], r["col"]
        if won:
            v["reason"] = "after_end"
        elif r["action"] != "click":
            v["reason"] = "not_click"
        elif row is None or col is None or not (0 <= row < h and 0 <= col < w):
            v["reason"] = "bad_cell"
        elif (row, col) in board:
            v["reason"] = "occupied"
        elif variant == "connect4" and row < h - 1 and (row + 1, col) not in board:
            v["reason"] = "unsupported"
        else:
            step += 1
            val = first + (step - 1) % 2
            board[(row, col)] = val
            if variant == "connect4":
                wins = _run_through(board, h, w, row, col, val) >= connect
            else:
                wins = _full_line(board, h, row, col, val)
            won = wins
            v.update(accepted=True, value=val, step=step, wins=wins)
        out.append(v)
    return out


class MinesweeperReplay:
    """One Minesweeper round, applied click by click."""

    def __init__(self, h, w, mines_num, mines):
        self.h, self.w, self.cap = h, w, mines_num
        self.mines = set(mines)
        self.revealed, self.flagged = set(), set()
        self.outcome = "open"
        self.end_seq = None

    def apply(self, action, row, col, seq):
        if self.outcome != "open":
            return
        if row is None or col is None or not (0 <= row < self.h and 0 <= col < self.w):
            return
        cell = (row, col)
        if action == "click":
            if cell in self.revealed or cell in self.flagged:
                return
            self.revealed.add(cell)
            if cell in self.mines:
                self.outcome, self.end_seq = "fail", seq
            elif len(self.revealed) == self.h * self.w - self.cap:
                self.outcome, self.end_seq = "win", seq
        elif action == "flag":
            if cell in self.revealed:
                return
            if cell in self.flagged:
                self.flagged.discard(cell)
            elif len(self.flagged) < self.cap:
                self.flagged.add(cell)

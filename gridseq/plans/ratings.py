"""Player strength and play by programs."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.functions.shipping import ship_with_tasks
from gridseq.plans.minesweeper import minesweeper_results
from gridseq.session import materialize
from gridseq.sources.tables import Tables, job

ship_with_tasks(__name__)

TOLERANCE = 1e-8
REST_HOURS = 6
REST_SHARE = 0.05
LEAST_ACTIVE_HOURS = 30


def _chance(skill: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(difficulty[None, :] - skill[:, None], -700, 700)))


def skills(played: np.ndarray, wins: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """Most likely skill of each player, given the boards' difficulties.

    ``played`` has one row per player and one column per board. The skill is
    the root of a falling function, found by Newton steps kept in a bracket.
    """
    low, high = wins - played.sum(axis=1), wins.astype(float)
    skill = np.zeros(len(wins))
    for _ in range(200):
        chance = _chance(skill, difficulty)
        slack = wins - (played * chance).sum(axis=1) - skill
        low, high = np.where(slack >= 0, skill, low), np.where(slack <= 0, skill, high)
        step = skill + slack / (1 + (played * chance * (1 - chance)).sum(axis=1))
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        moved, skill = np.abs(step - skill).max(initial=0), step
        if moved < TOLERANCE:
            break
    return skill


def _difficulties(records: DataFrame, wins_on: np.ndarray) -> np.ndarray:
    """Board difficulties by Newton steps, each summing over all players on the cluster."""
    boards = len(wins_on)
    difficulty = np.zeros(boards)
    for _ in range(100):
        at = difficulty

        def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if rows.empty:
                    continue
                played, players = np.stack(rows["played"].to_numpy()), rows["players"].to_numpy()
                chance = _chance(skills(played, rows["wins"].to_numpy(), at), at)
                spread = played * chance * (1 - chance)
                bend = np.diag(players @ spread) - (spread * (players / (1 + spread.sum(axis=1)))[:, None]).T @ spread
                values = np.concatenate([players @ (played * chance), bend.ravel()])
                yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

        found = dict(records.mapInPandas(slopes, "place int, value double")
                     .groupBy("place").agg(F.sum("value")).collect())
        sums = np.array([found[i] for i in range(boards + boards ** 2)])
        step = np.linalg.solve(sums[boards:].reshape(boards, boards) + np.eye(boards),
                               sums[:boards] - wins_on - difficulty)
        difficulty = difficulty + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return difficulty


@job
def player_skill_ratings(t: Tables) -> DataFrame:
    """One scale of Minesweeper skill across boards of different difficulty.

    A round is won with probability odds / (odds + exp(difficulty)); skills and
    difficulties are the most likely ones under a standard normal prior. The
    boards of the catalogue are few, so their difficulties are solved for on
    the driver; players who have the same record are summed as one row.
    """
    rounds = (minesweeper_results(t).filter(F.col("outcome") != "open").select("game_id", "board_id", "outcome")
              .join(t.games.select("game_id", "player_id").filter(F.col("player_id").isNotNull()), "game_id"))
    per_board = materialize(rounds.groupBy("player_id", "board_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.count_if(F.col("outcome") == "win").alias("wins")))
    boards = sorted(tuple(r) for r in per_board.groupBy("board_id").agg(F.sum("wins")).collect())
    played = F.array(*[F.sum(F.when(F.col("board_id") == b, F.col("rounds")).otherwise(0)) for b, _ in boards])
    players = per_board.groupBy("player_id").agg(
        F.sum("rounds").alias("rounds"), F.sum("wins").alias("wins"), played.cast("array<long>").alias("played"))
    difficulty = np.zeros(0)
    if boards:
        records = players.groupBy("played", "wins").agg(F.count(F.lit(1)).alias("players"))
        difficulty = _difficulties(materialize(records), np.array([float(w) for _, w in boards]))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not rows.empty:
                skill = skills(np.stack(rows["played"].to_numpy()), rows["wins"].to_numpy(), difficulty)
                yield rows[["player_id", "rounds", "wins"]].assign(odds=np.exp(skill))

    return players.mapInPandas(rate, "player_id long, rounds long, wins long, odds double")


@job
def automated_accounts(t: Tables) -> DataFrame:
    """Accounts that never rest, which only a program can keep up.

    People leave some hours of the day free for sleep. An account is reported
    if even its quietest REST_HOURS hours of the day, taken in a row, hold
    REST_SHARE or more of the hours in which it was active; accounts active in
    fewer than LEAST_ACTIVE_HOURS hours give too little evidence. Clicks are
    reduced to active hours before they are gathered by player.
    """
    hours = (t.moves.filter(F.col("player_id").isNotNull() & F.col("ts").isNotNull())
             .select("player_id", F.date_trunc("hour", "ts").alias("slot")).distinct())
    counts = F.array(*[F.count_if(F.hour("slot") == h) for h in range(24)])
    per_player = hours.groupBy("player_id").agg(F.count(F.lit(1)).alias("active_hours"), counts.alias("by_hour"))
    rests = F.array_min(F.array(*[
        sum((F.col("by_hour")[(start + i) % 24] for i in range(1, REST_HOURS)), F.col("by_hour")[start])
        for start in range(24)]))
    found = (per_player.filter(F.col("active_hours") >= LEAST_ACTIVE_HOURS)
             .withColumn("rest_share", rests / F.col("active_hours"))
             .filter(F.col("rest_share") >= REST_SHARE))
    games = t.games.groupBy("player_id").agg(F.count(F.lit(1)).alias("games"))
    return (found.join(games, "player_id", "left").join(t.players.select("player_id", "handle"), "player_id", "left")
            .select("player_id", "handle", "games", "active_hours", "rest_share"))

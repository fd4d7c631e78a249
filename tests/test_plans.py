"""Physical-plan checks: the plan shapes that matter at scale."""

import re

import pytest

from gridseq.operators.grid import line_runs, run_completions
from gridseq.plans import clicks, minesweeper, snapshots, two_player
from gridseq.sources.tables import Tables


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, sf0001):
    plan = physical(clicks.daily_activity(spark, sf0001))
    moves_scan = [line for line in plan.splitlines() if "moves.parquet" in line][0]
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", moves_scan).group(1)
    assert "meta" not in read_schema and "player_id" not in read_schema
    t = Tables(spark, sf0001)
    plan = physical(clicks.clean_clicks(t, variants=two_player.TWO_PLAYER))
    boards_scans = [line for line in plan.splitlines() if "boards.parquet" in line]
    assert boards_scans and all("In(variant" in line for line in boards_scans)


def test_clicks_are_sorted_once_for_copies_and_once_for_rounds(spark, sf0001):
    assert physical(clicks.clean_clicks(Tables(spark, sf0001))).count("Sort [") == 1


def test_the_replay_reads_clean_clicks_as_they_lie(spark, sf0001):
    under_python = physical(minesweeper._replay(Tables(spark, sf0001))).split("MapInArrow")[1].split("Join")[0]
    assert "Sort [" not in under_python and "Exchange" not in under_python


def test_cells_are_labelled_without_a_shuffle(spark, sf0001):
    assert "Exchange" not in physical(minesweeper.flag_reconciliation(spark, sf0001))


def test_written_clicks_are_not_shuffled_again(spark, sf0001):
    assert "Exchange" not in physical(two_player.connect_four_runs(spark, sf0001))


def test_runs_are_found_without_an_aggregation(spark):
    cells = spark.createDataFrame([(1, 0, 0, 1)], "g long, row long, col long, v long").repartition("g")
    assert "Aggregate" not in physical(line_runs(cells, "g", "v", 2))


def test_run_search_spreads_a_cell_over_its_lines_only(spark):
    cells = spark.createDataFrame([(1, 0, 0, 1, 1)], "g long, row long, col long, v long, seq long").repartition("g")
    plan = physical(run_completions(cells, "g", "v", "seq", 4))
    assert plan.count("Generate ") == 1 and plan.count("Exchange hashpartitioning") == 1

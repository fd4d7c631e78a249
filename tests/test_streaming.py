"""Streaming jobs against their batch forms, over several out-of-order micro-batches."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridseq.plans import clicks, minesweeper, two_player
from gridseq.sources.tables import Tables
from gridseq.streaming.sequenced import (
    rocksdb_state, stream_first_seen, timed, toggles_in_sequence,
)


@pytest.fixture(scope="module")
def split_source(data_root):
    """The sf0.001 clicks split into four files, written in shuffled order."""
    table = pq.read_table(f"{data_root}/sf0.001/moves.parquet")
    folder = tempfile.mkdtemp(prefix="clicks-src-")
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    for name, part in zip(["c", "a", "d", "b"], parts):
        pq.write_table(part, os.path.join(folder, f"part-{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def arrival_source(data_root):
    """The sf0.001 clicks in four files cut in received_ts order, as a server lands them."""
    table = pq.read_table(f"{data_root}/sf0.001/moves.parquet").sort_by("received_ts")
    folder = tempfile.mkdtemp(prefix="clicks-arrival-")
    n = table.num_rows
    for i in range(4):
        part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    return folder


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/sf0.001"


def fresh():
    return tempfile.mkdtemp(prefix="stream-")


def in_two_runs(split_source, run):
    """Half the files, a stop, then the rest: late rows reach a restarted job."""
    source = fresh()
    files = sorted(os.listdir(split_source))
    for part in (files[:2], files[2:]):
        for name in part:
            shutil.copy(os.path.join(split_source, name), source)
        yield run(source)


def expected_flags(spark, path):
    return minesweeper.flag_actions(spark, path)


def expected_alerts(spark, path):
    t = Tables(spark, path)
    moves = two_player.judged_moves(t, ("connect4",)).filter("wins").select("game_id", "round", "move_id")
    return (two_player.connect_four_results(t).filter("outcome = 'win'").join(moves, ["game_id", "round"])
            .select("game_id", "round", "winner", "win_seq", F.col("move_id").alias("win_move_id")))


def expected_rounds(spark, path):
    res = minesweeper.minesweeper_results(spark, path)
    restarts = clicks.clean_clicks(Tables(spark, path)).filter("is_restart").select("game_id", "round").distinct()
    return res.filter("outcome != 'open'").unionByName(
        res.filter("outcome = 'open'").join(restarts, ["game_id", "round"], "left_semi"))


def test_the_first_copy_of_a_click_counts(spark):
    """Made-up clicks: resent copies have lost their item; number 2 first arrives behind a gap."""
    schema = "game long, seq long, id long, at timestamp_ntz, item string"
    start, later = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    files = [[(1, 2, 2, start, "b"), (1, 3, 3, later, None)], [(1, 2, 2, later, None), (1, 3, 3, start, "c")],
             [(1, 1, 1, start, "a"), (1, 1, 1, later, None)]]
    folder, out = fresh(), fresh()
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{number}")
    stream = timed(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*"), "at")
    with rocksdb_state(spark):
        (toggles_in_sequence(stream, "game", "seq", "id", F.col("item"), F.lit(5), F.lit(False), ["seq"])
         .writeStream.format("parquet").option("checkpointLocation", f"{out}/c")
         .trigger(availableNow=True).start(f"{out}/o").awaitTermination())
    found = spark.read.parquet(f"{out}/o").select("seq", "active_count").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2), (3, 3)]


def test_waiting_ends_and_idle_games_are_forgotten_after_the_patience(spark):
    """Made-up clicks: number 2 of game 1 never arrives; game 2 moves the time on."""
    schema = "game long, seq long, id long, at timestamp_ntz, item string"
    start = dt.datetime(2026, 3, 1)
    files = [[(1, 1, 1, start, "a"), (1, 3, 3, start, "b")], [(2, 1, 5, start + dt.timedelta(days=2), "a")],
             [(2, 2, 6, start + dt.timedelta(days=40), "a")]]
    folder, out, seen = fresh(), fresh(), []
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{number}")
        stream = timed(spark.readStream.schema(schema).parquet(f"{folder}/*"), "at")
        with rocksdb_state(spark):
            (toggles_in_sequence(stream, "game", "seq", "id", F.col("item"), F.lit(1), F.lit(False), ["game", "seq"],
                                 patience="7 days").writeStream.option("checkpointLocation", f"{out}/c")
             .format("parquet").trigger(availableNow=True).start(f"{out}/o").awaitTermination())
        seen.append(sorted((r.game, r.seq, r.action) for r in spark.read.parquet(f"{out}/o").collect()))
    assert seen[:2] == [[(1, 1, "on")], [(1, 1, "on"), (2, 1, "on")]]
    assert seen[2] == [(1, 1, "on"), (1, 3, "rejected"), (2, 1, "on"), (2, 2, "off")]
    state = spark.read.format("statestore").option("stateVarName", "active").load(f"{out}/c")
    assert state.count() <= 1


def test_first_seen_takes_copies_in_time_order_and_again_after_the_delay(spark):
    """Made-up rows: the later copy is stored first, one copy comes three days on."""
    start = dt.datetime(2026, 3, 1)
    times = {"a": dt.timedelta(minutes=5), "b": dt.timedelta(0), "c": dt.timedelta(days=3)}
    folder, out = fresh(), fresh()
    rows = [(7, start + late, name) for name, late in times.items()]
    spark.createDataFrame(rows, "id long, at timestamp_ntz, name string").coalesce(1).write.parquet(f"{folder}/x")
    stream = spark.readStream.schema("id long, at timestamp_ntz, name string").parquet(f"{folder}/*")
    with rocksdb_state(spark):
        (stream_first_seen(stream, "id", "at", "1 day").writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start(f"{out}/o").awaitTermination())
    assert sorted(r["name"] for r in spark.read.parquet(f"{out}/o").collect()) == ["b", "c"]

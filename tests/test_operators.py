"""Small hand-worked cases for the generic operators."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridseq.operators import (
    capped_toggle, coverage_completion, densify_grid, episode_summary, explode_grid,
    first_run, first_write_wins, full_lines, line_runs, neighbor_count, ordered_steps,
    reconcile_flags, round_robin, row_numbers, sample_exact, split_on_reset, take_until,
)


def seq_df(spark, items, key=1):
    return spark.createDataFrame([(key, i + 1, it) for i, it in enumerate(items)],
                                 "k long, seq long, item string")


def test_neighbor_count_dense_grid(spark):
    flagged = {(0, 0), (1, 1), (2, 3)}
    cells = spark.createDataFrame([(1, r, c, (r, c) in flagged) for r in range(3) for c in range(4)],
                                  "g long, row long, col long, f boolean")
    out = neighbor_count(cells, "g", F.col("f"), 3, 4).collect()
    grid = [[None] * 4 for _ in range(3)]
    for r in out:
        grid[r.row][r.col] = r.neighbors
    assert grid == [[1, 2, 1, 0], [2, 1, 2, 1], [1, 1, 2, 0]]


def test_ordered_steps_funnel(spark):
    df = spark.createDataFrame([(1, i + 1, s) for i, s in enumerate([6, 7, 7, 5, 6, 5])],
                               "k long, seq long, s long")
    idx = F.when(F.col("s") == 7, 0).when(F.col("s") == 6, 1).when(F.col("s") == 5, 2)
    out = ordered_steps(df, "k", "seq", idx, 3).orderBy("seq").collect()
    assert [(r.seq, r.step_index) for r in out] == [(2, 0), (5, 1), (6, 2)]


def test_coverage_completion(spark):
    df = seq_df(spark, ["a", "a", "b", "a", "c", "d"])
    assert [r.seq for r in coverage_completion(df, "k", "seq", "item", 3).collect()] == [5]
    assert coverage_completion(df, "k", "seq", "item", 5).count() == 0
    hit = coverage_completion(df, "k", "seq", "item", 4, count_col="n").collect()
    assert [(r.seq, r.n) for r in hit] == [(6, 6)]


def test_capped_toggle(spark):
    df = seq_df(spark, ["a", "b", "c", "a", "c", "c", None]).union(seq_df(spark, ["x"], key=2))
    out = capped_toggle(df, "k", "seq", F.col("item"), 2).filter("k = 1").orderBy("seq").collect()
    assert [r.action for r in out] == ["on", "on", "rejected", "off", "on", "off"]
    assert [r.active_count for r in out] == [1, 2, 2, 1, 2, 1]
    assert [r.remaining for r in out] == [1, 0, 0, 1, 0, 1]
    zero = capped_toggle(df, "k", "seq", F.col("item"), 0).collect()
    assert {r.action for r in zero} == {"rejected"}


def test_reconcile_flags(spark):
    truth = spark.createDataFrame([(0, 0), (1, 1), (2, 3)], "row long, col long")
    flags = spark.createDataFrame([(0, 0), (0, 1)], "row long, col long")
    universe = spark.createDataFrame([(r, c) for r in range(3) for c in range(4)], "row long, col long")
    out = {(r.row, r.col): r.label for r in reconcile_flags(flags, truth, ["row", "col"], universe).collect()}
    assert out[(0, 0)] == "correct" and out[(0, 1)] == "false_flag"
    assert out[(1, 1)] == "missed" and out[(2, 3)] == "missed"
    assert sum(v == "clear" for v in out.values()) == 8


def test_sample_exact_is_repeatable(spark):
    df = spark.createDataFrame([(i,) for i in range(12)], "id long")
    got = [r.id for r in sample_exact(df, None, "id", 3, 42).orderBy("rank").collect()]
    assert got == [8, 5, 6]
    shuffled = df.repartition(5).orderBy(F.rand(3))
    assert [r.id for r in sample_exact(shuffled, None, "id", 3, 42).orderBy("rank").collect()] == got
    keyed = spark.createDataFrame([(k, i) for k in range(2) for i in range(12)], "k long, id long")
    s = sample_exact(keyed, "k", "id", 20, 42)
    assert s.count() == 24
    marked = sample_exact(keyed, "k", "id", 3, 42, mark=True)
    assert marked.filter("sampled").count() == 6 and marked.count() == 24


def test_split_take_round_robin(spark):
    df = seq_df(spark, ["a", "r", "b", "c", "r", "d"])
    ep = split_on_reset(df, "k", "seq", F.col("item") == "r").orderBy("seq").collect()
    assert [r.episode for r in ep] == [0, 1, 1, 1, 2, 2]
    closes = split_on_reset(df, "k", "seq", F.col("item") == "r", reset_opens=False).orderBy("seq")
    assert [r.episode for r in closes.collect()] == [0, 0, 1, 1, 1, 2]
    kept = take_until(df, "k", "seq", F.col("item") == "b").orderBy("seq").collect()
    assert [r.item for r in kept] == ["a", "r", "b"]
    assert take_until(df, "k", "seq", F.lit(None).cast("boolean")).count() == 6
    rr = round_robin(df, "k", "seq", n=2, base=1).orderBy("seq").collect()
    assert [r.slot for r in rr] == [1, 2, 1, 2, 1, 2]
    fww = first_write_wins(df, ["k", "item"], "seq").filter("item = 'r'").collect()
    assert [r.seq for r in fww] == [2]


def test_episode_summary(spark):
    t0 = dt.datetime(2026, 3, 1)
    events = [("view", 0), ("ok", 2.9), ("view", 4), ("reset", 10), ("view", 11), ("fail", 12.5),
              ("reset", 20), ("view", 21), ("view", 22), ("view", 24), ("reset", 30), ("view", 31)]
    df = spark.createDataFrame([(1, i + 1, t0 + dt.timedelta(seconds=s), it)
                                for i, (it, s) in enumerate(events)],
                               "k long, seq long, ts timestamp_ntz, item string")
    ep = split_on_reset(df, "k", "seq", F.col("item") == "reset").filter(~F.col("is_reset"))
    out = episode_summary(ep, ["k", "episode"], "seq", "ts", F.col("item") == "ok",
                          F.col("item") == "fail", max_steps=3)
    got = sorted((r.episode, r.outcome, r.steps, r.elapsed_s) for r in out.collect())
    assert got == [(0, "success", 2, 2), (1, "failure", 2, 1), (2, "exhausted", 3, 3),
                   (3, "open", 1, 0)]


def _cells(spark, writes):
    rows = [(1, i + 1, r, c, i % 2) for i, (r, c) in enumerate(writes)]
    return spark.createDataFrame(rows, "g long, seq long, row long, col long, value long")


def test_line_operators(spark):
    cells = _cells(spark, [(0, 2), (0, 0), (1, 1), (0, 1), (2, 0)])
    fr = first_run(cells, "g", "value", "seq", 3).collect()
    assert [(r.value, r.seq) for r in fr] == [(0, 5)]
    runs = line_runs(cells, "g", "value", 3).collect()
    assert [(r.dir, r.line, r.start_pos, r.length) for r in runs] == [("a", 2, 0, 3)]
    fl = full_lines(cells, "g", "value", 3).collect()
    assert [(r.dir, r.line, r.value) for r in fl] == [("a", 2, 0)]
    # Line runs and first runs agree on which keys have a run.
    assert {r.g for r in runs} == {r.g for r in fr}


def test_explode_and_densify_round_trip(spark):
    df = spark.createDataFrame([(1, [[1, None, 3], [4, 5]])], "g long, grid array<array<long>>")
    cells = explode_grid(df, "g", "grid")
    assert sorted((r.row, r.col, r.value) for r in cells.collect()) == \
        [(0, 0, 1), (0, 1, None), (0, 2, 3), (1, 0, 4), (1, 1, 5)]
    dense = densify_grid(cells, "g", "value", 2, 3, fill=-1, nested=True).collect()
    assert dense[0].grid == [[1, -1, 3], [4, 5, -1]]
    back = explode_grid(densify_grid(cells, "g", "value", 2, 3, fill=0, nested=True), "g", "grid")
    assert back.count() == 6
    empty = densify_grid(cells.filter("false"), "g", "value", 2, 3, fill=0)
    assert empty.count() == 0



def test_capped_toggle_passes_large_ids_and_nulls_through(spark):
    big = 2177342782468422677
    df = spark.createDataFrame([(1, 1, "a", big), (1, 2, "b", None), (1, 3, "a", big + 1)],
                               "k long, o long, item string, player long")
    got = capped_toggle(df, "k", "o", F.col("item"), 1).orderBy("o").collect()
    assert [(r.player, r.action) for r in got] == [(big, "on"), (None, "rejected"), (big + 1, "off")]


def test_row_numbers_equal_one_window_per_key(spark):
    df = spark.range(500).selectExpr("id", "if(id % 3 = 0, null, id % 2) as k", "id * 7919 % 101 as v")
    got = row_numbers(df, "k", ["v", "id"], F.floor(F.col("v") / 10), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(map(tuple, want.select("id", "n").collect()))


def test_one_key_with_half_of_all_rows_is_split_in_buckets(spark):
    rng = random.Random(4)
    rows = [(0 if n % 2 else n % 50, n, rng.choice("abcr")) for n in range(20_000)]
    df = spark.createDataFrame(rows, "k long, seq long, item string").repartition(8)
    for opens in (True, False):
        plain = split_on_reset(df, "k", "seq", F.col("item") == "r", reset_opens=opens)
        split = split_on_reset(df, "k", "seq", F.col("item") == "r", reset_opens=opens,
                               bucket=F.floor(F.col("seq") / 1000))
        columns = ["k", "seq", "episode", "is_reset"]
        assert sorted(plain.select(columns).collect()) == sorted(split.select(columns).collect())


def test_neighbor_count_needs_no_join_and_crosses_bands_of_a_tall_grid(spark):
    rows = [(1, r, c, (r * 7 + c * 3) % 4 == 0) for r in range(1020, 1030) for c in range(3)]
    cells = spark.createDataFrame(rows, "g long, row long, col long, f boolean")
    out = neighbor_count(cells, "g", F.col("f"), 1029, 3)
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    flagged = {(r, c) for _, r, c, f in rows if f}
    expected = {(r, c): sum((r + dr, c + dc) in flagged for dr in (-1, 0, 1) for dc in (-1, 0, 1) if dr or dc)
                if r < 1029 else 0 for _, r, c, _ in rows}
    assert {(r.row, r.col): r.neighbors for r in out.collect()} == expected

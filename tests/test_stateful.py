"""The event-time quota operator against its batch form."""

import datetime as dt
import os
import random
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from gridseq.operators.sequence import capped_toggle
from gridseq.streaming.stateful import stream_capped_toggle

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "key long, seq long, ts timestamp_ntz, item string, cap long"


def _events():
    rng = random.Random(7)
    rows, seq = [], 0
    for minute in range(120):
        for key in (1, 2, 3):
            seq += 1
            item = rng.choice("abcdef") if rng.random() > 0.05 else None
            rows.append((key, seq, T0 + dt.timedelta(minutes=minute), item, 3 if key != 3 else 0))
    return rows


def test_stream_capped_toggle_matches_batch(spark):
    rows = _events()
    folder = tempfile.mkdtemp(prefix="quota-src-")
    # Arrival files in time order, with rows shuffled inside each file (disorder
    # stays within the 10 minute delay), then a far-future row to flush the state.
    for i in range(4):
        part = rows[i * 90:(i + 1) * 90]
        random.Random(i).shuffle(part)
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/f{i}")
    spark.createDataFrame([(99, 10**6, T0 + dt.timedelta(days=30), "z", 1)], SCHEMA) \
         .coalesce(1).write.parquet(f"{folder}/f9")
    src = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
           .parquet(f"{folder}/f*"))
    out = tempfile.mkdtemp(prefix="quota-out-")
    decided = stream_capped_toggle(src, "key", ["ts", "seq"], "ts", F.col("item"), F.col("cap"),
                                   "10 minutes")
    q = (decided.writeStream.format("parquet").option("checkpointLocation", f"{out}/ckpt")
         .trigger(availableNow=True).start(f"{out}/data"))
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/data").filter("key != 99")
    batch = capped_toggle(spark.createDataFrame(rows, SCHEMA), "key", ["ts", "seq"],
                          F.col("item"), F.col("cap"))
    cols = ["key", "seq", "item", "action", "active_count", "remaining"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, batch.select(*cols).collect()))


def _stream_dir(spark, parts, schema, sentinel):
    folder = tempfile.mkdtemp(prefix="ef-src-")
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/f{i}")
    spark.createDataFrame([sentinel], schema).coalesce(1).write.parquet(f"{folder}/f9")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/f*")


def _run(df):
    out = tempfile.mkdtemp(prefix="ef-out-")
    q = (df.writeStream.format("parquet").option("checkpointLocation", f"{out}/ckpt")
         .trigger(availableNow=True).start(f"{out}/data"))
    q.awaitTermination()
    return df.sparkSession.read.parquet(f"{out}/data")


def test_stream_episodes_match_batch(spark):
    from gridseq.operators.sequence import episode_summary, split_on_reset
    from gridseq.streaming.stateful import stream_episodes

    schema = "key long, seq long, ts timestamp_ntz, item string"
    rng = random.Random(3)
    rows, seq = [], 0
    for minute in range(200):
        for key in (1, 2):
            seq += 1
            item = rng.choice(["view", "view", "view", "ok", "fail", "reset"])
            ts = T0 + dt.timedelta(minutes=minute) if rng.random() > 0.05 else None
            rows.append((key, seq, ts if ts else T0 + dt.timedelta(minutes=minute), item))
    parts = [rows[i * 100:(i + 1) * 100] for i in range(4)]
    src = _stream_dir(spark, parts, schema, (9, 10**6, T0 + dt.timedelta(days=9), "view"))
    item = F.col("item")
    got = _run(stream_episodes(src, "key", ["ts", "seq"], "ts", item == "reset", item == "ok",
                               item == "fail", 3, "5 minutes")).filter("key != 9")
    batch_in = split_on_reset(spark.createDataFrame(rows, schema), "key", ["ts", "seq"],
                              item == "reset").filter(~F.col("is_reset"))
    batch = episode_summary(batch_in, ["key", "episode"], ["ts", "seq"], "ts", item == "ok",
                            item == "fail", max_steps=3)
    # A trailing open episode is emitted only once a reset follows it.
    last = batch.groupBy("key").agg(F.max("episode").alias("last"))
    batch = batch.join(last, "key").filter((F.col("outcome") != "open") | (F.col("episode") < F.col("last")))
    cols = ["key", "episode", "outcome", "steps", "elapsed_s"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, batch.select(*cols).collect()))


def test_stream_first_run_matches_batch(spark):
    from gridseq.operators.grid import first_run
    from gridseq.operators.sequence import first_write_wins
    from gridseq.streaming.stateful import stream_first_run

    schema = "grid long, seq long, ts timestamp_ntz, row long, col long, value long"
    rng = random.Random(5)
    rows, seq = [], 0
    for step in range(150):
        for grid in range(6):
            seq += 1
            rows.append((grid, seq, T0 + dt.timedelta(seconds=step), rng.randrange(6),
                         rng.randrange(7), seq % 2))
    parts = [rows[i * 225:(i + 1) * 225] for i in range(4)]
    src = _stream_dir(spark, parts, schema, (99, 10**6, T0 + dt.timedelta(days=9), 0, 0, 0))
    got = _run(stream_first_run(src, "grid", ["ts", "seq"], "ts", "value", 4, "10 seconds"))
    got = got.filter("grid != 99")
    cells = first_write_wins(spark.createDataFrame(rows, schema), ["grid", "row", "col"], "seq")
    batch = first_run(cells, "grid", "value", "seq", 4)
    assert sorted((r.grid, r.value, r.seq) for r in got.collect()) == \
        sorted((r.grid, r.value, r.seq) for r in batch.collect())
    assert got.count() > 0


def test_rows_without_event_time_are_folded(spark):
    big = (1 << 53) + 1
    rows = [(big, 1, T0, "a", 2), (big, 2, None, "b", 2), (big, 3, T0 + dt.timedelta(minutes=1), "a", 2)]
    source = _stream_dir(spark, [rows], SCHEMA, (99, 10**6, T0 + dt.timedelta(days=30), "z", 1))
    out = tempfile.mkdtemp(prefix="quota-out-")
    stream_capped_toggle(source, "key", ["seq"], "ts", F.col("item"), F.col("cap"), "10 minutes").writeStream.format(
        "parquet").option("checkpointLocation", f"{out}/ckpt").trigger(availableNow=True).start(
        f"{out}/data").awaitTermination()
    found = spark.read.parquet(f"{out}/data").filter("key != 99").collect()
    assert sorted((r["key"], r["seq"]) for r in found) == [(big, 1), (big, 2), (big, 3)]


def test_stream_capped_toggle_keeps_large_ids_and_rows_without_time(spark):
    big = 2177342782468422677
    schema = "key long, seq long, ts timestamp_ntz, item string, player long"
    rows = [(1, 1, T0, "a", big), (1, 2, T0 + dt.timedelta(minutes=1), "b", None)]
    src = _stream_dir(spark, [rows, [(2, 1, None, "a", big + 1)]], schema,
                      (99, 10**6, T0 + dt.timedelta(days=30), "z", None))
    got = _run(stream_capped_toggle(src, "key", ["ts", "seq"], "ts", F.col("item"), F.lit(1), "10 minutes"))
    found = sorted((r.key, r.seq, r.player, r.action) for r in got.filter("key != 99").collect())
    assert found == [(1, 1, big, "on"), (1, 2, None, "rejected"), (2, 1, big + 1, "on")]

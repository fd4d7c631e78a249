import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridseq.operators.sequence import flag_streaks
from gridseq.plans.minesweeper import minesweeper_results


def brute_streaks(rows, min_len):
    """rows: (key, order..., flag) sorted -> {(key, first order tuple): length}."""
    out, cur = {}, None
    for key, grp in rows.groupby("k", sort=False):
        run, start = 0, None
        for r in grp.itertuples():
            if r.f:
                if run == 0:
                    start = (r.t, r.i)
                run += 1
            else:
                if run >= min_len:
                    out[(key, start)] = run
                run = 0
        if run >= min_len:
            out[(key, start)] = run
    return out


@pytest.mark.parametrize("bucket_size", [1, 3, 7, 1000])
def test_flag_streaks_match_brute_force(spark, bucket_size):
    import random
    rng = random.Random(bucket_size)
    data = [(k, t, i, rng.random() < 0.7 if rng.random() > 0.05 else None)
            for k in range(4) for t in range(60) for i in range(rng.randint(0, 2))]
    df = spark.createDataFrame(data, "k long, t long, i long, f boolean")
    got = {(r.k, (r.start.t, r.start.i)): r.length
           for r in flag_streaks(df, "k", ["t", "i"], F.col("f"), 3,
                                 F.floor(F.col("t") / bucket_size)).collect()}
    pdf = pd.DataFrame(data, columns=["k", "t", "i", "f"]).sort_values(["k", "t", "i"])
    pdf["f"] = pdf["f"].fillna(False)
    assert got == brute_streaks(pdf, 3)

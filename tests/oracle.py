"""Compare a Spark result with DuckDB SQL over the same Parquet files."""

import math
import os

import duckdb

TABLES = ["boards", "players", "games", "moves", "mine_layouts", "snapshots", "events"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def assert_same(df, sql, folder):
    cols = df.columns
    con = duck(folder)
    rel = con.execute(f"SELECT {', '.join(repr_col(c) for c in cols)} FROM ({sql}) q")
    expected = rows_of(rel.fetchall())
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"mismatch; expected-not-got {missing}; got-not-expected {extra}")


def repr_col(c):
    return f'"{c}"'

"""Declared schemas and a lazy reader for the board-game tables.

Schemas are declared, never inferred, so a malformed file fails at read time
instead of silently changing a column's type downstream.
"""

from __future__ import annotations

import functools
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "boards": T.StructType([
        T.StructField("board_id", _L), T.StructField("variant", _S),
        T.StructField("height", _L), T.StructField("width", _L),
        T.StructField("connect", _L), T.StructField("mines_num", _L),
        T.StructField("name", _S)]),
    "players": T.StructType([
        T.StructField("player_id", _L), T.StructField("handle", _S),
        T.StructField("country", _S), T.StructField("joined_ts", _TS)]),
    "games": T.StructType([
        T.StructField("game_id", _L), T.StructField("player_id", _L),
        T.StructField("board_id", _L), T.StructField("opened_ts", _TS),
        T.StructField("client", _S), T.StructField("app_version", _S),
        T.StructField("seed", _L)]),
    "moves": T.StructType([
        T.StructField("move_id", _L), T.StructField("game_id", _L),
        T.StructField("player_id", _L), T.StructField("seq", _L),
        T.StructField("ts", _TS), T.StructField("received_ts", _TS),
        T.StructField("action", _S), T.StructField("row", _L),
        T.StructField("col", _L), T.StructField("meta", _S)]),
    "mine_layouts": T.StructType([
        T.StructField("layout_id", _L), T.StructField("game_id", _L),
        T.StructField("round", _L), T.StructField("created_ts", _TS),
        T.StructField("mines", T.ArrayType(T.ArrayType(T.BooleanType())))]),
    "snapshots": T.StructType([
        T.StructField("snapshot_id", _L), T.StructField("game_id", _L),
        T.StructField("round", _L), T.StructField("taken_ts", _TS),
        T.StructField("steps", _L), T.StructField("turn", _L),
        T.StructField("cells", T.ArrayType(T.ArrayType(_L)))]),
}


class Tables:
    """Lazy, declared-schema access to the tables under one folder.

    ``Tables(spark, path).moves`` reads ``path/moves.parquet``. Each table is
    read once per ``Tables`` object, so a job that uses a table twice builds
    one scan that Spark can reuse.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def replacing(self, **tables: DataFrame) -> "Tables":
        """A copy reading the same folder but with some tables replaced.

        Used to run a job over a subset or a newer snapshot of one table
        (for example the clicks received so far) with the others unchanged.
        """
        other = Tables(self.spark, self.path)
        other._cache.update({k: v for k, v in self._cache.items() if not k.startswith("derived:")})
        other._cache.update(tables)
        return other

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build an intermediate once per ``Tables`` object and reuse it."""
        key = "derived:" + name
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._cache[name] = reader.parquet(self.location(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def job(fn: Callable[[Tables], DataFrame]) -> Callable[..., DataFrame]:
    """Let a job be called as ``fn(tables)`` or as ``fn(spark, path)``."""

    @functools.wraps(fn)
    def run(spark_or_tables, path: str | None = None, **kwargs) -> DataFrame:
        if isinstance(spark_or_tables, Tables):
            return fn(spark_or_tables, **kwargs)
        if path is None:
            raise TypeError(f"{fn.__name__} needs (spark, path) or (tables)")
        return fn(Tables(spark_or_tables, path), **kwargs)

    return run

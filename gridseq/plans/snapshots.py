"""Autosaved two-player boards: unpacking and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.operators.grid import explode_grid, full_lines
from gridseq.plans.clicks import known_games
from gridseq.plans.two_player import TWO_PLAYER
from gridseq.sources.tables import Tables, job


@job
def snapshot_cells(t: Tables) -> DataFrame:
    """One row per element of every saved board, nulls (empty cells) kept."""
    return explode_grid(t.snapshots, ["snapshot_id"], "cells", "value")


def _checks(t: Tables) -> DataFrame:
    g = known_games(t, variants=TWO_PLAYER).select("game_id", "variant", "height", "width")
    s = t.snapshots.join(g, "game_id")
    cells, h, w = F.col("cells"), F.col("height"), F.col("width")
    is_c4 = F.col("variant") == "connect4"
    flat = F.flatten(F.transform(cells, lambda r: F.coalesce(r, F.array().cast("array<bigint>"))))
    shape_ok = F.coalesce((F.size(cells) == h) & F.forall(
        cells, lambda r: F.coalesce(F.size(r) == w, F.lit(False))), F.lit(False))
    allowed = F.when(is_c4, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0), F.lit(1)))
    values_ok = F.forall(flat, lambda x: x.isNull() | F.array_contains(allowed.cast("array<bigint>"), x))
    count_of = lambda v: F.size(F.filter(flat, lambda x: x == v)).cast("long")
    pieces = F.size(F.filter(flat, lambda x: x.isNotNull())).cast("long")
    first, second = F.when(is_c4, count_of(1)).otherwise(count_of(0)), \
        F.when(is_c4, count_of(2)).otherwise(count_of(1))
    balance_ok = (first == second) | (first == second + 1)

    def floating(r):
        """Row ``r`` holds a piece whose present element directly below is null."""
        row = F.try_element_at(cells, (r + 1).cast("int"))
        below = F.try_element_at(cells, (r + 2).cast("int"))
        width = F.least(F.coalesce(F.size(row), F.lit(0)), F.coalesce(F.size(below), F.lit(0)))
        return F.exists(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), lambda c: (
            (c <= width)
            & F.try_element_at(row, c).isNotNull()
            & F.try_element_at(below, c).isNull()))

    last = F.size(cells).cast("long") - 2
    gravity = F.when(~is_c4, F.lit(True)).otherwise(
        ~F.coalesce(F.exists(F.sequence(F.lit(0).cast("long"), F.greatest(last, F.lit(0).cast("long"))),
                             lambda r: (r <= last) & floating(r)), F.lit(False)))
    return (s.withColumn("shape_ok", shape_ok)
             .withColumn("values_ok", F.coalesce(values_ok, F.lit(True)))
             .withColumn("pieces", pieces)
             .withColumn("balance_ok", balance_ok)
             .withColumn("steps_ok", F.col("pieces") == F.col("steps"))
             .withColumn("gravity_ok", gravity))


@job
def validate_snapshots(t: Tables) -> DataFrame:
    """Shape, values, piece balance, gravity and step checks of saved boards."""
    c = _checks(t)
    dup_key = ["game_id", "round", "steps", "cells"]
    firsts = c.groupBy(*dup_key).agg(F.min("snapshot_id").alias("_first"))
    out = c.join(firsts, dup_key)
    valid = (F.col("shape_ok") & F.col("values_ok") & F.col("balance_ok")
             & F.col("steps_ok") & F.col("gravity_ok"))
    return out.select("snapshot_id", "game_id", "shape_ok", "values_ok", "balance_ok",
                      "steps_ok", "gravity_ok", "pieces",
                      F.when(F.col("_first") < F.col("snapshot_id"), F.col("_first")).alias("duplicate_of"),
                      valid.alias("valid"))


@job
def snapshot_quarantine(t: Tables) -> DataFrame:
    """Saved boards failing a check, with the first failed check as reason."""
    v = validate_snapshots(t).filter(~F.col("valid"))
    reason = (F.when(~F.col("shape_ok"), "bad_shape").when(~F.col("values_ok"), "bad_value")
               .when(~F.col("balance_ok"), "unbalanced").when(~F.col("steps_ok"), "step_mismatch")
               .otherwise("floating_piece"))
    return v.join(t.snapshots, ["snapshot_id", "game_id"]).select(
        "snapshot_id", "game_id", "round", "steps", "turn", "cells", reason.alias("reason"))


@job
def snapshot_full_lines(t: Tables) -> DataFrame:
    """Rows, columns and main diagonals filled by one value on saved tic-tac-toe boards."""
    g = known_games(t, variants=("tictactoe",)).select("game_id", "height", "width")
    s = t.snapshots.join(g, "game_id").filter(
        (F.col("height") == F.col("width")) & (F.size("cells") == F.col("height"))
        & F.forall("cells", lambda r: F.coalesce(F.size(r) == F.col("height"), F.lit(False))))
    cells = explode_grid(s.select("snapshot_id", "height", "cells"), ["snapshot_id", "height"],
                         "cells", "value")
    return full_lines(cells, ["snapshot_id"], "value", F.col("height"))


# --- DuckDB SQL stating the expected results, used by the tests ---------------

SNAPSHOT_CELLS_SQL = """
WITH r AS (SELECT snapshot_id, unnest(cells) AS inner_arr, generate_subscripts(cells, 1) - 1 AS row_i
           FROM snapshots)
SELECT snapshot_id, row_i::BIGINT AS "row", (generate_subscripts(inner_arr, 1) - 1)::BIGINT AS col,
       unnest(inner_arr) AS value
FROM r
"""

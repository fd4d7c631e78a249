"""Operators over cell tables.

A cell table has integer ``row`` and ``col`` columns, caller-named ``keys``
that identify one grid, and at most one row per ``(keys, row, col)``. Row 0 is
the top; edges do not wrap.

A *line* is ``(dir, line)`` with a position ``pos`` along it:

=====  ==============  =====
dir    line            pos
=====  ==============  =====
``h``  ``row``         ``col``
``v``  ``col``         ``row``
``d``  ``row - col``   ``row``
``a``  ``row + col``   ``row``
=====  ==============  =====

Line operators explode each cell into its lines and then group or window by
line, so a single large grid still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseq.functions.columns import col_of, floor_div, lit_or_col

ALL_DIRECTIONS = "hvda"


def _names(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def explode_grid(df: DataFrame, keys, grid, value: str = "value") -> DataFrame:
    """Turn a nested-array column into one row per element: ``(keys, row, col, value)``.

    ``row`` is the index of the inner array and ``col`` the index within it,
    both from 0. Null elements are kept; ragged or null inner arrays give
    exactly the elements present, nothing padded.
    """
    keys = _names(keys)
    outer = df.select(*keys, F.posexplode(col_of(grid)).alias("row", "_eg_inner"))
    return outer.select(*keys, F.col("row").cast("long").alias("row"),
                        F.posexplode("_eg_inner").alias("col", value)) \
                .withColumn("col", F.col("col").cast("long")) \
                .select(*keys, "row", "col", value)


def grid_cells(df: DataFrame, keys, height, width, extra_cols=()) -> DataFrame:
    """Every ``(row, col)`` of a ``height x width`` grid for each distinct key.

    ``height`` and ``width`` are numbers or columns constant within a key.
    With ``extra_cols``, which every cell then carries, ``df`` must have one
    row per key; nothing is shuffled.
    """
    keys = _names(keys)
    h, w = lit_or_col(height), lit_or_col(width)
    base = df.select(*keys, h.alias("_gc_h"), w.alias("_gc_w"), *extra_cols)
    if not extra_cols:
        base = base.distinct()
    cells = base.select(*keys, "_gc_w", *extra_cols,
                        F.explode(F.sequence(F.lit(0).cast("long"),
                                             F.col("_gc_h") * F.col("_gc_w") - 1)).alias("_gc_i"))
    return cells.select(*keys,
                        (F.col("_gc_i") / F.col("_gc_w")).cast("long").alias("row"),
                        (F.col("_gc_i") % F.col("_gc_w")).alias("col"), *extra_cols)


def densify_grid(cells: DataFrame, keys, value: str, height, width, fill=None,
                 nested: bool = False, grid_col: str = "grid") -> DataFrame:
    """Give every key all ``height x width`` cells, filling gaps with ``fill``.

    Cells outside the grid are dropped. ``height`` and ``width`` are numbers or
    columns of ``cells`` constant within a key. With ``nested=True`` the result
    is one row per key holding ``grid_col``, a matrix of ``height`` rows of
    ``width`` values; its size is bounded by the grid, not by the data.

    The full grid and the cells are unioned and reduced by one aggregation
    (no join), so the only shuffle is by ``(keys, row, col)``.
    """
    keys = _names(keys)
    h, w = lit_or_col(height), lit_or_col(width)
    sized = cells.withColumn("_dg_h", h).withColumn("_dg_w", w)
    inside = sized.filter(F.col("row").between(0, F.col("_dg_h") - 1)
                          & F.col("col").between(0, F.col("_dg_w") - 1))
    full = grid_cells(sized, keys, F.col("_dg_h"), F.col("_dg_w"))
    vtype = cells.schema[value].dataType
    union = (inside.select(*keys, "row", "col", F.col(value).alias("_dg_v"))
                   .unionByName(full.withColumn("_dg_v", F.lit(None).cast(vtype))))
    dense = union.groupBy(*keys, "row", "col").agg(F.max("_dg_v").alias("_dg_v"))
    fill_c = F.lit(fill).cast(vtype) if not isinstance(fill, Column) else fill
    dense = dense.withColumn(value, F.coalesce(F.col("_dg_v"), fill_c)).drop("_dg_v")
    if not nested:
        return dense
    dims = sized.select(*keys, "_dg_h", "_dg_w").distinct()
    packed = (dense.groupBy(*keys)
                   .agg(F.sort_array(F.collect_list(F.struct("row", "col", value))).alias("_dg_flat"))
                   .join(dims, keys))
    matrix = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_dg_h") - 1),
        lambda r: F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("_dg_w") - 1),
            lambda c: F.element_at(F.col("_dg_flat"), (r * F.col("_dg_w") + c + 1).cast("int"))[value]))
    return packed.select(*keys, matrix.alias(grid_col))


#: Rows of a grid whose neighbours are counted together.
BAND_BITS = 10
#: Distance of a cell from the one below it when a grid is laid out row after row.
ROW_STRIDE = 1 << 32


def neighbor_count(cells: DataFrame, keys, flag, height, width,
                   neighbors_col: str = "neighbors") -> DataFrame:
    """Add the number of flagged cells among the 8 around each input cell.

    The cell itself is excluded and cells absent from the table count as not
    flagged. ``height`` and ``width`` bound the grid (numbers or columns).

    Cells are laid out row after row, and the neighbours lie in three short
    ranges of that order: one sort and no join, without a shuffle if the cells
    are already clustered by ``keys``. A tall grid is cut into bands of rows,
    so it spreads over tasks; flagged cells at an edge also go to the band beyond.
    """
    keys = _names(keys)
    band = lambda row: F.shiftright(row.cast("long"), BAND_BITS)
    row, col = F.col("row"), F.col("col")
    bands = F.when(F.col("_nc_f") == 1, F.array_distinct(F.array(band(row), band(row - 1), band(row + 1)))) \
             .otherwise(F.array(band(row)))
    placed = (cells.withColumns({"_nc_f": F.coalesce(col_of(flag), F.lit(False)).cast("int"),
                                 "_nc_at": row.cast("long") * ROW_STRIDE + col,
                                 "_nc_in": row.between(0, lit_or_col(height) - 1)
                                           & col.between(0, lit_or_col(width) - 1)})
                   .select("*", F.posexplode(bands).alias("_nc_copy", "_nc_band")))
    order = Window.partitionBy(*keys, "_nc_band").orderBy("_nc_at")

    def flagged(first: int, last: int) -> Column:
        return F.coalesce(F.sum("_nc_f").over(order.rangeBetween(first, last)), F.lit(0))

    around = (flagged(-ROW_STRIDE - 1, -ROW_STRIDE + 1) + flagged(-1, -1) + flagged(1, 1)
              + flagged(ROW_STRIDE - 1, ROW_STRIDE + 1))
    known = F.col("_nc_in")
    for key in keys:
        known = known & F.col(key).isNotNull()
    return (placed.withColumn(neighbors_col, F.when(known, around).otherwise(0).cast("long"))
                  .filter(F.col("_nc_copy") == 0)
                  .drop("_nc_f", "_nc_at", "_nc_in", "_nc_copy", "_nc_band"))


def cell_lines(cells: DataFrame, directions: str = ALL_DIRECTIONS) -> DataFrame:
    """Explode each cell into its lines: adds ``dir``, ``line`` and ``pos``."""
    specs = {
        "h": (F.col("row"), F.col("col")),
        "v": (F.col("col"), F.col("row")),
        "d": (F.col("row") - F.col("col"), F.col("row")),
        "a": (F.col("row") + F.col("col"), F.col("row")),
    }
    lines = F.array(*[F.struct(F.lit(d).alias("dir"), specs[d][0].cast("long").alias("line"),
                               specs[d][1].cast("long").alias("pos"))
                      for d in directions])
    return (cells.withColumn("_cl", F.explode(lines))
                 .select("*", "_cl.dir", "_cl.line", "_cl.pos").drop("_cl"))


def full_lines(cells: DataFrame, keys, value: str, size) -> DataFrame:
    """Rows, columns and main diagonals of a ``size x size`` grid filled by one value.

    Returns ``(keys, dir, line, value)``; the main diagonal is ``(d, 0)`` and
    the anti-diagonal ``(a, size - 1)``. Null values are empty cells, so a line
    with one never qualifies. ``size`` is a number or a column.
    """
    keys = _names(keys)
    n = lit_or_col(size)
    filled = (cells.filter(F.col(value).isNotNull())
                   .withColumn("_fl_n", n)
                   .filter(F.col("row").between(0, F.col("_fl_n") - 1)
                           & F.col("col").between(0, F.col("_fl_n") - 1)))
    lines = cell_lines(filled).filter(
        F.col("dir").isin("h", "v")
        | ((F.col("dir") == "d") & (F.col("line") == 0))
        | ((F.col("dir") == "a") & (F.col("line") == F.col("_fl_n") - 1)))
    agg = (lines.groupBy(*keys, "dir", "line")
                .agg(F.count(F.lit(1)).alias("_fl_cnt"), F.min(value).alias("_fl_min"),
                     F.max(value).alias(value), F.first("_fl_n").alias("_fl_n")))
    return (agg.filter((F.col("_fl_cnt") == F.col("_fl_n")) & (F.col("_fl_min") == F.col(value)))
               .select(*keys, "dir", "line", value))


def line_runs(cells: DataFrame, keys, value: str, min_len, directions: str = ALL_DIRECTIONS,
              extra_cols=()) -> DataFrame:
    """Every maximal run of equal adjacent values at least ``min_len`` long.

    Returns ``(keys, value, dir, line, start_pos, length)``. A missing cell or
    a different value ends a run; null values are empty. One sort along the
    lines finds where runs begin and end; ``extra_cols`` are constant in a run.
    """
    keys = _names(keys)
    lines = cell_lines(cells.filter(F.col(value).isNotNull()).select(*keys, value, "row", "col", *extra_cols),
                       directions)
    along = Window.partitionBy(*keys, value, "dir", "line").orderBy("pos")
    pos = F.col("pos")
    begins = F.coalesce(F.lag("pos").over(along) != pos - 1, F.lit(True))
    ends = F.coalesce(F.lead("pos").over(along) != pos + 1, F.lit(True))
    marked = lines.withColumns({"_lr_begin": F.when(begins, pos), "_lr_end": ends})
    runs = (marked.withColumn("start_pos", F.max("_lr_begin").over(along.rowsBetween(Window.unboundedPreceding, 0)))
                  .filter("_lr_end").withColumn("length", pos - F.col("start_pos") + 1))
    return (runs.filter(F.col("length") >= lit_or_col(min_len))
                .select(*keys, value, "dir", "line", "start_pos", "length", *extra_cols))


#: Length of a run of any ``k`` in the scaled positions of ``run_completions``.
RUN_SCALE = 1 << 20


def run_completions(cells: DataFrame, keys, value: str, seq: str, k,
                    directions: str = ALL_DIRECTIONS) -> DataFrame:
    """Each run of ``k`` equal cells with the ``seq`` of the write completing it.

    Along each line, a cell ends a run if all ``k`` positions up to it hold its
    value; the write with the largest ``seq`` among them completed it. ``k``
    may be a column (for example a board's run length), constant within a key.
    Positions are scaled so that a run of any ``k`` has the same length: one
    sort finds them all, without a shuffle if the cells are already clustered
    by ``keys``. Returns ``(keys, value, dir, line, start_pos, completed_seq)``.
    """
    keys = _names(keys)
    sized = (cells.filter(F.col(value).isNotNull()).withColumn("_rc_k", lit_or_col(k).cast("long"))
                  .filter(F.col("_rc_k") >= 1)
                  .select(*keys, value, "row", "col", F.col(seq).alias("_rc_seq"), "_rc_k"))
    lines = cell_lines(sized, directions).withColumn("_rc_at", floor_div(F.col("pos") * RUN_SCALE, F.col("_rc_k")))
    run = (Window.partitionBy(*keys, value, "dir", "line").orderBy("_rc_at")
                 .rangeBetween(1 - RUN_SCALE, Window.currentRow))
    ends = lines.withColumns({"_rc_cnt": F.count(F.lit(1)).over(run), "completed_seq": F.max("_rc_seq").over(run)})
    return (ends.filter(F.col("_rc_cnt") == F.col("_rc_k"))
                .select(*keys, value, "dir", "line", (F.col("pos") - F.col("_rc_k") + 1).alias("start_pos"),
                        "completed_seq"))


def first_run(cells: DataFrame, keys, value: str, seq: str, k,
              directions: str = ALL_DIRECTIONS) -> DataFrame:
    """The write that first completed a run of ``k`` equal values, per key.

    ``seq`` orders the writes and is unique within a key. Returns
    ``(keys, value, seq)``; keys that never complete a run give no row.
    """
    keys = _names(keys)
    done = run_completions(cells, keys, value, seq, k, directions)
    first = (done.groupBy(*keys)
                 .agg(F.min("completed_seq").alias(seq)))
    return (first.join(cells.select(*keys, seq, value), keys + [seq])
                 .select(*keys, value, seq))

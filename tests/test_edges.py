"""Edge cases: empty inputs and the smallest grid."""

import inspect

import pytest
from pyspark.sql import functions as F

from gridseq.operators import densify_grid, full_lines, line_runs, neighbor_count
from gridseq.plans import (
     snapshots,
)
from tests.tables import make_tables


@pytest.fixture(scope="module")
def empty_tables(spark):
    return make_tables(spark)


def test_one_by_one_grid(spark):
    cells = spark.createDataFrame([(1, 0, 0, 5, True)], "g long, row long, col long, v long, f boolean")
    assert neighbor_count(cells, "g", F.col("f"), 1, 1).first().neighbors == 0
    lines = {(r.dir, r.line) for r in full_lines(cells, "g", "v", 1).collect()}
    assert lines == {("h", 0), ("v", 0), ("d", 0), ("a", 0)}
    assert line_runs(cells, "g", "v", 2).count() == 0
    assert [r.length for r in line_runs(cells, "g", "v", 1, directions="h").collect()] == [1]
    dense = densify_grid(cells, "g", "v", 1, 1, nested=True).first()
    assert dense.grid == [[5]]

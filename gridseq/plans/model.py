"""Chance that a Minesweeper round is won, learned from its first clicks.

Features describe what a player knows after the first ``K`` reveal clicks of
a round: how many distinct cells they touched, how many of them were zero
cells (which open a region), the mine counts shown, whether a mine was hit,
whether the opening click was on an edge, and the board's mine density. A
logistic regression (Spark MLlib, distributed L-BFGS) is fitted on a
deterministic 80% of games, chosen by a hash of ``game_id`` so the split is
the same on every run and partitioning, and scored on all rounds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseq.operators.grid import neighbor_count
from gridseq.plans.clicks import GAME_ORDER
from gridseq.plans.minesweeper import (
    ROUND, _click_rows_with_truth, minesweeper_results, truth_cells,
)
from gridseq.session import materialize
from gridseq.sources.tables import Tables, job

FIRST_CLICKS = 5
FEATURES = ["distinct_cells", "zero_cells", "shown_sum", "edge_start", "density"]
HOLDOUT_PERCENT = 20


def first_click_features(t: Tables, k: int = FIRST_CLICKS) -> DataFrame:
    """Features of the first ``k`` reveal clicks, and the label, of rounds still open after them.

    Rounds that hit a mine or revealed every safe cell by then are already
    decided and are left out.
    """
    clicks = _click_rows_with_truth(t)
    w = Window.partitionBy(*ROUND).orderBy(*GAME_ORDER)
    first = clicks.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k)
    cells = truth_cells(t)
    shown = (neighbor_count(cells, ROUND, F.col("is_mine"), F.col("height"), F.col("width"))
             .select(*ROUND, "row", "col", "neighbors"))
    f = first.join(shown, ROUND + ["row", "col"], "left")
    edge = ((F.col("row") == 0) | (F.col("col") == 0) | (F.col("row") == F.col("height") - 1)
            | (F.col("col") == F.col("width") - 1))
    feats = (f.groupBy(*ROUND, "board_id", "height", "width", "mines_num")
              .agg(F.count_distinct("idx").alias("distinct_cells"),
                   F.count_distinct(F.when(~F.col("is_mine") & (F.col("neighbors") == 0),
                                           F.col("idx"))).alias("zero_cells"),
                   F.sum(F.when(~F.col("is_mine"), F.col("neighbors"))).alias("shown_sum"),
                   F.max(F.col("is_mine").cast("int")).alias("hit_mine"),
                   F.min_by(edge.cast("int"), F.struct(*GAME_ORDER)).alias("edge_start"))
              .withColumn("density", F.col("mines_num") / (F.col("height") * F.col("width")))
              .filter((F.col("hit_mine") == 0)
                      & (F.col("distinct_cells") < F.col("height") * F.col("width") - F.col("mines_num")))
              .drop("hit_mine").fillna(0, subset=["shown_sum"]))
    label = (minesweeper_results(t).select(*ROUND, (F.col("outcome") == "win").cast("double")
                                           .alias("won")))
    return feats.join(label, ROUND)


@job
def win_probability_model(t: Tables) -> DataFrame:
    """Per Minesweeper round still open after its first clicks: the modelled chance of a win, the outcome and the split.

    ``split`` is ``train`` or ``test`` (a stable hash of game_id); compare
    ``p_win`` with ``won`` on the test rows to judge the model.
    """
    # Fitting and scoring read the features, one small row per round, from disk.
    data = materialize(first_click_features(t).withColumn(
        "split", F.when(F.pmod(F.xxhash64("game_id"), F.lit(100)) < HOLDOUT_PERCENT, "test")
                  .otherwise("train")))
    assembler = VectorAssembler(inputCols=[c for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="won", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(*ROUND, "board_id", *FEATURES,
                         vector_to_array("probability")[1].alias("p_win"),
                         F.col("won").cast("boolean").alias("won"), "split")

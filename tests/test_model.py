from pyspark.sql import functions as F

from gridseq.plans import model


def test_model_beats_base_rate_on_held_out_games(spark, sf001):
    scored = model.win_probability_model(spark, sf001)
    test = scored.filter(F.col("split") == "test")
    stats = test.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(F.col("won").cast("double")).alias("rate"),
                     F.avg(((F.col("p_win") >= 0.5) == F.col("won")).cast("double")).alias("acc"),
                     F.avg(F.pow(F.col("p_win") - F.col("won").cast("double"), 2)).alias("brier")
                     ).first()
    assert stats.n > 20
    base = max(stats.rate, 1 - stats.rate)
    base_brier = stats.rate * (1 - stats.rate)
    # Whole rounds, so that a tie is not decided by rounding.
    assert round(stats.acc * stats.n) >= round(base * stats.n)
    assert stats.brier < base_brier
    assert scored.filter((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    # The split depends only on game_id.
    assert scored.groupBy("game_id").agg(F.count_distinct("split").alias("s")) \
                 .filter("s > 1").count() == 0


def test_scoring_reads_stored_features(spark, sf0001):
    plan = model.win_probability_model(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" not in plan and "Window" not in plan

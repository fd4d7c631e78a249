"""How users of the shop get to a purchase, fail, or stop buying.

The jobs read ``events``. All events of a user with one timestamp form a
single step, since their order is not known; copies of rows then change
nothing. Steps are numbered day by day (``running_counts``), so a user with
very many events is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseq.functions.columns import date_of, norm_text, seconds_between
from gridseq.operators.sequence import funnel_times, running_counts
from gridseq.session import materialize
from gridseq.sources.tables import Tables, job

#: Steps without a purchase after which a buyer counts as lapsed.
LAPSE_STEPS = 20


def _events(t: Tables) -> DataFrame:
    return t.events.filter("ts is not null and user_id is not null").select(
        "user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), norm_text("event_type").alias("event_type"))


def _steps(t: Tables) -> DataFrame:
    """One row per user and timestamp: whether a purchase or an error happened then."""
    happened = lambda kind: F.coalesce(F.bool_or(F.col("event_type") == kind), F.lit(False))
    return _events(t).groupBy("user_id", "ts").agg(happened("error").alias("error"), happened("purchase").alias("purchase"))


@job
def purchase_funnel(t: Tables) -> DataFrame:
    """When each user signed up, then first viewed, then first purchased."""
    is_a = lambda kind: F.col("event_type") == kind
    f = funnel_times(_events(t), "user_id", "ts", {"signup_ts": is_a("signup"), "view_ts": is_a("view"),
                                                   "purchase_ts": is_a("purchase")})
    steps = 1 + F.col("view_ts").isNotNull().cast("long") + F.col("purchase_ts").isNotNull().cast("long")
    last = F.coalesce("purchase_ts", "view_ts", "signup_ts")
    return f.select("user_id", "signup_ts", "view_ts", "purchase_ts", steps.alias("steps"),
                    seconds_between("signup_ts", last).alias("elapsed_s"))


@job
def purchase_attempts(t: Tables) -> DataFrame:
    """Each user's attempts to buy, ended by a purchase or an error, which wins if both happen at once."""
    ends = F.col("error") | F.col("purchase")
    rows = running_counts(_steps(t), "user_id", "ts", date_of("ts"), {"ended": ends})
    outcome = F.when(F.bool_or("error"), "failed").when(F.bool_or("purchase"), "purchased").otherwise("open")
    return (rows.groupBy("user_id", (F.col("ended") - ends.cast("long")).alias("attempt"))
            .agg(outcome.alias("outcome"), F.count("*").alias("steps"), F.min("ts").alias("started"),
                 F.max("ts").alias("ended"))
            .withColumn("elapsed_s", seconds_between("started", "ended")))


@job
def lapsed_buyers(t: Tables) -> DataFrame:
    """When each buyer first went LAPSE_STEPS steps without buying again, and when they came back.

    A purchase and the steps up to the next one are one group, whose length
    tells whether the buyer lapsed.
    """
    rows = materialize(running_counts(_steps(t), "user_id", "ts", date_of("ts"),
                                      {"step": F.lit(True), "purchases": F.col("purchase")}))
    groups = (rows.filter("purchases > 0").groupBy("user_id", "purchases")
              .agg(F.min("ts").alias("last_purchase_ts"), F.min("step").alias("first"), F.count("*").alias("n")))
    lapse = F.struct("purchases", "last_purchase_ts", "first")
    first = (groups.filter(F.col("n") > LAPSE_STEPS).groupBy("user_id").agg(F.min(lapse).alias("lapse"))
             .select("user_id", "lapse.*"))
    lapsed = rows.select("user_id", F.col("ts").alias("lapsed_ts"), (F.col("step") - LAPSE_STEPS).alias("first"))
    back = groups.select("user_id", (F.col("purchases") - 1).alias("purchases"),
                         F.col("last_purchase_ts").alias("returned_ts"))
    return (first.join(lapsed, ["user_id", "first"]).join(back, ["user_id", "purchases"], "left")
            .select("user_id", "last_purchase_ts", "lapsed_ts", "returned_ts"))


_STEPS_SQL = """
WITH e AS (SELECT user_id, ts, lower(trim(event_type)) AS kind FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT user_id, ts, coalesce(bool_or(kind = 'error'), false) AS error,
             coalesce(bool_or(kind = 'purchase'), false) AS purchase FROM e GROUP BY ALL)
"""

PURCHASE_FUNNEL_SQL = _STEPS_SQL + """,
a AS (SELECT user_id, min(ts) AS signup_ts FROM e WHERE kind = 'signup' GROUP BY 1),
b AS (SELECT a.*, (SELECT min(ts) FROM e WHERE e.user_id = a.user_id AND kind = 'view' AND ts > signup_ts) AS view_ts
      FROM a),
c AS (SELECT b.*, (SELECT min(ts) FROM e WHERE e.user_id = b.user_id AND kind = 'purchase' AND ts > view_ts)
      AS purchase_ts FROM b)
SELECT user_id, signup_ts, view_ts, purchase_ts,
       1 + (view_ts IS NOT NULL)::BIGINT + (purchase_ts IS NOT NULL)::BIGINT AS steps,
       floor(epoch_us(coalesce(purchase_ts, view_ts, signup_ts) - signup_ts) / 1000000)::BIGINT AS elapsed_s
FROM c
"""

PURCHASE_ATTEMPTS_SQL = _STEPS_SQL + """,
n AS (SELECT *, count(*) FILTER (error OR purchase) OVER (
          PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS attempt FROM s)
SELECT user_id, attempt, CASE WHEN bool_or(error) THEN 'failed' WHEN bool_or(purchase) THEN 'purchased' ELSE 'open' END
           AS outcome, count(*) AS steps, min(ts) AS started, max(ts) AS ended,
       floor(epoch_us(max(ts) - min(ts)) / 1000000)::BIGINT AS elapsed_s
FROM n GROUP BY user_id, attempt
"""

LAPSED_BUYERS_SQL = _STEPS_SQL + """,
n AS (SELECT *, row_number() OVER w AS step, max(CASE WHEN purchase THEN ts END) OVER w AS bought_ts
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
m AS (SELECT *, step - max(CASE WHEN purchase THEN step END) OVER (PARTITION BY user_id ORDER BY ts) AS since FROM n),
f AS (SELECT user_id, min(ts) AS lapsed_ts FROM m WHERE since = 20 GROUP BY 1)
SELECT f.user_id, bought_ts AS last_purchase_ts, lapsed_ts,
       (SELECT min(ts) FROM s WHERE s.user_id = f.user_id AND purchase AND ts > lapsed_ts) AS returned_ts
FROM f JOIN m ON m.user_id = f.user_id AND m.ts = f.lapsed_ts
"""

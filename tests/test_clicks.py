import pytest

from gridseq.plans import clicks
from tests.oracle import assert_same

CASES = [
    ("daily_activity", clicks.daily_activity, clicks.DAILY_ACTIVITY_SQL),
    ("round_assignment", clicks.round_assignment, clicks.ROUND_ASSIGNMENT_SQL),
    ("round_summary", clicks.round_summary, clicks.ROUND_SUMMARY_SQL),
    ("arrival_lag_profile", clicks.arrival_lag_profile, clicks.ARRIVAL_LAG_PROFILE_SQL),
    ("duplicate_click_report", clicks.duplicate_click_report, clicks.DUPLICATE_CLICK_REPORT_SQL),
    ("first_click_per_cell", clicks.first_click_per_cell, clicks.FIRST_CLICK_PER_CELL_SQL),
    ("click_heatmap", clicks.click_heatmap, clicks.CLICK_HEATMAP_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, fn, sql, folder):
    path = f"{data_root}/{folder}"
    assert_same(fn(spark, path), sql, path)


def test_duplicate_report_keeps_no_table_of_moves(spark, sf0001):
    plan = clicks.duplicate_click_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [move_id" not in plan

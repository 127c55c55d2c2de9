"""Physical plans: no Python evaluation in batch jobs, pruned scans and pushed filters."""

import os

import pytest

from lease_analytics.plans import audits, estimates, history, reports, scoring


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        estimates.estimate_lease_starts_mode,
        estimates.estimate_lease_starts_longest_median,
        history.build_resale_history,
        scoring.estimator_scorecard,
        reports.latest_sale_per_building,
        reports.estimate_method_disagreement,
        audits.estimate_drift_since_load,
        audits.late_rows_ignored_by_refresh,
    ],
)
def test_no_python_and_no_cartesian(spark, data_root, query):
    plan = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_estimates_read_only_needed_columns(spark, data_root):
    df = estimates.estimate_lease_starts_weighted_avg(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan
    for line in scan:
        assert "town" not in line and "resale_price" not in line


def test_mark_month_is_a_pushed_filter(spark, data_root):
    df = audits.latest_stored_month_rows(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(month), EqualTo(month," in plan


def test_estimates_join_sales_without_sorting_them(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(history.remaining_lease_at_sale(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_scorecards_join_sales_without_sorting_them(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(scoring.scorecard_by_town(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_equal_sales_meet_before_they_are_grouped(spark, data_root):
    plan = plan_text(reports.duplicate_sales_report(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_equal_stored_rows_meet_before_they_are_grouped(spark, data_root):
    plan = plan_text(audits.store_integrity_check(spark, os.path.join(data_root, "sf0.001")))
    spread = plan[plan.index("REPARTITION_BY_COL") :]
    assert "Aggregate" not in spread[: spread.index("FileScan")]

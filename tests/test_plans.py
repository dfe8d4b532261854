"""Physical plans: no Python in the hot path, filters reach the scan, bounded broadcasts."""

from __future__ import annotations

import pytest

from churnlend.plans import queries

MODEL_QUERIES = {"customer_segments_kmeans", "churn_model_train", "churn_model_scoring"}
STREAM_QUERIES = {"stream_credit_decisions", "stream_hourly_application_counts", "stream_velocity_flags", "stream_latest_account_state"}
PLAIN = [
    "top_churn_gender", "lowest_salary_band", "top_churn_countries", "top_churned_balances", "churn_report_lines",
    "credit_eligibility", "decide_credit_requests", "offer_by_id", "offer_by_name", "refresh_credit_limits",
    "application_gaps", "rolling_30d_requested", "repeat_applicants_30d", "median_salary_by_country",
    "score_imputation", "validate_profile_landing", "validate_account_landing",
    "customer_360", "log_decision_drift", "threshold_sweep", "churn_rate_by_demographics",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_udf(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_churn_filter_reaches_the_scan(spark, data_dir):
    df = queries.top_churn_countries(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(churn), EqualTo(churn,1)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = queries.credit_eligibility(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint,credit_score:int,balance:decimal(12,2),churn:int>" in plan
    assert "tenure" not in plan


def test_distinct_value_ranks_broadcast_a_bounded_list(spark, data_dir):
    plan = _plan(queries.top_churned_balances(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject(limit=10" in plan or "CollectLimit" in plan or "limit=10" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan


def test_limit_refresh_is_one_projection(spark, data_dir):
    from churnlend.operators import maintenance
    from churnlend.sources.tables import read_table

    accounts = read_table(spark, f"{data_dir}/sf0.001", "customer_churn_info")
    plan = _plan(maintenance.refresh_credit_limits(accounts))
    assert "Exchange" not in plan


PARTITION_FREE = [
    "top_churn_countries", "lowest_salary_band", "top_churned_balances", "top_balances_per_country",
    "repeat_applicants_30d", "rolling_30d_requested", "application_gaps", "median_salary_by_country",
    "accounts_as_of_batch", "decide_credit_requests", "approx_top_applicants",
]


@pytest.mark.parametrize("name", PARTITION_FREE)
def test_result_does_not_depend_on_partitioning(spark, data_dir, name):
    from tests.compare import rows_of_spark

    base = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows_of_spark(getattr(queries, name)(spark, base)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

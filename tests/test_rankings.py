"""Tie, NULL and empty cases of the churn rankings."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlend.operators import rankings
from tests.fixtures import D, accounts, profiles


def test_gender_tie_goes_to_smallest(spark):
    accts = accounts(spark, [(i, 500, "1", 1) for i in range(1, 5)])
    profs = profiles(spark, [(1, "a", "b", "M"), (2, "a", "b", "M"), (3, "a", "b", "F"), (4, "a", "b", "F")])
    assert [tuple(r) for r in rankings.top_churn_gender(accts, profs).collect()] == [("F", 2)]


def test_gender_is_case_sensitive_and_null_is_a_group(spark):
    accts = accounts(spark, [(i, 500, "1", 1) for i in range(1, 6)])
    profs = profiles(spark, [(1, "a", "b", None), (2, "a", "b", None), (3, "a", "b", None), (4, "a", "b", "F"), (5, "a", "b", "f")])
    assert [tuple(r) for r in rankings.top_churn_gender(accts, profs).collect()] == [(None, 3)]


def test_salary_band_skips_lowest_and_keeps_ties(spark):
    salaries = [10, 10, 20, 20, 30, 40, 50, None]
    rows = [(i + 1, 500, "1", 0) for i in range(len(salaries))] + [(99, 500, "1", 1)]
    accts = accounts(spark, rows)
    accts = accts.withColumn("estimated_salary", accts["estimated_salary"] * 0)
    from pyspark.sql import functions as F

    mapping = F.create_map(*[x for i, s in enumerate(salaries) for x in (F.lit(i + 1), F.lit(None if s is None else D(s)).cast("decimal(12,2)"))])
    accts = accts.withColumn("estimated_salary", mapping[F.col("customer_id")].cast("decimal(12,2)"))
    got = sorted(float(r["estimated_salary"]) for r in rankings.lowest_salary_band(accts).collect())
    assert got == [20.0, 20.0, 30.0, 40.0]


def test_countries_rank_with_ties(spark):
    counts = [9, 9, 8, 8, 7, 7, 6, 6, 5, 4, 4, 3]
    rows, profs, cid = [], [], 0
    for k, n in enumerate(counts):
        for _ in range(n):
            cid += 1
            rows.append((cid, 500, "1", 1))
            profs.append((cid, "a", "b", "F", f"C{k:02d}"))
    got = rankings.top_churn_countries(accounts(spark, rows), profiles(spark, profs)).collect()
    assert len(got) == 11
    assert sorted(r["count_of_churn"] for r in got)[:2] == [4, 4]


def test_balances_null_ranks_first(spark):
    balances = [None, 11, 11] + list(range(10, 0, -1))
    rows = [(i + 1, 500, None if b is None else str(b), 1) for i, b in enumerate(balances)]
    got = rankings.top_churned_balances(accounts(spark, rows)).collect()
    values = sorted((r["balance"] is not None, r["balance"]) for r in got)
    assert len(got) == 11
    assert values[0] == (False, None)
    assert min(v for ok, v in values if ok) == D(3)


def test_empty_reports(spark):
    accts = accounts(spark, [(1, 500, "1", 0)])
    profs = profiles(spark, [(2, "a", "b")])
    assert rankings.top_churn_gender(accts, profs).count() == 0
    assert rankings.top_churn_countries(accts, profs).count() == 0
    assert rankings.top_churned_balances(accts).count() == 0
    assert rankings.lowest_salary_band(accounts(spark, [(1, 500, "1", 1)])).count() == 0


def test_per_country_top_is_limited_before_the_shuffle(spark, data_dir):
    from churnlend.plans import queries

    plan = queries.top_balances_per_country(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_customers_sharing_a_top_balance_are_not_ranked_one_by_one(spark):
    accts = accounts(spark, [(i, 500, "1", 1) for i in range(1, 12)])
    balances = [900, 900, 800, 700, 700, 600, 50, 50, 50, 50, 40]
    accts = accts.withColumn("balance", F.element_at(F.array(*[F.lit(D(b)) for b in balances]), F.col("customer_id").cast("int")).cast("decimal(12,2)"))
    profs = profiles(spark, [(i, "a", "b", "M", "X" if i < 7 else None) for i in range(1, 12)])
    found = rankings.top_balances_per_country(accts, profs)
    assert sorted((r.customer_id, r.balance_rank) for r in found.collect()) == [(1, 1), (2, 1), (3, 3), (7, 1), (8, 1), (9, 1), (10, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("customer_id" not in line for line in plan.splitlines() if "Window [" in line or "WindowGroupLimit" in line)
    assert "holders" in plan

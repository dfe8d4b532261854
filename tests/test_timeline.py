"""Per-customer time windows, checked against brute force over every pair.

The rows include a busy customer, tied timestamps, exact 30-day boundaries,
NULL amounts and NULL customers; a 30-day window spans hundreds of the
hour buckets the timeline is split into.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from churnlend.operators import applications
from churnlend.operators.joins import hot_keys
from churnlend.schemas import CREDIT_APPLICATIONS

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def apps(spark):
    rng = random.Random(5)
    rows = []
    rid = 0
    for cust, n in [(1, 400), (2, 30), (3, 5), (4, 1), (None, 10)]:
        for _ in range(n):
            rid += 1
            at = T0 + dt.timedelta(days=rng.randrange(0, 120), hours=rng.randrange(0, 3))
            amount = None if rng.random() < 0.1 else Decimal(rng.randrange(-100, 5000)) / 4
            rows.append((rid, cust, amount, at, at))
    # exact boundaries and ties for customer 3
    for k, days in enumerate([0, 30, 30, 60, 89]):
        at = T0 + dt.timedelta(days=200 + days)
        rows.append((10_000 + k, 3, Decimal("1.25"), at, at))
    rows.append((20_000, 5, None, None, T0))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, CREDIT_APPLICATIONS)


def _timed(rows):
    return [r for r in rows if r[1] is not None and r[3] is not None]


def test_rolling_window(spark, apps):
    got = {r["request_id"]: (r["applications_30d"], r["amount_30d"]) for r in applications.rolling_requested(_df(spark, apps)).collect()}
    rows = _timed(apps)
    assert len(got) == len(rows)
    for a in rows:
        window = [b for b in rows if b[1] == a[1] and a[3] - dt.timedelta(days=30) < b[3] <= a[3]]
        amounts = [b[2] for b in window if b[2] is not None]
        assert got[a[0]] == (len(window), sum(amounts) if amounts else None), a


def test_repeat_applicants(spark, apps):
    got = {r["customer_id"]: (r["max_in_30d"], r["window_start"]) for r in applications.repeat_applicants(_df(spark, apps)).collect()}
    rows = _timed(apps)
    want = {}
    for c in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == c]
        counts = [(sum(1 for b in mine if a[3] <= b[3] < a[3] + dt.timedelta(days=30)), a[3]) for a in mine]
        best = max(n for n, _ in counts)
        if best >= 3:
            want[c] = (best, min(t for n, t in counts if n == best))
    assert got == want


def test_previous_application(spark, apps):
    got = {r["request_id"]: (r["prev_request_id"], r["gap_seconds"]) for r in applications.application_gaps(_df(spark, apps)).collect()}
    rows = _timed(apps)
    for a in rows:
        before = [b for b in rows if b[1] == a[1] and (b[3], b[0]) < (a[3], a[0])]
        if not before:
            assert got[a[0]] == (None, None)
        else:
            p = max(before, key=lambda b: (b[3], b[0]))
            assert got[a[0]] == (p[0], int((a[3] - p[3]).total_seconds()))


def test_busy_customer_is_split_across_tasks(spark, apps):
    plan = applications.rolling_requested(_df(spark, apps))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id" in plan and "_b" in plan


@pytest.mark.parametrize("of", [applications.rolling_requested, applications.repeat_applicants])
def test_splitting_only_busy_customers_changes_nothing(spark, apps, of):
    df = _df(spark, apps)
    busy = hot_keys(df, "customer_id", rows=100)
    assert [r["customer_id"] for r in busy.collect()] == [1]
    assert sorted(of(df, hot=busy).collect()) == sorted(of(df).collect())


def test_applications_of_ordinary_customers_are_shuffled_once(spark, apps):
    df = _df(spark, apps)
    result = applications.rolling_requested(df, hot=hot_keys(df, "customer_id"))
    result.collect()
    final_plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1

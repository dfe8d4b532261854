"""Approximate queries against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnlend.plans import queries
from tests.compare import duck_connection

DEDUPED = "(SELECT DISTINCT ON (request_id) * FROM credit_applications)"


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_top_applicants_within_bounds(spark, sf):
    con = duck_connection(sf)
    exact = dict(con.sql(f"SELECT customer_id, count(*) FROM {DEDUPED} WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r["customer_id"]: r["approx_applications"] for r in queries.approx_top_applicants(spark, sf).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n for c in got)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_distinct_applicants_within_error(spark, sf):
    con = duck_connection(sf)
    exact = dict(
        con.sql(
            f"SELECT CAST(requested_at AS DATE), count(DISTINCT customer_id) FROM {DEDUPED} "
            "WHERE requested_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["approx_applicants"] for r in queries.approx_distinct_applicants_daily(spark, sf).collect()}
    assert set(got) == set(exact)
    # Five standard errors of a 1% relative-error sketch, or one for tiny days.
    assert all(abs(got[d] - exact[d]) <= max(1, 0.05 * exact[d]) for d in exact)


def test_amount_quantiles_within_rank_error(spark, sf):
    con = duck_connection(sf)
    months = con.sql(
        f"SELECT date_trunc('month', requested_at)::DATE AS m, list(amount ORDER BY amount) FROM {DEDUPED} "
        "WHERE requested_at IS NOT NULL AND amount IS NOT NULL GROUP BY 1"
    ).fetchall()
    got = {r["month"]: r for r in queries.approx_amount_quantiles(spark, sf).collect()}
    assert set(got) == {m for m, _ in months}
    for m, values in months:
        n = len(values)
        assert got[m]["applications"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[m][name]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            # The value's rank range must come within 1% of n of the wanted rank.
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (m, name)

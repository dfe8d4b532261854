"""The credit rules on accounts that sit on and around every threshold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlend.operators import credit, maintenance
from churnlend.schemas import CREDIT_APPLICATIONS
from tests.fixtures import D, accounts, profiles

# id, score, balance, churn, eligibility, request result, offer by id, offer by name, name status
CASES = [
    (1, 499, "199.99", 1, "denied", 0, "0", "299.985", "ok"),
    (2, 499, "200.00", 1, "denied", 1, "0", "300", "ok"),
    (3, 499, "1999.99", 1, "denied", 1, "0", "2999.985", "ok"),
    (4, 499, "2000.00", 1, "eligible", 1, "0", "3000", "ok"),
    (5, 500, "100.00", 1, "eligible", 1, "0", "150", "ok"),
    (6, 499, "100.00", 0, "eligible", 1, "200", "0", "not_found"),
    (7, 999, "3000.00", 0, "eligible", 1, "6000", "0", "not_found"),
    (8, 1000, "3000.00", 0, "eligible", 1, "0", "0", "not_found"),
    (9, 1001, "2000.00", 0, "eligible", 1, "0", "0", "not_found"),
    (10, 1001, "2000.01", 0, "eligible", 1, "10000.05", "0", "not_found"),
    (11, 1000, "3000.00", 1, "eligible", 1, "0", None, "no_rule"),
    (12, 1001, "2000.00", 1, "eligible", 1, "0", None, "no_rule"),
    (13, 1001, "2000.01", 1, "eligible", 1, "0", "5000.025", "ok"),
    (14, None, "100.00", 1, "eligible", 1, "0", None, "no_rule"),
    (15, 400, None, 1, "eligible", 1, "0", None, "ok"),
    (16, 400, None, 0, "eligible", 1, None, "0", "not_found"),
    (17, 400, "100.00", None, "eligible", 1, "200", "0", "not_found"),
    (18, 700, "-50.00", 0, "eligible", 1, "-100", "0", "not_found"),
    (19, 1200, "9999999999.99", 0, "eligible", 1, "49999999999.95", "0", "not_found"),
]


@pytest.fixture()
def book(spark):
    accts = accounts(spark, [(c[0], c[1], c[2], c[3]) for c in CASES])
    profs = profiles(spark, [(c[0], f"N{c[0]}", f"S{c[0]}") for c in CASES])
    return accts, profs


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id bigint")


def test_eligibility(spark, book):
    accts, _ = book
    got = dict(credit.credit_eligibility(_ids(spark, [c[0] for c in CASES] + [999]), accts).collect())
    assert got == {**{c[0]: c[4] for c in CASES}, 999: "not_found"}


def test_request_decisions(spark, book):
    accts, _ = book
    rows = [(100 + c[0], c[0], D("100.00"), None, None) for c in CASES]
    rows += [(900, 999, D(5), None, None), (901, None, D(5), None, None)]
    rows += [(902, 1, D("99999999.99"), None, None), (903, 1, D("100000000.00"), None, None)]
    rows += [(904, 6, None, None, None), (905, 6, D("-3.00"), None, None)]
    apps = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], __import__("datetime").datetime(2026, 1, 1)) for r in rows], CREDIT_APPLICATIONS
    )
    got = {r["request_id"]: (r["credit_result"], r["status"]) for r in credit.decide_credit_requests(apps, accts).collect()}
    for c in CASES:
        assert got[100 + c[0]] == (c[5], "ok"), c
    assert got[900] == (None, "not_found")
    assert got[901] == (None, "not_found")
    assert got[902] == (0, "ok")
    assert got[903] == (None, "bad_amount")
    assert got[904] == (1, "ok") and got[905] == (1, "ok")


def test_documented_threshold_agrees_with_eligibility(spark, book):
    accts, _ = book
    apps = spark.createDataFrame(
        [(c[0], c[0], D(1), None, __import__("datetime").datetime(2026, 1, 1)) for c in CASES], CREDIT_APPLICATIONS
    )
    decided = {r["customer_id"]: r["credit_result"] for r in credit.decide_credit_requests(apps, accts, min_balance=2000).collect()}
    for c in CASES:
        assert decided[c[0]] == (0 if c[4] == "denied" else 1)


def test_offer_by_id(spark, book):
    accts, _ = book
    got = dict(credit.offer_by_id(_ids(spark, [c[0] for c in CASES] + [999]), accts).collect())
    for c in CASES:
        assert got[c[0]] == D(c[6]), c
    assert got[999] == Decimal(0)


def test_offer_by_name(spark, book):
    accts, profs = book
    names = spark.createDataFrame([(f"N{c[0]}", f"S{c[0]}") for c in CASES] + [("No", "Body")], "name string, surname string")
    got = {(r["name"], r["surname"]): (r["offer"], r["status"]) for r in credit.offer_by_name(names, accts, profs).collect()}
    for c in CASES:
        assert got[(f"N{c[0]}", f"S{c[0]}")] == (D(c[7]), c[8]), c
    assert got[("No", "Body")] == (Decimal(0), "not_found")


def test_namesakes(spark):
    accts = accounts(spark, [(1, 400, "100.00", 1), (2, 400, "300.00", 1), (3, 400, "100.00", 1), (4, 400, "900.00", 0)])
    profs = profiles(spark, [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", "Kim"), (4, "Bo", "Kim")])
    names = spark.createDataFrame([("Ann", "Lee"), ("Bo", "Kim"), ("ann", "Lee")], "name string, surname string")
    got = {(r["name"], r["surname"]): (r["offer"], r["status"]) for r in credit.offer_by_name(names, accts, profs).collect()}
    assert got[("Ann", "Lee")] == (None, "ambiguous")
    assert got[("Bo", "Kim")] == (Decimal("150.000"), "ok")
    assert got[("ann", "Lee")] == (Decimal(0), "not_found")


def test_winback_list_skips_ambiguous_and_denied(spark):
    accts = accounts(
        spark,
        [(1, 400, "100.00", 1), (2, 400, "300.00", 1), (3, 600, "100.00", 1), (4, 450, "5000.00", 1), (5, 450, "500.00", 1)],
    )
    profs = profiles(spark, [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", "Kim"), (4, "Cy", "Ng"), (5, "Di", "Wu")])
    got = {r["customer_id"]: r["offer"] for r in credit.winback_campaign_list(accts, profs).collect()}
    assert got == {3: Decimal("150.000"), 4: Decimal("7500.000")}


def test_eligibility_by_country_counts_each_customer_once(spark):
    accts = accounts(spark, [(1, 499, "100", 1), (2, 700, "100", 0), (3, 499, "100", 1), (4, None, "100", 1)])
    profs = profiles(spark, [(1, "A", "B", "F", "X"), (2, "C", "D", "F", "X"), (3, "E", "F", "M", None), (9, "G", "H", "M", "Y")])
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (9,), (None,)], "customer_id bigint")
    got = {r["country"]: tuple(r)[1:] for r in credit.eligibility_by_country(credit.distinct_customers(ids), accts, profs).collect()}
    # (applicants, eligible, denied, not_found); 4 has no profile, 9 has no account.
    assert got == {"X": (2, 1, 1, 0), None: (2, 1, 1, 0), "Y": (1, 0, 0, 1)}


def test_over_limit_reads_the_applications_once(spark, scratch):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    # Made up: the limit of customer 1 is passed by request 10 and kept to again after request 13.
    rows = [(11, 1, D(60), at(1)), (13, 1, D(-50), at(3)), (12, 1, None, at(2)), (10, 1, D(90), at(2)), (20, 2, D(5), at(1))]
    columns = "request_id bigint, customer_id bigint, amount decimal(12,2), requested_at timestamp_ntz"
    spark.createDataFrame(rows, columns).selectExpr("*", "requested_at as received_at", "1 as credit_result").write.parquet(f"{scratch}/decided")
    held = accounts(spark, [(i, 999, 50, 0) for i in (1, 2, 3)])
    found = credit.credit_over_limit(spark.read.parquet(f"{scratch}/decided"), held)
    limit = {r.customer_id: r.max_cre_amount for r in maintenance.refresh_credit_limits(held).collect()}
    assert limit[1] == limit[2] == 100
    assert [tuple(r) for r in found.collect()] == [(1, D(100), D(100), 10, at(2))]
    assert not [f for f in found.inputFiles() if "decided" in f]

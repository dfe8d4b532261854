"""Validation and conforming of the raw landing files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnlend.operators import ingest
from churnlend.schemas import ACCOUNT_LANDING, PROFILE_LANDING


def _profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE_LANDING)


def _violations(df):
    return sorted((r["line_no"], r["column_name"], r["violation"]) for r in df.collect())


def test_profile_violations(spark):
    long_name = "Ə" * 11  # 22 bytes in UTF-8, 11 characters
    rows = [
        ("f1", 1, "10", "Ann", "Lee", "F", "30", "clerk", "single", "primary", "X"),
        ("f1", 1, "10", "Ann", "Lee", "F", "30", "clerk", "single", "primary", "X"),  # re-sent copy
        ("f1", 2, " 11 ", "", "Lee", "Male", "30.5", "", None, None, None),
        ("f1", 3, None, "A", "B", "F", "1e2", None, None, None, None),
        ("f1", 4, "  ", long_name, "B", "f", "forty", None, None, None, None),
        ("f2", 1, "12", "A", "B", "F", "٣٠", None, None, None, None),
        ("f2", 2, "12", "A", "B", "F", "-3", None, None, None, None),
        ("f2", 3, "x12", "A", "B", "F", " 7 ", None, None, None, None),
    ]
    got = _violations(ingest.validate_profile_landing(_profiles(spark, rows)))
    assert (2, "gender", "too_long") in got
    assert (2, "age", "bad_number") in got
    assert (3, "cif", "null_key") in got and (3, "age", "bad_number") in got
    assert (4, "cif", "null_key") in got and (4, "name", "too_long") in got and (4, "age", "bad_number") in got
    assert (1, "age", "bad_number") in got  # non-Latin digits, line f2:1
    assert got.count((1, "cif", "duplicate_key")) == 1 and (2, "cif", "duplicate_key") in got
    assert (3, "cif", "bad_number") in got
    assert not any(v[0] == 1 and v[1] != "age" and v[2] != "duplicate_key" for v in got)


def test_profile_load_replaces_and_blanks(spark):
    from churnlend.schemas import CUSTOMER_INFO

    existing = spark.createDataFrame(
        [(10, "Old", "Name", "M", 50, "a", "b", "c", "d"), (20, "Keep", "Me", "F", 40, "a", "b", "c", "d")], CUSTOMER_INFO
    )
    landing = _profiles(
        spark,
        [
            ("f1", 1, " 10", "New", "  ", "F", " 31 ", "", "x", "y", " Z "),
            ("f1", 2, "30", "Add", "Ed", "F", None, None, None, None, None),
            ("f1", 3, "40", "Bad", "Age", "F", "n/a", None, None, None, None),
        ],
    )
    table, quarantine = ingest.load_customer_info(existing, landing)
    got = {r["cif"]: tuple(r) for r in table.collect()}
    assert got[10] == (10, "New", None, "F", 31, None, "x", "y", " Z ")
    assert got[20][1] == "Keep"
    assert got[30][1] == "Add"
    assert 40 not in got
    assert {(r["line_no"], r["violation"]) for r in quarantine.collect()} == {(3, "bad_number")}


def _accounts(spark, rows):
    t = dt.datetime(2026, 2, 1)
    return spark.createDataFrame(
        [(f, n, b, t, *vals) for f, n, b, vals in rows], ACCOUNT_LANDING
    )


def test_account_parsing_and_duplicates(spark):
    ok = ["700", "3", "1.005", "1", "0", "1", "-0.00", "0"]
    rows = [
        ("a", 1, "2026-01", ["1", *ok]),
        ("a", 2, "2026-01", ["2", "650.0", "3", "1,234.50", "1", "0", "1", "NaN", "yes"]),
        ("a", 3, "2026-01", ["3", "700", "3", "12e3", "1", "0", "1", "99999999999.995", "0"]),
        ("a", 4, "2026-01", ["4", *ok]),
        ("b", 1, "2026-01", [" 4 ", *ok]),
        ("b", 2, "2026-02", ["4", *ok]),
        ("b", 3, "2026-02", ["", *ok]),
    ]
    violations = _violations(ingest.validate_account_landing(_accounts(spark, rows)))
    assert (2, "credit_score", "bad_number") in violations
    assert (2, "balance", "bad_number") in violations
    assert (2, "estimated_salary", "bad_number") in violations
    assert (2, "churn", "bad_number") in violations
    assert (3, "balance", "bad_number") in violations and (3, "estimated_salary", "bad_number") in violations
    assert violations.count((4, "customer_id", "duplicate_key")) == 1
    assert (1, "customer_id", "duplicate_key") in violations
    assert (3, "customer_id", "null_key") in violations
    typed, _ = ingest.conform_account_batches(_accounts(spark, rows))
    got = {(r["batch_id"], r["customer_id"]): r for r in typed.collect()}
    assert set(got) == {("2026-01", 1), ("2026-02", 4)}
    assert got[("2026-01", 1)]["balance"] == Decimal("1.01")
    assert got[("2026-01", 1)]["estimated_salary"] == Decimal("0.00")


def test_load_table_and_constraint_violations_by_table(spark, data_dir):
    import pytest

    from churnlend.operators import ingest
    from churnlend.sources.tables import read_table

    base = f"{data_dir}/odd"
    profiles = read_table(spark, base, "profile_landing")
    accounts = read_table(spark, base, "account_landing")
    assert sorted(ingest.constraint_violations(profiles, "customer_info").collect()) == sorted(
        ingest.validate_profile_landing(profiles).collect()
    )
    assert sorted(ingest.constraint_violations(accounts, "updated_list").collect()) == sorted(
        ingest.validate_account_landing(accounts).collect()
    )
    loaded = ingest.load_table(profiles, "customer_info")
    assert loaded.columns == read_table(spark, base, "customer_info").columns
    bad = ingest.constraint_violations(profiles, "customer_info").select("source_file", "line_no").distinct().count()
    distinct_lines = profiles.dropDuplicates(["source_file", "line_no"]).count()
    assert loaded.count() == distinct_lines - bad
    for table in ("customer_churn_info", "updated_list"):
        rows = ingest.load_table(accounts, table)
        assert rows.columns == read_table(spark, base, table).columns
        customers = ingest.conform_account_batches(accounts)[0].select("customer_id").distinct().count()
        assert rows.count() == customers == rows.select("customer_id").distinct().count()
    with pytest.raises(ValueError):
        ingest.load_table(profiles, "credit_applications")


def test_decision_log_lines_have_no_key_and_keep_missing_values(spark):
    import datetime as dt

    from churnlend.operators import ingest

    at = dt.datetime(2026, 1, 1, 8, 0, 0, 5)
    # Made-up lines: equal values twice, missing values, an amount too wide, a word for a number.
    lines = [("f", 1, "7", at, "1.005", "1"), ("f", 2, "7", at, "1.005", "1"), ("f", 3, " ", at, None, ""), ("f", 4, "7", at, "100000000", "1"), ("f", 5, "7", at, "1", "yes")]
    raw = spark.createDataFrame(lines, "source_file string, line_no bigint, customer_id string, sys_date timestamp_ntz, amount string, credit_result string")
    loaded = ingest.load_table(raw, "credit_request")
    assert sorted(str(tuple(r)[2:]) for r in loaded.collect()) == ["(Decimal('1.01'), 1)", "(Decimal('1.01'), 1)", "(None, None)"]
    assert {r.sys_date for r in loaded.collect()} == {at.replace(microsecond=0)}
    assert sorted(r[:3] for r in ingest.constraint_violations(raw, "credit_request").collect()) == [("f", 4, "amount"), ("f", 5, "credit_result")]

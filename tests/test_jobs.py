"""Jobs that write: reruns replace instead of appending, inputs are never overwritten."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlend.operators import credit, ingest, maintenance
from churnlend.plans import jobs
from churnlend.schemas import CREDIT_APPLICATIONS
from churnlend.sources.snapshots import read_snapshot, write_snapshot
from tests.fixtures import accounts


def _apps(spark):
    t = dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    rows = [
        (1, 1, Decimal("10.00"), t, t),
        (2, 1, None, None, t + dt.timedelta(hours=2)),
        (3, 9, Decimal("10.00"), t, t),
        (4, 2, Decimal("100000000.00"), t, t),
        (5, 2, Decimal("-5.00"), t, t),
    ]
    return spark.createDataFrame(rows, CREDIT_APPLICATIONS)


def test_log_batch_is_written_once(spark, scratch):
    accts = accounts(spark, [(1, 400, "100", 1), (2, 700, "100", 0)])
    decided = credit.decide_credit_requests(_apps(spark), accts)
    log = os.path.join(scratch, "log")
    first = sorted(jobs.append_credit_log(decided, log, "b1").collect())
    second = sorted(jobs.append_credit_log(decided, log, "b1").collect())
    # Another delivery brings one request again and a new one.
    again = decided.filter("request_id = 1")
    jobs.append_credit_log(again.unionByName(again.withColumn("request_id", F.lit(6).cast("bigint"))), log, "b2")
    assert first == second
    assert len(first) == 3
    stamps = {r["sys_date"] for r in first}
    assert dt.datetime(2026, 3, 1, 10, 0, 0) in stamps and dt.datetime(2026, 3, 1, 12, 0, 0) in stamps
    assert spark.read.parquet(log).count() == 4


def test_monthly_refresh_replaces_its_month_only(spark, scratch):
    accts = accounts(spark, [(1, 400, "100", 0), (2, 400, "300", 0)])
    path = os.path.join(scratch, "limits")
    jobs.monthly_limit_refresh(accts, path, "2026-12")
    a = sorted(jobs.monthly_limit_refresh(accts, path, "2027-01").collect())
    b = sorted(jobs.monthly_limit_refresh(accts, path, "2027-01").collect())
    assert a == b and len(a) == 2
    months = {r["run_month"]: r["count"] for r in spark.read.parquet(path).groupBy("run_month").count().collect()}
    assert months == {"2026-12": 2, "2027-01": 2}


def test_snapshot_never_overwrites_its_input(spark, scratch):
    path = os.path.join(scratch, "accounts")
    accounts(spark, [(1, 400, "100", 0)]).write.parquet(path)
    stored = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_snapshot(maintenance.refresh_credit_limits(stored), path)
    assert spark.read.parquet(path).count() == 1


def test_sync_from_landing_resumes_without_reapplying(spark, data_dir, scratch):
    from churnlend.sources.tables import read_table

    base = f"{data_dir}/sf0.001"
    accts = read_table(spark, base, "customer_churn_info")
    batches, _ = ingest.conform_account_batches(read_table(spark, base, "account_landing"))
    batches = write_snapshot(batches, os.path.join(scratch, "batches"))
    work = os.path.join(scratch, "work")
    first_months = batches.filter(F.col("batch_id") <= "2026-04")
    jobs.sync_accounts_from_landing(accts, first_months, work)
    applied = sorted(f for f in os.listdir(os.path.join(work, "applied")) if not f.startswith("."))
    resumed = sorted(jobs.sync_accounts_from_landing(accts, batches, work).collect())
    assert applied == sorted(r[0] for r in first_months.select("batch_id").distinct().collect())
    assert resumed == sorted(maintenance.sync_from_batches(accts, batches).collect())


def test_sync_from_landing_reapplies_after_a_late_batch(spark, data_dir, scratch):
    from churnlend.sources.tables import read_table

    base = f"{data_dir}/sf0.001"
    accts = read_table(spark, base, "customer_churn_info")
    batches, _ = ingest.conform_account_batches(read_table(spark, base, "account_landing"))
    batches = write_snapshot(batches, os.path.join(scratch, "batches"))
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    assert len(ids) >= 3
    late = ids[1]
    work = os.path.join(scratch, "work")
    jobs.sync_accounts_from_landing(accts, batches.filter(F.col("batch_id") != late), work)
    # The batch with the second-lowest id arrives only after the others were applied.
    rerun = sorted(jobs.sync_accounts_from_landing(accts, batches, work).collect())
    assert rerun == sorted(maintenance.sync_from_batches(accts, batches).collect())
    again = sorted(jobs.sync_accounts_from_landing(accts, batches, work).collect())
    assert again == rerun


def test_sync_from_landing_repeats_a_step_whose_markers_were_not_all_written(spark, data_dir, scratch):
    from churnlend.sources.tables import read_table

    base = f"{data_dir}/sf0.001"
    accts = read_table(spark, base, "customer_churn_info")
    batches, _ = ingest.conform_account_batches(read_table(spark, base, "account_landing"))
    batches = write_snapshot(batches, os.path.join(scratch, "batches"))
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    work = os.path.join(scratch, "work")
    first = jobs.sync_accounts_from_landing(accts, batches.filter(F.col("batch_id") <= ids[0]), work).collect()
    jobs.sync_accounts_from_landing(accts, batches, work)
    # As if the run stopped after writing its state and only some of its markers.
    os.remove(os.path.join(work, "applied", ids[-1]))
    resumed = sorted(jobs.sync_accounts_from_landing(accts, batches, work).collect())
    assert resumed == sorted(maintenance.sync_from_batches(accts, batches).collect())
    assert sorted(first) == sorted(maintenance.sync_from_batches(accts, batches.filter(F.col("batch_id") <= ids[0])).collect())


def test_sync_from_landing_notices_changed_batches_and_accounts(spark, data_dir, scratch):
    from churnlend.sources.tables import read_table

    base = f"{data_dir}/sf0.001"
    accts = read_table(spark, base, "customer_churn_info")
    batches, _ = ingest.conform_account_batches(read_table(spark, base, "account_landing"))
    batches = write_snapshot(batches, os.path.join(scratch, "batches"))
    month = batches.agg(F.min("batch_id")).first()[0]
    second_file = (F.col("batch_id") == month) & (F.col("customer_id") % 2 == 0)
    work = os.path.join(scratch, "work")
    jobs.sync_accounts_from_landing(accts, batches.filter(~second_file), work)
    rerun = sorted(jobs.sync_accounts_from_landing(accts, batches, work).collect())
    assert rerun == sorted(maintenance.sync_from_batches(accts, batches).collect())
    fewer = accts.filter(F.col("customer_id") % 3 > 0)
    again = sorted(jobs.sync_accounts_from_landing(fewer, batches, work).collect())
    assert again == sorted(maintenance.sync_from_batches(fewer, batches).collect())


def test_earlier_snapshots_stay_readable(spark, scratch):
    path = os.path.join(scratch, "table")
    first = write_snapshot(spark.range(3), path)
    write_snapshot(spark.range(5), path)
    failing = spark.range(9).selectExpr("cast(raise_error('made to fail') as bigint) id")
    with pytest.raises(Exception, match="made to fail"):
        write_snapshot(failing, path)
    assert first.count() == 3 and read_snapshot(spark, path).count() == 5


def test_each_delivery_has_its_own_part_of_the_log(spark, scratch):
    accts = accounts(spark, [(1, 700, "100", 0), (2, 700, "100", 0)])
    log = os.path.join(scratch, "log")
    early, late = _apps(spark).filter("request_id <= 2"), _apps(spark).filter("request_id > 2")
    for delivered in (early, late, early):
        jobs.append_credit_log(credit.decide_credit_requests(delivered, accts), log, jobs.delivery_name(delivered))
    assert spark.read.parquet(log).count() == 3


def test_log_times_do_not_shift_in_zones_with_daylight_saving(spark):
    stamp = dt.datetime(2026, 3, 8, 2, 30, 0, 999999)  # skipped by New York's clocks
    apps = spark.createDataFrame([(1, 1, Decimal("1.00"), stamp, stamp)], CREDIT_APPLICATIONS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        decided = credit.decide_credit_requests(apps, accounts(spark, [(1, 700, "100", 0)]))
        assert jobs.log_rows(decided).first()["sys_date"] == stamp.replace(microsecond=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quarantine_keeps_invalid_lines_as_delivered(spark, scratch):
    from churnlend.schemas import ACCOUNT_LANDING

    landed = dt.datetime(2026, 2, 1)
    values = ["700", "3", "1,200.00", "1", "1", "1", "500", "0"]  # made up: a thousands separator makes it invalid
    line = ("f1", 1, "2026-01", landed, "12", *values)
    jobs.conform_account_batches(spark.createDataFrame([line, line], ACCOUNT_LANDING), os.path.join(scratch, "rows"), os.path.join(scratch, "bad"))
    (row,) = read_snapshot(spark, os.path.join(scratch, "bad")).collect()
    assert row["balance"] == "1,200.00" and row["customer_id"] == "12"
    assert [tuple(v) for v in row["violations"]] == [("balance", "bad_number")]


def test_account_cycle_carries_limits_over_and_goes_on_after_a_stop(spark, scratch):
    from churnlend.schemas import ACCOUNT_COLUMNS, CUSTOMER_CHURN_INFO

    start = accounts(spark, [(1, 700, "100", 0, "200"), (2, 700, "0", 0), (3, 700, None, 0, "5")])
    fields = [CUSTOMER_CHURN_INFO[c] for c in ACCOUNT_COLUMNS]
    feed = lambda month, rows: accounts(spark, rows).select(*[f.name for f in fields], F.lit(month).alias("batch_id"))
    first = feed("2026-01", [(1, 1, "150", 0), (4, 400, "10", 0)])
    both = first.unionByName(feed("2026-02", [(1, 1, "150", 1), (3, 1, "7", 0)]))
    work = os.path.join(scratch, "cycle")
    changes = lambda batches: sorted(tuple(r) for r in jobs.monthly_account_cycle(start, batches, work).collect())
    d = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.001"))
    january = [("2026-01", 1, d("200"), d("300")), ("2026-01", 4, None, d("20"))]
    assert changes(first) == january
    assert changes(both) == january + [("2026-02", 1, d("300"), d("0")), ("2026-02", 3, d("5"), d("14"))]
    assert len(os.listdir(os.path.join(work, "2026-01"))) == 1  # the finished month was not run again


def test_a_delivery_that_comes_again_leaves_logged_decisions_alone(spark, scratch):
    log = os.path.join(scratch, "log")
    for balance in ("1000", "100"):  # the balance falls between the two deliveries; refused from then on
        decided = credit.decide_credit_requests(_apps(spark), accounts(spark, [(1, 400, balance, 1), (2, 700, "100", 0)]))
        added = jobs.append_credit_log(decided, log, "b1")
    assert sorted((r.request_id, r.credit_result) for r in jobs.read_credit_log(spark, log).collect()) == [(1, 1), (2, 1), (5, 1)]
    assert added.count() == 3


def test_two_streams_feed_one_log(spark, scratch):
    from churnlend.streaming.applications import stream_credit_decisions

    accts, log = accounts(spark, [(1, 700, "100", 0), (2, 700, "100", 0)]), os.path.join(scratch, "log")
    for name, some in (("one", "request_id <= 2"), ("two", "request_id > 2"), ("one", "request_id <= 2")):
        source = os.path.join(scratch, name)
        if not os.path.exists(source):
            _apps(spark).filter(some).write.parquet(source)
        stream = spark.readStream.schema(CREDIT_APPLICATIONS).parquet(source)
        whole = stream_credit_decisions(stream, accts, log, os.path.join(scratch, f"checkpoint-{name}"))
    assert sorted(r.request_id for r in whole.collect()) == [1, 2, 5]


def test_month_summaries_grow_by_new_applications_only(spark, scratch):
    from churnlend.operators.sketches import applicants_shared_by_months

    month = lambda m, customers: [(i, c, Decimal("1.00"), dt.datetime(2026, m, 3), dt.datetime(2026, m, 3)) for i, c in enumerate(customers)]
    deliveries = [month(1, range(1000)), month(2, range(600, 1500)), month(1, range(900, 1100)), month(3, [5000, None])]
    for rows in deliveries + deliveries[:1]:
        summaries = jobs.add_month_applicants(spark.createDataFrame(rows, CREDIT_APPLICATIONS), os.path.join(scratch, "months"))
    got = {(r.month_a.month, r.month_b.month): (r.in_both, r.only_a, r.only_b) for r in applicants_shared_by_months(summaries).collect()}
    assert got == {(1, 2): (500, 600, 400), (1, 3): (0, 1100, 1), (2, 3): (0, 900, 1)}


def test_erasure_removes_busy_customers_and_keeps_unnumbered_rows(spark, scratch):
    from churnlend.functions.text import parse_integer

    rows = [("7",)] * 500 + [(" 007 ",), ("-7",), ("7.0",), (None,), ("x",), ("8",), ("9",)]
    table = spark.createDataFrame(rows, "customer_id string")
    requests = spark.createDataFrame([(7,), (9,), (9,), (99,), (None,)], "customer_id long")
    report = jobs.erase_customers({"lines": (table, parse_integer("customer_id", "bigint"))}, requests, scratch)
    assert [tuple(r) for r in report.collect()] == [("lines", 507, 502, 2)]
    assert sorted(str(r[0]) for r in read_snapshot(spark, os.path.join(scratch, "lines")).collect()) == ["-7", "7.0", "8", "None", "x"]
    assert table.count() == 507

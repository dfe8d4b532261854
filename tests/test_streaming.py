"""Streaming jobs give the batch result, also when stopped and restarted mid-way."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlend.operators import credit, history, ingest
from churnlend.plans import jobs
from churnlend.sources.tables import read_stream, read_table
from churnlend.streaming import accounts as stream_accounts
from churnlend.streaming import applications as stream_apps


def _split_feed(spark, data_dir, scratch):
    """Land the applications as two files in arrival order; the second re-sends some rows of the first."""
    apps = read_table(spark, f"{data_dir}/sf0.001", "credit_applications")
    folder = os.path.join(scratch, "landing")
    table = os.path.join(folder, "credit_applications.parquet")
    cut = F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")
    first = apps.filter(F.col("received_at") < cut)
    second = apps.filter(F.col("received_at") >= cut).unionByName(first.limit(50))
    first.coalesce(1).write.parquet(os.path.join(scratch, "part1"))
    second.coalesce(1).write.parquet(os.path.join(scratch, "part2"))
    return apps, folder, table


def _land(scratch, table, part):
    os.makedirs(table, exist_ok=True)
    src = os.path.join(scratch, part)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(table, f"{part}-{f}"))


def test_stream_decisions_survive_restart(spark, data_dir, scratch):
    apps, folder, table = _split_feed(spark, data_dir, scratch)
    accounts = read_table(spark, f"{data_dir}/sf0.001", "customer_churn_info")
    out = os.path.join(scratch, "out")
    _land(scratch, table, "part1")
    stream_apps.stream_credit_decisions(read_stream(spark, folder, "credit_applications"), accounts, f"{out}/log", f"{out}/checkpoint")
    _land(scratch, table, "part2")
    got = stream_apps.stream_credit_decisions(read_stream(spark, folder, "credit_applications"), accounts, f"{out}/log", f"{out}/checkpoint")
    want = jobs.log_rows(credit.decide_credit_requests(apps.dropDuplicates(["request_id"]), accounts))
    assert sorted(got.collect()) == sorted(want.collect())


def test_hourly_counts_survive_restart(spark, data_dir, scratch):
    apps, folder, table = _split_feed(spark, data_dir, scratch)
    out = os.path.join(scratch, "hourly")
    _land(scratch, table, "part1")
    stream_apps.hourly_customer_counts(read_stream(spark, folder, "credit_applications"), out)
    _land(scratch, table, "part2")
    per_customer = stream_apps.hourly_customer_counts(read_stream(spark, folder, "credit_applications"), out)
    got = sorted(tuple(r) for r in stream_apps.hourly_application_counts(per_customer).collect())
    fresh = apps.dropDuplicates(["request_id"]).filter(
        F.col("requested_at").isNotNull()
        & (F.expr("timestampdiff(MICROSECOND, requested_at, received_at)") <= 86_400_000_000)
    )
    want = sorted(
        tuple(r)
        for r in fresh.groupBy(F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("s"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
        .select("s", F.expr("s + INTERVAL 1 HOUR"), "n", "c")
        .collect()
    )
    assert got == want


def test_files_landing_out_of_order_lose_no_decision(spark, data_dir, scratch):
    apps, folder, table = _split_feed(spark, data_dir, scratch)
    accounts = read_table(spark, f"{data_dir}/sf0.001", "customer_churn_info")
    out = os.path.join(scratch, "out")
    for part in ("part2", "part1"):
        _land(scratch, table, part)
        got = stream_apps.stream_credit_decisions(read_stream(spark, folder, "credit_applications"), accounts, f"{out}/log", f"{out}/checkpoint")
    want = jobs.log_rows(credit.decide_credit_requests(apps.dropDuplicates(["request_id"]), accounts))
    assert sorted(got.collect()) == sorted(want.collect())


def test_velocity_flags_survive_restart_with_one_row_per_flag(spark, data_dir, scratch):
    apps, folder, table = _split_feed(spark, data_dir, scratch)
    out = os.path.join(scratch, "flags")
    for part in ("part1", "part2"):
        _land(scratch, table, part)
        flags = stream_apps.stream_velocity_flags(read_stream(spark, folder, "credit_applications"), out, at_least=2)
    counted = apps.dropDuplicates(["request_id"]).filter("customer_id is not null and requested_at is not null").filter(
        F.expr("timestampdiff(MICROSECOND, requested_at, received_at)") <= 86_400_000_000
    )
    hours = counted.groupBy("customer_id", F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("s")).count().filter("count >= 2")
    assert hours.count() > 0
    assert sorted(tuple(r) for r in flags.select("customer_id", "window_start", "applications").collect()) == sorted(tuple(r) for r in hours.collect())


def test_account_state_survives_restart_and_late_repeats(spark, data_dir, scratch):
    landing = read_table(spark, f"{data_dir}/sf0.001", "account_landing")
    # The second delivery repeats a customer of the first in the same month, which makes both lines invalid.
    first = landing.filter("batch_id <= '2026-06'")
    valid, _ = ingest.conform_account_batches(first)
    customer, month = valid.filter("batch_id = '2026-06'").orderBy("customer_id").select(F.col("customer_id").cast("string"), "batch_id").first()
    repeat = first.filter((F.trim("customer_id") == customer) & (F.col("batch_id") == month)).limit(1).withColumn("source_file", F.lit("late"))
    second = landing.filter("batch_id > '2026-06'").unionByName(repeat)
    first.coalesce(1).write.parquet(os.path.join(scratch, "part1"))
    second.coalesce(1).write.parquet(os.path.join(scratch, "part2"))
    folder, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for part in ("part1", "part2"):
        _land(scratch, os.path.join(folder, "account_landing.parquet"), part)
        got = stream_accounts.stream_latest_account_state(read_stream(spark, folder, "account_landing"), out)
    want = history.latest_account_state(ingest.conform_account_batches(first.unionByName(second))[0])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

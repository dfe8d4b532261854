"""Stratified sampling: sizes per churn class, rows as stored, seeds that differ."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnlend.operators import sampling
from churnlend.plans import queries
from churnlend.sources.tables import read_table


def test_sample_sizes_rows_and_seeds(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    accounts = read_table(spark, base, "customer_churn_info")
    sizes = {r["s"]: r["count"] for r in accounts.groupBy(sampling.stratum().alias("s")).count().collect()}
    sample = queries.stratified_account_sample(spark, base)
    drawn = {r["s"]: r["count"] for r in sample.groupBy(sampling.stratum().alias("s")).count().collect()}
    for s, n in sizes.items():
        expected, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(drawn.get(s, 0) - expected) <= 4 * sd + 1, s
    assert sample.select("customer_id").distinct().count() == sample.count()
    assert sample.exceptAll(accounts).count() == 0
    again = queries.stratified_account_sample(spark, base)
    other = queries.stratified_account_sample(spark, base, seed=18)
    ids = lambda df: {r[0] for r in df.select("customer_id").collect()}
    assert ids(again) == ids(sample)
    assert ids(other) != ids(sample)


def test_fractions_per_stratum(spark):
    rows = [(i, 600, 1, None, 1, 1, 1, None, (1 if i % 3 == 0 else 0 if i % 3 == 1 else None), None) for i in range(3000)]
    accounts = spark.createDataFrame(
        rows,
        "customer_id bigint, credit_score int, tenure int, balance decimal(12,2), products_number int, "
        "credit_card int, active_member int, estimated_salary decimal(12,2), churn int, max_cre_amount decimal(14,3)",
    )
    got = sampling.stratified_account_sample(accounts, {"1": 1.0, "0": 0.0, "other": 0.0})
    assert got.count() == 1000 and got.filter(F.col("churn") != 1).count() == 0

"""Salted joins return exactly the rows of a plain join, with hot and NULL keys spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlend.operators import joins
from churnlend.operators.applications import application_daily_volume


@pytest.fixture(scope="module")
def skewed(spark):
    # Key 1 holds most rows, NULL keys are many, key 99 has no dimension row.
    rows = [(i, 1) for i in range(4000)] + [(4000 + i, None) for i in range(2000)]
    rows += [(6000 + i, 2 + i % 50) for i in range(500)] + [(7000, 99)]
    facts = spark.createDataFrame(rows, "rid bigint, k bigint")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(1, 60)], "k bigint, v string")
    return facts, dim


def test_hot_keys_are_found_by_their_size(skewed):
    facts, _ = skewed
    assert {r["k"]: r["_salts"] for r in joins.hot_keys(facts, "k", rows=10).collect()} == {1: 400, None: 200}
    assert {r["k"]: r["_salts"] for r in joins.hot_keys(facts.unionByName(facts), "k", rows=2500).collect()} == {1: 4, None: 2}
    assert joins.hot_keys(facts, "k").isEmpty() and joins.hot_keys(facts.limit(0), "k").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("rows", [10, 3000, 1_000_000])
def test_salted_join_equals_plain_join(skewed, how, rows):
    facts, dim = skewed
    salted = joins.salted_join(facts, dim, "k", salt_by=["rid"], how=how, hot=joins.hot_keys(facts, "k", rows))
    plain = facts.join(dim, "k", how)
    assert salted.columns == plain.columns
    assert sorted(salted.collect(), key=str) == sorted(plain.collect(), key=str)


@pytest.mark.parametrize("key", [1, None])
def test_a_task_gets_a_bounded_number_of_rows_of_one_key(spark, skewed, key):
    facts, dim = skewed
    # Tiny inputs would otherwise be broadcast or merged into one partition.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "400"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = joins.salted_join(facts, dim, "k", salt_by=["rid"], hot=joins.hot_keys(facts, "k", rows=200))
        per_task = joined.filter(F.col("k").eqNullSafe(key)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Two sub-keys may meet in a task.
    assert sum(r["count"] for r in per_task) == (4000 if key else 2000) and max(r["count"] for r in per_task) <= 3 * 200


def test_more_rows_get_more_tasks(skewed):
    facts, _ = skewed
    assert joins.tasks_for(facts, rows=100) == 66 and joins.tasks_for(facts) is None
    apps = facts.selectExpr("k as customer_id", "timestamp_ntz'2026-03-01 00:00:00' as requested_at", "cast(1 as decimal(12,2)) as amount")
    dealt, plain = application_daily_volume(apps, 66), application_daily_volume(apps)
    assert dealt.collect() == plain.collect() and dealt.first()["applicants"] == 52

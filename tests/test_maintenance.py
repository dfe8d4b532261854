"""Limit refresh and feed merge, on the cases that tell right from nearly right."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlend.operators import maintenance
from churnlend.schemas import ACCOUNT_VALUE_COLUMNS, UPDATED_LIST
from tests.fixtures import D, accounts


def test_refresh_limits(spark):
    # (stored limit, account giving the offer): offer 200, 0, 200, 0, NULL
    rows = [
        (1, 400, "100.00", 0, None),
        (2, 400, "100.00", 1, None),
        (3, 400, "100.00", 0, "200"),
        (4, 400, "100.00", 1, "200"),
        (5, 400, None, 0, "200"),
    ]
    got = {r["customer_id"]: (r["max_cre_amount"], r["changed"]) for r in maintenance.refresh_credit_limits(accounts(spark, rows)).collect()}
    assert got == {
        1: (Decimal("200.000"), True),
        2: (None, False),
        3: (Decimal("200.000"), False),
        4: (Decimal("0.000"), True),
        5: (Decimal("200.000"), False),
    }


def test_refresh_has_no_shuffle(spark):
    plan = maintenance.refresh_credit_limits(accounts(spark, [(1, 400, "1", 0)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def _feed(spark, rows):
    return spark.createDataFrame(
        [(cid, score, 9, D(bal), 9, 0, 0, D(1), churn) for cid, score, bal, churn in rows], UPDATED_LIST
    )


def test_merge_takes_only_balance_and_churn(spark):
    accts = accounts(spark, [(1, 600, "100", 0, "200"), (2, 600, "100", 0, "200"), (3, None, "100", 0, "200"), (5, 600, "100", 0, "200")])
    feed = _feed(spark, [(1, 900, "50", 1), (2, 900, None, None), (3, 900, "50", 0), (4, 900, "50", 1)])
    got = {
        r["customer_id"]: (r["credit_score"], r["balance"], r["churn"], r["max_cre_amount"], r["tenure"], r["action"])
        for r in maintenance.sync_accounts(accts, feed).collect()
    }
    assert got == {
        1: (600, D("50"), 1, D("200"), 3, "updated"),
        2: (600, None, None, D("200"), 3, "updated"),
        3: (None, D("50"), 0, D("200"), 3, "updated"),
        4: (900, D("50"), 1, None, 9, "inserted"),
        5: (600, D("100"), 0, D("200"), 3, "kept"),
    }


def test_merge_refuses_bad_keys(spark):
    feed = spark.createDataFrame(
        [(1, 1, 1, D(1), 1, 1, 1, D(1), 1), (1, 2, 1, D(1), 1, 1, 1, D(1), 1)], UPDATED_LIST
    )
    with pytest.raises(ValueError):
        maintenance.require_valid_keys(feed)


def test_merge_is_repeatable(spark):
    accts = accounts(spark, [(1, 600, "100", 0), (2, 600, "100", 0)])
    feed = _feed(spark, [(1, 900, "50", 1), (3, 900, "50", 1)])
    once = maintenance.sync_accounts(accts, feed).drop("action")
    twice = maintenance.sync_accounts(once, feed).drop("action")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_add_limit_column_keeps_or_adds(spark):
    accts = accounts(spark, [(1, 600, "100", 0, "5")])
    assert maintenance.add_limit_column(accts).collect()[0]["max_cre_amount"] == D("5")
    added = maintenance.add_limit_column(accts.drop("max_cre_amount"))
    assert added.schema["max_cre_amount"].dataType.simpleString() == "decimal(14,3)"
    assert added.collect()[0]["max_cre_amount"] is None


def _merge_one_batch(state, feed, batch_id):
    """One batch merged with sync_accounts, carrying action and last_batch by hand."""
    step = maintenance.sync_accounts(state.drop("action", "last_batch"), feed.select("customer_id", *ACCOUNT_VALUE_COLUMNS))
    history = state.select("customer_id", F.col("action").alias("_prev_action"), F.col("last_batch").alias("_prev_batch"))
    joined = step.join(history, "customer_id", "left")
    touched = F.col("action") != "kept"
    action = (
        F.when(F.col("_prev_action") == "inserted", F.lit("inserted"))
        .when(F.col("_prev_action").isNull(), F.col("action"))
        .when(touched, F.col("action"))
        .otherwise(F.col("_prev_action"))
    )
    return joined.select(
        "customer_id",
        *ACCOUNT_VALUE_COLUMNS,
        "max_cre_amount",
        action.alias("action"),
        F.when(touched, F.lit(batch_id)).otherwise(F.col("_prev_batch")).alias("last_batch"),
    )


def test_batches_in_one_pass_equal_batch_by_batch(spark):
    accts = accounts(spark, [(1, 600, "100", 0, "7"), (2, 610, "200", 1)])
    rows = [
        (1, 700, 1, D("150"), 1, 1, 1, D(1), 1, "2026-01"),
        (3, 710, 2, D("300"), 2, 0, 0, D(2), 0, "2026-01"),
        (3, 720, 3, None, 3, 1, 1, D(3), None, "2026-03"),
        (1, 730, 4, D("175"), 4, 0, 0, D(4), 0, "2026-02"),
        (4, 740, 5, D("400"), 5, 1, 1, D(5), 1, "2026-03"),
    ]
    schema = T.StructType([*UPDATED_LIST.fields, T.StructField("batch_id", T.StringType())])
    batches = spark.createDataFrame(rows, schema)
    closed = sorted(maintenance.sync_from_batches(accts, batches).collect())
    state = maintenance.initial_state(accts)
    for b in ["2026-01", "2026-02", "2026-03"]:
        state = _merge_one_batch(state, batches.filter(f"batch_id = '{b}'").drop("batch_id"), b)
    assert closed == sorted(state.collect())
    stepped = maintenance.apply_batches(
        maintenance.apply_batches(maintenance.initial_state(accts), batches.filter("batch_id = '2026-01'")),
        batches.filter("batch_id > '2026-01'"),
    )
    assert closed == sorted(stepped.collect())
    got = {r["customer_id"]: (r["action"], r["last_batch"], r["credit_score"], r["balance"]) for r in closed}
    assert got[1] == ("updated", "2026-02", 600, D("175"))
    assert got[2] == ("kept", None, 610, D("200"))
    assert got[3] == ("inserted", "2026-03", 710, None)

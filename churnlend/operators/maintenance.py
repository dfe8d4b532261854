"""Keeping the accounts table current: the limit column, feed merges and limit refreshes.

Parquet tables cannot be updated in place, so each operator returns the whole
new table; the jobs in ``churnlend.plans.jobs`` write it as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlend.functions import rules
from churnlend.schemas import ACCOUNT_VALUE_COLUMNS, OFFER

MERGED_FROM_FEED = ("balance", "churn")
"""The only columns a feed row changes on an existing account."""

ACTION_UPDATED = "updated"
ACTION_INSERTED = "inserted"
ACTION_KEPT = "kept"


def add_limit_column(accounts: DataFrame) -> DataFrame:
    """Accounts with ``max_cre_amount`` DECIMAL(14,3): kept if present, else added as NULL."""
    if "max_cre_amount" in accounts.columns:
        return accounts.withColumn("max_cre_amount", F.col("max_cre_amount").cast(OFFER))
    return accounts.withColumn("max_cre_amount", F.lit(None).cast(OFFER))


def key_violations(feed: DataFrame, key: str = "customer_id") -> DataFrame:
    """Key values of ``feed`` that are NULL or repeated, with how often they occur."""
    return feed.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))


def require_valid_keys(feed: DataFrame, key: str = "customer_id") -> None:
    """Refuse a feed whose key is NULL or repeated (a merge would be ambiguous)."""
    bad = key_violations(feed, key).limit(5).collect()
    if bad:
        raise ValueError(f"feed has NULL or repeated {key}: {[tuple(r) for r in bad]}")


def sync_accounts(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the update feed into the accounts, keyed on ``customer_id``.

    A customer in both takes only ``balance`` and ``churn`` from the feed,
    NULLs included (``updated``); a customer only in the feed is inserted with
    all its columns and a NULL limit (``inserted``); the rest are ``kept``.
    The side is chosen by presence of the key, never by NULL values.
    """
    accounts = add_limit_column(accounts)
    left = accounts.withColumn("_in_accounts", F.lit(True))
    right = feed.select(
        "customer_id",
        *[F.col(c).alias(f"_feed_{c}") for c in ACCOUNT_VALUE_COLUMNS],
        F.lit(True).alias("_in_feed"),
    )
    joined = left.join(right, "customer_id", "full")
    in_accounts = F.coalesce(F.col("_in_accounts"), F.lit(False))
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))

    def merged(c: str) -> Column:
        if c in MERGED_FROM_FEED:
            return F.when(in_feed, F.col(f"_feed_{c}")).otherwise(F.col(c)).alias(c)
        return F.when(in_accounts, F.col(c)).otherwise(F.col(f"_feed_{c}")).alias(c)

    action = (
        F.when(in_accounts & in_feed, F.lit(ACTION_UPDATED))
        .when(in_feed, F.lit(ACTION_INSERTED))
        .otherwise(F.lit(ACTION_KEPT))
    )
    return joined.select(
        "customer_id",
        *[merged(c) for c in ACCOUNT_VALUE_COLUMNS],
        F.when(in_accounts, F.col("max_cre_amount")).cast(OFFER).alias("max_cre_amount"),
        action.alias("action"),
    )


def refresh_credit_limits(accounts: DataFrame, before: str | None = None) -> DataFrame:
    """Set ``max_cre_amount`` to the current offer where they differ; flag the rows changed.

    The offer is the offer-by-id rule on the row itself. A stored NULL limit is
    read as 0 for the comparison, so a NULL limit with offer 0 stays NULL; a
    NULL offer keeps the old limit. No shuffle: one projection over the scan.
    ``before`` names a further column for the limit as it was.
    """
    accounts = add_limit_column(accounts)
    offer = rules.offer_by_id_amount()
    old = F.col("max_cre_amount")
    changed = F.coalesce(offer.isNotNull() & (F.coalesce(old, F.lit(0)) != offer), F.lit(False))
    return accounts.select(
        "customer_id",
        *ACCOUNT_VALUE_COLUMNS,
        F.when(changed, offer).otherwise(old).cast(OFFER).alias("max_cre_amount"),
        changed.alias("changed"),
        *([old.alias(before)] if before else []),
    )


def initial_state(accounts: DataFrame) -> DataFrame:
    """Accounts as a merge state: with the limit column, every row ``kept``, no batch applied."""
    return add_limit_column(accounts).select(
        "customer_id",
        *ACCOUNT_VALUE_COLUMNS,
        "max_cre_amount",
        F.lit(ACTION_KEPT).alias("action"),
        F.lit(None).cast("string").alias("last_batch"),
    )


def apply_batches(state: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge any number of batches of typed feed rows into ``state``, in ``batch_id`` order, in one pass.

    Same result as merging each batch in turn with ``sync_accounts``: a
    customer already in the state takes balance and churn from its latest
    batch; a new customer takes its other columns from its earliest batch and
    balance and churn from its latest. ``state`` carries ``action`` and
    ``last_batch`` from earlier merges: a customer inserted earlier stays
    ``inserted``, and ``last_batch`` moves to the latest batch applied to the
    customer. One grouped aggregate per customer (partial aggregation absorbs
    customers with many batches) and one full join, however many batches.
    """
    others = [c for c in ACCOUNT_VALUE_COLUMNS if c not in MERGED_FROM_FEED]
    per_customer = batches.groupBy("customer_id").agg(
        F.max_by(F.struct(*MERGED_FROM_FEED), "batch_id").alias("_latest"),
        F.min_by(F.struct(*others), "batch_id").alias("_earliest"),
        F.max("batch_id").alias("_step_batch"),
    )
    left = state.withColumn("_in_state", F.lit(True))
    joined = left.join(per_customer, "customer_id", "full")
    in_state = F.coalesce(F.col("_in_state"), F.lit(False))
    in_feed = F.col("_step_batch").isNotNull()

    def merged(c: str) -> Column:
        if c in MERGED_FROM_FEED:
            return F.when(in_feed, F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c)
        return F.when(in_state, F.col(c)).otherwise(F.col(f"_earliest.{c}")).alias(c)

    action = (
        F.when(in_state & (F.col("action") == ACTION_INSERTED), F.lit(ACTION_INSERTED))
        .when(in_state & in_feed, F.lit(ACTION_UPDATED))
        .when(in_feed, F.lit(ACTION_INSERTED))
        .otherwise(F.col("action"))
    )
    return joined.select(
        "customer_id",
        *[merged(c) for c in ACCOUNT_VALUE_COLUMNS],
        F.when(in_state, F.col("max_cre_amount")).cast(OFFER).alias("max_cre_amount"),
        action.alias("action"),
        F.coalesce(F.col("_step_batch"), F.col("last_batch")).alias("last_batch"),
    )


def sync_from_batches(accounts: DataFrame, batches: DataFrame) -> DataFrame:
    """The accounts after applying every batch of typed feed rows in ``batch_id`` order."""
    return apply_batches(initial_state(accounts), batches)

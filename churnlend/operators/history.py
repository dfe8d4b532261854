"""Account history built from the typed monthly batches.

Each customer has at most one row per batch (month), so per-customer windows
over batches are bounded by the number of months, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlend.schemas import ACCOUNT_COLUMNS


def batch_start(batch_id: str = "batch_id") -> F.Column:
    """First day of the batch month: '2026-03' gives 2026-03-01."""
    return F.to_date(F.concat(F.col(batch_id), F.lit("-01")))


def account_version_history(batches: DataFrame) -> DataFrame:
    """One dated version per (customer, batch): valid from the batch month until the next one."""
    w = Window.partitionBy("customer_id").orderBy("batch_id")
    nxt = F.lead("batch_id").over(w)
    return batches.select(
        *ACCOUNT_COLUMNS,
        "batch_id",
        batch_start().alias("valid_from"),
        F.to_date(F.concat(nxt, F.lit("-01"))).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def account_change_events(batches: DataFrame) -> DataFrame:
    """Changes of balance or churn between a customer's consecutive batches (NULL equals only NULL)."""
    w = Window.partitionBy("customer_id").orderBy("batch_id")
    paired = batches.select(
        "customer_id",
        "batch_id",
        "balance",
        "churn",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        F.lag("balance").over(w).alias("prev_balance"),
        F.lag("churn").over(w).alias("prev_churn"),
    )
    changed = ~F.col("balance").eqNullSafe(F.col("prev_balance")) | ~F.col("churn").eqNullSafe(F.col("prev_churn"))
    return paired.filter(F.col("prev_batch_id").isNotNull() & changed).select(
        "customer_id",
        "batch_id",
        "prev_batch_id",
        "prev_balance",
        "balance",
        (F.col("balance") - F.col("prev_balance")).cast("decimal(13,2)").alias("balance_delta"),
        "prev_churn",
        "churn",
    )


def churn_trend_by_batch(batches: DataFrame) -> DataFrame:
    """Per batch: customers with a known churn flag, churned, churn rate and total balance."""
    out = batches.groupBy("batch_id").agg(
        F.count(F.when(F.col("churn").isin(0, 1), 1)).alias("customers"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
        F.sum("balance").cast("decimal(22,2)").alias("total_balance"),
    )
    return out.select(
        "batch_id", "customers", "churned", F.try_divide("churned", "customers").alias("churn_rate"), "total_balance"
    )


def latest_account_state(batches: DataFrame) -> DataFrame:
    """Each customer's row from its greatest batch_id (a late file of an earlier month never wins)."""
    cols = [c for c in ACCOUNT_COLUMNS if c != "customer_id"] + ["batch_id", "loaded_at"]
    latest = batches.groupBy("customer_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_row"))
    return latest.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in cols])

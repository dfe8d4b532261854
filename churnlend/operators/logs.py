"""Analytics over the credit request log (decisions already taken).

The log has no key: retried writes repeat rows, and every stored row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.functions import rules
from churnlend.functions.time import month_start
from churnlend.operators.joins import salted_join

LOG_COLUMNS = ["customer_id", "sys_date", "amount", "credit_result"]


def approval_rate_by_month(log: DataFrame) -> DataFrame:
    """Per month of decision: requests, approvals, approval rate and approved amount."""
    monthly = log.groupBy(month_start("sys_date").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("credit_result") == 1, 1)).alias("approved"),
        F.sum(F.when(F.col("credit_result") == 1, F.col("amount"))).cast("decimal(20,2)").alias("approved_amount"),
    )
    return monthly.select(
        "month", "requests", "approved", (F.col("approved") / F.col("requests")).alias("approval_rate"), "approved_amount"
    )


def customer_credit_history(log: DataFrame) -> DataFrame:
    """Per customer: requests, refusals, first and last decision time and the last result.

    When several rows share the last time, the last result is 0 if any of them
    is 0. Everything is a mergeable aggregate, so busy customers are
    pre-aggregated map-side.
    """
    agg = log.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("credit_result") == 0, 1)).alias("refused"),
        F.min("sys_date").alias("first_request"),
        F.max(F.struct(F.col("sys_date"), (-F.col("credit_result")).alias("neg"))).alias("_last"),
    )
    return agg.select(
        "customer_id",
        "requests",
        "refused",
        "first_request",
        F.col("_last.sys_date").alias("last_request"),
        (-F.col("_last.neg")).cast("int").alias("last_result"),
    )


def log_duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows stored more than once (equal in all four columns, NULL equal to NULL), with copies."""
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def log_unknown_customers(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers in the log without an account today, with their number of log rows."""
    per_customer = log.groupBy("customer_id").agg(F.count(F.lit(1)).alias("log_rows"))
    return per_customer.join(accounts.select("customer_id"), "customer_id", "left_anti")


def log_decision_drift(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Logged decisions that today's request rule and accounts would decide differently.

    ``current_result`` is NULL when the customer has no account; such rows are
    reported too. Every stored copy is kept. Busy customers are spread by a
    salted join.
    """
    rule_view = accounts.select("customer_id", "credit_score", "churn", "balance", F.lit(True).alias("_found"))
    joined = salted_join(log, rule_view, "customer_id", salt_by=LOG_COLUMNS)
    current = F.when(F.col("_found"), rules.request_result())
    return (
        joined.select(*LOG_COLUMNS, current.alias("current_result"))
        .filter(F.col("current_result").isNull() | (F.col("current_result") != F.col("credit_result")))
    )


def reconcile_logs(expected: DataFrame, logged: DataFrame) -> DataFrame:
    """Combinations of values that ``logged`` does not hold exactly as often as ``expected``.

    Both have the same columns; NULLs equal each other. ``expected`` and ``logged`` in the result are the
    numbers of rows on either side. Rows are counted before they are compared, in one shuffle.
    """
    columns = expected.columns
    side = lambda rows, a, b: rows.select(*columns, F.lit(a).alias("_e"), F.lit(b).alias("_l"))
    counts = side(expected, 1, 0).unionByName(side(logged, 0, 1)).groupBy(*columns).agg(F.sum("_e").alias("expected"), F.sum("_l").alias("logged"))
    return counts.filter(F.col("expected") != F.col("logged"))

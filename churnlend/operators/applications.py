"""Analytics over credit applications: volumes, applicants, timing and velocity.

Inputs are applications with resent copies already removed (one row per
``request_id``). Grouped results use partial aggregation, so a busy customer
is pre-aggregated in every task before the shuffle; per-customer timelines go
through ``churnlend.operators.timeline``, which splits each customer's
history into time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.functions import rules
from churnlend.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, micros_between, month_start, seconds_between
from churnlend.operators import timeline
from churnlend.operators.rankings import top_n_with_ties

TOTAL = "decimal(24,2)"


def timed(apps: DataFrame) -> DataFrame:
    """Applications with a known customer and application time, with ``_t`` in microseconds."""
    return apps.filter(F.col("customer_id").isNotNull() & F.col("requested_at").isNotNull()).withColumn(
        "_t", epoch_micros("requested_at")
    )


def application_daily_volume(apps: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per calendar day of application: applications, distinct applicants and amount asked.

    ``tasks`` deals the applicants of each day out to so many tasks, so that each holds a bounded number.
    """
    daily = apps.select(F.to_date("requested_at").alias("day"), "customer_id", "amount")
    dealt = daily.repartition(tasks, "day", "customer_id") if tasks else daily
    return dealt.groupBy("day").agg(
        F.count(F.lit(1)).alias("applications"),
        F.countDistinct("customer_id").alias("applicants"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
    )


def applicant_summary(apps: DataFrame) -> DataFrame:
    """Per applicant: applications, first and last application time, total and largest amount."""
    return (
        apps.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def top_applicants_by_amount(apps: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers asking for the most credit in total, ties with the n-th included."""
    totals = (
        apps.filter(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(TOTAL).alias("total_amount"))
    )
    return top_n_with_ties(totals, "total_amount", n, rank_name="amount_rank")


def late_applications(apps: DataFrame, max_delay_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Applications received more than ``max_delay_micros`` after the customer applied."""
    delay = micros_between("requested_at", "received_at")
    return apps.filter(F.col("requested_at").isNotNull() & (delay > max_delay_micros)).select(
        "request_id", "customer_id", "requested_at", "received_at", delay.alias("delay_us")
    )


def application_decision_summary(decisions: DataFrame) -> DataFrame:
    """Per month of application: approved, refused, unknown-customer and oversized counts."""
    status = F.col("status")
    return decisions.groupBy(month_start("requested_at").alias("month")).agg(
        F.count(F.when(F.col("credit_result") == 1, 1)).alias("approved"),
        F.count(F.when(F.col("credit_result") == 0, 1)).alias("refused"),
        F.count(F.when(status == rules.NOT_FOUND, 1)).alias("not_found"),
        F.count(F.when(status == rules.BAD_AMOUNT, 1)).alias("bad_amount"),
        F.sum(F.when(F.col("credit_result") == 1, F.col("amount"))).cast(TOTAL).alias("approved_amount"),
    )


def application_gaps(apps: DataFrame) -> DataFrame:
    """Each application with the same customer's previous one and the seconds since it.

    Order is by application time, then request id.
    """
    rows = timed(apps).select("request_id", "customer_id", "requested_at", "_t")
    prev = timeline.previous_in_order(rows, "customer_id", ["request_id"], ["requested_at"])
    return prev.select(
        "request_id",
        "customer_id",
        "requested_at",
        F.col("_prev.request_id").alias("prev_request_id"),
        seconds_between(F.col("_prev.requested_at"), F.col("requested_at")).alias("gap_seconds"),
    )


def _moves(apps: DataFrame, days: int, time: F.Column) -> DataFrame:
    """Each timed application twice: when it enters a window of ``days`` days, and when it has left it.

    ``sign`` is 1 and -1, so its running sum counts the applications inside the
    window. ``time`` (microseconds) orders them; ``_point`` marks the entries.
    """
    sign = F.explode(F.array(F.lit(1).cast("bigint"), F.lit(-1).cast("bigint")))
    at = time + F.when(F.col("sign") == 1, F.lit(0)).otherwise(F.lit(days * MICROS_PER_DAY))
    return timed(apps).withColumn("sign", sign).withColumn("_t", at).withColumn("_point", F.col("sign") == 1)


def rolling_requested(apps: DataFrame, days: int = 30, hot: DataFrame | None = None) -> DataFrame:
    """For each application, what its customer asked for in the ``days`` days up to it.

    The window is (t - days, t], so it includes the application itself and any
    tied with it. ``amount_30d`` is NULL when every amount in the window is
    NULL. Computed as one running total per customer, to which an application
    adds its amount at t and takes it away at t + days. ``hot`` holds the
    ``hot_keys`` of the customers; without it, every customer counts as busy.
    """
    asked = F.col("amount").isNotNull()
    rows = _moves(apps, days, F.col("_t")).select(
        "customer_id",
        "_t",
        "_point",
        "request_id",
        "requested_at",
        F.col("sign").alias("n"),
        F.when(asked, F.col("sign")).alias("nn"),
        F.when(F.col("_point"), F.col("amount")).otherwise(-F.col("amount")).alias("amt"),
    )
    cum = timeline.cumulative_at(rows, "customer_id", ["n", "nn", "amt"], ["request_id", "requested_at"], hot)
    return cum.select(
        "request_id",
        "customer_id",
        "requested_at",
        F.col("cum_n").cast("bigint").alias("applications_30d"),
        F.when(F.col("cum_nn") > 0, F.col("cum_amt")).cast(TOTAL).alias("amount_30d"),
    )


def repeat_applicants(apps: DataFrame, days: int = 30, at_least: int = 3, hot: DataFrame | None = None) -> DataFrame:
    """Customers with ``at_least`` applications within some ``days``-day window.

    For each application a, counts the customer's applications b with
    a <= b < a + days. ``max_in_30d`` is the largest count and
    ``window_start`` the earliest a reaching it. The window lies ahead of a, so
    time runs backwards. ``hot`` is as in ``rolling_requested``.
    """
    rows = _moves(apps, days, -F.col("_t")).select("customer_id", "_t", "_point", "requested_at", F.col("sign").alias("n"))
    per_app = timeline.cumulative_at(rows, "customer_id", ["n"], ["requested_at"], hot)
    best = per_app.groupBy("customer_id").agg(
        F.max(F.struct(F.col("cum_n").alias("count"), (-epoch_micros("requested_at")).alias("neg_t"), F.col("requested_at"))).alias("_best")
    )
    return best.filter(F.col("_best.count") >= at_least).select(
        "customer_id",
        F.col("_best.count").cast("bigint").alias("max_in_30d"),
        F.col("_best.requested_at").alias("window_start"),
    )

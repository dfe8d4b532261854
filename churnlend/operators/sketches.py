"""Approximate answers from mergeable sketches: distinct counts, overlaps, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.functions.time import month_start
from churnlend.schemas import APPLIED_AMOUNT
from churnlend.sources.snapshots import ensure_checkpoint_dir

DISTINCT_RSD = 0.01
"""Relative standard deviation of the HyperLogLog++ distinct counts."""

OVERLAP_BITS = 14
"""Size of a month's set of applicants: at most 2**14 hashes (128 KB), for an error of about 1 % of the customers compared."""

QUANTILE_ACCURACY = 10_000
"""Quantile sketch accuracy: rank error at most n / accuracy."""


def approx_distinct_applicants_daily(apps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct applicants per day, from HyperLogLog++ sketches merged across tasks."""
    return (
        apps.filter(F.col("requested_at").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("requested_at").alias("day"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_applicants"))
    )


def month_applicants(apps: DataFrame, bits: int = OVERLAP_BITS) -> DataFrame:
    """(month, applicants): a theta sketch of the customers who applied in each month.

    Its size does not grow with the customers, and repeated applications change nothing.
    """
    known = apps.filter(F.col("requested_at").isNotNull() & F.col("customer_id").isNotNull())
    return known.groupBy(month_start("requested_at").alias("month")).agg(F.theta_sketch_agg("customer_id", bits).alias("applicants"))


def merged_applicants(summaries: DataFrame, bits: int = OVERLAP_BITS) -> DataFrame:
    """One summary per month from several, as if all their applications had been read at once."""
    return summaries.groupBy("month").agg(F.theta_union_agg("applicants", bits).alias("applicants"))


def applicants_shared_by_months(summaries: DataFrame) -> DataFrame:
    """For any two months how many customers applied in both and in only one, from their summaries alone."""
    a, b = (summaries.select(F.col("month").alias(f"month_{s}"), F.col("applicants").alias(s)) for s in ("a", "b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    # One row per calendar month on both sides.
    return a.join(b, F.col("month_a") < F.col("month_b")).select(
        "month_a", "month_b",
        size(F.theta_intersection("a", "b")).alias("in_both"), size(F.theta_difference("a", "b")).alias("only_a"), size(F.theta_difference("b", "a")).alias("only_b"),
    )


def approx_amount_quantiles(apps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per month, as exact decimals."""
    q = (
        apps.filter(F.col("requested_at").isNotNull() & F.col("amount").isNotNull())
        .groupBy(month_start("requested_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select(
        "month",
        "applications",
        *[F.col("_q")[i].cast(APPLIED_AMOUNT).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def frequent_applicants(apps: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers behind at least ``share`` of the applications with a known customer.

    Counts come from a partial aggregate (each task pre-counts its own rows),
    so they are exact; the busiest customer costs one row per task in the
    shuffle. The counts (one row per customer) are checkpointed and the total
    is their sum, so the applications are read and de-duplicated once.
    """
    ensure_checkpoint_dir(apps.sparkSession)
    counts = (
        apps.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("approx_applications"))
        .checkpoint()
    )
    total = counts.agg(F.sum("approx_applications")).first()[0] or 0
    return counts.filter(F.col("approx_applications") >= F.lit(share * total))

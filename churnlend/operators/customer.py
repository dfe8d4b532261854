"""One wide row per account for the desk: profile, decision, offer, limit and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.functions import rules


def application_activity(apps: DataFrame) -> DataFrame:
    """Per customer: distinct applications and the latest known application time.

    The distinct count is planned as two aggregations, first on
    (customer, request) and then on the customer, both partial, so a busy
    customer is spread by request id before it is counted.
    """
    return (
        apps.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("request_id").alias("applications"), F.max("requested_at").alias("last_requested_at"))
    )


def customer_360(accounts: DataFrame, profiles: DataFrame, apps: DataFrame) -> DataFrame:
    """Every account with its profile, eligibility, offer, stored limit and application activity."""
    profile_cols = ["name", "surname", "gender", "age", "country"]
    joined = (
        accounts.join(profiles.select(F.col("cif").alias("customer_id"), *profile_cols), "customer_id", "left")
        .join(application_activity(apps), "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        *profile_cols,
        "credit_score",
        "balance",
        "churn",
        rules.eligibility_status(F.lit(True)).alias("status"),
        rules.offer_by_id_amount().alias("offer"),
        "max_cre_amount",
        F.coalesce(F.col("applications"), F.lit(0)).cast("bigint").alias("applications"),
        "last_requested_at",
    )

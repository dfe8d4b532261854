"""Churn rates, distributions and outliers across segments of the customer base.

Rates count only accounts whose churn flag is known (0 or 1). Grouping values
are compared exactly as stored, and NULL forms a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlend.functions import rules
from churnlend.operators import maintenance
from churnlend.operators.order_stats import medians


def known_churn(df: DataFrame) -> DataFrame:
    return df.filter(F.col("churn").isin(0, 1))


def with_profiles(accounts: DataFrame, profiles: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Accounts joined to the listed profile columns on customer_id = cif."""
    return accounts.join(profiles.select(F.col("cif").alias("customer_id"), *columns), "customer_id", how)


def _rates(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
    )


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_rate", F.col("churned") / F.col("customers"))


def churn_by_score_band(accounts: DataFrame) -> DataFrame:
    """Churn rate and average balance per 100-point credit score band."""
    band = (F.floor(F.col("credit_score") / 100) * 100).cast("int").alias("score_band")
    out = known_churn(accounts).groupBy(band).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
        F.avg(F.col("balance").cast("double")).alias("avg_balance"),
    )
    return _with_rate(out).select("score_band", "customers", "churned", "churn_rate", "avg_balance")


def churn_by_tenure_products(accounts: DataFrame) -> DataFrame:
    """Churn rate per (tenure, products_number)."""
    return _with_rate(_rates(known_churn(accounts).groupBy("tenure", "products_number")))


def churn_rate_by_country(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Churn rate per country, over accounts with a profile."""
    joined = with_profiles(known_churn(accounts), profiles, ["country"])
    return _with_rate(_rates(joined.groupBy("country")))


MIN_PLAUSIBLE_AGE = 18
MAX_PLAUSIBLE_AGE = 100
"""Ages outside 18..100 (placeholders such as 0 or 130) are reported apart, not banded."""

IMPLAUSIBLE_AGE = "implausible"
UNKNOWN_AGE = "unknown"


def age_band(age: str = "age") -> Column:
    """Ten-year band of an age as text (``"40-49"``), ``implausible`` or ``unknown`` for NULL."""
    a = F.col(age)
    start = (F.floor(a / 10) * 10).cast("int")
    return (
        F.when(a.isNull(), F.lit(UNKNOWN_AGE))
        .when((a < MIN_PLAUSIBLE_AGE) | (a > MAX_PLAUSIBLE_AGE), F.lit(IMPLAUSIBLE_AGE))
        .otherwise(F.concat_ws("-", start.cast("string"), (start + 9).cast("string")))
    )


def churn_rate_by_age_band(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Churn rate per ten-year age band, over accounts with a profile and a known churn flag.

    Placeholder ages outside the plausible range get their own band instead of
    inflating the youngest or oldest one; a missing age is its own band too.
    """
    joined = with_profiles(known_churn(accounts), profiles, ["age"])
    return _with_rate(_rates(joined.groupBy(age_band().alias("age_band"))))


def churn_rate_by_demographics(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Churn counts and rates for every subset of (gender, marital, education).

    A full cube with the grand total. ``rolled_up`` is a bit mask (4 gender,
    2 marital, 1 education) telling a rolled-up column from a stored NULL.
    """
    joined = with_profiles(known_churn(accounts), profiles, ["gender", "marital", "education"])
    cube = joined.cube("gender", "marital", "education").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
    )
    return _with_rate(cube).select("gender", "marital", "education", "rolled_up", "customers", "churned", "churn_rate")


def median_salary_by_country(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Exact median estimated salary per (country, churn) for known churn flags."""
    joined = with_profiles(known_churn(accounts), profiles, ["country"])
    m = medians(joined, ["country", "churn"], "estimated_salary")
    return m.select("country", "churn", F.col("n").alias("customers"), F.col("median").alias("median_salary"))


def balance_outliers_by_country(
    accounts: DataFrame, profiles: DataFrame, z_limit: float = 3.0, min_rows: int = 30
) -> DataFrame:
    """Accounts whose balance is more than ``z_limit`` population deviations from their country's mean.

    Countries need at least ``min_rows`` balances and a positive deviation.
    The per-country statistics are one row per country and are joined back
    null-safely (adaptive execution broadcasts them once their size is known).
    """
    rows = with_profiles(accounts.filter(F.col("balance").isNotNull()), profiles, ["country"]).select(
        "customer_id", "country", "balance", F.col("balance").cast("double").alias("_x")
    )
    stats = (
        rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mean"), F.stddev_pop("_x").alias("_sd"))
        .filter((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
        .withColumnRenamed("country", "_country")
    )
    joined = rows.join(stats, rows["country"].eqNullSafe(stats["_country"]))
    z = (F.col("_x") - F.col("_mean")) / F.col("_sd")
    return joined.select("customer_id", "country", "balance", z.alias("z")).filter(F.abs(F.col("z")) > z_limit)


def score_imputation(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill missing credit scores with the lower median score of the peer group.

    Peers share (country, products_number), NULL being a value; an account
    without a profile has a NULL country. A group without any score falls
    back to the lower median of all accounts.
    """
    rows = with_profiles(accounts, profiles, ["country"], how="left").select(
        "customer_id", "credit_score", "country", "products_number"
    )
    peers = medians(rows, ["country", "products_number"], "credit_score").select(
        F.col("country").alias("_country"), F.col("products_number").alias("_products"), F.col("lower_median").alias("_peer")
    )
    # One number for the whole table, taken to the driver as a literal.
    overall = medians(rows.withColumn("_all", F.lit(1)), ["_all"], "credit_score").first()
    fallback = F.lit(overall["lower_median"] if overall else None).cast("int")
    joined = rows.join(
        peers,
        rows["country"].eqNullSafe(peers["_country"]) & rows["products_number"].eqNullSafe(peers["_products"]),
        "left",
    )
    missing = F.col("credit_score").isNull()
    return joined.select(
        "customer_id",
        "credit_score",
        F.when(missing, F.coalesce(F.col("_peer"), fallback)).otherwise(F.col("credit_score")).cast("int").alias("imputed_score"),
        missing.alias("imputed"),
    )


def credit_exposure_by_country(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stored limits and current offers summed per country (accounts without a profile: NULL)."""
    rows = with_profiles(accounts, profiles, ["country"], how="left")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("max_cre_amount"), F.lit(0)).cast("decimal(24,3)").alias("stored_limit"),
        F.coalesce(F.sum(rules.offer_by_id_amount()), F.lit(0)).cast("decimal(24,3)").alias("offered"),
    )


def churned_customers(accounts: DataFrame, batches: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """The accounts of customers churned after month ``as_of``, what credit they got by then, and who came back.

    ``credit`` is 'approved' if any application made by the end of that month
    was approved, else 'refused' if any was refused, else 'none'. ``returned``
    tells whether the customer was back after all months.
    """
    churned = maintenance.sync_from_batches(accounts, batches.filter(F.col("batch_id") <= as_of)).filter("churn = 1")
    later = maintenance.sync_from_batches(accounts, batches).select("customer_id", F.coalesce(F.col("churn") == 0, F.lit(False)).alias("returned"))
    in_time = decisions.filter(F.to_date("requested_at") <= F.last_day(F.to_date(F.lit(f"{as_of}-01"))))
    best = in_time.filter(F.col("credit_result").isNotNull()).groupBy("customer_id").agg(F.max("credit_result").alias("_best"))
    credit = F.when(F.col("_best") == 1, F.lit("approved")).when(F.col("_best") == 0, F.lit("refused")).otherwise(F.lit("none"))
    return churned.join(later, "customer_id").join(best, "customer_id", "left").withColumn("credit", credit).drop("_best")


def winback_return_rate(accounts: DataFrame, batches: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """Of the customers churned after month ``as_of``, how many were back after all months, by ``credit``."""
    rows = churned_customers(accounts, batches, decisions, as_of)
    counts = rows.groupBy("credit").agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned"))
    return counts.withColumn("return_rate", F.col("returned") / F.col("customers"))

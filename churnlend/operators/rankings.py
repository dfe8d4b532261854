"""Churn rankings: who left, where, and with what balances and salaries.

Ranks follow three tie rules, chosen per report: a single winner, ties with the
last place included (``rank``), and distinct values (``dense_rank``). NULL
ordering is always stated explicitly, since Spark's defaults differ from the
bank's (NULLs last ascending, first descending).

The distinct-value reports never rank rows in a single global window: they pick
the few distinct values first (a partial aggregate plus a bounded top-k) and
join the rows back, so a value held by millions of customers is still emitted
by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def churned_profiles(accounts: DataFrame, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Churned accounts (churn = 1) joined to their profiles on cif."""
    return (
        accounts.filter(F.col("churn") == 1)
        .select("customer_id")
        .join(profiles.select(F.col("cif").alias("customer_id"), *columns), "customer_id")
    )


def top_churn_gender(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The gender with the most churned customers and its count.

    Genders are compared exactly as stored and NULL is a group of its own. A tie
    for first place goes to the smallest gender, NULL last. Empty when nobody
    churned.
    """
    counts = (
        churned_profiles(accounts, profiles, ["gender"])
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("churn_count"))
    )
    return counts.orderBy(F.desc("churn_count"), F.asc_nulls_last("gender")).limit(1)


def top_n_with_ties(counts: DataFrame, measure: str, n: int, rank_name: str | None = None) -> DataFrame:
    """Rows whose ``measure`` is among the ``n`` largest, ties with the n-th included.

    A row's rank is 1 plus the number of rows with a strictly greater measure.
    Spark pushes the rank filter below the exchange (a partial window-group
    limit), so each task forwards at most its own top n and their ties.
    """
    ranked = counts.withColumn("_rank", F.rank().over(Window.orderBy(F.desc_nulls_last(measure))))
    kept = ranked.filter(F.col("_rank") <= n)
    if rank_name:
        return kept.withColumnRenamed("_rank", rank_name).withColumn(rank_name, F.col(rank_name).cast("int"))
    return kept.drop("_rank")


def top_churn_countries(accounts: DataFrame, profiles: DataFrame, n: int = 10) -> DataFrame:
    """Countries with the most churned customers: the top ``n`` plus any tied with the n-th.

    Countries are compared exactly as stored; NULL is a group. Empty when no
    churned account has a profile.
    """
    counts = (
        churned_profiles(accounts, profiles, ["country"])
        .groupBy("country")
        .agg(F.count("customer_id").alias("count_of_churn"))
    )
    return top_n_with_ties(counts, "count_of_churn", n).select("count_of_churn", "country")


def rows_on_distinct_values(
    df: DataFrame, column: str, first: int, last: int, order: Column
) -> DataFrame:
    """Rows whose ``column`` value holds dense rank ``first`` .. ``last`` under ``order``.

    The distinct values are reduced to the first ``last`` (a bounded top-k), and
    the rows are matched back with a null-safe broadcast join of at most
    ``last`` values.
    """
    values = df.select(column).distinct().orderBy(order).limit(last)
    ranked = values.withColumn("_rank", F.dense_rank().over(Window.orderBy(order)))
    wanted = ranked.filter(F.col("_rank").between(first, last)).select(F.col(column).alias("_value"))
    return (
        df.join(F.broadcast(wanted), df[column].eqNullSafe(wanted["_value"]), "inner")
        .drop("_value")
    )


def lowest_salary_band(accounts: DataFrame, first: int = 2, last: int = 4) -> DataFrame:
    """Retained customers (churn = 0) on the 2nd to 4th lowest distinct salaries.

    Equal salaries share a rank and NULL ranks after every salary, so the
    result can hold more than three customers.
    """
    retained = accounts.filter(F.col("churn") == 0).select("customer_id", "estimated_salary")
    return rows_on_distinct_values(
        retained, "estimated_salary", first, last, F.asc_nulls_last("estimated_salary")
    )


def top_churned_balances(accounts: DataFrame, n: int = 10) -> DataFrame:
    """Churned customers holding one of the ``n`` highest distinct balances.

    NULL sorts before every balance, so a NULL balance takes rank 1.
    """
    churned = accounts.filter(F.col("churn") == 1).select("customer_id", "balance")
    return rows_on_distinct_values(churned, "balance", 1, n, F.desc_nulls_first("balance"))


def top_balances_per_country(accounts: DataFrame, profiles: DataFrame, n: int = 3) -> DataFrame:
    """Per country, churned customers with the ``n`` highest balances, ties included.

    Ranks are worked out on one row per country and balance, and the chosen
    balances are joined back, so any number of customers may share a balance.
    """
    rows = (
        accounts.filter((F.col("churn") == 1) & F.col("balance").isNotNull())
        .select("customer_id", "balance")
        .join(profiles.select(F.col("cif").alias("customer_id"), "country"), "customer_id")
    )
    counts = rows.groupBy("country", "balance").agg(F.count(F.lit(1)).alias("holders"))
    w = Window.partitionBy("country").orderBy(F.desc("balance"))
    # No balance beyond the n-th distinct one can have a rank up to n.
    top = counts.withColumn("_place", F.row_number().over(w)).filter(F.col("_place") <= n)
    above = F.coalesce(F.sum("holders").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = top.withColumn("balance_rank", (above + 1).cast("int")).filter(F.col("balance_rank") <= n)
    wanted = wanted.select(F.col("country").alias("_country"), F.col("balance").alias("_balance"), "balance_rank")
    same = rows["country"].eqNullSafe(wanted["_country"]) & (rows["balance"] == wanted["_balance"])
    return rows.join(F.broadcast(wanted), same).select("country", "customer_id", "balance", "balance_rank")

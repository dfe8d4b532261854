"""How long customers stay: Kaplan-Meier curves, which count those who have not left yet for as long as they are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlend.operators.churn_stats import known_churn, with_profiles
from churnlend.operators.quality import country_name_variants


def stay_curves(spells: DataFrame, group: str, length: str) -> DataFrame:
    """(group, length, at_risk, churned, stay_rate) for each length that occurs in a group.

    A row of ``spells`` stands for ``customers`` followed for ``length``, of whom ``left`` left then; the
    others were still there. ``stay_rate`` is the share expected to stay longer than ``length``. The
    windows hold a row for each length, not for each customer.
    """
    counts = spells.groupBy(group, length).agg(F.sum("customers").alias("_n"), F.sum("left").alias("churned"))
    longer = Window.partitionBy(group).orderBy(F.desc(length)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.partitionBy(group).orderBy(length).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(longer))
    return at_risk.select(group, length, "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter).alias("stay_rate"))


def churn_survival_by_country(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per country and tenure in years: customers at risk, those who left, and the share that stays longer.

    Countries are compared without case and outer spaces and shown in their most frequent spelling; unknown
    countries form a group. Accounts without a profile, a tenure or a known churn flag do not count.
    """
    known = with_profiles(known_churn(accounts).filter(F.col("tenure").isNotNull()), profiles, ["country"])
    spellings = country_name_variants(profiles).select(F.col("variant").alias("country"), "canonical")
    # A spelling meets its canonical form as a few counted rows, not once for each of its customers.
    counted = known.groupBy("country", "tenure").agg(F.count(F.lit(1)).alias("customers"), F.sum("churn").alias("left"))
    return stay_curves(counted.join(spellings, "country", "left").drop("country").withColumnRenamed("canonical", "country"), "country", "tenure")

"""Effects of a decision, compared between customers who were equally likely to get it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.operators.churn_stats import churned_customers

TRAITS = ["credit_score", "tenure", "balance", "products_number", "credit_card", "active_member", "estimated_salary"]

EFFECT = "treated long, others long, raw_difference double, effect double, standard_error double"


def weighted_effect(rows: DataFrame, treated: str, outcome: str, traits: list[str]) -> DataFrame:
    """One row: the difference that ``treated`` makes to the share of rows with ``outcome``.

    ``treated`` and ``outcome`` are conditions. A logistic model gives each row's chance p of being treated,
    from its ``traits`` (missing ones count as such). Treated rows then weigh 1 - p and the others p, which
    makes the traits' means equal in both groups. No weight can exceed one, so no row has to be left out or
    cut back, and rows that were sure to be treated or not count least. ``raw_difference`` compares the plain
    shares. With nobody treated, or everybody, the differences are null.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    flag = lambda rule: F.coalesce(F.expr(rule), F.lit(False)).cast("double")
    known = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}_value") for c in traits]
    missing = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in traits]
    data = rows.select(flag(treated).alias("label"), flag(outcome).alias("y"), *known, *missing).persist()
    try:
        n, n_treated = data.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if not 0 < n_treated < n:
            return rows.sparkSession.createDataFrame([(int(n_treated), int(n - n_treated), None, None, None)], EFFECT)
        features = VectorAssembler(inputCols=[c for c in data.columns if c not in ("label", "y")], outputCol="features").transform(data)
        scored = LogisticRegression(maxIter=200, tol=1e-9).fit(features).transform(features)
        p, is_treated = vector_to_array("probability")[1], F.col("label") == 1
        weighed = scored.select("label", "y", F.when(is_treated, 1 - p).otherwise(p).alias("w"))
        sums = weighed.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"), F.avg("y").alias("share"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"),
            F.sum(F.col("w") ** 2).alias("ww"), F.sum(F.col("w") ** 2 * F.col("y")).alias("wwy"),
        )
        others, own = sums.orderBy("label").collect()  # one row for each group
    finally:
        data.unpersist()
    mean = [g.wy / g.w for g in (others, own)]
    variance = sum((g.wwy * (1 - 2 * m) + g.ww * m * m) / g.w**2 for g, m in zip((others, own), mean, strict=True))
    return rows.sparkSession.createDataFrame([(own.n, others.n, own.share - others.share, mean[1] - mean[0], max(variance, 0.0) ** 0.5)], EFFECT)


def approval_effect_on_return(accounts: DataFrame, batches: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """How much approved credit changes the share of customers churned after month ``as_of`` who came back.

    Customers with an approval by the end of that month are compared with those who had none, whose accounts
    made one as likely.
    """
    return weighted_effect(churned_customers(accounts, batches, decisions, as_of), "credit = 'approved'", "returned", TRAITS)

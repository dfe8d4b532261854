"""Fitting credit offers into one lending budget."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlend.functions import rules
from churnlend.schemas import OFFER

WHOLE = "decimal(38,0)"


def _thousandths(amount: Column) -> Column:
    """An amount in its smallest unit, so that sums and shares stay whole numbers."""
    return (amount * 1000).cast(WHOLE)


def allocate_credit_budget(accounts: DataFrame, budget: Decimal | None = None) -> DataFrame:
    """Each positive offer and what is ``granted`` of it: best credit scores first, until the budget is spent.

    Customers of one score are treated alike: when the budget ends at their score, they share what is left
    in proportion to their offers, rounded down to a thousandth. ``budget`` is half of all offers unless
    given. Only the score at which the budget ends decides, so the offers are summed up by score, and no
    customer is sorted or joined.
    """
    offers = accounts.select("customer_id", "credit_score", rules.offer_by_id_amount().alias("offer")).filter("offer > 0")
    scores = offers.groupBy("credit_score").agg(F.sum(_thousandths(F.col("offer"))).cast(WHOLE).alias("total"))
    if budget is None:
        units = int(scores.agg(F.sum("total")).first()[0] or 0) // 2
    else:
        units = int(budget * 1000)
    # One row for each distinct score.
    served = scores.withColumn("served", F.sum("total").over(Window.orderBy(F.desc("credit_score"))).cast(WHOLE))
    last = served.filter(F.col("served") > F.lit(Decimal(units))).orderBy(F.desc("credit_score")).first()
    if last is None:
        return offers.withColumn("granted", F.col("offer"))
    left = max(units - int(last["served"] - last["total"]), 0)
    share = F.call_function("div", _thousandths(F.col("offer")) * F.lit(Decimal(left)), F.lit(last["total"]).cast(WHOLE))
    score = F.col("credit_score")
    granted = F.when(score > last["credit_score"], F.col("offer")).when(score == last["credit_score"], (share.cast(WHOLE) / 1000).cast(OFFER)).otherwise(0)
    return offers.withColumn("granted", granted.cast(OFFER))

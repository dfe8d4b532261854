"""Lasting changes of a volume over time, found by dynamic programming over all ways to cut its series."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.operators.quality import country_name_variants

PENALTY = 3.0
"""What a further break must gain, in multiples of the logarithm of the series' length."""

SHORTEST = 3
"""Weeks that a level must last."""


def best_cuts(counts: np.ndarray, penalty: float = PENALTY, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series of counts into levels: the cuts with the least deviance plus penalty.

    Counts are taken as Poisson around their level. If they vary more than that from one to the next, a
    break must gain as much more.
    """
    n = len(counts)
    if n < 2 * shortest or not counts.any():
        return []
    total = np.concatenate([[0.0], np.cumsum(counts)])
    spread = max(1.0, float(np.mean(np.diff(counts) ** 2) / 2 / counts.mean()))
    price = penalty * np.log(n) * spread
    cost, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = -price
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        held, size = total[end] - total[starts], end - starts
        deviance = -2 * held * np.log(np.maximum(held, 1e-300) / size)
        options = cost[starts] + deviance + price
        last[end] = int(np.argmin(options))
        cost[end] = options[last[end]]
    cuts, at = [], int(last[n])
    while at:
        cuts.append(at)
        at = int(last[at])
    return cuts[::-1]


def volume_levels(weekly: DataFrame, group: str, first: date, weeks: int) -> DataFrame:
    """(group, since, weekly, before): the levels of each group's weekly volume, one after the other.

    ``weekly`` is the mean volume of the level that begins with the week ``since``, ``before`` that of the
    level it follows, null for the first. A group without a break has one level. The table ``weekly`` holds
    (group, week, n), at most one row for each of the ``weeks`` weeks from ``first`` on; missing ones count
    as zero. A task gets the weeks of a group, never the rows behind them.
    """

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks)
        counts[[(w - first).days // 7 for w in rows["week"]]] = rows["n"]
        edges = [0, *best_cuts(counts), weeks]
        means = [float(counts[a:b].mean()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        since = [first + timedelta(weeks=c) for c in edges[:-1]]
        return pd.DataFrame({group: rows[group].iloc[0], "since": since, "weekly": means, "before": [None, *means[:-1]]})

    kind = weekly.schema[group].dataType.simpleString()
    return weekly.groupBy(group).applyInPandas(levels, f"`{group}` {kind}, since date, weekly double, before double")


def application_volume_levels(apps: DataFrame, profiles: DataFrame) -> DataFrame:
    """The levels that the weekly number of credit applications from each country went through.

    ``apps`` holds each application once. Whole weeks count, from the first day of any application to the
    last. Countries are compared in their most frequent spelling; customers without a profile or a country
    form a group.
    """
    dated = apps.filter("requested_at is not null").select("customer_id", F.to_date("requested_at").alias("day"))
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    weeks = ((last - first).days + 1) // 7 if first else 0
    week = F.floor(F.date_diff("day", F.lit(first).cast("date")) / 7).cast("int")
    # A busy customer meets its profile as one row a week.
    counted = dated.withColumn("week", week).filter(F.col("week") < weeks).groupBy("customer_id", "week").agg(F.count(F.lit(1)).alias("n"))
    spelled = counted.join(profiles.select(F.col("cif").alias("customer_id"), "country"), "customer_id", "left").groupBy("country", "week").agg(F.sum("n").alias("n"))
    spellings = country_name_variants(profiles).select(F.col("variant").alias("country"), F.col("canonical").alias("_country"))
    by_country = spelled.join(spellings, "country", "left").groupBy(F.col("_country").alias("country"), "week").agg(F.sum("n").alias("n"))
    weekly = by_country.select("country", F.date_add(F.lit(first).cast("date"), F.col("week") * 7).alias("week"), "n")
    return volume_levels(weekly, "country", first, weeks)

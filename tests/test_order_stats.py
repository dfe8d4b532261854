"""Exact medians per group, checked against Python's statistics module."""

from __future__ import annotations

import random
import statistics

from churnlend.operators.order_stats import medians


def _check(spark, rows):
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r["g"]: (r["n"], r["lower_median"], r["median"]) for r in medians(df, ["g"], "x").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        xs = sorted(r[1] for r in rows if r[0] == g and r[1] is not None)
        if xs:
            want[g] = (len(xs), xs[(len(xs) + 1) // 2 - 1], float(statistics.median(xs)))
    assert got == want


def test_medians_with_hot_group_ties_and_nulls(spark):
    rng = random.Random(3)
    rows = [("hot", rng.choice([5, 5, 5, 7, 9, rng.randrange(0, 100)])) for _ in range(5000)]
    rows += [("even", v) for v in [4, 1, 3, 2]]
    rows += [("odd", v) for v in [10, 30, 20]]
    rows += [(None, v) for v in [1, 2]]
    rows += [("empty", None), ("one", 42), ("hot", None)]
    _check(spark, rows)


def test_medians_of_groups_spread_over_ranges(spark):
    rng = random.Random(4)
    rows = [(f"g{k}", rng.randrange(0, 50)) for k in range(5) for _ in range(300)]
    _check(spark, rows)


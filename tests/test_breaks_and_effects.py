"""Volume breaks against all possible cuts, a planted effect behind misleading rates, and paths on a small history."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlend.operators.breaks import PENALTY, best_cuts, volume_levels
from churnlend.operators.effects import weighted_effect
from churnlend.operators.paths import path_support


def _price(counts: np.ndarray, cuts: tuple[int, ...]) -> float:
    """Deviance plus penalty of one way to cut the series."""
    spread = max(1.0, np.mean(np.diff(counts) ** 2) / 2 / counts.mean())
    parts = np.split(counts, cuts)
    return sum(-2 * p.sum() * np.log(p.mean()) for p in parts if p.any()) + len(cuts) * PENALTY * np.log(len(counts)) * spread


@pytest.mark.parametrize("seed", range(12))
def test_best_cuts_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(np.repeat(rng.integers(0, 60, 3), 4)).astype(float)
    every = [c for k in range(4) for c in combinations(range(1, 12), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 12), strict=True))]
    if counts.any():
        assert _price(counts, tuple(best_cuts(counts))) == pytest.approx(min(_price(counts, c) for c in every))


def test_planted_breaks_are_found_and_steady_series_have_none(spark):
    rng, first = np.random.default_rng(1), date(2026, 1, 1)
    series = {"steady": np.full(52, 40), "grows": np.repeat([40, 80], [20, 32]), "stops": np.repeat([30, 0], [40, 12]), None: np.full(52, 3)}
    rows = [(k, first + timedelta(weeks=w), int(n)) for k, level in series.items() for w, n in enumerate(rng.poisson(level)) if n]
    found = volume_levels(spark.createDataFrame(rows, "country string, week date, n long"), "country", first, 52).collect()
    assert {r.country for r in found if r.since == first and r.before is None} == set(series)
    assert sorted((r.country, r.since) for r in found if r.since > first) == [("grows", first + timedelta(weeks=20)), ("stops", first + timedelta(weeks=40))]
    assert [r.weekly for r in found if r.country == "stops" and r.since > first] == [0]


def test_planted_effect_is_recovered_where_raw_rates_mislead(spark):
    # Made-up customers: good scores make approval likely and a return unlikely; approval adds 0.1.
    rows = spark.range(40_000).select(F.rand(1).alias("score"), F.rand(2).alias("a"), F.rand(3).alias("b"), F.lit(None).cast("int").alias("empty"))
    rows = rows.withColumn("approved", F.col("a") < 1 / (1 + F.exp(3 - 6 * F.col("score"))))
    rows = rows.withColumn("back", F.col("b") < 0.7 - 0.6 * F.col("score") + F.when(F.col("approved"), 0.1).otherwise(0))
    got = weighted_effect(rows, "approved", "back", ["score", "empty"]).first()
    assert got.raw_difference < 0
    assert abs(got.effect - 0.1) < 3 * got.standard_error < 0.03


@pytest.mark.parametrize(("treated", "counts"), [("false", (0, 5)), ("id >= 0", (5, 0)), ("cast(null as boolean)", (0, 5))])
def test_no_effect_without_two_groups(spark, treated, counts):
    got = weighted_effect(spark.range(5), treated, "id > 1", ["id"]).first()
    assert (got.treated, got.others, got.effect) == (*counts, None)


def test_paths_keep_the_order_of_months(spark):
    events = [(1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (1, 2, "a"), (2, 1, "b"), (2, 3, "a"), (3, 1, "a"), (4, 1, "a")]
    outcomes = [(1, True), (2, False), (3, False), (4, None), (5, True)]
    got = path_support(spark.createDataFrame(events, "customer_id long, month int, event string"), spark.createDataFrame(outcomes, "customer_id long, churned boolean"))
    assert {(r.path, r.churned, r.retained, round(r.lift, 3)) for r in got.collect()} == {
        ("a", 1, 2, 0.667), ("b", 1, 1, 1.0), ("a > a", 1, 0, 2.0), ("b > a", 1, 1, 1.0),
    }

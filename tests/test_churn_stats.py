"""Churn rates by segment on hand-built accounts and profiles."""

from __future__ import annotations

from churnlend.operators.churn_stats import churn_rate_by_age_band
from churnlend.schemas import CUSTOMER_INFO
from tests.fixtures import accounts


def test_churn_rate_by_age_band_sets_placeholder_ages_apart(spark):
    ages = {1: 18, 2: 19, 3: 29, 4: 30, 5: 100, 6: 101, 7: 17, 8: 0, 9: None, 10: 45}
    profs = spark.createDataFrame(
        [(c, "N", "S", "F", a, "clerk", "single", "secondary", "X") for c, a in ages.items()], CUSTOMER_INFO
    )
    accts = accounts(spark, [(c, 600, "100", c % 2) for c in ages] + [(11, 600, "100", 1)])
    got = {r["age_band"]: (r["customers"], r["churned"]) for r in churn_rate_by_age_band(accts, profs).collect()}
    assert got == {
        "10-19": (2, 1), "20-29": (1, 1), "30-39": (1, 0), "100-109": (1, 1), "40-49": (1, 0),
        "implausible": (3, 1), "unknown": (1, 1),
    }

"""Reproducible random samples of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def stratum(churn: str = "churn") -> F.Column:
    """Churn class: '1', '0', or 'other' for NULL and unexpected values."""
    c = F.col(churn)
    return F.when(c == 1, F.lit("1")).when(c == 0, F.lit("0")).otherwise(F.lit("other"))


def stratified_account_sample(
    accounts: DataFrame, fractions: dict[str, float] | None = None, seed: int = 17
) -> DataFrame:
    """Each account drawn independently with its stratum's probability (1% by default).

    The draw is a hash of the seed and the customer id, so a retried or
    repartitioned task draws the same accounts, and a different seed draws
    different ones.
    """
    fractions = fractions or {"1": 0.01, "0": 0.01, "other": 0.01}
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(_SCALE)) / F.lit(float(_SCALE))
    p = F.lit(0.0)
    for name, frac in fractions.items():
        p = F.when(stratum() == name, F.lit(frac)).otherwise(p)
    return accounts.filter(u < p)

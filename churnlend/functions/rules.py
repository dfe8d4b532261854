"""The bank's credit rules, each written once as a Column expression.

A rule that the original system evaluated for one customer at a time is here an
expression over account columns, so it runs for every row of a DataFrame inside
whole-stage code generation. NULL inputs follow SQL's three-valued logic: a
condition that is NULL is not true, so a ``when`` falls through to the next
branch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlend.schemas import OFFER

# Thresholds of the denial rule: score below 500 for a churned customer whose
# balance is below the minimum. Eligibility checks use 2000; the application
# procedure uses 200 (the two rules disagree on purpose, as in the bank's code).
DENY_SCORE_BELOW = 500
ELIGIBILITY_MIN_BALANCE = 2000
REQUEST_MIN_BALANCE = 200

# Offer rule thresholds and multipliers.
OFFER_SCORE_LIMIT = 1000
OFFER_HIGH_BALANCE = 2000
ACTIVE_LOW_SCORE_FACTOR = Decimal("2")
ACTIVE_HIGH_SCORE_FACTOR = Decimal("5")
WINBACK_LOW_SCORE_FACTOR = Decimal("1.5")
WINBACK_HIGH_SCORE_FACTOR = Decimal("2.5")

# Status values of the lookups.
ELIGIBLE = "eligible"
DENIED = "denied"
NOT_FOUND = "not_found"
BAD_AMOUNT = "bad_amount"
OK = "ok"
NO_RULE = "no_rule"
AMBIGUOUS = "ambiguous"

# Largest absolute amount the log's DECIMAL(10,2) column holds.
MAX_LOGGED_AMOUNT = Decimal("99999999.99")


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def denial(min_balance: int, score="credit_score", churn="churn", balance="balance") -> Column:
    """True when score < 500, churn = 1 and balance < ``min_balance`` are all true.

    NULL in any input makes the result NULL, which ``when`` treats as not true.
    """
    return (
        (_c(score) < F.lit(DENY_SCORE_BELOW))
        & (_c(churn) == F.lit(1))
        & (_c(balance) < F.lit(min_balance))
    )


def eligibility_status(found: Column, min_balance: int = ELIGIBILITY_MIN_BALANCE) -> Column:
    """``not_found`` without an account, ``denied`` by the denial rule, else ``eligible``."""
    return (
        F.when(~found, F.lit(NOT_FOUND))
        .when(denial(min_balance), F.lit(DENIED))
        .otherwise(F.lit(ELIGIBLE))
    )


def request_result(min_balance: int = REQUEST_MIN_BALANCE) -> Column:
    """0 (refused) when the denial rule holds, else 1 (approved); NULLs approve."""
    return F.when(denial(min_balance), F.lit(0)).otherwise(F.lit(1)).cast("int")


def amount_fits_log(amount="amount") -> Column:
    """False only for a non-NULL amount too wide for the log's DECIMAL(10,2)."""
    return F.coalesce(F.abs(_c(amount)) <= F.lit(MAX_LOGGED_AMOUNT), F.lit(True))


def _times(balance: Column, factor: Decimal) -> Column:
    return balance * F.lit(factor)


def offer_tier(found: Column | None = None) -> Column:
    """Which branch of the offer-by-id rule applies, first match wins."""
    tier = (
        F.when(F.col("churn") == 1, F.lit("churned"))
        .when(F.col("credit_score") < OFFER_SCORE_LIMIT, F.lit("low_score"))
        .when(
            (F.col("credit_score") > OFFER_SCORE_LIMIT) & (F.col("balance") > OFFER_HIGH_BALANCE),
            F.lit("high_score"),
        )
        .otherwise(F.lit("none"))
    )
    if found is not None:
        tier = F.when(~found, F.lit("not_found")).otherwise(tier)
    return tier


def offer_by_id_amount(found: Column | None = None) -> Column:
    """Maximum credit offer for a current customer, exact to 3 decimals.

    First match wins: no account or churn = 1 gives 0; score below 1000 gives
    balance x 2; score above 1000 with balance above 2000 gives balance x 5;
    anything else (score exactly 1000, NULL score, smaller balance) gives 0.
    A NULL balance in a multiplied branch gives NULL. Eligibility is not
    checked, and a negative balance gives a negative offer.
    """
    balance = F.col("balance")
    offer = (
        F.when(F.col("churn") == 1, F.lit(0))
        .when(F.col("credit_score") < OFFER_SCORE_LIMIT, _times(balance, ACTIVE_LOW_SCORE_FACTOR))
        .when(
            (F.col("credit_score") > OFFER_SCORE_LIMIT) & (balance > OFFER_HIGH_BALANCE),
            _times(balance, ACTIVE_HIGH_SCORE_FACTOR),
        )
        .otherwise(F.lit(0))
    )
    if found is not None:
        offer = F.when(~found, F.lit(0)).otherwise(offer)
    return offer.cast(OFFER)


def winback_offer_amount() -> Column:
    """Win-back offer for one churned customer: balance x 1.5 or x 2.5, else NULL.

    Score below 1000 gives balance x 1.5; score above 1000 with balance above
    2000 gives balance x 2.5; every other case has no rule and gives NULL.
    """
    balance = F.col("balance")
    return (
        F.when(F.col("credit_score") < OFFER_SCORE_LIMIT, _times(balance, WINBACK_LOW_SCORE_FACTOR))
        .when(
            (F.col("credit_score") > OFFER_SCORE_LIMIT) & (balance > OFFER_HIGH_BALANCE),
            _times(balance, WINBACK_HIGH_SCORE_FACTOR),
        )
        .cast(OFFER)
    )


def winback_has_rule() -> Column:
    """True when one of the two win-back branches applies (even with a NULL balance)."""
    score = F.col("credit_score")
    low = F.coalesce(score < OFFER_SCORE_LIMIT, F.lit(False))
    high = F.coalesce((score > OFFER_SCORE_LIMIT) & (F.col("balance") > OFFER_HIGH_BALANCE), F.lit(False))
    return low | high

"""Credit decisions and offers for many customers at once.

The bank's routines each looked up one customer and branched on the record.
Here a DataFrame of lookups is left-joined to the accounts once, and the rule
runs as a column expression on every joined row. A lookup with no account
keeps its row; the join side's marker column tells "no account" apart from an
account whose values are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.functions import rules
from churnlend.functions.time import epoch_micros, whole_second
from churnlend.operators import maintenance, timeline
from churnlend.operators.joins import salted_join
from churnlend.sources.snapshots import ensure_checkpoint_dir

BEFORE_ALL = -(1 << 62)
"""A time in microseconds before every application."""

RULE_COLUMNS = ["customer_id", "credit_score", "churn", "balance"]


def _rule_view(accounts: DataFrame) -> DataFrame:
    """The three columns every rule reads, plus a presence marker."""
    return accounts.select(*RULE_COLUMNS, F.lit(True).alias("_found"))


def _found() -> F.Column:
    return F.coalesce(F.col("_found"), F.lit(False))


def _request_status() -> F.Column:
    """``not_found``, ``bad_amount`` or ``ok``, the first that applies."""
    return (
        F.when(~_found(), F.lit(rules.NOT_FOUND))
        .when(~rules.amount_fits_log("amount"), F.lit(rules.BAD_AMOUNT))
        .otherwise(F.lit(rules.OK))
    )


def distinct_customers(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of a request table (partial aggregation absorbs hot customers)."""
    return requests.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()


def credit_eligibility(ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """``eligible``, ``denied`` or ``not_found`` for each customer id in ``ids``.

    Denied when credit_score < 500, churn = 1 and balance < 2000 all hold; a
    NULL in any of them leaves the customer eligible.
    """
    joined = ids.select("customer_id").join(_rule_view(accounts), "customer_id", "left")
    return joined.select(
        "customer_id",
        rules.eligibility_status(_found(), rules.ELIGIBILITY_MIN_BALANCE).alias("status"),
    )


def eligibility_by_country(ids: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Eligible, denied and unknown customers of ``ids`` per profile country.

    Customers without a profile count under a NULL country. Each customer is
    decided once, so a customer applying many times counts once.
    """
    status = credit_eligibility(ids, accounts)
    placed = status.join(profiles.select(F.col("cif").alias("customer_id"), "country"), "customer_id", "left")
    return placed.groupBy("country").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count(F.when(F.col("status") == rules.ELIGIBLE, 1)).alias("eligible"),
        F.count(F.when(F.col("status") == rules.DENIED, 1)).alias("denied"),
        F.count(F.when(F.col("status") == rules.NOT_FOUND, 1)).alias("not_found"),
    )


def decide_credit_requests(
    requests: DataFrame,
    accounts: DataFrame,
    min_balance: int = rules.REQUEST_MIN_BALANCE,
) -> DataFrame:
    """Decide each application: every request column plus ``credit_result`` and ``status``.

    Status, by precedence: ``not_found`` (NULL or unknown customer),
    ``bad_amount`` (amount too wide for the log's DECIMAL(10,2)), else ``ok``.
    The result is NULL unless ok; then 0 when the denial rule holds with
    ``min_balance`` (200 by default, as the application procedure does), else 1.
    The amount never changes the result.

    Busy customers are spread over many tasks by a salted join keyed on the
    request id, so one customer's applications do not end up in one task.
    """
    joined = salted_join(requests, _rule_view(accounts), "customer_id", salt_by=["request_id"])
    status = _request_status()
    return joined.select(
        *requests.columns,
        F.when(status == rules.OK, rules.request_result(min_balance)).alias("credit_result"),
        status.alias("status"),
    )


def credit_over_limit(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers whose approved applications add up to more than their refreshed limit at some point.

    Applications count in order of their log time, then request id; a NULL
    amount adds nothing and a NULL limit is 0. ``request_id`` and ``over_since``
    name the first application that passed the limit; ``approved_total`` is the
    sum over all of them, which may be back under it.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    stamp = whole_second(F.coalesce("requested_at", "received_at"))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(20,3)").alias("amount")
    approved = decisions.filter("credit_result = 1").select("request_id", "customer_id", stamp.alias("over_since"), amount).checkpoint()
    limit = F.coalesce("max_cre_amount", F.lit(0)).cast(rules.OFFER)
    # Each customer starts below zero by the limit, so a total above zero has passed it and no row needs to meet its limit.
    limits = maintenance.refresh_credit_limits(accounts).select(
        F.lit(None).cast("bigint").alias("request_id"), "customer_id", F.lit(None).cast("timestamp_ntz").alias("over_since"), (-limit).cast("decimal(20,3)").alias("amount")
    )
    rows = approved.unionByName(limits).withColumn("_t", F.coalesce(epoch_micros("over_since"), F.lit(BEFORE_ALL)))
    totals = timeline.running_total(rows, "customer_id", ["request_id"], "amount", "_total")
    request = F.col("request_id").isNotNull()
    return (
        totals.groupBy("customer_id")
        .agg(
            (-F.sum(F.when(~request, F.col("amount")))).cast(rules.OFFER).alias("credit_limit"),
            F.sum(F.when(request, F.col("amount"))).cast("decimal(20,2)").alias("approved_total"),
            F.min(F.when(request & (F.col("_total") > 0), F.struct("over_since", "request_id"))).alias("_first"),
        )
        .filter(F.col("_first").isNotNull())
        .select("customer_id", "credit_limit", "approved_total", "_first.request_id", "_first.over_since")
    )


def decision_evidence(requests: DataFrame, accounts: DataFrame, batches: DataFrame) -> DataFrame:
    """Each application with the account values held when the customer applied, and the decision they give.

    A monthly row counts from its own landing time. Of those landed by then,
    the latest month gives balance and churn; a customer without an account at
    the start takes the score from the earliest month, and has no account
    before the first landing. A customer's months are few, so they travel with
    the account as one list and each application picks from it.
    """
    month = F.struct("batch_id", "loaded_at", "credit_score", "balance", "churn")
    months = batches.groupBy("customer_id").agg(F.collect_list(month).alias("_months"))
    held = _rule_view(accounts).join(months, "customer_id", "full")
    decided_at = F.coalesce("requested_at", "received_at")
    joined = salted_join(requests.withColumn("decided_at", decided_at), held, "customer_id", salt_by=["request_id"])
    landed = joined.withColumn("_landed", F.expr("filter(_months, m -> m.loaded_at <= decided_at)"))
    latest, earliest = F.array_max("_landed"), F.array_min("_landed")
    start = _found()
    seen = landed.select(
        "request_id",
        "customer_id",
        "amount",
        "decided_at",
        F.when(start, F.col("credit_score")).otherwise(earliest["credit_score"]).alias("credit_score"),
        F.when(latest.isNotNull(), latest["balance"]).otherwise(F.col("balance")).alias("balance"),
        F.when(latest.isNotNull(), latest["churn"]).otherwise(F.col("churn")).alias("churn"),
        latest["batch_id"].alias("last_batch"),
        (start | latest.isNotNull()).alias("_found"),
    )
    status = _request_status()
    return seen.select(
        "request_id", "customer_id", "decided_at", "credit_score", "balance", "churn", "last_batch",
        F.when(status == rules.OK, rules.request_result()).alias("credit_result"),
        status.alias("status"),
    )


def offer_by_id(ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Maximum credit offer for each customer id in ``ids`` (0 without an account)."""
    joined = ids.select("customer_id").join(_rule_view(accounts), "customer_id", "left")
    return joined.select("customer_id", rules.offer_by_id_amount(_found()).alias("offer"))


def churned_matches_by_name(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per exact (name, surname): how many churned accounts match, and the rule inputs of a single match."""
    churned = accounts.filter(F.col("churn") == 1).select(
        F.col("customer_id").alias("cif"), "credit_score", "balance"
    )
    named = profiles.filter(F.col("name").isNotNull() & F.col("surname").isNotNull()).select(
        "cif", "name", "surname"
    )
    return (
        named.join(churned, "cif")
        .groupBy("name", "surname")
        .agg(
            F.count(F.lit(1)).alias("_matches"),
            # With exactly one match these pick that account's values together.
            F.min_by(F.struct("credit_score", "balance"), "cif").alias("_account"),
        )
    )


def offer_by_name(names: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Win-back offer for churned customers looked up by exact name and surname.

    Only churned accounts (churn = 1) count as matches. No match gives offer 0
    and ``not_found``; several give NULL and ``ambiguous``; one match gives
    balance x 1.5 (score below 1000) or x 2.5 (score above 1000 and balance
    above 2000) with ``ok``, and NULL with ``no_rule`` otherwise.
    """
    lookups = names.select("name", "surname")
    matches = churned_matches_by_name(accounts, profiles)
    joined = lookups.join(matches, ["name", "surname"], "left").select(
        "name",
        "surname",
        F.coalesce(F.col("_matches"), F.lit(0)).alias("_matches"),
        F.col("_account.credit_score").alias("credit_score"),
        F.col("_account.balance").alias("balance"),
    )
    m = F.col("_matches")
    has_rule = rules.winback_has_rule()
    status = (
        F.when(m == 0, F.lit(rules.NOT_FOUND))
        .when(m > 1, F.lit(rules.AMBIGUOUS))
        .when(has_rule, F.lit(rules.OK))
        .otherwise(F.lit(rules.NO_RULE))
    )
    offer = (
        F.when(m == 0, F.lit(0).cast(rules.OFFER))
        .when((m == 1) & has_rule, rules.winback_offer_amount())
        .cast(rules.OFFER)
    )
    return joined.select("name", "surname", offer.alias("offer"), status.alias("status"))


def eligibility_rule_disagreement(accounts: DataFrame) -> DataFrame:
    """Accounts the eligibility rule (balance < 2000) denies but the application rule (< 200) approves."""
    return accounts.filter(
        rules.denial(rules.ELIGIBILITY_MIN_BALANCE) & ~rules.denial(rules.REQUEST_MIN_BALANCE)
    ).select("customer_id", "credit_score", "balance")


def winback_campaign_list(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Churned, eligible customers with a clear positive win-back offer by their own name.

    A name shared by several churned customers is ambiguous, so none of them
    is on the list. One grouped aggregate per name counts the churned matches
    and keeps the single match's values; a name held by millions of customers
    is pre-aggregated in every task and never joined back to its rows.
    """
    churned = accounts.filter(F.col("churn") == 1).select(
        F.col("customer_id").alias("cif"), "credit_score", "balance", "churn"
    )
    named = profiles.filter(F.col("name").isNotNull() & F.col("surname").isNotNull()).select(
        "cif", "name", "surname", "country"
    )
    per_name = (
        named.join(churned, "cif")
        .groupBy("name", "surname")
        .agg(
            F.count(F.lit(1)).alias("_matches"),
            F.min_by(F.struct("cif", "credit_score", "balance", "churn", "country"), "cif").alias("_one"),
        )
        .filter(F.col("_matches") == 1)
        .select("name", "surname", "_one.*")
    )
    eligible = ~F.coalesce(rules.denial(rules.ELIGIBILITY_MIN_BALANCE), F.lit(False))
    offer = rules.winback_offer_amount().cast(rules.OFFER)
    return (
        per_name.filter(eligible)
        .select(F.col("cif").alias("customer_id"), "name", "surname", "country", offer.alias("offer"))
        .filter(F.col("offer") > 0)
    )


def offer_tier_summary(accounts: DataFrame) -> DataFrame:
    """Accounts, summed offers and NULL offers per branch of the offer rule."""
    offer = rules.offer_by_id_amount()
    return (
        accounts.select(rules.offer_tier().alias("tier"), offer.alias("offer"))
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("offer"), F.lit(0)).cast("decimal(24,3)").alias("offered"),
            F.count(F.when(F.col("offer").isNull(), 1)).alias("null_offers"),
        )
    )


SCORE_THRESHOLDS = [400, 450, 500, 550, 600, 650, 700]
BALANCE_THRESHOLDS = [200, 500, 1000, 2000, 5000]


def threshold_sweep(
    accounts: DataFrame,
    score_thresholds: list[int] = SCORE_THRESHOLDS,
    balance_thresholds: list[int] = BALANCE_THRESHOLDS,
) -> DataFrame:
    """How many churned accounts the denial rule refuses, for each pair of thresholds.

    Accounts are first collapsed to at most (len(scores) + 1) x (len(balances)
    + 1) cells by the smallest thresholds that would deny them; only those
    cells are expanded over the grid, so the expansion never touches raw rows.
    """
    scores = sorted(score_thresholds)
    balances = sorted(balance_thresholds)
    s_idx = F.lit(len(scores))
    for i in reversed(range(len(scores))):
        s_idx = F.when(F.col("credit_score") < scores[i], F.lit(i)).otherwise(s_idx)
    b_idx = F.lit(len(balances))
    for i in reversed(range(len(balances))):
        b_idx = F.when(F.col("balance") < balances[i], F.lit(i)).otherwise(b_idx)
    cells = (
        accounts.filter(
            (F.col("churn") == 1)
            & (F.col("credit_score") < scores[-1])
            & (F.col("balance") < balances[-1])
        )
        .select(s_idx.alias("si"), b_idx.alias("bi"), "balance")
        .groupBy("si", "bi")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("balance").alias("total"))
    )
    grid = F.array(
        *[
            F.struct(F.lit(i).alias("gi"), F.lit(j).alias("gj"), F.lit(s).alias("score_threshold"), F.lit(b).alias("balance_threshold"))
            for i, s in enumerate(scores)
            for j, b in enumerate(balances)
        ]
    )
    covered = (
        cells.select("n", "total", F.explode(F.filter(grid, lambda g: (g["gi"] >= F.col("si")) & (g["gj"] >= F.col("bi")))).alias("g"))
        .groupBy(F.col("g.score_threshold").alias("score_threshold"), F.col("g.balance_threshold").alias("balance_threshold"))
        .agg(F.sum("n").alias("denied"), F.sum("total").alias("denied_balance"))
    )
    all_points = (
        accounts.sparkSession.range(1)
        .select(F.explode(grid).alias("g"))
        .select(F.col("g.score_threshold").alias("score_threshold"), F.col("g.balance_threshold").alias("balance_threshold"))
    )
    return all_points.join(covered, ["score_threshold", "balance_threshold"], "left").select(
        F.col("score_threshold").cast("int"),
        F.col("balance_threshold").cast("int"),
        F.coalesce(F.col("denied"), F.lit(0)).cast("bigint").alias("denied"),
        F.coalesce(F.col("denied_balance"), F.lit(0)).cast("decimal(22,2)").alias("denied_balance"),
    )


def namesake_ambiguity(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exact (name, surname) pairs that several churned customers share."""
    return (
        profiles.filter(F.col("name").isNotNull() & F.col("surname").isNotNull())
        .select("cif", "name", "surname")
        .join(accounts.select(F.col("customer_id").alias("cif"), "churn"), "cif")
        .groupBy("name", "surname")
        .agg(
            F.count(F.when(F.col("churn") == 1, 1)).alias("churned_accounts"),
            F.count(F.lit(1)).alias("accounts"),
        )
        .filter(F.col("churned_accounts") > 1)
    )

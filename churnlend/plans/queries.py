"""Every named query of the library, as a function of (Spark session, tables folder).

Each function reads the tables it needs from ``base`` (a folder holding
``<table>.parquet`` datasets), runs the operators, and returns the result
DataFrame with the documented columns. Queries that must persist their
result (snapshots, the credit log, quarantines, models) write under the
session's shared folder ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.operators import applications as apps_ops
from churnlend.operators import (
    breaks,
    budget,
    churn_model,
    churn_stats,
    credit,
    customer,
    effects,
    history,
    ingest,
    linkage,
    logs,
    matching,
    maintenance,
    paths,
    rankings,
    reports,
    sampling,
    segments,
    sketches,
    survival,
)
from churnlend.operators.joins import ROWS_PER_TASK, hot_keys, tasks_for
from churnlend.plans import jobs
from churnlend.sources.snapshots import output_path, path_exists, write_snapshot
from churnlend.sources.tables import read_stream, read_table
from churnlend.streaming import accounts as stream_accounts
from churnlend.streaming import applications as stream_apps
from churnlend.streaming import bursts


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def run_tag(base: str) -> str:
    """A stable folder name for outputs derived from the tables in ``base``."""
    return hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _out(spark: SparkSession, base: str, *parts: str) -> str:
    return output_path(spark, run_tag(base), *parts)


def applications(spark: SparkSession, base: str) -> DataFrame:
    """Credit applications with resent copies removed (copies are equal rows)."""
    sent = read_table(spark, base, "credit_applications")
    tasks = tasks_for(sent)
    # More tasks for more rows: each keeps a bounded number of requests in memory.
    return (sent.repartition(tasks, "request_id") if tasks else sent).dropDuplicates(["request_id"])


# ---- churn rankings -------------------------------------------------------------------


def top_churn_gender(spark: SparkSession, base: str) -> DataFrame:
    """The gender with the most churned customers, and its count."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return rankings.top_churn_gender(accounts, profiles)


def lowest_salary_band(spark: SparkSession, base: str) -> DataFrame:
    """Retained customers on the 2nd to 4th lowest distinct salaries."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return rankings.lowest_salary_band(accounts)


def top_churn_countries(spark: SparkSession, base: str) -> DataFrame:
    """The ten countries with the most churned customers, ties with the tenth included."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return rankings.top_churn_countries(accounts, profiles)


def top_churned_balances(spark: SparkSession, base: str) -> DataFrame:
    """Churned customers holding one of the ten highest distinct balances."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return rankings.top_churned_balances(accounts)


def churn_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """The four churn reports as printed text lines."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return reports.churn_report_lines(
        rankings.top_churn_gender(accounts, profiles),
        rankings.lowest_salary_band(accounts),
        rankings.top_churn_countries(accounts, profiles),
        rankings.top_churned_balances(accounts),
    )


def top_balances_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Per country, churned customers with the three highest balances, ties included."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return rankings.top_balances_per_country(accounts, profiles)


# ---- credit decisions and offers --------------------------------------------------------


def credit_eligibility(spark: SparkSession, base: str) -> DataFrame:
    """Eligibility of every customer who applied."""
    apps, accounts = _tables(spark, base, "credit_applications", "customer_churn_info")
    return credit.credit_eligibility(credit.distinct_customers(apps), accounts)


def eligibility_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Eligible, denied and unknown applicants per country."""
    apps, accounts, profiles = _tables(spark, base, "credit_applications", "customer_churn_info", "customer_info")
    return credit.eligibility_by_country(credit.distinct_customers(apps), accounts, profiles)


def decide_credit_requests(spark: SparkSession, base: str) -> DataFrame:
    """Decision and status of every distinct application."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    decided = credit.decide_credit_requests(applications(spark, base), accounts)
    return decided.select("request_id", "customer_id", "amount", "requested_at", "credit_result", "status")


def log_credit_requests(spark: SparkSession, base: str) -> DataFrame:
    """Append the decided applications to the credit log once; return the appended rows.

    A delivery is named by its content: other deliveries stay, and the same one
    delivered again adds nothing. Its applications are stored without copies
    first, since naming and deciding them both read them.
    """
    (accounts,) = _tables(spark, base, "customer_churn_info")
    delivered = write_snapshot(applications(spark, base), _out(spark, base, "delivered_applications"))
    decided = credit.decide_credit_requests(delivered, accounts)
    added = jobs.append_credit_log(decided, _out(spark, base, "decision_log"), jobs.delivery_name(delivered))
    return added.select(*jobs.LOG_COLUMNS)


def credit_over_limit(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose approved credit passed their limit, and the application that first did."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return credit.credit_over_limit(credit.decide_credit_requests(applications(spark, base), accounts), accounts)


def credit_decision_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Each application with the account values held when the customer applied, and their decision."""
    accounts, landing = _tables(spark, base, "customer_churn_info", "account_landing")
    batches, _ = ingest.conform_account_batches(landing)
    return credit.decision_evidence(applications(spark, base), accounts, batches)


def offer_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Maximum credit offer of every customer who applied."""
    apps, accounts = _tables(spark, base, "credit_applications", "customer_churn_info")
    return credit.offer_by_id(credit.distinct_customers(apps), accounts)


def offer_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Win-back offer for every distinct (name, surname) of the profiles."""
    profiles, accounts = _tables(spark, base, "customer_info", "customer_churn_info")
    names = (
        profiles.filter(F.col("name").isNotNull() & F.col("surname").isNotNull())
        .select("name", "surname")
        .distinct()
    )
    return credit.offer_by_name(names, accounts, profiles)


def eligibility_rule_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Accounts denied by the eligibility rule yet approved by the application rule."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return credit.eligibility_rule_disagreement(accounts)


def namesake_ambiguity(spark: SparkSession, base: str) -> DataFrame:
    """Name pairs shared by several churned customers."""
    profiles, accounts = _tables(spark, base, "customer_info", "customer_churn_info")
    return credit.namesake_ambiguity(profiles, accounts)


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Denied accounts and balances over a grid of denial thresholds."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return credit.threshold_sweep(accounts)


def offer_tier_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accounts and offers per branch of the offer rule."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return credit.offer_tier_summary(accounts)


def winback_campaign_list(spark: SparkSession, base: str) -> DataFrame:
    """Churned, eligible customers with a clear win-back offer; written as a table."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return write_snapshot(
        credit.winback_campaign_list(accounts, profiles), _out(spark, base, "winback_campaign_list")
    )


# ---- account maintenance ------------------------------------------------------------------


def add_limit_column(spark: SparkSession, base: str) -> DataFrame:
    """The accounts with the stored limit column, written as a new snapshot."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return jobs.add_limit_column(accounts, _out(spark, base, "accounts_with_limit"))


def sync_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The accounts merged with the update feed, written as a new snapshot."""
    accounts, feed = _tables(spark, base, "customer_churn_info", "updated_list")
    return jobs.sync_accounts(accounts, feed, _out(spark, base, "accounts_synced"))


def refresh_credit_limits(spark: SparkSession, base: str) -> DataFrame:
    """Every account with its limit set to the current offer where they differ."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return maintenance.refresh_credit_limits(accounts)


def monthly_limit_refresh(spark: SparkSession, base: str, run_month: str = "2027-01") -> DataFrame:
    """The refreshed accounts kept as the snapshot of ``run_month``."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return jobs.monthly_limit_refresh(accounts, _out(spark, base, "limit_snapshots"), run_month)


def limit_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Limits that change between this month's refresh and next month's after the feed merge."""
    accounts, feed = _tables(spark, base, "customer_churn_info", "updated_list")
    this_month = maintenance.refresh_credit_limits(accounts).drop("changed")
    this_month = write_snapshot(this_month, _out(spark, base, "limit_diff", "this_month"))
    merged = maintenance.sync_accounts(this_month, feed).drop("action")
    next_month = maintenance.refresh_credit_limits(merged).drop("changed")
    a = this_month.select("customer_id", F.col("max_cre_amount").alias("limit_before"), F.lit(True).alias("_a"))
    b = next_month.select("customer_id", F.col("max_cre_amount").alias("limit_after"))
    joined = b.join(a, "customer_id", "left")
    return joined.filter(
        F.col("_a").isNull() | ~F.col("limit_before").eqNullSafe(F.col("limit_after"))
    ).select("customer_id", "limit_before", "limit_after")


# ---- landing files ----------------------------------------------------------------------


def validate_profile_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every constraint violation in the raw profile lines."""
    (landing,) = _tables(spark, base, "profile_landing")
    return ingest.validate_profile_landing(landing)


def load_customer_info(spark: SparkSession, base: str) -> DataFrame:
    """The profile table after applying the valid raw profile lines, written as a new snapshot."""
    profiles, landing = _tables(spark, base, "customer_info", "profile_landing")
    return jobs.load_customer_info(
        profiles, landing, _out(spark, base, "customer_info"), _out(spark, base, "profile_quarantine")
    )


def validate_account_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every constraint violation in the raw monthly account lines."""
    (landing,) = _tables(spark, base, "account_landing")
    return ingest.validate_account_landing(landing)


def account_batches(spark: SparkSession, base: str) -> DataFrame:
    """Typed, valid feed rows per (batch_id, customer_id), written with their quarantine."""
    (landing,) = _tables(spark, base, "account_landing")
    return jobs.conform_account_batches(
        landing, _out(spark, base, "account_batches"), _out(spark, base, "account_quarantine")
    )


def conform_account_batches(spark: SparkSession, base: str) -> DataFrame:
    """The raw monthly account files as typed, valid update feeds."""
    return account_batches(spark, base)


def landing_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per landed account file: lines, repeats, valid and invalid lines, lateness."""
    (landing,) = _tables(spark, base, "account_landing")
    return ingest.landing_batch_audit(landing)


def sync_accounts_from_landing(spark: SparkSession, base: str) -> DataFrame:
    """The accounts after applying every monthly file in batch order, resumable."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return jobs.sync_accounts_from_landing(
        accounts, account_batches(spark, base), _out(spark, base, "sync_from_landing")
    )


def accounts_as_of_batch(spark: SparkSession, base: str, as_of: str = "2026-06") -> DataFrame:
    """The accounts as they stood after applying the monthly files up to ``as_of``."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    (landing,) = _tables(spark, base, "account_landing")
    # Whether a line is valid depends on its own month only, so later months need no checking.
    batches, _ = ingest.conform_account_batches(landing.filter(F.col("batch_id") <= as_of))
    return maintenance.sync_from_batches(accounts, batches)


def monthly_account_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Every limit changed while the months' account files are applied and limits refreshed in turn."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return jobs.monthly_account_cycle(accounts, account_batches(spark, base), _out(spark, base, "account_cycle"))


def winback_return_rate(spark: SparkSession, base: str, as_of: str = "2026-06") -> DataFrame:
    """How many customers churned as of a month came back, by what their credit applications led to."""
    accounts, landing = _tables(spark, base, "customer_churn_info", "account_landing")
    batches, _ = ingest.conform_account_batches(landing)
    decided = credit.decide_credit_requests(applications(spark, base), accounts)
    return churn_stats.winback_return_rate(accounts, batches, decided, as_of)


# ---- applications -----------------------------------------------------------------------


def dedupe_applications(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct application once, written as a table."""
    return write_snapshot(applications(spark, base), _out(spark, base, "applications_deduplicated"))


def application_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Applications, applicants and amount asked per day."""
    return apps_ops.application_daily_volume(applications(spark, base), tasks_for(read_table(spark, base, "credit_applications")))


def applicant_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per applicant: count, first and last time, total and largest amount."""
    return apps_ops.applicant_summary(applications(spark, base))


def top_applicants_by_amount(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers asking for the most credit, ties included."""
    return apps_ops.top_applicants_by_amount(applications(spark, base))


def _busy_applicants(spark: SparkSession, base: str) -> DataFrame:
    """Customers who sent more than a thousandth of all applications, or more than one task should get."""
    sent = read_table(spark, base, "credit_applications")
    return hot_keys(sent, "customer_id", rows=max(1, min(ROWS_PER_TASK, sent.count() // 1000)))


def repeat_applicants_30d(spark: SparkSession, base: str) -> DataFrame:
    """Customers applying three or more times within thirty days."""
    return apps_ops.repeat_applicants(applications(spark, base), hot=_busy_applicants(spark, base))


def application_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Time since the same customer's previous application."""
    return apps_ops.application_gaps(applications(spark, base))


def rolling_30d_requested(spark: SparkSession, base: str) -> DataFrame:
    """Amount and count a customer asked for over the thirty days up to each application."""
    return apps_ops.rolling_requested(applications(spark, base), hot=_busy_applicants(spark, base))


def late_applications(spark: SparkSession, base: str) -> DataFrame:
    """Applications received more than an hour after the customer applied."""
    return apps_ops.late_applications(applications(spark, base))


def application_decision_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly approved, refused, unknown-customer and oversized counts."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return apps_ops.application_decision_summary(credit.decide_credit_requests(applications(spark, base), accounts))


def approx_distinct_applicants_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct applicants per day (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_applicants_daily(applications(spark, base))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per month."""
    return sketches.approx_amount_quantiles(applications(spark, base))


def approx_top_applicants(spark: SparkSession, base: str) -> DataFrame:
    """Customers behind at least one percent of the applications."""
    return sketches.frequent_applicants(applications(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per account: profile, eligibility, offer, limit and activity."""
    accounts, profiles, apps = _tables(spark, base, "customer_churn_info", "customer_info", "credit_applications")
    return customer.customer_360(accounts, profiles, apps)


# ---- credit request log -----------------------------------------------------------------


def approval_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly approval rate and approved amount from the decision log."""
    (log,) = _tables(spark, base, "credit_request")
    return logs.approval_rate_by_month(log)


def customer_credit_history(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: logged requests, refusals, first and last decision and the last result."""
    (log,) = _tables(spark, base, "credit_request")
    return logs.customer_credit_history(log)


def log_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Log rows stored more than once."""
    (log,) = _tables(spark, base, "credit_request")
    return logs.log_duplicate_rows(log)


def log_unknown_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers in the log without an account today."""
    log, accounts = _tables(spark, base, "credit_request", "customer_churn_info")
    return logs.log_unknown_customers(log, accounts)


def log_decision_drift(spark: SparkSession, base: str) -> DataFrame:
    """Logged decisions that today's rule and accounts would decide differently."""
    log, accounts = _tables(spark, base, "credit_request", "customer_churn_info")
    return logs.log_decision_drift(log, accounts)


def credit_request_log_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The decision log rewritten into few large files, rows unchanged."""
    (log,) = _tables(spark, base, "credit_request")
    return jobs.compact(log, _out(spark, base, "credit_request_compacted"))


# ---- churn statistics -------------------------------------------------------------------


def churn_by_score_band(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate and average balance per 100-point score band."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return churn_stats.churn_by_score_band(accounts)


def churn_by_tenure_products(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per tenure and number of products."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return churn_stats.churn_by_tenure_products(accounts)


def churn_rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per country."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.churn_rate_by_country(accounts, profiles)


def churn_rate_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per ten-year age band, with placeholder and missing ages apart."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.churn_rate_by_age_band(accounts, profiles)


def churn_rate_by_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Churn rates over the full cube of gender, marital status and education."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.churn_rate_by_demographics(accounts, profiles)


def median_salary_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Exact median salary of churned and retained customers per country."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.median_salary_by_country(accounts, profiles)


def balance_outliers_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Balances more than three deviations from their country's mean."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.balance_outliers_by_country(accounts, profiles)


def score_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Missing credit scores filled with the peer group's lower median."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.score_imputation(accounts, profiles)


def credit_exposure_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Stored limits and current offers per country."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    return churn_stats.credit_exposure_by_country(accounts, profiles)


def stratified_account_sample(spark: SparkSession, base: str, seed: int = 17) -> DataFrame:
    """A one percent sample of accounts within each churn class."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return sampling.stratified_account_sample(accounts, seed=seed)


def customer_segments_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Five k-means segments over standardised score, balance, salary, tenure and age."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    rows = accounts.join(profiles.select(F.col("cif").alias("customer_id"), "age"), "customer_id")
    return segments.kmeans_segments(rows)


def _model_path(spark: SparkSession, base: str, accounts: DataFrame, profiles: DataFrame) -> str:
    """Where the model of these very rows is kept, so one trained on older tables is never taken for it."""
    rows = [df.agg(jobs.fingerprint(df)).first()[0] for df in (accounts, profiles)]
    return _out(spark, base, "churn_model", "-".join(rows))


def churn_model_train(spark: SparkSession, base: str) -> DataFrame:
    """Train the churn model, save it, and report held-out row counts and AUC."""
    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    model, train_rows, test_rows, auc = churn_model.train(accounts, profiles)
    model.write().overwrite().save(_model_path(spark, base, accounts, profiles))
    return spark.createDataFrame(
        [(train_rows, test_rows, float(auc))], "train_rows bigint, test_rows bigint, test_auc double"
    )


def churn_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Churn probability of every account from the saved model, written as a table."""
    from pyspark.ml import PipelineModel

    accounts, profiles = _tables(spark, base, "customer_churn_info", "customer_info")
    path = _model_path(spark, base, accounts, profiles)
    if not path_exists(spark, path):
        churn_model_train(spark, base)
    model = PipelineModel.load(path)
    return write_snapshot(churn_model.score(model, accounts, profiles), _out(spark, base, "churn_scores"))


# ---- account history --------------------------------------------------------------------


def account_version_history(spark: SparkSession, base: str) -> DataFrame:
    """One dated version of each customer's account per monthly batch."""
    return history.account_version_history(account_batches(spark, base))


def account_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Changes of balance or churn between consecutive batches."""
    return history.account_change_events(account_batches(spark, base))


def churn_trend_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate and total balance per monthly batch."""
    return history.churn_trend_by_batch(account_batches(spark, base))


# ---- data quality -----------------------------------------------------------------------

PROFILED_TABLES = [
    "customer_info",
    "customer_churn_info",
    "updated_list",
    "credit_applications",
    "credit_request",
    "profile_landing",
    "account_landing",
]


# ---- streaming --------------------------------------------------------------------------


def stream_credit_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Applications decided and logged from the arriving stream, exactly once."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    stream = read_stream(spark, base, "credit_applications")
    out = _out(spark, base, "stream_log")
    return stream_apps.stream_credit_decisions(stream, accounts, f"{out}/log", f"{out}/checkpoint")


def stream_hourly_application_counts(spark: SparkSession, base: str) -> DataFrame:
    """Applications and applicants per hour of application time, from the stream."""
    stream = read_stream(spark, base, "credit_applications")
    return stream_apps.hourly_application_counts(stream_apps.hourly_customer_counts(stream, _out(spark, base, "stream_hours")))


def stream_velocity_flags(spark: SparkSession, base: str) -> DataFrame:
    """Customers applying five or more times in one clock hour, from the stream."""
    return stream_apps.stream_velocity_flags(read_stream(spark, base, "credit_applications"), _out(spark, base, "hourly_flags"))


def stream_burst_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Customers applying five or more times within any sixty minutes, from the stream."""
    return bursts.stream_burst_alarms(read_stream(spark, base, "credit_applications"), _out(spark, base, "burst_alarms"))


def stream_latest_account_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid account state of every customer, from the stream of landing files."""
    stream = read_stream(spark, base, "account_landing")
    return stream_accounts.stream_latest_account_state(stream, _out(spark, base, "account_state"))


def namesake_fuzzy_match(spark: SparkSession, base: str) -> DataFrame:
    """Profiles grouped with others that probably belong to the same person."""
    (profiles,) = _tables(spark, base, "customer_info")
    return matching.namesake_fuzzy_match(profiles)


def link_branch_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The likeliest customer behind each profile typed in again at a branch, with the probability."""
    typed, profiles = _tables(spark, base, "branch_profiles", "customer_info")
    return linkage.link_profiles(typed, profiles)


def churn_survival_by_country(spark: SparkSession, base: str) -> DataFrame:
    """How likely customers of each country are to stay beyond each year."""
    (profiles,) = _tables(spark, base, "customer_info")
    return survival.churn_survival_by_country(sync_accounts_from_landing(spark, base), profiles)


def allocate_credit_budget(spark: SparkSession, base: str) -> DataFrame:
    """All credit offers fitted into half of their sum, best credit scores first."""
    (accounts,) = _tables(spark, base, "customer_churn_info")
    return budget.allocate_credit_budget(accounts)


def applicants_shared_by_months(spark: SparkSession, base: str) -> DataFrame:
    """How many customers applied in both, or only one, of any two months."""
    (apps,) = _tables(spark, base, "credit_applications")
    return sketches.applicants_shared_by_months(jobs.add_month_applicants(apps, _out(spark, base, "month_applicants")))


def churn_event_paths(spark: SparkSession, base: str) -> DataFrame:
    """Which orders of account changes and credit applications are frequent before customers churn."""
    accounts, apps = _tables(spark, base, "customer_churn_info", "credit_applications")
    return paths.churn_event_paths(accounts, account_batches(spark, base), apps)


def application_volume_levels(spark: SparkSession, base: str) -> DataFrame:
    """When the number of credit applications from a country changed for good, and by how much."""
    (profiles,) = _tables(spark, base, "customer_info")
    return breaks.application_volume_levels(applications(spark, base), profiles)


def approval_effect_on_return(spark: SparkSession, base: str, as_of: str = "2026-06") -> DataFrame:
    """How much approved credit raises the share of churned customers who come back, all else equal."""
    accounts, landing = _tables(spark, base, "customer_churn_info", "account_landing")
    batches, _ = ingest.conform_account_batches(landing)
    decided = credit.decide_credit_requests(applications(spark, base), accounts)
    return effects.approval_effect_on_return(accounts, batches, decided, as_of)

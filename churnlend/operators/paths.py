"""Event paths: which orders of events are more frequent among customers who leave than among those who stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlend.functions.time import month_start
from churnlend.operators.history import batch_start

STEP = " > "


def path_support(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How many churned and retained customers had each path of one to three events, in that order.

    ``events`` holds (customer_id, month, event), ``outcomes`` holds (customer_id, churned) once for each
    customer. Other events may lie between those of a path. Events of one month have no order, so a path
    takes one of them at most. ``lift`` is the churn rate of the customers with the path, divided by that of
    all customers.

    Each customer's months are folded into the set of paths so far. With k kinds of events that set has at
    most k + k^2 + k^3 members, whatever the length of the history, and one pass finds all of them.
    """
    months = events.dropDuplicates(["customer_id", "month", "event"]).groupBy("customer_id", "month").agg(F.collect_list("event").alias("events"))
    history = months.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("month", "events"))).alias("months"))
    none = F.array().cast("array<string>")

    def longer(paths: Column, found: Column) -> Column:
        return F.flatten(F.transform(paths, lambda p: F.transform(found, lambda e: F.concat(p, F.lit(STEP), e))))

    def add(state: Column, month: Column) -> Column:
        found = month["events"]
        return F.struct(
            F.array_union(state["one"], found).alias("one"),
            F.array_union(state["two"], longer(state["one"], found)).alias("two"),
            F.array_union(state["three"], longer(state["two"], found)).alias("three"),
        )

    start = F.struct(none.alias("one"), none.alias("two"), none.alias("three"))
    paths = F.aggregate("months", start, add, lambda s: F.concat(s["one"], s["two"], s["three"]))
    known = outcomes.filter("churned is not null")
    rate = known.agg(F.avg(F.col("churned").cast("int")).alias("_rate"))
    held = history.select("customer_id", paths.alias("paths")).join(known, "customer_id").select(F.explode("paths").alias("path"), "churned")
    counts = held.groupBy("path").agg(F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("retained"))
    share = F.col("churned") / (F.col("churned") + F.col("retained"))
    # One row: the overall rate.
    return counts.join(F.broadcast(rate)).select("path", "churned", "retained", F.try_divide(share, F.col("_rate")).alias("lift"))


def account_events(accounts: DataFrame, batches: DataFrame) -> DataFrame:
    """(customer_id, month, event) for what changed in an account from one monthly file to the next.

    The first file a customer is in is compared with the account held before. Unknown values change nothing.
    """
    watched = ["balance", "credit_score", "products_number", "active_member"]
    first = accounts.select("customer_id", F.lit(None).cast("date").alias("month"), *watched)
    states = first.unionByName(batches.select("customer_id", batch_start().alias("month"), *watched))
    # A customer has one row a month, so the window is small.
    before = lambda c: F.expr(f"lag({c}) over (partition by customer_id order by month nulls first)")
    compared = states.select("customer_id", "month", *watched, *[before(c).alias(f"old_{c}") for c in watched])
    kinds = {
        "balance down": "balance < old_balance", "balance up": "balance > old_balance",
        "score down": "credit_score < old_credit_score", "score up": "credit_score > old_credit_score",
        "products dropped": "products_number < old_products_number", "turned inactive": "active_member < old_active_member",
    }
    found = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(kind)) for kind, rule in kinds.items()]))
    return compared.filter("month is not null").select("customer_id", "month", F.explode(found).alias("event"))


def churn_event_paths(accounts: DataFrame, batches: DataFrame, apps: DataFrame) -> DataFrame:
    """Paths of account changes and credit applications before customers churned, and among those who stayed.

    Counted are customers who had not churned at the start. Those reported as churned in a monthly file count
    with their events before that month, the others with all of theirs.
    """
    left = batches.filter("churn = 1").groupBy("customer_id").agg(F.min(batch_start()).alias("left"))
    outcomes = accounts.filter("churn = 0").select("customer_id").join(left, "customer_id", "left")
    applied = apps.filter("customer_id is not null and requested_at is not null").select("customer_id", month_start("requested_at").alias("month"), F.lit("applied for credit").alias("event")).distinct()
    events = account_events(accounts, batches).unionByName(applied).join(outcomes, "customer_id").filter("left is null or month < left")
    return path_support(events.select("customer_id", "month", "event"), outcomes.select("customer_id", F.col("left").isNotNull().alias("churned")))

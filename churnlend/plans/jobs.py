"""Jobs that persist results: snapshots, the credit log, quarantines and compaction.

Every job writes to a location other than the one it reads, and a rerun on
the same input leaves the same data: snapshots get a new version, and
partitioned outputs (the credit log by batch, limit snapshots by month) are
replaced one partition at a time with dynamic partition overwrite. Writing and
reading back also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlend.functions import rules
from churnlend.functions.time import whole_second
from churnlend.operators import ingest, maintenance, sketches
from churnlend.operators.joins import salted_join
from churnlend.schemas import ACCOUNT_VALUE_COLUMNS, CREDIT_REQUEST, LOGGED_AMOUNT
from churnlend.sources.deliveries import DELIVERY, add_delivery, read_deliveries
from churnlend.sources.snapshots import has_snapshot, path_exists, read_snapshot, write_partition, write_snapshot

ERASED = "_erased_customer"

LOG_COLUMNS = ["customer_id", "sys_date", "amount", "credit_result"]
LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    *[T.StructField(f.name, f.dataType) for f in CREDIT_REQUEST.fields],
    T.StructField("received_day", T.DateType()),
])
"""Rows of the lasting credit log; those it started with have no request and no day."""


def _dated_log_rows(decisions: DataFrame) -> DataFrame:
    stamp = F.coalesce(F.col("requested_at"), F.col("received_at"))
    return decisions.filter(F.col("status") == rules.OK).select(
        "request_id",
        "customer_id",
        whole_second(stamp).alias("sys_date"),
        F.col("amount").cast(LOGGED_AMOUNT).alias("amount"),
        F.col("credit_result").cast("int").alias("credit_result"),
        F.to_date("received_at").alias("received_day"),
    )


def log_rows(decisions: DataFrame) -> DataFrame:
    """The log rows of decided applications: every ``ok`` decision, approved or refused.

    ``sys_date`` is when the customer applied, or when the bank received the
    application if that is unknown, truncated to whole seconds.
    """
    return _dated_log_rows(decisions).drop("received_day")


def fingerprint(df: DataFrame) -> Column:
    """An aggregate that tells row sets apart, whatever the order of their rows."""
    rows = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
    return F.concat_ws("-", F.count(F.lit(1)), F.coalesce(F.sum(rows), F.lit(0)))


def delivery_name(apps: DataFrame) -> str:
    """A name for one delivery of applications, the same whenever it is delivered again."""
    return apps.agg(fingerprint(apps)).first()[0]


def append_credit_log(decisions: DataFrame, log_path: str, delivery: str) -> DataFrame:
    """Append one delivery of decisions to the lasting credit log; return the rows it added.

    Batches and micro-batches of streams share one log. A request is logged
    once, by the first delivery that brings it; repeating a delivery adds
    nothing, and no delivery changes the rows of another. The log is written in
    its own job before anything else, so it survives failures of the caller's
    later writes.
    """
    return add_delivery(_dated_log_rows(decisions), log_path, delivery, key="request_id", day="received_day")


def start_credit_log(history: DataFrame, log_path: str) -> None:
    """Put the decisions logged so far at the start of a lasting log, every stored copy included."""
    rows = history.select(F.lit(None).cast("bigint").alias("request_id"), *LOG_COLUMNS, F.lit(None).cast("date").alias("received_day"))
    write_partition(rows, log_path, DELIVERY, "start")


def read_credit_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The whole log: ``request_id, customer_id, sys_date, amount, credit_result``."""
    return read_deliveries(spark, log_path, LOG_SCHEMA).select("request_id", *LOG_COLUMNS)


def monthly_limit_refresh(accounts: DataFrame, snapshot_path: str, run_month: str) -> DataFrame:
    """Refresh every stored limit and keep the result as the snapshot of ``run_month``.

    A rerun for the same month replaces that month's snapshot; other months
    stay untouched. The accounts being read are never overwritten.
    """
    refreshed = maintenance.refresh_credit_limits(accounts).drop("changed")
    return write_partition(refreshed, snapshot_path, "run_month", run_month)


def add_limit_column(accounts: DataFrame, path: str) -> DataFrame:
    """Write the accounts with the limit column as a new snapshot."""
    return write_snapshot(maintenance.add_limit_column(accounts), path)


def sync_accounts(accounts: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Check the feed's keys, merge it, and write the merged accounts as a new snapshot."""
    maintenance.require_valid_keys(feed)
    return write_snapshot(maintenance.sync_accounts(accounts, feed), path)


def load_customer_info(profiles: DataFrame, landing: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Validate raw profile lines, quarantine the invalid ones, write the new profile table.

    The quarantine holds each invalid line as delivered with its violations, so
    it can be repaired and delivered again. It is written first and the load
    reads it back, so the lines are validated once.
    """
    quarantined = write_snapshot(ingest.invalid_lines(landing, ingest.validate_profile_landing(landing)), quarantine_path)
    table, _ = ingest.load_customer_info(profiles, landing, quarantined)
    return write_snapshot(table, path)


def conform_account_batches(landing: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Type and validate raw account lines; write the quarantine, then the valid rows.

    The rows are conformed against the stored quarantine, so the lines are
    validated once.
    """
    quarantined = write_snapshot(ingest.invalid_lines(landing, ingest.validate_account_landing(landing)), quarantine_path)
    rows, _ = ingest.conform_account_batches(landing, quarantined)
    return write_snapshot(rows, path)


def load_credit_request(landing: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Type raw lines of the decision log; write the invalid ones to the quarantine, then the log."""
    quarantined = write_snapshot(ingest.invalid_lines(landing, ingest.validate_credit_request_landing(landing)), quarantine_path)
    return write_snapshot(ingest.conform_credit_request_lines(landing, quarantined), path)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def sync_accounts_from_landing(
    accounts: DataFrame, batches: DataFrame, work_path: str
) -> DataFrame:
    """Apply the typed monthly batches to the accounts in batch order, resumably.

    Every batch not yet applied is merged in one step (one shuffle and one
    write of the accounts, however many batches are pending). The step's
    result is written to ``work_path/state/<last batch>``, and then a marker
    ``work_path/applied/<batch_id>`` naming that state is written for each
    batch of the step. A rerun starts from the latest state whose batches, and
    all batches before them, are marked, so no batch is ever applied twice to a
    state. A stop before the markers are written only repeats the step. A batch
    that lands late, with an id below batches already applied, makes the run
    start again from the latest state before it, and so does a batch whose rows
    have changed since, such as by a second file for its month. Markers hold a
    fingerprint of the batch and of the accounts the run started from; when the
    accounts have changed, everything is applied anew. The final accounts are
    written to ``work_path/final``.
    """
    spark = accounts.sparkSession
    batches = batches.select("customer_id", *ACCOUNT_VALUE_COLUMNS, "batch_id")
    # One row per landed month: a short list.
    rows_of = {r[0]: r[1] for r in batches.groupBy("batch_id").agg(fingerprint(batches)).collect()}
    batch_ids = sorted(rows_of)
    base = accounts.agg(fingerprint(accounts)).first()[0]

    def state_path(batch_id: str) -> str:
        return posixpath.join(work_path, "state", batch_id)

    def marker(batch_id: str) -> str:
        return posixpath.join(work_path, "applied", batch_id)

    resume, start = None, 0
    for i, batch_id in enumerate(batch_ids):
        if not path_exists(spark, marker(batch_id)):
            break
        applied = json.loads(_read_text(spark, marker(batch_id)))
        if applied.get("rows") != rows_of[batch_id] or applied.get("accounts") != base:
            break
        if applied.get("state") == batch_id:
            resume, start = batch_id, i + 1
    state = maintenance.initial_state(accounts) if resume is None else read_snapshot(spark, state_path(resume))
    pending = batch_ids[start:]
    if pending:
        # Pending batches are exactly those after the resumed one.
        step = batches if resume is None else batches.filter(F.col("batch_id") > resume)
        state = write_snapshot(maintenance.apply_batches(state, step), state_path(pending[-1]))
        for batch_id in pending:
            _write_text(spark, marker(batch_id), json.dumps({"batch_id": batch_id, "state": pending[-1], "rows": rows_of[batch_id], "accounts": base}))
    return write_snapshot(state, posixpath.join(work_path, "final"))


def monthly_account_cycle(accounts: DataFrame, batches: DataFrame, work_path: str) -> DataFrame:
    """Run the typed monthly batches in order, refreshing all limits after each; return the limits changed.

    Each month merges its rows by the feed rule and then refreshes every
    account. The month's accounts are a snapshot named by all that led to them:
    the accounts at the start and every batch so far. A rerun therefore goes on
    after the last finished month, and starts again from the first month whose
    rows have changed.
    """
    spark = accounts.sparkSession
    batches = batches.select("customer_id", *ACCOUNT_VALUE_COLUMNS, "batch_id")
    # One row per landed month: a short list.
    months = batches.groupBy("batch_id").agg(fingerprint(batches)).orderBy("batch_id").collect()
    led_here = accounts.agg(fingerprint(accounts)).first()[0]
    state, changes = maintenance.add_limit_column(accounts), []
    for batch_id, rows in months:
        led_here = hashlib.sha256(f"{led_here} {batch_id} {rows}".encode()).hexdigest()[:20]
        month = posixpath.join(work_path, batch_id, led_here)
        if not has_snapshot(spark, month):
            merged = maintenance.sync_accounts(state, batches.filter(F.col("batch_id") == batch_id))
            write_snapshot(maintenance.refresh_credit_limits(merged, before="limit_before"), month)
        finished = read_snapshot(spark, month)
        changes.append(finished.filter("changed").select(F.lit(batch_id).alias("batch_id"), "customer_id", "limit_before", F.col("max_cre_amount").alias("limit_after")))
        state = finished.drop("limit_before", "changed")
    if not changes:
        return spark.createDataFrame([], "batch_id string, customer_id bigint, limit_before decimal(14,3), limit_after decimal(14,3)")
    return reduce(DataFrame.unionByName, changes)


def add_month_applicants(apps: DataFrame, path: str) -> DataFrame:
    """Add applications to the stored summaries of each month's applicants; return all summaries.

    Only the new applications are read. Late ones are merged into their month, and applications that were
    added before change nothing.
    """
    fresh = sketches.month_applicants(apps)
    known = [read_snapshot(apps.sparkSession, path)] if has_snapshot(apps.sparkSession, path) else []
    return write_snapshot(sketches.merged_applicants(reduce(DataFrame.unionByName, known, fresh)), path)


def erase_customers(tables: dict[str, tuple[DataFrame, Column]], requests: DataFrame, path: str) -> DataFrame:
    """Write every table without the rows of the customers in ``requests`` and report what was left out.

    ``tables`` maps a name to the table and the column expression of its customer number; rows whose number
    is NULL belong to nobody and stay. ``requests`` holds a ``customer_id``. The tables are written to
    ``path/<name>`` as snapshots and read again to make sure that nobody is left; the given ones are not
    touched. Returns (table_name, rows_before, rows_erased, customers_erased), one row per table.
    """
    spark = requests.sparkSession
    listed = requests.select(F.col("customer_id").alias(ERASED)).filter(F.col(ERASED).isNotNull()).distinct().persist()
    report = []
    try:
        for name, (table, number) in tables.items():
            keyed = table.withColumn(ERASED, number.cast("bigint"))
            # Counted by customer first: a busy one is a single row when it meets the list.
            counts = keyed.groupBy(ERASED).agg(F.count(F.lit(1)).alias("n")).join(listed.withColumn("gone", F.lit(True)), ERASED, "left").persist()
            before, erased, customers = counts.agg(F.sum("n"), F.sum(F.when(F.col("gone"), F.col("n"))), F.count("gone")).first()
            found = counts.filter("gone").select(ERASED, "gone")
            kept = salted_join(keyed, found, ERASED, salt_by=table.columns).filter(F.col("gone").isNull()).select(table.columns)
            stored = write_snapshot(kept, posixpath.join(path, name))
            if not stored.select(number.cast("bigint").alias(ERASED)).join(listed, ERASED, "left_semi").isEmpty():
                raise RuntimeError(f"customers to erase are left in {name}")
            counts.unpersist()
            report.append((name, before or 0, erased or 0, customers))
    finally:
        listed.unpersist()
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, customers_erased long")


def compact(df: DataFrame, path: str, target_rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite ``df`` into few large files at ``path`` without changing its rows.

    The file count follows from the row count, so files stay large as the
    table grows; rows are spread by round-robin, which keeps files equal even
    when one customer dominates.
    """
    rows = df.count()
    files = max(1, -(-rows // target_rows_per_file))
    return write_snapshot(df, path, partitions=files)

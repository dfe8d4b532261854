"""Streaming jobs over credit applications as they arrive.

Applications are read as a stream of files, which may land in any order. A
resent copy is known by its request in the stored table, so no job keeps state
in memory, and none takes a late file for a copy.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlend.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, from_epoch_micros, micros_between
from churnlend.operators import credit
from churnlend.plans.jobs import append_credit_log, read_credit_log
from churnlend.sources.deliveries import add_delivery, read_deliveries
from churnlend.sources.snapshots import path_exists, replace_partitions

FLAG_AT = 5
"""Applications within one clock hour that flag a customer."""

COUNTED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])
FLAGS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("applications", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("month", T.StringType()),
])


def run_stream(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_credit_decisions(
    apps: DataFrame, accounts: DataFrame, log_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Decide applications as they arrive and add them to the lasting credit log; return the whole log.

    Each micro-batch is decided with the batch rule (a salted join against the
    accounts, fixed while the stream runs) and is one delivery to the log, so a
    replayed one adds nothing. Deliveries carry the name of the stream's
    checkpoint, so several streams can feed one log.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # Resent copies are equal and get one decision; the log leaves them out.
        decided = credit.decide_credit_requests(batch, accounts)
        append_credit_log(decided, log_path, f"stream-{stream}-{epoch_id}")

    run_stream(apps.writeStream.foreachBatch(write_batch), checkpoint, available_now)
    return read_credit_log(accounts.sparkSession, log_path)


def _counted(apps: DataFrame) -> DataFrame:
    """Applications that count for an hour: of known time, received at most 24 hours after it."""
    hour = F.floor(epoch_micros("requested_at") / F.lit(MICROS_PER_HOUR)) * MICROS_PER_HOUR
    in_time = apps.filter(F.col("requested_at").isNotNull() & (micros_between("requested_at", "received_at") <= MICROS_PER_DAY))
    return in_time.select("request_id", "customer_id", from_epoch_micros(hour).alias("window_start"), F.to_date("requested_at").alias("day"))


def _per_customer(counted: DataFrame) -> DataFrame:
    end = F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end")
    return counted.groupBy("window_start", "customer_id", "day").agg(F.count(F.lit(1)).alias("applications")).select("window_start", end, "customer_id", "applications", "day")


def hourly_customer_counts(apps: DataFrame, out_path: str, available_now: bool = True) -> DataFrame:
    """Applications per (hour of application, customer), kept up to date from the stream.

    Counted: distinct applications with a known application time, received at
    most 24 hours after it. They are stored by day of application; a
    micro-batch looks for copies only in the days it brings, so what it reads
    is bounded however long the stream runs.
    """
    stored = posixpath.join(out_path, "counted")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        add_delivery(_counted(batch), stored, str(epoch_id), key="request_id", day="day")

    run_stream(apps.writeStream.foreachBatch(write_batch), posixpath.join(out_path, "checkpoint"), available_now)
    return _per_customer(read_deliveries(apps.sparkSession, stored, COUNTED)).drop("day")


def hourly_application_counts(per_customer: DataFrame) -> DataFrame:
    """Applications and distinct applicants per hour window."""
    return per_customer.groupBy("window_start", "window_end").agg(
        F.sum("applications").cast("bigint").alias("applications"),
        F.count("customer_id").alias("applicants"),
    )


def stream_velocity_flags(apps: DataFrame, out_path: str, at_least: int = FLAG_AT, available_now: bool = True) -> DataFrame:
    """Customers with ``at_least`` applications in one clock hour, as a table kept up to date from the stream.

    The table has one row per flag, whose count grows with later applications.
    Each micro-batch works out the flags of the days it brings anew, from the
    counted applications of those days, so a replayed one changes nothing. The
    flags are stored by month; those of other days move along unchanged.
    """
    spark = apps.sparkSession
    stored, flags = posixpath.join(out_path, "counted"), posixpath.join(out_path, "flags")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        known = _counted(batch).filter(F.col("customer_id").isNotNull())
        fresh = add_delivery(known, stored, str(epoch_id), key="request_id", day="day")
        days = [r[0] for r in fresh.select("day").distinct().collect()]  # one per calendar day
        counts = _per_customer(read_deliveries(spark, stored, COUNTED).filter(F.col("day").isin(days)))
        current = counts.filter(F.col("applications") >= at_least).withColumn("month", F.date_format("day", "yyyy-MM")).select(FLAGS.names)
        if path_exists(spark, flags):
            months = sorted({f"{d:%Y-%m}" for d in days})
            others = spark.read.schema(FLAGS).parquet(flags).filter(F.col("month").isin(months) & ~F.col("day").isin(days))
            current = current.unionByName(others)
        replace_partitions(current, flags, "month")

    run_stream(apps.writeStream.foreachBatch(write_batch), posixpath.join(out_path, "checkpoint"), available_now)
    return spark.read.schema(FLAGS).parquet(flags).drop("day", "month")

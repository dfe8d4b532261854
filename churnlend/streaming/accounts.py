"""Streaming upkeep of every customer's latest account state from landing files.

Whether a line is valid can change when a later file repeats its customer in
the same month. The landed lines are therefore kept by month, and each
micro-batch judges anew the (month, customer) pairs it brings, nothing else:

    lines/       raw lines, by month and micro-batch
    state/       typed row of each (month, customer), or a mark that it has none
    quarantine/  invalid lines as delivered, with their violations

State rows carry the number of their micro-batch; the newest one counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlend.functions.text import parse_integer
from churnlend.operators import history, ingest
from churnlend.schemas import ACCOUNT_COLUMNS, ACCOUNT_LANDING, TABLES
from churnlend.sources.snapshots import replace_partitions
from churnlend.streaming.applications import run_stream

PAIR = ["batch_id", "customer_id"]
STATE = T.StructType([
    *[T.StructField(f.name, f.dataType) for f in TABLES["updated_list"]],
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


def latest_state(stored: DataFrame) -> DataFrame:
    """The newest row of each (month, customer), then each customer's latest month."""
    values = [c for c in STATE.names if c not in (*PAIR, "epoch")]
    newest = stored.groupBy(*PAIR).agg(F.max_by(F.struct(*values), "epoch").alias("_row"))
    # A pair without a valid line has no landing time.
    return history.latest_account_state(newest.select(*PAIR, "_row.*").filter(F.col("loaded_at").isNotNull()))


def stream_latest_account_state(landing: DataFrame, out_path: str, available_now: bool = True) -> DataFrame:
    """Latest valid typed state of every customer, kept up to date as account files land."""
    spark = landing.sparkSession
    lines, state, quarantine = (posixpath.join(out_path, name) for name in ("lines", "state", "quarantine"))
    landed = T.StructType([*ACCOUNT_LANDING.fields, T.StructField("epoch", T.LongType())])
    key = parse_integer("customer_id", "bigint")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        replace_partitions(batch.withColumn("epoch", F.lit(epoch_id)), lines, "batch_id", "epoch")
        stored = spark.read.schema(landed).parquet(lines).filter(F.col("epoch") <= epoch_id)
        months = [r[0] for r in stored.filter(F.col("epoch") == epoch_id).select("batch_id").distinct().collect()]
        stored = stored.filter(F.col("batch_id").isin(months)).withColumn("_key", key)
        brought = stored.filter((F.col("epoch") == epoch_id) & F.col("_key").isNotNull()).select("batch_id", "_key").distinct()
        # Lines without a usable key concern no customer; they are judged once, when they land.
        keyless = stored.filter((F.col("epoch") == epoch_id) & F.col("_key").isNull())
        judged = stored.join(brought, ["batch_id", "_key"], "left_semi").unionByName(keyless).select(ACCOUNT_LANDING.names)
        invalid = ingest.invalid_lines(judged, ingest.validate_account_landing(judged)).withColumn("epoch", F.lit(epoch_id))
        replace_partitions(invalid, quarantine, "epoch")
        quarantined = spark.read.schema(invalid.schema).parquet(quarantine).filter(F.col("epoch") == epoch_id)
        rows, _ = ingest.conform_account_batches(judged, quarantined)
        pairs = brought.withColumnRenamed("_key", "customer_id")
        replace_partitions(pairs.join(rows, PAIR, "left").withColumn("epoch", F.lit(epoch_id)), state, "batch_id", "epoch")

    run_stream(landing.writeStream.foreachBatch(write_batch), posixpath.join(out_path, "checkpoint"), available_now)
    return latest_state(spark.read.schema(STATE).parquet(state)).select(*ACCOUNT_COLUMNS, "batch_id", "loaded_at")

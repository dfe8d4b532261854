"""Alarms for customers who apply for credit many times within any sixty minutes.

Clock hours miss a burst that runs across a full hour. Here every application counts with those of
the sixty minutes before it. What has arrived is stored by day of application, without resent copies.
An hour is judged once it is complete, from the stored applications of that hour and of the two before
it, which are enough to tell where a burst begins. So nothing is kept in memory between the
micro-batches, and each of them reads only the days that it judges.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlend.functions.time import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from churnlend.sources.deliveries import DELIVERY, add_delivery, read_deliveries
from churnlend.sources.snapshots import write_partition
from churnlend.streaming.applications import FLAG_AT, run_stream

HOUR, DAY = 3600, 86_400

ARRIVED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("second", T.LongType()),
    T.StructField("day", T.DateType()),
])
JUDGED = T.StructType([T.StructField("until", T.LongType())])
"""The end of the last hour judged by each micro-batch."""
ALARMS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_at", T.TimestampNTZType()),
    T.StructField("raised_at", T.TimestampNTZType()),
])


def _begun(times: Column, since: Column, until: Column, at_least: int) -> Column:
    """(first, raised) of each burst that begins from ``since`` to before ``until``; ``times`` are in order.

    A burst begins with an application that has ``at_least - 1`` others in the sixty minutes before
    it, where the application before it had fewer.
    """
    back = at_least - 1
    earlier = lambda i, n: F.get(times, i - n)
    crowded = lambda i: F.coalesce(earlier(i, 0) - earlier(i, back) < HOUR, F.lit(False))
    begins = lambda t, i: F.when((t >= since) & (t < until) & crowded(i) & ~crowded(i - 1), F.struct(earlier(i, back).alias("first"), t.alias("raised")))
    return F.filter(F.transform(times, begins), lambda b: b.isNotNull())


def burst_alarms(arrived: DataFrame, since: int | None, until: int, at_least: int = FLAG_AT) -> DataFrame:
    """Each burst of ``at_least`` applications of one customer within sixty minutes that begins from ``since`` to before ``until``.

    ``raised_at`` is the second of the application that completes the burst, ``first_at`` that of the
    earliest one it counts. Both limits are in seconds since 1970. A customer's seconds are gathered by
    day, with the last two hours of the day before: a bounded number, however busy the customer is.
    """
    seen = arrived.filter(F.col("second") < until)
    if since is not None:
        start = since - 2 * HOUR
        seen = seen.filter((F.col("second") >= start) & (F.col("day") >= F.to_date(from_epoch_micros(F.lit(start * MICROS_PER_SECOND)))))
    seconds = seen.groupBy("customer_id", "second").agg(F.count(F.lit(1)).alias("n"))
    block = lambda second: F.floor(second / DAY)
    blocks = F.explode(F.array_distinct(F.array(block(F.col("second")), block(F.col("second") + 2 * HOUR)))).alias("block")
    days = seconds.select("customer_id", "second", "n", blocks).groupBy("customer_id", "block").agg(F.sort_array(F.collect_list(F.struct("second", "n"))).alias("seconds"), F.sum("n").alias("n"))
    # More than `at_least` applications in one second tell no more than that many.
    times = F.flatten(F.transform("seconds", lambda s: F.array_repeat(s["second"], F.least(s["n"], F.lit(at_least)).cast("int"))))
    first = F.greatest(F.col("block") * DAY, F.lit(since).cast("bigint"))
    full = days.filter(F.col("n") >= at_least).select("customer_id", times.alias("times"), first.alias("since"))
    found = full.select("customer_id", F.explode(_begun(F.col("times"), F.col("since"), F.lit(until), at_least)).alias("b"))
    moment = lambda c: from_epoch_micros(F.col(c) * MICROS_PER_SECOND)
    return found.select("customer_id", moment("b.first").alias("first_at"), moment("b.raised").alias("raised_at"))


def stream_burst_alarms(apps: DataFrame, out_path: str, at_least: int = FLAG_AT, wait: str = "1 hour", available_now: bool = True) -> DataFrame:
    """``burst_alarms`` added to a table as they are raised, each exactly once across restarts; returns the table.

    An hour is judged when applications ``wait`` later than its end have been seen; what arrives after
    that is not counted. Applications without a customer or a time do not count.
    """
    spark = apps.sparkSession
    stored, judged, alarms = (posixpath.join(out_path, name) for name in ("arrived", "judged", "alarms"))
    second = F.floor(epoch_micros("requested_at") / MICROS_PER_SECOND)
    complete = F.unix_seconds(F.timestamp_seconds(F.max("second")) - F.expr(f"interval {wait}"))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        last = read_deliveries(spark, judged, JUDGED).filter(F.col(DELIVERY) == str(epoch_id - 1)).first()
        since = last["until"] if last else None
        timed = batch.filter("customer_id is not null and requested_at is not null")
        rows = timed.select("request_id", "customer_id", second.alias("second"), F.to_date("requested_at").alias("day"))
        fresh = add_delivery(rows if since is None else rows.filter(F.col("second") >= since), stored, str(epoch_id), key="request_id", day="day")
        seen = fresh.agg(complete).first()[0]
        until = max((t for t in (since, seen and seen // HOUR * HOUR) if t is not None), default=None)
        if until is not None and until != since:
            write_partition(burst_alarms(read_deliveries(spark, stored, ARRIVED), since, until, at_least), alarms, DELIVERY, str(epoch_id))
        write_partition(spark.createDataFrame([(until,)], JUDGED), judged, DELIVERY, str(epoch_id))

    run_stream(apps.writeStream.foreachBatch(write_batch), posixpath.join(out_path, "checkpoint"), available_now)
    return read_deliveries(spark, alarms, ALARMS).drop(DELIVERY)

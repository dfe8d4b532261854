"""Per-customer, time-ordered computations that stay balanced under skew.

A window partitioned by customer sends all of one customer's rows to one
task; a busy customer can own a tenth or more of all applications. These
operators split each customer's timeline into fixed time buckets instead:

* row-level work (running sums, the previous row) runs in windows
  partitioned by (customer, bucket), which are small and many;
* what crosses bucket borders is carried by a per-(customer, bucket) summary,
  one row per bucket, whose own window per customer is bounded by the
  number of buckets in the time span, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlend.functions.time import MICROS_PER_HOUR

BUCKET_MICROS = MICROS_PER_HOUR
"""Width of the time buckets a customer's timeline is split into."""


def _bucket(t: str, width: int) -> F.Column:
    return F.floor(F.col(t) / F.lit(width)).cast("bigint")


def cumulative_at(
    rows: DataFrame,
    key: str,
    weights: Sequence[str],
    carry: Sequence[str],
    hot: DataFrame | None = None,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """For each row marked ``_point``, the sums of ``weights`` over the rows of its key up to its time.

    ``rows`` has ``key``, ``_t`` (microseconds), the boolean ``_point``, the
    numeric ``weights`` and the ``carry`` columns, which are passed through.
    Rows at exactly the point's time are included. ``hot`` holds the
    ``hot_keys`` of the rows: only their timelines are split into buckets, the
    rows of any other key fit one task. Without it, every timeline is split.
    Returns ``key``, the ``carry`` columns and ``cum_<weight>`` for each weight.
    """
    bucket = _bucket("_t", bucket_micros)
    if hot is None:
        rows = rows.withColumn("_b", bucket)
    else:
        rows = rows.join(F.broadcast(hot), key, "left").withColumn("_b", F.when(F.col("_salts").isNotNull(), bucket)).drop("_salts")
    inside = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(
        key, "_b", "_point", *carry, *[F.sum(w).over(inside).alias(f"_in_{w}") for w in weights]
    ).filter(F.col("_point"))
    totals = rows.filter(F.col("_b").isNotNull()).groupBy(key, "_b").agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(key, "_b", *[F.sum(f"_tot_{w}").over(before).alias(f"_pre_{w}") for w in weights])
    joined = running.join(prefix, [key, "_b"], "left")
    return joined.select(
        key,
        *carry,
        *[(F.coalesce(F.col(f"_pre_{w}"), F.lit(0)) + F.coalesce(F.col(f"_in_{w}"), F.lit(0))).alias(f"cum_{w}") for w in weights],
    )


def running_total(
    rows: DataFrame, key: str, order: Sequence[str], weight: str, name: str, bucket_micros: int = BUCKET_MICROS
) -> DataFrame:
    """``rows`` with ``name``: the sum of ``weight`` over the key's rows up to and including each one.

    Rows are ordered by ``_t`` (microseconds), then by ``order``, which must tell them apart.
    """
    rows = rows.withColumn("_b", _bucket("_t", bucket_micros))
    inside = Window.partitionBy(key, "_b").orderBy("_t", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_b").agg(F.sum(weight).alias("_sum"))
    carried = totals.select(key, "_b", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return rows.withColumn("_in", F.sum(weight).over(inside)).join(carried, [key, "_b"]).withColumn(name, F.col("_before") + F.col("_in")).drop("_b", "_in", "_before")


def previous_in_order(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Each row with ``_prev``: the payload of the previous row of the same key.

    Rows are ordered by ``_t`` (microseconds), then by ``order``. The first row
    of a key gets a NULL ``_prev``.
    """
    fields = ["_t", *order, *payload]
    rows = rows.withColumn("_b", _bucket("_t", bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy("_t", *order)
    with_lag = rows.withColumn("_prev_in", F.lag(F.struct(*fields)).over(w))
    last = rows.groupBy(key, "_b").agg(F.max(F.struct(*fields)).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    carried = last.select(key, "_b", F.lag("_last").over(by_bucket).alias("_prev_bucket"))
    return with_lag.join(carried, [key, "_b"]).select(
        *rows.columns,
        F.coalesce(F.col("_prev_in"), F.col("_prev_bucket")).alias("_prev"),
    ).drop("_b")

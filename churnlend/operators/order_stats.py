"""Exact medians per group without gathering a group in one place.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, so a group holding a third of the rows would sit in one task's
memory. Here the input is read once and reduced to distinct values with their
counts, which are stored in order, cut into ranges. The rows of each range,
summed up, tell which one holds a group's middle; only that one is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlend.sources.snapshots import ensure_checkpoint_dir


def medians(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group of ``groups`` (NULL is a group value): ``n``, ``lower_median`` and ``median``.

    Only non-NULL values count. ``lower_median`` is the value at position
    ceil(n/2) in ascending order; ``median`` is the middle value, or the mean
    of the two middle values for an even n (a DOUBLE). Groups with no
    non-NULL value are absent.
    """
    ensure_checkpoint_dir(df.sparkSession)
    g = list(groups)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_rows"))
    # Stored, so that a value stays in its range when a task is repeated.
    ranged = counts.repartitionByRange(*g, value).withColumn("_range", F.spark_partition_id()).checkpoint()

    by_range = Window.partitionBy(*g).orderBy("_range")
    ranges = ranged.groupBy(*g, "_range").agg(F.sum("_rows").alias("_held")).select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(g)],
        F.col("_range").alias("_at"),
        F.sum("_held").over(Window.partitionBy(*g)).alias("n"),
        (F.sum("_held").over(by_range) - F.col("_held")).alias("_before"),
        F.sum("_held").over(by_range).alias("_up_to"),
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = ranges.filter((F.col("_before") < high) & (F.col("_up_to") >= low))
    same = reduce(lambda a, b: a & b, [ranged[c].eqNullSafe(middle[f"_{i}"]) for i, c in enumerate(g)], ranged["_range"] == middle["_at"])
    in_order = Window.partitionBy(*g, "_range").orderBy(value)
    ranked = ranged.join(middle, same).withColumn("_to", F.col("_before") + F.sum("_rows").over(in_order))

    def at(place: F.Column) -> F.Column:
        return F.max(F.when((F.col("_to") - F.col("_rows") < place) & (place <= F.col("_to")), F.col(value)))

    picked = ranked.groupBy(*g, "n").agg(at(low).alias("lower_median"), at(high).alias("_upper"))
    middle_of_two = (F.col("lower_median").cast("double") + F.col("_upper").cast("double")) / 2
    return picked.select(*g, "n", "lower_median", middle_of_two.alias("median"))

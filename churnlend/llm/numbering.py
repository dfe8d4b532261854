"""Row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlend.llm.storage import stored


def numbered(df: DataFrame, group: str, order: list[str], name: str = "place") -> DataFrame:
    """`df` with `name`, counting from 0 in each `group` by `order`, and `group_rows`, the group's size.

    The rows are sorted over all tasks and stored. Each task then holds a stretch of some groups, and
    only the stretches, one row for each task and group, are summed up. `group` must not be null.
    """
    # The upper bits of this id tell the task and rise with the sort order, the lower 33 count its rows.
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered").withColumn("_task", F.shiftright("_at", 33))
    stretches = rows.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    placed = stretches.withColumns({"_before": F.coalesce(before, F.lit(0)), "group_rows": F.sum("_n").over(whole)}).drop("_n")
    return rows.join(placed, [group, "_task"]).withColumn(name, F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_task", "_first", "_before")

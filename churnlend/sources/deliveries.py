"""Tables that grow by deliveries and hold each row once, whatever is delivered again.

A delivery is a batch or one micro-batch of a stream, with a partition of its
own. Rows are only ever added: what is stored stays as it is, also when the same
delivery comes again with other values.
Inside it, files hold ranges of days, so a search for some days skips the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from churnlend.sources.snapshots import path_exists

DELIVERY = "delivery"


def read_deliveries(spark: SparkSession, path: str, rows: T.StructType) -> DataFrame:
    """All stored rows, with the name of their delivery."""
    schema = T.StructType([*rows.fields, T.StructField(DELIVERY, T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def add_delivery(rows: DataFrame, path: str, delivery: str, key: str, day: str) -> DataFrame:
    """Store the ``rows`` whose ``key`` is not stored yet; return all rows of this delivery.

    Copies of a row must agree in ``day``, a DATE: only the days that occur in
    ``rows`` are searched for earlier copies, so the work follows the size of
    the delivery, not of the table.
    """
    spark = rows.sparkSession
    rows = rows.dropDuplicates([key]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in rows.select(day).distinct().collect()]  # one per calendar day
        known = read_deliveries(spark, path, rows.schema)
        fresh = rows.join(known.filter(F.col(day).isin(days)).select(key), key, "left_anti").select(*rows.columns)
        fresh.repartitionByRange(day, key).withColumn(DELIVERY, F.lit(delivery)).write.mode("append").partitionBy(DELIVERY).parquet(path)
        return read_deliveries(spark, path, rows.schema).filter(F.col(DELIVERY) == delivery)
    finally:
        rows.unpersist()

"""Typed reads of the bank's Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reads use the declared schema, so Spark prunes columns and pushes filters into
the scan while a drifted file fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlend.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its fixed schema."""
    schema = TABLES[name]
    # Parquet files carry nullability loosely; the declared schema supplies types.
    return spark.read.schema(schema).parquet(table_path(base, name))


TRIGGER_BYTES = 64 << 30
"""Landed files that one micro-batch of a stream takes in."""


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` as a stream of the files landing for it.

    A table stored as a folder streams every file added to the folder. A table
    stored as one file streams that file, found in ``base`` by its name. A
    backlog is worked off in steps of ``TRIGGER_BYTES``.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", TRIGGER_BYTES)
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)

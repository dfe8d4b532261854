"""Writing results as immutable snapshots and idempotent partitions.

Parquet has no in-place ``UPDATE`` or ``MERGE``, and overwriting a path that is
still being read deletes the input before the job finishes. Every job therefore
writes a new location and reads it back, which also cuts the lineage of the plan
that produced it.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, object store, shared
    mount). Jobs never fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's checkpoint directory at the shared root if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_root(spark), "checkpoints"))


RUN_ID_CONF = "spark.churnlend.runId"
"""Optional session setting that gives one run its own output namespace."""


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared output root of this library.

    Outputs of the same job over the same tables land in the same place, so a
    rerun replaces or resumes them. Setting ``spark.churnlend.runId`` keeps a
    run's outputs apart from every other run's.
    """
    run_id = spark.conf.get(RUN_ID_CONF, None)
    prefix = ["runs", run_id] if run_id else []
    return posixpath.join(shared_root(spark), "churnlend", *prefix, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The finished versions under ``path``, oldest first; anything else in the folder is refused."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    if other := [n for n in names if not n.startswith("version=")]:
        raise ValueError(f"refusing to write a snapshot to {path}: it holds other files, such as {other[0]}")
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [n for n in names if fs.exists(done(posixpath.join(path, n, "_SUCCESS")))]


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the snapshot at ``path`` and return the stored rows.

    Earlier versions stay as they are: results that read them remain valid, and
    a write that fails leaves the latest complete version in place.
    """
    _complete_versions(df.sparkSession, path)
    version = posixpath.join(path, f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    out = df.repartition(partitions) if partitions else df
    out.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def has_snapshot(spark: SparkSession, path: str) -> bool:
    """Whether a complete version of the snapshot at ``path`` exists."""
    return bool(_complete_versions(spark, path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the snapshot at ``path``."""
    versions = _complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete snapshot at {path}")
    return spark.read.parquet(posixpath.join(path, versions[-1]))


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it has rows for.

    Spark swaps the partitions in when all rows are written, so ``df`` may read
    the same dataset. Rows are gathered by partition first, for few files; a
    partition too large for one task is split.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in columns])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def write_partition(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Replace partition ``column=value`` of the dataset at ``path`` with ``df``.

    Reruns replace their own rows and never append duplicates, and other
    partitions stay as they are. Returns the stored partition, with ``column``
    as its last column.
    """
    df.withColumn(column, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField(column, T.StringType())])
    stored = df.sparkSession.read.schema(schema).parquet(path)
    return stored.filter(F.col(column) == value)

"""Joins that stay balanced when one key holds a large share of the rows.

Applications and log rows are heavily skewed: a single busy customer can own a
tenth or more of them. A plain shuffle join sends every row of that customer to
one task. ``salted_join`` first counts the rows of each key (a partial aggregate
on the key column only). Keys with more rows than one task should get are cut
into sub-keys by a deterministic hash, and only their dimension rows are
repeated, once for each sub-key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.sources.snapshots import ensure_checkpoint_dir

ROWS_PER_TASK = 1_000_000
"""Rows of one key that a task should get at most."""


def tasks_for(df: DataFrame, rows: int = ROWS_PER_TASK) -> int | None:
    """How many tasks ``df`` needs with ``rows`` rows each; None if the session's shuffle partitions are enough.

    Meant for stored tables, whose rows are counted from the files' footers.
    """
    tasks = -(-df.count() // rows)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def hot_keys(df: DataFrame, key: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``key, _salts``: the values with more than ``rows`` rows, and how many sub-keys each needs.

    NULL counts as a value. At most one value in ``rows`` rows can qualify, so
    the result is small enough to broadcast: a million short rows for a table of
    a trillion. It is checkpointed, so ``df`` is counted once however often the
    result is used.
    """
    ensure_checkpoint_dir(df.sparkSession)
    salts = F.ceil(F.count(F.lit(1)) / rows).cast("int")
    return df.groupBy(key).agg(salts.alias("_salts")).filter("_salts > 1").checkpoint()


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key`` with hot and NULL keys spread over tasks.

    ``dim`` must hold each key at most once. ``salt_by`` names fact columns that
    identify a row (for example a request id); hashing them gives a salt that is
    the same on every retry, so a lost task recomputes the same split.
    ``hot`` holds the ``hot_keys`` of ``facts`` (computed when not given).
    ``how`` is ``left`` or ``inner``.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports left and inner joins")
    if hot is None:
        hot = hot_keys(facts, key)
    if hot.isEmpty():
        return facts.join(dim, key, how)
    salts = F.broadcast(hot.filter(F.col(key).isNotNull()))
    of_row, n = F.xxhash64(*salt_by), F.coalesce("_salts", F.lit(1))
    # A NULL key has no partner, so its rows may go anywhere.
    salt = F.when(F.col(key).isNull(), of_row).otherwise(F.pmod(of_row, n))
    salted_facts = facts.join(salts, key, "left").withColumn("_salt", salt).drop("_salts")
    every_salt = F.explode(F.sequence(F.lit(0).cast("bigint"), n.cast("bigint") - 1))
    salted_dim = dim.join(salts, key, "left").withColumn("_salt", every_salt).drop("_salts")
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")

"""Labelled documents for training classifiers, apart from a held-out fifth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limits: dict[int, int]) -> DataFrame:
    """(text, label): the documents to learn from, at most `limits[value]` for each label value.

    The rows taken are those with the smallest hash of their id, so they are spread over the whole
    table and stay the same from run to run. The chosen ids are few by these limits; they are sent
    to the documents, whose texts do not move.
    """
    known = labels.filter(~held_out()).select("doc_id", F.col(label).alias("label")).filter("doc_id is not null")
    chosen = reduce(DataFrame.unionByName, [known.filter(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for v, n in limits.items()])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text. A delivery of
documents is reduced to its distinct digests, the ones already in the index are dropped by an
anti-join that reads the index in its stored order without moving it, and the rest is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.storage import corpus_table, new_path

#: Texts that a bucket of a new index should hold, some 100 MB, and its least number of buckets.
BUCKET_ROWS, MIN_BUCKETS = 2_000_000, 16

INDEX_SCHEMA = "digest binary, keep_id {id_type}, group_size long"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text in UTF-8, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), 256))


class DigestIndex:
    """A catalog table of the texts seen so far: digest, the id that stays, rows at its delivery.

    `buckets` fixes the table's layout for good; choose it for the size the index will reach
    (a bucket of some 100 MB each). Appending the same delivery again adds nothing.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = MIN_BUCKETS, id_type: str = "bigint"):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets
        if not spark.catalog.tableExists(table):
            self._append(spark.createDataFrame([], INDEX_SCHEMA.format(id_type=id_type)))

    def _append(self, rows: DataFrame) -> None:
        writer = rows.write.mode("append").format("parquet").option("path", self.path)
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Index the texts of `docs` that are new; of equal texts the row with the largest id stays."""
        texts = docs.select(text_digest(text_col).alias("digest"), F.col(id_col).alias("id"))
        # The grouping is partial before the shuffle: a text copied into a third of all rows
        # leaves each task as one row.
        distinct = texts.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        self._append(distinct.join(self.rows().select("digest").hint("merge"), "digest", "left_anti").repartition(self.buckets, "digest"))


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `docs` to the index and return each row's fate: doc_id, keep_id, group_size, kept, text_sha256.

    A text known from an earlier delivery keeps that delivery's row, so all its new copies go.
    Null texts equal the empty text. Null ids lose to any other. Rows that repeat an id and a text
    are copies of each other and share a fate. An empty table adds nothing and returns no rows.
    """
    index.add(docs, id_col, text_col)
    # Read as plain files, so that both sides are shuffled and a text with very many copies can be
    # split over tasks while the join runs.
    known = docs.sparkSession.read.schema(index.rows().schema).parquet(index.path)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest"))
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def new_index(docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An empty index in the shared folder, for a run that starts from nothing, with room for `docs`."""
    name = f"digest_index_{uuid.uuid4().hex}"
    buckets = max(MIN_BUCKETS, -(-docs.count() // BUCKET_ROWS))
    return DigestIndex(docs.sparkSession, name, new_path(docs.sparkSession, name), buckets, id_type=docs.schema[id_col].dataType.simpleString())


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, through an index that starts empty."""
    docs = corpus_table(spark, folder, "documents")
    return exact_duplicates(docs, new_index(docs))

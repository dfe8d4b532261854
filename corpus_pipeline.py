"""From raw documents to training batches: five stages, each a table that the next one reads.

    toxicity          drops documents that score as toxic
    exact duplicates  keeps one row of equal texts
    near duplicates   keeps one row of each group of near copies
    secrets           replaces credentials in the texts
    packing           deals the documents to batches of similar length

A stage takes (spark, docs, folder); the folder holds the labels that the toxicity stage learns from.
Document ids may repeat or be null, so the first stage numbers the rows in a column `ROW`, by which
duplicates are dropped; the last stage that needs it removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.exact_duplicates import exact_duplicates, new_index
from churnlend.llm.length_packing import pack_documents
from churnlend.llm.near_duplicates import near_duplicates
from churnlend.llm.secrets import redact_secrets
from churnlend.llm.storage import corpus_table, stored
from churnlend.llm.toxicity import fit_toxicity, score_toxicity


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with row numbers that stay the same whenever it is read."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    scorer = fit_toxicity(docs, corpus_table(spark, folder, "labels"))
    return score_toxicity(docs, scorer, name="_toxicity").filter("_toxicity < 0.5").drop("_toxicity").withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the row with the largest id stays, and of its repetitions one."""
    docs = _numbered(docs)
    rows = docs.select(F.struct("doc_id", ROW).alias("id"), "text")
    gone = exact_duplicates(rows, new_index(rows, "id"), "id").filter("not kept").select(f"doc_id.{ROW}")
    return docs.join(gone, ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies the row with the smallest id stays; a null id only if there is no other."""
    docs = _numbered(docs)
    linked = near_duplicates(docs, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    members = stored(linked.join(docs.select(ROW, "doc_id"), ROW), "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    stay = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return docs.join(members.join(stay, ROW, "left_anti").select(ROW), ROW, "left_anti").drop(ROW)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts without their credentials; `n_chars`, if there, counts what is left."""
    hidden = redact_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their texts, each in one batch of similar length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written and read back."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

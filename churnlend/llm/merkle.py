"""Merkle manifest of a document table: one digest for all rows, with a proof for each.

Every source has a tree over its documents, and the roots of these trees are the leaves of one more
tree. A node's index tells where its siblings stand: those in its run of `ARITY` nodes, at every other
slot. Each level is one equijoin of its nodes with these computed indices; the node at slot zero, which
then knows its whole run, emits the parent. A document's proof is the siblings met on the way to the
root: with them and the document alone, the root can be worked out again.

Digests are SHA-256 over texts, and digests are put into such texts as lower-case hexadecimal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.numbering import numbered
from churnlend.llm.storage import corpus_table, stored

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The nodes beside one, as (slot, digest).
SIBLINGS = "array<struct<slot:int,digest:binary>>"


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself, `-` for null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def run_digest(digest: Column, slot: Column, siblings: Column) -> Column:
    """Digest of a run of nodes, given one of them and its siblings."""
    run = F.array_sort(F.concat(siblings, F.array(F.struct(slot.cast("int").alias("slot"), digest.alias("digest")))))
    return F.unhex(F.sha2(F.array_join(F.transform(run, lambda s: _hex(s["digest"])), ""), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, place, width, digest and others) with slot and siblings."""
    slot = F.pmod("place", F.lit(ARITY))
    beside = F.transform(F.sequence(F.lit(1), F.lit(ARITY - 1)), lambda k: F.col("place") - slot + F.pmod(slot + k, F.lit(ARITY)))
    asked = nodes.select("tree", "place", F.explode(F.filter(beside, lambda at: at < F.col("width"))).alias("at"))
    answers = asked.join(nodes.select("tree", F.col("place").alias("at"), F.col("digest").alias("other")), ["tree", "at"])
    sibling = F.struct(F.pmod("at", F.lit(ARITY)).cast("int").alias("slot"), F.col("other").alias("digest"))
    runs = answers.groupBy("tree", "place").agg(F.array_sort(F.collect_list(sibling)).alias("siblings"))
    whole = nodes.join(runs, ["tree", "place"], "left")
    return whole.withColumns({"slot": slot.cast("int"), "siblings": F.coalesce("siblings", F.array().cast(SIBLINGS))})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the leaves up; a root is alone on its level (width 1)."""
    widest = leaves.agg(F.max("width")).first()[0] or 1
    levels = [stored(_with_siblings(leaves), "merkle-level")]
    while widest > 1:
        first = levels[-1].filter("slot = 0 and width > 1")
        up = lambda c: F.ceil(F.col(c) / ARITY).cast("long").alias(c)  # first slots are multiples of ARITY
        parents = first.select("tree", up("place"), up("width"), run_digest(F.col("digest"), F.col("slot"), F.col("siblings")).alias("digest"))
        levels.append(stored(_with_siblings(parents), "merkle-level"))
        widest = -(-widest // ARITY)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.filter("width = 1").select("tree", "digest") for level in levels])


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with `path`, their siblings (and own slot) on each level up to the root and in `above`.

    `above` has one row per tree: the path from its root on, and columns to hand down to its leaves.
    """
    tops = above.withColumn("up", F.lit(-1).cast("long"))
    known = tops
    for height, level in reversed(list(enumerate(levels))):
        nodes = level.filter("width > 1") if height else level
        nodes = nodes.withColumn("up", F.when(F.col("width") > ARITY, F.floor(F.col("place") / ARITY)).otherwise(-1).cast("long"))
        own = F.array(F.struct("slot", "siblings"))
        found = nodes.join(known, ["tree", "up"]).withColumn("path", F.when(F.col("width") > 1, F.concat(own, "path")).otherwise(F.col("path")))
        known = found.select(*[c if c != "up" else F.col("place").alias("up") for c in tops.columns]).unionByName(tops)
    return found.drop("up")


def merkle_proofs(docs: DataFrame, leaf: Column, group: str, order: str, carry: dict[str, Column] | None = None) -> DataFrame:
    """(leaf, subroot, root, path and the columns of `carry`) for every row of `docs`.

    Rows with one value of `group` form a tree, in the order of `order`, null first; rows that repeat
    an `order` follow by their digests. The trees stand by `group`, null first, then in the order of
    its bytes. An empty table has no rows and no root. Only digests are moved, never the rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(key.alias("tree"), F.col(order).alias("_order"), leaf.alias("digest"), *[v.alias(k) for k, v in (carry or {}).items()])
    levels = _levels(numbered(rows, "tree", ["_order", "digest"]).withColumnRenamed("group_rows", "width").drop("_order"))

    trees = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = _levels(numbered(trees, "tree", ["of"]).withColumnRenamed("group_rows", "width"))
    root = _roots(upper).first()
    start = docs.sparkSession.createDataFrame([("", [])], f"tree string, path array<struct<slot:int,siblings:{SIBLINGS}>>")
    above = _proven(upper, start).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "path")
    found = _proven(levels, stored(above, "merkle-trees"))
    return found.select(F.col("digest").alias("leaf"), "subroot", F.lit(root["digest"] if root else None).cast("binary").alias("root"), "path", *(carry or {}))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(path, leaf, lambda digest, step: run_digest(digest, step["slot"], step["siblings"]))


def proof_text(path: Column) -> Column:
    """All siblings of a path as one text, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(F.flatten(F.transform(path, lambda step: step["siblings"])), lambda s: _hex(s["digest"])), "")


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every fifth text lost its capitals.

    Each row is verified with its proof; the altered ones should fail, unless they had no capital letter.
    """
    docs = corpus_table(spark, folder, "documents").select(*FIELDS)
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in FIELDS]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    carry = {"doc_id": F.col("doc_id"), "found": F.when(chosen, row_digest(*fields[:-1], altered))}
    proven = merkle_proofs(docs, row_digest(*fields), "source", "doc_id", carry)
    again = proven.withColumn("again", folded(F.coalesce("found", "leaf"), F.col("path")))
    return again.select(
        "doc_id",
        *[_hex(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"),
        _hex(F.col("again")).alias("folded_root"),
        (F.col("again") == F.col("root")).alias("verified"),
    )

"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation fitted on a sample turns each vector into a code of up to 64 signs whose Hamming
distance follows the angle. Codes are cut into 8-bit substrings, and each substring has an index of
its own. Two codes within radius r differ by at most r // (number of substrings) bits in one of
them, so probing those values in every index retrieves all codes within r. What is retrieved is
ranked by the inner product of the original vectors, in double precision.

The radius is the smallest that keeps `TARGET` of the true neighbours within the sample. True
neighbours in the whole table are closer than in a sample, so recall there is no lower. A query far
from most vectors may find too few codes in that radius; it is searched with a growing one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlend.llm.groups import map_groups
from churnlend.llm.storage import corpus_table

SAMPLE = 4096
TARGET = 0.97
#: Vectors indexed by one task, and queries that it answers from its index.
SHARD, QUERIES = 8192, 2048

_BIT_DISTANCE = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], dtype=np.uint8)


@dataclass
class BinaryCode:
    """Signs of rotated vectors, and the radius in which neighbours are looked for."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int = 64

    @property
    def substrings(self) -> int:
        return -(-self.rotation.shape[1] // 8)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes, the substrings, for each vector."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=-1)


def fit_code(sample: np.ndarray, k: int) -> BinaryCode:
    """Rotate the leading directions of the sample so that signs lose least, then choose the radius."""
    dims = sample.shape[1]
    bits = min(64, dims)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    _, _, axes = np.linalg.svd(np.vstack([unit - mean, np.eye(dims) * 1e-6]), full_matrices=False)
    held = (unit - mean) @ axes[:bits].T
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))[0]
    for _ in range(30):
        left, _, right = np.linalg.svd(held.T @ np.sign(held @ rotation), full_matrices=False)
        rotation = left @ right
    code = BinaryCode(mean, axes[:bits].T @ rotation)
    if len(sample) > 5 * k:
        codes, found = code.encode(sample), []
        for i in range(0, len(sample), max(1, len(sample) // 400)):
            score = sample @ sample[i]
            score[i] = -np.inf
            found.append(_distances(codes[np.argpartition(-score, k)[:k]], codes[i]))
        code.radius = int(np.quantile(np.concatenate(found), TARGET, method="higher"))
    return code


class SubstringIndex:
    """For each substring, the rows that hold each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.order.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code is within the radius."""
        near = radius // len(code)
        seen = np.zeros(len(self.codes), dtype=bool)
        for j, value in enumerate(code):
            held = np.repeat(_BIT_DISTANCE[value] <= near, np.diff(self.starts[j]))
            seen[self.order[held, j]] = True
        rows = np.flatnonzero(seen)
        return rows[_distances(self.codes[rows], code) <= radius]

    def at_least(self, code: np.ndarray, radius: int, n: int) -> np.ndarray:
        """Every row within the radius, which grows until it holds `n` rows or covers all codes."""
        rows = self.within(code, radius)
        while len(rows) < n and radius < 8 * len(code):
            radius += len(code)
            rows = self.within(code, radius)
        return rows


def _answer(code: BinaryCode, k: int):
    def answer(rows: pd.DataFrame) -> pd.DataFrame | None:
        asked = rows["is_query"].to_numpy()
        if asked.all() or not asked.any():
            return None
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        own, mine = vectors[~asked], ids[~asked]
        index, coarse, found = SubstringIndex(code.encode(own)), own.astype(np.float32), []
        for query, vector, bits in zip(ids[asked], vectors[asked], code.encode(vectors[asked]), strict=True):
            near = index.at_least(bits, code.radius, k + 1)  # the query may be one of them
            near = near[mine[near] != query]
            if len(near) > k:
                rough = coarse[near] @ vector.astype(np.float32)
                slack = 1e-5 * np.abs(rough).max()
                near = near[rough >= np.partition(rough, -k)[-k] - slack]
            # Summed row by row, so equal vectors get equal scores wherever they are.
            score = (own[near] * vector).sum(axis=1)
            best = np.lexsort((mine[near], -score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": mine[near][best], "score": score[best]}))
        return pd.concat(found, ignore_index=True)

    return answer


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to `k` nearest rows of each row for which `is_query` holds.

    A row is never its own neighbour; ties go to the smaller id. Vectors that are null, zero, of
    another length than most, or hold null or non-finite numbers take no part, neither do null ids.
    Repeated rows of one id count once. Every other row is indexed: tasks hold `SHARD` of them and
    meet the queries `QUERIES` at a time. No usable vector gives an empty result.
    """
    v = F.col("vector")
    usable = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("is_query")).filter(usable & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size(v).alias("dims")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_query").cast("int")).alias("asked")).orderBy(F.desc("n"), "dims").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size(v) == sizes["dims"]).dropDuplicates(["vec_id"])
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    code = fit_code(np.stack(sample["vector"].to_numpy()).astype(np.float64), k)

    shards, blocks = -(-sizes["n"] // SHARD), max(1, -(-(sizes["asked"] or 0) // QUERIES))
    own = F.xxhash64("vec_id")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.withColumn("is_query", F.lit(False)).withColumn("shard", F.pmod(own, F.lit(shards)).cast("int")).withColumn("block", everywhere(blocks))
    asked = rows.filter("is_query").withColumn("block", F.pmod(own, F.lit(blocks)).cast("int")).withColumn("shard", everywhere(shards)).select(stored.columns)
    found = map_groups(stored.unionByName(asked), ["shard", "block"], _answer(code, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(corpus_table(spark, folder, "embeddings"), "vec_id % 20 = 0")

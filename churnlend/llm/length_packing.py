"""Batches of texts of similar length, in buckets that waste the least padding.

The lengths of all documents form one histogram. Dynamic programming over it finds the bucket
limits with the least padding in total. Inside a bucket, documents fill batches up to a budget of
tokens, counted with their padding.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlend.llm.storage import corpus_table, stored
from churnlend.llm.word_bpe import TOKENIZER, count_tokens, read_tokenizer

BUCKETS, BUDGET = 16, 65_536
#: Documents numbered by one task; each such share of a bucket ends in one batch that may stay short.
SHARE = 20_000


def _cell(length: Column) -> Column:
    """Lengths up to 64 each for themselves, longer ones in steps of a 64th of their power of two."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 6))
    return (F.ceil(length / step) * step).cast("long")


def best_limits(limits: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Of the ascending `limits`, the at most `buckets` that pad the least.

    A document is padded to the first chosen limit that is not below its own cell's.
    """
    n = len(limits)
    before = np.concatenate(([0], np.cumsum(counts)))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        # total[i, j]: cells i..j-1 form the last bucket, padded to the limit of cell j-1.
        total = cost[:, None] + (before[None, :] - before[:, None]) * np.concatenate(([0], limits))[None, :]
        total[np.tril_indices(n + 1)] = np.inf
        choices.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    out, at = [], n
    for choice in reversed(choices):
        out.append(int(limits[at - 1]))
        at = int(choice[at])
    return out[::-1]


def pack_by_length(docs: DataFrame, length: str, buckets: int = BUCKETS, budget: int = BUDGET, id_col: str = "doc_id") -> DataFrame:
    """`docs` with padded_to, batch and place: every row in exactly one batch.

    A batch holds rows of one bucket, and rows x padded_to stays within `budget`; a row longer than
    the budget is a batch by itself, never cut. Rows of length 0 or null are padded to 0 and share
    batches of `budget` rows. Rows with one id are packed each for itself. An empty table stays empty. Columns
    called like the new ones are replaced.
    """
    docs = docs.drop("padded_to", "batch", "place")
    size = F.coalesce(F.col(length).cast("long"), F.lit(0))
    # Some 64 cells for each doubling of the length: a bounded table, whatever the corpus.
    cells = docs.groupBy(_cell(size).alias("limit")).agg(F.count(F.lit(1)).alias("n")).orderBy("limit").collect()
    counts = {r["limit"]: r["n"] for r in cells}
    filled = [k for k in counts if k > 0]
    limits = [0, *best_limits(np.array(filled), np.array([counts[k] for k in filled], dtype=float), buckets)] if filled else [0]
    rows, per_batch, low = [], [], -1
    for limit in limits:
        rows.append(sum(n for k, n in counts.items() if low < k <= limit))
        per_batch.append(max(1, budget // max(limit, 1)))
        low = limit
    by_limit = lambda values: reduce(lambda found, lv: F.when(_cell(size) <= lv[0], F.lit(lv[1])).otherwise(found), reversed(list(zip(limits, values, strict=True))), F.lit(values[-1]))
    order = F.xxhash64(id_col)
    share = F.pmod(order, by_limit([-(-n // SHARE) or 1 for n in rows]))
    placed = docs.withColumns({"padded_to": by_limit(limits).cast("long"), "_share": share, "_order": order, "_per": by_limit(per_batch)})
    number = F.row_number().over(Window.partitionBy("padded_to", "_share").orderBy("_order", id_col)) - 1
    return (
        placed.withColumn("_number", number)
        .withColumn("batch", F.concat_ws("-", "padded_to", "_share", F.floor(F.col("_number") / F.col("_per"))))
        .withColumn("place", F.pmod(F.col("_number"), F.col("_per")).cast("int"))
        .drop("_share", "_order", "_per", "_number")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, with_text: bool = True) -> DataFrame:
    """`docs` with n_tokens, padded_to, batch and place, by the number of tokens of their texts.

    `with_text` tells whether the texts go along into the batches. `tokenizer_path` defaults to the word tokenizer in the folder `TOKENIZER_DIR`.
    """
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    counted = count_tokens(docs, tokenizer)
    return pack_by_length(stored(counted if with_text else counted.drop("text"), "token-counts"), "n_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in batches of similar length."""
    return pack_documents(corpus_table(spark, folder, "documents").select("doc_id", "text"), with_text=False)

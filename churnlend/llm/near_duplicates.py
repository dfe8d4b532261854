"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

1. Each document's set of word shingles gets a signature of `COORDINATES` minimums. Documents
   with equal sets form one class, which goes on as a single member.
2. Members are posted under each (coordinate, value). Two sets similar enough to link agree in at
   least `needed` coordinates, so they share one of any `COORDINATES - needed + 1` of them: each
   member keeps its rarest postings, that many, and the long lists of common values are skipped.
3. Within a posting, agreeing coordinates are counted on the whole signatures. Members above the
   threshold become families; they hold every pair that can link.
4. Within a family links are decided exactly, on the full shingle sets. In a large family, members are
   first compared with a block of others and one common member; only those left over meet all others.

No step writes out the pairs of a group: each task gets a bounded block of a group and returns
links that connect the same members. A pair at the limit is missed at step 2 with a chance of at
most `MISS`, and only if no other member connects the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.groups import connected_components, in_block_pairs, links_through_hubs, map_groups, spanning_links
from churnlend.llm.shingles import mix, shingle_sets
from churnlend.llm.storage import corpus_table, stored

COORDINATES = 32
MISS = 2e-5
#: Members of a posting, and of a family with their full sets, that one task compares at once.
POSTING_BLOCK, FAMILY_BLOCK = 1000, 100
MEMBER_BITS = 1 << 26

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def needed_agreements(percent: int) -> int:
    """Coordinates in which sets of that similarity agree, but for a chance of `MISS`."""
    p, below = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        below += math.comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if below > MISS:
            return max(n, 1)
    return COORDINATES


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _SEEDS).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.int64)


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sets = shingle_sets(part["text"], width)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "class": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "signature": [_signature(s) if len(s) else None for s in sets],
                })

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"doc_id {id_type}, n_shingles long, class binary, signature array<long>")


def _rare_postings(members: DataFrame, needed: int) -> DataFrame:
    """(posting, node, marks): each member under its rarest shared values, as many as can matter."""
    posted = members.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", F.xxhash64("coordinate", "value").alias("posting")
    )
    shared = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Values that nobody shares are the rarest of all; they fill the kept places first.
    kept = F.expr(f"slice(array_sort(collect_list(struct(n, posting))), 1, greatest(0, count(1) - {needed - 1}))")
    marks = members.select("node", F.expr("transform(signature, v -> cast(v & 65535 as int))").alias("marks"))
    return posted.join(shared, "posting").groupBy("node").agg(kept.alias("kept")).filter("size(kept) > 0").join(marks, "node").select(
        F.explode("kept.posting").alias("posting"), "node", "marks"
    )


def _agreeing(needed: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame | None:
        if len(rows) < 2:
            return None
        node, marks = rows["node"].to_numpy(), np.stack(rows["marks"].to_numpy())
        found = spanning_links(len(node), lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= needed)
        return pd.DataFrame({"a": [node[i] for i, _ in found], "b": [node[j] for _, j in found]}) if found else None

    return links


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sorted sets share."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    keep = count[element] > 1
    owner, element = owner[keep], number[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(element, (first, first + 4096))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owner[a:b], element[a:b] - first] = 1
        total += held @ held.T
    return total


def _similar(percent: int):
    def compare(rows: pd.DataFrame):
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        both, size = common_counts(sets), np.array([len(s) for s in sets])
        close = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        return lambda i, others: close[i, others]

    return compare


def _shingles_of(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                yield pd.DataFrame({"node": part["node"], "family": part["family"], "shingles": [s.tobytes() for s in shingle_sets(part["text"], width)]})

    return texts.mapInPandas(run, "node long, family long, shingles binary")


def _only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of `docs` whose `node` may be in `members`, found without moving their texts.

    The members set bits in a map of `MEMBER_BITS`, which is 8 MB at most whatever their number; some
    other rows pass with them, and a join sorts those out.
    """
    # An int and a long of the same value have different hashes.
    bit = F.pmod(F.xxhash64(F.col("node").cast("long")), F.lit(MEMBER_BITS)) + 1
    bits = members.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return docs.withColumn("_part", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_part").filter(marked).drop("_part", "_bits")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document and the smallest id it is linked to.

    Two documents are linked when the sets of their `width`-word shingles have a Jaccard similarity
    of `percent` / 100 or more; components are closed over links. Texts without words (null, empty
    or white space) are linked with nothing. Equal rows share a component. A null id is never the
    one that stays. An empty table gives an empty result. Only the two named columns are read.
    """
    needed = needed_agreements(percent)
    prints = stored(_fingerprints(docs, id_col, text_col, width), "fingerprints")
    classes = prints.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    members = stored(classes.filter("node is not null"), "classes")

    postings = in_block_pairs(_rare_postings(members, needed), "posting", "node", POSTING_BLOCK)
    families = connected_components(map_groups(postings, ["posting", "left", "right"], _agreeing(needed), "a long, b long"))

    family_of = families.select("node", F.col("component").alias("family"))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    texts = _only_members(texts, family_of).join(family_of, "node").dropDuplicates(["node"])
    sets = stored(_shingles_of(texts, width), "family-shingles")
    linked = connected_components(links_through_hubs(sets, "family", "node", FAMILY_BLOCK, _similar(percent)))

    component = members.join(linked, "node", "left").select("class", F.coalesce("component", "node").alias("component_id"))
    joined = prints.select("doc_id", "n_shingles", "class").join(component, "class", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents: three-word shingles, similarity of 85 % or more."""
    return near_duplicates(corpus_table(spark, folder, "documents"), width=3, percent=85)

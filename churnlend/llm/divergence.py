r"""How far the word frequencies of a corpus' sources lie apart, for every two sources of a language.

Frequencies are compared on the terms that enough documents of the language hold. The terms are numbered,
and each source has a segment tree over them: a leaf is a term's count, a node joins the two below it. A
node is known by what it joins, so equal stretches of counts, in one source or in several, are one node.

Two sources are compared by walking down both trees at once. On each level equal pairs of nodes are
merged and counted, so a pair is opened and priced once however often it stands side by side.

The numbers are cut into ranges of `RANGE` terms. Spark deals these subtrees to its tasks and adds up what
they return. Shares are whole billionths and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlend.llm.numbering import numbered
from churnlend.llm.storage import corpus_table, stored

#: Documents of a language that must hold a term, and terms listed for each source.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
RANGE = 4096
ONE = 1_000_000_000
#: Distinct terms that a task counts before it hands them on, and bytes of text read at once.
HELD_TERMS, PIECE = 800_000, 1 << 24

#: Small letters for A-Z, bytes of other scripts as they are, white space for everything else.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, a piece at a time."""
    data = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        cut = data.find(b" ", at + PIECE)
        end = len(data) if cut < 0 else cut
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, documents) of `docs` (lang, source, text); a task sums up what it reads."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple[str, str], Counter] = {}
        documents: dict[tuple[str, str], Counter] = {}

        def handed_on() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in uses.items():
                terms, held = list(counts), documents[lang, source]
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "uses": list(counts.values()), "documents": [held[t] for t in terms]})
            uses.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                total, held = uses.setdefault((lang, source), Counter()), set()
                for terms in _terms(text):
                    total.update(terms)
                    held.update(terms)
                documents.setdefault((lang, source), Counter()).update(held)
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from handed_on()
        yield from handed_on()

    return docs.mapInPandas(run, "lang string, source string, term binary, uses long, documents long")


def common_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, uses, sources): the terms in at least that many documents, with their uses in each source."""
    # Dealt by term once; both groupings then find their rows in place.
    counted = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("uses").alias("n"), F.sum("documents").alias("documents"))
    grouped = counted.groupBy("lang", "term").agg(F.sum("n").alias("uses"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return grouped.filter(F.col("documents") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "uses", "sources")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, smoothed as if every term had been seen twice more."""
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * ONE, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _subtrees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The distinct counts, each row's root, and from the top down the left and right child of each node.

    Places beyond the last column have a leaf of their own, numbered after the counts.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes = nodes.reshape(counts.shape)
    missing = (1 << (counts.shape[1] - 1).bit_length()) - counts.shape[1]
    nodes, known, levels = np.pad(nodes, ((0, 0), (0, missing)), constant_values=len(values)), len(values) + 1, []
    while nodes.shape[1] > 1:
        joined, below = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
        levels.append((joined // known, joined % known))
        nodes, known = below.reshape(len(nodes), -1), len(joined)
    return values, nodes[:, 0], levels[::-1]


def _walk(a: int, b: int, levels: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of leaves that stand side by side below roots a and b, and how often."""
    left, right, times = np.array([a]), np.array([b]), np.array([1])
    for first, second in levels:
        left, right = np.concatenate([first[left], second[left]]), np.concatenate([first[right], second[right]])
        known = int(right.max()) + 1
        pairs, place = np.unique(left * known + right, return_inverse=True)
        times = np.bincount(place, np.concatenate([times, times])).astype(np.int64)
        left, right = pairs // known, pairs % known
    return left, right, times


def _range_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """The distances of all sources of a language over one range of terms.

    `rows` has the sources with their totals (place null), and the counts of those that use a term.
    """
    sources = rows[rows["place"].isna()].sort_values("source", ignore_index=True)
    used = rows[rows["place"].notna()]
    terms, width = int(sources["terms"].iloc[0]), int(sources["width"].iloc[0])
    counts = np.zeros((len(sources), width), dtype=np.int64)
    counts[pd.Index(sources["source"]).get_indexer(used["source"]), used["place"].astype(int)] = used["uses"]
    values, roots, levels = _subtrees(counts)
    # Python's integers cannot overflow; the shares fit 64 bits again. The last one is that of a missing term.
    shares = [np.array([1 + ONE * (v + 2) // (int(n) + 2 * terms) for v in values.tolist()] + [1]) for n in sources["uses"]]
    out = []
    for i in range(len(sources)):
        for j in range(i):
            a, b, times = _walk(roots[i], roots[j], levels)
            p, q = shares[i][a], shares[j][b]
            out.append((sources["source"][j], sources["source"][i], int(((p - q) ** 2 // (p + q) * times).sum())))
    return pd.DataFrame(out, columns=["source", "item", "value"]).assign(lang=rows["lang"].iloc[0])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in `docs`.

    Part `pair` has the distance to each other source of the language, the farthest first; part `term`
    the terms that the source uses more than its language does, the `top_terms` most telling ones.
    Null languages, sources and texts count as ''. A source without terms is compared as one that
    never uses any. A language without common terms has distances of 0. An empty table gives no rows;
    repeated rows count each time, and other columns are not read.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Terms are numbered by frequency: rare ones stand together, where counts have most stretches in common.
    terms = numbered(stored(common_terms(rows, least_documents), "terms"), "lang", ["uses", "term"], "number").withColumnRenamed("group_rows", "terms")
    used = stored(terms.select("lang", "term", "number", "terms", F.col("uses").alias("lang_uses"), F.explode("sources").alias("s")).select("*", "s.source", F.col("s.n").alias("uses")).drop("s"), "used-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("uses").alias("lang_total"), F.first("terms").alias("terms"))
    # From the documents, as a source may have no common term.
    found = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(found.fillna({"total": 0, "lang_total": 0, "terms": 0}), "sources")

    ranges = F.sequence(F.lit(0).cast("long"), F.greatest(F.floor((F.col("terms") - 1) / RANGE), F.lit(0)).cast("long"))
    width = F.least(F.col("terms") - F.col("range") * RANGE, F.lit(RANGE))
    heads = groups.filter("terms > 0").withColumn("range", F.explode(ranges)).select("lang", "range", "source", F.lit(None).cast("long").alias("place"), F.col("total").alias("uses"), "terms", width.alias("width"))
    leaves = used.select("lang", F.floor(F.col("number") / RANGE).alias("range"), "source", F.pmod("number", F.lit(RANGE)).alias("place"), "uses", "terms", F.lit(0).cast("long").alias("width"))
    parts = heads.unionByName(leaves).groupBy("lang", "range").applyInPandas(_range_distances, "lang string, source string, item string, value long")
    # Languages without common terms: every two sources are equally far from each other.
    other = groups.filter("terms = 0").select("lang", F.col("source").alias("item"))
    alike = groups.filter("terms = 0").join(other, "lang").filter("source < item").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    sums = parts.unionByName(alike).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    far = sums.select("lang", both.alias("s"), "value").select("lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")

    p, q = _share(F.col("uses"), F.col("total"), F.col("terms")), _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    shares = used.join(groups.drop("terms"), ["lang", "source"]).withColumns({"p": p, "q": q})
    distance = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    telling = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return far.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).filter(F.col("rank") <= top_terms))


def divergence_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all documents lie apart, language by language."""
    return source_divergence(corpus_table(spark, folder, "documents"))

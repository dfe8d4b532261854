r"""Secrets in texts: complete credentials by pattern, and parts that only count together.

Strong finds stand alone: assigned passwords and tokens, access identifiers, long hexadecimal runs.
Weak candidates are too common to report by themselves: a bare 40-character key, a URL or host of a
service. A weak candidate is reported when at most `SCOPE` characters lie between it and its
complementary part:

    key       with an access identifier or an endpoint
    endpoint  with a key or an assigned secret

The link is an interval join. Positions are cut into cells as long as the scope. A part counts in
every cell it reaches into, a candidate asks the cells within its scope, and each cell needs only the
first and last position that parts of a kind cover: a text with thousands of parts never builds
their pairs.

Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.storage import corpus_table

SCOPE = 200

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that must be long enough, its least length. Runs are maximal, so a least
#: count inside the pattern finds the same spans as filtering them afterwards.
STRONG = (("assign", ASSIGN, 2, 12), ("access", "AKIA[A-Z0-9]{14,}", 0, 18), ("hex", "[0-9a-f]{16,}", 0, 16))
WEAK = (
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    # A host is tried from its first letter only, or a long unbroken run would be read again from each.
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|(?<![a-z0-9.-])[a-z0-9.-]+\.amazonaws\.com", 0, 8),
)
PARTNERS = {"key": ("access", "endpoint"), "endpoint": ("key", "assign")}
#: Finds that start alike are listed in this order.
ORDER = ("assign", "access", "hex", "key", "endpoint")

SPAN = "array<struct<start:int,rank:int,end:int>>"


def spans_of(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end), in order.

    Java's regular expressions report no positions to Spark, so they are added up from the pieces
    between the matches.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1)), lambda g: F.length(g) >= least)
    pieces = F.transform(F.split(text, pattern), F.length)
    matches = F.zip_with(F.zip_with(F.transform(found, F.length), long_enough, lambda n, ok: F.struct(n.alias("n"), ok.alias("ok"))), F.slice(pieces, 1, F.size(found)), lambda m, gap: F.struct(gap.alias("gap"), m["n"].alias("n"), m["ok"].alias("ok")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(ORDER.index(kind)).alias("rank"), (begin + m["n"]).alias("end"))
        return F.struct((begin + m["n"]).alias("at"), F.when(m["ok"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(matches, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def _near(weak: DataFrame, parts: DataFrame) -> DataFrame:
    """The weak candidates with a complementary part in their scope."""
    cells = lambda first, last: F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))
    anchors = (
        parts.withColumn("cell", cells(F.col("start"), F.col("end"))).groupBy("text_key", "rank", "cell")
        .agg(F.min(F.greatest("start", F.col("cell") * SCOPE)).alias("first"), F.max(F.least("end", (F.col("cell") + 1) * SCOPE)).alias("last"))
    )
    wanted = [F.struct(F.lit(ORDER.index(k)).alias("rank"), F.lit(ORDER.index(p)).alias("partner")) for k, ps in PARTNERS.items() for p in ps]
    asked = (
        weak.withColumn("w", F.explode(F.array(*wanted))).filter("w.rank = rank")
        .withColumn("near", cells(F.col("start") - SCOPE, F.col("end") + SCOPE))
        .select("text_key", "start", "end", "rank", F.col("w.partner").alias("partner"), "near")
    )
    a = anchors.select("text_key", F.col("rank").alias("partner"), F.col("cell").alias("near"), "first", "last")
    in_scope = f"first <= end + {SCOPE} and last >= start - {SCOPE}"
    return asked.join(a, ["text_key", "partner", "near"]).filter(in_scope).select("text_key", "start", "rank", "end").distinct()


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with a column `secret_spans`: the (start, rank, end) of every find, in order.

    `rank` is the kind's place in `ORDER`. Null texts count as empty and have no finds. Linked
    parts are worked out once per distinct text, so repeated rows and ids agree. The texts
    themselves are never shuffled unless they hold weak candidates.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strong = F.concat(*[spans_of(text, *kind) for kind in STRONG])
    may_link = reduce(Column.__or__, [text.rlike(pattern) for _, pattern, _, _ in WEAK])
    clean = docs.filter(~may_link).withColumn("secret_spans", F.array_sort(strong))

    text_key = F.sha2(text, 256)
    some = docs.filter(may_link)
    parts = (
        some.select(text_key.alias("text_key"), text.alias("t")).dropDuplicates(["text_key"])
        .select("text_key", F.explode(F.concat(*[spans_of(F.col("t"), *kind) for kind in STRONG + WEAK])).alias("s"))
        .select("text_key", "s.*")
    )
    weak = parts.filter(F.col("rank") >= len(STRONG))
    linked = _near(weak, parts).groupBy("text_key").agg(F.collect_list(F.struct("start", "rank", "end")).alias("_linked"))
    found = some.withColumn("_text_key", text_key).join(linked.withColumnRenamed("text_key", "_text_key"), "_text_key", "left")
    every = F.array_sort(F.concat(strong, F.coalesce("_linked", F.array().cast(SPAN))))
    return clean.unionByName(found.withColumn("secret_spans", every).drop("_text_key", "_linked"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """`docs` with every find in the text replaced by `mark`; overlapping finds become one."""
    found = find_secrets(docs, text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    t = F.col(text_col)

    def step(state: Column, s: Column) -> Column:
        gap = F.when(s["start"] >= state["at"], F.concat(F.substring(t, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    rest = F.aggregate("secret_spans", start, step, lambda s: F.concat(s["out"], F.substring(t, s["at"] + 1, F.length(t))))
    return found.withColumn(text_col, F.when(F.size("secret_spans") > 0, rest).otherwise(t)).drop("secret_spans")


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in ORDER])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many finds of each strong kind, a digest of them, and all finds as text."""
    found = find_secrets(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["rank"] == ORDER.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secret_spans", lambda s: s["rank"] < len(STRONG))
    return found.select("doc_id", *[count(k) for k, *_ in STRONG], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))

"""Text quality by a sparse ensemble of rules over text statistics.

A small forest learns which statistics tell good texts from bad ones. Every path in its trees is a
rule, a conjunction of limits on statistics; a logistic fit with an L1 penalty keeps the few rules
that matter. The kept rules are compiled into one Spark column, so scoring runs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlend.llm.labelled import held_out, training_rows
from churnlend.llm.storage import corpus_table, stored

#: Training documents at most, good and bad.
GOOD_ROWS, BAD_ROWS = 6000, 4000
TREES, DEPTH, PENALTY = 12, 3, 0.002


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the columns named in `STATISTICS`, each worked out on the whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words, chars = F.col("_words"), F.length(text)
    repeats = F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1))))
    columns = {
        "log_words": F.log1p(F.size(words)),
        "word_length": _share(chars, F.size(words)),
        "distinct_share": _share(F.size(F.array_distinct(words)), F.size(words)),
        "repeat_share": _share(repeats, F.size(words)),
        "upper_share": _share(count(r"[^\p{Lu}]+"), chars),
        "symbol_share": _share(count(r"[^*#%&$!|<>{}=_~^\\]+"), chars),
        "digit_share": _share(count("[^0-9]+"), chars),
        "stop_share": _share(count("[^.,;:?]+"), chars),
    }
    return docs.withColumn("_words", F.split(text, r"\s+")).withColumns({k: v.cast("double") for k, v in columns.items()}).drop("_words")


STATISTICS = ("log_words", "word_length", "distinct_share", "repeat_share", "upper_share", "symbol_share", "digit_share", "stop_share")


@dataclass(frozen=True)
class Rule:
    """All `limits` hold: (statistic, True for at most or False for above, value)."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [F.col(s) <= v if most else F.col(s) > v for s, most, v in self.limits])


def rules_of(tree: str) -> list[Rule]:
    """Every path from the root of a printed tree, whole or in part, as a rule."""
    found, path = [], []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line):
            path = [x for x in path if x[0] < len(m[1])] + [(len(m[1]), (STATISTICS[int(m[2])], m[3] == "<=", float(m[4])))]
            found.append(Rule(tuple(sorted(limit for _, limit in path))))
    return found


@dataclass(frozen=True)
class RuleEnsemble:
    bias: float
    weights: tuple[tuple[Rule, float], ...]

    def probability(self) -> Column:
        total = reduce(Column.__add__, [F.when(r.column(), w).otherwise(0.0) for r, w in self.weights], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learn from at most `GOOD_ROWS` + `BAD_ROWS` labelled documents, never from held-out ones.

    With labels of one kind only, or none, the ensemble has no rule and gives their share.
    """
    rows = stored(with_statistics(training_rows(docs, labels, "quality", {1: GOOD_ROWS, 0: BAD_ROWS})).select("label", *STATISTICS), "quality-statistics").coalesce(4)
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0, 1):
        return RuleEnsemble(6.0 if share != 0 else -6.0, ())
    known = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(rows).cache()
    forest = RandomForestClassifier(labelCol="label", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="0.6").fit(known)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in rules_of(tree.toDebugString)))
    marked = known.select("label", *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    marked = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="rules").transform(marked).select("label", "rules").cache()
    fit = LogisticRegression(labelCol="label", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(marked)
    known.unpersist()
    marked.unpersist()
    return RuleEnsemble(float(fit.intercept), tuple((r, float(w)) for r, w in zip(rules, fit.coefficients, strict=True) if w))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", name: str = "quality") -> DataFrame:
    """`docs` with a column `name`: the probability that the whole text is good.

    Null counts as empty; an empty text is scored by its statistics like any other. Repeated rows
    score alike. Only the text counts; the columns of `docs` come back as they were, but for one
    called `name`, which is replaced.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != name]).alias("row")
    scored = with_statistics(docs.select(others, F.col(text_col).alias("_text")), "_text").withColumn("_score", ensemble.probability())
    return scored.select("row.*", F.col("_score").alias(name))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether its label was held out of training."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, corpus_table(spark, folder, "labels")), name="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

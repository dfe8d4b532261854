"""K-means reaches a fixed point; the churn model beats chance on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnlend.operators import churn_model, segments
from churnlend.sources.tables import read_table


def test_kmeans_is_a_fixed_point(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    accounts = read_table(spark, base, "customer_churn_info")
    profiles = read_table(spark, base, "customer_info")
    rows = accounts.join(profiles.select(F.col("cif").alias("customer_id"), "age"), "customer_id")
    seg = segments.kmeans_segments(rows)
    points = segments.standardised(rows).join(seg, "customer_id").collect()
    k = 5
    assert {p["segment"] for p in points} == set(range(k))
    cents = []
    for j in range(k):
        mine = [p for p in points if p["segment"] == j]
        cents.append([sum(p[f] for p in mine) / len(mine) for f in segments.FEATURES])
    for p in points:
        d = [math.fsum((p[f] - c[i]) ** 2 for i, f in enumerate(segments.FEATURES)) for c in cents]
        best = min(range(k), key=lambda j: (d[j], j))
        assert d[p["segment"]] <= d[best] + 1e-9


def test_churn_model_quality(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    accounts = read_table(spark, base, "customer_churn_info")
    profiles = read_table(spark, base, "customer_info")
    model, train_rows, test_rows, auc = churn_model.train(accounts, profiles)
    assert train_rows > 0 and test_rows > 0
    assert auc >= 0.70
    scores = churn_model.score(model, accounts, profiles)
    assert scores.count() == accounts.count()
    assert scores.filter(F.col("churn_probability").isNull() | (F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def _auc(pairs):
    """Area under the ROC curve of (score, label) pairs, tied scores counting half."""
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    pairs = sorted(pairs)
    area, negatives_below, i = 0.0, 0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        p = sum(1 for _, y in pairs[i:j] if y == 1)
        n = (j - i) - p
        area += p * (negatives_below + n / 2)
        negatives_below += n
        i = j
    return area / (pos * neg)


def test_reported_auc_matches_the_stored_scores(spark, data_dir):
    from churnlend.plans import queries

    base = f"{data_dir}/sf0.01"
    report = queries.churn_model_train(spark, base).collect()[0]
    scores = queries.churn_model_scoring(spark, base)
    accounts = read_table(spark, base, "customer_churn_info")
    profiles = read_table(spark, base, "customer_info").select(F.col("cif").alias("customer_id"))
    test = (
        accounts.filter(F.col("churn").isin(0, 1) & (F.pmod("customer_id", F.lit(5)) == 0))
        .join(profiles, "customer_id")
        .join(scores, "customer_id")
        .select("churn_probability", "churn")
        .collect()
    )
    assert len(test) == report["test_rows"]
    assert abs(_auc([(r[0], r[1]) for r in test]) - report["test_auc"]) <= 0.005

"""Customer segments by k-means over standardised account and profile features.

Spark ML's k-means (k-means|| initialisation) runs from several seeds and the
lowest-cost model is kept. Its fit stops at a tolerance, so the assignment is
then refined with Lloyd steps written as DataFrame operations (assign to the
nearest of k centroids, recompute centroids) until no row changes segment:
the result is a k-means fixed point. Only the k centroids, k x features
numbers, ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlend.sources.snapshots import ensure_checkpoint_dir

FEATURES = ["credit_score", "balance", "estimated_salary", "tenure", "age"]


def standardised(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows with all features present, each scaled to mean 0 and population deviation 1."""
    complete = rows.filter(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features]))
    complete = complete.select("customer_id", *[F.col(f).cast("double").alias(f) for f in features])
    stats = complete.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    cols = []
    for f in features:
        sd = stats[f"s_{f}"] or 1.0
        cols.append(((F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(sd if sd > 0 else 1.0)).alias(f))
    return complete.select("customer_id", *cols)


def _nearest(centroids: list[list[float]], features: list[str]) -> F.Column:
    """Index of the nearest centroid, ties to the lower index."""
    dist = F.array(
        *[
            reduce(lambda a, b: a + b, [(F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)])
            for c in centroids
        ]
    )
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def _lloyd_step(points: DataFrame, centroids: list[list[float]], previous: list[list[float]] | None, features: list[str]):
    """One pass: assign to ``centroids``, and return (new centroids, rows whose segment changed).

    The assignment under ``previous`` is recomputed in the same projection, so
    no assignment is stored and no row is shuffled; only k partial means are.
    """
    seg = _nearest(centroids, features)
    moved = (seg != _nearest(previous, features)).cast("int") if previous else F.lit(1)
    rows = (
        points.select(seg.alias("segment"), moved.alias("_moved"), *features)
        .groupBy("segment")
        .agg(F.sum("_moved").alias("_moved"), F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f) for f in features])
        .collect()
    )
    by_seg = {r["segment"]: [r[f] for f in features] for r in rows}
    new = [by_seg.get(j, centroids[j]) for j in range(len(centroids))]
    return new, sum(r["_moved"] for r in rows)


def kmeans_segments(rows: DataFrame, k: int = 5, seeds: tuple[int, ...] = (1, 2)) -> DataFrame:
    """``customer_id, segment`` for every row with all features, at a k-means fixed point.

    Each refinement step assigns rows to the current centroids and recomputes
    the centroids; it stops when a step moves no row, so every row sits in the
    segment of its nearest centroid (the mean of its members).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.storagelevel import StorageLevel

    points = standardised(rows).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features").fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    previous = None
    centroids = best[1]
    while True:
        new_centroids, moved = _lloyd_step(points, centroids, previous, FEATURES)
        if previous is not None and moved == 0:
            break
        previous, centroids = centroids, new_centroids
    ensure_checkpoint_dir(rows.sparkSession)
    segments = points.select("customer_id", _nearest(centroids, FEATURES).alias("segment")).checkpoint()
    points.unpersist()
    return segments

"""A churn classifier trained on accounts and profiles with Spark ML.

Rows with a known churn flag and a profile are split by customer number
(``customer_id % 5 = 0`` held out). Missing numbers are imputed with the
training medians; categories are hashed to a fixed number of slots, however
many spellings and free texts there are, with one more for unseen or missing
values, so every account can be scored. The model is a gradient
boosted tree ensemble; quality is the area under the ROC curve on the
held-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["credit_score", "tenure", "balance", "products_number", "credit_card", "active_member", "estimated_salary", "age"]
CATEGORICAL = ["gender", "job", "marital", "education", "country"]
PROFILE = ["gender", "age", "job", "marital", "education", "country"]


CATEGORY_SLOTS = 127
"""Values that a categorical feature can take; free text and its spellings share them."""


def _category(column: str) -> F.Column:
    """The slot of a category, the same for spellings that differ by case or outer spaces."""
    text = F.lower(F.trim(F.col(column)))
    return F.when(text.isNotNull(), F.pmod(F.xxhash64(text), F.lit(CATEGORY_SLOTS)).cast("string"))


def model_rows(accounts: DataFrame, profiles: DataFrame, how: str = "inner") -> DataFrame:
    """Accounts with profile features, numbers as doubles and the label ``churn``."""
    joined = accounts.join(profiles.select(F.col("cif").alias("customer_id"), *PROFILE), "customer_id", how)
    return joined.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[_category(c).alias(c) for c in CATEGORICAL],
        "churn",
    )


def is_test(customer_id: str = "customer_id") -> F.Column:
    return F.pmod(F.col(customer_id), F.lit(5)) == 0


MIN_BINS = 32
"""Split candidates per continuous feature; raised to fit the largest category."""


def train(accounts: DataFrame, profiles: DataFrame, seed: int = 7):
    """Fit the pipeline on training rows; return (model, train_rows, test_rows, test_auc).

    The feature stages are fitted first, so the tree ensemble gets exactly as
    many bins as its largest categorical feature needs (plus the slot for
    unseen values), not a fixed large number that slows every boosting round.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
    from pyspark.storagelevel import StorageLevel

    rows = model_rows(accounts, profiles).filter(F.col("churn").isin(0, 1)).withColumn(
        "label", F.col("churn").cast("double")
    )
    train_rows = rows.filter(~is_test()).persist(StorageLevel.MEMORY_AND_DISK)
    test_rows = rows.filter(is_test())
    imputed = [f"{c}_f" for c in NUMERIC]
    indexed = [f"{c}_i" for c in CATEGORICAL]
    features = Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
            StringIndexer(
                inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"
            ),
            VectorAssembler(inputCols=imputed + indexed, outputCol="features", handleInvalid="keep"),
        ]
    ).fit(train_rows)
    largest_category = max(len(labels) for labels in features.stages[1].labelsArray) + 1
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=20, maxDepth=5,
        maxBins=max(MIN_BINS, largest_category), seed=seed,
    ).fit(features.transform(train_rows))
    model = PipelineModel(stages=[*features.stages, gbt])
    scored = model.transform(test_rows)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)
    counts = (train_rows.count(), test_rows.count())
    train_rows.unpersist()
    return model, counts[0], counts[1], auc


def _positive(v):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(v)[1]


def score(model, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Churn probability in [0, 1] for every account, with or without a profile."""
    rows = model_rows(accounts, profiles, how="left")
    return model.transform(rows).select(
        "customer_id", F.coalesce(_positive(F.col("probability")), F.lit(0.0)).alias("churn_probability")
    )

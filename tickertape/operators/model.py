"""Baseline classifier of next-day return direction from sentiment.

target = 1 when ret_1d > 0, else 0 (a flat return is 0). The model is a
one-feature logistic regression minimising the summed log loss plus w^2 / 2,
with an unpenalised intercept and an unscaled feature. MLlib's objective is
the mean log loss plus regParam / 2 * w^2, so regParam = 1 / n gives exactly
this objective. The fit runs on the (sentiment, target) counts as row
weights, which give the same objective over far fewer rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .ranking import running_totals

SPLIT_SEED = 42
TEST_SHARE = 0.3
_HASH_BUCKETS = 1_000_000


def direction_target(model_rows: DataFrame) -> DataFrame:
    """model rows with target = 1 when ret_1d > 0, else 0."""
    return model_rows.withColumn("target", F.when(F.col("ret_1d") > 0, 1).otherwise(0).cast("int"))


def train_test_split(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """rows plus split = 'train' or 'test'.

    Membership is a hash of the seed and the row's (article_id, ticker), so it
    is the same on every run and under any partitioning; the test share is
    test_share up to sampling noise. Not stratified.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("article_id"), F.col("ticker")), F.lit(_HASH_BUCKETS))
    is_test = bucket < F.lit(int(round(test_share * _HASH_BUCKETS)))
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


@dataclass(frozen=True)
class DirectionModel:
    coefficient: float
    intercept: float
    n_rows: int

    def probability(self, x):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.coefficient) * x + F.lit(self.intercept))))


def fit_direction_model(rows: DataFrame, l2: float = 1.0, tol: float = 1e-12, max_iter: int = 500) -> DirectionModel:
    """Fit target on sentiment over `rows` (each row counts once).

    The log loss depends on the rows only through how often each
    (sentiment, target) pair occurs, so the fit runs on that weighted table:
    exact, and as small as the number of distinct scores. It is checkpointed, so
    the passes of the fit do not count again.
    """
    grouped = rows.groupBy(
        F.col("sentiment").cast("double").alias("sentiment"), F.col("target").cast("double").alias("label")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    checkpoint_dir(rows.sparkSession)
    grouped = grouped.checkpoint()
    n = int(grouped.agg(F.sum("weight")).first()[0] or 0)
    if n == 0:
        return DirectionModel(float("nan"), float("nan"), 0)
    data = VectorAssembler(inputCols=["sentiment"], outputCol="features").transform(grouped)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=l2 / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, tol=tol, maxIter=max_iter, family="binomial",
    )
    fitted = lr.fit(data)
    return DirectionModel(float(fitted.coefficients[0]), float(fitted.intercept), n)


def model_row(spark, model: DirectionModel) -> DataFrame:
    return spark.createDataFrame(
        [(model.n_rows, model.coefficient, model.intercept)], "n_rows bigint, coefficient double, intercept double"
    )


def predict_direction(rows: DataFrame, model: DirectionModel) -> DataFrame:
    """rows with probability of an up move and prediction (1 when probability > 0.5)."""
    p = model.probability(F.col("sentiment"))
    return rows.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")
    )


def model_accuracy(predicted: DataFrame) -> DataFrame:
    """n and the share of rows whose prediction equals the target (NULL when empty)."""
    return predicted.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
    )


def model_auc(predicted: DataFrame, score_col: str = "probability") -> DataFrame:
    """Exact area under the ROC curve: the chance that a positive row scores
    higher than a negative one, ties counting half; NULL with one class.

    Rows are first reduced to one per distinct score; the number of negatives
    below each score comes from a distributed running sum, so no step gathers
    all scores in one task.
    """
    per_score = predicted.groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg")
    )
    running = running_totals(per_score, [], "score", value_col="neg")
    wins = running.select(
        "pos", "neg",
        (F.col("pos") * (F.col("_running") - F.col("neg")) + F.col("pos") * F.col("neg") * 0.5).alias("wins"),
    )
    totals = wins.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum("wins").alias("wins"),
    )
    return totals.select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def train_direction_model(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Split, fit on the training rows, evaluate on the test rows: one row with
    n_train, n_test, coefficient, intercept, accuracy and auc."""
    spark = rows.sparkSession
    needed = rows.select("article_id", "ticker", "sentiment", "ret_1d")
    split = train_test_split(direction_target(needed), test_share, seed).cache()
    try:
        train = split.where(F.col("split") == "train")
        test = split.where(F.col("split") == "test")
        model = fit_direction_model(train)
        predicted = predict_direction(test, model)
        acc = model_accuracy(predicted).first()
        auc = model_auc(predicted).first()
        n_test = acc["n"]
        return spark.createDataFrame(
            [(model.n_rows, n_test, model.coefficient, model.intercept, acc["accuracy"], auc["auc"])],
            "n_train bigint, n_test bigint, coefficient double, intercept double, accuracy double, auc double",
        )
    finally:
        split.unpersist()

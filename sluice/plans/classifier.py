"""Fraud-likelihood scores for calling numbers from their call behaviour.

Per-number features are aggregated from the call table in one grouped pass; the listed
fraud numbers (matched on the last 11 characters) are the positive labels. A logistic
regression from Spark ML is trained on a hash split of the numbers, so training and
scoring are distributed, and the held-out part measures how well the scores rank.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import ceil_seconds, number_section, number_tail
from sluice.operators.joins import small_side
from sluice.sources.sinks import materialize

FEATURES = ["log_out", "log_in", "log_callees", "answered_share", "short_share", "long_share",
            "mean_talk_s", "night_share", "callee_spread", "indexed"]


def number_features(calls: DataFrame, phone_index: DataFrame) -> DataFrame:
    """One row of behaviour features per non-NULL calling number."""
    s = ceil_seconds("answerdur")
    hour = F.pmod(F.floor(F.col("btime") / F.lit(3_600_000)), F.lit(24))
    out = calls.where(F.col("calling_number").isNotNull()).groupBy("calling_number").agg(
        F.count(F.lit(1)).alias("out_calls"),
        F.approx_count_distinct("called_number", 0.02).alias("callees"),
        F.avg((F.col("answerdur") > 0).cast("double")).alias("answered_share"),
        F.avg(F.when(F.col("answerdur").isNotNull(), (s <= 10).cast("double"))).alias("short_share"),
        F.avg(F.when(F.col("answerdur").isNotNull(), (s > 300).cast("double"))).alias("long_share"),
        F.avg(F.when(F.col("answerdur") > 0, s)).alias("mean_talk_s"),
        F.avg((hour < 6).cast("double")).alias("night_share"))
    incoming = (calls.where(F.col("called_number").isNotNull()).groupBy("called_number")
                .agg(F.count(F.lit(1)).alias("in_calls")))
    sections = small_side(phone_index.select(F.col("section").alias("_s")).where(F.col("_s").isNotNull()).distinct())
    f = (out.join(incoming, out["calling_number"] == incoming["called_number"], "left")
         .join(sections, number_section("calling_number") == F.col("_s"), "left"))
    return f.select(
        "calling_number", F.col("out_calls"), F.coalesce("in_calls", F.lit(0)).alias("in_calls"),
        F.log1p("out_calls").alias("log_out"), F.log1p(F.coalesce("in_calls", F.lit(0))).alias("log_in"),
        F.log1p("callees").alias("log_callees"), F.col("answered_share"),
        F.coalesce("short_share", F.lit(0.0)).alias("short_share"),
        F.coalesce("long_share", F.lit(0.0)).alias("long_share"),
        F.coalesce("mean_talk_s", F.lit(0.0)).alias("mean_talk_s"), F.col("night_share"),
        (F.col("callees") / F.col("out_calls")).alias("callee_spread"),
        F.col("_s").isNotNull().cast("double").alias("indexed"))


def labelled_features(calls: DataFrame, phone_index: DataFrame, fraud_numbers: DataFrame) -> DataFrame:
    """Features with ``label`` 1.0 for numbers whose last 11 characters are listed, and a split bucket."""
    listed = small_side(fraud_numbers.select(F.col("phonenum").alias("_p")).where(F.col("_p").isNotNull()).distinct())
    f = number_features(calls, phone_index)
    f = f.join(listed, number_tail("calling_number") == F.col("_p"), "left")
    return (f.withColumn("label", F.col("_p").isNotNull().cast("double")).drop("_p")
            .withColumn("bucket", F.pmod(F.xxhash64("calling_number"), F.lit(10))))


def train(features: DataFrame) -> PipelineModel:
    """Fit scaler and class-balanced logistic regression on the given labelled rows."""
    stats = features.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    pos = max(float(stats["pos"] or 0.0), 1.0)
    neg = max(float(stats["n"]) - pos, 1.0)
    weighted = features.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(neg / pos)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(weighted)


def held_out_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve of the model's scores on ``features``."""
    scored = model.transform(features)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def fraud_number_classifier(calls: DataFrame, phone_index: DataFrame, fraud_numbers: DataFrame,
                            test_buckets: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Fraud score for every calling number from a model trained on the other hash buckets.

    Returns ``calling_number, out_calls, in_calls, label, held_out, score`` where
    ``score`` is the model's probability of the listed class.
    """
    # The features aggregate the whole call table; they are computed once and reused by the
    # label counts, the scaler, the model fit and the scoring.
    data = materialize(labelled_features(calls, phone_index, fraud_numbers).fillna(0.0, subset=FEATURES),
                       "number-features")
    held = F.col("bucket").isin(*test_buckets)
    model = train(data.where(~held))
    scored = model.transform(data)
    return scored.select("calling_number", "out_calls", "in_calls", F.col("label").cast("int").alias("label"),
                         held.alias("held_out"),
                         vector_to_array("probability")[1].alias("score"))

"""Return-risk scoring with Spark ML.

A logistic regression predicts ``Is_Returned`` from delivery days and speed
class, shipping method, sales channel, category, discount and rating.  The
categorical features are indexed and one-hot encoded inside one Pipeline,
so training and scoring are distributed Spark jobs.  Lines are split into
training and held-out sets by a hash of ``Transaction_ID``, which is stable
across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("Delivery_Speed_Category", "Shipping_Method", "Sales_Channel", "Product_Category")
NUMERIC = ("Delivery_Days", "Has_Discount", "Discount_Percentage", "Customer_Rating")
LABEL = "Is_Returned"


def model_frame(lines: DataFrame, holdout_pct: int = 20) -> DataFrame:
    """Features, label and a stable train/held-out flag per line."""
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    categorical = [F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in CATEGORICAL]
    held = (F.pmod(F.xxhash64("Transaction_ID"), F.lit(100)) < holdout_pct).alias("held_out")
    return lines.select("Transaction_ID", *categorical, *numeric,
                        F.col(LABEL).cast("double").alias("label"), held)


def pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def train(frame: DataFrame) -> PipelineModel:
    return pipeline().fit(frame.filter(~F.col("held_out")))


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Per line: the return probability, the actual flag and whether it was held out."""
    out = model.transform(frame)
    return out.select("Transaction_ID", vector_to_array("probability")[1].alias("return_probability"),
                      F.col("label").cast("int").alias("Is_Returned"), "held_out")


def held_out_auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label")
    test = scored.filter("held_out").withColumn("label", F.col("Is_Returned").cast("double"))
    return ev.evaluate(test)

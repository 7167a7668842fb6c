"""Seizure risk model: logistic regression on min-max scaled borrower
features, predicting the seized label.

Training and scoring are Spark ML stages (vector assembly, min-max scaling,
logistic regression), so both run distributed.  Classes are very unbalanced,
so each row is weighted by the inverse frequency of its class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.measures import safe_divide
from cadastra.plans.borrowers import FEATURE_COLUMNS
from cadastra.session import materialize


def with_class_weights(df: DataFrame, label: str = "seized") -> DataFrame:
    """Add ``class_weight`` = n / (2 * n_class) per row."""
    n = df.select(F.count("*").cast("double")).scalar()
    pos = df.select(F.sum(F.col(label)).cast("double")).scalar()
    return df.withColumn("class_weight", F.when(F.col(label) == 1, n / (F.lit(2.0) * pos))
                                          .otherwise(n / (F.lit(2.0) * (n - pos))))


MISSING = [f"{c}_missing" for c in FEATURE_COLUMNS]


def training_rows(features: DataFrame) -> DataFrame:
    """Every row, features as doubles, with a 0/1 column that tells which are NULL."""
    return features.withColumn("seized", F.col("seized").cast("int")).withColumns(
        {c: F.col(c).cast("double") for c in FEATURE_COLUMNS}).withColumns(
        {m: F.col(c).isNull().cast("double") for c, m in zip(FEATURE_COLUMNS, MISSING)})


def fit_seizure_model(features: DataFrame, reg_param: float = 0.01,
                      max_iter: int = 100) -> PipelineModel:
    rows = with_class_weights(training_rows(features))
    filled = [f"{c}_filled" for c in FEATURE_COLUMNS]
    stages = [
        Imputer(inputCols=FEATURE_COLUMNS, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled + MISSING, outputCol="raw_features"),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="seized", weightCol="class_weight",
                           regParam=reg_param, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(rows)


def score_rows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every feature row with its seizure probability and predicted label."""
    scored = model.transform(training_rows(features))
    return scored.select(
        "seized", *FEATURE_COLUMNS,
        vector_to_array("probability")[1].alias("seizure_probability"),
        F.col("prediction").cast("int").alias("predicted"))


def seizure_risk_model(features: DataFrame) -> DataFrame:
    """Fit on all labelled feature rows and score every one of them."""
    return score_rows(fit_seizure_model(features), features)


def evaluate_seizure_model(people: DataFrame, seed: int = 1, held_out: float = 0.3) -> DataFrame:
    """Precision and recall of the classifier on people it hasn't seen.

    ``people`` are loan rows with totals.  A seeded hash orders the people; about the given share
    of them, one at least, is held out with all their rows.  Scaling, filling of missing
    values and the model are fitted on the others.  One row with the counts is returned."""
    place = F.xxhash64(F.lit(seed), "name", "id_no")
    rows = materialize(people.withColumns({"place": place, "raw_price_to_loan": safe_divide("price", "amount"),
                                           "annual_amount": safe_divide("amount", "years")}))
    ends = rows.agg(F.min("place"), F.max("place")).first()
    border = F.lit(-(1 << 63) + int(held_out * (1 << 64)))
    test = ((F.col("place") < border) | (F.col("place") == ends[0])) & (F.col("place") != ends[1])
    model = fit_seizure_model(rows.where(~test))
    scored = score_rows(model, rows.where(test)).select("seized", "predicted")
    seized, predicted = F.col("seized") == 1, F.col("predicted") == 1
    found = scored.agg(
        F.count("*").alias("test_rows"), F.count_if(seized & predicted).alias("true_positives"),
        F.count_if(~seized & predicted).alias("false_positives"), F.count_if(seized & ~predicted).alias("false_negatives"),
        F.count_if(~seized & ~predicted).alias("true_negatives"))
    trained = rows.where(~test).agg(F.count("*").alias("train_rows"), F.count_if(seized).alias("train_seized"))
    right = F.col("true_positives").cast("double")
    return trained.join(F.broadcast(found), F.lit(True)).select(
        "train_rows", "train_seized", "test_rows", "true_positives", "false_positives", "false_negatives", "true_negatives",
        safe_divide(right, F.col("true_positives") + F.col("false_positives")).alias("precision"),
        safe_divide(right, F.col("true_positives") + F.col("false_negatives")).alias("recall"))

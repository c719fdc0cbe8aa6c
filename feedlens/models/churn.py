"""Churn model: which users active in a week will be inactive in the following week.

Training examples are (user, week) pairs for complete weeks whose following
week is also complete; the label is 1 when the user has no row in the
following week.  A logistic regression (MLlib, trained on the cluster) uses
activity counts, profile and acquisition channel.  The most recent labelled
week is held out to measure the model; every user active in the last
complete week, whose future is still unknown, is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, monday_of
from feedlens.models.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, user_week_features
from feedlens.session import ensure_checkpointing


@dataclass
class ChurnModel:
    model: PipelineModel
    holdout_auc: float | None
    holdout_week: object


def labelled_weeks(features: DataFrame) -> DataFrame:
    """Attach ``churned``: 1.0 when the user has no activity in the next week."""
    active_next = features.select(
        "user_id", F.date_sub("event_week", 7).alias("event_week"), F.lit(0.0).alias("churned"))
    return (features.join(active_next, ["user_id", "event_week"], "left")
            .withColumn("churned", F.coalesce("churned", F.lit(1.0))))


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES])
    logs = VectorAssembler(inputCols=[f"log_{c}" for c in NUMERIC_FEATURES], outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True)
    assembler = VectorAssembler(
        inputCols=["numeric_scaled"] + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    model = LogisticRegression(labelCol="churned", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, logs, scaler, assembler, model])


def _with_logs(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in NUMERIC_FEATURES])


def train_churn_model(activity: DataFrame, as_of: DateLike) -> tuple[ChurnModel, DataFrame]:
    """Fit on labelled weeks before the last one, measure AUC on the last labelled week.

    With a single labelled week the model trains on it and has no AUC, as no
    week is left to measure it on.  Returns the model and the feature table of
    all complete weeks.
    """
    ensure_checkpointing(activity.sparkSession)
    last_week = monday_of(as_of)
    features = _with_logs(user_week_features(activity, as_of)).checkpoint()
    labelled = labelled_weeks(features).where(F.col("event_week") < F.date_sub(F.lit(last_week), 7))
    holdout_week = labelled.agg(F.max("event_week")).first()[0]
    if holdout_week is None:
        raise ValueError("churn model needs at least two complete weeks of activity")
    train = labelled.where(F.col("event_week") < F.lit(holdout_week))
    test = labelled.where(F.col("event_week") == F.lit(holdout_week))
    held_out = not train.isEmpty()
    model = _pipeline().fit(train if held_out else test)
    auc = None
    if held_out and test.select("churned").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="churned").evaluate(model.transform(test))
    return ChurnModel(model, auc, holdout_week), features


def churn_scores(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Churn probability of every user active in the last complete week before ``as_of``.

    Columns: user_id, event_week, churn_probability, predicted_churn, and the
    model's AUC on the held-out week (the same on every row).
    """
    fitted, features = train_churn_model(activity, as_of)
    latest = features.where(F.col("event_week") == F.date_sub(F.lit(monday_of(as_of)), 7))
    scored = fitted.model.transform(latest)
    return scored.select(
        "user_id", "event_week",
        vector_to_array("probability")[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        F.lit(fitted.holdout_auc).cast("double").alias("holdout_auc"))

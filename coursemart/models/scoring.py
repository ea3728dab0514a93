"""Shared model utilities: feature vectors, classifier training, and evaluation metrics."""

import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from coursemart.session import new_work_folder
from coursemart.sources.records import JsonRecordStore

log = logging.getLogger(__name__)

_REG_PARAM = 0.001


def new_model_folder(spark: SparkSession, model_name: str, work_dir: str | None) -> str:
    """Return a unique folder for a training run, so retraining never overwrites earlier models."""
    return (
        f"{work_dir}/{model_name}-{uuid.uuid4().hex}"
        if work_dir
        else new_work_folder(spark, model_name)
    )


def record_evaluation(
    spark: SparkSession, folder: str, metrics: Mapping[str, object]
) -> None:
    """Log a model's holdout metrics and save them as ``evaluation.json`` in its folder."""
    log.info("Evaluation of %s: %s", folder, metrics)
    JsonRecordStore(spark, folder).write("evaluation", dict(metrics))


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the Spark ML ``features`` vector column, filling nulls with zero."""
    values = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return array_to_vector(array(*values)).alias("features")


def train_classifier(
    train_data: DataFrame, outcome: str, folder: str
) -> LogisticRegressionModel:
    """Fit, save and reload a logistic regression of a boolean ``outcome`` on ``features``."""
    labelled_df = train_data.select(
        "features", col(outcome).cast("double").alias("label")
    )
    model = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4).fit(
        labelled_df
    )
    model.save(f"{folder}/model")
    return LogisticRegressionModel.load(f"{folder}/model")


def train_and_score(
    train_data: DataFrame, test_data: DataFrame, outcome: str, score: str, folder: str
) -> DataFrame:
    """Add the predicted probability of ``outcome`` to ``test_data`` and record the ROC AUC.

    If the training set is empty, every probability is 0.5.
    """
    if train_data.isEmpty():
        scored_df = test_data.withColumn(score, lit(0.5))
    else:
        predictions_df = train_classifier(train_data, outcome, folder).transform(
            test_data
        )
        scored_df = predictions_df.withColumn(score, vector_to_array("probability")[1])
    record_evaluation(
        scored_df.sparkSession,
        folder,
        {"roc_area": roc_area(scored_df, outcome, score)},
    )
    return scored_df


def roc_area(predictions: DataFrame, outcome: str, score: str) -> float | None:
    """Return the exact area under the ROC curve, or None if either class is missing."""
    labelled_df = predictions.select(
        score, col(outcome).cast("double").alias("label")
    ).dropna()
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score, numBins=0).evaluate(
        labelled_df
    )

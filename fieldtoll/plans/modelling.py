"""Train the loss and category imputation models, and apply them to later imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.distribution import spread
from fieldtoll.models.category_classifier import (
    predict_categories,
    train_category_classifier,
)
from fieldtoll.models.holdout import Evaluation
from fieldtoll.models.loss_estimator import estimate_losses, train_loss_estimator
from fieldtoll.sources.tables import read_table, replace_table


def train_loss_model(spark: SparkSession, table: str, model: str) -> Evaluation:
    """Train and save a model predicting monetary loss from physical damage; report test error."""
    return train_loss_estimator(spread(read_table(spark, table)), model)


def store_loss_estimates(
    spark: SparkSession, table: str, model: str, output: str
) -> DataFrame:
    """Write every record with the loss estimated by a saved model."""
    return replace_table(estimate_losses(read_table(spark, table), model), output)


def train_category_model(spark: SparkSession, table: str, model: str) -> Evaluation:
    """Train and save the disaster category classifier; report test accuracy."""
    return train_category_classifier(read_table(spark, table), model)


def store_category_proposals(
    spark: SparkSession, table: str, model: str, output: str
) -> DataFrame:
    """Write every record with the disaster category predicted by a saved model."""
    return replace_table(predict_categories(read_table(spark, table), model), output)

"""Queries for model training, evaluation and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.models import hazard_profiles
from fieldtoll.models.damage_curves import damage_curves
from fieldtoll.models.forecast import forecast_quarters
from fieldtoll.plans.modelling import train_category_model, train_loss_model
from fieldtoll.queries.dataset import Dataset


def estimate_missing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's loss from its physical damage."""
    dataset = Dataset(spark, data_dir)
    return train_loss_model(
        spark, dataset.path("disasters"), dataset.output("loss_model")
    ).rows


def fill_disaster_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's most likely disaster category."""
    dataset = Dataset(spark, data_dir)
    return train_category_model(
        spark, dataset.path("disasters"), dataset.output("category_model")
    ).rows


def fit_damage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit loss as a function of area for each commodity and disaster category."""
    return damage_curves(Dataset(spark, data_dir).records())


def cluster_hazard_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by their mix of disaster categories."""
    dataset = Dataset(spark, data_dir)
    return hazard_profiles.cluster_hazard_profiles(
        dataset.records(), dataset.output("mean_profiles")
    )


def forecast_quarterly_losses(
    spark: SparkSession, data_dir: str, first_year: int = 2023
) -> DataFrame:
    """Return two years of quarterly loss forecasts per province, alongside the actuals."""
    return forecast_quarters(Dataset(spark, data_dir).records(), first_year).rows

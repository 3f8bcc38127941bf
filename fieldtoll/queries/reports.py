"""Loss reports by location, time period and commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.analytics import estimates, totals, trends
from fieldtoll.queries.dataset import Dataset


def monthly_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly losses per province and disaster category."""
    return trends.compute_monthly_losses(Dataset(spark, data_dir).records())


def yearly_loss_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's yearly loss, year-over-year change and running total."""
    return trends.compute_yearly_change(Dataset(spark, data_dir).records())


def worst_hit_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five municipalities by loss for each province and year."""
    return totals.rank_municipalities_by_loss(Dataset(spark, data_dir).records())


def named_disaster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each named disaster's date range, geographic extent and loss."""
    return totals.summarize_named_disasters(Dataset(spark, data_dir).records())


def commodity_loss_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's share of losses per province."""
    return totals.compute_commodity_shares(Dataset(spark, data_dir).records())


def seasonal_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down losses by quarter for each province and disaster category."""
    return trends.compute_seasonal_profile(Dataset(spark, data_dir).records())


def loss_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the return period of each observed yearly loss per municipality."""
    return trends.compute_return_periods(Dataset(spark, data_dir).records())


def daily_open_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with an ongoing event per province and day."""
    return trends.count_daily_open_records(Dataset(spark, data_dir).records())


def loss_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent event periods into episodes."""
    return trends.loss_episodes(Dataset(spark, data_dir).records())


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay before reports are loaded, per province and year."""
    return trends.compute_reporting_delay(Dataset(spark, data_dir).records())


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of loss per record, by category and commodity."""
    return estimates.estimate_loss_quantiles(Dataset(spark, data_dir).records())


def approx_distinct_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct disasters and place-days in the records."""
    return estimates.estimate_distinct_counts(Dataset(spark, data_dir).records())

"""Dashboard queries: record listings, summaries and precomputed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.analytics import totals
from fieldtoll.operators.filters import LossFilter
from fieldtoll.operators.listings import LATEST_LIMIT_BOUNDS
from fieldtoll.plans import dashboard, refresh
from fieldtoll.queries.dataset import Dataset
from fieldtoll.schemas import PLACE_COLUMNS, REGISTRY_MEASURE_COLUMNS

RICE_LOSSES = LossFilter(
    commodity="rice", start_date="2014-09-20", end_date="2023-10-09"
)
ONE_TOWN_IN_ONE_QUARTER = LossFilter(municipality="tarsiwen", year=2022, quarter=4)
ONE_TYPHOON_SEASON = LossFilter(
    disaster_category="typhoon",
    year=2022,
    quarter=4,
    start_date="2022-10-05",
    end_date="2022-11-29",
)


def detail_records(
    spark: SparkSession, data_dir: str, filters: LossFilter = RICE_LOSSES
) -> DataFrame:
    """Return the latest matching records, enriched with registry measures."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.path("disasters")
    registry_path = dataset.path("farmer_registry")
    return dashboard.export_latest_records(
        spark, table_path, registry_path, dataset.output("list.json"), filters
    )


def detail_records_no_registry(
    spark: SparkSession, data_dir: str, filters: LossFilter = ONE_TOWN_IN_ONE_QUARTER
) -> DataFrame:
    """Return the detail listing at the maximum row limit, with no registry loaded."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.path("disasters")
    registry_path = dataset.output("registry")
    return dashboard.export_latest_records(
        spark,
        table_path,
        registry_path,
        dataset.output("list.json"),
        filters,
        limit=max(LATEST_LIMIT_BOUNDS),
    )


def top_loss_records(
    spark: SparkSession, data_dir: str, filters: LossFilter = ONE_TYPHOON_SEASON
) -> DataFrame:
    """Return the matching records with the highest losses, enriched with registry measures."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.path("disasters")
    registry_path = dataset.path("farmer_registry")
    return dashboard.export_costliest_records(
        spark, table_path, registry_path, dataset.output("list.json"), filters
    )


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and share of farmers affected for the top provinces and categories by loss."""
    dataset = Dataset(spark, data_dir)
    return dashboard.export_province_summary(
        spark,
        dataset.path("disasters"),
        dataset.path("farmer_registry"),
        dataset.output("summary.json"),
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw inputs and return the province summary."""
    dataset = Dataset(spark, data_dir)
    return refresh.full_refresh(
        spark,
        dataset.path("boundary_files"),
        dataset.path("loss_rows"),
        dataset.path("registry_workbooks"),
        dataset.output("store"),
        dataset.path("place_aliases"),
    )


def records_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each record's registry measures and share of farmers affected."""
    dataset = Dataset(spark, data_dir)
    enriched_df = dashboard.store_records_with_registry(
        spark,
        dataset.path("disasters"),
        dataset.path("farmer_registry"),
        dataset.output("related"),
    )
    return enriched_df.select(
        "record_id",
        *PLACE_COLUMNS,
        "farmers_affected",
        *REGISTRY_MEASURE_COLUMNS,
        "percentage_farmers_affected",
    )


def answer_map_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-place totals for each saved request."""
    dataset = Dataset(spark, data_dir)
    requests_path = dataset.path("dashboard_requests")
    table_path = dataset.path("disasters")
    return dashboard.answer_map_requests(spark, requests_path, table_path)


def answer_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching records for each saved request."""
    dataset = Dataset(spark, data_dir)
    requests_path = dataset.path("dashboard_requests")
    table_path = dataset.path("disasters")
    return dashboard.answer_detail_requests(spark, requests_path, table_path)


def get_loss_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return totals for every combination of the five filter dimensions."""
    dataset = Dataset(spark, data_dir)
    return dashboard.store_loss_cube(
        spark, dataset.path("disasters"), dataset.output("cube")
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each text filter."""
    return totals.get_filter_options(Dataset(spark, data_dir).records())

"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldtoll.core.columns import add_missing_columns
from fieldtoll.operators.sanitizer import SANITIZED_COLUMNS
from fieldtoll.plans.registry import PARTITION_COLUMN
from fieldtoll.queries.dataset import Dataset
from fieldtoll.schemas import LINEAGE_COLUMNS, RECORD_COLUMNS, REGISTRY_COLUMNS
from fieldtoll.sources.tables import read_table
from fieldtoll.streaming import loading, totals


def stream_import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record inbox into a new loss table and return its rows."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("losses")
    loading.stream_import_records(
        spark, dataset.path("record_files"), table_path
    ).awaitTermination()
    return read_table(spark, table_path).select(*LINEAGE_COLUMNS, *RECORD_COLUMNS)


def stream_sanitize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw rows to the loss table or quarantine and return each with its `destination`."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("losses")
    quarantine_path = dataset.output("quarantine")
    loading.stream_sanitize_reports(
        spark,
        dataset.path("loss_rows"),
        dataset.path("code_lookup"),
        table_path,
        quarantine_path,
        dataset.path("place_aliases"),
    ).awaitTermination()
    clean_df = read_table(spark, table_path).withColumns(
        {"destination": lit("clean"), "error_reason": lit("")}
    )
    rejected_df = read_table(spark, quarantine_path).withColumn(
        "destination", lit("quarantine")
    )
    return clean_df.unionByName(rejected_df, allowMissingColumns=True).select(
        col("row_no").alias("row_id"), "destination", *SANITIZED_COLUMNS
    )


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of the rejection reasons in the error inbox."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("reasons")
    totals.stream_quarantine_counts(
        spark, dataset.path("error_files"), table_path
    ).awaitTermination()
    return totals.read_reason_counts(spark, table_path)


def stream_registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the registry from provincial workbooks and return each row with its `file_id`."""
    dataset = Dataset(spark, data_dir)
    inbox_path = dataset.path("registry_workbooks")
    table_path = dataset.working_copy("farmer_registry", [PARTITION_COLUMN])
    loading.stream_registry_refresh(spark, inbox_path, table_path).awaitTermination()
    registry_df = add_missing_columns(read_table(spark, table_path), file_id="bigint")
    return registry_df.select(*REGISTRY_COLUMNS, "file_id")


def stream_boundary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals for the base map."""
    dataset = Dataset(spark, data_dir)
    source_path = dataset.path("disasters")
    boundaries_path = dataset.path("boundary_files")
    table_path = dataset.output("totals")
    totals.stream_boundary_totals(
        spark, source_path, boundaries_path, table_path
    ).awaitTermination()
    return read_table(spark, table_path).drop("shard")


def stream_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of loss records and return the result."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("distinct")
    loading.stream_new_records(
        spark, dataset.path("disasters"), table_path
    ).awaitTermination()
    return read_table(spark, table_path).select(*RECORD_COLUMNS)


def stream_weekly_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running weekly totals per province."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("weeks")
    totals.stream_weekly_losses(
        spark, dataset.path("disasters"), table_path
    ).awaitTermination()
    return read_table(spark, table_path).drop("shard")


def stream_farmer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places and disasters that triggered an alert, with their final totals."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("alerted")
    totals.stream_farmer_alerts(
        spark,
        dataset.path("disasters"),
        dataset.path("farmer_registry"),
        table_path,
        dataset.output("alerts"),
    ).awaitTermination()
    return read_table(spark, table_path).drop("shard")

"""Queries that ingest the three inboxes into the loss, quarantine and registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from fieldtoll.core.columns import add_missing_columns
from fieldtoll.operators import record_files
from fieldtoll.operators.quarantine import (
    check_error_files,
    parse_quarantine_rows,
    ranked_reasons,
    rule_counts,
)
from fieldtoll.operators.registry import check_registry_files
from fieldtoll.plans import importing, quarantine, registry, retraction, update
from fieldtoll.queries.dataset import Dataset
from fieldtoll.schemas import (
    GRAND_TOTAL,
    LINEAGE_COLUMNS,
    PLACE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    REGISTRY_COLUMNS,
    START_DATE,
)
from fieldtoll.sources.csv_files import parse_csv_files
from fieldtoll.sources.tables import read_table


def import_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict import of the record inbox and return the loss table."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy("disasters")
    importing.import_records(spark, dataset.path("record_files"), table_path)
    return _read_records_with_lineage(spark, table_path).select(
        *LINEAGE_COLUMNS, *RECORD_COLUMNS
    )


def import_records_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the loss table from the record inbox and return the imported rows."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy("disasters")
    importing.import_records(
        spark, dataset.path("record_files"), table_path, "overwrite"
    )
    return (
        _read_records_with_lineage(spark, table_path)
        .filter(isnotnull("file_id"))
        .select(*LINEAGE_COLUMNS, *RECORD_COLUMNS)
    )


def import_records_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended by a lenient import, with the two extra columns offices send."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy("disasters")
    importing.import_records_lenient(spark, dataset.path("record_files"), table_path)
    extra_columns = {"crop_stage": "string", "field_office": "string"}
    appended_df = add_missing_columns(
        _read_records_with_lineage(spark, table_path), **extra_columns
    ).filter(isnotnull("file_id"))
    return appended_df.select(*LINEAGE_COLUMNS, *RECORD_COLUMNS, *extra_columns)


def merge_revised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record inbox into the loss table and return each row with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("disasters")
    importing.replace_loss_table(dataset.records(), table_path)
    importing.merge_records(spark, dataset.path("record_files"), table_path)
    replaced_count = col("replaced_records")
    outcome = (
        when(replaced_count > 0, "updated")
        .when(replaced_count == 0, "inserted")
        .otherwise("kept")
    )
    return add_missing_columns(
        _read_records_with_lineage(spark, table_path), replaced_records="bigint"
    ).select(
        *LINEAGE_COLUMNS,
        outcome.alias("outcome"),
        coalesce(replaced_count, lit(0)).alias("replaced_records"),
        *RECORD_COLUMNS,
    )


def audit_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the record inbox and return the stored row count for each loaded file."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("disasters")
    importing.replace_loss_table(dataset.records(), table_path)
    importing.merge_records(spark, dataset.path("record_files"), table_path)
    return retraction.audit_imports(spark, table_path, dataset.output("audit"))


def retract_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the record inbox, retract duplicate files and return the loss table."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("disasters")
    importing.replace_loss_table(dataset.records(), table_path)
    importing.import_records(spark, dataset.path("record_files"), table_path)
    retraction.retract_repeated_files(spark, table_path)
    return _read_records_with_lineage(spark, table_path).select(
        *LINEAGE_COLUMNS, *RECORD_COLUMNS
    )


def import_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record file's strict validation status and any rejection reason."""
    files_df = parse_csv_files(Dataset(spark, data_dir).inbox("record_files"))
    checked_df = record_files.check_files(
        files_df, record_files.STRICT_REQUIRED_COLUMNS, RECORD_COLUMNS
    )
    return record_files.get_file_statuses(checked_df).drop("read_error")


def inbox_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift in the record inbox: each column's first appearance and completeness."""
    return record_files.profile_schema_drift(
        parse_csv_files(Dataset(spark, data_dir).inbox("record_files"))
    )


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the error inbox and return the quarantine table."""
    return read_table(spark, _prepare_quarantine_table(spark, Dataset(spark, data_dir)))


def error_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rejection reasons in the error inbox by frequency."""
    return ranked_reasons(_read_rejected_rows(spark, data_dir))


def error_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rejected row counts and losses by validation rule and province."""
    return rule_counts(_read_rejected_rows(spark, data_dir))


def release_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release and return the quarantined rows whose place can now be resolved."""
    dataset = Dataset(spark, data_dir)
    release_result = quarantine.release_quarantined_rows(
        spark,
        _prepare_quarantine_table(spark, dataset),
        dataset.path("code_lookup"),
        dataset.output("released"),
        dataset.path("place_aliases"),
    )
    return release_result.rows.select(
        *LINEAGE_COLUMNS, *PLACE_COLUMNS, "psgc_code", START_DATE, GRAND_TOTAL
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the provincial workbooks to the registry and return the result."""
    return _load_and_read_registry(spark, data_dir, "registry_workbooks", "append")


def reset_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the registry from the provincial workbooks and return the result."""
    return _load_and_read_registry(spark, data_dir, "registry_workbooks", "overwrite")


def replace_registry_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each province's partition with its latest sheet and return the registry."""
    return _load_and_read_registry(
        spark, data_dir, "registry_sheets", "dynamic_overwrite"
    )


def registry_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registry workbook's province, validation status and loadable row count."""
    checked_df = check_registry_files(
        Dataset(spark, data_dir).inbox("registry_workbooks")
    )
    return checked_df.select(
        "file_id", "file_name", "province", "status", "rows_loaded"
    )


def update_from_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a routine update from all three inboxes and return the changes per province."""
    dataset = Dataset(spark, data_dir)
    return update.update_from_inboxes(
        spark,
        registry_inbox=dataset.path("registry_workbooks"),
        error_inbox=dataset.path("error_files"),
        record_inbox=dataset.path("record_files"),
        registry=dataset.working_copy("farmer_registry", [registry.PARTITION_COLUMN]),
        quarantine=dataset.output("quarantine"),
        table=dataset.working_copy("disasters"),
        boundaries=dataset.path("boundary_files"),
        base_map=dataset.output("base.geojson"),
        reports=dataset.output("updates"),
    ).provinces


def _read_records_with_lineage(spark: SparkSession, table: str) -> DataFrame:
    """Read the loss table with all record and lineage columns. `row_no` defaults to `record_id`."""
    records_df = add_missing_columns(
        read_table(spark, table), file_id="bigint", row_no="bigint", **RECORD_TYPES
    )
    return records_df.withColumn("row_no", coalesce("row_no", "record_id"))


def _read_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_quarantine_rows(
        check_error_files(Dataset(spark, data_dir).inbox("error_files"))
    )


def _prepare_quarantine_table(spark: SparkSession, data: Dataset) -> str:
    quarantine.load_quarantine(
        spark, data.path("error_files"), data.output("quarantine")
    )
    return data.output("quarantine")


def _load_and_read_registry(
    spark: SparkSession, data_dir: str, inbox: str, mode: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    table_path = dataset.working_copy("farmer_registry", [registry.PARTITION_COLUMN])
    registry.load_registry(spark, dataset.path(inbox), table_path, mode)
    return read_table(spark, table_path).select(*REGISTRY_COLUMNS)

"""Reconcile a loss table with its ledger, and retract files that should not have been loaded.

A retraction moves a file's rows to the table `<table>_retracted` and rewrites only the affected
year partitions. The file stays marked as consumed, so it is not reloaded even if it is still in its
inbox. An interrupted retraction is completed by the next one, whichever files that run targets.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.reporting import log_findings
from fieldtoll.core.workspace import materialize
from fieldtoll.operators.provenance import (
    FAILURE_FINDINGS,
    reconcile_file_counts,
    find_duplicate_files,
)
from fieldtoll.schemas import LINEAGE_COLUMNS
from fieldtoll.sources.ledger import RETRACTED, Ledger
from fieldtoll.sources.tables import (
    append_table,
    resolve_table_format,
    read_table,
    read_table_if_exists,
    delete_rows,
    replace_table,
    restore_partitions,
)

log = logging.getLogger(__name__)

# A merge discards the reports it replaces, so retracting its files would leave neither version.
_IS_REVERSIBLE = "mode IS NOT NULL AND mode != 'merge'"


def audit_imports(
    spark: SparkSession, table: str, output: str, table_format: str | None = None
) -> DataFrame:
    """Write each imported file's loaded row count alongside its current row count in the table."""
    reconciliation = reconcile_file_counts(
        read_table(spark, table, table_format), Ledger(spark, table).loads()
    )
    stored = replace_table(reconciliation, output, table_format=table_format)
    mismatches = stored.filter(col("finding").isin(*FAILURE_FINDINGS))
    log_findings(
        log, "Files with rows that the ledger does not account for", mismatches
    )
    return stored


def retract_file(
    spark: SparkSession, table: str, file_id: int, table_format: str | None = None
) -> DataFrame:
    """Retract the rows imported from the file with the given `file_id`."""
    files = spark.range(1).select(lit(file_id).cast("bigint").alias("file_id"))
    return retract_files(files, table, table_format)


def retract_repeated_files(
    spark: SparkSession, table: str, table_format: str | None = None
) -> DataFrame:
    """Retract every imported file whose rows exactly duplicate those of an earlier file.

    Duplicates occur when an office resends a file, or when an inbox is copied or restored.
    Duplicate rows within a file, or across files that otherwise differ, are kept.
    """
    restore_partitions(spark, table)
    ledger = Ledger(spark, table)
    active_loads = ledger.loads().filter(f"{_IS_REVERSIBLE} AND NOT retracted")
    candidates = active_loads.join(ledger.begun(RETRACTED), "file_id", "left_anti")
    duplicates = find_duplicate_files(
        read_table(spark, table, table_format), candidates
    )
    return retract_files(duplicates, table, table_format)


def retract_files(
    files: DataFrame, table: str, table_format: str | None = None
) -> DataFrame:
    """Retract files by `file_id`, and return the name and `rows_loaded` of each.

    Already retracted files are skipped. Raises `ValueError` without retracting anything if any
    file was merged or never loaded.
    """
    spark = files.sparkSession
    fmt = resolve_table_format(spark, table, table_format)
    restore_partitions(spark, table)
    ledger = Ledger(spark, table, fmt)
    stored = read_table(spark, table, fmt)
    pending = _get_pending_retractions(files, ledger)
    file_statuses = pending.selectExpr(
        "file_id",
        "file_name",
        f"'{RETRACTED}' AS status",
        "string(NULL) AS missing_columns",
        "0L AS rows_loaded",
    )
    with ledger.run(file_statuses, "retract") as report:
        if report.processed:
            # Save the high-water mark in the ledger so retracted record ids are never reused.
            ledger.highest_record_id(stored)
            file_ids = pending.select("file_id")
            _archive_retracted_rows(
                stored.join(prepare_lookup_side(file_ids), "file_id", "left_semi"),
                table,
                fmt,
            )
            delete_rows(file_ids, table, fmt)
    return pending


def _get_pending_retractions(files: DataFrame, ledger: Ledger) -> DataFrame:
    file_ids = files.select("file_id").union(ledger.begun(RETRACTED)).distinct()
    loads = materialize(file_ids.join(ledger.loads(), "file_id", "left"))
    if irreversible := loads.filter(f"NOT ({_IS_REVERSIBLE})").first():
        reason = "was merged" if irreversible["mode"] else "was never loaded"
        raise ValueError(
            f"File {irreversible['file_id']} {reason}, and cannot be taken back."
        )
    return loads.filter("NOT retracted").select("file_id", "file_name", "rows_loaded")


def _archive_retracted_rows(rows: DataFrame, table: str, table_format: str) -> None:
    """Append rows to `<table>_retracted`, skipping any already archived by an interrupted run."""
    path = f"{table.rstrip('/')}_retracted"
    if (
        archived := read_table_if_exists(rows.sparkSession, path, table_format)
    ) is not None:
        rows = rows.join(archived, list(LINEAGE_COLUMNS), "left_anti")
    append_table(rows, path, table_format=table_format)

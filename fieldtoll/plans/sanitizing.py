"""Split manually maintained loss sheets into clean records and rejects with error reasons."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.distribution import repartition_evenly, prepare_lookup_side, spread
from fieldtoll.core.reporting import log_findings
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.text import literal_array
from fieldtoll.operators.sanitizer import (
    HAS_CELLS,
    IS_CLEAN,
    IS_REJECTED,
    SANITIZED_COLUMNS,
    outcome_counts,
    sanitize,
    without_absent_measures,
)
from fieldtoll.schemas import (
    LOSS_SHEET_HEADER_ROW,
    LOSS_SHEET_HEADERS,
    LOSS_SHEET_NAME,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    LOSS_SHEET_COLUMNS,
)
from fieldtoll.sources.exports import write_csv
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.lookups import read_aliases, read_code_lookup_if_usable
from fieldtoll.sources.tables import read_table, replace_table
from fieldtoll.sources.workbooks import SheetSpec, stream_workbooks

log = logging.getLogger(__name__)

CLEAN_FOLDER = "clean"
REJECTS_FOLDER = "rejects"


@dataclass(frozen=True)
class WorkbookLayout:
    """Sheet and header settings for loss workbooks. Defaults match the field offices' template.

    `headers` maps each header to one of `LOSS_SHEET_COLUMNS`; several may map to the same column.
    """

    sheet_name: str = LOSS_SHEET_NAME
    header_row: int = LOSS_SHEET_HEADER_ROW
    headers: Mapping[str, str] | None = None

    def sheet(self) -> SheetSpec:
        headers = dict(
            self.headers
            or {header: column for column, header in LOSS_SHEET_HEADERS.items()}
        )
        return SheetSpec(
            LOSS_SHEET_COLUMNS,
            headers,
            self.sheet_name,
            self.header_row,
            "date_range_str",
        )


DEFAULT_WORKBOOK_LAYOUT = WorkbookLayout()


@dataclass(frozen=True)
class SanitizeReport:
    """All sanitized rows, with counts by outcome. Year counts cover clean rows only."""

    rows: DataFrame
    loaded_rows: int
    clean_rows: int
    rejected_rows: int
    same_year_rows: int
    spanning_rows: int


def check_workbook_layouts(
    spark: SparkSession,
    inbox: str,
    output: str,
    layout: WorkbookLayout = DEFAULT_WORKBOOK_LAYOUT,
) -> DataFrame:
    """Write a layout validation result for each workbook, so problems can be fixed before loading.

    `status` is the first match among `unreadable`, `no_sheet`, `empty`, `incomplete` and `ok`.
    If the sheet exists, the result includes its `missing_cells`, `extra_headers` and row count.
    """
    sheet = layout.sheet()
    mapped_columns = literal_array(sheet.headers.values())
    status_expr = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN row_count = 0 THEN 'empty'
        WHEN size(missing_cells) > 0 THEN 'incomplete'
        ELSE 'ok' END"""
    findings = (
        stream_workbooks(_read_workbook_files(spark, inbox), sheet)
        .filter("source_row_number IS NULL")
        .selectExpr(
            "*",
            f"array_sort(array_intersect(absent, {mapped_columns})) AS missing_cells",
        )
        .selectExpr(
            "file_id",
            "file_name",
            f"{status_expr} AS status",
            "missing_cells",
            "extra_headers",
            "if(problem IS NULL, row_count, 0) AS row_count",
        )
    )
    return replace_table(findings, output)


def read_loss_workbooks(
    spark: SparkSession, inbox: str, layout: WorkbookLayout = DEFAULT_WORKBOOK_LAYOUT
) -> DataFrame:
    """Read all workbooks' raw rows, with `file_id`, row number and missing columns (`absent`).

    Workbooks that are fully or partly unreadable, or lack the sheet, are logged and skipped.
    """
    parsed = materialize(
        stream_workbooks(_read_workbook_files(spark, inbox), layout.sheet())
    )
    skipped = parsed.filter("problem IN ('unreadable', 'no_sheet')")
    log_findings(log, "Skipped workbooks", skipped.select("file_name", "problem"))
    rows = parsed.filter("source_row_number IS NOT NULL")
    if not (
        partially_read := skipped.filter("row_count > 0").select("file_id")
    ).isEmpty():
        rows = rows.join(prepare_lookup_side(partially_read), "file_id", "left_anti")
    return rows.select(
        "file_id", "absent", "source_row_number", "native_date", *LOSS_SHEET_COLUMNS
    )


def _read_workbook_files(spark: SparkSession, inbox: str) -> DataFrame:
    return read_inbox(spark, inbox).drop("arrived_at")


def sanitize_and_materialize(
    rows: DataFrame,
    lookup: DataFrame | None,
    aliases: DataFrame,
    id_columns: Sequence[str],
) -> DataFrame:
    """Sanitize `rows`, keeping `id_columns`, and materialize them for reuse by several outputs."""
    from_workbooks = "absent" in rows.columns
    sanitized = sanitize(
        repartition_evenly(rows) if from_workbooks else spread(rows), lookup, aliases
    )
    if not from_workbooks:
        return materialize(sanitized.select(*id_columns, *SANITIZED_COLUMNS))
    materialized = materialize(
        sanitized.select(*id_columns, "absent", *SANITIZED_COLUMNS)
    )
    return without_absent_measures(materialized).drop("absent")


def sanitize_workbooks(
    spark: SparkSession,
    inbox: str,
    lookup: str | None,
    output: str,
    layout: WorkbookLayout = DEFAULT_WORKBOOK_LAYOUT,
    aliases: str | None = None,
) -> SanitizeReport:
    """Sanitize a folder of XLSX workbooks into CSV files in `output/clean` and `output/rejects`."""
    rows = read_loss_workbooks(spark, inbox, layout)
    lookup_df = read_code_lookup_if_usable(spark, lookup)
    aliases_df = read_aliases(spark, aliases)
    return _write_clean_and_rejects(
        sanitize_and_materialize(rows, lookup_df, aliases_df, ["file_id"]), output
    )


def sanitize_table(
    spark: SparkSession,
    table: str,
    lookup: str | None,
    output: str,
    aliases: str | None = None,
) -> SanitizeReport:
    """Sanitize a table of raw sheet rows into CSV files in `output/clean` and `output/rejects`."""
    rows = read_table(spark, table).filter(HAS_CELLS)
    lookup_df = read_code_lookup_if_usable(spark, lookup)
    aliases_df = read_aliases(spark, aliases)
    return _write_clean_and_rejects(
        sanitize_and_materialize(rows, lookup_df, aliases_df, ["row_id"]), output
    )


def _write_clean_and_rejects(rows: DataFrame, output: str) -> SanitizeReport:
    write_csv(rows.filter(IS_CLEAN).select(*RECORD_COLUMNS), f"{output}/{CLEAN_FOLDER}")
    write_csv(
        rows.filter(IS_REJECTED).select(*REJECT_COLUMNS), f"{output}/{REJECTS_FOLDER}"
    )
    counts = rows.agg(*outcome_counts()).first().asDict()
    log.info("Sanitized into %s: %s", output, counts)
    return SanitizeReport(rows, **counts)

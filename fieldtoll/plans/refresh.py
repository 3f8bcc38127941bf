"""Run the end-to-end pipeline from raw inputs to stored tables, base map and summary."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.columns import derive
from fieldtoll.core.storage import StoragePath, fingerprint, is_present
from fieldtoll.core.workspace import cached
from fieldtoll.errors import ReconciliationError
from fieldtoll.operators.quarantine import to_quarantine_schema
from fieldtoll.operators.registry import (
    check_registry_files,
    filter_registry_snapshots,
    extract_registry_rows,
)
from fieldtoll.operators.sanitizer import (
    HAS_CELLS,
    IS_CLEAN,
    IS_REJECTED,
    with_sheet_origin,
)
from fieldtoll.plans.dashboard import export_province_summary
from fieldtoll.plans.importing import replace_loss_table, add_audit_columns
from fieldtoll.plans.maps import build_code_lookup, export_base_map
from fieldtoll.plans.registry import PARTITION_COLUMN
from fieldtoll.plans.sanitizing import (
    WorkbookLayout,
    read_loss_workbooks,
    sanitize_and_materialize,
)
from fieldtoll.schemas import LOSS_SHEET_HEADER_ROW, LINEAGE_COLUMNS, RECORD_COLUMNS
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.ledger import warn_failed_files
from fieldtoll.sources.lookups import read_aliases, read_code_lookup
from fieldtoll.sources.tables import resolve_table_format, read_table, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshPaths:
    """Output paths for the tables and exports of a refresh, all under `root`."""

    root: str
    table_format: str | None = None

    @property
    def lookup(self) -> str:
        return f"{self.root}/code_lookup"

    @property
    def losses(self) -> str:
        return f"{self.root}/losses"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    @property
    def base_map(self) -> str:
        return f"{self.root}/base_map.geojson"

    @property
    def summary(self) -> str:
        return f"{self.root}/province_summary.json"


def full_refresh(
    spark: SparkSession,
    boundaries: str,
    raw_rows: str,
    registry_inbox: str,
    output: str,
    aliases: str | None = None,
    sheet_name: str | None = None,
    header_row: int = LOSS_SHEET_HEADER_ROW,
    headers: Mapping[str, str] | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Rebuild all `RefreshPaths` outputs under `output` from the raw inputs and return the summary.

    `raw_rows` is a table of sheet rows or, if `sheet_name` is set, an inbox of loss workbooks with
    the corresponding `WorkbookLayout`.
    Each stage fully overwrites its outputs, then records a fingerprint of its inputs. Later runs
    skip stages whose inputs are unchanged, so an interrupted run resumes where it left off.
    """
    fmt = resolve_table_format(spark, RefreshPaths(output).losses, table_format)
    store = RefreshPaths(output, fmt)
    layout = WorkbookLayout(sheet_name, header_row, headers) if sheet_name else None

    def run_stage(
        name: str, inputs: list[str | None], outputs: list[str], stage_fn: Callable
    ) -> None:
        marker = StoragePath(spark, output) / "_progress" / name
        input_state = f"{fingerprint(spark, *filter(None, inputs))} {layout}"
        outputs_exist = marker.exists() and all(
            is_present(spark, path) for path in outputs
        )
        if outputs_exist and marker.read_text() == input_state:
            log.info("Stage %s is up to date.", name)
            return
        marker.write_text("running")
        stage_fn()
        marker.write_text(input_state)

    run_stage(
        "lookup",
        [boundaries],
        [store.lookup],
        lambda: build_code_lookup(spark, boundaries, store.lookup),
    )
    run_stage(
        "records",
        [raw_rows, store.lookup, aliases],
        [store.losses, store.quarantine],
        lambda: _write_records(_read_raw_rows(spark, raw_rows, layout), aliases, store),
    )
    run_stage(
        "registry",
        [registry_inbox],
        [store.registry],
        lambda: _write_registry(spark, registry_inbox, store),
    )
    run_stage(
        "base_map",
        [store.losses, boundaries],
        [store.base_map],
        lambda: export_base_map(
            spark, store.losses, boundaries, store.base_map, table_format=fmt
        ),
    )
    return export_province_summary(
        spark, store.losses, store.registry, store.summary, fmt
    )


def _read_raw_rows(
    spark: SparkSession, path: str, layout: WorkbookLayout | None
) -> DataFrame:
    if layout:
        return derive(
            read_loss_workbooks(spark, path, layout), {"row_no": "source_row_number"}
        )
    return with_sheet_origin(read_table(spark, path).filter(HAS_CELLS))


def _write_records(rows: DataFrame, aliases: str | None, store: RefreshPaths) -> None:
    spark = rows.sparkSession
    lookup_df = read_code_lookup(spark, store.lookup)
    aliases_df = read_aliases(spark, aliases)
    sanitized = sanitize_and_materialize(rows, lookup_df, aliases_df, LINEAGE_COLUMNS)
    clean = sanitized.filter(IS_CLEAN).select(*LINEAGE_COLUMNS, *RECORD_COLUMNS)
    losses = replace_loss_table(
        add_audit_columns(clean), store.losses, table_format=store.table_format
    )
    quarantined = to_quarantine_schema(sanitized.filter(IS_REJECTED))
    rejects = replace_table(
        quarantined, store.quarantine, table_format=store.table_format
    )
    read_count = rows.count()
    written_count = (
        losses.select(*LINEAGE_COLUMNS).union(rejects.select(*LINEAGE_COLUMNS)).count()
    )
    if read_count != written_count:
        raise ReconciliationError(
            f"Read {read_count} rows, but stored {written_count} clean and rejected."
        )


def _write_registry(spark: SparkSession, inbox: str, store: RefreshPaths) -> None:
    with cached(check_registry_files(read_inbox(spark, inbox))) as checked_files:
        rows = extract_registry_rows(filter_registry_snapshots(checked_files))
        replace_table(
            rows, store.registry, [PARTITION_COLUMN], table_format=store.table_format
        )
        warn_failed_files(checked_files)

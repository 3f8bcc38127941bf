"""Load an inbox of CSV files into the loss table.

Every file is validated before the table is modified, and the table's ledger prevents duplicate
loads, even after an interrupted run. Dates are parsed as `yyyy-MM-dd`. For spreadsheet exports
that use another format, `date_format` adds a Spark pattern such as `M/d/yyyy`.
If `processed` is set, consumed files are archived to that folder after loading.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, year

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.storage import is_present
from fieldtoll.core.workspace import materialize
from fieldtoll.operators.record_files import (
    LENIENT_REQUIRED_COLUMNS,
    LENIENT_SUFFIXES,
    STRICT_REQUIRED_COLUMNS,
    STRICT_SUFFIXES,
    all_headers,
    check_files,
    column_names,
    first_header,
    parse_records,
    get_file_statuses,
    with_lenient_defaults,
)
from fieldtoll.operators.upkeep import (
    get_latest_versions,
    upsert_versions,
    with_replaced_counts,
)
from fieldtoll.schemas import METADATA_COLUMNS, RECORD_COLUMNS, START_DATE, START_YEAR
from fieldtoll.sources.archive import draining
from fieldtoll.sources.csv_files import parse_csv_files
from fieldtoll.sources.ledger import Ledger, LoadReport
from fieldtoll.sources.tables import (
    append_table,
    resolve_table_format,
    partition_columns,
    read_table,
    read_table_if_exists,
    replace_partitions,
    replace_table,
    restore_partitions,
    get_table_schema,
    with_search_keys,
)

log = logging.getLogger(__name__)

MODES = ("append", "overwrite")


@dataclass(frozen=True)
class MergeReport:
    """File load statuses and the counts of unchanged, updated and inserted rows for a merge."""

    load: LoadReport
    kept: int
    updated: int
    inserted: int


def import_records(
    spark: SparkSession,
    inbox: str,
    table: str,
    mode: str = "append",
    date_format: str | None = None,
    processed: str | None = None,
    table_format: str | None = None,
) -> LoadReport:
    """Import new `*.csv` files whose columns exactly match the table's, in any order.

    A table extended by a lenient import also accepts files with only the 19 record columns.
    `append` creates a missing table with those columns. `overwrite` replaces both data and schema:
    the first valid file defines the columns, and if there is none the table is unchanged. Files
    skipped by an earlier overwrite never define the schema, so reruns are idempotent.
    """
    with draining(spark, inbox, table, processed) as files:
        return import_files(files, table, mode, date_format, table_format)


def import_files(
    files: DataFrame,
    table: str,
    mode: str = "append",
    date_format: str | None = None,
    table_format: str | None = None,
) -> LoadReport:
    """Import a DataFrame of files, such as a streaming micro-batch. See `import_records`."""
    spark = files.sparkSession
    resolved_format = resolve_table_format(spark, table, table_format)
    ledger = Ledger(spark, table, resolved_format)
    headers = _accepted_headers(spark, table, resolved_format)
    parsed_files = parse_csv_files(ledger.unconsumed(files), STRICT_SUFFIXES)
    if _is_overwrite(mode):
        header = first_header(
            ledger.new_to(mode, check_files(parsed_files, STRICT_REQUIRED_COLUMNS))
        )
        headers = [header or headers[0]]
    checked_files = check_files(parsed_files, STRICT_REQUIRED_COLUMNS, *headers)
    columns = column_names(headers[0])
    records = parse_records(checked_files, columns, date_format).drop("absent")
    return _write_load(ledger, checked_files, records, table, mode, resolved_format)


def import_records_lenient(
    spark: SparkSession,
    inbox: str,
    table: str,
    mode: str = "append",
    date_format: str | None = None,
    processed: str | None = None,
    table_format: str | None = None,
) -> LoadReport:
    """Import every new CSV file that has both date columns, regardless of its other columns.

    Empty fields get defaults, and unknown columns are added to the table schema as strings.
    """
    resolved_format = resolve_table_format(spark, table, table_format)
    ledger = Ledger(spark, table, resolved_format)
    with draining(spark, inbox, table, processed) as files:
        parsed_files = parse_csv_files(ledger.unconsumed(files), LENIENT_SUFFIXES)
        checked_files = check_files(
            parsed_files, LENIENT_REQUIRED_COLUMNS, suffixes=LENIENT_SUFFIXES
        )
        existing_columns = (
            () if _is_overwrite(mode) else _data_columns(spark, table, resolved_format)
        )
        columns = column_names(
            [*RECORD_COLUMNS, *all_headers(checked_files)], existing_columns
        )
        records = with_lenient_defaults(
            parse_records(checked_files, columns, date_format)
        ).drop("absent")
        return _write_load(ledger, checked_files, records, table, mode, resolved_format)


def merge_records(
    spark: SparkSession,
    inbox: str,
    table: str,
    date_format: str | None = None,
    processed: str | None = None,
    table_format: str | None = None,
) -> MergeReport:
    """Import like `import_records`, but upsert so that resubmitted reports replace stored ones.

    Loss tables are partitioned by `start_year`, so only partitions with incoming reports are
    rewritten. An unpartitioned table is partitioned on its first merge, and a table partitioned by
    other columns is rewritten in full.
    """
    resolved_format = resolve_table_format(spark, table, table_format)
    restore_partitions(spark, table)
    ledger = Ledger(spark, table, resolved_format)
    stored = read_table(spark, table, resolved_format)
    headers = _accepted_headers(spark, table, resolved_format)
    updated = 0
    inserted = 0
    with draining(spark, inbox, table, processed) as files:
        parsed_files = parse_csv_files(ledger.unconsumed(files), STRICT_SUFFIXES)
        checked_files = check_files(parsed_files, STRICT_REQUIRED_COLUMNS, *headers)
        columns = column_names(headers[0])
        passthrough_columns = ["file_id", "arrived_at"]
        incoming = parse_records(
            checked_files, columns, date_format, passthrough_columns
        ).drop("absent")
        with ledger.run(get_file_statuses(checked_files), "merge") as report:
            if report.rows_loaded:
                versions = _prepare_new_records(
                    get_latest_versions(incoming), stored, ledger, report
                )
                updated, inserted = _upsert(
                    stored, materialize(versions), table, resolved_format
                )
    unchanged = read_table(spark, table, resolved_format).count() - updated - inserted
    log.info(
        "%s: %d records kept, %d updated, %d inserted.",
        table,
        unchanged,
        updated,
        inserted,
    )
    return MergeReport(report, unchanged, updated, inserted)


def add_audit_columns(records: DataFrame, id_offset: int = 0) -> DataFrame:
    """Add `loaded_at` and a unique `record_id` greater than `id_offset`. IDs may have gaps."""
    return records.selectExpr(
        f"monotonically_increasing_id() + {id_offset + 1} AS record_id",
        "localtimestamp() AS loaded_at",
        "*",
    )


def replace_loss_table(
    records: DataFrame,
    table: str,
    expected_rows: int | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Overwrite the loss table, partitioning by start year and adding search keys.

    This lets merges rewrite only the affected partitions and filtered reads skip files.
    """
    keyed = with_search_keys(records.withColumn(START_YEAR, year(START_DATE)))
    return replace_table(keyed, table, [START_YEAR], expected_rows, table_format)


def _write_load(
    ledger: Ledger,
    checked_files: DataFrame,
    records: DataFrame,
    table: str,
    mode: str,
    kind: str,
) -> LoadReport:
    stored = read_table_if_exists(records.sparkSession, table, kind)
    with ledger.run(get_file_statuses(checked_files), mode) as report:
        if stored is None or (_is_overwrite(mode) and report.loaded):
            replace_loss_table(add_audit_columns(records), table, table_format=kind)
        elif report.loaded:
            append_table(
                _prepare_new_records(records, stored, ledger, report),
                table,
                table_format=kind,
            )
    return report


def _prepare_new_records(
    records: DataFrame, stored: DataFrame, ledger: Ledger, report: LoadReport
) -> DataFrame:
    """Return the records not yet stored, adding audit columns and `start_year` if the table has it."""
    new_records = add_audit_columns(
        ledger.not_yet_stored(records, report), ledger.highest_record_id(stored)
    )
    return (
        new_records.withColumn(START_YEAR, year(START_DATE))
        if START_YEAR in stored.columns
        else new_records
    )


def _upsert(
    stored: DataFrame, versions: DataFrame, table: str, kind: str
) -> tuple[int, int]:
    """Upsert `versions` into the table and return the updated and inserted counts."""
    partition_by = partition_columns(stored.sparkSession, table)
    is_partitioned_by_year = partition_by == [START_YEAR]
    if is_partitioned_by_year:
        years = prepare_lookup_side(
            versions.select(col(START_YEAR).alias("touched")).distinct()
        )
        stored = stored.join(
            years, col(START_YEAR).eqNullSafe(years.touched), "left_semi"
        )
    versions = materialize(with_replaced_counts(versions, stored))
    merged = upsert_versions(stored, versions)
    if is_partitioned_by_year:
        replace_partitions(merged, table, START_YEAR, kind)
    elif partition_by:
        replace_table(merged, table, partition_by, table_format=kind)
    else:
        replace_loss_table(merged, table, table_format=kind)
    is_update = col("replaced_records") > 0
    return tuple(versions.agg(count_if(is_update), count_if(~is_update)).first())


def _data_columns(spark: SparkSession, table: str, kind: str) -> list[str]:
    names = (
        get_table_schema(spark, table, kind).names
        if is_present(spark, table)
        else RECORD_COLUMNS
    )
    return [name for name in names if name not in METADATA_COLUMNS]


def _accepted_headers(spark: SparkSession, table: str, kind: str) -> list[list[str]]:
    """Return the CSV headers the table accepts, starting with its own data columns."""
    columns = _data_columns(spark, table, kind)
    return (
        [columns, list(RECORD_COLUMNS)]
        if set(RECORD_COLUMNS) < set(columns)
        else [columns]
    )


def _is_overwrite(mode: str) -> bool:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}.")
    return mode == "overwrite"

"""Maintain the quarantine table of rejected rows, and release those that can be repaired."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.columns import add_missing_columns
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.storage import fingerprint, is_present
from fieldtoll.operators.quarantine import (
    check_error_files,
    parse_quarantine_rows,
    reason_counts,
    releasable_rows,
)
from fieldtoll.operators.record_files import get_file_statuses
from fieldtoll.schemas import LINEAGE_COLUMNS, RECORD_COLUMNS, RECORD_TYPES
from fieldtoll.sources.archive import draining
from fieldtoll.sources.exports import write_csv
from fieldtoll.sources.ledger import Ledger, LoadReport
from fieldtoll.sources.lookups import read_aliases, read_code_lookup
from fieldtoll.sources.tables import (
    resolve_table_format,
    partition_columns,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """Load statuses of the error files, and counts by rejection reason for the stored table."""

    load: LoadReport
    reasons: DataFrame


@dataclass(frozen=True)
class ReleaseResult:
    """The released rows and, if there are any, the folder of CSV files to import them from."""

    rows: DataFrame
    inbox: str | None


def load_quarantine(
    spark: SparkSession,
    inbox: str,
    table: str,
    processed: str | None = None,
    table_format: str | None = None,
) -> QuarantineReport:
    """Overwrite the quarantine table with the rows of all new error files, if there are any.

    Counts by rejection message are written to `<table>_reasons`. If `processed` is set, accepted
    files are moved to that folder after the load.
    """
    with draining(spark, inbox, table, processed) as files:
        return load_quarantine_files(files, table, table_format)


def load_quarantine_files(
    files: DataFrame, table: str, table_format: str | None = None
) -> QuarantineReport:
    """Load the quarantine table from a DataFrame of files. See `load_quarantine`."""
    spark = files.sparkSession
    ledger = Ledger(spark, table)
    fmt = resolve_table_format(spark, table, table_format)
    checked_files = check_error_files(ledger.unconsumed(files))
    with ledger.run(get_file_statuses(checked_files), "overwrite") as report:
        if report.loaded or not is_present(spark, table):
            replace_table(parse_quarantine_rows(checked_files), table, table_format=fmt)
    reasons_path = f"{table.rstrip('/')}_reasons"
    counts = reason_counts(read_table(spark, table, fmt))
    log.info("The count of each rejection message is in %s.", reasons_path)
    return QuarantineReport(
        report, replace_table(counts, reasons_path, table_format=fmt)
    )


def release_quarantined_rows(
    spark: SparkSession,
    table: str,
    lookup: str,
    output: str,
    aliases: str | None = None,
) -> ReleaseResult:
    """Move rows whose place now resolves from the quarantine table to CSV files for import.

    Each release writes to a folder in `output` keyed by the table's fingerprint. An interrupted
    run resumes from that folder, and a later release never overwrites an earlier one.
    """
    quarantine = read_table(spark, table)
    release_dir = f"{output}/release-{fingerprint(spark, table)}"
    rows_path = f"{release_dir}/rows"
    inbox = f"{release_dir}/inbox"
    if not is_present(spark, rows_path) or read_table(spark, rows_path).isEmpty():
        lookup_df = read_code_lookup(spark, lookup)
        aliases_df = read_aliases(spark, aliases)
        replace_table(releasable_rows(quarantine, lookup_df, aliases_df), rows_path)
    released = read_table(spark, rows_path)
    released_count = released.count()
    if released_count:
        if not is_present(spark, inbox):
            write_csv(
                add_missing_columns(released, **RECORD_TYPES).select(*RECORD_COLUMNS),
                inbox,
            )
        released_keys = prepare_lookup_side(released.select(*LINEAGE_COLUMNS))
        remaining = quarantine.join(released_keys, list(LINEAGE_COLUMNS), "left_anti")
        partition_by = partition_columns(spark, table)
        replace_table(
            remaining,
            table,
            partition_by,
            expected_rows=quarantine.count() - released_count,
        )
    log.info("Released %d rows from %s.", released_count, table)
    return ReleaseResult(released, inbox if released_count else None)

"""Ingest and archive new files from the three inbox folders, leaving only failed files in place."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, localtimestamp

from fieldtoll.core.storage import require_path
from fieldtoll.core.workspace import materialize
from fieldtoll.plans.importing import import_files
from fieldtoll.plans.quarantine import load_quarantine_files
from fieldtoll.plans.registry import load_registry_files
from fieldtoll.sources.archive import archive_consumed_files, validate_archive_path
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import append_table, resolve_table_format

PROCESSED_FOLDER = "processed"


def drain_inboxes(
    spark: SparkSession,
    record_inbox: str,
    error_inbox: str,
    registry_inbox: str,
    table: str,
    quarantine: str,
    registry: str,
    processed_records: str | None = None,
    processed_errors: str | None = None,
    processed_registry: str | None = None,
    registry_mode: str = "append",
    report: str | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Load each inbox folder into its table, and move the consumed files to its processed folder.

    Records are appended, new error files overwrite the quarantine, and workbooks are loaded in
    `registry_mode`. Missing tables are created. Processed folders default to `<inbox>/processed`.
    A file is moved only after its rows are written, and rerunning an interrupted job moves it
    without reloading it. A new file is loaded even if its name or content has been seen before.

    Returns one row per input file with its `inbox`, `outcome`, `reason`, `rows_loaded`, any
    `move_error`, and final `location` (`inbox`, `processed` or null). These rows are also appended
    to the `report` table, if given.
    """
    load_registry = partial(load_registry_files, mode=registry_mode)
    routes = {
        "records": (record_inbox, table, processed_records, import_files),
        "errors": (error_inbox, quarantine, processed_errors, load_quarantine_files),
        "registry": (registry_inbox, registry, processed_registry, load_registry),
    }
    for inbox, target, processed, _ in routes.values():
        require_path(spark, inbox, may_be_empty=True)
        validate_archive_path(spark, inbox, resolve_processed_folder(inbox, processed))
        resolve_table_format(spark, target, table_format)

    outcomes = []
    for name, (inbox, target, processed, load) in routes.items():
        files = read_inbox(spark, inbox)
        archive_path = resolve_processed_folder(inbox, processed)
        load(files, target, table_format=table_format)
        move_results = archive_consumed_files(files, target, archive_path)
        statuses = Ledger(spark, target).outcomes(files).drop("checked_at")
        inbox_outcomes = _with_locations(
            statuses, move_results, read_inbox(spark, inbox)
        )
        outcomes.append(inbox_outcomes.select(lit(name).alias("inbox"), "*"))
    report_df = materialize(reduce(DataFrame.union, outcomes))
    if report:
        append_table(report_df.withColumn("drained_at", localtimestamp()), report)
    return report_df


def resolve_processed_folder(inbox: str, override: str | None = None) -> str:
    """Return the archive folder for an inbox, defaulting to `<inbox>/processed`."""
    return override or f"{inbox.rstrip('/')}/{PROCESSED_FOLDER}"


def _with_locations(
    statuses: DataFrame, move_results: DataFrame, remaining_files: DataFrame
) -> DataFrame:
    destinations = move_results.selectExpr(
        "*", "if(move_error IS NULL, 'processed', NULL) AS destination"
    )
    return (
        statuses.join(destinations, "file_id", "left")
        .join(
            remaining_files.selectExpr("file_id", "'inbox' AS location"),
            "file_id",
            "left",
        )
        .withColumn("location", coalesce("location", "destination"))
        .drop("destination")
    )

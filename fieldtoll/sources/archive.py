"""Archive consumed inbox files so that only new or failed files remain in the inbox.

The table's ledger determines which files are archived, and it lists a file only after its rows are
written. If a run is interrupted, the next one finishes archiving without loading anything twice.
Files are never deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.reporting import log_findings
from fieldtoll.core.storage import StoragePath
from fieldtoll.core.task_files import StoredFile, is_reachable
from fieldtoll.core.workspace import materialize
from fieldtoll.sources.inbox import is_packed, read_inbox
from fieldtoll.sources.ledger import Ledger

log = logging.getLogger(__name__)


@contextmanager
def draining(
    spark: SparkSession, inbox: str, table: str, processed: str | None
) -> Iterator[DataFrame]:
    """Yield the inbox files for loading, then archive the consumed ones if `processed` is set."""
    validate_archive_path(spark, inbox, processed)
    files_df = read_inbox(spark, inbox)
    yield files_df
    if processed:
        archive_consumed_files(files_df, table, processed)


def validate_archive_path(
    spark: SparkSession, inbox: str, processed: str | None
) -> None:
    """Raise ValueError if `processed` is set and the files in `inbox` cannot be moved there."""
    if not processed:
        return
    source, target = (
        str(StoragePath(spark, path).absolute()) for path in (inbox, processed)
    )
    if is_packed(inbox) or not is_reachable(source):
        raise ValueError(f"The files of {inbox} cannot be moved.")
    if source == target or urlsplit(source)[:2] != urlsplit(target)[:2]:
        raise ValueError(
            f"{processed} must be another folder on the file system of {inbox}."
        )


def archive_consumed_files(
    files_df: DataFrame, table: str, processed: str
) -> DataFrame:
    """Move the listed files that `table` has consumed to `processed`, in parallel Spark tasks.

    Returns each file's `file_id`, with a `move_error` if the move failed. On a name collision, the
    previously archived file is moved to the `replaced` subfolder. Files redelivered since they
    were listed are left for the next run.
    """
    spark = files_df.sparkSession
    archive_dir = str(StoragePath(spark, processed).absolute())

    def try_move_file(file_metadata: dict) -> str | None:
        try:
            StoredFile(**file_metadata).move_into(archive_dir)
        except OSError as exc:
            return str(exc)
        return None

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(
                map(try_move_file, batch["stored"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("stored").append_column("move_error", errors)

    consumed_df = (
        Ledger(spark, table).consumed(files_df).select("file_id", "file_name", "stored")
    )
    repartitioned_df = consumed_df.repartition(spark.sparkContext.defaultParallelism)
    schema = "file_id bigint, file_name string, move_error string"
    move_results_df = materialize(repartitioned_df.mapInArrow(move_files, schema))
    failed_df = move_results_df.filter("move_error IS NOT NULL").drop("file_id")
    log_findings(log, f"Files that could not be moved to {processed}", failed_df)
    return move_results_df.drop("file_name")

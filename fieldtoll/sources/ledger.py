"""Track which inbox files a table has consumed.

Each run records the status of every new file in `<table>_ledger`: under `started/` before writing
to the table, and under `finished/` afterwards. A file is therefore loaded once, even if it is moved.
Failed files are not marked as consumed, so the next run retries them. Finished runs are periodically
compacted into one entry, with the originals archived under `rolled_up/`, so that the number of
directories a stream reads per batch stays bounded. Only one job may write to a table at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    localtimestamp,
    struct,
    when,
)

from fieldtoll.core.columns import add_missing_columns
from fieldtoll.core.distribution import prepare_lookup_side, coalesce_if_small
from fieldtoll.core.reporting import log_findings
from fieldtoll.core.storage import StoragePath, replacing
from fieldtoll.core.workspace import materialize
from fieldtoll.errors import MissingInputError
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.schemas import LINEAGE_COLUMNS
from fieldtoll.sources.tables import read_table_if_exists

log = logging.getLogger(__name__)

LOADED = "loaded"
IGNORED = "ignored"
RETRACTED = "retracted"
CONSUMED_STATUSES = (LOADED, RETRACTED, "empty", "no_municipalities")
IS_LOADED_SQL = f"status = '{LOADED}'"
MAX_LISTED_FILES = 10_000
RUNS_PER_ROLL_UP = 30

_FILE_STATUS_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "status": "string",
    "missing_columns": "string",
    "rows_loaded": "bigint",
    "read_error": "string",
}
FILE_STATUS_COLUMNS = tuple(_FILE_STATUS_TYPES)
_ENTRY_TYPES = {**_FILE_STATUS_TYPES, "mode": "string", "checked_at": "timestamp_ntz"}
_ERROR_DETAIL_COLUMNS = ("missing_columns", "read_error")


@dataclass
class LoadReport:
    """Summary of a load run. `files` holds the status of each file."""

    files: DataFrame
    files_by_status: dict[str, int]
    rows_loaded: int

    @property
    def loaded(self) -> int:
        return self.files_by_status.get(LOADED, 0)

    @property
    def processed(self) -> int:
        return sum(self.files_by_status.get(status, 0) for status in CONSUMED_STATUSES)

    @property
    def failed(self) -> int:
        ignored_count = self.files_by_status.get(IGNORED, 0)
        return sum(self.files_by_status.values()) - self.processed - ignored_count


def warn_failed_files(status_df: DataFrame) -> None:
    """Log failed files with their error details."""
    failed_df = status_df.filter(~col("status").isin(*CONSUMED_STATUSES, IGNORED))
    log_findings(
        log,
        "Failed files",
        _ensure_status_columns(failed_df).select(
            "file_name", "status", *_ERROR_DETAIL_COLUMNS
        ),
    )


class Ledger:
    """File ingestion ledger for the table at the path `table`."""

    def __init__(
        self, spark: SparkSession, table: str, table_format: str | None = None
    ) -> None:
        self._spark = spark
        self._table = table
        self._table_format = table_format
        ledger_dir = StoragePath(spark, f"{table.rstrip('/')}_ledger")
        self._started = ledger_dir / "started"
        self._finished = ledger_dir / "finished"
        self._stopped_runs = self._started.children()
        self._number_note = ledger_dir / "highest_record_id"

    def history(self) -> DataFrame | None:
        """Return the file statuses from all finished runs, or None if no run has finished."""
        return self._read(self._finished) if self._finished.exists() else None

    def next_run(self) -> int:
        """Return the next run number, starting at 0. An interrupted run's number is reused."""
        matches = [
            re.match("[0-9]+(?=-)", entry_dir.name)
            for entry_dir in self._finished.children()
        ]
        return max((int(match[0]) + 1 for match in matches if match), default=0)

    def consumed(self, files_df: DataFrame) -> DataFrame:
        """Return the files that a finished run has consumed."""
        history_df = self.history()
        if history_df is None:
            return files_df.limit(0)
        return files_df.join(
            history_df.filter(col("status").isin(*CONSUMED_STATUSES)),
            "file_id",
            "left_semi",
        )

    def outcomes(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return the latest status of the given files (all by default). Requires a finished run.

        `outcome` is `loaded`, `retracted`, `empty`, `ignored` or `failed`. Every outcome except
        `loaded` has a `reason`.
        """
        history_df = self.history()
        if files_df is not None:
            history_df = history_df.join(
                files_df.select("file_id"), "file_id", "left_semi"
            )
        entry = struct(
            "checked_at", "file_name", "status", "rows_loaded", *_ERROR_DETAIL_COLUMNS
        )
        latest_df = history_df.groupBy("file_id").agg(F.max(entry).alias("entry"))
        status = col("status")
        is_outcome = status.isin(LOADED, RETRACTED, IGNORED)
        outcome = when(is_outcome, status).when(
            status.isin(*CONSUMED_STATUSES), "empty"
        )
        return latest_df.select("file_id", "entry.*").select(
            "file_id",
            "file_name",
            outcome.otherwise("failed").alias("outcome"),
            when(
                status != LOADED, concat_ws(": ", status, *_ERROR_DETAIL_COLUMNS)
            ).alias("reason"),
            "rows_loaded",
            "checked_at",
        )

    def loads(self) -> DataFrame:
        """Return each loaded file's name, `rows_loaded`, `mode` and `retracted` flag."""
        history_df = self.history()
        if history_df is None:
            raise MissingInputError(f"No import into {self._table} has finished.")
        return (
            history_df.filter(col("status").isin(LOADED, RETRACTED))
            .groupBy("file_id")
            .agg(
                *to_aliased_columns(
                    file_name="max(file_name)",
                    rows_loaded="max(rows_loaded)",
                    mode=f"max(mode) FILTER (WHERE {IS_LOADED_SQL})",
                    retracted=f"bool_or(status = '{RETRACTED}')",
                )
            )
        )

    def begun(self, status: str) -> DataFrame:
        """Return the `file_id` of each file that an interrupted run recorded with `status`."""
        if not self._stopped_runs:
            return self._spark.range(0).toDF("file_id")
        return (
            self._read(*self._stopped_runs)
            .filter(col("status") == status)
            .select("file_id")
        )

    def take_over(self, other: Ledger) -> None:
        """Initialize this ledger from `other`, whose table was just copied into this one."""
        with replacing(self._spark, str(self._finished.parent)) as staging_dir:
            (staging_dir / self._number_note.name).write_text("")
            if (history_df := other.history()) is not None:
                entry_name = _generate_entry_name(max(other.next_run() - 1, 0))
                history_df.write.parquet(
                    f"{staging_dir}/{self._finished.name}/{entry_name}"
                )
            if other._stopped_runs:
                interrupted_df = other._read(*other._stopped_runs)
                interrupted_df.write.parquet(
                    f"{staging_dir}/{self._started.name}/{_generate_entry_name(0)}"
                )

    def unconsumed(self, files_df: DataFrame) -> DataFrame:
        """Return the files that no finished run has consumed.

        When few files are new, an IN predicate selects them so that the scan can skip the rest.
        """
        history_df = self.history()
        if history_df is None:
            return files_df
        consumed_ids_df = history_df.filter(
            col("status").isin(*CONSUMED_STATUSES)
        ).select("file_id")
        new_ids_df = files_df.select("file_id").join(
            consumed_ids_df, "file_id", "left_anti"
        )
        id_literals = [
            f"{file_id}L" for (file_id,) in new_ids_df.take(MAX_LISTED_FILES + 1)
        ]
        if len(id_literals) > MAX_LISTED_FILES:
            return files_df.join(
                prepare_lookup_side(new_ids_df), "file_id", "left_semi"
            )
        return files_df.filter(
            f"file_id IN ({', '.join(id_literals)})" if id_literals else "false"
        )

    def unjudged(self, files_df: DataFrame) -> DataFrame:
        """Return the files that are new or that no finished run could read."""
        history_df = self.history()
        if history_df is None:
            return files_df
        return files_df.join(
            history_df.filter("read_error IS NULL"), "file_id", "left_anti"
        )

    def new_to(self, mode: str, files_df: DataFrame) -> DataFrame:
        """Return the files that have no status from a finished run in `mode`."""
        history_df = self.history()
        if history_df is None:
            return files_df
        checked_ids_df = history_df.filter(col("mode") == mode).select("file_id")
        return files_df.join(
            prepare_lookup_side(checked_ids_df), "file_id", "left_anti"
        )

    @contextmanager
    def run(self, status_df: DataFrame, mode: str = "append") -> Iterator[LoadReport]:
        """Record file statuses, yield for the table write, and commit the run only on success."""
        started_dir = self._started / _generate_entry_name(self.next_run())
        run_metadata = {"mode": lit(mode), "checked_at": localtimestamp()}
        rebalanced_df = (
            _ensure_status_columns(status_df)
            .select(*FILE_STATUS_COLUMNS)
            .hint("rebalance")
        )
        rebalanced_df.withColumns(run_metadata).write.parquet(str(started_dir))
        files_df = self._read(started_dir)
        by_status = coalesce_if_small(files_df).groupBy("status")
        totals = by_status.agg(count("*"), F.sum("rows_loaded")).collect()
        report = LoadReport(
            files_df,
            files_by_status={status: file_count for status, file_count, _ in totals},
            rows_loaded=sum(row_count for _, _, row_count in totals),
        )
        if report.failed:
            warn_failed_files(files_df)
        yield report
        self._roll_up()
        finished_dir = self._finished / started_dir.name
        started_dir.move_to(finished_dir)
        report.files = self._read(finished_dir)
        log.info(
            "%s: %d files processed, %d failed, %d rows loaded.",
            self._table,
            report.processed,
            report.failed,
            report.rows_loaded,
        )

    def not_yet_stored(self, df: DataFrame, report: LoadReport) -> DataFrame:
        """Return `df` without the rows that an interrupted run already wrote.

        The table is scanned only if such a run had started loading one of the files in `report`.
        """
        if not self._stopped_runs:
            return df
        resumed_ids_df = report.files.select("file_id").join(
            self.begun(LOADED), "file_id", "left_semi"
        )
        existing_df = read_table_if_exists(self._spark, self._table, self._table_format)
        if (
            existing_df is None
            or not set(LINEAGE_COLUMNS) <= set(existing_df.columns)
            or resumed_ids_df.isEmpty()
        ):
            return df
        written_df = existing_df.select(*LINEAGE_COLUMNS).join(
            prepare_lookup_side(resumed_ids_df), "file_id", "left_semi"
        )
        return df.join(materialize(written_df), list(LINEAGE_COLUMNS), "left_anti")

    def highest_record_id(self, stored: DataFrame) -> int:
        """Return the high-water mark, an upper bound on the table's `record_id` values.

        The mark is persisted so that the next call can skip older rows using Parquet statistics.
        """
        if "record_id" not in stored.columns:
            return 0
        previous_max_id = (
            int(self._number_note.read_text() or 0) if self._number_note.exists() else 0
        )
        max_id = (
            stored.filter(f"record_id > {previous_max_id}")
            .agg(F.max("record_id"))
            .first()[0]
            or previous_max_id
        )
        self._number_note.write_text(str(max_id))
        return max_id

    def _roll_up(self) -> None:
        """Compact finished runs. A crash between moves leaves duplicates until the next compaction."""
        entry_dirs = self._finished.children()
        if len(entry_dirs) < RUNS_PER_ROLL_UP:
            return
        entry_name = _generate_entry_name(max(self.next_run() - 1, 0))
        staging_dir = self._finished.parent / f"_{entry_name}"
        self._read(*entry_dirs).distinct().write.parquet(str(staging_dir))
        staging_dir.move_to(self._finished / entry_name)
        for entry_dir in entry_dirs:
            entry_dir.move_to(self._finished.parent / "rolled_up" / entry_dir.name)

    def _read(self, *folders: StoragePath) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _ENTRY_TYPES.items()
        )
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(str, folders))


def _generate_entry_name(run: int) -> str:
    return f"{run:09d}-{uuid.uuid4().hex}"


def _ensure_status_columns(status_df: DataFrame) -> DataFrame:
    """Add the `read_error` column if it is missing, as it is for pre-decoded sheets."""
    return add_missing_columns(status_df, read_error="string")

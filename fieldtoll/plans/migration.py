"""Migrate tables to another format, verify their data and transfer their ingestion state."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from fieldtoll.core.columns import quoted, add_missing_columns
from fieldtoll.core.storage import StoragePath, fingerprint, is_present
from fieldtoll.errors import LayoutError, ReconciliationError
from fieldtoll.functions.text import literal, literal_array
from fieldtoll.plans.registry import PARTITION_COLUMN
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import (
    resolve_table_format,
    partition_columns,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)


def migrate_tables(
    spark: SparkSession,
    table: str,
    registry: str,
    new_table: str,
    new_registry: str,
    target_format: str,
    source_format: str | None = None,
) -> None:
    """Migrate the loss table and the registry (partitioned by province). See `migrate_table`.

    Nothing is written unless both pass the pre-migration checks.
    """
    migrations = [
        _TableMigration(spark, table, new_table, source_format, target_format),
        _TableMigration(
            spark,
            registry,
            new_registry,
            source_format,
            target_format,
            [PARTITION_COLUMN],
        ),
    ]
    for migration in migrations:
        migration.run()


def migrate_table(
    spark: SparkSession,
    source: str,
    target: str,
    target_format: str,
    source_format: str | None = None,
) -> DataFrame:
    """Copy a table to `target` in another format, preserving its partitioning and ledger.

    The source is not modified. The copy is accepted only if its schema and rows match on read-back.
    It inherits the source's consumed-file history, so ingestion can continue from the same inboxes.
    An interrupted migration restarts, while a completed one is skipped to avoid losing data loaded
    since then. A target that contains any other data is rejected.
    """
    _TableMigration(spark, source, target, source_format, target_format).run()
    return read_table(spark, target, target_format)


def profile_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Compute `row_count`, `null_count` and the exact `distinct_count` for each column in `dtypes`.

    Strings are compared exactly, NaN equals NaN, and -0.0 equals 0.0. Columns missing from `df` are
    treated as all null. Partial aggregation within each task keeps frequent values from causing skew.
    """
    value_exprs = {
        name: quoted(name) + (" + 0D" if dtypes[name] == "double" else "")
        for name in dtypes
    }
    stack_args = ", ".join(
        f"{literal(name)}, string({expr})" for name, expr in value_exprs.items()
    )
    unpivoted = add_missing_columns(df, **dtypes).selectExpr(
        f"stack({len(dtypes)}, {stack_args}) AS (column_name, value)"
    )
    zero_counts = df.sparkSession.sql(
        f"SELECT explode({literal_array(dtypes)}), NULL, 0L"
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL)").alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )


class _TableMigration:
    """A single table migration. Marker files in `<target>_migration` track its state and source."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        source_format: str | None,
        target_format: str,
        partition_by: Sequence[str] | None = None,
    ) -> None:
        source_prefix, target_prefix = (
            f"{StoragePath(spark, path).absolute()}/" for path in (source, target)
        )
        if source_prefix.startswith(target_prefix) or target_prefix.startswith(
            source_prefix
        ):
            raise ValueError(
                f"The target {target} must lie apart from its source {source}."
            )
        self._spark = spark
        self._source = source
        self._target = target
        self._format = resolve_table_format(spark, target, target_format)
        self._rows = read_table(spark, source, source_format)
        self._partition_by = partition_by or partition_columns(spark, source)
        self._origin = f"{source_prefix} {fingerprint(spark, source)}"
        marker_dir = StoragePath(spark, f"{target.rstrip('/')}_migration")
        self._begun = marker_dir / "begun"
        self._finished = marker_dir / "finished"
        if is_present(spark, target) and not self._begun.exists():
            raise LayoutError(
                f"{target} already holds a table that did not come from {source}."
            )
        if self._is_done() and self._finished.read_text() != self._origin:
            raise ReconciliationError(
                f"{target} was not copied from {source} as that is now."
            )

    def run(self) -> None:
        if self._is_done():
            log.info("%s has already been moved to %s.", self._source, self._target)
            return
        source_checksum = _compute_checksum(self._rows)

        def verify(target_df: DataFrame) -> None:
            schema_matches = dict(target_df.dtypes) == dict(self._rows.dtypes)
            if not schema_matches or _compute_checksum(target_df) != source_checksum:
                raise ReconciliationError(
                    f"{self._source} reads back otherwise as {self._format}."
                )

        self._begun.write_text(self._origin)
        replace_table(
            self._rows,
            self._target,
            self._partition_by,
            table_format=self._format,
            verify=verify,
        )
        Ledger(self._spark, self._target).take_over(Ledger(self._spark, self._source))
        self._finished.write_text(self._origin)
        log.info(
            "Moved %d rows from %s to %s.",
            source_checksum.rows,
            self._source,
            self._target,
        )

    def _is_done(self) -> bool:
        is_marked_finished = self._finished.exists() and bool(
            self._finished.read_text()
        )
        return is_marked_finished and is_present(self._spark, self._target)


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes: order-independent, but sensitive to duplicates."""
    columns = [col(quoted(name)) for name in sorted(df.columns)]
    # xxhash64 skips nulls, so include null flags to detect values shifted into another column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
    return df.agg(count("*").alias("rows"), F.sum(row_hash).alias("hashes")).first()

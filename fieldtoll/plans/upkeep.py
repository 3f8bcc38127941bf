"""Jobs that export or rewrite the loss table.

A rewrite preserves the table's format, and can run in place by using the table as its output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, input_file_name

from fieldtoll.core.columns import derive, require_columns, add_missing_columns
from fieldtoll.core.workspace import materialize
from fieldtoll.errors import LayoutError
from fieldtoll.functions.numbers import nearest_integer
from fieldtoll.functions.text import label
from fieldtoll.operators.record_files import STRICT_REQUIRED_COLUMNS
from fieldtoll.operators.upkeep import (
    backfill_outcomes,
    with_backfilled_codes,
    deduplicate_records,
)
from fieldtoll.plans.importing import replace_loss_table, add_audit_columns
from fieldtoll.schemas import PLACE_COLUMNS, RECORD_COLUMNS, RECORD_TYPES
from fieldtoll.sources.exports import write_csv, write_json_lines
from fieldtoll.sources.lookups import read_aliases, read_code_lookup
from fieldtoll.sources.tables import (
    resolve_table_format,
    partition_filter,
    partition_columns,
    read_table,
    replace_partitions,
    replace_table,
    restore_partitions,
)

log = logging.getLogger(__name__)

EXPORTED_COLUMNS = ("record_id", *RECORD_COLUMNS)


def export_records_csv(spark: SparkSession, table: str, output: str) -> None:
    """Export the loss table as a folder of spreadsheet-friendly CSV files."""
    write_csv(_read_export_records(spark, table), output)


def export_records_json(spark: SparkSession, table: str, output: str) -> None:
    """Export the loss table as a folder of JSON Lines files."""
    write_json_lines(_read_export_records(spark, table), output)


def adopt_table(
    spark: SparkSession, table: str, output: str, table_format: str | None = None
) -> DataFrame:
    """Rewrite a loss table from another tool, casting to the record schema and assigning ids."""
    source = read_table(spark, table, table_format).drop("record_id", "loaded_at")
    require_columns(source, STRICT_REQUIRED_COLUMNS)

    def build_cast_expr(name: str, data_type: str) -> str:
        if data_type == "bigint":
            return nearest_integer(build_cast_expr(name, "double"))
        return f"try_cast({name} AS {data_type})"

    casts = {
        name: build_cast_expr(name, data_type)
        for name, data_type in RECORD_TYPES.items()
    }
    records = add_audit_columns(
        derive(add_missing_columns(source, **RECORD_TYPES), casts)
    )
    return replace_table(
        records, output, expected_rows=source.count(), table_format=table_format
    )


def store_by_year(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write the records partitioned by `year`, with normalized places, and verify the row count."""
    records = read_table(spark, table)
    normalized = derive(records, {name: label(name) for name in PLACE_COLUMNS})
    return replace_table(
        normalized,
        output,
        ["year"],
        records.count(),
        resolve_table_format(spark, table),
    )


def store_for_merging(
    spark: SparkSession, table: str, output: str, table_format: str | None = None
) -> DataFrame:
    """Write the records in the layout that imports use, so merges and filters can skip files."""
    records = read_table(spark, table, table_format)
    fmt = resolve_table_format(spark, table, table_format)
    return replace_loss_table(records, output, records.count(), fmt)


def compact_table(
    spark: SparkSession,
    table: str,
    rows_per_file: int = 250_000,
    spare_files: int = 8,
    table_format: str | None = None,
) -> DataFrame:
    """Compact only the partitions that imports have fragmented into many small files.

    Every import adds files that each span all provinces, so filters cannot skip any. A partition
    is fully sorted and rewritten once its file count exceeds one per `rows_per_file` rows plus
    `spare_files`. Row contents are unchanged. Returns each partition's `row_count` and `file_count`
    before compaction, and whether it was `compacted`.
    """
    restore_partitions(spark, table)
    stored = read_table(spark, table, table_format)
    partition_by = partition_columns(spark, table)
    if len(partition_by) != 1:
        raise LayoutError(f"{table} is not partitioned by one column.")
    (column,) = partition_by
    needs_compaction = f"file_count > row_count DIV {rows_per_file:d} + {spare_files:d}"
    partition_stats = materialize(
        stored.select(column, input_file_name().alias("file"))
        .groupBy(column)
        .agg(count("*").alias("row_count"), count_distinct("file").alias("file_count"))
        .withColumn("compacted", expr(needs_compaction))
    )
    if fragmented := [
        value
        for (value,) in partition_stats.filter("compacted").select(column).collect()
    ]:
        rows_to_compact = stored.filter(partition_filter(column, fragmented))
        replace_partitions(rows_to_compact, table, column, table_format)
    log.info("%s: %d partitions compacted.", table, len(fragmented))
    return partition_stats


def remove_repeated_records(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write the table with re-imported records deduplicated. `copies` counts their occurrences."""
    deduplicated = deduplicate_records(read_table(spark, table))
    return _write_with_same_layout(deduplicated, output, table)


def backfill_place_codes(
    spark: SparkSession,
    table: str,
    lookup: str,
    output: str,
    aliases: str | None = None,
) -> DataFrame:
    """Write the table with missing codes backfilled, and return the outcome of each attempt."""
    lookup_df = read_code_lookup(spark, lookup)
    aliases_df = read_aliases(spark, aliases)
    records = read_table(spark, table)
    outcomes = materialize(backfill_outcomes(records, lookup_df, aliases_df))
    backfilled = with_backfilled_codes(records, lookup_df, aliases_df)
    _write_with_same_layout(backfilled, output, table)
    return outcomes


def _write_with_same_layout(df: DataFrame, output: str, source_table: str) -> DataFrame:
    spark = df.sparkSession
    partition_by = partition_columns(spark, source_table)
    fmt = resolve_table_format(spark, source_table)
    return replace_table(df, output, partition_by, table_format=fmt)


def _read_export_records(spark: SparkSession, table: str) -> DataFrame:
    records = read_table(spark, table)
    return records.select(
        *[name for name in EXPORTED_COLUMNS if name in records.columns]
    )

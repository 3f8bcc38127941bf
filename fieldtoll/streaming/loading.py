"""Streaming jobs that ingest new files and rows into tables. Each returns its running query."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fieldtoll.core.distribution import spread
from fieldtoll.core.workspace import cached
from fieldtoll.operators.registry import DEFAULT_REGISTRY_LAYOUT, RegistryLayout
from fieldtoll.operators.sanitizer import (
    HAS_CELLS,
    IS_CLEAN,
    IS_REJECTED,
    SANITIZED_COLUMNS,
    sanitize,
    with_sheet_origin,
)
from fieldtoll.plans.importing import import_files
from fieldtoll.plans.registry import load_registry_files
from fieldtoll.schemas import LINEAGE_COLUMNS, RECORD_TYPES
from fieldtoll.sources.lookups import read_aliases, read_code_lookup_if_usable
from fieldtoll.sources.tables import resolve_table_format
from fieldtoll.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    for_each_file_batch,
    stream_table,
    write_batch,
)


def stream_import_records(
    spark: SparkSession,
    inbox: str,
    table: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    processed: str | None = None,
    table_format: str | None = None,
) -> StreamingQuery:
    """Run the strict import on each batch of new files, recording statuses in the table's ledger."""
    load = partial(
        import_files,
        table=table,
        table_format=resolve_table_format(spark, table, table_format),
    )
    return for_each_file_batch(spark, inbox, load, table, pace, processed)


def stream_registry_refresh(
    spark: SparkSession,
    inbox: str,
    table: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    layout: RegistryLayout = DEFAULT_REGISTRY_LAYOUT,
    processed: str | None = None,
    table_format: str | None = None,
) -> StreamingQuery:
    """Overwrite each incoming workbook's province partition, unless it already holds newer data."""
    resolved_format = resolve_table_format(spark, table, table_format)

    def refresh(files_df: DataFrame) -> None:
        load_registry_files(
            files_df,
            table,
            "dynamic_overwrite",
            layout=layout,
            table_format=resolved_format,
        )

    return for_each_file_batch(spark, inbox, refresh, table, pace, processed)


def stream_sanitize_reports(
    spark: SparkSession,
    raw_rows: str,
    lookup: str | None,
    table: str,
    quarantine: str,
    aliases: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    table_format: str | None = None,
) -> StreamingQuery:
    """Sanitize incoming raw rows and route them to the loss table or the quarantine table.

    A raw row's `row_id` becomes its `record_id`, so no other job may add records to `table`.
    """
    clean_format, quarantine_format = (
        resolve_table_format(spark, path, table_format) for path in (table, quarantine)
    )
    code_lookup = read_code_lookup_if_usable(spark, lookup)
    alias_lookup = read_aliases(spark, aliases)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        sanitized_df = with_sheet_origin(
            sanitize(spread(batch_df), code_lookup, alias_lookup)
        )
        with cached(
            sanitized_df.select(*LINEAGE_COLUMNS, *SANITIZED_COLUMNS)
        ) as cached_df:
            clean_df = cached_df.filter(IS_CLEAN).selectExpr(
                "row_no AS record_id",
                "localtimestamp() AS loaded_at",
                "* EXCEPT (error_reason)",
            )
            write_batch(clean_df, batch_id, table, clean_format)
            write_batch(
                cached_df.filter(IS_REJECTED), batch_id, quarantine, quarantine_format
            )

    raw_df = stream_table(spark, raw_rows, pace).filter(HAS_CELLS)
    return for_each_batch(raw_df, route_batch, table, pace)


def stream_new_records(
    spark: SparkSession, source: str, table: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate records across the whole stream, no matter how late duplicates arrive.

    The state store holds only a SHA-256 digest of each record's 19 columns.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal values hash the same.
    key_exprs = [
        f"{name} + 0" if dtype == "double" else name
        for name, dtype in RECORD_TYPES.items()
    ]
    digest = expr(f"unhex(sha2(to_json(struct({', '.join(key_exprs)})), 256))")
    records = stream_table(spark, source, pace).withColumn("digest", digest)
    deduplicated_df = (
        _deduplicate_within_batches(records).dropDuplicates(["digest"]).drop("digest")
    )
    return for_each_batch(
        deduplicated_df, partial(write_batch, table=table), table, pace
    )


def _deduplicate_within_batches(records: DataFrame) -> DataFrame:
    """Deduplicate records by digest within each Arrow batch.

    Streaming deduplication has no map-side combine, so a heavily duplicated record would
    otherwise cause skew by shuffling all of its duplicates to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))

    return records.mapInArrow(deduplicate, records.schema)

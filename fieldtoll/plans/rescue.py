"""Recover rows rejected by the sanitizer whose errors can all be repaired automatically."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.analytics.date_recovery import RAW_DATE_COLUMNS
from fieldtoll.analytics.second_pass import with_repairs
from fieldtoll.core.columns import derive, add_missing_columns
from fieldtoll.core.storage import replacing
from fieldtoll.errors import ReconciliationError
from fieldtoll.functions.measures import LOSS, to_aliased_columns
from fieldtoll.functions.text import label
from fieldtoll.operators.sanitizer import (
    HAS_CELLS,
    IS_CLEAN,
    IS_REJECTED,
    SANITIZED_COLUMNS,
)
from fieldtoll.plans.sanitizing import (
    CLEAN_FOLDER,
    REJECTS_FOLDER,
    sanitize_and_materialize,
)
from fieldtoll.schemas import RECORD_COLUMNS, REJECT_COLUMNS
from fieldtoll.sources.exports import read_csv, write_csv
from fieldtoll.sources.lookups import read_aliases, read_code_lookup
from fieldtoll.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

RELEASED_FOLDER = "released"


@dataclass(frozen=True)
class RescueTables:
    """Output tables of a rescue, each stored in a folder named after its field."""

    # All rows the sanitizer rejected, after repairs, with `released` and `changes` columns.
    rows: DataFrame
    # One row per repair, with its `row_id`, `old_value` and `new_value`.
    repairs: DataFrame
    # Repaired row count, released row count and released loss per repair type.
    summary: DataFrame


def rescue_rejected_rows(
    spark: SparkSession,
    table: str,
    lookup: str,
    output: str,
    aliases: str | None = None,
) -> RescueTables:
    """Sanitize a table of raw sheet rows, repair the rejects' dates and places, and revalidate.

    Writes the `RescueTables` and three CSV folders to `output`: `clean` and `released` for import,
    and the remaining `rejects`, with repairs applied, for the quarantine. The whole folder is
    replaced, but only if the total CSV row count matches the number of non-blank input rows.
    """
    raw = add_missing_columns(
        read_table(spark, table), arrived_at="timestamp_ntz"
    ).filter(HAS_CELLS)
    lookup_df = read_code_lookup(spark, lookup)
    aliases_df = read_aliases(spark, aliases)
    with_source_name = derive(raw, {"typed_name": label("municipality")})
    sanitized = sanitize_and_materialize(
        with_source_name,
        lookup_df,
        aliases_df,
        ["row_id", "typed_name", *RAW_DATE_COLUMNS],
    )
    repaired = with_repairs(sanitized.filter(IS_REJECTED), lookup_df, aliases_df)
    with replacing(spark, output) as staging:
        output_exprs = (
            "row_id",
            f"{IS_CLEAN} AS released",
            "changes",
            *SANITIZED_COLUMNS,
        )
        rows = replace_table(repaired.selectExpr(*output_exprs), f"{staging}/rows")
        replace_table(
            rows.selectExpr("row_id", "inline(changes)"), f"{staging}/repairs"
        )
        summary = replace_table(_summarize_by_repair(rows), f"{staging}/summary")
        exports = {
            CLEAN_FOLDER: sanitized.filter(IS_CLEAN).select(*RECORD_COLUMNS),
            RELEASED_FOLDER: rows.filter(IS_CLEAN).select(*RECORD_COLUMNS),
            REJECTS_FOLDER: rows.filter(IS_REJECTED).select(*REJECT_COLUMNS),
        }
        written_counts = {
            name: _export_csv(df, f"{staging}/{name}") for name, df in exports.items()
        }
        if sum(written_counts.values()) != (read_count := raw.count()):
            raise ReconciliationError(
                f"Read {read_count} rows, but wrote {written_counts}."
            )
        log.info("Rescued into %s: %s", output, written_counts)
        for repair_stats in summary.orderBy("repair").collect():
            log.info(
                "Repair %s: %d rows, of which %d with %.2f pesos are released.",
                *repair_stats,
            )
    return RescueTables(
        *(read_table(spark, f"{output}/{field.name}") for field in fields(RescueTables))
    )


def _summarize_by_repair(rows: DataFrame) -> DataFrame:
    """Aggregate by repair type. A row with several repairs is counted under each type."""
    aggregations = to_aliased_columns(
        repaired_rows="count(*)",
        released_rows="count_if(released)",
        released_loss_php=f"sum(if(released, {LOSS}, 0))",
    )
    return (
        rows.selectExpr("*", "explode(changes.repair) AS repair")
        .groupBy("repair")
        .agg(*aggregations)
    )


def _export_csv(df: DataFrame, path: str) -> int:
    """Write CSV files, then read them back and return the row count."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema).count()

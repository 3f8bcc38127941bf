"""Streaming aggregations that maintain running totals. Each returns its running query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    isnotnull,
    localtimestamp,
    to_date,
    trunc,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from fieldtoll.analytics.trends import LATE_AFTER_DAYS
from fieldtoll.core.columns import filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import cached
from fieldtoll.functions.measures import (
    DISASTER_KEY_COLUMNS,
    disaster_key,
    labels,
    to_aliased_columns,
    record_count,
    sums,
    total_farmers,
    total_loss,
)
from fieldtoll.functions.text import label
from fieldtoll.operators.maps import boundary_totals, drawable_codes
from fieldtoll.operators.quarantine import check_error_files, reasons_by_file
from fieldtoll.operators.record_files import get_file_statuses
from fieldtoll.operators.registry import registry_by_place
from fieldtoll.schemas import PLACE_COLUMNS, START_DATE
from fieldtoll.sources.geojson import read_boundaries
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import (
    append_table,
    read_table,
    read_table_if_exists,
    replace_table,
)
from fieldtoll.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_aggregate_update,
    for_each_file_batch,
    hash_shard,
    upsert_streaming_totals,
    stream_table,
    upsert,
    write_batch,
)

NUM_SHARDS = 8


def stream_boundary_totals(
    spark: SparkSession,
    source: str,
    boundaries: str,
    table: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the base map's total loss and record count for each drawable PSGC code."""
    drawable_df = prepare_lookup_side(
        drawable_codes(read_boundaries(spark, boundaries))
    )
    totals_df = (
        stream_table(spark, source, pace)
        .join(drawable_df, "psgc_code", "left_semi")
        .groupBy("psgc_code")
        .agg(*boundary_totals())
    )
    return upsert_streaming_totals(
        totals_df,
        source,
        ["psgc_code"],
        hash_shard("psgc_code", NUM_SHARDS),
        table,
        pace,
    )


def stream_weekly_losses(
    spark: SparkSession, source: str, table: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain totals by province and event start week. Late reports update past weeks."""
    week_start = trunc(START_DATE, "week")
    is_late = datediff(to_date("loaded_at"), week_start) > LATE_AFTER_DAYS
    totals_df = (
        filter_not_null(stream_table(spark, source, pace), START_DATE)
        .groupBy(*labels("province"), week_start.alias("week_start"))
        .agg(
            record_count(),
            total_loss(),
            total_farmers(),
            count_if(is_late).alias("late_records"),
        )
    )
    keys = ["province", "week_start"]
    return upsert_streaming_totals(
        totals_df, source, keys, year("week_start"), table, pace
    )


def stream_farmer_alerts(
    spark: SparkSession,
    source: str,
    registry: str,
    table: str,
    alerts: str,
    one_in: int = 5,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Alert once when a named disaster affects at least 1/`one_in` of a place's registered farmers.

    A row is appended to `alerts` when a group first reaches the threshold. `table` holds the
    running total of every alerted group.
    """
    keys = [*PLACE_COLUMNS, *DISASTER_KEY_COLUMNS]
    registered_farmers = col("registered_rice_farmers")
    registry_df = registry_by_place(read_table(spark, registry), label).filter(
        registered_farmers > 0
    )
    threshold_met_df = (
        filter_not_null(stream_table(spark, source, pace), START_DATE)
        .filter(col("farmers_affected") > 0)
        .select(*labels(*PLACE_COLUMNS), *disaster_key(), "farmers_affected")
        .filter(isnotnull("disaster_name"))
        .join(prepare_lookup_side(registry_df), list(PLACE_COLUMNS))
        .groupBy(*keys)
        .agg(
            *sums("farmers_affected"),
            F.max(registered_farmers).alias("registered_rice_farmers"),
        )
        .filter(col("farmers_affected") >= registered_farmers / one_in)
    )

    def write_alerts_and_totals(updates_df: DataFrame) -> None:
        with cached(updates_df):
            alerts_df = read_table_if_exists(updates_df.sparkSession, alerts)
            new_alerts_df = (
                updates_df
                if alerts_df is None
                else updates_df.join(alerts_df, keys, "left_anti")
            )
            append_table(
                new_alerts_df.withColumn("raised_at", localtimestamp()), alerts
            )
            upsert(updates_df, keys, col("start_year"), table)

    return for_each_aggregate_update(
        threshold_met_df, source, write_alerts_and_totals, table, pace
    )


def stream_quarantine_counts(
    spark: SparkSession,
    inbox: str,
    table: str,
    roll_up_every: int = 100,
    pace: TriggerConfig = AVAILABLE_NOW,
    processed: str | None = None,
) -> StreamingQuery:
    """Maintain the row count, file count and first and last seen dates for each error reason.

    Reasons include cell values, so their cardinality is unbounded. Each batch therefore appends only
    its partial counts to `table`, and `read_reason_counts` aggregates them. To keep reads fast, a
    rollup is written to `<table>_rolled_up` every `roll_up_every` batches. File statuses are
    recorded in the table's ledger.
    """

    def append_counts(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        ledger = Ledger(session, table)
        checked_files = check_error_files(ledger.unconsumed(batch_df))
        batch_id = ledger.next_run()
        with ledger.run(get_file_statuses(checked_files)):
            # An interrupted batch consumes no files, and the next batch overwrites its partition.
            write_batch(
                _aggregate_by_reason(reasons_by_file(checked_files)), batch_id, table
            )
        if (batch_id + 1) % roll_up_every == 0:
            rollup_df = read_reason_counts(session, table).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
            replace_table(rollup_df, _rolled_up(table))

    return for_each_file_batch(spark, inbox, append_counts, table, pace, processed)


def read_reason_counts(spark: SparkSession, table: str) -> DataFrame:
    """Return the current totals from `stream_quarantine_counts`, one row per error reason."""
    counts_df = read_table(spark, table)
    rollup_df = read_table_if_exists(spark, _rolled_up(table))
    if rollup_df is not None and (rollup_row := rollup_df.first()):
        counts_df = rollup_df.unionByName(
            counts_df.filter(col("batch_id") > rollup_row.batch_id)
        )
    return _aggregate_by_reason(counts_df)


def _rolled_up(table: str) -> str:
    return f"{table.rstrip('/')}_rolled_up"


def _aggregate_by_reason(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("error_reason").agg(
        *sums("row_count", "file_count"),
        *to_aliased_columns(first_seen="min(first_seen)", last_seen="max(last_seen)"),
    )

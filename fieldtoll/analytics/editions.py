"""Validation and snapshot history for provincial registry sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, to_date

from fieldtoll.core.columns import derive
from fieldtoll.core.distribution import prepare_lookup_side, spread
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import labels, to_aliased_columns, sums
from fieldtoll.functions.numbers import safe_ratio
from fieldtoll.functions.text import label, trim_whitespace
from fieldtoll.operators.intervals import join_as_of
from fieldtoll.operators.ranking import last_per_key, with_predecessor
from fieldtoll.operators.registry import (
    GRAND_TOTAL_ROW,
    check_registry_files,
    filter_registry_snapshots,
    farmer_count,
    is_municipality_row,
    extract_registry_rows,
)
from fieldtoll.schemas import PLACE_COLUMNS, REGISTRY_SHEET_HEADERS, START_DATE

_FIRST_DATA_ROW = 2


def check_subtotals(sheets: DataFrame) -> DataFrame:
    """Compare each municipality's farmer subtotal with the sum of the village rows below it.

    Each sheet is a single array value, so it can be split into sections without a shuffle.
    """
    has_content = " OR ".join(
        f"entry.{field} != ''" for field in REGISTRY_SHEET_HEADERS
    )
    is_total = f"{label('entry.place_name')} <=> '{GRAND_TOTAL_ROW}'"
    parsed_rows = f"""transform(sheet_rows, (entry, index) -> struct(
        index + {_FIRST_DATA_ROW} AS sheet_row,
        entry.place_name AS name,
        {farmer_count("entry")} AS farmers,
        {is_municipality_row("entry")} AS is_heading,
        ({has_content}) AND NOT {is_total} AS used))"""
    heading_indices = "array_compact(transform(entries, (entry, at) -> if(entry.is_heading, at, NULL)))"
    section_end = "coalesce(get(headings, number + 1), size(entries)) - 1"
    sections = f"""transform(headings, (first, number) -> struct(
        entries[first].sheet_row AS sheet_row,
        {trim_whitespace("entries[first].name")} AS municipality,
        bigint({section_end} - first) AS village_rows,
        entries[first].farmers AS stated_farmers,
        aggregate(sequence(first, {section_end}), 0L,
            (total, at) -> total + if(at = first, 0, entries[at].farmers)) AS village_farmers))"""
    parsed_sheets = derive(
        spread(sheets),
        {"entries": f"filter({parsed_rows}, entry -> entry.used)"},
        {"headings": heading_indices},
    )
    return parsed_sheets.selectExpr("file_id", f"inline({sections})").selectExpr(
        "*", "stated_farmers = village_farmers AS agrees"
    )


def edition_changes(sheets: DataFrame) -> DataFrame:
    """Return municipalities `added`, `dropped` or `recounted` since the province's previous snapshot."""
    snapshots = materialize(filter_registry_snapshots(check_registry_files(sheets)))
    farmer_counts = _sum_farmers_by_municipality(snapshots)
    snapshot_pairs = materialize(
        with_predecessor(
            snapshots.drop("municipalities"),
            "province",
            "arrived_at",
            "file_id",
            "previous_file_id",
        )
        .filter(isnotnull("previous_file_id"))
        .drop("arrived_at")
    )
    pair_lookup = prepare_lookup_side(snapshot_pairs)

    def get_snapshot_counts(file_id_col: str, farmers_col: str) -> DataFrame:
        return farmer_counts.toDF(file_id_col, "municipality", farmers_col).join(
            pair_lookup, file_id_col
        )

    join_keys = ["file_id", "municipality", "province", "previous_file_id"]
    change_kind = "if(old_farmers IS NULL, 'added', if(new_farmers IS NULL, 'dropped', 'recounted'))"
    return (
        get_snapshot_counts("file_id", "new_farmers")
        .join(get_snapshot_counts("previous_file_id", "old_farmers"), join_keys, "full")
        .filter("old_farmers IS DISTINCT FROM new_farmers")
        .selectExpr(
            *join_keys, f"{change_kind} AS change_kind", "old_farmers", "new_farmers"
        )
    )


def share_affected_as_of(records: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute each record's share of farmers affected, using its province's snapshot as of the start date."""
    snapshots = materialize(filter_registry_snapshots(check_registry_files(sheets)))
    arrivals = snapshots.drop("municipalities").withColumn(
        "valid_from", to_date("arrived_at")
    )
    versions = last_per_key(
        arrivals, ["province", "valid_from"], ["arrived_at", "file_id"]
    )
    normalized_records = records.select(
        "record_id", *labels(*PLACE_COLUMNS), START_DATE, "farmers_affected"
    )
    return (
        join_as_of(
            normalized_records, START_DATE, versions.drop("arrived_at"), "province"
        )
        .join(
            prepare_lookup_side(_sum_farmers_by_municipality(snapshots)),
            ["file_id", "municipality"],
            "left",
        )
        .select(
            "record_id",
            "file_id",
            "registered_rice_farmers",
            *to_aliased_columns(
                share_affected=safe_ratio("farmers_affected", "registered_rice_farmers")
            ),
        )
    )


def _sum_farmers_by_municipality(snapshots: DataFrame) -> DataFrame:
    grouped = extract_registry_rows(snapshots).groupBy("file_id", "municipality")
    return materialize(grouped.agg(*sums("registered_rice_farmers")))

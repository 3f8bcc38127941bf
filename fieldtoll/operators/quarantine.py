"""Parse quarantined rows, count rejection reasons and find rows that can be released."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtoll.core.columns import (
    derive,
    fill_null_defaults,
    cast_text_columns,
    filter_not_null,
)
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import labels, to_aliased_columns
from fieldtoll.operators.places import attach_codes, normalize_places
from fieldtoll.operators.ranking import with_frequency_rank
from fieldtoll.operators.record_files import STRICT_SUFFIXES, check_files
from fieldtoll.operators.validation import failed_only_on_code, failed_rules
from fieldtoll.schemas import (
    GRAND_TOTAL,
    MEASURE_COLUMNS,
    LINEAGE_COLUMNS,
    QUARANTINE_COLUMNS,
    QUARANTINE_REQUIRED_COLUMNS,
    REJECT_TYPES,
)
from fieldtoll.sources.csv_files import extract_csv_records, parse_csv_files
from fieldtoll.sources.ledger import IS_LOADED_SQL

UNKNOWN_TEXT = "Unknown"
_DEFAULTS = {
    **{
        name: UNKNOWN_TEXT
        for name in QUARANTINE_COLUMNS
        if REJECT_TYPES[name] == "string"
    },
    **{name: 0 for name in QUARANTINE_COLUMNS if name in MEASURE_COLUMNS},
}


def check_error_files(files: DataFrame) -> DataFrame:
    """Parse the CSV files of an error inbox and add each file's validation status.

    The sanitizer writes a header even when there are no rejects, so a file without a header is
    reported as missing columns rather than as empty.
    """
    header_fallbacks = {
        "header": "nvl(header, array())",
        "well_formed": "header IS NULL OR well_formed",
    }
    return check_files(
        derive(parse_csv_files(files, STRICT_SUFFIXES), header_fallbacks),
        QUARANTINE_REQUIRED_COLUMNS,
    )


def parse_quarantine_rows(checked_files: DataFrame) -> DataFrame:
    """Parse the accepted error files into typed rows, each with its `file_id` and `row_no`."""
    raw_records = extract_csv_records(
        checked_files.filter(IS_LOADED_SQL), {name: name for name in QUARANTINE_COLUMNS}
    )
    return to_quarantine_schema(cast_text_columns(raw_records, REJECT_TYPES))


def to_quarantine_schema(rejects: DataFrame) -> DataFrame:
    """Conform typed rejects to the quarantine schema. Null text is `Unknown`, null measures 0."""
    return fill_null_defaults(rejects, _DEFAULTS).select(
        *LINEAGE_COLUMNS, *QUARANTINE_COLUMNS
    )


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Count rows per full rejection message."""
    return quarantine.groupBy("error_reason").agg(
        *to_aliased_columns(row_count="count(*)")
    )


def ranked_reasons(quarantine: DataFrame) -> DataFrame:
    """Return `reason_counts` with each message's `frequency_rank`. Ties share a rank."""
    return with_frequency_rank(materialize(reason_counts(quarantine)), "row_count")


def reasons_by_file(checked_files: DataFrame) -> DataFrame:
    """Count rows per accepted error file and rejection message, with the file's arrival date."""
    passthrough_cols = ["file_id", "arrived_at"]
    column_mapping = {"error_reason": "error_reason"}
    arrival_date = "date(arrived_at)"
    return (
        extract_csv_records(
            checked_files.filter(IS_LOADED_SQL), column_mapping, passthrough_cols
        )
        .fillna(UNKNOWN_TEXT)
        .groupBy("error_reason", *passthrough_cols)
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                file_count="1L",
                first_seen=arrival_date,
                last_seen=arrival_date,
            )
        )
    )


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """Aggregate failed rows by province and rule: count, sole-cause count and total loss."""
    return (
        quarantine.select(*labels("province"), GRAND_TOTAL, "error_reason")
        .selectExpr("*", f"{failed_rules('error_reason')} AS rules")
        .selectExpr("*", "explode_outer(rules) AS rule_name")
        .groupBy("province", "rule_name")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                sole_cause_count="count_if(size(rules) = 1)",
                loss_php=f"sum({GRAND_TOTAL})",
            )
        )
    )


def releasable_rows(
    quarantine: DataFrame, lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return rows rejected only for an unknown place that now resolves, with its names and code."""
    candidates = quarantine.filter(failed_only_on_code("error_reason"))
    return filter_not_null(
        attach_codes(normalize_places(candidates, aliases), lookup), "psgc_code"
    )

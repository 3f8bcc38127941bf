"""Validate CSV files of loss records and parse their rows. Inputs come from `parse_csv_files`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from fieldtoll.core.columns import derive, fill_null_defaults, cast_text_columns
from fieldtoll.functions.csv_text import split_fields
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.functions.text import is_non_empty, label, literal_array, trim_whitespace
from fieldtoll.schemas import (
    AREA_COLUMNS,
    METADATA_COLUMNS,
    END,
    GRAND_TOTAL,
    LABEL_COLUMNS,
    LOSS_COLUMNS,
    PLACE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    START_DATE,
)
from fieldtoll.sources.csv_files import (
    extract_csv_records,
    header_is,
    missing_headers_sql,
    has_suffix_sql,
)
from fieldtoll.sources.ledger import IGNORED, IS_LOADED_SQL, LOADED, FILE_STATUS_COLUMNS

STRICT_SUFFIXES = (".csv",)
LENIENT_SUFFIXES = (".csv", ".CSV")
STRICT_REQUIRED_COLUMNS = ("year", START_DATE, *PLACE_COLUMNS, GRAND_TOTAL)
LENIENT_REQUIRED_COLUMNS = (START_DATE, END)

_RESERVED_NAMES = ("", "absent", "arrived_at", *METADATA_COLUMNS)

# Defaults for empty fields in a lenient import. The place default also covers missing columns.
_PLACE_DEFAULT = "UNKNOWN"
_FIELD_DEFAULTS = {
    **dict.fromkeys((*LABEL_COLUMNS, "sanitation_remarks"), "Unknown"),
    **dict.fromkeys((*AREA_COLUMNS, *LOSS_COLUMNS), 0),
}


def check_files(
    files: DataFrame,
    required: Sequence[str],
    *layouts: Sequence[str],
    suffixes: Sequence[str] = STRICT_SUFFIXES,
) -> DataFrame:
    """Validate each file and add `status`, `missing_columns` (for that status) and `rows_loaded`.

    If any `layouts` are given, a file must have exactly the columns of one of them.
    """
    missing_headers = missing_headers_sql(required)
    matches_layout = " OR ".join(map(header_is, layouts)) or "true"
    status_sql = f"""CASE
        WHEN NOT {has_suffix_sql(suffixes)} THEN '{IGNORED}'
        WHEN read_error IS NOT NULL THEN 'unreadable'
        WHEN header IS NULL THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN size({missing_headers}) > 0 THEN 'missing_columns'
        WHEN NOT ({matches_layout}) THEN 'schema_mismatch'
        ELSE '{LOADED}' END"""
    return derive(
        files,
        {"status": status_sql},
        {
            "missing_columns": f"if(status = 'missing_columns', array_join({missing_headers}, ','), NULL)",
            "rows_loaded": f"if({IS_LOADED_SQL}, record_count, 0L)",
        },
    )


def get_file_statuses(checked_files: DataFrame) -> DataFrame:
    """Return one status row per file, even if it was read in multiple splits."""
    return checked_files.filter("piece = 0").select(*FILE_STATUS_COLUMNS)


def first_header(checked_files: DataFrame) -> list[str] | None:
    """Return the header of the loaded file that arrived first, or None if no file is loaded."""
    first_file = (
        checked_files.filter(IS_LOADED_SQL)
        .orderBy("arrived_at", "file_id")
        .select("header")
        .first()
    )
    return None if first_file is None else first_file["header"]


def all_headers(checked_files: DataFrame) -> list[str]:
    """Return the distinct header names of all loaded files. These become the table's schema."""
    names = checked_files.filter(IS_LOADED_SQL).selectExpr("explode(header)").distinct()
    return sorted(name for (name,) in names.collect())


def column_names(
    headers: Iterable[str], existing: Sequence[str] = ()
) -> dict[str, str]:
    """Return a mapping from table column name to CSV header.

    Spark column names are case-insensitive. Underscores are appended to any header that is empty,
    differs from another column only by case, or collides with a metadata column.
    """
    used_names = {name.lower(): name for name in (*existing, *RECORD_COLUMNS)}
    used_names.update(dict.fromkeys(_RESERVED_NAMES))
    column_mapping = {}
    for header in dict.fromkeys(headers):
        name = header
        while (
            name in column_mapping or used_names.setdefault(name.lower(), name) != name
        ):
            name += "_"
        column_mapping[name] = header
    return column_mapping


def parse_records(
    checked_files: DataFrame,
    column_mapping: Mapping[str, str],
    date_format: str | None = None,
    passthrough_cols: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse loaded files into typed rows, cleaning places and codes. Unknown columns stay text."""
    raw_records = extract_csv_records(
        checked_files.filter(IS_LOADED_SQL), column_mapping, passthrough_cols
    )
    records = cast_text_columns(raw_records, RECORD_TYPES, date_format)
    cleanup_exprs = {
        **{name: label(name) for name in PLACE_COLUMNS},
        "psgc_code": trim_whitespace("psgc_code"),
    }
    return derive(
        records,
        {name: expr for name, expr in cleanup_exprs.items() if name in column_mapping},
    )


def with_lenient_defaults(records: DataFrame) -> DataFrame:
    """Fill empty fields in the output of `parse_records` with defaults.

    Columns missing from the source file stay null, except for the place columns.
    """
    return fill_null_defaults(records, _FIELD_DEFAULTS).fillna(
        _PLACE_DEFAULT, list(PLACE_COLUMNS)
    )


def profile_schema_drift(files: DataFrame) -> DataFrame:
    """Report when each column appears in the well-formed CSV files and how often it is populated.

    Fields are counted inside each file's row, so only one row per file and column is aggregated.
    """
    non_empty_counts_sql = f"""aggregate(records, array_repeat(0, size(header)), (counts, record) ->
        zip_with(counts, {split_fields("record")}, (count, cell) -> count + int({is_non_empty("cell")})))"""
    file_stats = to_aliased_columns(
        day="date(arrived_at)", present="size(records)", filled=non_empty_counts_sql
    )
    is_record_column = f"array_contains({literal_array(RECORD_COLUMNS)}, column_name)"
    return (
        check_files(files, required=(), suffixes=LENIENT_SUFFIXES)
        .filter(IS_LOADED_SQL)
        .select("header", "piece", *file_stats)
        .selectExpr("*", "explode(array_distinct(header)) AS column_name")
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                is_record_column=is_record_column,
                file_count="count_if(piece = 0)",
                first_seen="min(day)",
                last_seen="max(day)",
                row_count="sum(present)",
                filled_count="sum(element_at(filled, int(array_position(header, column_name))))",
            )
        )
    )

"""Parse the rice-farmer registry's provincial sheets and enrich records with their figures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldtoll.core.columns import derive, add_pushdown_barrier, add_missing_columns
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.functions.measures import finite_sums, to_aliased_columns, sums
from fieldtoll.functions.numbers import (
    nearest_integer,
    zero_if_null,
    percentage,
    to_number,
)
from fieldtoll.functions.text import (
    label,
    literal,
    matches,
    null_if_in,
    trim_whitespace,
    upper_cased,
)
from fieldtoll.operators.places import Cleaner
from fieldtoll.schemas import PLACE_COLUMNS, REGISTRY_SHEET_HEADERS
from fieldtoll.sources.ledger import IS_LOADED_SQL, LOADED
from fieldtoll.sources.workbooks import SheetSpec, scan_workbooks

# The province appears only in the file name.
PROVINCE_IN_FILE_NAME = "(?is)RSBSA (.*?) Rice Farmers"
# Uppercase names distinguish municipality rows from village rows.
UPPERCASE_NAME_PATTERN = r"(?U)\A[\s.-]*+\p{Lu}[\p{Lu}\s.-]*+\z"
# Label of a sheet's last row. In uppercase, it also matches the municipality pattern.
GRAND_TOTAL_ROW = "GRAND TOTAL"


@dataclass(frozen=True)
class RegistryLayout:
    """File naming and sheet layout of provincial workbooks. Patterns are Java regular expressions.

    `headers` maps each header to `place_name`, `farmer_count` or `rice_area`. The first group of
    `province_pattern` captures the province from the file name.
    """

    headers: Mapping[str, str] | None = None
    province_pattern: str = PROVINCE_IN_FILE_NAME
    municipality_pattern: str = UPPERCASE_NAME_PATTERN

    def sheet(self) -> SheetSpec:
        default_headers = {
            header: name for name, header in REGISTRY_SHEET_HEADERS.items()
        }
        return SheetSpec(
            tuple(REGISTRY_SHEET_HEADERS), dict(self.headers or default_headers)
        )


DEFAULT_REGISTRY_LAYOUT = RegistryLayout()


def is_municipality_row(row: str, pattern: str = UPPERCASE_NAME_PATTERN) -> str:
    """Return a SQL predicate for subtotal rows: a name matching `pattern` and both figures set."""
    name_matches = matches(f"{row}.place_name", pattern)
    return f"coalesce({name_matches} AND {row}.farmer_count != '' AND {row}.rice_area != '', false)"


def farmer_count(row: str) -> str:
    """Return SQL for a sheet row's farmer count, which is 0 if the cell is not a plain number."""
    return zero_if_null(nearest_integer(to_number(f"{row}.farmer_count")))


def check_registry_files(
    files: DataFrame, layout: RegistryLayout = DEFAULT_REGISTRY_LAYOUT
) -> DataFrame:
    """Validate each registry file and add its `province`, `status` and `municipalities` array.

    `files` holds either workbooks in `content` or already decoded sheets in `sheet_rows`.
    """
    sheet_spec = layout.sheet()
    if "sheet_rows" in files.columns:
        decoded = derive(files, {"problem": "if(size(sheet_rows) = 0, 'empty', NULL)"})
        sheets = add_missing_columns(decoded, absent="array<string>")
    else:
        sheets = scan_workbooks(files, sheet_spec)
    province_sql = label(
        f"regexp_extract(file_name, {literal(layout.province_pattern)}, 1)"
    )
    status_sql = f"""CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN province IS NULL THEN 'no_province'
        WHEN size(absent) > 0 THEN 'missing_columns'
        WHEN size(municipalities) = 0 THEN 'no_municipalities'
        ELSE '{LOADED}' END"""
    missing_headers = ", ".join(
        f"if(array_contains(absent, '{name}'), {literal(header)}, NULL)"
        for header, name in sheet_spec.headers.items()
    )
    is_municipality = is_municipality_row("entry", layout.municipality_pattern)
    extraction_exprs = {
        "province": null_if_in(province_sql, ""),
        "municipalities": f"filter(sheet_rows, entry -> {is_municipality})",
    }
    return derive(
        add_pushdown_barrier(
            derive(sheets, extraction_exprs).drop("sheet_rows"), *extraction_exprs
        ),
        {"status": status_sql},
        {
            "missing_columns": f"if(status = 'missing_columns', concat_ws(',', {missing_headers}), NULL)",
            "rows_loaded": f"if({IS_LOADED_SQL}, size(municipalities), 0L)",
        },
    ).drop("problem", "absent")


def filter_registry_snapshots(checked_files: DataFrame) -> DataFrame:
    """Return the valid registry files, each of which has a province and at least one municipality."""
    return checked_files.filter(IS_LOADED_SQL).select(
        "province", "file_id", "arrived_at", "municipalities"
    )


def extract_registry_rows(snapshots: DataFrame) -> DataFrame:
    """Explode `filter_registry_snapshots` output into registry rows with `file_id` and `row_no`."""
    return snapshots.selectExpr(
        "*", "posexplode(municipalities) AS (index, entry)"
    ).selectExpr(
        "province",
        f"{trim_whitespace('entry.place_name')} AS municipality",
        f"{farmer_count('entry')} AS registered_rice_farmers",
        f"{zero_if_null(to_number('entry.rice_area'))} AS total_declared_rice_area_ha",
        "file_id",
        "index + 1L AS row_no",
        "arrived_at",
    )


def registry_by_place(registry: DataFrame, clean: Cleaner = upper_cased) -> DataFrame:
    """Sum registered farmers and rice area per cleaned place to prevent join fan-out."""
    return (
        registry.groupBy(
            *to_aliased_columns(**{name: clean(name) for name in PLACE_COLUMNS})
        )
        .agg(
            *sums("registered_rice_farmers"),
            *finite_sums("total_declared_rice_area_ha"),
        )
        .fillna(0)
    )


def with_registry_figures(records: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Add the registered farmers, rice area and percentage of farmers affected for each record.

    All three are null if the record's place is not in the registry or `registry` is None.
    """
    if registry is None:
        enriched = add_missing_columns(
            records,
            registered_rice_farmers="bigint",
            total_declared_rice_area_ha="double",
        )
    else:
        join_keys = {name: f"registry_{name}" for name in PLACE_COLUMNS}
        registry_lookup = prepare_lookup_side(
            registry_by_place(registry).withColumnsRenamed(join_keys)
        )
        join_conditions = [
            expr(f"{upper_cased(name)} = {key}") for name, key in join_keys.items()
        ]
        enriched = records.join(registry_lookup, join_conditions, "left").drop(
            *join_keys.values()
        )
    pct_affected = percentage("farmers_affected", "registered_rice_farmers")
    return derive(enriched, {"percentage_farmers_affected": pct_affected})

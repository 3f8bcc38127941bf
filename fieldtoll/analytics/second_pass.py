"""Apply unambiguous repairs to rows rejected by the sanitizer and revalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from fieldtoll.analytics.date_recovery import IS_REJECTED_DATE, with_proposed_dates
from fieldtoll.analytics.spellings import find_nearest_known_names
from fieldtoll.core.columns import derive, filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side, spread
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.text import sheet_label
from fieldtoll.operators.periods import STATED_YEAR
from fieldtoll.operators.places import resolve_alias_chains, build_place_lookup
from fieldtoll.operators.validation import RULES, error_reason
from fieldtoll.schemas import END, PLACE_COLUMNS, START_DATE

_LACKS_CODE = RULES["code"].fails_if
_PERIOD = f"concat({START_DATE}, '/', {END})"


def with_repairs(
    rejects: DataFrame, lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Repair stored rejects and recompute `error_reason`, which is empty if no errors remain.

    In addition to the sanitizer's columns, the input needs `RAW_DATE_COLUMNS` and `typed_name`, the
    cleaned municipality before alias resolution. `changes` lists each `repair` with its `old_value`
    and `new_value`, in this order:

    - `date`: the date cell has exactly one alternative interpretation, which becomes the period.
    - `year`: the Year cell is not numeric, so the year is derived from the start date.
    - `alias`: the place has no PSGC code, but the last name in its alias chain does.
    - `spelling`: otherwise, exactly one name in the province is one edit away, and it has a code.

    Provinces and measures are never modified.
    """
    year_exprs = {"stated_year": STATED_YEAR, "year": f"bigint(year({START_DATE}))"}
    with_dates = derive(_with_recovered_dates(rejects), year_exprs)
    is_spelling_repair = "by_alias IS NULL AND by_spelling IS NOT NULL"
    repairs = {
        "date": ("old_date IS NOT NULL", "old_date", _PERIOD),
        "year": (
            "stated_year IS NULL AND year IS NOT NULL",
            "year_original",
            "string(year)",
        ),
        "alias": ("by_alias IS NOT NULL", "municipality", "by_alias.name"),
        "spelling": (is_spelling_repair, "municipality", "by_spelling.name"),
    }
    changes_sql = ", ".join(
        f"if({condition}, struct('{name}' AS repair, {old} AS old_value, {new} AS new_value), NULL)"
        for name, (condition, old, new) in repairs.items()
    )
    repaired = derive(
        _with_proposed_places(with_dates, rejects.filter(_LACKS_CODE), lookup, aliases),
        {
            "changes": f"array_compact(array({changes_sql}))",
            "stated_year": "coalesce(stated_year, year)",
            "municipality": "coalesce(by_alias.name, by_spelling.name, municipality)",
            "psgc_code": "coalesce(by_alias.code, by_spelling.code, psgc_code)",
        },
        {"error_reason": error_reason()},
    )
    return repaired.select(*rejects.columns, "changes")


def _with_recovered_dates(rejects: DataFrame) -> DataFrame:
    """Apply unambiguously recovered periods and record the original date text as `old_date`."""
    preserved_columns = (START_DATE, END, "sanitation_remarks", "year_original")
    date_rejects = spread(rejects.filter(IS_REJECTED_DATE)).withColumn(
        "before", struct(*preserved_columns)
    )
    is_unambiguous = f"{START_DATE} IS NOT NULL AND NOT ambiguous"
    recovered = derive(
        with_proposed_dates(date_rejects),
        {
            **{name: f"before.{name}" for name in preserved_columns},
            **{
                name: f"if({is_unambiguous}, {name}, before.{name})"
                for name in (START_DATE, END)
            },
            "old_date": f"if({is_unambiguous}, date_range_str, NULL)",
        },
    )
    materialized = materialize(recovered.select(*rejects.columns, "old_date"))
    return rejects.filter(f"NOT ({IS_REJECTED_DATE})").unionByName(
        materialized, allowMissingColumns=True
    )


def _with_proposed_places(
    rows: DataFrame, rows_without_code: DataFrame, lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add `by_alias` and `by_spelling` structs of `name` and `code`, computed once per spelling."""
    spellings = materialize(
        rows_without_code.select(*PLACE_COLUMNS, "typed_name").distinct()
    )
    codes = filter_not_null(build_place_lookup(lookup, sheet_label), "psgc_code")
    codes = prepare_lookup_side(codes.toDF("province", "name", "code"))
    resolved_aliases = resolve_alias_chains(aliases)["variant", "current_name"].toDF(
        "typed_name", "name"
    )
    nearest = find_nearest_known_names(
        spellings.select(*PLACE_COLUMNS).distinct(), lookup, max_distance=1
    )
    unique_matches = nearest.filter("tied_names = 1").selectExpr(
        *PLACE_COLUMNS, "suggested_name AS name"
    )

    def build_proposals(
        names: DataFrame, join_keys: list[str], output_column: str
    ) -> DataFrame:
        with_codes = spellings.join(names, join_keys).join(codes, ["province", "name"])
        return with_codes.select(
            *spellings.columns, struct("name", "code").alias(output_column)
        )

    proposals = build_proposals(resolved_aliases, ["typed_name"], "by_alias").join(
        build_proposals(unique_matches, list(PLACE_COLUMNS), "by_spelling"),
        spellings.columns,
        "full",
    )
    return rows.join(
        prepare_lookup_side(materialize(proposals)), spellings.columns, "left"
    )

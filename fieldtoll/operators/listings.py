"""Top-N dashboard queries: latest records, costliest records and costliest groups."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    try_divide,
)
from pyspark.sql.types import NumericType

from fieldtoll.core.columns import derive, nullify_non_finite, quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.functions.numbers import at_cents, finite_or_null, zero_if_null
from fieldtoll.operators.filters import LossFilter, check_bounds
from fieldtoll.operators.ranking import prefilter_top_candidates, top_rows
from fieldtoll.operators.registry import with_registry_figures
from fieldtoll.schemas import (
    GRAND_TOTAL,
    PLACE_COLUMNS,
    DATA_SKIPPING_COLUMNS,
    START_DATE,
    START_YEAR,
)

LATEST_LIMIT = 10_000
LATEST_LIMIT_BOUNDS = (1, 50_000)
COSTLIEST_LIMIT = 100
COSTLIEST_LIMIT_BOUNDS = (1, 5_000)
SUMMARY_LIMIT = 1_000


def latest_first() -> list[Column]:
    """Return the sort order of the detail list, with `record_id` as the final tiebreaker."""
    return [
        desc_nulls_last(START_DATE),
        *map(asc_nulls_last, PLACE_COLUMNS),
        asc("record_id"),
    ]


def get_latest_records(
    records: DataFrame,
    registry: DataFrame | None,
    filters: LossFilter,
    limit: int = LATEST_LIMIT,
    partition_years: Collection[int] = (),
) -> DataFrame:
    """Return the latest records whose period matches the filters, with their registry figures.

    If `partition_years` lists the start years by which the records are partitioned, partitions too
    old to contribute to the result are pruned.
    """
    check_bounds("limit", limit, LATEST_LIMIT_BOUNDS)
    filtered = records.filter(filters.by_period(records.columns))
    candidate_years = [
        year
        for year in partition_years
        if not filters.end_date or year <= filters.end_date.year
    ]
    recent = _prune_to_recent_years(filtered, candidate_years, limit).drop(
        *DATA_SKIPPING_COLUMNS
    )
    latest = top_rows(
        prefilter_top_candidates(recent, START_DATE, limit), latest_first(), limit
    )
    return with_registry_figures(nullify_non_finite(latest), registry)


def _prune_to_recent_years(
    records: DataFrame, years: Collection[int], rows_needed: int
) -> DataFrame:
    """Filter to the latest 1, 2, 4, ... years, stopping once they contain `rows_needed` records.

    Falls back to all records if no step has enough. Each step counts only the years that it adds.
    """
    years_desc = sorted(years, reverse=True)
    uncounted = records
    for step in range(len(years).bit_length()):
        is_recent = col(START_YEAR) >= years_desc[2**step - 1]
        rows_needed -= uncounted.filter(is_recent).count()
        if rows_needed <= 0:
            return records.filter(is_recent)
        uncounted = records.filter(~is_recent)
    return records


def get_costliest_records(
    records: DataFrame,
    registry: DataFrame | None,
    filters: LossFilter,
    limit: int = COSTLIEST_LIMIT,
) -> DataFrame:
    """Return the costliest records whose start date matches the filters.

    Nulls in numeric columns are replaced with 0, except in `volume_loss_mt`.
    """
    check_bounds("limit", limit, COSTLIEST_LIMIT_BOUNDS)
    filtered = records.filter(filters.by_start(records.columns)).drop(
        *DATA_SKIPPING_COLUMNS
    )
    candidates = prefilter_top_candidates(
        nullify_non_finite(filtered), GRAND_TOTAL, limit
    )
    costliest = top_rows(candidates, [desc_nulls_last(GRAND_TOTAL), "record_id"], limit)
    enriched = with_registry_figures(costliest, registry)
    numeric_cols = [
        field.name
        for field in enriched.schema
        if isinstance(field.dataType, NumericType)
    ]
    zero_fill_exprs = {
        name: zero_if_null(quoted(name))
        for name in numeric_cols
        if name != "volume_loss_mt"
    }
    return derive(enriched, zero_fill_exprs)


def costliest_groups_first() -> list[Column]:
    """Return the sort order of the province summary."""
    tiebreakers = map(asc_nulls_last, ("province", "disaster_category"))
    return [expr(at_cents("total_losses_php")).desc_nulls_last(), *tiebreakers]


def province_summary(
    records: DataFrame, registry: DataFrame, limit: int = SUMMARY_LIMIT
) -> DataFrame:
    """Rank province and disaster category pairs by loss, with the percentage of farmers affected.

    Names are not normalized. Affected farmers are summed over records, so they can exceed 100% of
    registered farmers. `row_no` gives the order; numeric nulls become 0 only after ranking.
    """
    loss_totals = records.groupBy("province", "disaster_category").agg(
        *to_aliased_columns(
            total_losses_php=f"sum({finite_or_null(GRAND_TOTAL)})",
            total_farmers_affected="sum(farmers_affected)",
            number_of_events="count(*)",
        )
    )
    registry_totals = registry.groupBy("province").agg(
        *to_aliased_columns(
            total_registered_farmers="sum(registered_rice_farmers)",
            total_rice_area=f"sum({finite_or_null('total_declared_rice_area_ha')})",
        )
    )
    pct_affected = (
        try_divide("total_farmers_affected", "total_registered_farmers") * 100
    )
    return (
        top_rows(loss_totals, costliest_groups_first(), limit)
        .join(prepare_lookup_side(registry_totals), "province", "left")
        .select(
            "row_no",
            "province",
            "disaster_category",
            "total_losses_php",
            "total_farmers_affected",
            "total_registered_farmers",
            pct_affected.alias("pct_farmers_affected"),
            "number_of_events",
            "total_rice_area",
        )
        .fillna(0)
    )

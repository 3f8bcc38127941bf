"""Totals by place, commodity and disaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number

from fieldtoll.core.columns import derive, filter_not_null
from fieldtoll.functions.measures import (
    DISASTER_KEY_COLUMNS,
    disaster_key,
    labels,
    deterministic_max_by,
    to_aliased_columns,
    record_count,
    sums,
    total_farmers,
    total_loss,
)
from fieldtoll.functions.numbers import at_cents, is_positive, safe_ratio
from fieldtoll.functions.text import upper_cased
from fieldtoll.schemas import (
    END,
    GRAND_TOTAL,
    PLACE_COLUMNS,
    START_DATE,
    TEXT_FILTER_COLUMNS,
    TOTAL_AREA,
)

CUBE_DIMENSIONS = {
    "province": upper_cased("province"),
    "disaster_category": upper_cased("disaster_category"),
    "commodity": upper_cased("commodity"),
    "year": "year",
    "quarter": f"quarter({START_DATE})",
}
_TOTAL_COLUMNS = ("record_count", "total_loss_php", "farmers_affected")


def build_loss_cube(records: DataFrame) -> DataFrame:
    """Aggregate all 32 grouping sets of the five dashboard dimensions, normalized like the filters.

    `rolled_up` is a bitmask of the omitted dimensions, from 16 for province to 1 for quarter.
    Records are pre-aggregated to the finest grain, so the cube expands only those totals.
    """
    return (
        records.groupBy(*to_aliased_columns(**CUBE_DIMENSIONS))
        .agg(record_count(), total_loss(), total_farmers())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            *to_aliased_columns(rolled_up="int(grouping_id())"), *sums(*_TOTAL_COLUMNS)
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *_TOTAL_COLUMNS)
    )


def get_filter_options(records: DataFrame) -> DataFrame:
    """Return each text filter's distinct values with their record counts and start date ranges."""
    return (
        records.unpivot(START_DATE, list(TEXT_FILTER_COLUMNS), "field", "value")
        .filter("value != ''")
        .groupBy("field", *to_aliased_columns(option_value=upper_cased("value")))
        .agg(
            record_count(),
            *to_aliased_columns(
                first_start=f"min({START_DATE})", last_start=f"max({START_DATE})"
            ),
        )
    )


def compute_yearly_place_losses(records: DataFrame) -> DataFrame:
    """Sum losses and affected farmers by place and the stored `year` column."""
    valid_records = filter_not_null(records, *PLACE_COLUMNS, "year")
    return valid_records.groupBy(*labels(*PLACE_COLUMNS), "year").agg(
        total_loss("loss_php"), total_farmers()
    )


def rank_municipalities_by_loss(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` municipalities by loss per province and year, with their loss share."""
    province_window = Window.partitionBy("province", "year")
    rank_window = province_window.orderBy(
        expr(at_cents("loss_php")).desc(), "municipality"
    )
    return (
        compute_yearly_place_losses(records)
        .withColumn("province_loss", F.sum("loss_php").over(province_window))
        .withColumn("place_rank", row_number().over(rank_window))
        .filter(col("place_rank") <= top_n)
        .selectExpr(
            "province",
            "year",
            "place_rank",
            "municipality",
            "loss_php",
            "farmers_affected",
            f"{safe_ratio('loss_php', 'province_loss')} AS share_of_province",
        )
    )


def summarize_named_disasters(records: DataFrame) -> DataFrame:
    """Summarize each named disaster's period, affected places, loss and worst-hit province."""
    period_aggs = to_aliased_columns(
        first_day="min(first_day)", last_day="max(last_day)"
    )
    date_exprs = {"first_day": START_DATE, "last_day": f"greatest({START_DATE}, {END})"}
    return (
        derive(filter_not_null(records, START_DATE, "disaster_name"), date_exprs)
        .groupBy(*disaster_key(), *labels(*PLACE_COLUMNS))
        .agg(*period_aggs, record_count(), total_loss(), total_farmers())
        .filter("disaster_name IS NOT NULL")
        .groupBy(*DISASTER_KEY_COLUMNS, "province")
        .agg(
            *period_aggs,
            *sums(*_TOTAL_COLUMNS),
            *to_aliased_columns(places_hit="count(province, municipality)"),
        )
        .groupBy(*DISASTER_KEY_COLUMNS)
        .agg(
            *period_aggs,
            *sums("record_count"),
            *to_aliased_columns(provinces_hit="count(province)"),
            *sums("places_hit", "total_loss_php", "farmers_affected"),
            deterministic_max_by("province", by=at_cents("total_loss_php")).alias(
                "worst_province"
            ),
        )
    )


def compute_commodity_shares(records: DataFrame) -> DataFrame:
    """Compute each commodity's share of its province's positive losses, and loss per unit area."""
    area_filter = f"FILTER (WHERE {is_positive(TOTAL_AREA)})"
    loss_per_unit = (
        f"sum({GRAND_TOTAL}) {area_filter} / sum({TOTAL_AREA}) {area_filter}"
    )
    province_window = Window.partitionBy("province")
    sort_order = [expr(at_cents("loss_php")).desc(), asc_nulls_last("commodity")]
    province_loss = F.sum("loss_php").over(province_window)
    return (
        records.filter(is_positive(GRAND_TOTAL))
        .groupBy(*labels("province", "commodity"))
        .agg(total_loss("loss_php"), *to_aliased_columns(loss_per_unit=loss_per_unit))
        .select(
            "province",
            "commodity",
            "loss_php",
            (col("loss_php") / province_loss).alias("share"),
            (
                F.sum("loss_php").over(province_window.orderBy(*sort_order))
                / province_loss
            ).alias("cumulative_share"),
            "loss_per_unit",
        )
    )

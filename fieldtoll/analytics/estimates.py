"""Approximate quantiles and distinct counts using mergeable sketches, in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, year

from fieldtoll.core.columns import filter_not_null
from fieldtoll.functions.measures import labels, to_aliased_columns, record_count, sums
from fieldtoll.functions.numbers import is_finite
from fieldtoll.functions.text import known_label, label
from fieldtoll.schemas import GRAND_TOTAL, PLACE_COLUMNS, START_DATE

QUANTILES = {"p50_loss_php": 0.5, "p90_loss_php": 0.9, "p99_loss_php": 0.99}


def estimate_loss_quantiles(records: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p90 and p99 loss per disaster category and commodity.

    Each estimate is an observed grand total, with a relative rank error of at most 1 / `accuracy`.
    """
    estimates = percentile_approx(GRAND_TOTAL, list(QUANTILES.values()), accuracy)
    return (
        records.filter(is_finite(GRAND_TOTAL))
        .groupBy(*labels("disaster_category", "commodity"))
        .agg(
            record_count(),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_distinct_counts(records: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct disaster names and place-days by province and year, by province, and overall.

    Coarser grains are rolled up by merging the finest grain's HyperLogLog sketches. At the default
    precision, the standard error is under 1%.
    """
    value_exprs = {
        "distinct_disasters": known_label("disaster_name"),
        "distinct_place_days": f"xxhash64({', '.join(map(label, PLACE_COLUMNS))}, {START_DATE})",
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {precision_bits})"
        for name, expr in value_exprs.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in value_exprs
    }
    grain = "CASE grouping_id() WHEN 0 THEN 'province_year' WHEN 1 THEN 'province' ELSE 'all' END"
    return (
        filter_not_null(records, *PLACE_COLUMNS, START_DATE)
        .groupBy(*labels("province"), year(START_DATE).alias("start_year"))
        .agg(record_count(), *to_aliased_columns(**sketches))
        .rollup("province", "start_year")
        .agg(*to_aliased_columns(grain=grain, **estimates), *sums("record_count"))
        .select("grain", "province", "start_year", "record_count", *value_exprs)
    )

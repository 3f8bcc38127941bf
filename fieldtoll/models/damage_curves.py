"""Model loss as a function of affected area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtoll.core.columns import filter_not_null
from fieldtoll.functions.measures import labels, to_aliased_columns, record_count
from fieldtoll.functions.numbers import is_positive
from fieldtoll.schemas import GRAND_TOTAL, TOTAL_AREA


def damage_curves(records_df: DataFrame, min_records: int = 10) -> DataFrame:
    """Fit a least-squares regression of ln(loss) on ln(area) per commodity and disaster category.

    All fits come from one aggregation of running moments. Groups with fewer than `min_records`
    records or only one distinct area are excluded, and `r_squared` is null if all losses are equal.
    """
    group_keys = ("commodity", "disaster_category")
    return (
        filter_not_null(records_df, *group_keys)
        .filter(is_positive(TOTAL_AREA, GRAND_TOTAL))
        .select(
            *labels(*group_keys),
            *to_aliased_columns(x=f"ln({TOTAL_AREA})", y=f"ln({GRAND_TOTAL})"),
        )
        .groupBy(*group_keys)
        .agg(
            record_count(),
            *to_aliased_columns(
                intercept="regr_intercept(y, x)",
                slope="regr_slope(y, x)",
                r_squared="if(min(y) < max(y), regr_r2(y, x), NULL)",
                areas_differ="min(x) < max(x)",
            ),
        )
        .filter(f"record_count >= {min_records} AND areas_differ")
        .drop("areas_differ")
    )

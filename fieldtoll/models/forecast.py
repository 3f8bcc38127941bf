"""Forecast quarterly losses by province."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    make_date,
    sequence,
    sqrt,
    when,
)

from fieldtoll.core.columns import filter_not_null
from fieldtoll.core.workspace import checkpoint
from fieldtoll.functions.measures import labels, to_aliased_columns, total_loss
from fieldtoll.functions.numbers import is_positive
from fieldtoll.models.holdout import Evaluation
from fieldtoll.schemas import GRAND_TOTAL, START_DATE

log = logging.getLogger(__name__)

# Exponential decay factor: each year's weight relative to the following year.
_YEARLY_DECAY = 0.95
# Weight of the national seasonal pattern, in equivalent years of a province's own history.
_NATIONAL_WEIGHT = 6.0


def forecast_quarters(
    records_df: DataFrame, first_year: int, years: int = 2
) -> Evaluation:
    """Forecast quarterly losses from `first_year` onward, using records that start before it.

    On the ln(1 + loss) scale, the forecast is the province's mean for that quarter, shrunk toward
    its overall level plus the national seasonal effect. Quarters without records count as zero
    loss. The score is the RMSE against reported losses on that scale. The baseline is a seasonal
    naive forecast that repeats the year before `first_year`.
    """
    join_keys = ["province", "year", "quarter"]
    year = col("year")
    quarterly_df = checkpoint(
        filter_not_null(records_df, "province", START_DATE)
        .filter(is_positive(GRAND_TOTAL))
        .groupBy(
            *labels("province"),
            *to_aliased_columns(
                year=f"year({START_DATE})", quarter=f"quarter({START_DATE})"
            ),
        )
        .agg(total_loss("loss"))
    )
    history_df = quarterly_df.filter(year < first_year)
    history_years = first_year - (
        history_df.agg(F.min(year)).first()[0] or first_year - 1
    )
    forecasts_df = checkpoint(
        _estimate_seasonal_levels(history_df, first_year, history_years)
        .withColumn(
            "year", explode(sequence(lit(first_year), lit(first_year + years - 1)))
        )
        .join(quarterly_df, join_keys, "left")
        .fillna(0.0, ["loss"])
    )

    def compute_rmsle(level_column: str) -> Column:
        return sqrt(avg(F.pow(col(level_column) - log1p("loss"), 2)))

    score, baseline = forecasts_df.agg(
        compute_rmsle("level"), compute_rmsle("last_level")
    ).first()
    log.info(
        "Root mean square log error of the forecast: %s; baseline: %s.", score, baseline
    )
    result_df = forecasts_df.select(
        "province",
        make_date(year, col("quarter") * 3 - 2, lit(1)).alias("quarter_start"),
        col("loss").alias("actual_loss_php"),
        expm1("level").alias("forecast_loss_php"),
    )
    return Evaluation(result_df, score, baseline)


def _estimate_seasonal_levels(
    history_df: DataFrame, first_year: int, history_years: int
) -> DataFrame:
    """Compute the forecast `level` and the prior year's `last_level` per province and quarter."""
    age = first_year - 1 - col("year")
    level = log1p("loss")
    total_weight = sum(_YEARLY_DECAY**lag for lag in range(history_years))
    observed_df = history_df.groupBy("province", "quarter").agg(
        (F.sum(level * F.pow(lit(_YEARLY_DECAY), age)) / total_weight).alias("own"),
        F.sum(when(age == 0, level)).alias("last_level"),
    )
    province_quarters_df = (
        history_df.select("province")
        .distinct()
        .withColumn("quarter", explode(lit([1, 2, 3, 4])))
        .join(observed_df, ["province", "quarter"], "left")
        .fillna(0.0, ["own", "last_level"])
        .withColumn("overall", avg("own").over(Window.partitionBy("province")))
    )
    seasonality_df = province_quarters_df.groupBy("quarter").agg(
        avg(col("own") - col("overall")).alias("season")
    )
    province_weight = total_weight / (total_weight + _NATIONAL_WEIGHT)
    expected_level = province_weight * col("own") + (1 - province_weight) * (
        col("overall") + col("season")
    )
    return province_quarters_df.join(seasonality_df, "quarter").select(
        "province",
        "quarter",
        greatest(expected_level, lit(0.0)).alias("level"),
        "last_level",
    )

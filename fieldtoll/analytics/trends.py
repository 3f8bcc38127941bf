"""Loss trends over time. Windows run over daily or yearly aggregates, never individual records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    isnull,
    lag,
    lead,
    sequence,
    when,
    year,
)

from fieldtoll.analytics.totals import compute_yearly_place_losses
from fieldtoll.core.columns import derive, filter_not_null
from fieldtoll.core.workspace import checkpoint
from fieldtoll.functions.dates import months_spanned
from fieldtoll.functions.measures import (
    LOSS,
    labels,
    to_aliased_columns,
    record_count,
    sums,
    total_loss,
)
from fieldtoll.functions.numbers import at_cents, is_positive, zero_if_null
from fieldtoll.operators.intervals import HAS_PERIOD, daily_changes, with_episode_start
from fieldtoll.schemas import END, GRAND_TOTAL, PLACE_COLUMNS, START_DATE

LATE_AFTER_DAYS = 90


def compute_monthly_losses(records: DataFrame) -> DataFrame:
    """Sum losses by province, category and month, prorating each record evenly across its days.

    A record whose end date is null or precedes its start date covers only its start date.
    """
    group_keys = ("province", "disaster_category")
    overlap_days = f"datediff(least({END}, last_day(month_start)), greatest({START_DATE}, month_start)) + 1"
    total_days = f"datediff({END}, {START_DATE}) + 1"
    return (
        derive(
            filter_not_null(records, START_DATE),
            {END: f"greatest({START_DATE}, {END})"},
        )
        .groupBy(*labels(*group_keys), START_DATE, END)
        .agg(record_count(), total_loss("loss_php"))
        .selectExpr("*", f"explode({months_spanned(START_DATE, END)}) AS month_start")
        .groupBy(*group_keys, "month_start")
        .agg(
            *sums("record_count"),
            *to_aliased_columns(
                loss_php=f"sum(loss_php * ({overlap_days}) / ({total_days}))"
            ),
        )
    )


def compute_yearly_change(records: DataFrame) -> DataFrame:
    """Compute each place's annual loss, change from the prior calendar year and running total."""
    year_window = Window.partitionBy(*PLACE_COLUMNS).orderBy("year")
    is_consecutive_year = lag("year").over(year_window) + 1 == col("year")
    change_pct = "try_divide(loss_php - previous_loss_php, previous_loss_php) * 100"
    has_previous_loss = f"{at_cents('previous_loss_php')} > 0"
    return (
        compute_yearly_place_losses(records)
        .drop("farmers_affected")
        .withColumn(
            "previous_loss_php",
            when(is_consecutive_year, lag("loss_php").over(year_window)),
        )
        .withColumn("change_pct", expr(f"if({has_previous_loss}, {change_pct}, NULL)"))
        .withColumn("cumulative_loss_php", F.sum("loss_php").over(year_window))
    )


def compute_seasonal_profile(records: DataFrame) -> DataFrame:
    """Compute loss per calendar quarter and the peak quarter for each province and category."""
    group_keys = ("province", "disaster_category")
    quarter_aggs = {
        f"q{quarter}_loss_php": f"sum(if(quarter({START_DATE}) = {quarter}, {LOSS}, 0))"
        for quarter in (1, 2, 3, 4)
    }
    rounded_losses = f"array({', '.join(map(at_cents, quarter_aggs))})"
    peak_quarter = f"int(array_position({rounded_losses}, array_max({rounded_losses})))"
    return (
        filter_not_null(records, START_DATE)
        .groupBy(*labels(*group_keys), year(START_DATE))
        .agg(*to_aliased_columns(**quarter_aggs))
        .groupBy(*group_keys)
        .agg(*sums(*quarter_aggs), *to_aliased_columns(years_with_records="count(*)"))
        .selectExpr(
            *group_keys,
            *quarter_aggs,
            f"{peak_quarter} AS peak_quarter",
            "years_with_records",
        )
    )


def compute_return_periods(records: DataFrame) -> DataFrame:
    """Compute each place's average annual loss and the return period of each year's loss.

    The observation period runs from the earliest to the latest year with a positive loss in any
    place, so years in which a place has no records count as zero loss.
    """
    yearly_losses = checkpoint(
        filter_not_null(records, *PLACE_COLUMNS, START_DATE)
        .filter(is_positive(GRAND_TOTAL))
        .groupBy(*labels(*PLACE_COLUMNS), year(START_DATE).alias("start_year"))
        .agg(total_loss("loss_php"))
    )
    num_years = (
        yearly_losses.selectExpr("max(start_year) - min(start_year) + 1").first()[0]
        or 1
    )
    place_window = Window.partitionBy(*PLACE_COLUMNS)
    exceedance_count = count("*").over(
        place_window.orderBy(expr(at_cents("loss_php")).desc())
    )
    return yearly_losses.withColumns(
        {
            "years_at_or_above": exceedance_count,
            "return_period_years": (num_years + 1) / exceedance_count,
            "average_annual_loss_php": F.sum("loss_php").over(place_window) / num_years,
        }
    )


def count_daily_open_records(records: DataFrame) -> DataFrame:
    """Count records, municipalities and farmers with an ongoing event, per province and day.

    Totals are computed only for days with changes, then forward-filled in the final step.
    """
    measure_exprs = {
        "open_records": "1",
        "farmers_affected": zero_if_null("farmers_affected"),
    }
    valid_records = filter_not_null(records, "province").filter(HAS_PERIOD)
    periods = valid_records.select(
        *labels(*PLACE_COLUMNS), START_DATE, END, *to_aliased_columns(**measure_exprs)
    )
    open_after = F.sum("open_records").over(
        Window.partitionBy(*PLACE_COLUMNS).orderBy("day")
    )
    open_before = open_after - col("open_records")
    affected_delta = (open_after > 0).cast("int") - (open_before > 0).cast("int")
    count_columns = ("open_records", "municipalities_affected", "farmers_affected")
    day_window = Window.partitionBy("province").orderBy("day")
    return (
        daily_changes(periods, PLACE_COLUMNS, list(measure_exprs))
        .withColumn(
            "municipalities_affected",
            when(isnull("municipality"), 0).otherwise(affected_delta),
        )
        .groupBy("province", "day")
        .agg(*sums(*count_columns))
        .select(
            "province",
            "day",
            date_sub(lead("day").over(day_window), 1).alias("until"),
            *[F.sum(name).over(day_window).alias(name) for name in count_columns],
        )
        .filter("open_records > 0")
        .select(
            "province",
            explode(sequence("day", "until")).alias("event_day"),
            *count_columns,
        )
    )


def loss_episodes(records: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent periods into episodes per place and disaster category."""
    group_keys = (*PLACE_COLUMNS, "disaster_category")
    periods = (
        filter_not_null(records, *PLACE_COLUMNS)
        .filter(HAS_PERIOD)
        .groupBy(*labels(*group_keys), START_DATE)
        .agg(F.max(END).alias(END), record_count(), total_loss())
    )
    last_day = f"max({END})"
    episode_aggs = to_aliased_columns(
        episode_end=last_day, length_days=f"datediff({last_day}, episode_start) + 1"
    )
    return (
        with_episode_start(periods, group_keys, max_gap_days=1)
        .groupBy(*group_keys, "episode_start")
        .agg(*episode_aggs, *sums("record_count", "total_loss_php"))
    )


def compute_reporting_delay(
    records: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute exact quantiles of the days from event end to import, per province and end year."""
    group_keys = ("province", "end_year")
    group_window = Window.partitionBy(*group_keys)
    delay_columns = to_aliased_columns(
        end_year=f"year({END})", delay=f"datediff(date(loaded_at), {END})"
    )
    return (
        filter_not_null(records, END)
        .groupBy(*labels("province"), *delay_columns)
        .agg(record_count(), total_loss())
        .withColumn(
            "through", F.sum("record_count").over(group_window.orderBy("delay"))
        )
        .withColumn("size", F.sum("record_count").over(group_window))
        .groupBy(*group_keys)
        .agg(
            *sums("record_count"),
            *to_aliased_columns(
                median_delay_days="min(delay) FILTER (WHERE 2 * through >= size)",
                p90_delay_days="min(delay) FILTER (WHERE 10 * through >= 9 * size)",
                max_delay_days="max(delay)",
                late_records=f"sum(if(delay > {late_after_days}, record_count, 0))",
                late_loss_php=f"sum(if(delay > {late_after_days}, total_loss_php, 0))",
            ),
        )
    )

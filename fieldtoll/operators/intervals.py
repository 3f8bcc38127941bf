"""Operators on date intervals with inclusive start and end dates.

Window functions here run over one row per key and day, so partition size is bounded by the date
range however many records a key has. Range joins are rewritten as equi-joins on the month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, expr, lead, when

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.dates import months_spanned
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.schemas import END, START_DATE

HAS_PERIOD = f"{START_DATE} <= {END}"


def with_episode_start(
    periods: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Group periods into episodes (gaps and islands) and add each one's `episode_start` date.

    `periods` must have one row per key and start date. A period extends an episode if it starts at
    most `max_gap_days` after the latest end so far: 0 requires overlap, 1 allows adjacent periods.
    """
    window = Window.partitionBy(*keys).orderBy(START_DATE)
    prev_max_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_episode_start = when(
        datediff(START_DATE, prev_max_end) <= max_gap_days, None
    ).otherwise(col(START_DATE))
    return (
        periods.withColumn("opening", new_episode_start)
        .withColumn("episode_start", F.max("opening").over(window))
        .drop("opening")
    )


def daily_changes(
    periods: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return the net change per key and `day` in the sums of `amount_cols` over active periods."""
    return (
        periods.selectExpr(
            "*", f"stack(2, {START_DATE}, 1, date_add({END}, 1), -1) AS (day, sign)"
        )
        .groupBy(*keys, "day")
        .agg(
            *to_aliased_columns(**{name: f"sum({name} * sign)" for name in amount_cols})
        )
    )


def join_starts_within_periods(
    points: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row of `points` to the `periods` with the same key that contain its start date.

    Both inputs need a `node` column, returned as `point` and `period` with the keys and `month`.
    Periods of the same key must not overlap, so that a month contains at most 31 of them.
    """
    starts = points.select(
        *keys,
        *to_aliased_columns(
            month=f"trunc({START_DATE}, 'month')", day=START_DATE, point="node"
        ),
    )
    monthly_periods = periods.selectExpr(
        "*", f"explode({months_spanned(START_DATE, END)}) AS month"
    )
    return (
        starts.join(monthly_periods, [*keys, "month"])
        .filter(f"day BETWEEN {START_DATE} AND {END}")
        .selectExpr("point", "node AS period", *keys, "month")
    )


def join_as_of(
    df: DataFrame, date_col: str, versions: DataFrame, key: str
) -> DataFrame:
    """Join each row to its key's latest version as of `date_col`, or nulls if there is none yet.

    `versions` must have one row per key and `valid_from`. Each version is exploded into the months
    in which it is valid. Rows later than their key's last version join on that version's month.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    valid_months = months_spanned("valid_from", "coalesce(valid_to, valid_from)")
    monthly_versions = materialize(
        versions.withColumn("valid_to", date_sub(lead("valid_from").over(window), 1))
        .selectExpr("*", f"explode({valid_months}) AS month")
        .withColumnRenamed(key, "version_key")
    )
    last_months = monthly_versions.filter("valid_to IS NULL").selectExpr(
        f"version_key AS {key}", "month AS last_month"
    )
    join_condition = f"""{key} = version_key AND least(trunc({date_col}, 'month'), last_month) = month
        AND {date_col} >= valid_from AND (valid_to IS NULL OR {date_col} <= valid_to)"""
    return (
        df.join(prepare_lookup_side(last_months), key, "left")
        .join(prepare_lookup_side(monthly_versions), expr(join_condition), "left")
        .drop("version_key", "valid_from", "valid_to", "month", "last_month")
    )

"""Exact top-N, rank and median operators that never sort a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    row_number,
    sqrt,
    struct,
    to_date,
    xxhash64,
)

from fieldtoll.core.columns import quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize

ROWS_PER_TASK = 1_000_000
# Buckets per unit of log(value) in each pass of `median_per_key`. A bucket in the last pass is
# narrow enough to hold fewer than a million distinct doubles.
_MEDIAN_RESOLUTIONS = (2.0**6, 2.0**21, 2.0**36)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, along with any `extra_aggs`.

    Uses an aggregate rather than a window so that skewed keys are reduced before the shuffle.
    """
    return _select_row_per_key(F.min, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`. See `first_per_key`."""
    return _select_row_per_key(F.max, df, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [quoted(name) for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("picked"), *extra_aggs
    )
    extra_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select(*keys, "picked.*", *extra_cols).select(
        *map(quoted, df.columns), *extra_cols
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1 in a leading `row_no` column.

    A single task merges the top rows of every partition, so pass large scans through
    `prefilter_top_candidates` first.
    """
    row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def prefilter_top_candidates(
    df: DataFrame, column: str, limit: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return a superset of a scan's top `limit` rows by `column`, including ties.

    If the per-partition top rows would be too many to merge, a pass over that column alone finds
    the threshold value. The n rows at or above it are spread over sqrt(n / limit) partitions.
    """
    if df.rdd.getNumPartitions() * limit <= rows_per_task:
        return df
    threshold, non_null_count = (
        top_values(df, column, limit).agg(F.min(column), count(column)).first()
    )
    candidates = df.filter(col(column) >= threshold) if non_null_count == limit else df
    return candidates.repartition(math.isqrt(candidates.count() // limit) + 1)


def top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the `limit` largest values of a scan's column, including duplicates, nulls last.

    Uses a tree reduction: the top values of p partitions are merged in sqrt(p) tasks, then in one.
    """
    descending = desc_nulls_last(column)

    def take_top_per_partition(values: DataFrame) -> DataFrame:
        row_index = monotonically_increasing_id() % 2**33
        numbered = values.sortWithinPartitions(descending).select(
            column, row_index.alias("nth")
        )
        return numbered.filter(col("nth") < limit).select(column)

    num_merge_partitions = math.isqrt(df.rdd.getNumPartitions()) or 1
    merged = take_top_per_partition(
        take_top_per_partition(df.select(column)).repartition(num_merge_partitions)
    )
    return merged.orderBy(descending).limit(limit)


def top_rows_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    limit_col: str,
    size_col: str,
    id_col: str,
) -> DataFrame:
    """Return the top rows per key by `order_by`, numbered from 1 in `row_no`.

    `limit_col` holds the key's row limit, `size_col` its row count, and `id_col` a unique row ID.
    Each key is first salted into sqrt(size / limit) buckets and limited within each, so that
    neither stage sorts more than about sqrt(size * limit) rows in one task.
    """
    num_salt_buckets = ceil(sqrt(col(size_col) / col(limit_col)))

    def take_top_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_no = (
            row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            .cast("bigint")
        )
        return candidates.withColumn("row_no", row_no).filter(
            col("row_no") <= col(limit_col)
        )

    return take_top_per_group(
        take_top_per_group(df, key, pmod(xxhash64(id_col), num_salt_buckets)), key
    )


def with_frequency_rank(counts: DataFrame, count_col: str) -> DataFrame:
    """Add `frequency_rank`: 1 plus the number of rows with a greater value in `count_col`.

    The global window covers only distinct counts, and n counted items give fewer than sqrt(2n).
    """
    higher_counts_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("ties").over(higher_counts_window), lit(0)) + 1
    ranks = counts.groupBy(count_col).agg(count("*").alias("ties"))
    ranks = ranks.select(count_col, rank.alias("frequency_rank"))
    return counts.join(prepare_lookup_side(ranks), count_col).select(
        *counts.columns, "frequency_rank"
    )


def median_per_key(
    df: DataFrame, key: str, value_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the exact `median` per key of a non-negative column: the value at rank ceil(n / 2).

    A log-scale histogram locates the bucket containing that rank, and only that bucket's values
    are kept. This repeats at finer resolutions until few enough values remain to sort.
    """
    candidates = df.select(key, col(value_col).alias("value"), lit(1).alias("weight"))
    position = ceil(F.sum("weight").over(Window.partitionBy(key)) / 2)
    for resolution in _MEDIAN_RESOLUTIONS:
        bucket = coalesce(rint(log("value") * resolution), lit(float("-inf")))
        bucketed = candidates.withColumn("bucket", bucket)
        group_cols = [
            name for name in bucketed.columns if name not in ("value", "weight")
        ]
        histogram = bucketed.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))
        median_buckets = _select_at_position(histogram, key, "bucket", position).drop(
            "weight"
        )
        candidates = materialize(
            bucketed.drop("position")
            .join(prepare_lookup_side(median_buckets), [key, "bucket"])
            .groupBy(key, "value", "position")
            .agg(F.sum("weight").alias("weight"))
        )
        position = col("position")
        if candidates.count() <= rows_per_task:
            break
    medians = _select_at_position(candidates, key, "value", position)
    return medians.select(key, col("value").alias("median"))


def _select_at_position(
    df: DataFrame, key: str, order_by: str, position: Column
) -> DataFrame:
    """Select each key's row at `position` by cumulative weight, rebasing `position` to that row."""
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(key).orderBy(order_by)
    ) - col("weight")
    return df.withColumn("position", position - preceding_weight).filter(
        "position BETWEEN 1 AND weight"
    )


def with_predecessor(
    df: DataFrame, key: str, time_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the ID of the key's previous row, ordered by `time_col` and `id_col`.

    Rows are sorted only within each day. A day's first row links to the key's last earlier row.
    """
    dated = df.withColumn("day", to_date(time_col))
    order_by = [time_col, id_col]
    last_per_day = last_per_key(
        dated.select(key, "day", *order_by), [key, "day"], order_by
    )
    prev_day_last_id = lag(id_col).over(Window.partitionBy(key).orderBy("day"))
    prev_day_lookup = last_per_day.select(key, "day", prev_day_last_id.alias("carried"))
    prev_id_in_day = lag(id_col).over(Window.partitionBy(key, "day").orderBy(*order_by))
    return dated.join(prepare_lookup_side(prev_day_lookup), [key, "day"]).select(
        *df.columns, coalesce(prev_id_in_day, col("carried")).alias(output_col)
    )

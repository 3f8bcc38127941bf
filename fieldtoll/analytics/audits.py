"""Audit checks that flag stored records for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    try_divide,
    unix_date,
    when,
    xxhash64,
    year,
)

from fieldtoll.core.columns import filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import labels, to_aliased_columns, record_count
from fieldtoll.functions.numbers import is_positive
from fieldtoll.functions.text import label
from fieldtoll.operators.intervals import HAS_PERIOD
from fieldtoll.operators.ranking import median_per_key
from fieldtoll.operators.registry import registry_by_place
from fieldtoll.schemas import END, GRAND_TOTAL, PLACE_COLUMNS, START_DATE, TOTAL_AREA

_OVERLAP_KEYS = [*PLACE_COLUMNS, "commodity"]
# Partition keys for counting overlaps across all disasters and within the same disaster.
_KEYS_BY_SCOPE = {"all": _OVERLAP_KEYS, "same": [*_OVERLAP_KEYS, "disaster"]}
_STACK_ENDPOINTS = f"stack(2, {START_DATE}, true, {END}, false) AS (day, is_start)"


def count_overlapping_reports(records: DataFrame) -> DataFrame:
    """For each record, count the others with the same place and commodity whose periods overlap it.

    Avoids a self-join: the number of overlapping periods is the number started by the record's end
    date minus the number ended before its start date, and both are running totals by day. Each
    place and commodity key is processed in one task, unless it is skewed, meaning that it has more
    than half the average number of records per task.
    """
    # Labels are trimmed, so a single space is a safe sentinel for a null name in join keys.
    disaster_expr = f"coalesce({label('disaster_name')}, ' ')"
    periods = (
        filter_not_null(records, *_OVERLAP_KEYS)
        .filter(HAS_PERIOD)
        .select(
            "record_id",
            *labels(*_OVERLAP_KEYS),
            *to_aliased_columns(disaster=disaster_expr),
            START_DATE,
            END,
        )
    )
    # Each record expands to two rows that are sorted three times, so use 8x the input partitions.
    num_partitions = 8 * max(1, periods.rdd.getNumPartitions())
    key_counts = materialize(periods.groupBy(*_OVERLAP_KEYS).count())
    total_count, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if total_count and max_count > (skew_threshold := total_count / num_partitions / 2):
        skewed_keys = prepare_lookup_side(
            key_counts.filter(col("count") > skew_threshold).select(*_OVERLAP_KEYS)
        )
        unskewed = _count_overlaps_by_sweep(
            periods.join(skewed_keys, _OVERLAP_KEYS, "left_anti"), num_partitions
        )
        overlaps = unskewed.union(
            _count_overlaps_by_day(
                materialize(periods.join(skewed_keys, _OVERLAP_KEYS, "left_semi"))
            )
        )
    else:
        overlaps = _count_overlaps_by_sweep(periods, num_partitions)
    return overlaps.selectExpr(
        "record_id",
        "met_all - 1 AS overlap_count",
        "if(disaster = ' ', 0, met_same - 1) AS same_disaster_count",
    ).filter("overlap_count > 0")


def _count_overlaps_by_sweep(periods: DataFrame, num_partitions: int) -> DataFrame:
    """Count each period's overlaps, including itself, using a sweep line and a single shuffle.

    Starts sort before ends on the same day. The running count at an end therefore includes every
    period started by that day, while the count at a start includes only those that ended earlier.
    """
    overlap_terms = {}
    for scope, keys in _KEYS_BY_SCOPE.items():
        sweep_window = Window.partitionBy(*keys).orderBy("day", desc("is_start"))
        running_window = sweep_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        num_started, num_ended = (
            count_if(col("is_start") == x).over(running_window) for x in (True, False)
        )
        overlap_terms[f"met_{scope}"] = when(col("is_start"), -num_ended).otherwise(
            num_started
        )
    # `period` is a surrogate key that pairs each start with its end, even if record ids are duplicated.
    period_window = Window.partitionBy("period", *_OVERLAP_KEYS)
    return (
        periods.repartition(num_partitions, *_OVERLAP_KEYS)
        .withColumn("period", monotonically_increasing_id())
        .selectExpr(*_KEYS_BY_SCOPE["same"], "record_id", "period", _STACK_ENDPOINTS)
        .withColumns(overlap_terms)
        .withColumns({name: F.sum(name).over(period_window) for name in overlap_terms})
        .filter("is_start")
        .select("record_id", "disaster", *overlap_terms)
    )


def _count_overlaps_by_day(periods: DataFrame) -> DataFrame:
    """Count overlaps like `_count_overlaps_by_sweep`, pre-aggregating by day to handle skewed keys."""
    keys, running_totals = _KEYS_BY_SCOPE["same"], {}
    for scope, partition_keys in _KEYS_BY_SCOPE.items():
        running_window = Window.partitionBy(*partition_keys).orderBy(unix_date("day"))
        running_totals[f"begun_{scope}"] = F.sum("starts").over(running_window)
        prior_days_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
        running_totals[f"finished_{scope}"] = coalesce(
            F.sum("ends").over(prior_days_window), lit(0)
        )
    daily_totals = materialize(
        periods.selectExpr(*keys, _STACK_ENDPOINTS)
        .groupBy(*keys, "day")
        .agg(
            *to_aliased_columns(
                starts="count_if(is_start)", ends="count_if(NOT is_start)"
            )
        )
        .withColumns(running_totals)
        .drop("starts", "ends")
    )
    totals_at_start = daily_totals.selectExpr(
        *keys, f"day AS {START_DATE}", "finished_all", "finished_same"
    )
    totals_at_end = daily_totals.selectExpr(
        *keys, f"day AS {END}", "begun_all", "begun_same"
    )
    overlap_exprs = {
        f"met_{scope}": f"begun_{scope} - finished_{scope}" for scope in _KEYS_BY_SCOPE
    }
    return (
        periods.join(prepare_lookup_side(totals_at_start), [START_DATE, *keys])
        .join(prepare_lookup_side(totals_at_end), [END, *keys])
        .select("record_id", "disaster", *to_aliased_columns(**overlap_exprs))
    )


def find_loss_outliers(records: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return records whose loss per unit area is over `factor` times above or below the commodity median."""
    rates = (
        filter_not_null(records, "commodity")
        .filter(is_positive(GRAND_TOTAL, TOTAL_AREA))
        .select(
            "record_id",
            *labels("commodity"),
            try_divide(GRAND_TOTAL, TOTAL_AREA).alias("loss_per_unit"),
        )
    )
    medians = median_per_key(rates, "commodity", "loss_per_unit")
    ratio = col("ratio")
    return (
        rates.join(prepare_lookup_side(medians), "commodity")
        .select(*rates.columns, col("median").alias("median_loss_per_unit"))
        .withColumn("ratio", try_divide("loss_per_unit", "median_loss_per_unit"))
        .filter((ratio > factor) | (ratio < 1 / factor))
        .withColumn("direction", when(ratio > factor, "high").otherwise("low"))
    )


def find_farmer_counts_over_registry(
    records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Flag disasters and places where reported rice farmers exceed the registry count or it is missing."""
    registered = col("registered_rice_farmers")
    registry_counts = registry_by_place(registry, label).select(
        *PLACE_COLUMNS, registered
    )
    finding = when(registered.isNull(), "unregistered").when(
        col("claimed_farmers") > registered, "over"
    )
    return (
        filter_not_null(records, *PLACE_COLUMNS, START_DATE)
        .filter(f"farmers_affected > 0 AND {label('commodity')} = 'RICE'")
        .groupBy(
            *labels(*PLACE_COLUMNS, "disaster_name"),
            year(START_DATE).alias("start_year"),
        )
        .agg(record_count(), F.sum("farmers_affected").alias("claimed_farmers"))
        .join(prepare_lookup_side(registry_counts), list(PLACE_COLUMNS), "left")
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )


def draw_audit_sample(
    records: DataFrame, per_province: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample stratified by province, with weights that sum to the total row count.

    Records are ranked by a hash of `record_id`, so the sample is independent of the storage layout.
    For sample sizes up to 1,000, Spark keeps only each task's top-ranked rows before the shuffle.
    """
    population = records.select("record_id", *labels("province"))
    sample_hash = xxhash64(lit(seed), "record_id")
    sample_window = Window.partitionBy("province").orderBy(sample_hash, "record_id")
    ranked = population.withColumn("draw", row_number().over(sample_window))
    province_counts = population.groupBy(col("province").alias("counted")).count()
    stratum_size = col("count")
    return (
        ranked.filter(col("draw") <= per_province)
        .join(province_counts, col("province").eqNullSafe(col("counted")))
        .select(
            "record_id",
            "province",
            stratum_size.alias("province_records"),
            (stratum_size / least(stratum_size, lit(per_province))).alias("weight"),
        )
    )

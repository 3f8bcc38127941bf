"""Partitioning and join helpers for small inputs, lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from fieldtoll.core.columns import quoted
from fieldtoll.core.workspace import materialize

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = 48 * 2**20
# Up to this input size, recomputing a result is cheaper than materializing it.
RECOMPUTED_BYTES = 2**19
SMALL_WRITE_BYTES = 16 * 2**20

_BYTES_PER_ROW = 48


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan would leave at least half of them idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin to remove skew from unpacking files of very different sizes."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, df.rdd.getNumPartitions()))


def coalesce_if_small(stored: DataFrame) -> DataFrame:
    """Coalesce a small input to one partition so that sorting or grouping needs no shuffle."""
    return (
        stored.coalesce(1)
        if estimate_size_bytes(stored) <= SMALL_WRITE_BYTES
        else stored
    )


def cluster_for_write(
    df: DataFrame, columns: Sequence[str], secondary_columns: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by the partition `columns` before a partitioned write.

    Rebalancing writes a small partition as one file and splits a large one across many tasks, each
    with few distinct values of `secondary_columns`. Small tables are repartitioned instead, since
    rebalancing would send them to a single task and their write time is dominated by opening files.
    """
    if estimate_size_bytes(df) <= SMALL_WRITE_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
    return df.hint("rebalance", *columns, *secondary_columns)


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Set column `name` to a global 1-based row number, sorted by `order`.

    Large inputs are range-partitioned and sorted in parallel. Only the per-partition row counts
    pass through a single task, to compute offsets.
    """
    df = _ensure_plain_scan(df)
    if estimate_size_bytes(df) <= SMALL_WRITE_BYTES:
        return df.withColumn(
            name, row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    # The upper bits of the ID hold the partition ID and the lower 33 the row index within it.
    indexed_df = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, 33)
    row_index = col(name) % 2**33
    offset = F.sum("count").over(Window.orderBy("task")) - col("count")
    counts_df = indexed_df.groupBy(partition_id.alias("task")).count()
    offsets_df = materialize(counts_df.select("task", offset.alias("before")))
    joined_df = indexed_df.join(
        prepare_lookup_side(offsets_df), partition_id == offsets_df.task
    )
    return joined_df.withColumn(name, offsets_df.before + row_index + 1).drop(
        offsets_df.task, offsets_df.before
    )


def prepare_lookup_side(table: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join whose larger side may have skewed keys.

    The table is always measured, since file size is a poor predictor of in-memory size. A small
    table is broadcast to avoid shuffling the larger side. Otherwise it is read as a plain scan in
    a sort-merge join, the plan shape in which adaptive query execution splits skewed partitions.
    """
    is_tiny = estimate_size_bytes(table) <= RECOMPUTED_BYTES
    table = table if is_tiny else _ensure_plain_scan(table)
    if fits_broadcast(table.coalesce(1) if is_tiny else table):
        return broadcast(table)
    return _ensure_plain_scan(table).hint("merge")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough to broadcast. This scans the table."""
    return _measure_memory_bytes(table) <= BROADCAST_BYTES


def _ensure_plain_scan(df: DataFrame) -> DataFrame:
    return df if is_plain_scan(df) else materialize(df)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, which uses file sizes and ignores filters and grouping."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the optimized plan only filters and projects a single source."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def _measure_memory_bytes(df: DataFrame) -> int:
    size_exprs = [f"{_BYTES_PER_ROW + 8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "struct", "map")):
            # A nested value takes at least 8 bytes in memory and at least 3 as a string.
            size_exprs.append(f"coalesce(3L * octet_length(string({quoted(name)})), 0)")
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0

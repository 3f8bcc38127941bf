"""DataFrame helpers shared across operators: document keys, result joins and prefix sums."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.distribution import fits_broadcast, is_plain_scan
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.bloom import BloomFilter, best_size

# Every running task holds the Bloom filter in memory. Overfilling it only adds false positives.
BLOOM_FILTER_BYTES = 128 * 2**20

_BLOOM_FILTER_HASHES = 7


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def document_key(id_column: str, content_column: str) -> Column:
    """Build the `document` join key, which sorts by id and tolerates null or duplicate ids."""
    digest = xxhash64(quoted(content_column)).alias("digest")
    return struct(col(quoted(id_column)).alias("id"), digest).alias("document")


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` so it is cheap to re-read, unless it is already a plain scan."""
    return df if is_plain_scan(df) else materialize(df)


def with_findings(
    df: DataFrame,
    join_key: Column,
    findings_df: DataFrame,
    build_columns: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Add columns to `df` by left-joining `findings_df`, which has at most one row per `document`.

    `build_columns` takes the name of the findings struct column (null for unmatched rows) and
    returns the new columns as SQL expressions. Findings are broadcast if small enough. Otherwise
    `df` is scanned twice: rows that pass a Bloom filter are shuffled on the nearly unique join key,
    and the rest skip the shuffle.
    """
    key_column = temp_column_name()
    findings_column = temp_column_name()
    findings_df = ensure_materialized(findings_df)
    keyed_df = df.withColumn(key_column, join_key)
    lookup_df = findings_df.select(struct("*").alias(findings_column))
    join_condition = col(key_column) == col(f"{findings_column}.document")
    if fits_broadcast(findings_df):
        joined_df = keyed_df.join(broadcast(lookup_df), join_condition, "left")
    else:
        candidates_df, unmatched_df = _build_bloom_filter(findings_df).split(
            keyed_df, col(key_column)
        )
        joined_df = candidates_df.join(lookup_df.hint("merge"), join_condition, "left")
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return derive(joined_df, build_columns(findings_column)).drop(
        key_column, findings_column
    )


def inner_join_findings(df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Inner-join `df` and `findings_df` on `document`, shuffling almost no unmatched `df` rows."""
    findings_df = ensure_materialized(findings_df)
    if fits_broadcast(findings_df):
        return df.join(broadcast(findings_df), "document")
    candidates_df, _ = _build_bloom_filter(findings_df).split(df, col("document"))
    return candidates_df.join(findings_df.hint("merge"), "document")


def _build_bloom_filter(findings_df: DataFrame) -> BloomFilter:
    num_keys = findings_df.count()
    num_hashes = max(
        1, min(_BLOOM_FILTER_HASHES, BLOOM_FILTER_BYTES // best_size(num_keys, 1))
    )
    num_bytes = min(best_size(num_keys, num_hashes), BLOOM_FILTER_BYTES)
    return BloomFilter.of(findings_df.select("document"), num_bytes, num_hashes)


def with_struct_fields(df: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of the SQL expression `struct_expr` as columns, evaluating it once per row."""
    struct_column = temp_column_name()
    struct_df = df.withColumn(struct_column, expr(struct_expr))
    fields = struct_df.schema[struct_column].dataType.names
    return struct_df.withColumns(
        {field: col(struct_column)[field] for field in fields}
    ).drop(struct_column)


def with_offsets(df: DataFrame, order_column: str, size_column: str) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size_column` ordered by the unique `order_column`.

    Range partitions are summed in parallel. Only the partition totals go through a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(order_column).withColumn("part", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("part").agg(F.sum(size_column).alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    base_offsets_df = totals_df.select("part", base_offset.alias("base"))
    local_offset = F.sum(size_column).over(
        Window.partitionBy("part").orderBy(order_column)
    ) - col(size_column)
    joined_df = partitioned_df.join(broadcast(base_offsets_df), "part")
    return joined_df.withColumn("offset", col("base") + local_offset).drop(
        "part", "base"
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows.

    Rows are downsampled first so the final task's input does not grow with the partition count.
    """
    row_hash = xxhash64("*")
    num_distinct = df.agg(approx_count_distinct(row_hash)).first()[0]
    sampled_df = df.filter(
        pmod(row_hash, lit(max(1, num_distinct // (2 * max_rows + 50)))) == 0
    )
    return (
        sampled_df.distinct()
        .orderBy(xxhash64(*map(quoted, df.columns)))
        .limit(max_rows)
    )

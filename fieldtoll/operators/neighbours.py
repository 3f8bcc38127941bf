"""Candidate pairs for record linkage by sorted neighbourhoods (Hernández and Stolfo, 1995)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, lag


def neighbour_pairs(
    df: DataFrame,
    blocking_keys: Sequence[Sequence[str]],
    order_by: Sequence[str],
    max_lag: int,
) -> DataFrame:
    """Pair each row (struct `this`) with each of the `max_lag` preceding rows (struct `that`).

    Each blocking key is a list of SQL expressions. Rows with equal, non-null values for all of them
    form a block, which is sorted by the SQL expressions in `order_by`. This bounds the pairs per
    row regardless of block size, while consecutive similar rows remain transitively connected.
    """
    block_ids_sql = ", ".join(
        f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, NULL,"
        f" xxhash64({index}, {', '.join(keys)}))"
        for index, keys in enumerate(blocking_keys)
    )
    blocked = df.selectExpr(
        "struct(*) AS this",
        f"struct({', '.join(order_by)}) AS place",
        f"explode(array_compact(array({block_ids_sql}))) AS block",
    )
    block_window = Window.partitionBy("block").orderBy("place")
    preceding_rows = array(
        *[lag("this", offset).over(block_window) for offset in range(1, max_lag + 1)]
    )
    neighbours = blocked.select("this", preceding_rows.alias("before"))
    return neighbours.selectExpr("this", "explode(array_compact(before)) AS that")

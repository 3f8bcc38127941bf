"""Exact membership tests without a join, using a Bloom filter cascade.

The first filter holds the listed keys. The second holds the first filter's false positives from a
known universe of keys, the third holds the listed keys that pass the second, and so on until no
false positives remain (Larisch et al., "CRLite", IEEE S&P 2017). The first level to reject a key
determines its membership. For r listed keys in a universe of u, this takes O(r log(u / r)) bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, bool_and, col, lit, when

from fieldtoll.core.workspace import materialize
from fieldtoll.llm.bloom import BloomFilter, best_size

# Every running task holds the cascade in memory. This limit fits about 100 million listed keys.
MAX_CASCADE_BYTES = 256 * 2**20

_MIN_HASHES = 7


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, stored in probe order."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether `key` is listed. The result is exact for keys in the list or the universe.

        Must be used inside `allow_lambda_subqueries`.
        """
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.passes(key), is_member).otherwise(depth % 2 == 1)
        return is_member


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade from two DataFrames that each have a single `key` column.

    Duplicate keys are allowed. The universe is scanned twice, and only its keys that pass the first
    filter are shuffled. Raises `ValueError` if the cascade would exceed `max_bytes`.
    """
    included_df = materialize(listed.distinct())
    excluded_df = universe
    num_excluded = universe.agg(approx_count_distinct("key")).first()[0]
    levels, remaining_bytes = [], max_bytes
    while num_included := included_df.count():
        num_hashes = max(_MIN_HASHES, (num_excluded // num_included).bit_length())
        if (
            remaining_bytes := remaining_bytes - best_size(num_included, num_hashes)
        ) < 0:
            raise ValueError(
                f"The cascade needs more than the {max_bytes} bytes that it may have."
            )
        level = BloomFilter.of(
            included_df,
            best_size(num_included, num_hashes),
            num_hashes,
            seed=len(levels),
        )
        false_positives_df, _ = level.split(excluded_df, col("key"))
        if not levels:
            false_positives_df = _subtract_keys(false_positives_df, included_df)
        levels.append(level)
        included_df, excluded_df, num_excluded = (
            materialize(false_positives_df),
            included_df,
            num_included,
        )
    return BloomCascade(tuple(levels))


def _subtract_keys(keys: DataFrame, keys_to_remove: DataFrame) -> DataFrame:
    tagged_df = keys.selectExpr("key", "true AS own").union(
        keys_to_remove.selectExpr("key", "false")
    )
    return (
        tagged_df.groupBy("key")
        .agg(bool_and("own").alias("own"))
        .filter("own")
        .select("key")
    )

"""Bloom filters built and probed with Spark's built-in functions.

The bit array is built on the executors and stored as a single value in the shared workspace.
Queries read it through a scalar subquery, which keeps it out of the query plan and avoids a join.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from fieldtoll.core.workspace import materialize
from fieldtoll.session import default_settings

_BYTES_PER_BITMAP = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` bytes, stored in the single row of `bits`.

    Filters with different seeds have independent false positives.
    """

    bits: DataFrame
    size: int
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_bytes: int, num_hashes: int, seed: int = 0
    ) -> BloomFilter:
        """Build a Bloom filter from the first column of `keys`."""
        byte_index, bit_index = _bit_position(
            col("key"), seed, col("number"), num_bytes
        )
        exploded_df = keys.select(
            keys[0].alias("key"), explode(_hash_indices(num_hashes)).alias("number")
        )
        positions_df = exploded_df.select(
            (byte_index - byte_index % _BYTES_PER_BITMAP).alias("start"),
            (byte_index % _BYTES_PER_BITMAP * 8 + bit_index).alias("bit"),
        )
        placeholders_df = keys.sparkSession.range(
            0, num_bytes, _BYTES_PER_BITMAP, 1
        ).selectExpr("id", "NULL")
        bitmap = bitmap_construct_agg("bit").alias("map")
        bitmaps_df = positions_df.union(placeholders_df).groupBy("start").agg(bitmap)
        sorted_bitmaps = (
            "sort_array(collect_list(struct(start, string(map) AS bytes))).bytes"
        )
        bits_df = bitmaps_df.selectExpr(
            f"substr(binary(array_join({sorted_bitmaps}, '')), 1, {num_bytes}) AS bits"
        )
        return cls(materialize(bits_df), num_bytes, num_hashes, seed)

    def passes(self, key: Column) -> Column:
        """Test whether `key` might be in the filter, with rare false positives and no false negatives.

        Must be used inside `allow_lambda_subqueries`.
        """

        def is_bit_set(hash_index: Column) -> Column:
            byte_index, bit_index = _bit_position(key, self.seed, hash_index, self.size)
            byte_value = conv(
                F.hex(substring(self.bits.scalar(), byte_index.cast("int") + 1, 1)),
                16,
                10,
            )
            return getbit(byte_value.cast("int"), bit_index) == 1

        return forall(_hash_indices(self.hashes), is_bit_set)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`."""
        with allow_lambda_subqueries(df.sparkSession):
            return df.filter(self.passes(key)), df.filter(~self.passes(key))


def best_size(keys: int, num_hashes: int) -> int:
    """Return the filter size in bytes for a false positive rate of 1 in 2 ** `num_hashes`."""
    return max(8, math.ceil(keys * num_hashes / math.log(2) / 8))


def allow_lambda_subqueries(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow subqueries in lambdas, which Spark disables only to guard against correlated ones."""
    config_key = (
        "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
    )
    return default_settings(spark, {config_key: "true"})


def _bit_position(
    key: Column, seed: int, hash_index: Column, num_bytes: int
) -> tuple[Column, Column]:
    """Return the byte index and bit index that hash function `hash_index` maps `key` to."""
    hash_inputs = lit(seed), hash_index, key
    return pmod(xxhash64(*hash_inputs), lit(num_bytes)), pmod(
        F.hash(*hash_inputs), lit(8)
    )


def _hash_indices(num_hashes: int) -> Column:
    return sequence(lit(1), lit(num_hashes))

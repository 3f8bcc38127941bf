"""Build word shingle sets and find the shingles that occur in more than one set.

Nearly all shingles in a corpus occur only once and cannot produce a match. Counting them exactly
shuffles about nine bytes per shingle, after which only the shared ones need further processing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from fieldtoll.core.workspace import materialize
from fieldtoll.llm.arrays import (
    run_start_mask,
    to_list_array,
    limit_arrow_batch_size,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
)
from fieldtoll.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShufflePartitioner,
    unpack_blocks,
)

# A shared shingle and its log-scale frequency, with eight levels per doubling.
SHARED_SHINGLE_DTYPE = np.dtype([("shingle", "<i8"), ("level", "u1")])
# (node id, set size, shared shingle entries)
SharedSet = tuple[int, int, np.ndarray]

SHINGLES_PER_BUCKET = 2**20

# A shingle seen this often in one batch is a hot key that could overload the task counting it. The
# most frequent of these are already known to be shared, so they are salted across all buckets.
# The choice of salted shingles affects only load balancing, never the result.
COMMON_SHINGLE_THRESHOLD = 8
MOST_COMMON = 2**19

_PRIME = 2**31 - 1


def profile_shingle_sets(texts_df: DataFrame, words: int) -> DataFrame:
    """Return `node`, `id` and the shingle set's `size` and `digest` for each input row.

    The input needs `node`, `id` and `text` columns. The first output row of each batch also lists
    the batch's frequent shingles and their counts in `common`.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles, sizes, digests = build_shingle_sets(batch["text"], words)
            values, counts = np.unique(shingles, return_counts=True)
            shingle_counts = pa.record_batch({"shingle": values, "count": counts})
            common = shingle_counts.filter(
                counts >= COMMON_SHINGLE_THRESHOLD
            ).to_struct_array()
            common_lists = to_list_array(
                common, np.append(0, np.full(len(batch), len(common)))
            )
            columns = [batch["node"], batch["id"], sizes, digests, common_lists]
            yield pa.record_batch(columns, ["node", "id", "size", "digest", "common"])

    limit_arrow_batch_size(texts_df.sparkSession)
    schema = (
        f"node bigint, id {texts_df.schema['id'].dataType.simpleString()}, size bigint, digest bigint,"
        " common array<struct<shingle: bigint, count: bigint>>"
    )
    return materialize(texts_df.mapInArrow(profile_batches, schema))


def map_shared_shingles(
    texts_df: DataFrame,
    profile_df: DataFrame,
    sets_df: DataFrame,
    words: int,
    map_fn: Callable[[Iterator[SharedSet]], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `map_fn` to the sets that have a shared shingle, one bounded-size group at a time.

    `sets_df` holds the minimum `node` and the `size` of each distinct set. A shingle has the same
    frequency level in every set; a set built from duplicate rows may list it more than once.
    Shingles are shuffled into buckets for counting, then the shared ones are repartitioned by node.
    """
    spark = texts_df.sparkSession
    buckets = 1 + (profile_df.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_BUCKET
    counts_df = (
        profile_df.selectExpr("inline(common)")
        .groupBy("shingle")
        .agg(F.sum("count").alias("n"))
    )
    top_shingles = counts_df.orderBy(desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    levels = pd.Series(
        _quantize_counts(top_shingles["n"].to_numpy()),
        top_shingles["shingle"].to_numpy(),
    )
    common = spark.sparkContext.broadcast(levels)
    shingle_partitioner = ShufflePartitioner(
        buckets,
        np.dtype(np.int64),
        partial(_assign_buckets, buckets=buckets, common=common),
    )
    node_partitioner = ShufflePartitioner(
        buckets,
        SHARED_SHINGLE_DTYPE,
        lambda _, nodes: _node_partition(nodes % _PRIME, buckets),
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield shingle_partitioner.send(
                *_deduplicate_sets(batch, words), TaskContext.get().partitionId()
            )

    def count_shingles(bucket: pa.Table) -> pa.Table:
        shared = _filter_shared_shingles(
            *unpack_blocks(bucket, shingle_partitioner.dtype), common.value
        )
        return pa.table(node_partitioner.send(*shared, bucket["place"][0].as_py()))

    def map_partition(parts: pa.Table, partition_sets: pa.Table) -> pa.Table:
        return map_fn(_group_by_node(parts, partition_sets))

    set_partitions_df = sets_df.select(
        "node",
        "size",
        _node_partition(pmod("node", lit(_PRIME)), buckets).alias("home"),
    )
    shingle_blocks_df = texts_df.select("node", "text").mapInArrow(
        partition_shingles, SHUFFLE_BLOCK_SCHEMA
    )
    shared_blocks_df = shingle_partitioner.deliver(shingle_blocks_df).applyInArrow(
        count_shingles, SHUFFLE_BLOCK_SCHEMA
    )
    cogrouped = node_partitioner.deliver(shared_blocks_df).cogroup(
        set_partitions_df.groupBy("home")
    )
    return cogrouped.applyInArrow(map_partition, from_arrow_schema(schema))


def build_shingle_sets(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated sorted sets of 64-bit shingle hashes, and their sizes and digests."""
    hashes, word_counts = _hash_words(texts)
    starts = counts_to_offsets(np.maximum(word_counts, words))
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    window_hashes = padded[:-words].copy()
    for step in range(1, words):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += padded[step : step - words]
    sizes = np.minimum(word_counts, np.maximum(word_counts - words + 1, 1))
    shingles = splitmix64(window_hashes[concat_ranges(starts[:-1], sizes)]).view(
        np.int64
    )

    offsets = counts_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][sizes > 0]] = True
    shingles = shingles[is_distinct]
    offsets = counts_to_offsets(is_distinct)[offsets]
    return shingles, np.diff(offsets), np.diff(counts_to_offsets(shingles)[offsets])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return hashes[codes[is_word]], np.diff(
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(8 * np.log2(counts), 255).astype(np.uint8)


def _deduplicate_sets(
    batch: pa.RecordBatch, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's shingles and their nodes, keeping the lowest node among duplicate sets."""
    batch = batch.sort_by("node")
    shingles, sizes, digests = build_shingle_sets(batch["text"], words)
    is_first = ~pd.Index(digests).duplicated()
    nodes = np.repeat(batch["node"].to_numpy(), sizes * is_first)
    return shingles[np.repeat(is_first, sizes)], nodes


def _assign_buckets(
    shingles: np.ndarray, nodes: np.ndarray, buckets: int, common: Broadcast
) -> np.ndarray:
    partition_keys = shingles.view(np.uint64).copy()
    needs_salt = common.value.index.get_indexer(shingles) >= 0
    partition_keys[needs_salt] ^= splitmix64(nodes[needs_salt].view(np.uint64))
    return ((partition_keys >> 32) * buckets >> 32).astype(np.int64)


def _filter_shared_shingles(
    shingles: np.ndarray, nodes: np.ndarray, common: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `SHARED_SHINGLE_DTYPE` entries and nodes for a bucket's non-unique shingles."""
    values, counts = np.unique(shingles, return_counts=True)
    bucket_levels = pd.Series(_quantize_counts(counts[counts > 1]), values[counts > 1])
    levels = pd.concat([common, bucket_levels[~bucket_levels.index.isin(common.index)]])
    level_idx = levels.index.get_indexer(shingles)
    shared_idx = np.flatnonzero(level_idx >= 0)
    entries = np.empty(len(shared_idx), SHARED_SHINGLE_DTYPE)
    entries["shingle"], entries["level"] = (
        shingles[shared_idx],
        levels.to_numpy()[level_idx[shared_idx]],
    )
    return entries, nodes[shared_idx]


def _node_partition(residue, num_partitions: int):
    """Hash `node % _PRIME` to a partition, using arithmetic that agrees in Spark and NumPy."""
    return (residue * 1_327_217_885 % _PRIME * residue) % _PRIME % num_partitions


def _group_by_node(parts: pa.Table, partition_sets: pa.Table) -> Iterator[SharedSet]:
    if not len(parts):
        return
    entries, nodes = unpack_blocks(parts, SHARED_SHINGLE_DTYPE)
    order = np.argsort(nodes, kind="stable")
    set_nodes = partition_sets["node"].to_numpy()
    starts, stops = (
        np.searchsorted(nodes[order], set_nodes, side) for side in ("left", "right")
    )
    for node, size, start, stop in zip(
        set_nodes, partition_sets["size"].to_pylist(), starts, stops
    ):
        if start < stop:
            yield int(node), size, entries[order[start:stop]]

"""Set similarity join that connects all similar shingle sets without comparing every pair.

Shingles are ordered from rare to common. Prefix and positional filtering require similar sets to
share a shingle in their prefixes, early enough to still reach the required overlap (Xiao, Wang, Lin
and Yu, WWW 2008). Sets with a common prefix shingle are banded by set size and partitioned into
bounded-size tiles. Within a tile, each set is a bitmap in which every shingle flips one bit. The
Hamming distance between two bitmaps is at most the size of the sets' symmetric difference (Sandes,
Teodoro and Melo, 2017), which gives an upper bound on their overlap. Only pairs that pass every
filter are verified by intersecting their sorted arrays.

A large cluster of near-duplicates would still produce a quadratic number of pairs, so its members
are first compared with a hub, the most typical member. Sets that match the hub are not compared
with each other again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    expr,
    min_by,
    struct,
    xxhash64,
)

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.arrays import flatten_bytes
from fieldtoll.llm.shingles import SharedSet

# These four settings affect only performance, never the result.
TILE_SIDE = 256
CROWD = 32
SIGNATURE_BITS = (2**8, 2**14)
_MIN_PASS_PROGRESS = 0.1

SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "typicality": pa.float64(),
        "shared": pa.binary(),
        "signature": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_EDGE_SCHEMA = "one bigint, other bigint, similarity double"


def find_similarity_edges(
    sets: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    """Return (`one`, `other`, `similarity`) edges for the materialized output of `describe_sets`.

    Every edge is exact, and any two sets with a Jaccard similarity of at least `percent` are
    connected by a path. With `every_link`, each such pair gets a direct edge, even if it is already
    connected.
    """
    postings_df = materialize(_build_prefix_postings(sets, percent))
    hub_edges_df = (
        _empty_edges(sets)
        if every_link
        else _link_hot_shingle_sets(postings_df, sets, percent)
    )
    pairs_df = _generate_candidate_pairs(
        _with_connected_groups(postings_df, hub_edges_df), sets, percent
    )
    return hub_edges_df.union(
        materialize(_verify_pairs(pairs_df, sets, percent, every_link))
    )


def describe_sets(sets: Iterator[SharedSet], percent: int) -> pa.Table:
    """Return a `SET_SCHEMA` row for each set with enough shared shingles to reach the threshold.

    Shingles unique to a set sort first and count toward its prefix length.
    """
    rows = []
    for node, size, entries in sets:
        min_overlap = math.ceil(percent * size / 100)
        if len(entries) < min_overlap:
            continue
        shared, first_indices = np.unique(entries["shingle"], return_index=True)
        levels = entries["level"][first_indices]
        prefix = shared[
            np.argsort(levels, kind="stable")[: max(0, len(shared) - min_overlap + 1)]
        ]
        typicality = int(levels.sum()) / size
        signature = _build_signature(shared, size)
        values = (
            node,
            size,
            len(shared),
            typicality,
            shared.tobytes(),
            signature,
            prefix,
        )
        rows.append(dict(zip(SET_SCHEMA.names, values)))
    return pa.Table.from_pylist(rows, SET_SCHEMA)


def _build_signature(shingles: np.ndarray, size: int) -> bytes:
    """Build a bitmap with 4-8 bits per shingle and a power-of-two width so it can be XOR-folded."""
    num_bits = np.clip(4 << size.bit_length(), *SIGNATURE_BITS)
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of the prefix shingles that can produce candidate pairs.

    `reach` is the maximum size of a matching set whose first common shingle is this one. Among
    shingles with identical posting lists, only the earliest is needed.
    """
    postings_df = sets.selectExpr(
        "node",
        "size",
        "n_shared",
        "typicality",
        "posexplode(prefix) AS (position, shingle)",
    ).selectExpr(
        "*", f"(n_shared - position) * {100 + percent} DIV {percent} - size AS reach"
    )
    stats_df = postings_df.groupBy("shingle").agg(
        expr("count(*) > 1 AND bool_or(size <= reach)").alias("possible"),
        bit_xor(xxhash64("node")).alias("members"),
        F.sum("position").alias("lateness"),
    )
    earliest = min_by("shingle", "lateness").alias("shingle")
    shingles_df = (
        stats_df.filter("possible").groupBy("members").agg(earliest).select("shingle")
    )
    return postings_df.join(prepare_lookup_side(shingles_df), "shingle").drop(
        "position"
    )


def _empty_edges(sets: DataFrame) -> DataFrame:
    return sets.limit(0).selectExpr("node AS one", "node AS other", "0D AS similarity")


def _link_hot_shingle_sets(
    postings_df: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges from hubs (`one`) to their matching sets (`other`), one per matched set.

    Each pass compares every unassigned set that has a hot shingle with the most typical unassigned
    set among those it shares a hot shingle with.
    """
    hub_edges_df = _empty_edges(sets)
    while True:
        hot_shingles_df = postings_df.groupBy("shingle").agg(
            count("*").alias("members"),
            F.max(struct("typicality", "node")).alias("hub"),
        )
        hot_shingles_df = materialize(hot_shingles_df.filter(f"members > {CROWD}"))
        if hot_shingles_df.isEmpty():
            return hub_edges_df
        pairs_df = materialize(
            postings_df.join(prepare_lookup_side(hot_shingles_df), "shingle")
            .groupBy(col("node").alias("other"))
            .agg(F.max("hub").node.alias("one"))
            .sortWithinPartitions("one")
            .selectExpr(
                f"monotonically_increasing_id() DIV {TILE_SIDE} AS cell", "one", "other"
            )
        )
        new_edges_df = materialize(_verify_pairs(pairs_df, sets, percent))
        hub_edges_df = hub_edges_df.union(new_edges_df)
        if new_edges_df.count() < _MIN_PASS_PROGRESS * pairs_df.count():
            return hub_edges_df
        assigned_df = (
            new_edges_df.select("other").union(pairs_df.select("one")).toDF("node")
        )
        postings_df = materialize(
            postings_df.join(assigned_df.distinct(), "node", "left_anti")
        )


def _with_connected_groups(
    postings_df: DataFrame, hub_edges_df: DataFrame
) -> DataFrame:
    """Add each set's `group` of already connected sets and the counts needed to size the tiles.

    For each shingle, `inside` is the largest group, whose members need no pairwise comparison.
    `leads` marks sets that can be the smaller side of a pair, which requires `size <= reach`.
    """
    hubs_df = hub_edges_df.selectExpr("other AS node", "one AS hub")
    labeled_df = materialize(
        postings_df.join(hubs_df, "node", "left").selectExpr(
            "* EXCEPT (hub, typicality)",
            "coalesce(hub, node) AS group",
            "size <= reach AS leads",
        )
    )
    group_counts_df = labeled_df.groupBy("shingle", "group").agg(
        count("*").alias("sets"), count_if("leads").alias("leaders")
    )
    shingle_counts_df = group_counts_df.groupBy("shingle").agg(
        F.sum("sets").alias("sets"),
        F.sum("leaders").alias("leaders"),
        expr("max(struct(sets, leaders, group)) FILTER (WHERE sets > 1)").alias(
            "largest"
        ),
    )
    side_counts_df = shingle_counts_df.selectExpr(
        "shingle",
        "sets",
        "largest.group AS inside",
        "coalesce(largest.leaders, 0) AS leaders_inside",
        "leaders - coalesce(largest.leaders, 0) AS leaders_outside",
        "sets - coalesce(largest.sets, 0) AS sets_outside",
    )
    return labeled_df.join(
        prepare_lookup_side(side_counts_df.filter("sets_outside > 0")), "shingle"
    )


def _generate_candidate_pairs(
    postings_df: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct pairs that pass all filters, each with its lowest tile id as `cell`.

    Probe sets (`leads`) outside the largest group are paired with all sets; those inside it are
    paired only with sets outside. Each set belongs to one size band, and probes are replicated to
    every band up to their `reach`. That is at most two bands, since bands grow by the maximum size
    ratio of a matching pair.
    """

    def build_band_sql(size: str) -> str:
        return f"floor(log({max(100 / percent, 1.1)}, {size}))"

    def build_side_sql(
        from_inside: bool,
        is_probe: bool,
        predicate: str,
        own_count: str,
        opposite_count: str,
    ) -> str:
        return (
            f"named_struct('from_inside', {from_inside}, 'leading', {is_probe},"
            f" 'own_strips', if({predicate}, ceil({own_count} / {TILE_SIDE}), 0),"
            f" 'opposite_strips', ceil({opposite_count} / {TILE_SIDE}))"
        )

    sides = (
        build_side_sql(
            False, True, "leads AND NOT group <=> inside", "leaders_outside", "sets"
        ),
        build_side_sql(False, False, "true", "sets", "leaders_outside"),
        build_side_sql(
            True, True, "leads AND group <=> inside", "leaders_inside", "sets_outside"
        ),
        build_side_sql(
            True, False, "NOT group <=> inside", "sets_outside", "leaders_inside"
        ),
    )
    own_strip = "pmod(xxhash64(node), own_strips)"
    tile_coords = f"if(leading, array({own_strip}, strip), array(strip, {own_strip}))"
    bands = f"sequence({build_band_sql('size')}, {build_band_sql('if(leading, reach, size)')})"
    tiles_df = (
        postings_df.join(sets.select("node", "signature"), "node")
        .selectExpr("*", f"inline(array({', '.join(sides)}))")
        .filter("own_strips > 0 AND opposite_strips > 0")
        .selectExpr("*", "explode(sequence(0, opposite_strips - 1)) AS strip")
        .selectExpr("*", f"explode({bands}) AS band")
        .selectExpr(
            f"xxhash64(shingle, from_inside, band, {tile_coords}) AS tile",
            *("leading", "node", "size", "reach", "n_shared", "group", "signature"),
        )
    )

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, percent)

    pairs_df = tiles_df.groupBy("tile").applyInArrow(
        prefilter, "cell bigint, one bigint, other bigint"
    )
    return pairs_df.groupBy("one", "other").agg(F.min("cell").alias("cell"))


class _SignatureBitmaps:
    """Bitmap signatures for a group of sets, XOR-folded to a common width."""

    def __init__(self, sets: pa.Table, percent: int) -> None:
        signatures = [
            np.frombuffer(bits, np.uint64) for bits in sets["signature"].to_pylist()
        ]
        width = min(map(len, signatures))
        self._bits = np.array(
            [np.bitwise_xor.reduce(sig.reshape(-1, width)) for sig in signatures]
        )
        self._size = sets["size"].to_numpy()
        self._n_shared = sets["n_shared"].to_numpy()
        self._percent = percent

    def possible_partners(self, one: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate rows whose overlap bound with row `one` meets the threshold."""
        distance = np.bitwise_count(self._bits[one] ^ self._bits[candidates]).sum(
            1, dtype=np.int64
        )
        max_overlap = (self._n_shared[one] + self._n_shared[candidates] - distance) // 2
        min_union = self._size[one] + self._size[candidates] - max_overlap
        return candidates[100 * max_overlap >= self._percent * min_union]


def _prefilter_tile(tile: pa.Table, percent: int) -> pa.Table:
    columns = "leading", "node", "size", "reach", "group"
    is_probe, node, size, reach, group = (tile[name].to_numpy() for name in columns)
    bitmaps = _SignatureBitmaps(tile, percent)
    left_indices = []
    right_indices = []
    for left in np.flatnonzero(is_probe):
        is_larger = (size > size[left]) | ((size == size[left]) & (node > node[left]))
        in_size_range = is_larger & (size <= reach[left]) & (size[left] <= reach)
        is_candidate = in_size_range & ~is_probe & (group != group[left])
        candidates = bitmaps.possible_partners(
            left, np.flatnonzero(is_candidate)
        ).tolist()
        left_indices += [left] * len(candidates)
        right_indices += candidates
    cell = pa.repeat(tile["tile"][0], len(left_indices))
    return pa.table(
        {"cell": cell, "one": node[left_indices], "other": node[right_indices]}
    )


def _verify_pairs(
    pairs_df: DataFrame, sets: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    """Return edges connecting the similar pairs. Sets are shuffled once per cell, not per pair."""
    endpoints_df = pairs_df.selectExpr(
        "cell", "stack(2, one, other, other, NULL) AS (node, partner)"
    )
    adjacency_df = endpoints_df.groupBy("cell", "node").agg(
        collect_list("partner").alias("partners")
    )
    cells_df = sets.drop("prefix", "typicality").join(
        prepare_lookup_side(materialize(adjacency_df)), "node"
    )

    def verify_cell(cell: pa.Table) -> pa.Table:
        return _verify_cell_pairs(cell, percent, every_link)

    return cells_df.groupBy("cell").applyInArrow(verify_cell, _EDGE_SCHEMA)


def _verify_cell_pairs(cell: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Verify a cell's candidate pairs, skipping already connected ones unless `every_link`."""
    cell = cell.sort_by("node")
    node = cell["node"].to_numpy()
    size = cell["size"].to_numpy()
    data, offsets = flatten_bytes(cell["shared"].combine_chunks())
    shared = np.split(data.view(np.int64), offsets[1:-1] // 8)
    bitmaps = _SignatureBitmaps(cell, percent)
    component = np.arange(len(node))
    left_indices = []
    right_indices = []
    similarities = []
    for left, partners in enumerate(cell["partners"].to_pylist()):
        for right in bitmaps.possible_partners(left, np.searchsorted(node, partners)):
            if component[left] == component[right] and not every_link:
                continue
            nearest = shared[right].take(
                np.searchsorted(shared[right], shared[left]), mode="clip"
            )
            overlap = np.count_nonzero(nearest == shared[left])
            union = size[left] + size[right] - overlap
            if 100 * overlap >= percent * union:
                component[component == component[right]] = component[left]
                left_indices.append(left)
                right_indices.append(right)
                similarities.append(overlap / union)
    columns = [node[left_indices], node[right_indices], np.array(similarities)]
    return pa.table(columns, ["one", "other", "similarity"])

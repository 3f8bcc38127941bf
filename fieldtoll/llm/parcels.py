"""Shuffle billions of small entries as a few rows by packing them into one block per partition.

With very many partitions, a batch would hold barely one entry for each. Blocks are then routed over
multiple hops, as in a butterfly network. Each hop resolves one more digit of the destination
partition id and takes the remaining digits from the sender, so no task writes more than `FAN_OUT`
blocks or receives a disproportionate share of the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from fieldtoll.llm.arrays import run_start_mask, to_binary_array, flatten_bytes

FAN_OUT = 2048
SHUFFLE_BLOCK_SCHEMA = "place bigint, entries binary, nodes binary"


@dataclass
class ShufflePartitioner:
    """Route `dtype` entries and their nodes to one of `places` partitions, chosen by `address`."""

    places: int
    dtype: np.dtype
    address: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def __post_init__(self) -> None:
        num_hops = max(1, math.ceil(math.log(self.places, FAN_OUT)))
        radix = math.ceil(self.places ** (1 / num_hops))
        self._unsettled = [radix**digits for digits in reversed(range(num_hops))]

    def send(
        self, entries: np.ndarray, nodes: np.ndarray, sender_id: int, hop: int = 0
    ) -> pa.RecordBatch:
        """Build the shuffle blocks for one hop. `sender_id` must be stable across task retries."""
        partition_ids = self.address(entries, nodes)
        stride = self._unsettled[hop]
        partition_ids = partition_ids - partition_ids % stride + sender_id % stride
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
            kind="stable",
        )
        partition_ids, nodes = partition_ids[order], nodes[order]
        offsets = np.append(
            np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
        )
        packed = [_pack_nodes(nodes[start:stop]) for start, stop in pairwise(offsets)]
        columns = [
            partition_ids[offsets[:-1]],
            to_binary_array(entries[order], offsets),
            pa.array(packed, pa.binary()),
        ]
        return pa.record_batch(columns, ["place", "entries", "nodes"])

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Route blocks through any remaining hops and group them by destination partition."""
        for hop in range(1, len(self._unsettled)):
            blocks = self._forward(blocks, hop)
        return blocks.groupBy("place")

    def _forward(self, blocks: DataFrame, hop: int) -> DataFrame:
        def repack(incoming_blocks: pa.Table) -> pa.Table:
            partition_id = incoming_blocks["place"][0].as_py()
            return pa.table(
                self.send(
                    *unpack_blocks(incoming_blocks, self.dtype), partition_id, hop
                )
            )

        return blocks.groupBy("place").applyInArrow(repack, SHUFFLE_BLOCK_SCHEMA)


def unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the entries and nodes of one or more shuffle blocks."""
    data, offsets = flatten_bytes(blocks["entries"].combine_chunks())
    nodes = map(
        _unpack_nodes, blocks["nodes"].to_pylist(), np.diff(offsets) // dtype.itemsize
    )
    return data.view(dtype), np.concatenate(list(nodes))


def _pack_nodes(nodes: np.ndarray) -> bytes:
    """Delta-encode and compress node ids. Byte planes group the deltas' many zero bytes together."""
    byte_planes = np.diff(nodes, prepend=0).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack_nodes(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * count, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.cumsum(byte_planes.T.copy().view(np.int64))

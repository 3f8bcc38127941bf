"""Write token sequences to binary shards in training order.

Documents are concatenated in id order and split into fixed-length sequences. A keyed permutation
assigns each sequence a slot, which any task can compute without a lookup table or a random sort.
Each shard stores a range of slots at a fixed stride, so a reader scans the files sequentially and
can resume at any slot with one seek.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from fieldtoll.core.columns import quoted
from fieldtoll.core.storage import StoragePath, replacing
from fieldtoll.core.workspace import materialize
from fieldtoll.errors import ReconciliationError
from fieldtoll.llm.arrays import (
    BATCH_BYTES,
    run_start_mask,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    limit_arrow_batch_size,
    splitmix64,
    concat_ranges,
)
from fieldtoll.llm.bpe import Encoder, Vocabulary
from fieldtoll.llm.expressions import text_or_empty
from fieldtoll.llm.frames import document_key, with_offsets
from fieldtoll.llm.sidecars import (
    SidecarReader,
    block_id_column,
    has_file_metadata,
    write_sidecars,
)
from fieldtoll.llm.task_files import write_atomically, read_range

# Size limit for the range of shards one task writes. Shards are only grouped into ranges when
# there are several per core.
BYTES_PER_WRITER = 2**30

_LAYOUT_FILE = "_layout.json"


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map `indices` through the permutation of 0 to `size` - 1 determined by `key`.

    An eight-round Feistel network permutes a domain rounded up to the next power of four. Cycle
    walking brings out-of-range results back below `size`, in under four steps on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if (result >= size).any():
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted.")
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        result[pending] = right << half_bits | left
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot in the shards. Tokens are unsigned and little-endian."""

    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    end_of_document: int
    token_bytes: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", row * self.stride


def read_shard_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the layout metadata for the shards in `folder`."""
    return ShardLayout(
        **json.loads((StoragePath(spark, folder) / _LAYOUT_FILE).read_text())
    )


def write_training_shards(
    documents_df: DataFrame,
    folder: str,
    key: str,
    end_of_document: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    token_bytes: int = 2,
    id_column: str = "doc_id",
    content_column: str = "token_ids",
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Overwrite `folder` with training shards and return each document's offset.

    `content_column` holds token ids or, if `vocabulary` is given, text to tokenize on the fly.
    The result has each document's `id`, `n_tokens` and `offset` in the unpermuted token stream.
    `end_of_document` is appended to each document, counts toward its length and pads the last
    sequence. Output depends only on the rows and arguments, never on partitioning or retries.

    Null content is treated as an empty document, and a null token as `end_of_document`. Long
    documents span multiple sequences. Null ids sort first, ties on id are broken by token hash,
    and rows with the same id and tokens are deduplicated. Empty input produces no shards. Other
    columns are ignored. The job fails if a token does not fit in `token_bytes`.

    `documents_df` is read twice, for lengths and then for tokens, and is materialized first unless
    it comes directly from Parquet. Offsets are looked up in sidecar files, so at any scale the
    content is shuffled only once, when the tokens are partitioned by shard.
    """
    if min(sequence_length, sequences_per_shard) < 1 or token_bytes not in (2, 4):
        raise ValueError("Lengths must be positive, and a token has 2 or 4 bytes.")
    spark = documents_df.sparkSession
    limit_arrow_batch_size(spark)
    token_ids_sql = f"coalesce({quoted(content_column)}, array())"
    content = expr(
        text_or_empty(content_column) if vocabulary else token_ids_sql
    ).alias("content")
    keyed_df = documents_df.select(document_key(id_column, content_column), content)
    source_df = keyed_df if has_file_metadata(keyed_df) else materialize(keyed_df)
    indexed_df = source_df.select(
        "*", block_id_column(source_df), xxhash64("document").alias("key")
    )
    lengths_df = materialize(_with_token_counts(indexed_df, vocabulary).distinct())
    deduplicated_df = lengths_df.select("document", "n_tokens").distinct()
    offsets_df = materialize(with_offsets(deduplicated_df, "document", "n_tokens"))
    offset_sidecars = write_sidecars(
        lengths_df.join(offsets_df, "document").selectExpr(
            "block", "key", "offset AS value"
        )
    )
    total_tokens = offsets_df.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        key,
        total_tokens,
        sequence_length,
        sequences_per_shard,
        end_of_document,
        token_bytes,
    )
    target_shards_per_task = layout.n_shards // (
        4 * spark.sparkContext.defaultParallelism
    )
    shards_per_task = max(
        1,
        min(
            target_shards_per_task,
            BYTES_PER_WRITER // (sequences_per_shard * layout.stride),
        ),
    )
    num_partitions = max(1, -(-layout.n_shards // shards_per_task))
    fragments_df = (
        indexed_df.select("block", "key", "content")
        .mapInArrow(
            partial(
                _split_into_fragments,
                sidecars=offset_sidecars,
                layout=layout,
                vocabulary=vocabulary,
            ),
            "shard int, place bigint, data binary",
        )
        .repartitionById(num_partitions, expr(f"int(shard DIV {shards_per_task})"))
        .sortWithinPartitions("place")
    )
    with replacing(spark, folder) as staging_path:
        (staging_path / _LAYOUT_FILE).write_text(json.dumps(asdict(layout)))
        write_partition = partial(
            _write_shards, folder=str(staging_path), layout=layout
        )
        bytes_written = (
            fragments_df.mapInArrow(write_partition, "size bigint")
            .agg(F.sum("size"))
            .first()[0]
            or 0
        )
        if bytes_written != layout.n_sequences * layout.stride:
            raise ReconciliationError(
                f"{bytes_written} bytes are not {layout.n_sequences} sequences."
            )
    return offsets_df.select("document.id", "n_tokens", "offset")


def read_training_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read each `slot` from `first_slot` onward, with its unpermuted `sequence_no` and `data`."""
    path = StoragePath(spark, folder)
    layout = read_shard_layout(spark, folder)
    location = str(path.parent / path.name)
    slots_per_shard = layout.sequences_per_shard
    slots_per_batch = max(1, BATCH_BYTES // layout.stride)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            stop = min((shard + 1) * slots_per_shard, layout.n_sequences)
            for start in range(
                max(shard * slots_per_shard, first_slot), stop, slots_per_batch
            ):
                slots = np.arange(start, min(start + slots_per_batch, stop))
                file_name, byte_offset = layout.locate(start)
                data = read_range(
                    f"{location}/{file_name}", byte_offset, len(slots) * layout.stride
                )
                slot_bounds = np.arange(len(slots) + 1) * layout.stride
                sequence_ids = permute(
                    slots, layout.n_sequences, layout.key, inverse=True
                )
                columns = [
                    slots,
                    sequence_ids,
                    to_binary_array(np.frombuffer(data, np.uint8), slot_bounds),
                ]
                yield pa.record_batch(columns, ["slot", "sequence_no", "data"])

    first_shard = min(max(first_slot, 0) // slots_per_shard, layout.n_shards)
    shards_df = spark.range(
        first_shard,
        layout.n_shards,
        numPartitions=max(1, layout.n_shards - first_shard),
    )
    return shards_df.mapInArrow(
        read_partition, "slot bigint, sequence_no bigint, data binary"
    )


def _with_token_counts(
    documents_df: DataFrame, vocabulary: Vocabulary | None
) -> DataFrame:
    """Replace `content` with `n_tokens`, which includes the end-of-document token."""

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(pa.array, map(Encoder(vocabulary).count, batches))

    token_count = count_tokens("content") if vocabulary else F.size("content")
    return documents_df.withColumn("n_tokens", token_count.cast("bigint") + 1).drop(
        "content"
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
    sidecars: SidecarReader,
    layout: ShardLayout,
    vocabulary: Vocabulary | None,
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and compute each fragment's output offset, `place`."""
    seq_len = layout.sequence_length
    encoder = vocabulary and Encoder(vocabulary)
    for batch in batches:
        row_offsets = sidecars.look_up(batch["block"], batch["key"])
        if row_offsets.null_count:
            raise ValueError(
                "The documents have changed since their lengths were taken."
            )
        doc_starts, unique_indices = np.unique(
            row_offsets.to_numpy(), return_index=True
        )
        content = batch["content"].take(unique_indices)
        token_lists = encoder.encode(content) if encoder else content
        token_ids, bounds = flatten_lists(token_lists, layout.end_of_document)
        doc_ends = doc_starts + np.diff(bounds) + 1
        doc_ends[doc_ends == layout.n_tokens] = layout.n_sequences * seq_len
        separator_positions = np.repeat(
            bounds[1:], doc_ends - doc_starts - np.diff(bounds)
        )
        stream = np.insert(token_ids, separator_positions, layout.end_of_document)
        if (
            stream.min(initial=0) < 0
            or int(stream.max(initial=0)) >> 8 * layout.token_bytes
        ):
            raise ValueError(
                f"A token id does not fit {layout.token_bytes} unsigned bytes."
            )

        fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        sequence_ids = concat_ranges(doc_starts // seq_len, fragment_counts)
        fragment_starts = np.maximum(
            sequence_ids * seq_len, np.repeat(doc_starts, fragment_counts)
        )
        fragment_ends = np.minimum(
            (sequence_ids + 1) * seq_len, np.repeat(doc_ends, fragment_counts)
        )
        slots = permute(sequence_ids, layout.n_sequences, layout.key)
        fragment_bounds = np.append(0, np.cumsum(fragment_ends - fragment_starts))
        yield pa.record_batch(
            {
                "shard": pa.array(slots // layout.sequences_per_shard, pa.int32()),
                "place": slots * seq_len + fragment_starts % seq_len,
                "data": to_binary_array(
                    stream.astype(f"<u{layout.token_bytes}"), fragment_bounds
                ),
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream fragments to their shard files. The input must be sorted by `place`."""

    def iter_shard_chunks() -> Iterator[tuple[int, np.ndarray]]:
        last_offset = -1
        for batch in filter(len, batches):
            offsets = batch["place"].to_numpy()
            batch = batch.filter(np.diff(offsets, prepend=last_offset) > 0)
            last_offset = offsets[-1]
            shards = batch["shard"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(shards)), len(shards)]
            ):
                yield int(shards[start]), flatten_bytes(batch["data"][start:stop])[0]

    for shard, chunks in groupby(iter_shard_chunks(), itemgetter(0)):
        file_name, _ = layout.locate(shard * layout.sequences_per_shard)
        yield pa.record_batch(
            {
                "size": [
                    write_atomically(
                        f"{folder}/{file_name}", map(itemgetter(1), chunks)
                    )
                ]
            }
        )

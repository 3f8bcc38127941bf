"""Batch lexical search over many query items, ranked by BM25 in exact integer arithmetic.

One scan reduces each document to its length and the frequencies of the query terms. A second step
scores these within each partition: it fills an accumulator for each term set shared between items,
and combines the accumulators along their `TermSharingGraph`. Only each task's top hits are
shuffled, so neither a common term nor a large group of duplicates creates a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from fieldtoll.core.columns import quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import (
    materialize,
    create_scratch_folder,
    temporary_workspace,
)
from fieldtoll.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    limit_arrow_batch_size,
    counts_to_offsets,
)
from fieldtoll.llm.expressions import all_matches, ascii_lower, text_or_empty
from fieldtoll.llm.frames import with_offsets
from fieldtoll.llm.term_sharing import TermSharingGraph

# A term is a run of digits, ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERMS_PER_BLOCK = 200_000

_TERM_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_MAX_ACCUMULATORS = 2**20
_HIT_SORT_ORDER = [
    ("item", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


@dataclass(frozen=True)
class Bm25:
    """The BM25 parameters k1 (`saturation`) and b (`length_weight`), in hundredths.

    A term adds w * (10^9 * tf div (1000 * tf + saturation * m div 10)) to a document's score, where
    w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 100 - b + (b * n * N div L). N is the number
    of documents with at least one term, L their total length in terms, n the document's length, and
    df the term's document frequency.
    """

    saturation: int = 200
    length_weight: int = 50

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_weight <= 100:
            raise ValueError(
                "saturation must not be negative, and length_weight is 0 to 100."
            )


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 50,
    scoring: Bm25 = Bm25(),
    id_column: str = "doc_id",
    text_column: str = "text",
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the `top` highest-scoring documents for each query item (`item_id`, `text`).

    The output columns are `item_id`, `rank`, `doc_id` and `score`. Only positive scores are
    returned, and ties are broken by ascending id, nulls last. Texts are ASCII-lowercased and
    tokenized without truncation. Null or empty text has no terms, so it never matches and is
    excluded from corpus statistics. `documents` is not deduplicated, so duplicate rows get
    consecutive ranks. Rows of `items` with the same id, including null, are merged into one item
    with their distinct terms. Other columns are ignored, and empty input returns no rows.

    Items are sent to tasks in blocks of about `terms_per_block` terms, and each block scans the
    documents once.
    """
    if top < 1:
        raise ValueError(f"top must be at least 1, not {top}.")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = documents.selectExpr(
        f"{quoted(id_column)} AS doc_id",
        f"make_valid_utf8({text_or_empty(text_column)}) AS text",
    )
    item_blocks_df = _assign_item_blocks(items, terms_per_block)
    hit_dfs = [
        texts_df.selectExpr("0L AS item", "doc_id", "0L AS score", "0 AS rank").limit(0)
    ]
    scratch_dir = create_scratch_folder(spark)
    for (block_id,) in item_blocks_df.select("block").distinct().collect():
        block_items = (
            item_blocks_df.filter(col("block") == block_id)
            .select("item", "terms")
            .toArrow()
        )
        with temporary_workspace(spark):
            _search_block(texts_df, block_items, top, scoring).write.parquet(
                f"{scratch_dir}/{block_id}"
            )
        hit_dfs.append(spark.read.parquet(f"{scratch_dir}/{block_id}"))
    item_lookup_df = prepare_lookup_side(item_blocks_df.select("item", "item_id"))
    results_df = reduce(DataFrame.unionByName, hit_dfs).join(item_lookup_df, "item")
    return results_df.select("item_id", "rank", "doc_id", "score")


def _assign_item_blocks(items: DataFrame, terms_per_block: int) -> DataFrame:
    """Assign a unique numeric key `item` and a `block` to each item that has `terms`."""
    terms = all_matches(
        ascii_lower(f"make_valid_utf8({text_or_empty('text')})"), TERM_PATTERN
    )
    item_terms_df = materialize(
        items.selectExpr("item_id", f"explode(array_distinct({terms})) AS term")
        .groupBy("item_id")
        .agg(sort_array(collect_set("term")).alias("terms"))
        .withColumn("size", size("terms"))
    )
    offsets_df = with_offsets(item_terms_df, "item_id", "size")
    block_expr = f"offset DIV {terms_per_block} AS block"
    return materialize(
        offsets_df.selectExpr("item_id", "terms", "offset AS item", block_expr)
    )


def _search_block(
    texts_df: DataFrame, items: pa.Table, top: int, scoring: Bm25
) -> DataFrame:
    term_lists = items["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().cast(pa.binary()).dictionary_encode()
    term_ids = to_list_array(
        encoded_terms.indices, counts_to_offsets(term_lists.value_lengths().to_numpy())
    )
    graph = TermSharingGraph(term_ids.to_pylist())
    item_keys = items["item"].combine_chunks()
    postings_df = materialize(_build_postings(texts_df, encoded_terms.dictionary))
    num_docs, total_length = postings_df.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    idf_weights = _term_weights(postings_df, len(encoded_terms.dictionary), num_docs)

    def find_top_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = _TopKHits(len(item_keys), top)
        chunk_size = max(1, _MAX_ACCUMULATORS // graph.size)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                top_hits.offer(
                    graph.scores(*_compute_impacts(chunk, idf_weights), len(chunk)),
                    chunk["doc_id"],
                )
        for hits in top_hits.settled():
            yield hits.set_column(0, "item", item_keys.take(hits["item"]))

    # Use decimal because the product overflows 64 bits for a long text in a large corpus.
    relative_length = f"(CAST(n AS decimal(12)) * {scoring.length_weight * num_docs}L) DIV {total_length}L"
    length_norm = f"{scoring.saturation} * (100 - {scoring.length_weight} + {relative_length}) DIV 10"
    scoring_input_df = postings_df.selectExpr(
        "doc_id", "terms", "counts", f"{length_norm} AS damping"
    )
    schema = texts_df.selectExpr(
        "0L AS item", "doc_id", "0L AS score"
    ).schema.toNullable()
    return _merge_top_hits(
        scoring_input_df.mapInArrow(find_top_hits, schema),
        top,
        postings_df.rdd.getNumPartitions(),
    )


def _build_postings(texts_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's length `n`, its in-vocabulary `terms` and their `counts`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, doc_lengths = _tokenize(batch["text"])
            term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
            base_keys = np.arange(len(batch) + 1) * len(vocabulary)
            keys = (np.repeat(base_keys[:-1], doc_lengths) + term_ids)[term_ids >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            offsets = np.searchsorted(keys, base_keys)
            list_columns = [
                to_list_array(values.astype("i4"), offsets)
                for values in (keys % base_keys[1], counts)
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(doc_lengths), *list_columns],
                names=schema.names,
            )

    schema = texts_df.selectExpr(
        "doc_id", "0L AS n", "array(0) AS terms", "array(0) AS counts"
    ).schema
    return texts_df.mapInArrow(count_terms, schema.toNullable())


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased `TERM_PATTERN` matches of all texts and the token count per text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_term_byte = _TERM_BYTES[data]
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    term_bytes = data[is_term_byte]
    tokens = to_binary_array(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    return tokens, np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))


def _term_weights(postings_df: DataFrame, num_terms: int, num_docs: int) -> np.ndarray:
    term_counts = (
        postings_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(num_terms)
    doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )


def _compute_impacts(
    batch: pa.RecordBatch, idf_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the term id, document index and score contribution of each posting."""
    term_ids, offsets = flatten_lists(batch["terms"], 0)
    term_freqs = batch["counts"].flatten().to_numpy().astype(np.int64)
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    length_norm = batch["damping"].to_numpy()[doc_indices]
    return (
        term_ids,
        doc_indices,
        idf_weights[term_ids]
        * (10**9 * term_freqs // (1000 * term_freqs + length_norm)),
    )


class _TopKHits:
    """Track one task's top-k hits per item and the minimum score a new hit must reach."""

    def __init__(self, num_items: int, top: int) -> None:
        self._top = top
        self._least = np.ones(num_items, np.int64)
        self._hits: list[pa.RecordBatch] = []
        self._unsettled = 0

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        item_indices, doc_indices = np.nonzero(scores >= self._least[:, None])
        if len(item_indices):
            hits = {
                "item": item_indices,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores[item_indices, doc_indices],
            }
            self._hits.append(pa.record_batch(hits))
            self._unsettled += len(item_indices)
        if self._unsettled > self._top * len(self._least):
            self.settled()

    def settled(self) -> list[pa.RecordBatch]:
        """Prune the buffered hits to the best `top` per item and return them."""
        if self._unsettled:
            hits = pa.concat_batches(self._hits).sort_by(_HIT_SORT_ORDER)
            item_indices = hits["item"].to_numpy()
            ranks = (
                np.arange(len(item_indices))
                - np.searchsorted(item_indices, item_indices)
                + 1
            )
            is_cutoff = ranks == self._top
            self._least[item_indices[is_cutoff]] = hits["score"].to_numpy()[is_cutoff]
            self._hits, self._unsettled = [hits.filter(ranks <= self._top)], 0
        return self._hits


def _merge_top_hits(hits_df: DataFrame, top: int, num_tasks: int) -> DataFrame:
    """Merge per-task hits in two stages, so each sort covers the hits of ~sqrt(num_tasks) tasks."""

    def select_top_k(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )

    salted_df = hits_df.withColumn(
        "slice", pmod(xxhash64("doc_id"), lit(math.isqrt(num_tasks) or 1))
    )
    return select_top_k(select_top_k(salted_df, "item", "slice").drop("slice"), "item")

"""Remove boilerplate lines shared by many documents, such as menus, notices and licences.

Lines are shuffled as 128-bit hashes, range-partitioned by hash and document and then sorted by
position. This avoids skew: a line found in a third of all documents is spread over many tasks. Each
task streams through its partition once. Only a partition's first and last hash can span partition
boundaries, and only their first few documents need a second pass.

The result is a keep bitmap per document, encoded as flips: the sorted line numbers at which it
toggles between keep and drop, starting with keep. `[]` keeps all lines, and `[2, 5]` keeps all but
lines 2, 3 and 4.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    collect_set,
    dense_rank,
    expr,
    length,
    lit,
    rank,
    xxhash64,
)

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.arrays import run_start_mask
from fieldtoll.llm.expressions import (
    ascii_lower,
    index_range,
    let,
    split_lines,
    text_or_empty,
)
from fieldtoll.llm.frames import document_key
from fieldtoll.llm.sidecars import join_results_via_sidecars

ASCII_WHITE_SPACE = " \t\n\v\f\r"

_HASH_COLUMNS = ("hash_high", "hash_low")


def with_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the `keep_flips`, `n_lines` and `n_dropped` columns.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line with
    at least `min_chars` characters that occurs in at least `min_documents` documents is dropped
    everywhere. With `keep_first`, its first occurrence by id and position is kept; null ids sort
    first, and ties are broken by the text hash.

    Null or empty text counts as one empty line. Text is never truncated. Rows with the same id and
    text count as one document and get the same bitmap.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")
    join_key = document_key(id_column, text_column)
    lines_sql = split_lines(text_or_empty(text_column))
    occurrences = materialize(
        documents.select(join_key, expr(lines_sql).alias("lines"))
        .selectExpr("document", "posexplode_outer(lines) AS (position, line)")
        .withColumn("line", btrim("line", lit(ASCII_WHITE_SPACE)))
        .filter(length("line") >= min_chars)
        .withColumn("line", expr(ascii_lower("line")))
        .selectExpr(
            "xxhash64(line) AS hash_high",
            "xxhash64(1, line) AS hash_low",
            "document",
            "position",
        )
    )
    bitmaps = _encode_bitmap_flips(
        _find_lines_to_drop(occurrences, min_documents, keep_first)
    )
    return join_results_via_sidecars(
        documents,
        join_key,
        bitmaps,
        lambda result: {
            "keep_flips": f"coalesce({result}.keep_flips, array())",
            "n_lines": f"bigint(size({lines_sql}))",
            "n_dropped": f"bigint(coalesce({result}.n_dropped, 0))",
        },
    )


def apply_keep_bitmaps(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Filter each text's lines by `keep_flips`, giving '' if none remain. Nulls are preserved."""
    range_sql = index_range("bounds[i]", "bounds[i + 1]")
    filtered_text_sql = let(
        "array_join(transform(numbers, n -> lines[n]), '\\n')",
        lines=split_lines(quoted(text_column)),
        bounds="concat(array(0), keep_flips, array(size(lines)))",
        numbers=f"flatten(transform(sequence(0, size(keep_flips), 2), i -> {range_sql}))",
    )
    text_sql = f"if(size(keep_flips) > 0, {filtered_text_sql}, {quoted(text_column)})"
    return derive(documents, {text_column: text_sql})


def _find_lines_to_drop(
    occurrences: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the `document` and `position` of every line to drop."""
    partitioned = (
        occurrences.repartitionByRange(*_HASH_COLUMNS, "document")
        .sortWithinPartitions(*_HASH_COLUMNS, "document", "position")
        .withColumns({"document_hash": xxhash64("document"), "at_edge": lit(False)})
    )
    scan = partial(_scan_range, min_documents=min_documents, keep_first=keep_first)
    scanned = materialize(partitioned.mapInArrow(scan, partitioned.schema))
    line_window = Window.partitionBy(*_HASH_COLUMNS)
    boundary_drops = (
        scanned.filter("at_edge")
        .withColumn(
            "occurrence", rank().over(line_window.orderBy("document", "position"))
        )
        .withColumn("nth_document", dense_rank().over(line_window.orderBy("document")))
        .withColumn("documents", F.max("nth_document").over(line_window))
        .filter(f"documents >= {min_documents} AND occurrence > {int(keep_first)}")
    )
    local_drops = scanned.filter("NOT at_edge")
    return local_drops.select("document", "position").union(
        boundary_drops.select("document", "position")
    )


def _scan_range(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's rows to drop, plus unresolved boundary rows flagged `at_edge`.

    Only the rows of the last hash's first `min_documents` documents are buffered between batches.
    """
    buffered = first_hash = None
    for batch in filter(len, batches):
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        high, low = (rows[name].to_numpy() for name in _HASH_COLUMNS)
        first_hash = first_hash or (high[0], low[0])
        is_new_hash = run_start_mask(high) | run_start_mask(low)
        is_new_document = is_new_hash | run_start_mask(rows["document_hash"].to_numpy())
        is_new_occurrence = is_new_document | run_start_mask(
            rows["position"].to_numpy()
        )
        group_starts = np.flatnonzero(is_new_hash)
        group_ids = np.cumsum(is_new_hash) - 1
        counts = np.cumsum([is_new_document, is_new_occurrence], axis=1)
        document_rank, occurrence_rank = counts - counts[:, group_starts[group_ids]] + 1
        is_frequent = (
            np.maximum.reduceat(document_rank, group_starts)[group_ids] >= min_documents
        )
        within_threshold = document_rank <= min_documents
        tail_mask = within_threshold & (group_ids == group_ids[-1])
        head_mask = (
            within_threshold
            & ~tail_mask
            & (high == first_hash[0])
            & (low == first_hash[1])
        )
        yield rows.filter(
            is_frequent & ~head_mask & ~tail_mask & (occurrence_rank > keep_first)
        )
        yield _mark_at_edge(rows.filter(head_mask))
        buffered = rows.filter(tail_mask)
    if buffered is not None:
        yield _mark_at_edge(buffered)


def _mark_at_edge(rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [*rows.columns[:-1], pa.repeat(True, len(rows))], schema=rows.schema
    )


def _encode_bitmap_flips(dropped_lines: DataFrame) -> DataFrame:
    """Encode a flip wherever either a line or its predecessor is dropped, but not both."""
    flips_sql = let(
        "sort_array(concat(array_except(gone, following), array_except(following, gone)))",
        following="transform(gone, n -> n + 1)",
    )
    drops_by_document = dropped_lines.groupBy("document").agg(
        collect_set("position").alias("gone")
    )
    return drops_by_document.selectExpr(
        "document", f"{flips_sql} AS keep_flips", "size(gone) AS n_dropped"
    )

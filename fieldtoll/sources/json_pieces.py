"""Split a large FeatureCollection at feature boundaries so that it can be parsed in parallel.

A comma separates features only outside strings and at the depth of the `features` array, and both
conditions depend on all preceding text. Each byte block is therefore summarized for both possible
start states: outside a string and inside one. A prefix scan over the summaries gives each block its
actual parser state, which is used to find its first separator. Tasks then read the byte ranges
between separators, so a standalone file's text is read three times, but never persisted or shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lead,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.sources.contents import read_file_blocks, read_byte_ranges

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A chunk's `features`, excluding the placeholders for the preceding and following features.
CHUNK_FEATURES_SQL = "slice(features, 1 + int(piece > 0), size(features) - int(piece > 0) - int(goes_on))"

_BLOCK_KEY = ["file_id", "offset"]
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_FEATURES_ARRAY_PATTERN = re.compile(rb'"features"\s*:\s*\[')
_FEATURE_DEPTH = 2
_IS_STRUCTURAL_BYTE = np.array([byte in b'"[]{},' for byte in range(256)])
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def split_feature_chunks(files_df: DataFrame) -> DataFrame:
    """Split the `content` of inbox files into chunks of whole features, numbered from 0 in `piece`.

    A chunk has a 0 placeholder for any preceding features, and another if more follow (`goes_on`),
    so a file is valid JSON if and only if all its chunks are. Files that are unreadable, or that
    end with an unclosed string or bracket, produce no chunks.
    """
    summary_udf = _make_block_udf(
        _summarize_block, "quotes bigint, rise_outside bigint, rise_inside bigint"
    )
    boundaries_udf = _make_block_udf(
        _find_block_boundaries, "cut bigint, enters boolean, leaves boolean"
    )
    blocks_df = read_file_blocks(files_df, ",")
    summaries_df = materialize(
        blocks_df.withColumn("summary", summary_udf("content")).drop("content")
    )
    boundaries_df = blocks_df.join(
        prepare_lookup_side(_compute_parser_states(summaries_df)), _BLOCK_KEY
    ).select(
        *_BLOCK_KEY, boundaries_udf("content", "in_string", "depth").alias("found")
    )
    prefix_sql = """if(piece > 0, '{"features":[0,', '')"""
    suffix_sql = "if(goes_on, '0]}', '')"
    return read_byte_ranges(
        files_df, materialize(_pieces(materialize(boundaries_df)))
    ).selectExpr(
        "file_id",
        "piece",
        "stop IS NOT NULL AS goes_on",
        f"if(read_error IS NULL, concat({prefix_sql}, string(content), {suffix_sql}), '') AS content",
    )


def _compute_parser_states(summaries_df: DataFrame) -> DataFrame:
    """Compute `in_string` and `depth` at each block's start, skipping unreadable or unbalanced files."""
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("offset")
    quote_count = col("summary.quotes")
    depth_delta = col("rise")
    is_balanced = (F.sum(quote_count).over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) == 0
    )
    return (
        summaries_df.withColumn(
            "in_string",
            (F.sum(quote_count).over(running_window) - quote_count) % 2 == 1,
        )
        .withColumn(
            "rise", expr("if(in_string, summary.rise_inside, summary.rise_outside)")
        )
        .withColumn("depth", F.sum(depth_delta).over(running_window) - depth_delta)
        .withColumn("sound", is_balanced & (count("read_error").over(file_window) == 0))
        .where("sound")
        .select(*_BLOCK_KEY, "in_string", "depth")
    )


def _pieces(boundaries_df: DataFrame) -> DataFrame:
    """Compute each chunk's `start` and `stop` offsets, which fall on file or feature boundaries.

    If the `features` key is duplicated, the last occurrence takes precedence, so only it is split.
    """
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("offset")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = col("offset")
    features_block_offset = col("entered")
    is_past_features = (
        count_if(col("found.leaves") & (offset >= features_block_offset)).over(
            preceding_window
        )
        > 0
    )
    start = when(offset == 0, 0).when(
        (offset > features_block_offset) & ~is_past_features, offset + col("found.cut")
    )
    return (
        boundaries_df.withColumn(
            "entered", F.max(when(col("found.enters"), offset)).over(file_window)
        )
        .withColumn("start", start)
        .where("start IS NOT NULL")
        .withColumn("piece", row_number().over(ordered_window) - 1)
        .select(
            "file_id",
            "piece",
            "start",
            lead("start").over(ordered_window).alias("stop"),
        )
    )


def _make_block_udf(
    block_func: Callable[..., tuple], schema: str
) -> Callable[..., Column]:
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([block_func(*row) for row in rows], arrow_type)

    return apply


def _summarize_block(content: bytes) -> tuple[int, int, int]:
    """Return a block's quote count and its net depth change starting outside and inside a string."""
    _, tokens, quote_parity = _find_structural_bytes(
        _ESCAPE_PATTERN.sub(b"__", content)
    )
    depth_deltas = _DEPTH_DELTA[tokens]
    return (
        np.count_nonzero(tokens == ord('"')),
        depth_deltas[~quote_parity].sum(),
        depth_deltas[quote_parity].sum(),
    )


def _find_block_boundaries(
    content: bytes, in_string: bool, depth: int
) -> tuple[int | None, bool, bool]:
    """Return a block's split offset, whether it enters `features`, and whether it then exits.

    The split offset follows the first comma of the top-level member in which the block begins.
    """
    masked_content = _ESCAPE_PATTERN.sub(b"__", content)
    positions, tokens, quote_parity = _find_structural_bytes(masked_content)
    positions = positions[quote_parity == in_string]
    tokens = tokens[quote_parity == in_string]
    depths = depth + np.cumsum(_DEPTH_DELTA[tokens])
    at_feature_depth = depths == _FEATURE_DEPTH
    exits = positions[depths < _FEATURE_DEPTH]
    entries = np.intersect1d(
        positions[at_feature_depth],
        [match.end() - 1 for match in _FEATURES_ARRAY_PATTERN.finditer(masked_content)],
    )
    commas = positions[
        at_feature_depth
        & (tokens == ord(","))
        & (positions < exits.min(initial=len(masked_content)))
    ]
    split_offset = int(commas[0]) + 1 if len(commas) else None
    return (
        split_offset,
        len(entries) > 0,
        bool(exits.max(initial=-1) > entries.max(initial=-1)),
    )


def _find_structural_bytes(
    masked_content: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, byte value and running quote parity of each quote, bracket and comma."""
    byte_values = np.frombuffer(masked_content, np.uint8)
    positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
    tokens = byte_values[positions]
    return positions, tokens, np.logical_xor.accumulate(tokens == ord('"'))

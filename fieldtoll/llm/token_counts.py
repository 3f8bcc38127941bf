"""Count tokens per document in flat, unindexed token files.

Files are split into blocks, which any task can read and search for separators with one vectorized
comparison. A prefix scan then gives each block the number of documents that ended before it and
the offset of the last separator, which is enough to resolve documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from fieldtoll.core.storage import escape_glob
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.arrays import to_list_array
from fieldtoll.llm.task_files import read_range

_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    path: str,
    end_of_document: int,
    token_bytes: int = 2,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the file at `path`, or in all files under it.

    Tokens are unsigned and little-endian. The columns are `file`, `document_no` (zero-based within
    each file), `start` (token offset), `n_tokens` (excluding the separator) and `terminated`.

    Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with `terminated` set to false; a trailing partial token is ignored. A document may
    span any number of blocks, but never two files. Documents are not deduplicated, and empty
    files and directories produce no rows.
    """
    if block_tokens < 1 or token_bytes not in (1, 2, 4, 8):
        raise ValueError("A block needs a token, and a token has 1, 2, 4 or 8 bytes.")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    blocks_df = (
        reader.load(escape_glob(path))
        .selectExpr("path AS file", f"length DIV {token_bytes} AS file_tokens")
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0, file_tokens - 1, {block_tokens})) AS first"
        )
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            file, file_tokens, block_start = (
                column[0].as_py() for column in block.columns
            )
            size = min(block_tokens, file_tokens - block_start)
            data = read_range(file, block_start * token_bytes, size * token_bytes)
            tokens = np.frombuffer(data, f"<u{token_bytes}")
            ends = block_start + np.flatnonzero(tokens == end_of_document)
            if block_start + size == file_tokens and file_tokens - 1 not in ends[-1:]:
                ends = np.append(ends, file_tokens)
            yield block.append_column(
                "ends", to_list_array(ends, np.array([0, len(ends)]))
            )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks_df.count() // _BLOCKS_PER_TASK
    )
    schema = "file string, file_tokens bigint, first bigint, ends array<bigint>"
    scanned_df = (
        blocks_df.repartition(num_partitions)
        .mapInArrow(find_document_ends, schema)
        .filter("size(ends) > 0")
    )
    return _merge_block_counts(
        materialize(
            scanned_df.selectExpr(
                "*", "size(ends) AS n_ends", "array_max(ends) AS last_end"
            )
        )
    )


def _merge_block_counts(blocks_df: DataFrame) -> DataFrame:
    """Convert per-block end offsets into one row per document with a prefix scan.

    The scan uses only two values per block, so the window stays small even for a terabyte file.
    """
    file_window = Window.partitionBy("file").orderBy("first")
    prefix_df = blocks_df.select(
        "file",
        "first",
        (F.sum("n_ends").over(file_window) - col("n_ends")).alias("ends_before"),
        lag("last_end", 1, -1).over(file_window).alias("end_before"),
    )
    document_sql = (
        "named_struct('document_no', ends_before + n,"
        " 'start', coalesce(get(ends, n - 1), end_before) + 1, 'stop', stop)"
    )
    return (
        blocks_df.join(prefix_df, ["file", "first"])
        .selectExpr(
            "file",
            "file_tokens",
            f"inline(transform(ends, (stop, n) -> {document_sql}))",
        )
        .selectExpr(
            "file",
            "document_no",
            "start",
            "stop - start AS n_tokens",
            "stop < file_tokens AS terminated",
        )
    )

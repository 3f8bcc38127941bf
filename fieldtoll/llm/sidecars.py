"""Join results back to stored documents without shuffling the documents.

A regular join would shuffle every text just to attach a few bytes to it. Instead, results are
written to one small sidecar table per block of rows in each input file. A task that scans a block
reads only that block's sidecar. A row's block id depends only on its file and its position there,
so it is stable regardless of how the scan is split or which executor runs it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, floor, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from fieldtoll.core.columns import derive
from fieldtoll.core.distribution import cluster_for_write, fits_broadcast, is_plain_scan
from fieldtoll.core.storage import StoragePath
from fieldtoll.core.workspace import materialize, create_scratch_folder
from fieldtoll.llm.frames import temp_column_name, with_findings
from fieldtoll.llm.task_files import read_parquet

ROWS_PER_BLOCK = 2**16


def has_file_metadata(df: DataFrame) -> bool:
    """Return whether `df` is a plain Parquet scan that exposes `row_index` file metadata."""
    metadata = df._jdf.queryExecution().analyzed().metadataOutput()
    is_parquet = (
        metadata.size() == 1
        and "row_index" in metadata.head().dataType().catalogString()
    )
    return is_parquet and is_plain_scan(df)


def block_id_column(df: DataFrame) -> Column:
    """Return the `block` column, an id shared by up to `ROWS_PER_BLOCK` adjacent rows in a file."""
    metadata = df.metadataColumn("_metadata")
    block_index = floor(metadata["row_index"] / ROWS_PER_BLOCK)
    return xxhash64(metadata["file_path"], block_index).alias("block")


class SidecarReader:
    """Per-task reader for the tables written by `write_sidecars`."""

    def __init__(self, folder: str, schema: pa.Schema) -> None:
        self._folder, self._schema = folder, schema
        self._open: dict[int, pa.Table] = {}

    def look_up(self, blocks: pa.Array, keys: pa.Array) -> pa.Array:
        """Return each key's value, or null if missing. Caches only the latest batch's sidecars."""
        self._open = {block: self._read(block) for block in blocks.unique().to_pylist()}
        entries = pa.concat_tables([self._schema.empty_table(), *self._open.values()])
        return entries["value"].combine_chunks().take(pc.index_in(keys, entries["key"]))

    def _read(self, block: int) -> pa.Table:
        if block in self._open:
            return self._open[block]
        return read_parquet(f"{self._folder}/block={block}", self._schema)


def write_sidecars(entries: DataFrame) -> SidecarReader:
    """Write (`block`, 64-bit `key`, `value`) rows to shared storage, partitioned by block."""
    spark = entries.sparkSession
    folder = str(StoragePath(spark, create_scratch_folder(spark)) / "sidecars")
    cluster_for_write(entries, ["block"]).write.partitionBy("block").parquet(folder)
    return SidecarReader(
        folder, to_arrow_schema(entries.select("key", "value").schema.toNullable())
    )


def join_results_via_sidecars(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    columns: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Like `with_findings`, but use sidecars for Parquet scans when results can't be broadcast."""
    results_df = materialize(results_df)
    if not has_file_metadata(df) or fits_broadcast(results_df):
        return with_findings(df, key, results_df, columns)
    block = block_id_column(df)
    values_df = results_df.select("document", struct("*").alias("value"))
    blocks_df = df.select(block, key.alias("document")).distinct()
    reader = write_sidecars(
        blocks_df.join(values_df, "document").selectExpr(
            "block", "xxhash64(document) AS key", "value"
        )
    )

    @arrow_udf(results_df.schema.toNullable())
    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        yield from (reader.look_up(blocks, keys) for blocks, keys in batches)

    result_column = temp_column_name()
    # Mark the UDF nondeterministic so Spark doesn't inline it into later filters and run it twice.
    value = look_up.asNondeterministic()(block, xxhash64(key))
    return derive(df.withColumn(result_column, value), columns(result_column)).drop(
        result_column
    )

"""Read the bytes of inbox files as whole files, blocks, byte ranges or lines.

An unreadable file never fails a job. It is returned empty, with the cause in `read_error`.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtoll.core.columns import add_missing_columns
from fieldtoll.core.distribution import repartition_evenly, prepare_lookup_side, spread
from fieldtoll.core.task_files import StoredFile
from fieldtoll.sources.inbox import CONTENT_TEXT_SQL, is_listing

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2 * 2**20

_BYTES_PER_TASK = 128 * 2**20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**18
_BATCH_BYTES = 8 * 2**20
_BOUNDARY_SEARCH_BYTES = 2**16
_LINE_END_PATTERN = r"\n|\r(?!\n)"
_READ_RESULT_SCHEMA = "content binary, read_error string"
_EMPTY_CONTENT = {"content": b""}


def with_content(files: DataFrame, should_read: Column | None = None) -> DataFrame:
    """Return the files with their `content` and `read_error`, distributed across the cores.

    Files that do not match `should_read` are not opened and get empty content.
    """
    if not is_listing(files):
        if should_read is not None:
            content = when(should_read, col("content").cast("binary")).otherwise(b"")
            files = files.withColumn("content", content)
        return add_missing_columns(spread(files), read_error="string")

    def read_file(file: dict) -> Iterator[dict]:
        stored = file.pop("stored")
        yield file | (
            _read(stored, lambda handle: _read_byte_range(handle, 0))
            if stored
            else _EMPTY_CONTENT
        )

    if should_read is not None:
        files = files.withColumn("stored", when(should_read, col("stored")))
    schema = StructType(
        [*files.drop("stored").schema, *StructType.fromDDL(_READ_RESULT_SCHEMA)]
    )
    return _flat_map_rows(
        _repartition_by_size(files, col("stored.size")), read_file, schema
    )


def read_file_blocks(files: DataFrame, delimiter: str) -> DataFrame:
    """Read the files' `content` in blocks of about `BLOCK_BYTES`, each starting at byte `offset`.

    A block ends at the end of its file or just after a byte matching the `delimiter` regex. Each
    block of a loose file is read by the task that processes it, so the file can be of any size.
    """
    max_partition_bytes = (
        files.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    size = min(BLOCK_BYTES, max_partition_bytes)
    pattern = re.compile(delimiter.encode())
    schema = StructType.fromDDL(f"file_id bigint, offset bigint, {_READ_RESULT_SCHEMA}")

    def fetch_block(block: dict) -> Iterator[dict]:
        result = _read(
            block["stored"],
            lambda file: _read_block(file, block["offset"], size, pattern),
        )
        if result:
            yield block | result

    def split_into_blocks(file: dict) -> Iterator[dict]:
        reader = pa.BufferReader(file["content"])
        for offset in range(0, reader.size(), size):
            if result := _read_block(reader, offset, size, pattern):
                yield file | result

    if not is_listing(files):
        packed = files.selectExpr("file_id", "binary(content) AS content")
        return repartition_evenly(_flat_map_rows(packed, split_into_blocks, schema))
    offsets_sql = (
        f"explode(sequence(0L, greatest(stored.size - 1, 0), {size})) AS offset"
    )
    blocks = files.selectExpr("file_id", "stored", offsets_sql)
    return _flat_map_rows(_repartition_by_size(blocks, lit(size)), fetch_block, schema)


def read_byte_ranges(files: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `content` to each range (`file_id`, `start`, `stop`). A null `stop` reads to EOF."""
    schema = StructType(
        [*ranges.schema.toNullable(), *StructType.fromDDL(_READ_RESULT_SCHEMA)]
    )

    def fetch_range(row: dict) -> Iterator[dict]:
        yield row | _read(
            row["stored"],
            lambda file: _read_byte_range(file, row["start"], row["stop"]),
        )

    def extract_ranges(file: dict) -> Iterator[dict]:
        reader = pa.BufferReader(file["content"])
        return (
            row | _read_byte_range(reader, row["start"], row["stop"])
            for row in file["ranges"]
        )

    if is_listing(files):
        file_ranges = ranges.join(
            prepare_lookup_side(files.select("file_id", "stored")), "file_id"
        )
        size = coalesce("stop", "stored.size") - col("start")
        return _flat_map_rows(
            _repartition_by_size(file_ranges, size), fetch_range, schema
        )
    ranges_by_file = ranges.groupBy("file_id").agg(
        collect_list(struct("*")).alias("ranges")
    )
    packed = files.selectExpr("file_id", "binary(content) AS content")
    return repartition_evenly(
        _flat_map_rows(
            packed.join(prepare_lookup_side(ranges_by_file), "file_id"),
            extract_ranges,
            schema,
        )
    )


def read_file_lines(files: DataFrame) -> DataFrame:
    """Return each line as `text`, with its terminator. `offset` and `position` give the order.

    `is_utf8` is false on at least one line of a file that is not valid UTF-8.
    """
    if is_listing(files):
        blocks = read_file_blocks(files, _LINE_END_PATTERN)
    else:
        blocks = add_missing_columns(
            files.selectExpr("*", "0L AS offset"), read_error="string"
        )
    text_sql = f"if(offset = 0, {CONTENT_TEXT_SQL}, string(content))"
    lines = posexplode(split(expr(text_sql), f"(?<={_LINE_END_PATTERN})")).alias(
        "position", "text"
    )
    flagged = blocks.selectExpr("*", "is_valid_utf8(string(content)) AS is_utf8")
    return flagged.select("file_id", "offset", lines, "is_utf8", "read_error")


def _repartition_by_size(df: DataFrame, size: Column) -> DataFrame:
    count, total_bytes = (
        df.coalesce(1).agg(F.count(size), F.sum(size + _FILE_OPEN_COST_BYTES)).first()
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if count <= 1:
        return df
    return df.repartition(min(count, max(parallelism, total_bytes // _BYTES_PER_TASK)))


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map `func` over the rows, buffering only a few megabytes of output at a time."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for result in (result for row in batch.to_pylist() for result in func(row)):
                buffer.append(result)
                buffered_bytes += len(result["content"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _read(stored: dict, read_func: Callable[[pa.NativeFile], dict]) -> dict:
    try:
        with StoredFile(**stored).opened() as file:
            return read_func(file)
    except OSError as error:
        return _EMPTY_CONTENT | {"read_error": str(error)}


def _read_byte_range(file: pa.NativeFile, start: int, stop: int | None = None) -> dict:
    return {
        "content": file.read_at((file.size() if stop is None else stop) - start, start)
    }


def _read_block(
    file: pa.NativeFile, offset: int, size: int, delimiter: re.Pattern
) -> dict:
    """Read from the first split point, if any, in the `size` bytes at `offset` to the first after."""
    stop = min(offset + size, file.size())
    start = _find_split_offset(file, offset, stop, delimiter) if offset else 0
    if start == stop:
        return {}
    return {"offset": start} | _read_byte_range(
        file, start, _find_split_offset(file, stop, file.size(), delimiter)
    )


def _find_split_offset(
    file: pa.NativeFile, start: int, stop: int, delimiter: re.Pattern
) -> int:
    """Return the first offset at or after `start` that follows a delimiter, or `stop` if none."""
    for offset in range(start - 1, stop, _BOUNDARY_SEARCH_BYTES):
        # Read one byte of lookahead, since a delimiter match may depend on the next byte.
        match = delimiter.search(
            file.read_at(min(_BOUNDARY_SEARCH_BYTES + 1, file.size() - offset), offset)
        )
        if match and match.end() <= _BOUNDARY_SEARCH_BYTES:
            return min(offset + match.end(), stop)
    return stop

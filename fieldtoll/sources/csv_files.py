"""Parse CSV files that each have their own header.

Spark's CSV reader binds all files in a scan to one header by position and cannot reject an entire
file. This module parses each file with built-in expressions instead, so one scan can read any mix
of layouts without a shuffle or Python UDFs. Only files too large for a single task are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, first

from fieldtoll.core.columns import derive
from fieldtoll.core.distribution import prepare_lookup_side, spread
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.csv_text import (
    field_count,
    split_fields,
    has_balanced_quotes,
    split_records,
)
from fieldtoll.functions.text import literal, literal_array
from fieldtoll.sources.contents import with_content
from fieldtoll.sources.csv_pieces import split_csv_chunks
from fieldtoll.sources.inbox import (
    CONTENT_TEXT_SQL,
    FILE_COLUMNS,
    file_size,
    total_size,
)

# A file is chunked if it exceeds the inbox size per core, clamped to these bounds in bytes.
WHOLE_FILE_BOUNDS = (8 * 2**20, 128 * 2**20)


def parse_csv_files(files: DataFrame, suffixes: Sequence[str] = ("",)) -> DataFrame:
    """Parse each inbox file into its `header` and raw text `records`, skipping empty lines.

    The files are parsed once and the result is materialized for downstream steps. A file whose
    name ends in none of `suffixes` is not parsed and is treated as empty.

    A large file has one row per chunk, numbered from 0 in `piece`, with record numbers starting at
    `first_row`. `header`, `record_count` and `well_formed` always describe the whole file.
    `header` is null for an empty file. A file is well formed if it is UTF-8, has balanced quotes
    and has no record with more fields than the header. An unreadable file has a `read_error`.
    """
    min_bytes, max_bytes = WHOLE_FILE_BOUNDS
    bytes_per_core = (
        total_size(files) // files.sparkSession.sparkContext.defaultParallelism
    )
    is_small = file_size(files) <= min(max(bytes_per_core, min_bytes), max_bytes)
    has_suffix = expr(has_suffix_sql(suffixes))
    read_whole = has_suffix & is_small
    read_chunked = has_suffix & ~is_small
    parsed = materialize(
        _split(
            _read_whole_files(
                with_content(files.withColumn("large", read_chunked), read_whole)
            )
        )
    )
    if parsed.filter("large").isEmpty():
        return parsed.drop("large")
    chunks = materialize(_split(_read_in_chunks(files.filter(read_chunked))))
    return parsed.filter("NOT large").drop("large").unionByName(chunks)


def has_suffix_sql(suffixes: Sequence[str]) -> str:
    """Return a SQL predicate checking that `file_name` ends in one of `suffixes`."""
    return (
        "("
        + " OR ".join(f"endswith(file_name, {literal(suffix)})" for suffix in suffixes)
        + ")"
    )


def missing_headers_sql(names: Sequence[str]) -> str:
    """Return SQL for the `names` missing from a parsed file's header, in the order given."""
    return f"array_except({literal_array(names)}, header)"


def header_is(names: Sequence[str]) -> str:
    """Return a SQL predicate checking that a parsed header is exactly `names`, in any order."""
    return f"(sort_array(header) = sort_array({literal_array(names)}))"


def extract_csv_records(
    files: DataFrame,
    columns: Mapping[str, str],
    passthrough: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Explode the parsed files into one row of string columns per record.

    `columns` maps each output column to its header. Empty and missing fields are null. `absent`
    lists the headers missing from the file, and `row_no` is the 1-based record number in the file.
    """
    headers = list(columns.values())
    position_sql = "int(array_position(header, name)) - 1"
    positions_sql = f"transform({literal_array(headers)}, name -> {position_sql})"
    cells_sql = (
        "transform(positions, at -> if(get(fields, at) = '', NULL, get(fields, at)))"
    )
    cell_exprs = [f"get(cells, {index})" for index in range(len(headers))]
    layout_columns = ("positions", "absent", "first_row")
    return (
        derive(
            files, {"positions": positions_sql, "absent": missing_headers_sql(headers)}
        )
        .selectExpr(
            *passthrough, *layout_columns, "posexplode(records) AS (index, record)"
        )
        .selectExpr("*", f"{split_fields('record')} AS fields")
        .selectExpr("*", f"{cells_sql} AS cells")
        .selectExpr(*passthrough, "first_row + index", "absent", *cell_exprs)
        .toDF(*passthrough, "row_no", "absent", *columns)
    )


def _split(chunks: DataFrame) -> DataFrame:
    parsed = derive(
        chunks,
        {"header": split_fields("first_line")},
        {
            "well_formed": "intact AND width <= size(header)",
            "record_count": "greatest(line_count - 1, 0)",
            "records": "slice(lines, if(lines_before = 0, 2, 1), size(lines))",
            "first_row": "greatest(lines_before, 1)",
        },
    )
    return parsed.drop(
        "lines", "intact", "width", "first_line", "lines_before", "line_count"
    )


def _read_whole_files(files: DataFrame) -> DataFrame:
    text_df = files.selectExpr(
        *FILE_COLUMNS,
        "read_error",
        "large",
        "0L AS piece",
        f"{CONTENT_TEXT_SQL} AS text",
        "is_valid_utf8(string(content)) AS is_utf8",
    )
    single_chunk_exprs = {
        "first_line": "get(lines, 0)",
        "lines_before": "0L",
        "line_count": "size(lines) + 0L",
    }
    return derive(_with_lines(text_df), single_chunk_exprs)


def _read_in_chunks(files: DataFrame) -> DataFrame:
    chunks = materialize(_with_lines(split_csv_chunks(files)))
    running_window = Window.partitionBy("file_id").orderBy("piece")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_stats = chunks.selectExpr(
        "* EXCEPT (lines)", "size(lines) AS own_count", "get(lines, 0) AS top"
    )
    file_stats = chunk_stats.select(
        "file_id",
        "piece",
        every("intact").over(file_window).alias("intact"),
        F.max("width").over(file_window).alias("width"),
        F.max("read_error").over(file_window).alias("read_error"),
        first("top", ignorenulls=True).over(file_window).alias("first_line"),
        (F.sum("own_count").over(running_window) - col("own_count")).alias(
            "lines_before"
        ),
        F.sum("own_count").over(file_window).alias("line_count"),
    )
    lines = spread(chunks.select("file_id", "piece", "lines"))
    lines_with_stats = lines.join(prepare_lookup_side(file_stats), ["file_id", "piece"])
    return lines_with_stats.join(
        prepare_lookup_side(materialize(files.select(*FILE_COLUMNS))), "file_id"
    )


def _with_lines(text_df: DataFrame) -> DataFrame:
    """Replace `text` with `lines`, their maximum field count `width` and validity flag `intact`."""
    # An unclosed quote consumes the rest of the text, so only the last record can contain one.
    balanced_sql = has_balanced_quotes("coalesce(try_element_at(lines, -1), '')")
    width_sql = f"array_max(transform(lines, line -> {field_count('line')}))"
    lines_df = derive(
        text_df,
        {"lines": split_records("text")},
        {"intact": f"is_utf8 AND {balanced_sql}", "width": width_sql},
    )
    return lines_df.drop("text", "is_utf8")

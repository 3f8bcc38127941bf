"""Read an inbox, a job's pending input files, as one row per file.

An inbox is either a directory of loose files or a Parquet table (a path ending in `.parquet`) that
packs many small files into a few large ones. Both provide `file_id`, `file_name` and `arrived_at`,
so every job accepts either. Packed files include their `content`. Loose files have only metadata
in `stored`, and are not opened until a job selects them and reads them with `sources.contents`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, struct, unix_millis

from fieldtoll.core.distribution import estimate_size_bytes
from fieldtoll.core.storage import StoragePath, escape_glob, require_path
from fieldtoll.core.task_files import (
    LISTING_SCHEMA,
    StoredFile,
    is_reachable,
    list_folder,
)
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.text import literal
from fieldtoll.sources.tables import read_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FILE_COLUMNS = ("file_id", "file_name", "arrived_at")

# A file's `content` as text, without a leading byte order mark.
CONTENT_TEXT_SQL = f"""if(startswith(string(content), '{BYTE_ORDER_MARK}'),
    string(substr(binary(content), {len(BYTE_ORDER_MARK.encode()) + 1})), string(content))"""

# Ledgers identify a file by its URI-encoded name.
_URI_ESCAPED_CHARS = '% "#<>?[\\]^`{|}'
# Spark's built-in reader is fastest for a single file within this name pattern and size limit.
_PLAIN_NAME = re.compile(r"[A-Za-z0-9][\w.-]*")
_SMALL_FILE_BYTES = 8 * 2**20


def is_packed(path: str) -> bool:
    """Return whether `path` refers to a Parquet table rather than loose files."""
    return path.rstrip("/").endswith(".parquet")


def is_listing(files: DataFrame) -> bool:
    """Return whether `files` is a listing whose contents have not been read yet."""
    return "stored" in files.columns


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file for a directory, a packed table or a single file.

    A task lists the directory once and the result is materialized, so all steps of a run see the
    same files and no listing is held outside Spark. Subdirectories are skipped. If tasks cannot
    access the file system directly, this falls back to Spark's reader and its file name rules.
    """
    if is_packed(path):
        return read_table(spark, path)
    require_path(spark, path, may_be_empty=True)
    inbox_path = StoragePath(spark, path).absolute()
    single_row_df = spark.range(1, numPartitions=1)
    location = str(inbox_path)
    if not is_reachable(location):
        return _scan_binary_files(spark, location)
    if inbox_path.is_folder():
        return materialize(
            with_file_ids(
                single_row_df.mapInArrow(
                    lambda _: list_folder(location), LISTING_SCHEMA
                )
            )
        )
    metadata = _file_metadata_struct(
        lit(location), *[lit(value).cast("bigint") for value in inbox_path.version()]
    )
    return with_file_ids(
        single_row_df.select(lit(inbox_path.name).alias("file_name"), metadata)
    )


def read_visible_files(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_inbox`, but skip names starting with `_` or `.`, such as replaced outputs."""
    files = read_inbox(spark, path)
    inbox_path = StoragePath(spark, path)
    if not is_listing(files):
        return files
    if inbox_path.is_folder():
        return files.filter("left(file_name, 1) NOT IN ('_', '.')")
    size, _ = inbox_path.version()
    use_spark_reader = (
        _PLAIN_NAME.fullmatch(inbox_path.name) and 0 < size <= _SMALL_FILE_BYTES
    )
    return _scan_binary_files(spark, path) if use_spark_reader else files


def with_file_ids(listing: DataFrame) -> DataFrame:
    """Convert a listing to inbox rows. IDs hash name, mtime and size, so names can be reused."""
    name_sql = "file_name"
    modified_sql = "timestamp_millis(stored.modified_ms)"
    for char in _URI_ESCAPED_CHARS:
        name_sql = f"replace({name_sql}, {literal(char)}, '%{ord(char):02X}')"
    return listing.selectExpr(
        f"xxhash64({name_sql}, {modified_sql}, stored.size) AS file_id",
        "file_name",
        f"CAST({modified_sql} AS timestamp_ntz) AS arrived_at",
        "* EXCEPT (file_name)",
    )


def decode_file_name_sql(uri: str) -> str:
    """Return SQL that decodes the file name at the end of a URI, preserving plus signs."""
    return f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"


def file_size(files: DataFrame) -> Column:
    """Return each inbox file's size in bytes, without opening loose files."""
    return col("stored.size") if is_listing(files) else octet_length("content")


def total_size(files: DataFrame) -> int:
    """Return the approximate total size of the inbox files in bytes."""
    if is_listing(files):
        return files.coalesce(1).agg(F.sum("stored.size")).first()[0] or 0
    return estimate_size_bytes(files)


def _file_metadata_struct(*fields: Column) -> Column:
    aliased = [
        field.alias(name)
        for field, name in zip(fields, StoredFile._fields, strict=True)
    ]
    return struct(*aliased).alias("stored")


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    scan = spark.read.format("binaryFile").load(escape_glob(path))
    file_name = expr(decode_file_name_sql("_metadata.file_name")).alias("file_name")
    metadata = _file_metadata_struct(
        scan["path"], scan["length"], unix_millis("modificationTime")
    )
    return with_file_ids(scan.select(file_name, metadata, "content")).drop("stored")

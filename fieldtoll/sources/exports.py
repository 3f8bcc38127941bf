"""CSV and JSON exports. Writing to an existing path overwrites the previous export."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from fieldtoll.core.columns import nullify_non_finite, quoted
from fieldtoll.core.distribution import coalesce_if_small
from fieldtoll.core.storage import StoragePath, replacing, require_path
from fieldtoll.sources.inbox import BYTE_ORDER_MARK

# About 100 MB of loss records, so that a single task can read a whole file on import.
ROWS_PER_CSV_FILE = 500_000

# An explicit line separator also stops the reader from normalizing line breaks inside quotes.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of spreadsheet-compatible CSV files.

    Each file has a byte order mark and a header, even without rows. Nulls, empty strings, NaN and
    infinities are written as empty fields; all other values are preserved exactly.
    """
    first_column, *other_columns = df.columns
    df_with_bom = nullify_non_finite(df).toDF(
        BYTE_ORDER_MARK + first_column, *other_columns
    )
    with replacing(df.sparkSession, path) as staging_path:
        df_with_bom.write.options(
            **_CSV_OPTIONS,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=ROWS_PER_CSV_FILE,
        ).csv(str(staging_path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv`."""
    require_path(spark, path)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a directory of strictly valid JSON Lines files, keeping null fields."""
    with replacing(df.sparkSession, path) as staging_path:
        nullify_non_finite(df).write.options(**_KEEP_NULLS_OPTIONS).json(
            str(staging_path)
        )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_json_lines` export, adding each object's number of keys as `key_count`."""
    require_path(spark, path)
    parsed = spark.read.text(path).select(
        from_json("value", schema, {"mode": "FAILFAST"}).alias("record"),
        size(json_object_keys("value")).alias("key_count"),
    )
    return parsed.select("record.*", "key_count")


def to_json_object(names: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object, keeping null fields."""
    return to_json(struct(*map(quoted, names)), _KEEP_NULLS_OPTIONS)


def write_json_array(
    df: DataFrame, path: str, order: Sequence[Column | str], columns: Sequence[str]
) -> None:
    """Write the `columns` of `df` as a single JSON array of objects, sorted by `order`."""
    write_json_document(
        nullify_non_finite(df), to_json_object(columns), order, path, "[", "]"
    )


def write_json_document(
    df: DataFrame,
    item: Column,
    order: Sequence[Column | str],
    path: str,
    prefix: str,
    suffix: str,
) -> None:
    """Write each row's JSON `item`, sorted by `order`, as a list between `prefix` and `suffix`.

    The output is a single file regardless of size. Tasks sort and write part files, which are then
    streamed into it. The sort samples `df`, so it should be cheap to read.
    """
    lines = coalesce_if_small(df).orderBy(*order).select(concat(lit(","), item))
    with replacing(
        df.sparkSession, path
    ) as staging_path, staging_path.parent.temporary_child() as temp_dir:
        lines.write.options(maxRecordsPerFile=0, compression="none").text(str(temp_dir))
        part_files = [
            file for file in temp_dir.children() if file.name.startswith("part-")
        ]
        part_files.sort(key=lambda file: int(file.name.split("-")[1]))
        staging_path.write_joined(
            f"{prefix}\n", part_files, skip=len(","), tail=f"{suffix}\n"
        )


def write_text_files(
    lines: DataFrame,
    partition_column: str,
    folder: StoragePath,
    get_target_path: Callable[[str], StoragePath],
) -> None:
    """Write one text file per value of `partition_column`.

    All lines for a value must be in one partition. Tasks stage the files under `folder`, then each
    is moved to `get_target_path(value)`, where `value` is escaped as a Spark partition value.
    """
    with folder.temporary_child() as temp_dir:
        lines.write.option("maxRecordsPerFile", 0).partitionBy(partition_column).text(
            str(temp_dir)
        )
        for partition in filter(StoragePath.is_folder, temp_dir.children()):
            for file in partition.children():
                file.move_to(
                    get_target_path(partition.name.removeprefix(f"{partition_column}="))
                )

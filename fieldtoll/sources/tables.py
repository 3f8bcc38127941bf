"""Read and write file-based tables in a given format, optionally partitioned.

Tables written here record their format, schema and partition columns under `_layout`. This preserves
partition column types and allows schema evolution without every reader merging all file footers.
`table_format` is therefore needed only to create a non-Parquet table, or to use one written by other
tools. Formats with their own transaction log, such as Delta, get no layout metadata: reads and all
three write modes are delegated to the connector.

Spark writes an empty partition value as null. To distinguish the two, tables written here encode the
empty string as `~` and escape any value consisting only of tildes with an extra `~`.

Any `SEARCH_KEYS` columns in a table are recomputed on every write, so they never go stale.
Data files are sorted by these keys and include Bloom filters for them.
"""

from __future__ import annotations

import json
import re
import secrets
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.distribution import cluster_for_write, prepare_lookup_side
from fieldtoll.core.storage import (
    StoragePath,
    escape_glob,
    is_present,
    replacing,
    require_path,
    archive_parts,
)
from fieldtoll.core.workspace import materialize
from fieldtoll.errors import LayoutError, ReconciliationError
from fieldtoll.functions.text import upper_cased
from fieldtoll.schemas import SEARCH_KEYS
from fieldtoll.sources.formats import (
    FOLDER_FORMATS,
    PARQUET,
    validate_table_format,
    format_options,
)

_LAYOUT_FOLDER = "_layout"
_VERSION_FILE = "_edition"
_JOB_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


def read_table(
    spark: SparkSession, path: str, table_format: str | None = None
) -> DataFrame:
    """Read the table at `path`, which must exist."""
    require_path(spark, path)
    return _TableMetadata(spark, path, table_format).read()


def read_table_if_exists(
    spark: SparkSession, path: str | None, table_format: str | None = None
) -> DataFrame | None:
    """Read the table at `path`, or return None if it does not exist."""
    return (
        _TableMetadata(spark, path, table_format).read()
        if path and is_present(spark, path)
        else None
    )


def resolve_table_format(
    spark: SparkSession, path: str, table_format: str | None = None
) -> str:
    """Return the format of the table at `path`, or the format it would be created with.

    Raises an error if `table_format` is unavailable or conflicts with the table's known format.
    """
    is_present(spark, path)
    return _TableMetadata(spark, path, table_format).format


def get_table_schema(
    spark: SparkSession, path: str, table_format: str | None = None
) -> StructType:
    """Return the schema of the table at `path`, without listing its files if possible."""
    return _TableMetadata(spark, path, table_format).schema()


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition columns of the table at `path`."""
    return _TableMetadata(spark, path).partition_columns()


def list_int_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """List the integer partition values of `column` from directory names, without opening files."""
    partition_dirs = StoragePath(spark, path).matching(f"{escape_glob(column)}=*")
    values = (partition_dir.name.partition("=")[2] for partition_dir in partition_dirs)
    return sorted(int(value) for value in values if re.fullmatch("-?[0-9]+", value))


def partition_filter(column: str, values: Collection) -> Column:
    """Build a null-safe IN predicate on `column`. Partition pruning requires literal values."""
    return coalesce(
        col(column).isin(list(values)), isnull(column) & lit(None in values)
    )


def get_table_version(spark: SparkSession, path: str) -> str:
    """Return a version token that changes when rows are rewritten, but not on append."""
    version_file = StoragePath(spark, path) / _VERSION_FILE
    return (
        version_file.read_text()
        if version_file.parent.is_folder() and version_file.exists()
        else ""
    )


def with_search_keys(df: DataFrame) -> DataFrame:
    """Add a search key for each filterable text column in `df`."""
    source_columns = [name for name in SEARCH_KEYS if name in df.columns]
    return derive(df, {SEARCH_KEYS[name]: upper_cased(name) for name in source_columns})


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    expected_rows: int | None = None,
    table_format: str | None = None,
    verify: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the table's data and schema with `df`, and return the stored table.

    The existing table is kept if the new row count differs from `expected_rows`, or if `verify`
    raises an error on the new data.
    """

    def validate(new_df: DataFrame) -> None:
        if expected_rows is not None and (row_count := new_df.count()) != expected_rows:
            raise ReconciliationError(
                f"Wrote {row_count} rows for {path}, not {expected_rows}."
            )
        if verify:
            verify(new_df)

    spark = df.sparkSession
    needs_validation = expected_rows is not None or verify
    resolved_format = resolve_table_format(spark, path, table_format)
    if resolved_format in FOLDER_FORMATS:
        with replacing(spark, path) as staging_dir:
            _create_writer(
                _escape_partition_values(df, partition_by),
                resolved_format,
                partition_by,
            ).save(str(staging_dir))
            _write_layout(staging_dir, resolved_format, df.schema, partition_by)
            _write_new_version(staging_dir)
            if needs_validation:
                validate(read_table(spark, str(staging_dir)))
    else:
        if needs_validation:
            validate(df := materialize(df))
        overwrite_options = {
            "overwriteSchema": "true",
            "partitionOverwriteMode": "static",
        }
        _create_writer(df, resolved_format, partition_by).options(
            **overwrite_options
        ).save(path, mode="overwrite")
    return _TableMetadata(spark, path, resolved_format).read()


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str | None = None,
) -> None:
    """Append `df` to the table, adding any new columns and keeping the existing partitioning.

    If the table does not exist, it is created and partitioned by `partition_by`.
    """
    spark = df.sparkSession
    if not is_present(spark, path):
        replace_table(df, path, partition_by, table_format=table_format)
        return
    writer = _TableMetadata(spark, path, table_format).writer(df)
    # Jobs with the same attempt ID share a staging directory and would commit a killed job's files.
    writer.option(_JOB_ATTEMPT_KEY, secrets.randbits(31)).save(path, mode="append")


def replace_partitions(
    df: DataFrame, path: str, column: str, table_format: str | None = None
) -> None:
    """Overwrite the partition for each value of `column` in `df`, keeping all other rows.

    Only those partitions are written. A table with different partitioning is fully rewritten once,
    partitioned by `column`.
    """
    spark = df.sparkSession
    if is_present(spark, path):
        table = _TableMetadata(spark, path, table_format)
        if table.partition_columns() == [column]:
            with table.rewriting():
                _overwrite_partitions(table.writer(df), path)
            return
        existing_df = table.read()
        incoming_df = df.select(df[column].alias("incoming")).distinct()
        retained_df = existing_df.join(
            incoming_df,
            existing_df[column].eqNullSafe(incoming_df["incoming"]),
            "left_anti",
        )
        df = retained_df.unionByName(df, allowMissingColumns=True)
    replace_table(df, path, [column], table_format=table_format)


def delete_rows(keys: DataFrame, path: str, table_format: str | None = None) -> None:
    """Delete the stored rows that match a row of `keys` on all key columns.

    For a plain file-based table with one partition column, only affected partitions are rewritten,
    and any left empty are archived. Other tables are fully rewritten.
    """
    spark = keys.sparkSession
    delete_keys_df = prepare_lookup_side(keys)
    table = _TableMetadata(spark, path, table_format)
    existing_df = table.read()
    partition_by = table.partition_columns()
    retained_df = existing_df.join(delete_keys_df, keys.columns, "left_anti").to(
        existing_df.schema
    )
    if len(partition_by) != 1 or table.format not in FOLDER_FORMATS:
        replace_table(retained_df, path, partition_by, table_format=table.format)
        return
    (column,) = partition_by
    partition_dir_sql = "split_part(input_file_name(), '/', -2)"
    key_partitions_df = existing_df.selectExpr(
        *keys.columns, f"struct({quoted(column)}, {partition_dir_sql}) AS partition"
    )
    matched_df = key_partitions_df.join(
        delete_keys_df, keys.columns, "left_semi"
    ).select("partition.*")
    affected_partitions = dict(matched_df.distinct().collect())
    retained_df = retained_df.filter(partition_filter(column, affected_partitions))
    nonempty_partitions = {
        value for (value,) in retained_df.select(column).distinct().collect()
    }
    with table.rewriting():
        _overwrite_partitions(table.writer(retained_df), path)
        archive_parts(
            spark,
            path,
            [
                unquote(affected_partitions[value])
                for value in affected_partitions.keys() - nonempty_partitions
            ],
        )


def restore_partitions(spark: SparkSession, path: str) -> None:
    """Recover from staging any partitions left missing by an interrupted `replace_partitions`.

    Spark deletes an old partition just before moving in its replacement. Jobs that depend on the
    existing rows must call this before reading them.
    """
    table_dir = StoragePath(spark, path)
    for staging_dir in table_dir.children():
        if (
            staging_dir.name.startswith(".spark-staging-")
            and (staging_dir / "_SUCCESS").exists()
        ):
            for partition_dir in staging_dir.children():
                if (
                    "=" in partition_dir.name
                    and not (table_dir / partition_dir.name).exists()
                ):
                    partition_dir.move_to(table_dir / partition_dir.name)


def overwrite_partition(
    df: DataFrame, path: str, column: str, value: int, table_format: str | None = None
) -> None:
    """Write `df` as the partition `column = value`, overwriting it if it exists.

    Each task writes its own rows, so no shuffle is needed.
    """
    spark = df.sparkSession
    partition_df = df.withColumn(column, lit(value).cast("bigint"))
    if not is_present(spark, path):
        resolved_format = resolve_table_format(spark, path, table_format)
        if resolved_format not in FOLDER_FORMATS:
            _overwrite_partitions(
                partition_df.write.format(resolved_format).partitionBy(column), path
            )
            return
        with replacing(spark, path) as staging_dir:
            _write_layout(staging_dir, resolved_format, partition_df.schema, [column])
    table = _TableMetadata(spark, path, table_format)
    if table.partition_columns() != [column]:
        raise LayoutError(f"{path} is not partitioned by {column}.")
    writer = table.fitted(partition_df).write.format(table.format).partitionBy(column)
    with (
        table.rewriting()
        if (table.folder / f"{column}={value}").exists()
        else nullcontext()
    ):
        _overwrite_partitions(writer.options(**format_options(table.format)), path)


class _TableMetadata:
    """Table metadata that is available without listing the data files."""

    def __init__(
        self, spark: SparkSession, path: str, named: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self.folder = StoragePath(spark, path)
        self._layout = detected_format = None
        if self.folder.is_folder():
            if (self.folder / "_delta_log").exists():
                detected_format = "delta"
            elif layout := _read_layout(self.folder):
                self._layout = layout
                detected_format = layout.get("format", PARQUET)
        self.format = (named or detected_format or PARQUET).lower()
        validate_table_format(spark, self.format)
        if detected_format and detected_format != self.format:
            raise LayoutError(
                f"{path} is stored as {detected_format}, not as {named}. Migrate it first."
            )

    def read(self) -> DataFrame:
        reader = self._spark.read.format(self.format)
        if self._layout is None:
            return reader.load(self._path)
        schema = self.schema()
        partition_by = self.partition_columns()
        df = reader.schema(schema).load(self._path)
        return (
            _rewrite_tilde_partition_values(
                df.to(schema), partition_by, "substr({}, 2)"
            )
            if partition_by
            else df
        )

    def schema(self) -> StructType:
        return (
            StructType.fromJson(self._layout["schema"])
            if self._layout
            else self.read().schema
        )

    def partition_columns(self) -> list[str]:
        if self._layout:
            return self._layout["partition_by"]
        names, current_dir = [], self.folder
        while (
            current_dir := current_dir.first_child("[^_.]*=*")
        ) and current_dir.is_folder():
            names.append(unquote(current_dir.name.partition("=")[0]))
        return names

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Create a writer for `df` that uses the table's format and partitioning."""
        partition_by = self.partition_columns()
        aligned_df = self.fitted(df)
        escaped_df = (
            _escape_partition_values(aligned_df, partition_by)
            if self._layout
            else aligned_df
        )
        return _create_writer(escaped_df, self.format, partition_by).option(
            "mergeSchema", True
        )

    def fitted(self, df: DataFrame) -> DataFrame:
        """Align `df` with the table schema, evolving the schema to include any new columns.

        Search keys are never added this way, since existing rows would have no values for them.
        """
        if not self.folder.is_folder():
            raise LayoutError(
                f"{self._path} is a single file; copy it with replace_table."
            )
        existing_schema = self.schema()
        known_columns = {*existing_schema.names, *SEARCH_KEYS.values()}
        merged_schema = StructType(
            [
                *existing_schema,
                *[field for field in df.schema if field.name not in known_columns],
            ]
        )
        if len(merged_schema) > len(existing_schema) and self.format in FOLDER_FORMATS:
            self._layout = _write_layout(
                self.folder, self.format, merged_schema, self.partition_columns()
            )
        return df.to(merged_schema.toNullable())

    @contextmanager
    def rewriting(self) -> Iterator[None]:
        """Bump the version before and after a rewrite, so even streams started midway detect it."""
        if self.format in FOLDER_FORMATS:
            _write_new_version(self.folder)
        yield
        if self.format in FOLDER_FORMATS:
            _write_new_version(self.folder)


def _overwrite_partitions(writer: DataFrameWriter, path: str) -> None:
    writer.option("partitionOverwriteMode", "dynamic").save(path, mode="overwrite")


def _create_writer(
    df: DataFrame, kind: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    columns = set(df.columns)
    search_keys = {
        key: upper_cased(name)
        for name, key in SEARCH_KEYS.items()
        if {name, key} <= columns
    }
    df = derive(df, search_keys)
    if partition_by:
        df = cluster_for_write(df, partition_by, list(search_keys)[:1])
    if search_keys:
        df = df.sortWithinPartitions(*partition_by, *search_keys)
    writer = df.write.format(kind).options(**format_options(kind, list(search_keys)))
    return writer.partitionBy(*partition_by) if partition_by else writer


def _escape_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return _rewrite_tilde_partition_values(df, partition_by, "concat('~', {})")


def _rewrite_tilde_partition_values(
    df: DataFrame, partition_by: Sequence[str], spelling: str
) -> DataFrame:
    """Apply the SQL template `spelling` to partition values that are empty or contain only `~`."""
    string_columns = {
        name: quoted(name) for name in partition_by if (name, "string") in df.dtypes
    }
    sql_template = f"if(btrim({{0}}, '~') = '', {spelling.format('{0}')}, {{0}})"
    return derive(
        df,
        {
            name: sql_template.format(quoted_name)
            for name, quoted_name in string_columns.items()
        },
    )


def _write_new_version(table: StoragePath) -> None:
    (table / _VERSION_FILE).write_text(uuid.uuid4().hex)


def _read_layout(table: StoragePath) -> dict | None:
    layout_files = [
        file
        for file in (table / _LAYOUT_FOLDER).children()
        if file.name.endswith(".json")
    ]
    return json.loads(layout_files[-1].read_text()) if layout_files else None


def _write_layout(
    table: StoragePath, kind: str, schema: StructType, partition_by: Sequence[str]
) -> dict:
    """Write the layout metadata, versioned by column count since columns are only ever added."""
    schema_json = schema.toNullable().jsonValue()
    layout = {"format": kind, "schema": schema_json, "partition_by": list(partition_by)}
    (table / _LAYOUT_FOLDER / f"{len(schema):05d}.json").publish_text(
        json.dumps(layout)
    )
    return layout

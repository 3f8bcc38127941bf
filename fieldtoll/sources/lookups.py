"""Read the manually maintained place lookups: geographic codes and municipality aliases."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fieldtoll.core.columns import require_columns
from fieldtoll.core.workspace import materialize
from fieldtoll.errors import LayoutError, MissingInputError
from fieldtoll.sources.csv_files import (
    extract_csv_records,
    missing_headers_sql,
    parse_csv_files,
)
from fieldtoll.sources.inbox import is_packed, read_visible_files
from fieldtoll.sources.tables import read_table

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = ("province_name", "municipality_name", "psgc_code")
ALIAS_COLUMNS = ("variant_name", "canonical_name")

# Common spellings of municipalities and their official names, used when no alias list is given.
DEFAULT_ALIASES = {
    "SAPIAN": "SAPI-AN",
    "DUENAS": "DUEÑAS",
    "CADIZ": "CITY OF CADIZ",
    "DON SALVADOR BENEDICTO": "SALVADOR BENEDICTO",
}


def read_code_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the code lookup from CSV, or from a Parquet table whose `line_no` defines the order."""
    return _read_ordered_lookup(spark, path, "line_no", LOOKUP_COLUMNS)


def read_code_lookup_if_usable(
    spark: SparkSession, path: str | None
) -> DataFrame | None:
    """Read the code lookup, or log a warning and return None if it is missing or malformed."""
    if not path:
        log.warning("No code lookup was given, so places get no codes.")
        return None
    try:
        return read_code_lookup(spark, path)
    except (MissingInputError, LayoutError) as error:
        log.warning("The code lookup is unusable, so places get no codes. %s", error)
        return None


def read_aliases(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read aliases from CSV or Parquet, or use the defaults. `alias_no` defines their order."""
    if path:
        return _read_ordered_lookup(spark, path, "alias_no", ALIAS_COLUMNS)
    rows = [
        {"alias_no": alias_no, "variant_name": variant, "canonical_name": canonical}
        for alias_no, (variant, canonical) in enumerate(
            DEFAULT_ALIASES.items(), start=1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _read_ordered_lookup(
    spark: SparkSession, path: str, order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Read an order-sensitive lookup table, with its sort key in `order_column`."""
    if is_packed(path):
        lookup_df = read_table(spark, path)
        require_columns(lookup_df, [order_column, *columns])
        return lookup_df
    files_df = parse_csv_files(read_visible_files(spark, path))
    is_valid_sql = f"well_formed AND size({missing_headers_sql(columns)}) = 0"
    if not files_df.selectExpr(f"every(coalesce({is_valid_sql}, false))").first()[0]:
        raise LayoutError(
            f"{path} is not well-formed CSV with the columns {', '.join(columns)}."
        )
    records_df = extract_csv_records(
        files_df, {name: name for name in columns}, ["file_name"]
    )
    return materialize(
        records_df.select(struct("file_name", "row_no").alias(order_column), *columns)
    )

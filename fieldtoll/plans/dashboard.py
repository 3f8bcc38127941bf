"""Jobs that build the dashboard's exports and tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.analytics.totals import build_loss_cube
from fieldtoll.core.distribution import coalesce_if_small
from fieldtoll.core.reporting import log_findings
from fieldtoll.core.workspace import materialize
from fieldtoll.operators import listings
from fieldtoll.operators.filters import LossFilter
from fieldtoll.operators.registry import with_registry_figures
from fieldtoll.operators.requests import (
    DETAIL_BOUNDS,
    MAP_BOUNDS,
    detail_answers,
    invalid_requests,
    map_answers,
)
from fieldtoll.schemas import METADATA_COLUMNS, DATA_SKIPPING_COLUMNS, START_YEAR
from fieldtoll.sources.exports import write_json_array
from fieldtoll.sources.tables import (
    list_int_partition_values,
    read_table,
    read_table_if_exists,
    replace_table,
)

log = logging.getLogger(__name__)


def export_latest_records(
    spark: SparkSession,
    table: str,
    registry: str | None,
    output: str,
    filters: LossFilter,
    limit: int = listings.LATEST_LIMIT,
    table_format: str | None = None,
) -> DataFrame:
    """Write the latest records whose date range matches the filters as a JSON array."""
    records = _read_detail_records(spark, table, table_format)
    registry_df = _read_optional_registry(spark, registry, table_format)
    years = list_int_partition_values(spark, table, START_YEAR)
    return _output_results(
        listings.get_latest_records(records, registry_df, filters, limit, years), output
    )


def export_costliest_records(
    spark: SparkSession,
    table: str,
    registry: str | None,
    output: str,
    filters: LossFilter,
    limit: int = listings.COSTLIEST_LIMIT,
    table_format: str | None = None,
) -> DataFrame:
    """Write the costliest records whose start date matches the filters as a JSON array."""
    records = _read_detail_records(spark, table, table_format)
    registry_df = _read_optional_registry(spark, registry, table_format)
    return _output_results(
        listings.get_costliest_records(records, registry_df, filters, limit), output
    )


def export_province_summary(
    spark: SparkSession,
    table: str,
    registry: str,
    output: str,
    table_format: str | None = None,
) -> DataFrame:
    """Write the costliest province and category groups as a JSON array. Both tables must exist."""
    records, registry_df = (
        read_table(spark, path, table_format) for path in (table, registry)
    )
    return _output_results(
        listings.province_summary(records, registry_df), output
    ).drop("row_no")


def store_records_with_registry(
    spark: SparkSession,
    table: str,
    registry: str | None,
    output: str,
    table_format: str | None = None,
) -> DataFrame:
    """Write each record enriched with its place's registry figures and share of farmers affected."""
    registry_df = _read_optional_registry(spark, registry, table_format)
    enriched = with_registry_figures(
        read_table(spark, table, table_format), registry_df
    )
    return replace_table(enriched, output, table_format=table_format)


def store_loss_cube(
    spark: SparkSession, table: str, output: str, table_format: str | None = None
) -> DataFrame:
    """Write the totals for every combination of province, category, commodity, year and quarter."""
    cube = build_loss_cube(read_table(spark, table, table_format))
    return replace_table(cube, output, table_format=table_format)


def answer_map_requests(
    spark: SparkSession, requests: str, table: str, table_format: str | None = None
) -> DataFrame:
    """Return the per-place map totals for each saved request. Invalid requests are logged."""
    records = read_table(spark, table, table_format)
    return map_answers(_read_requests(spark, requests, MAP_BOUNDS), records)


def answer_detail_requests(
    spark: SparkSession, requests: str, table: str, table_format: str | None = None
) -> DataFrame:
    """Return the latest matching records for each saved request. Invalid requests are logged."""
    records = read_table(spark, table, table_format)
    return detail_answers(_read_requests(spark, requests, DETAIL_BOUNDS), records)


def _read_detail_records(
    spark: SparkSession, table: str, kind: str | None
) -> DataFrame:
    columns_to_drop = [
        name
        for name in METADATA_COLUMNS
        if name not in ("record_id", *DATA_SKIPPING_COLUMNS)
    ]
    return read_table(spark, table, kind).drop(*columns_to_drop)


def _read_optional_registry(
    spark: SparkSession, path: str | None, kind: str | None
) -> DataFrame | None:
    registry_df = read_table_if_exists(spark, path, kind)
    if registry_df is None:
        log.warning(
            "There is no farmer registry at %s; going on without its figures.", path
        )
    return registry_df


def _output_results(ranked: DataFrame, output: str) -> DataFrame:
    df = materialize(ranked)
    write_json_array(
        df, output, ["row_no"], [name for name in df.columns if name != "row_no"]
    )
    return coalesce_if_small(df).orderBy("row_no")


def _read_requests(
    spark: SparkSession, path: str, bounds: dict[str, tuple[int, int]]
) -> DataFrame:
    requests = read_table(spark, path)
    log_findings(
        log, "Requests with settings out of range", invalid_requests(requests, bounds)
    )
    return requests

"""Run the incremental update: load all three inboxes, export the base map and report metrics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fieldtoll.core.columns import add_missing_columns
from fieldtoll.core.storage import StoragePath, is_present, require_path
from fieldtoll.functions.measures import LOSS, labels, to_aliased_columns
from fieldtoll.operators.maps import with_is_mapped
from fieldtoll.plans.importing import import_records
from fieldtoll.plans.maps import export_base_map
from fieldtoll.plans.quarantine import load_quarantine
from fieldtoll.plans.registry import load_registry
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import resolve_table_format, read_table, replace_table

_METRIC_COLUMNS = (
    "records_before",
    "records_added",
    "loss_before_php",
    "loss_added_php",
    "mapped_loss_php",
    "quarantined_rows",
    "farmers_before",
    "farmers_after",
)


@dataclass(frozen=True)
class UpdateReport:
    """Per-province metrics for an update, and the latest load status of every inbox file."""

    provinces: DataFrame
    files: DataFrame


def update_from_inboxes(
    spark: SparkSession,
    registry_inbox: str,
    error_inbox: str,
    record_inbox: str,
    registry: str,
    quarantine: str,
    table: str,
    boundaries: str,
    base_map: str,
    reports: str,
    table_format: str | None = None,
) -> UpdateReport:
    """Load new files into the registry, quarantine and loss table, then re-export the base map.

    The registry and loss table must already exist. A province's latest workbook overwrites its
    registry rows, new error files overwrite the quarantine, and records are appended. Each update
    first saves a baseline of the tables in a `run-<number>` folder under `reports`. An interrupted
    update resumes from that baseline, so it produces the same tables and metrics.
    """
    for path in (registry_inbox, error_inbox, record_inbox, boundaries):
        require_path(spark, path, may_be_empty=True)
    tables = {"registry": registry, "errors": quarantine, "records": table}
    for path in tables.values():
        resolve_table_format(spark, path, table_format)
    run_dir = _resolve_run_folder(spark, reports)
    read = partial(read_table, spark, table_format=table_format)
    if not is_present(spark, f"{run_dir}/farmers_before"):
        last_id = Ledger(spark, table).highest_record_id(read(table))
        (run_dir / "last_record_id").write_text(str(last_id))
        replace_table(
            _sum_farmers_by_province(read(registry), "farmers_before"),
            f"{run_dir}/farmers_before",
        )

    load_registry(
        spark, registry_inbox, registry, "dynamic_overwrite", table_format=table_format
    )
    load_quarantine(spark, error_inbox, quarantine, table_format=table_format)
    import_records(spark, record_inbox, table, table_format=table_format)
    features = export_base_map(
        spark, table, boundaries, base_map, table_format=table_format
    )

    file_statuses = [
        Ledger(spark, path).outcomes().select(lit(inbox).alias("inbox"), "*")
        for inbox, path in tables.items()
    ]
    files = replace_table(reduce(DataFrame.union, file_statuses), f"{run_dir}/files")
    metrics = _combine_province_metrics(
        _sum_losses_by_province(
            read(table), features, int((run_dir / "last_record_id").read_text())
        ),
        read(quarantine)
        .groupBy(*labels("province"))
        .agg(*to_aliased_columns(quarantined_rows="count(*)")),
        read_table(spark, f"{run_dir}/farmers_before"),
        _sum_farmers_by_province(read(registry), "farmers_after"),
    )
    return UpdateReport(replace_table(metrics, f"{run_dir}/provinces"), files)


def _resolve_run_folder(spark: SparkSession, reports: str) -> StoragePath:
    """Return the last run's folder if it never wrote its metrics, otherwise the next run's."""
    reports_dir = StoragePath(spark, reports)
    runs = [entry for entry in reports_dir.children() if entry.name.startswith("run-")]
    if runs and not is_present(spark, f"{runs[-1]}/provinces"):
        return runs[-1]
    return (
        reports_dir
        / f"run-{int(runs[-1].name.removeprefix('run-')) + 1 if runs else 1:06d}"
    )


def _sum_farmers_by_province(registry: DataFrame, output_column: str) -> DataFrame:
    return registry.groupBy(*labels("province")).agg(
        F.sum("registered_rice_farmers").alias(output_column)
    )


def _sum_losses_by_province(
    records: DataFrame, features: DataFrame, previous_max_id: int
) -> DataFrame:
    is_new = f"(record_id > {previous_max_id}) IS TRUE"
    aggregations = to_aliased_columns(
        records_before=f"count_if(NOT {is_new})",
        records_added=f"count_if({is_new})",
        loss_before_php=f"sum({LOSS}) FILTER (WHERE NOT {is_new})",
        loss_added_php=f"sum({LOSS}) FILTER (WHERE {is_new})",
        mapped_loss_php=f"sum({LOSS}) FILTER (WHERE is_mapped)",
    )
    with_record_id = add_missing_columns(records, record_id="bigint")
    return (
        with_is_mapped(with_record_id, features)
        .groupBy(*labels("province"))
        .agg(*aggregations)
    )


def _combine_province_metrics(*metric_dfs: DataFrame) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    totals = {name: f"coalesce(sum({name}), 0)" for name in _METRIC_COLUMNS}
    return combined.groupBy("province").agg(*to_aliased_columns(**totals))

"""Table maintenance queries: exports, rewrites and migrations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.functions.measures import record_count, total_loss
from fieldtoll.plans import importing, migration, quarantine, registry, repair, upkeep
from fieldtoll.queries.dataset import Dataset
from fieldtoll.schemas import (
    END,
    QUARANTINE_COLUMNS,
    RECORD_TYPES,
    REGISTRY_TYPES,
    REJECT_TYPES,
    SEARCH_KEYS,
    START_DATE,
    START_YEAR,
)
from fieldtoll.sources.exports import read_csv, read_json_lines
from fieldtoll.sources.tables import read_table


def export_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loss table to CSV and read it back."""
    dataset = Dataset(spark, data_dir)
    upkeep.export_records_csv(spark, dataset.path("disasters"), dataset.output("csv"))
    return read_csv(spark, dataset.output("csv"), _export_schema())


def export_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loss table to JSON and read it back, with dates as strings."""
    dataset = Dataset(spark, data_dir)
    upkeep.export_records_json(spark, dataset.path("disasters"), dataset.output("json"))
    schema = _export_schema(**{START_DATE: "string", END: "string"})
    return read_json_lines(spark, dataset.output("json"), schema)


def store_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loss table partitioned by year and return totals per year and province."""
    dataset = Dataset(spark, data_dir)
    partitioned_df = upkeep.store_by_year(
        spark, dataset.path("disasters"), dataset.output("by_year")
    )
    return partitioned_df.groupBy("year", "province").agg(record_count(), total_loss())


def compact_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import records, compact the table and return totals grouped by data-skipping keys."""
    dataset = Dataset(spark, data_dir)
    table_path = dataset.output("losses")
    upkeep.store_for_merging(spark, dataset.path("disasters"), table_path)
    importing.import_records(spark, dataset.path("record_files"), table_path)
    upkeep.compact_table(spark, table_path, spare_files=1)
    grouped = read_table(spark, table_path).groupBy(START_YEAR, SEARCH_KEYS["province"])
    return grouped.agg(record_count(), total_loss())


def deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loss table and return each remaining record's ID and original copy count."""
    dataset = Dataset(spark, data_dir)
    deduplicated_df = upkeep.remove_repeated_records(
        spark, dataset.path("disasters"), dataset.output("distinct")
    )
    return deduplicated_df.select("record_id", "copies")


def backfill_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing place codes from the code lookup and return the outcomes."""
    dataset = Dataset(spark, data_dir)
    return upkeep.backfill_place_codes(
        spark,
        dataset.path("disasters"),
        dataset.path("code_lookup"),
        dataset.output("coded"),
        dataset.path("place_aliases"),
    )


def repair_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the loss table and return each record's destination, code and any exclusion reason."""
    dataset = Dataset(spark, data_dir)
    repair_result = repair.repair_loss_table(
        spark,
        dataset.path("disasters"),
        dataset.path("boundary_files"),
        dataset.path("code_lookup"),
        dataset.output("repaired"),
        dataset.path("place_aliases"),
    )
    code_changes_df = prepare_lookup_side(
        repair_result.code_changes.selectExpr("record_id", "true AS code_changed")
    )
    return (
        repair_result.all_records()
        .join(code_changes_df, "record_id", "left")
        .selectExpr(
            "record_id",
            "destination",
            "psgc_code",
            "code_changed IS TRUE AS code_changed",
            "coalesce(broken_rules, array()) AS broken_rules",
            "current_record_id",
        )
    )


def migrate_table_format(
    spark: SparkSession, data_dir: str, table_format: str = "orc"
) -> DataFrame:
    """Migrate the tables to `table_format`, load all three inboxes and return per-column counts."""
    dataset = Dataset(spark, data_dir)
    table_schemas = {
        "losses": RECORD_TYPES,
        "registry": REGISTRY_TYPES,
        "quarantine": {name: REJECT_TYPES[name] for name in QUARANTINE_COLUMNS},
    }
    losses_path, registry_path, quarantine_path = map(dataset.output, table_schemas)
    source_paths = dataset.working_copy("disasters"), dataset.working_copy(
        "farmer_registry"
    )
    migration.migrate_tables(
        spark, *source_paths, losses_path, registry_path, table_format, "parquet"
    )

    format_kwargs = {"table_format": table_format}
    importing.import_records(
        spark, dataset.path("record_files"), losses_path, **format_kwargs
    )
    sheets_path = dataset.path("registry_sheets")
    registry.load_registry(
        spark, sheets_path, registry_path, "dynamic_overwrite", **format_kwargs
    )
    quarantine.load_quarantine(
        spark, dataset.path("error_files"), quarantine_path, **format_kwargs
    )

    def profile_table(table_name: str) -> DataFrame:
        table_df = read_table(spark, dataset.output(table_name), table_format)
        profile_df = migration.profile_columns(table_df, table_schemas[table_name])
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(profile_table, table_schemas))


def _export_schema(**overrides: str) -> StructType:
    column_types = {"record_id": "bigint", **RECORD_TYPES, **overrides}
    return StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )

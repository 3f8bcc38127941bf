"""Data quality checks for records, place names, dates and registry sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtoll.analytics import audits, consistency, editions, spellings
from fieldtoll.analytics.date_recovery import recover_dates
from fieldtoll.analytics.report_groups import group_reports
from fieldtoll.analytics.retyped import match_retyped, match_second_office
from fieldtoll.operators.places import resolve_current_municipalities
from fieldtoll.queries.dataset import Dataset

INBOXES = ("loss_workbooks", "record_files", "error_files", "registry_workbooks")


def overlapping_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping records that may double-count the same damage."""
    return audits.count_overlapping_reports(Dataset(spark, data_dir).records())


def loss_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose loss per unit of area suggests a unit error."""
    return audits.find_loss_outliers(Dataset(spark, data_dir).records())


def farmers_exceeding_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places where a disaster's rice reports list more farmers than are registered."""
    dataset = Dataset(spark, data_dir)
    return audits.find_farmer_counts_over_registry(
        dataset.records(), dataset.table("farmer_registry")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty records per province for field verification, with sampling weights."""
    return audits.draw_audit_sample(Dataset(spark, data_dir).records())


def revalidate_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records that fail the validation rules, which imports do not enforce."""
    return consistency.revalidate(Dataset(spark, data_dir).records())


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records superseded by a later version of the same report."""
    return consistency.find_superseded_records(Dataset(spark, data_dir).records())


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in each `inbox` that duplicate an earlier file and would load its rows twice."""
    dataset = Dataset(spark, data_dir)
    duplicate_dfs = [
        consistency.find_duplicate_files(dataset.inbox(name)).select(
            lit(name).alias("inbox"), "*"
        )
        for name in INBOXES
    ]
    return reduce(DataFrame.union, duplicate_dfs)


def mismatched_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records whose place code differs from the boundaries, with the expected code."""
    dataset = Dataset(spark, data_dir)
    return consistency.find_code_mismatches(
        dataset.records(), dataset.boundaries(), dataset.table("place_aliases")
    )


def code_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places where the code lookup and boundaries differ, and the raw rows affected."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.table("loss_rows")
    aliases_df = dataset.table("place_aliases")
    return consistency.find_lookup_drift(
        dataset.table("code_lookup"), dataset.boundaries(), raw_df, aliases_df
    )


def registry_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each province's registry overcount from total rows and duplicates.

    Overcounting registered farmers understates the share of farmers affected.
    """
    dataset = Dataset(spark, data_dir)
    return consistency.find_registry_overcounts(
        dataset.table("farmer_registry"), dataset.records()
    )


def match_near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each raw row from both offices to the first row that describes the same damage."""
    dataset = Dataset(spark, data_dir)
    sources = {name: dataset.table(name) for name in ("loss_rows", "retyped_rows")}
    return group_reports(
        sources, dataset.table("code_lookup"), dataset.table("place_aliases")
    )


def duplicate_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first office's pasted or retyped duplicate raw rows, with the compared values."""
    dataset = Dataset(spark, data_dir)
    return match_retyped(
        dataset.raw_rows(), dataset.table("code_lookup"), dataset.table("place_aliases")
    )


def match_second_office_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each second-office raw row to the first-office row for the same damage, if any."""
    dataset = Dataset(spark, data_dir)
    lookup_df = dataset.table("code_lookup")
    aliases_df = dataset.table("place_aliases")
    return match_second_office(
        dataset.raw_rows(), dataset.table("retyped_rows"), lookup_df, aliases_df
    )


def recover_rejected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest event date ranges for the date cells that the sanitizer rejects."""
    return recover_dates(Dataset(spark, data_dir).raw_rows())


def suggest_place_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known municipality name for each unmatched name."""
    dataset = Dataset(spark, data_dir)
    lookup_df = dataset.table("code_lookup")
    aliases_df = dataset.table("place_aliases")
    return spellings.suggest_aliases(dataset.table("loss_rows"), lookup_df, aliases_df)


def group_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipality spelling variants and pick a canonical spelling for each cluster."""
    return spellings.spelling_families(Dataset(spark, data_dir).table("loss_rows"))


def approx_frequent_unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unmatched place spellings, to prioritize fixes."""
    dataset = Dataset(spark, data_dir)
    return spellings.find_frequent_unknown_places(
        dataset.table("loss_rows"), dataset.table("code_lookup")
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed municipalities in the raw rows to their current names."""
    dataset = Dataset(spark, data_dir)
    resolved_df = resolve_current_municipalities(
        dataset.table("loss_rows"), dataset.table("place_aliases")
    )
    return resolved_df.select(
        "row_id", "municipality", "current_name", "hops", "circular"
    )


def registry_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each municipality's subtotal equals the sum of its villages."""
    return editions.check_subtotals(Dataset(spark, data_dir).table("registry_sheets"))


def registry_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each province's registry sheet."""
    return editions.edition_changes(Dataset(spark, data_dir).table("registry_sheets"))


def share_affected_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's share of farmers affected, using the registry as of its event start."""
    dataset = Dataset(spark, data_dir)
    return editions.share_affected_as_of(
        dataset.records(), dataset.table("registry_sheets")
    )

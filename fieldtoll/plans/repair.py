"""Publish a validated loss table for aggregation and mapping, tracking every excluded record."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtoll.analytics.consistency import (
    find_superseded_records,
    with_failed_rules,
    find_code_mismatches,
)
from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.distribution import prepare_lookup_side, spread
from fieldtoll.core.storage import StoragePath, replacing
from fieldtoll.core.workspace import materialize, materialize_partitioned
from fieldtoll.errors import ReconciliationError
from fieldtoll.functions.measures import LOSS
from fieldtoll.operators.upkeep import with_backfilled_codes
from fieldtoll.schemas import RECORD_COLUMNS
from fieldtoll.sources.geojson import (
    DEFAULT_BOUNDARY_PROPERTIES,
    BoundaryProperties,
    read_boundaries,
)
from fieldtoll.sources.lookups import read_aliases, read_code_lookup
from fieldtoll.sources.tables import partition_columns, read_table, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Repair:
    """Output tables of a repair, each stored in a folder named after its field."""

    kept: DataFrame
    quarantine: DataFrame
    archive: DataFrame
    code_changes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Repair:
        return cls(
            *(read_table(spark, f"{folder}/{field.name}") for field in fields(cls))
        )

    def all_records(self) -> DataFrame:
        """Union the kept, quarantined and archived records, tagging each with its `destination`."""
        tables = {
            "kept": self.kept,
            "quarantine": self.quarantine,
            "archive": self.archive,
        }
        tagged = [
            df.withColumn("destination", lit(name)) for name, df in tables.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
        )


def repair_loss_table(
    spark: SparkSession,
    table: str,
    boundaries: str,
    lookup: str,
    output: str,
    aliases: str | None = None,
    properties: BoundaryProperties = DEFAULT_BOUNDARY_PROPERTIES,
) -> Repair:
    """Correct place codes, then split the records into kept, quarantine and archive tables.

    Missing codes are backfilled, then all codes are aligned with the map boundaries. Records that
    still fail validation go to `quarantine` with their `broken_rules`. Valid records superseded by
    a later valid version go to `archive` with its id as `current_record_id`. Only codes are
    modified, and `code_changes` lists each change. The whole `output` folder is replaced, but only
    if its record count and total loss reconcile with `table`, which is left unchanged.
    """
    source, target = (StoragePath(spark, path) for path in (table, output))
    if f"{source.parent / source.name}/".startswith(f"{target.parent / target.name}/"):
        raise ValueError(
            "The output of a repair must not hold the table that it repairs."
        )
    records = read_table(spark, table)
    aliases_df = read_aliases(spark, aliases)
    features = read_boundaries(spark, boundaries, properties)
    classified = _classify_records(
        records, read_code_lookup(spark, lookup), features, aliases_df
    )
    superseded = find_superseded_records(classified.filter("finding != 'broken'"))
    superseded_ids = materialize(superseded["record_id", "current_record_id"])
    findings = classified.filter("finding != 'none'").withColumnRenamed(
        "psgc_code", "new_code"
    )
    routed = _route_records(records, findings, superseded_ids)
    source_columns = list(map(quoted, records.columns))
    partition_by = partition_columns(spark, table)
    changes = findings.select("record_id", "old_code", "new_code")
    with replacing(spark, output) as staging:
        replace_table(
            routed.filter("decision = 'kept'").select(*source_columns),
            f"{staging}/kept",
            partition_by,
        )
        for name, df in {
            "quarantine": routed.filter("decision = 'quarantine'").select(
                *source_columns, "broken_rules"
            ),
            "archive": routed.filter("decision = 'archive'").select(
                *source_columns, "current_record_id"
            ),
            "code_changes": changes.filter("old_code IS DISTINCT FROM new_code"),
        }.items():
            replace_table(df, f"{staging}/{name}")
        _reconcile(
            records,
            Repair.read(spark, str(staging)).all_records(),
            superseded_ids.count(),
        )
    return Repair.read(spark, output)


def _classify_records(
    records: DataFrame, lookup: DataFrame, boundaries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Assign final codes and materialize, partitioned by `finding`: `broken`, `recoded` or `none`.

    The long `sanitation_remarks` column is pruned because classification does not use it.
    """
    columns = [name for name in RECORD_COLUMNS if name != "sanitation_remarks"]
    projected = spread(
        records.selectExpr("record_id", "loaded_at", "psgc_code AS old_code", *columns)
    )
    backfilled = materialize(with_backfilled_codes(projected, lookup, aliases))
    proposed_codes = find_code_mismatches(backfilled, boundaries, aliases).select(
        "record_id", "proposed_code"
    )
    recoded = derive(
        backfilled.join(prepare_lookup_side(proposed_codes), "record_id", "left"),
        {"psgc_code": "coalesce(proposed_code, psgc_code)"},
    )
    finding_expr = """CASE
        WHEN size(broken_rules) > 0 THEN 'broken'
        WHEN old_code IS DISTINCT FROM psgc_code THEN 'recoded'
        ELSE 'none' END"""
    return materialize_partitioned(
        derive(with_failed_rules(recoded), {"finding": finding_expr}), "finding"
    )


def _route_records(
    records: DataFrame, findings: DataFrame, superseded_ids: DataFrame
) -> DataFrame:
    """Materialize full records with final codes, partitioned by target table (`decision`)."""
    findings_by_id = findings.selectExpr(
        "record_id", "struct(new_code, broken_rules) AS decision"
    )
    decision_expr = """CASE
        WHEN current_record_id IS NOT NULL THEN 'archive'
        WHEN size(broken_rules) > 0 THEN 'quarantine'
        ELSE 'kept' END"""
    versioned = records.join(prepare_lookup_side(superseded_ids), "record_id", "left")
    routed = derive(
        versioned.join(prepare_lookup_side(findings_by_id), "record_id", "left"),
        {
            "psgc_code": "coalesce(decision.new_code, psgc_code)",
            "broken_rules": "decision.broken_rules",
        },
        {"decision": decision_expr},
    )
    return materialize_partitioned(routed, "decision")


def _reconcile(source: DataFrame, written: DataFrame, superseded_count: int) -> None:
    agg_exprs = "count(*)", f"coalesce(sum({LOSS}), 0)"
    source_count, source_loss, abs_loss = source.selectExpr(
        *agg_exprs, f"coalesce(sum(abs({LOSS})), 0)"
    ).first()
    written_count, written_loss, archived_count = written.selectExpr(
        *agg_exprs, "count_if(destination = 'archive')"
    ).first()
    if source_count != written_count or not math.isclose(
        source_loss, written_loss, abs_tol=1e-9 * abs_loss
    ):
        raise ReconciliationError(
            f"Read {source_count} records of {source_loss} pesos, but wrote {written_count} of {written_loss}."
        )
    # A record sharing a superseded record's id would also be archived by the join.
    if archived_count != superseded_count:
        raise ReconciliationError(
            f"Found {superseded_count} older versions, but archived {archived_count}."
        )
    log.info(
        "The repair accounts for all %d records and %.2f pesos.",
        source_count,
        source_loss,
    )

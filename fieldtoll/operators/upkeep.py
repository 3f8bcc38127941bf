"""Loss table maintenance: deduplication, upserts of revised reports and PSGC code backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.functions.text import is_non_empty, label, trim_whitespace
from fieldtoll.operators.places import attach_codes, normalize_places
from fieldtoll.operators.ranking import first_per_key, last_per_key
from fieldtoll.schemas import (
    END,
    LINEAGE_COLUMNS,
    PLACE_COLUMNS,
    RECORD_COLUMNS,
    START_DATE,
)

IS_CODE_MISSING = f"NOT {is_non_empty(trim_whitespace('psgc_code'))}"

_REPORT_LABELS = (*PLACE_COLUMNS, "commodity", "disaster_type_raw", "disaster_name")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate on all 19 record columns, keeping the earliest loaded row with a `copies` count."""
    # The hash does not affect the result. It lets most sort comparisons finish at the second key.
    hashed = records.drop("copies").withColumn(
        "content_hash", xxhash64(*RECORD_COLUMNS)
    )
    keys = list(dict.fromkeys([START_DATE, "content_hash", *RECORD_COLUMNS]))
    deduplicated = first_per_key(
        hashed, keys, ["loaded_at", "record_id"], *to_aliased_columns(copies="count(*)")
    )
    return deduplicated.drop("content_hash")


def report_key() -> str:
    """Return SQL for the business key shared by a report's revisions; null if any field is null."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (*_REPORT_LABELS, START_DATE, END)
    )
    normalized_labels = ", ".join(f"{label(name)} AS {name}" for name in _REPORT_LABELS)
    return f"if({is_complete}, struct({START_DATE}, {END}, {normalized_labels}), NULL)"


def get_latest_versions(incoming: DataFrame) -> DataFrame:
    """Add `report_key` and return the latest row per key. All rows with a null key are kept."""
    keyed = derive(
        incoming,
        {"report_key": report_key()},
        {
            "apart": f"if(report_key IS NULL, struct({', '.join(LINEAGE_COLUMNS)}), NULL)"
        },
    )
    latest = last_per_key(
        keyed, ["report_key", "apart"], ["arrived_at", *LINEAGE_COLUMNS]
    )
    return latest.drop("apart", "arrived_at")


def with_replaced_counts(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the number of stored records replaced by each row from `get_latest_versions`.

    Aggregating before the join reduces a heavily duplicated report to one row. If the versions are
    small enough to broadcast, the optimizer pushes the join below the aggregation.
    """
    counts = (
        stored.select(*to_aliased_columns(report_key=report_key()))
        .groupBy("report_key")
        .agg(*to_aliased_columns(replaced_records="count(*)"))
        .join(
            prepare_lookup_side(versions.select("report_key")),
            "report_key",
            "left_semi",
        )
    )
    return versions.join(counts, "report_key", "left").fillna(0, ["replaced_records"])


def upsert_versions(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert the output of `with_replaced_counts` into the stored records by report key."""
    updated_keys = versions.filter("replaced_records > 0").selectExpr(
        "report_key AS revised"
    )
    unchanged = stored.join(
        prepare_lookup_side(updated_keys),
        expr(f"{report_key()} = revised"),
        "left_anti",
    )
    return unchanged.unionByName(versions.drop("report_key"), allowMissingColumns=True)


def with_backfilled_codes(
    records: DataFrame, lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Backfill null or blank PSGC codes from the lookup, leaving all other values unchanged."""
    original_values = (
        f"struct(province, municipality, psgc_code, {IS_CODE_MISSING} AS lacks_code)"
    )
    normalized = normalize_places(derive(records, {"before": original_values}), aliases)
    output_exprs = {name: f"before.{name}" for name in PLACE_COLUMNS}
    output_exprs["psgc_code"] = (
        "coalesce(if(before.lacks_code, psgc_code, NULL), before.psgc_code)"
    )
    return derive(attach_codes(normalized, lookup), output_exprs).select(
        *map(quoted, records.columns)
    )


def backfill_outcomes(
    records: DataFrame, lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the lookup result and outcome (`filled`, `no_name` or `not_found`) per missing code."""
    outcome = """CASE
        WHEN psgc_code IS NOT NULL THEN 'filled'
        WHEN province IS NULL OR municipality IS NULL THEN 'no_name'
        ELSE 'not_found' END"""
    lookup_results = attach_codes(
        normalize_places(records.filter(IS_CODE_MISSING), aliases), lookup
    )
    return lookup_results.select(
        "record_id", "psgc_code", *to_aliased_columns(outcome=outcome)
    )

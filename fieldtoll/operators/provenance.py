"""File-level lineage checks for loss tables: row count reconciliation and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtoll.core.columns import quoted, add_missing_columns
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.operators.ranking import first_per_key
from fieldtoll.schemas import METADATA_COLUMNS

FAILURE_FINDINGS = ("doubled", "unrecorded")


def reconcile_file_counts(records: DataFrame, ledger_loads: DataFrame) -> DataFrame:
    """Compare each file's `rows_loaded` in the ledger with its `rows_stored` in the table.

    `finding` is the first of these that applies:

    - `doubled`: a row of the file is stored more than once.
    - `unrecorded`: more rows are stored than the ledger records, e.g. after an interrupted import.
    - `retracted`: the file was retracted and none of its rows remain.
    - `reduced`: rows are missing. This is data loss unless a merge, overwrite or repair caused it.
    - `complete`: the counts match.
    """
    count_aggs = to_aliased_columns(
        rows_stored="count(*)", different_rows="count(DISTINCT row_no)"
    )
    stored_counts = _filter_file_records(records).groupBy("file_id").agg(*count_aggs)
    finding_sql = """CASE
        WHEN rows_stored > different_rows THEN 'doubled'
        WHEN rows_stored > if(retracted, 0, rows_loaded) THEN 'unrecorded'
        WHEN retracted THEN 'retracted'
        WHEN rows_stored < rows_loaded THEN 'reduced'
        ELSE 'complete' END"""
    return (
        ledger_loads.join(stored_counts, "file_id", "full")
        .fillna(0, ["rows_loaded", "rows_stored"])
        .select(
            "file_id",
            "file_name",
            "rows_loaded",
            "rows_stored",
            *to_aliased_columns(finding=finding_sql),
        )
    )


def find_duplicate_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the `files` that duplicate an earlier one, with the original as `first_file_id`.

    Files are compared by their stored rows in order, so they need not still be in the inbox, and
    line endings and column order are ignored. Ties on load time go to the lowest `file_id`. Row
    hashes are summed within each partition, so only the partial sums are shuffled.
    """
    data_cols = [
        quoted(name) for name in records.columns if name not in METADATA_COLUMNS
    ]
    # xxhash64 skips nulls, so serialize to JSON to preserve which column each value belongs to.
    row_json_sql = f"to_json(struct(row_no, {', '.join(data_cols)})) AS text"
    hash_sums_sql = ", ".join(
        f"sum(CAST(xxhash64({seed}, text) AS decimal(28)))" for seed in (1, 2)
    )
    digests = materialize(
        _filter_file_records(records)
        .selectExpr("file_id", "loaded_at", row_json_sql)
        .groupBy("file_id")
        .agg(
            *to_aliased_columns(
                loaded_at="min(loaded_at)",
                digest=f"concat_ws(' ', count(*), {hash_sums_sql})",
            )
        )
        .join(files, "file_id", "left_semi")
    )
    originals = first_per_key(
        digests,
        ["digest"],
        ["loaded_at", "file_id"],
        *to_aliased_columns(sent="count(*)"),
    )
    duplicate_digests = originals.filter("sent > 1").selectExpr(
        "digest", "file_id AS first_file_id"
    )
    matched = digests.join(prepare_lookup_side(duplicate_digests), "digest")
    return matched.filter("file_id != first_file_id").select("file_id", "first_file_id")


def _filter_file_records(records: DataFrame) -> DataFrame:
    with_lineage = add_missing_columns(records, file_id="bigint", row_no="bigint")
    return with_lineage.filter("file_id IS NOT NULL")

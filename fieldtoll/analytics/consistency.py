"""Consistency checks across the stored tables, inboxes, code lookup and map boundaries.

Files are imported as is, so these problems otherwise go undetected until a total looks wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from fieldtoll.core.columns import derive, add_pushdown_barrier, filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import LOSS, labels, to_aliased_columns, total_farmers
from fieldtoll.functions.numbers import (
    finite_or_null,
    is_finite,
    zero_if_null,
    safe_ratio,
)
from fieldtoll.functions.steps import bind_steps
from fieldtoll.functions.text import code_digits, label, sheet_label
from fieldtoll.operators.places import build_place_lookup, normalize_places
from fieldtoll.operators.ranking import first_per_key, last_per_key
from fieldtoll.operators.registry import GRAND_TOTAL_ROW
from fieldtoll.operators.upkeep import IS_CODE_MISSING, report_key
from fieldtoll.operators.validation import RULES
from fieldtoll.schemas import (
    END,
    GRAND_TOTAL,
    LOSS_COMPONENT_COLUMNS,
    MEASURE_COLUMNS,
    PLACE_COLUMNS,
    START_DATE,
)
from fieldtoll.sources.geojson import FEATURE_KEY
from fieldtoll.sources.contents import with_content

# The two loss components may each have been rounded to whole pesos.
PESO_TOLERANCE = 1.0

_SANITIZER_RULES = (
    "province",
    "municipality",
    "date",
    "total",
    "code",
    "order",
    "area",
)
_STORED_RULES = {
    **{name: RULES[name].fails_if for name in _SANITIZER_RULES},
    "year": f"{START_DATE} IS NOT NULL AND year IS DISTINCT FROM year({START_DATE})",
    "loss_parts": f"""greatest({", ".join(LOSS_COMPONENT_COLUMNS)}) > 0 AND {GRAND_TOTAL} > 0
        AND abs({" + ".join(LOSS_COMPONENT_COLUMNS)} - {GRAND_TOTAL}) > {PESO_TOLERANCE}""",
    "negative": f"least({', '.join(MEASURE_COLUMNS)}) < 0",
    "not_finite": "not_finite",
    "unknown_place": "'UNKNOWN' IN (province, municipality)",
    "end": f"{START_DATE} IS NOT NULL AND {END} IS NULL",
}


def with_failed_rules(records: DataFrame) -> DataFrame:
    """Add a `broken_rules` column listing each record's failed rules, leaving other columns unchanged.

    The sanitizer's rules run on values cleaned as it would clean them: blank or `nan` names and codes
    are null, and null measures are 0. Six more rules apply: the year must match the start date
    (`year`), loss components must sum to the grand total (`loss_parts`), measures must not be
    `negative` or `not_finite`, the place must not be the placeholder from a lenient import
    (`unknown_place`), and a record with a start date must have an end date (`end`).
    """
    cleaning_exprs = {
        "not_finite": " OR ".join(
            f"NOT {is_finite(f'double({name})')}" for name in MEASURE_COLUMNS
        ),
        **{
            name: zero_if_null(finite_or_null(f"double({name})"))
            for name in MEASURE_COLUMNS
        },
        **{name: sheet_label(name) for name in (*PLACE_COLUMNS, "psgc_code")},
    }
    failures = ", ".join(
        f"if({fails_if}, '{name}', NULL)" for name, fails_if in _STORED_RULES.items()
    )
    return derive(
        records,
        {
            "broken_rules": bind_steps(
                cleaning_exprs, f"array_compact(array({failures}))"
            )
        },
    )


def revalidate(records: DataFrame) -> DataFrame:
    """Return stored records that fail validation, with their `broken_rules` and loss."""
    results = with_failed_rules(records).select(
        "record_id", "broken_rules", *to_aliased_columns(loss_php=LOSS)
    )
    return add_pushdown_barrier(results, "broken_rules").filter(
        "size(broken_rules) > 0"
    )


def find_superseded_records(records: DataFrame) -> DataFrame:
    """Return records that also have a newer stored version and so are double-counted in totals.

    Versions are matched on the merge key. The most recently loaded version is the current one.
    """
    keyed = records.select(
        "record_id",
        "loaded_at",
        *to_aliased_columns(report=report_key(), loss_php=LOSS),
    )
    aggregates = to_aliased_columns(versions="count(*)")
    current = last_per_key(
        keyed, ["report"], ["loaded_at", "record_id"], *aggregates
    ).selectExpr(
        "report",
        "record_id AS current_record_id",
        "versions",
        "loss_php AS current_loss_php",
    )
    return (
        keyed.join(prepare_lookup_side(current.filter("versions > 1")), "report")
        .filter("record_id != current_record_id")
        .select(
            "record_id", "current_record_id", "versions", "loss_php", "current_loss_php"
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return inbox files that duplicate earlier content, with the id of the first such file.

    Only digests are shuffled, not file contents. Empty files are ignored.
    """
    non_empty = with_content(files).filter("octet_length(content) > 0")
    digests = materialize(
        non_empty.select(
            "file_id",
            "file_name",
            "arrived_at",
            *to_aliased_columns(digest="sha2(content, 256)"),
        )
    )
    first_files = first_per_key(
        digests,
        ["digest"],
        ["arrived_at", "file_id"],
        *to_aliased_columns(sent="count(*)"),
    )
    duplicate_digests = first_files.filter("sent > 1").selectExpr(
        "digest", "file_id AS first_file_id", "date(arrived_at) AS first_day"
    )
    delay = to_aliased_columns(days_later="datediff(date(arrived_at), first_day)")
    return (
        digests.join(prepare_lookup_side(duplicate_digests), "digest")
        .filter("file_id != first_file_id")
        .select("file_id", "file_name", "first_file_id", *delay)
    )


def find_code_mismatches(
    records: DataFrame, boundaries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return records whose place has a different code in `boundaries`, given as `proposed_code`.

    The `finding` is `mangled` if the correct code was corrupted by a numeric conversion
    (`1510000.0` for `001510000`), `other_place` if the code belongs to another place, and
    `unknown_code` if it matches no boundary, which leaves the loss off the map.
    """
    coded_boundaries = filter_not_null(boundaries, "psgc_code")
    ordered_codes = f"sort_array(collect_list(struct({', '.join(FEATURE_KEY)}, psgc_code))).psgc_code"
    codes_by_place = coded_boundaries.groupBy(
        *to_aliased_columns(**{name: label(f"{name}_name") for name in PLACE_COLUMNS})
    ).agg(*to_aliased_columns(codes=ordered_codes))
    known_codes = (
        coded_boundaries.select("psgc_code").distinct().withColumn("on_map", lit(True))
    )
    restored_code = f"get(filter(codes, code -> {code_digits('code')} = {code_digits('psgc_code')}), 0)"
    finding = (
        "if(restored IS NOT NULL, 'mangled', if(on_map, 'other_place', 'unknown_code'))"
    )
    return (
        normalize_places(records.filter(f"NOT ({IS_CODE_MISSING})"), aliases)
        .join(prepare_lookup_side(codes_by_place), list(PLACE_COLUMNS))
        .filter("NOT array_contains(codes, psgc_code)")
        .join(prepare_lookup_side(known_codes), "psgc_code", "left")
        .withColumn("restored", expr(restored_code))
        .select(
            "record_id",
            *PLACE_COLUMNS,
            "psgc_code",
            *to_aliased_columns(
                finding=finding,
                proposed_code="coalesce(restored, codes[0])",
                loss_php=LOSS,
            ),
        )
    )


def find_lookup_drift(
    lookup: DataFrame, boundaries: DataFrame, raw_rows: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return places whose lookup and boundary codes differ, with the number of raw rows affected.

    With `not_in_lookup`, those rows are rejected unnecessarily. With `not_on_map` or `code_differs`,
    they pass the sanitizer but are missing from the map or mapped to the wrong place.
    """
    features = boundaries.withColumn("line_no", struct(*FEATURE_KEY))
    lookup_codes, boundary_codes = (
        filter_not_null(
            build_place_lookup(source, sheet_label), *PLACE_COLUMNS
        ).withColumnRenamed("psgc_code", code_col)
        for source, code_col in ((lookup, "lookup_code"), (features, "boundary_code"))
    )
    row_counts = (
        normalize_places(raw_rows, aliases, sheet_label).groupBy(*PLACE_COLUMNS).count()
    )
    finding = """CASE
        WHEN lookup_code IS NULL THEN 'not_in_lookup'
        WHEN boundary_code IS NULL THEN 'not_on_map'
        ELSE 'code_differs' END"""
    return (
        lookup_codes.join(boundary_codes, list(PLACE_COLUMNS), "full")
        .filter("lookup_code IS DISTINCT FROM boundary_code")
        .join(row_counts, list(PLACE_COLUMNS), "left")
        .select(
            *PLACE_COLUMNS,
            "lookup_code",
            "boundary_code",
            *to_aliased_columns(finding=finding, row_count="coalesce(count, 0)"),
        )
    )


def find_registry_overcounts(registry: DataFrame, records: DataFrame) -> DataFrame:
    """Report double-counted farmers per registry province and their effect on the share affected.

    A sheet's grand total row is loaded as a municipality, and appending a sheet again duplicates its
    rows. Both understate the share of farmers affected.
    """
    count_exprs = {
        "stored_farmers": "sum(farmers * count)",
        "in_total_rows": "sum(if(is_total, farmers * count, 0))",
        "in_repeated_rows": "sum(if(is_total, 0, farmers * (count - 1)))",
        "corrected_farmers": "sum(if(is_total, 0, farmers))",
    }
    province_totals = (
        registry.groupBy(
            *labels(*PLACE_COLUMNS),
            *to_aliased_columns(farmers="coalesce(registered_rice_farmers, 0)"),
        )
        .count()
        .withColumn("is_total", col("municipality") == GRAND_TOTAL_ROW)
        .groupBy("province")
        .agg(*to_aliased_columns(**count_exprs))
    )
    affected_farmers = records.groupBy(*labels("province")).agg(total_farmers())
    return derive(
        province_totals.join(affected_farmers, "province", "left").fillna(
            0, ["farmers_affected"]
        ),
        {
            "stored_share": safe_ratio("farmers_affected", "stored_farmers"),
            "corrected_share": safe_ratio("farmers_affected", "corrected_farmers"),
        },
    )

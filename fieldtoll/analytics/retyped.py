"""Find near-duplicate raw rows that report the same damage but were entered differently.

Rows are normalized first: aliases and unambiguous misspellings of places and commodities are
resolved, dates parsed or recovered, labels stripped to alphanumerics and amounts parsed as numbers.
Identical rows are then deduplicated into one report. If a report is missing exactly one of
province, municipality, commodity and month, the value is imputed from otherwise matching reports,
provided they all agree on it.

Two reports match only if they have the same subject (place and commodity) and the same total area
to one decimal. Disaster labels, period, amount, area breakdown, farmers and volume may differ, as
long as enough other fields agree. Each match rule is an equality key, so reports are grouped rather
than compared pairwise. These keys miss reports with several discrepancies, so each report is also
scored against its nearest neighbours by amount with the same subject, area and month.

Each report has many match keys, so the keys are neither stored nor shuffled. Reports are
partitioned by `block`, a hash of the fields that several keys share, and the keys are exploded
within each partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from fieldtoll.analytics.date_recovery import (
    RAW_DATE_COLUMNS,
    IS_REJECTED_DATE,
    with_proposed_dates,
)
from fieldtoll.analytics.report_groups import (
    FARMER_TOLERANCE,
    NEIGHBOURS,
    count_matching_measures,
)
from fieldtoll.core.columns import derive, filter_not_null, add_missing_columns
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.functions.text import null_if_in, regex_replace, sheet_label
from fieldtoll.operators.graph import with_components
from fieldtoll.operators.neighbours import neighbour_pairs
from fieldtoll.operators.periods import with_periods
from fieldtoll.operators.places import build_place_lookup
from fieldtoll.operators.sanitizer import clean_measures, normalize_text
from fieldtoll.operators.spelling import fuzzy_match_names
from fieldtoll.schemas import (
    AREA_COLUMNS,
    END,
    GRAND_TOTAL,
    MEASURE_COLUMNS,
    PLACE_COLUMNS,
    LOSS_SHEET_COLUMNS,
    START_DATE,
    TOTAL_AREA,
)

# Values within these tolerances always share a bucket; values twice as far apart never do.
AMOUNT_TOLERANCE = 0.01
DAY_TOLERANCE = 31
# Minimum number of matching fields (measures, start date and disaster) for a scored pair.
MIN_MATCH_SCORE = 6

# Spelling correction allows one edit per LETTERS_PER_EDIT letters. A commodity's canonical spelling
# must be at least CANONICAL_SPELLING_RATIO times as frequent as the misspelling.
LETTERS_PER_EDIT = 4
MAX_EDIT_DISTANCE = 3
CANONICAL_SPELLING_RATIO = 5

# Number of reports whose match keys one task can sort in memory.
REPORTS_PER_TASK = 100_000

_SUBJECT_KEYS = (*PLACE_COLUMNS, "commodity")
_OUTPUT_COLUMNS = (*_SUBJECT_KEYS, START_DATE, END, GRAND_TOTAL)
_KEY_MEASURES = (*AREA_COLUMNS, "farmers_affected", "volume_loss_mt", GRAND_TOTAL)
_COMPARISON_COLUMNS = (
    *_SUBJECT_KEYS,
    "known_place",
    "disaster",
    "year",
    START_DATE,
    END,
    *MEASURE_COLUMNS,
)
_HAS_LOSS_AND_AREA = f"{GRAND_TOTAL} > 0 AND {TOTAL_AREA} > 0"
_HAS_DATE_AND_MEASURES = f"{START_DATE} IS NOT NULL AND {_HAS_LOSS_AND_AREA}"
_MONTH = f"trunc({START_DATE}, 'month')"
_AREA = f"rint(10 * {TOTAL_AREA})"
_LOG_AMOUNT = f"ln({GRAND_TOTAL})"
_TWO_DIGIT_AMOUNT = f"format_string('%.1e', {GRAND_TOTAL})"
_SUBJECT_HASH = f"xxhash64(to_json(array({', '.join(_SUBJECT_KEYS)})))"
_IS_KNOWN_BY_FIELD = {
    "province": "province IS NOT NULL",
    "municipality": "(known_place OR province IS NULL AND municipality IS NOT NULL)",
    "commodity": "commodity IS NOT NULL",
    "month": "month IS NOT NULL",
}


def match_retyped(rows: DataFrame, lookup: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each raw row that matches another, with the normalized values used for comparison.

    `match_id` is the smallest `row_id` among transitively matched rows, and `match_size` is their
    count. `match_kind` is `first` for that row, `copy` for its exact duplicates and `retyped` for
    the rest. Subtotals (rows with neither a municipality nor a commodity) are excluded, as are rows
    with neither an amount nor an area.
    """
    cleaned = _with_canonical_spellings(
        _with_recovered_dates(_clean_rows(rows, aliases)), lookup
    )
    report_hash = (
        f"unhex(md5(to_json(struct({', '.join(_COMPARISON_COLUMNS)})))) AS report"
    )
    hashed_rows = materialize(
        cleaned.selectExpr("row_id", "cells", report_hash, *_COMPARISON_COLUMNS)
    )
    by_report = hashed_rows.groupBy("report", *_COMPARISON_COLUMNS)
    reports = materialize(
        by_report.agg(*to_aliased_columns(node="min(row_id)", row_count="count(*)"))
    )
    reports = _with_imputed_subjects(reports)
    matched = reports.join(prepare_lookup_side(_find_match_components(reports)), "node")
    report_lookup = prepare_lookup_side(
        matched.select("report", "component", *_OUTPUT_COLUMNS)
    )
    members = materialize(
        hashed_rows.drop(*_COMPARISON_COLUMNS)
        .join(report_lookup, "report")
        .drop("report")
    )
    match_groups = members.groupBy("component").agg(
        *to_aliased_columns(
            match_id="min(row_id)",
            match_size="count(*)",
            first_cells="min_by(cells, row_id)",
        )
    )
    kind_expr = (
        "if(row_id = match_id, 'first', if(cells = first_cells, 'copy', 'retyped'))"
    )
    return members.join(
        prepare_lookup_side(match_groups.filter("match_size > 1")), "component"
    ).select(
        "row_id",
        "match_id",
        "match_size",
        *to_aliased_columns(match_kind=kind_expr),
        *_OUTPUT_COLUMNS,
    )


def match_second_office(
    rows: DataFrame, second_rows: DataFrame, lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Map each row from a second office to the first matching row in `rows`, if any."""
    combined = derive(rows, {"row_id": "2 * row_id"}).unionByName(
        derive(second_rows, {"row_id": "2 * row_id + 1"})
    )
    matches = match_retyped(combined, lookup, aliases).selectExpr(
        "match_id", "shiftright(row_id, 1) AS row_id", "row_id % 2 != 0 AS is_second"
    )
    first_office_groups = matches.filter("NOT is_second").groupBy("match_id")
    originals = prepare_lookup_side(
        first_office_groups.agg(*to_aliased_columns(original_row_id="min(row_id)"))
    )
    second_matches = (
        matches.filter("is_second")
        .join(originals, "match_id")
        .drop("match_id", "is_second")
    )
    return second_rows.select("row_id").join(second_matches, "row_id", "left")


def _clean_rows(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    cells_sql = ", ".join(f"coalesce({name}, '')" for name in LOSS_SHEET_COLUMNS)
    with_arrival_time = add_missing_columns(rows, arrived_at="timestamp_ntz")
    hashed = derive(with_arrival_time, {"cells": f"xxhash64(native_date, {cells_sql})"})
    cleaned = derive(
        normalize_text(with_periods(clean_measures(hashed)), aliases),
        {
            "commodity": null_if_in(regex_replace("commodity", r" *\(.*"), ""),
            "year": "coalesce(year, stated_year)",
            "disaster": regex_replace("coalesce(disaster_name, '')", r"[^\p{L}\p{N}]+"),
        },
    )
    columns = (
        "row_id",
        "cells",
        *RAW_DATE_COLUMNS,
        *_SUBJECT_KEYS,
        "disaster",
        "year",
        START_DATE,
        END,
        *MEASURE_COLUMNS,
    )
    return materialize(cleaned.select(*columns)).filter(
        f"coalesce(municipality, commodity) != '' AND ({GRAND_TOTAL} != 0 OR {TOTAL_AREA} > 0)"
    )


def _with_recovered_dates(rows: DataFrame) -> DataFrame:
    year_update = {"year": f"coalesce(year({START_DATE}), stated_year)"}
    recovered = derive(
        with_proposed_dates(rows.filter(IS_REJECTED_DATE)), year_update
    ).select(*rows.columns)
    return rows.filter(f"NOT ({IS_REJECTED_DATE})").unionByName(materialize(recovered))


def _with_canonical_spellings(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Correct places against the lookup and commodities by frequency, and add `known_place`."""
    places = materialize(
        filter_not_null(build_place_lookup(lookup, sheet_label), *PLACE_COLUMNS).select(
            *PLACE_COLUMNS
        )
    )
    spellings = rows.unpivot([], ["province", "commodity"], "scope", "name").groupBy(
        "scope", "name"
    )
    spellings = materialize(spellings.count())
    provinces = places.selectExpr("'province'", "province", "double('inf')").distinct()
    canonical_names = spellings.filter(
        f"scope = 'commodity' AND count >= {CANONICAL_SPELLING_RATIO}"
    ).union(provinces)
    corrections = _find_spelling_corrections(spellings, canonical_names)
    for name in ("province", "commodity"):
        rows = _apply_corrections(rows, f"'{name}'", name, corrections)

    municipalities = materialize(
        rows.groupBy(*to_aliased_columns(scope="province", name="municipality")).count()
    )
    known_municipalities = places.selectExpr(*PLACE_COLUMNS, "double('inf')").toDF(
        *municipalities.columns
    )
    rows = _apply_corrections(
        rows,
        "province",
        "municipality",
        _find_spelling_corrections(municipalities, known_municipalities),
    )
    known_places = prepare_lookup_side(places.withColumn("known_place", lit(True)))
    return rows.join(known_places, list(PLACE_COLUMNS), "left").fillna(
        False, ["known_place"]
    )


def _find_spelling_corrections(
    spellings: DataFrame, canonical_names: DataFrame
) -> DataFrame:
    """Map each `name` to the nearest canonical name in its `scope` as `meant`, or null on a tie."""
    first_nearest = F.min(struct("distance", "candidate")).candidate
    last_nearest = F.max(struct(-col("distance"), "candidate")).candidate
    return prepare_lookup_side(
        materialize(
            fuzzy_match_names(
                spellings, canonical_names, "scope", "name", MAX_EDIT_DISTANCE
            )
            .filter(f"distance * {LETTERS_PER_EDIT} <= length(candidate) + 2")
            .join(spellings, ["scope", "name"])
            .join(
                canonical_names.toDF("scope", "candidate", "usual_count"),
                ["scope", "candidate"],
            )
            .filter(f"usual_count >= {CANONICAL_SPELLING_RATIO} * count")
            .groupBy("scope", "name")
            .agg(when(first_nearest == last_nearest, first_nearest).alias("meant"))
        )
    )


def _apply_corrections(
    rows: DataFrame, scope_expr: str, column: str, corrections: DataFrame
) -> DataFrame:
    joined = rows.join(
        corrections, expr(f"scope = {scope_expr} AND name = {column}"), "left"
    )
    return joined.withColumn(column, coalesce("meant", column)).drop(
        *corrections.columns
    )


def _with_imputed_subjects(reports: DataFrame) -> DataFrame:
    """Impute missing fields before matching, so incomplete reports cannot link two subjects."""
    flagged = derive(
        reports,
        {"month": _MONTH},
        {"complete": " AND ".join(_IS_KNOWN_BY_FIELD.values())},
    )
    eligible = flagged.filter(_HAS_LOSS_AND_AREA)
    place_candidates = _find_imputation_candidates(
        eligible,
        ["commodity", "month", "disaster"],
        product(PLACE_COLUMNS, ["disaster"]),
    )
    same_place_rules = [
        *product(["commodity", "month"], ["disaster"]),
        ("month", "farmers_affected"),
    ]
    imputations = (
        place_candidates.union(
            _find_imputation_candidates(eligible, PLACE_COLUMNS, same_place_rules)
        )
        .groupBy("node")
        .agg(*to_aliased_columns(borrowed="if(min(low) = max(high), min(low), NULL)"))
    )
    fill_exprs = {name: f"coalesce(borrowed.{name}, {name})" for name in _SUBJECT_KEYS}
    fill_exprs[START_DATE] = f"coalesce({START_DATE}, borrowed.month)"
    fill_exprs[END] = f"coalesce({END}, last_day(borrowed.month))"
    imputed = derive(
        flagged.filter("NOT complete").join(imputations, "node", "left"), fill_exprs
    )
    complete = flagged.filter("complete").select(*reports.columns)
    return complete.union(materialize(imputed.select(*reports.columns)))


def _find_imputation_candidates(
    reports: DataFrame, block_columns: Sequence[str], rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the min (`low`) and max (`high`) complete subject per key of each incomplete `node`.

    Each rule names the missing field and a field that must match, in addition to the measures, for
    it to be imputed. All `rules` must require `block_columns` to match.
    """
    keys = []
    for (missing_field, match_field), amount_bucket in product(
        rules, _overlapping_buckets(_LOG_AMOUNT, AMOUNT_TOLERANCE)
    ):
        other_fields = [name for name in _IS_KNOWN_BY_FIELD if name != missing_field]
        condition = " AND ".join(map(_IS_KNOWN_BY_FIELD.get, other_fields))
        keys.append(
            (condition, f"'{missing_field}'", *other_fields, match_field, amount_bucket)
        )
    eligible = reports.filter(
        " AND ".join(
            _IS_KNOWN_BY_FIELD[name]
            for name in block_columns
            if name in _IS_KNOWN_BY_FIELD
        )
    )
    blocked = _repartition_by_block(
        _with_blocking_key(eligible, *block_columns, "year", _AREA)
    )
    is_mixed_block = "min(complete) OVER (PARTITION BY block) < max(complete) OVER (PARTITION BY block)"
    subject_expr = f"if(complete, struct({', '.join(_IS_KNOWN_BY_FIELD)}), NULL)"
    mixed_blocks = derive(blocked, {"mixed": is_mixed_block}).filter("mixed")
    keyed = _explode_match_keys(derive(mixed_blocks, {"subject": subject_expr}), keys)
    key_window = Window.partitionBy("block", "key")
    bounds = {
        "low": F.min("subject").over(key_window),
        "high": F.max("subject").over(key_window),
    }
    candidates = keyed.withColumns(bounds).filter("NOT complete AND low IS NOT NULL")
    return candidates.select("node", *bounds)


def _find_match_components(reports: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that matches another or represents multiple rows."""
    hashed = derive(
        reports, {"subject": _SUBJECT_HASH, "specific": _HAS_DATE_AND_MEASURES}
    )
    candidates = _drop_singleton_blocks(hashed)
    edges = (
        _build_exact_edges(hashed)
        .union(_build_fuzzy_edges(candidates))
        .union(_build_scored_edges(candidates))
    )
    nodes = reports.groupBy("node").agg(*to_aliased_columns(row_count="sum(row_count)"))
    linked = with_components(
        nodes.select("node"), "node", edges.distinct(), connected_only=True
    )
    matched = linked.join(nodes.filter("row_count > 1"), "node", "full")
    return matched.selectExpr("node", "coalesce(component, node) AS component")


def _drop_singleton_blocks(reports: DataFrame) -> DataFrame:
    """Block reports by subject, month and area, and drop blocks that contain only one report."""
    eligible = reports.filter(f"{START_DATE} IS NOT NULL AND {TOTAL_AREA} != 0")
    has_full_subject = " AND ".join(f"{name} IS NOT NULL" for name in _SUBJECT_KEYS)
    columns = (
        "block",
        "node",
        "subject",
        "specific",
        "disaster",
        START_DATE,
        *MEASURE_COLUMNS,
    )
    blocked = _with_blocking_key(eligible, "subject", _MONTH, _AREA)
    partitioned = _repartition_by_block(
        blocked.selectExpr(*columns, f"{has_full_subject} AS whole_subject")
    )
    with_block_size = partitioned.withColumn(
        "size", count("*").over(Window.partitionBy("block"))
    )
    return materialize(with_block_size.filter("size > 1").drop("size"))


def _build_exact_edges(reports: DataFrame) -> DataFrame:
    """Build edges between reports with equal subject, disaster and key measures and close dates."""
    date_buckets = _overlapping_buckets(f"unix_date({START_DATE})", DAY_TOLERANCE)
    rules = [("true", START_DATE, END), *product(["specific"], date_buckets)]
    return _build_shared_key_edges(
        _with_blocking_key(reports, "subject", "disaster", *_KEY_MEASURES), rules
    )


def _build_fuzzy_edges(candidates: DataFrame) -> DataFrame:
    """Build edges between reports in a block that match on enough fields despite a discrepancy."""
    areas_sql = ", ".join(AREA_COLUMNS)
    amount_buckets = _overlapping_buckets(_LOG_AMOUNT, AMOUNT_TOLERANCE)
    farmer_buckets = _overlapping_buckets("farmers_affected", FARMER_TOLERANCE)
    # Fractional areas rarely coincide by chance, so they compensate for unreliable labels.
    has_fractional_area = f"{TOTAL_AREA} != rint({TOTAL_AREA})"
    event_columns = [START_DATE, "disaster"]
    rules = [
        *product(["true"], event_columns, [areas_sql], farmer_buckets, amount_buckets),
        *product(["true"], event_columns, ["farmers_affected"], amount_buckets),
        *product(
            ["true"],
            event_columns,
            [areas_sql],
            ["farmers_affected"],
            [_TWO_DIGIT_AMOUNT],
        ),
        ("true", "farmers_affected", GRAND_TOTAL),
        *product(
            [has_fractional_area], [areas_sql], ["farmers_affected"], amount_buckets
        ),
    ]
    return _build_shared_key_edges(candidates.filter("specific"), rules)


def _build_scored_edges(candidates: DataFrame) -> DataFrame:
    eligible = candidates.filter("whole_subject").select(
        "block", "node", "disaster", START_DATE, *MEASURE_COLUMNS
    )
    blocking_key = ("block", f"nullif({_AREA}, 0)")
    pairs = neighbour_pairs(eligible, [blocking_key], [GRAND_TOTAL, "node"], NEIGHBOURS)
    event_score = f"int(this.{START_DATE} = that.{START_DATE}) + int(this.disaster = that.disaster)"
    matched_pairs = pairs.filter(
        f"{count_matching_measures()} + {event_score} >= {MIN_MATCH_SCORE}"
    )
    return matched_pairs.select("this.node", "that.node")


def _build_shared_key_edges(
    reports: DataFrame, rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Link each report to the smallest `node` in its `block` with the same key, for each rule."""
    keys = [
        (condition, str(rule_index), *key_exprs)
        for rule_index, (condition, *key_exprs) in enumerate(rules)
    ]
    keyed = _explode_match_keys(_repartition_by_block(reports), keys)
    min_node = F.min("node").over(Window.partitionBy("block", "subject", "key"))
    return keyed.select(min_node.alias("hub"), "node").filter("hub != node")


def _with_blocking_key(reports: DataFrame, *key_exprs: str) -> DataFrame:
    return derive(reports, {"block": f"xxhash64({', '.join(key_exprs)})"})


def _repartition_by_block(reports: DataFrame) -> DataFrame:
    """Repartition by `block` so that windows over its keys need no further shuffle."""
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    return reports.repartition(
        max(parallelism, reports.count() // REPORTS_PER_TASK), "block"
    )


def _explode_match_keys(reports: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return a row per report and `key`. Each entry in `keys` is `(condition, *exprs_to_hash)`."""
    hashes_sql = ", ".join(
        f"if({condition}, xxhash64({', '.join(key_exprs)}), NULL)"
        for condition, *key_exprs in keys
    )
    return reports.selectExpr("*", f"explode(array({hashes_sql})) AS key").filter(
        "key IS NOT NULL"
    )


def _overlapping_buckets(value_expr: str, tolerance: float) -> list[str]:
    """Return two bucket expressions offset by half a bucket, so close values share at least one."""
    return [
        f"floor({value_expr} / {2 * tolerance} + {offset})" for offset in (0.0, 0.5)
    ]

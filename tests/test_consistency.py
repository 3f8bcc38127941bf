import math

import pytest

from fieldtoll.analytics import consistency
from fieldtoll.analytics.events import find_unreported_places
from fieldtoll.schemas import END, GRAND_TOTAL, RECORD_COLUMNS, TOTAL_AREA
from fieldtoll.sources.geojson import read_boundaries
from tests.support import build


@pytest.fixture
def boundaries(spark, tmp_path):
    places = [
        ("Alda", "001"),
        ("alda ", "007"),
        ("Bray", "002"),
        ("Cole", "003"),
        ("Dale", None),
    ]
    text = build.feature_collection(
        *[("North", *place, build.square(0)) for place in places]
    )
    return read_boundaries(spark, build.deliver(tmp_path, "map.geojson", text))


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame(build.alias_table(("Old Bray", "Bray")))


def test_revalidate_lists_all_rule_violations_per_record(spark):
    records = build.records(
        {},
        {GRAND_TOTAL: 100.9},
        {"year": 2020, TOTAL_AREA: 4.0, GRAND_TOTAL: 102.0},
        {"farmers_affected": -1, GRAND_TOTAL: math.nan},
        dict.fromkeys(RECORD_COLUMNS),
        {"province": "", "municipality": "\xa0"},
        {"province": " nan"},
        {"psgc_code": ""},
        {"municipality": "Unknown", END: None},
    )
    assert consistency.revalidate(spark.createDataFrame(records)).collect() == [
        (3, ["area", "year", "loss_parts"], 102),
        (4, ["total", "negative", "not_finite"], 0),
        (5, ["province", "municipality", "date", "total"], 0),
        (6, ["province", "municipality"], 100),
        (7, ["province"], 100),
        (8, ["code"], 100),
        (9, ["unknown_place", "end"], 100),
    ]


def test_latest_loaded_version_supersedes_earlier_versions(spark):
    revised = {"loaded_at": build.BASE_TIMESTAMP.replace(year=2023), GRAND_TOTAL: 80.0}
    unnamed = {"disaster_name": None}
    records = build.records(revised, {}, {"commodity": " rice"}, unnamed, unnamed)
    superseded_df = consistency.find_superseded_records(spark.createDataFrame(records))
    assert sorted(superseded_df.collect()) == [(2, 1, 3, 100, 80), (3, 1, 3, 100, 80)]


def test_duplicate_files_are_detected_by_content_regardless_of_name(spark):
    files = build.packed_inbox(
        ("a", "x"), ("a", "y"), ("b", "x"), ("c", ""), ("c", ""), ("a", "x")
    )
    duplicates_df = consistency.find_duplicate_files(spark.createDataFrame(files))
    assert sorted(duplicates_df.collect()) == [(3, "b", 1, 2), (6, "a", 1, 5)]


def test_code_mismatches_are_classified_with_proposed_corrections(
    spark, boundaries, aliases
):
    codes = ["001", "007", None, " ", "7.0", "002", "999"]
    other_places = [
        {"municipality": name} for name in ("old bray", "Dale", "Nowhere", None)
    ]
    records = build.records(*[{"psgc_code": code} for code in codes], *other_places)
    mismatches_df = consistency.find_code_mismatches(
        spark.createDataFrame(records), boundaries, aliases
    )
    assert sorted(
        build.values(mismatches_df, "record_id", "finding", "proposed_code")
    ) == [
        (5, "mangled", "007"),
        (6, "other_place", "001"),
        (7, "unknown_code", "001"),
        (8, "other_place", "002"),
    ]


def test_lookup_drift_counts_affected_rows_per_mismatch(spark, boundaries, aliases):
    entries = [
        ("Alda", " 001"),
        ("Alda", "9"),
        ("BRAY", "8"),
        ("Gone", "5"),
        (None, "6"),
    ]
    lookup_df = spark.createDataFrame(
        build.lookup(*[("north", *entry) for entry in entries])
    )
    rows = build.raw_rows(
        *[{"municipality": name} for name in ("Bray", "Old Bray", "Cole", None)]
    )
    drift_df = consistency.find_lookup_drift(
        lookup_df, boundaries, spark.createDataFrame(rows), aliases
    )
    assert sorted(drift_df.drop("province").collect()) == [
        ("BRAY", "8", "002", "code_differs", 2),
        ("COLE", None, "003", "not_in_lookup", 1),
        ("GONE", "5", None, "not_on_map", 0),
    ]


def test_corrected_registry_counts_exclude_total_rows_and_duplicates(spark):
    sheet_rows = [
        ("NORTH", "ALDA", 40, 1),
        ("North", "Bray", 20, 1),
        ("NORTH", "GRAND TOTAL", 60, 2),
    ]
    registry = build.registry(*sheet_rows, *sheet_rows, ("SOUTH", "COLE", None, None))
    input_dfs = map(
        spark.createDataFrame, (registry, build.records({}, {"province": None}))
    )
    assert sorted(consistency.find_registry_overcounts(*input_dfs).collect()) == [
        ("NORTH", 240, 120, 60, 60, 30, 0.125, 0.5),
        ("SOUTH", 0, 0, 0, 0, 0, None, None),
    ]


def test_place_is_flagged_only_if_unreported_while_neighbours_report(
    spark, aliases, tmp_path
):
    grid = [
        ("North", "A", f"{x}{y}", build.square(x, y))
        for x in range(3)
        for y in range(3)
    ]
    grid[0] = ("North", "Bray", "007", build.square(0, 0))
    folder = build.deliver(tmp_path, "grid.geojson", build.feature_collection(*grid))
    neighbour_reports = [
        {"psgc_code": code} for code in ("01", "10.0", "11", "11", "unmapped", None)
    ]
    report_by_disaster = {
        "Storm A": {"psgc_code": "007", "disaster_name": "another"},
        "Unknown": {},
        "by name": {"municipality": " bray", "psgc_code": None},
        "by alias": {"municipality": "Old Bray", "psgc_code": "22"},
        "by mangled code": {"psgc_code": "7.0"},
    }
    overrides = [
        {"disaster_name": name, **override}
        for name, report in report_by_disaster.items()
        for override in (*neighbour_reports, report)
    ]
    records_df = spark.createDataFrame(build.records(*overrides))
    unreported_df = find_unreported_places(
        records_df, read_boundaries(spark, folder), aliases
    )
    assert unreported_df.collect() == [("STORM A", 2021, "007", 3, 3, 400 / 3)]

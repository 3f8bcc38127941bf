"""Test each report on a small dataset against hand-calculated expected values."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from fieldtoll.analytics import audits, editions, events, totals
from fieldtoll.models.damage_curves import damage_curves
from fieldtoll.operators import requests
from fieldtoll.schemas import (
    END,
    GRAND_TOTAL,
    REGISTRY_SHEET_HEADERS,
    START_DATE,
    TEXT_FILTER_COLUMNS,
    TOTAL_AREA,
)
from fieldtoll.sources.geojson import read_boundaries
from tests.support import build

JAN_30 = date(2021, 1, 30)
JAN_31 = date(2021, 1, 31)
FEB_1, FEB_2, FEB_3 = (date(2021, 2, day) for day in (1, 2, 3))
NEXT_JULY = date(2022, 7, 1)
BRAY = {"municipality": "BRAY", "psgc_code": "002"}


def build_record(start, end, loss, loaded, **changes):
    loaded_at = datetime.fromisoformat(loaded)
    return {
        START_DATE: start,
        END: end,
        GRAND_TOTAL: loss,
        "loaded_at": loaded_at,
        **changes,
    }


# Defaults: rice in ALDA, typhoon STORM A, 2021, 30 farmers and 3 hectares.
RECORDS = build.records(
    build_record(JAN_30, FEB_2, 400.0, "2021-02-12"),
    build_record(FEB_2, FEB_2, 200.0, "2021-05-04", province=" north"),
    build_record(FEB_3, FEB_3, math.nan, "2021-02-04"),
    build_record(
        FEB_1,
        FEB_1,
        200.0,
        "2021-02-21",
        commodity="CORN",
        **BRAY,
        **{TOTAL_AREA: None},
    ),
    build_record(NEXT_JULY, None, 1200.0, "2022-07-02", year=2022),
)
SETTINGS = [
    {"row_limit": 3},
    {"province": "north", "start_date": FEB_2, "end_date": FEB_3},
    {"province": "NORTH", "start_date": FEB_2, "end_date": FEB_3, "commodity": ""},
    {"quarter": 3, "row_limit": 0},
    {"year": 1800},
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS)


@pytest.fixture(scope="module")
def saved_requests(spark):
    schema = {"request_id": "bigint", **dict.fromkeys(TEXT_FILTER_COLUMNS, "string")}
    schema.update(
        quarter="int", year="int", row_limit="int", start_date="date", end_date="date"
    )
    rows = [
        {"request_id": request_id, **settings}
        for request_id, settings in enumerate(SETTINGS, 1)
    ]
    return spark.createDataFrame(build.table(schema, rows))


@pytest.fixture
def row_of_four(spark, tmp_path):
    """Return adjacent boundaries 001 to 004; 004 also has an island, and 005 has no geometry."""
    shapes = [(f"00{x}", build.square(x)) for x in (1, 2, 3, 4)]
    shapes += [("004", build.square(9)), ("005", None)]
    geojson = build.feature_collection(*[("North", "A", *shape) for shape in shapes])
    return read_boundaries(spark, build.deliver(tmp_path, "map.geojson", geojson))


def create_coded_records_df(spark, *periods):
    overrides = [
        {"psgc_code": code, **build.event_period(start, end)}
        for code, start, end in periods
    ]
    return spark.createDataFrame(build.records(*overrides))


def test_loss_cube_totals_match_across_all_32_grouping_sets(records):
    rows = totals.build_loss_cube(records).collect()
    assert sorted(row[4:] for row in rows if row.rolled_up == 28) == [
        (2021, 1, 4, 800, 120),
        (2022, 3, 1, 1200, 30),
    ]
    for grouping_id in range(32):
        assert (
            sum(row.total_loss_php for row in rows if row.rolled_up == grouping_id)
            == 2000
        )


def test_map_requests(saved_requests, records):
    assert sorted(
        row[:5] for row in requests.map_answers(saved_requests, records).collect()
    ) == [
        (1, " NORTH", "ALDA", 200, 30),
        (1, "NORTH", "ALDA", 1600, 90),
        (1, "NORTH", "BRAY", 200, 30),
        (2, "NORTH", "ALDA", 400, 60),
        (3, "NORTH", "ALDA", 400, 60),
        (4, "NORTH", "ALDA", 1200, 30),
    ]


def test_detail_requests(saved_requests, records):
    results = sorted(
        row[:3] for row in requests.detail_answers(saved_requests, records).collect()
    )
    assert results == [
        (1, 1, 5),
        (1, 2, 3),
        (1, 3, 2),
        (2, 1, 3),
        (2, 2, 1),
        (3, 1, 3),
        (3, 2, 1),
    ]


def test_non_adjacent_municipalities_form_separate_footprints(spark, row_of_four):
    records_df = create_coded_records_df(
        spark, ("001", 0, 0), ("002", 50, 50), ("002", 9, 9), ("004", 0, 0), ("9", 0, 0)
    )
    assert sorted(
        row[2:]
        for row in events.compute_disaster_footprints(records_df, row_of_four).collect()
    ) == [
        ("001", 1, "001", 2),
        ("002", 2, "001", 2),
        ("004", 1, "004", 1),
    ]


def test_adjacent_municipalities_with_overlapping_dates_share_event_id(
    spark, row_of_four
):
    records_df = create_coded_records_df(
        spark, ("001", 0, 2), ("002", 2, 4), ("003", 4, 4), ("004", 5, 5), ("003", 0, 1)
    )
    assignments = sorted(events.assign_event_ids(records_df, row_of_four).collect())
    assert assignments == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_outliers_differ_from_median_by_more_than_tenfold(spark):
    losses = [{GRAND_TOTAL: 3.0 * rate} for rate in (8, 10, 100, 100, 1000, 1600)]
    outliers_df = audits.find_loss_outliers(
        spark.createDataFrame(build.records(*losses))
    )
    assert sorted(outliers_df.collect()) == [
        (1, "RICE", 8, 100, 0.08, "low"),
        (6, "RICE", 1600, 100, 16, "high"),
    ]


def test_damage_curve_recovers_power_law_coefficients(spark):
    losses = [
        {TOTAL_AREA: float(area), GRAND_TOTAL: 5.0 * area**2} for area in range(1, 11)
    ]
    (curve,) = damage_curves(spark.createDataFrame(build.records(*losses))).collect()
    assert curve[2:] == pytest.approx((10, math.log(5), 2, 1))


def test_flags_farmer_counts_exceeding_registry(spark, records):
    registry_df = spark.createDataFrame(build.registry(("North", "Alda", 89, 1.0)))
    assert sorted(
        row[1:]
        for row in audits.find_farmer_counts_over_registry(
            records, registry_df
        ).collect()
    ) == [("ALDA", "STORM A", 2021, 3, 90, 89, "over")]


def test_registry_edition_subtotals_diff_and_as_of_join(spark, records):
    def build_sheet(file_id, arrival_date, *rows):
        return {
            "file_id": file_id,
            "file_name": "RSBSA North Rice Farmers.xlsx",
            "arrived_at": datetime.fromisoformat(arrival_date),
            "sheet_rows": [
                dict(zip(REGISTRY_SHEET_HEADERS, (*row, "1"))) for row in rows
            ],
        }

    old_sheet = build_sheet(
        1, "2021-02-01", ("ALDA", "60"), ("East", "20"), ("West", "40"), ("BRAY", "10")
    )
    new_sheet = build_sheet(
        2, "2021-02-03", ("ALDA", "120"), ("East", "100"), ("COLE", "5")
    )
    sheets_df = spark.createDataFrame(pa.Table.from_pylist([old_sheet, new_sheet]))
    assert sorted(
        editions.check_subtotals(sheets_df).filter("municipality = 'ALDA'").collect()
    ) == [
        (1, 2, "ALDA", 2, 60, 60, True),
        (2, 2, "ALDA", 1, 120, 100, False),
    ]
    assert sorted(editions.edition_changes(sheets_df).collect()) == [
        (2, "ALDA", "NORTH", 1, "recounted", 60, 120),
        (2, "BRAY", "NORTH", 1, "dropped", 10, None),
        (2, "COLE", "NORTH", 1, "added", None, 5),
    ]
    assert sorted(editions.share_affected_as_of(records, sheets_df).collect()) == [
        (1, None, None, None),
        (2, 1, 60, 0.5),
        (3, 2, 120, 0.25),
        (4, 1, 10, 3),
        (5, 2, 120, 0.25),
    ]

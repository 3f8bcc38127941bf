"""Test reports on a small table with nulls, ties, duplicates and non-finite values."""

import math
import random
from datetime import date, timedelta

import pytest

from fieldtoll.analytics import audits, consistency
from fieldtoll.operators import requests
from fieldtoll.operators.listings import province_summary
from fieldtoll.schemas import (
    END,
    GRAND_TOTAL,
    START_DATE,
    TEXT_FILTER_COLUMNS,
    TOTAL_AREA,
)
from fieldtoll.sources.geojson import read_boundaries
from tests.support import build
from tests.support.compare import assert_tables_equal, run_named_sql

COLUMN_VALUE_CHOICES = {
    "year": [2020, 2021, 2023, None],
    "province": ["NORTH", "NORTH", "north\xa0", "Ñorth", "", None],
    "municipality": ["ALDA", "ALDA", " alda", "BRAY", "", None],
    "psgc_code": ["1", "2", "3", "4", "9", None],
    "commodity": ["RICE", "Rice", "CORN", "", None],
    "disaster_category": ["TYPHOON", "flood ", None],
    "disaster_name": ["STORM A", "storm b", "Unknown", "", None],
    "farmers_affected": [0, 7, -1, 300, None],
    TOTAL_AREA: [0.0, 1.0, 2.5, math.inf, None],
    GRAND_TOTAL: [0.0, 8.0, 8.0, 0.25, -8.0, 4096.0, math.nan, -math.inf, None],
}


@pytest.fixture(scope="module")
def odd():
    rng = random.Random(11)

    def random_record():
        start = date(2020, 11, 1) + timedelta(rng.randint(0, 500))
        end = start + timedelta(rng.choice([-3, 0, 0, 1, 2, 5, 45]))
        dates = rng.choice(
            [{START_DATE: start, END: end}] * 10 + [{START_DATE: None}, {END: None}]
        )
        return {
            **dates,
            **{
                name: rng.choice(options)
                for name, options in COLUMN_VALUE_CHOICES.items()
            },
        }

    base_records = [random_record() for _ in range(1500)]
    return build.records(*base_records, *rng.choices(base_records, k=100))


def test_registry_reports_match_sql(spark, odd):
    registry_table = build.registry(
        ("NORTH", "ALDA", 100, 1.0),
        ("north", "alda ", None, math.nan),
        ("", "BRAY", 0, None),
    )
    records_df = spark.createDataFrame(odd)
    registry_df = spark.createDataFrame(registry_table)
    for name, result_df in {
        "province_summary": province_summary(records_df, registry_df).drop("row_no"),
        "inflated_provinces": consistency.find_registry_overcounts(
            registry_df, records_df
        ),
        "claims_over_registry": audits.find_farmer_counts_over_registry(
            records_df, registry_df
        ),
    }.items():
        assert_tables_equal(
            result_df.toArrow(),
            run_named_sql(name, disasters=odd, farmer_registry=registry_table),
        )


def test_random_request_results_match_sql(spark, odd):
    rng = random.Random(5)
    options = {name: COLUMN_VALUE_CHOICES[name] for name in TEXT_FILTER_COLUMNS}
    options.update(quarter=[1, 4, 5], year=[2021, 1800], row_limit=[0, 1, 3, 50, 1590])
    options.update(start_date=[date(2021, 3, 1)], end_date=[date(2021, 9, 1)])
    schema = {"request_id": "bigint", **dict.fromkeys(TEXT_FILTER_COLUMNS, "string")}
    schema.update(
        quarter="int", year="int", row_limit="int", start_date="date", end_date="date"
    )
    request_params = [
        {
            name: rng.choice(values)
            for name, values in options.items()
            if rng.random() < 0.2
        }
        for _ in range(60)
    ] + [{"row_limit": 1590}]
    requests_table = build.table(
        schema, [{"request_id": n, **params} for n, params in enumerate(request_params)]
    )
    for query_fn in (requests.map_answers, requests.detail_answers):
        result_df = query_fn(
            spark.createDataFrame(requests_table), spark.createDataFrame(odd)
        )
        expected = run_named_sql(
            query_fn.__name__, disasters=odd, dashboard_requests=requests_table
        )
        assert_tables_equal(result_df.toArrow(), expected)

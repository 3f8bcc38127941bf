import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from fieldtoll.analytics.retyped import match_retyped, match_second_office
from fieldtoll.core import distribution
from fieldtoll.queries.dataset import Dataset
from fieldtoll.queries.sql import render_sql
from fieldtoll.schemas import (
    END,
    GRAND_TOTAL,
    LOSS_SHEET_COLUMNS,
    START_DATE,
    TOTAL_AREA,
)
from tests.support import build
from tests.support.compare import connect

DUPLICATE_REPORTS = [
    {"province": " NORTH", "commodity": "01 - rice", GRAND_TOTAL: "100.00"},
    {"municipality": "Old Alda", "date_range_str": "July 5 to 9"},
    {"municipality": "Alfa", "date_range_str": "Jul. 5\N{EN DASH}9, 2021"},
    {"municipality": "Town Proper"},
    {"province": "Nrth"},
    {"commodity": "Rice (palay)"},
    {"disaster_name": "TS A", "disaster_type_raw": None},
    {"date_range_str": "July 2021"},
    {GRAND_TOTAL: "100.9", "volume_loss_mt": "-"},
    {"date_range_str": "July 2021", GRAND_TOTAL: "100.4"},
    {
        "commodity": "Rize",
        "farmers_affected": "31",
        "disaster_name": None,
        GRAND_TOTAL: "99.8",
    },
]
DISTINCT_REPORTS = [
    {"commodity": "Corn"},
    {"province": "South"},
    {"date_range_str": "July 5-9, 2020", "year_original": "2020"},
    {GRAND_TOTAL: "150"},
    {"date_range_str": "January 5-9, 2021"},
    {"municipality": "Faraway", "disaster_name": "Storm B"},
    dict.fromkeys(LOSS_SHEET_COLUMNS),
    dict.fromkeys(LOSS_SHEET_COLUMNS),
]


def test_matches_near_duplicates_but_not_distinct_reports(spark):
    rows = build.raw_rows({}, {}, *DUPLICATE_REPORTS, *DISTINCT_REPORTS)
    input_dfs = map(
        spark.createDataFrame,
        (rows, build.lookup(), build.alias_table(("Old Alda", "Alda"))),
    )
    matches_df = match_retyped(*input_dfs).orderBy("row_id")
    expected_kinds = ["first", "copy"] + ["retyped"] * len(DUPLICATE_REPORTS)
    assert build.values(
        matches_df, "row_id", "match_id", "match_size", "match_kind"
    ) == [
        (row_id, 1, len(expected_kinds), kind)
        for row_id, kind in enumerate(expected_kinds, 1)
    ]


def test_ambiguous_row_does_not_link_distinct_known_municipalities(spark):
    lookup = build.lookup(("North", "Alda", "001"), ("North", "Alba", "002"))
    originals = build.raw_rows({}, {"municipality": "Alba"})
    overrides = [{"municipality": name} for name in ("Town Proper", "alba", "Alxa")]
    overrides += [{"commodity": "nan", "date_range_str": "July"}, {"province": None}]
    overrides += [
        {"date_range_str": "Summer", "year_original": year} for year in ("2021", "2020")
    ]
    candidates = build.raw_rows(
        *[{**override, GRAND_TOTAL: "100.2"} for override in overrides]
    )
    input_dfs = map(
        spark.createDataFrame, (originals, candidates, lookup, build.alias_table())
    )
    original_ids = build.values(
        match_second_office(*input_dfs).orderBy("row_id"), "original_row_id"
    )
    assert original_ids == [None, 2, None, 1, 1, 1, None]


def test_incomplete_row_matches_report_in_adjacent_amount_bucket(spark):
    originals = build.raw_rows({GRAND_TOTAL: "101"})
    candidates = build.raw_rows(
        *[{GRAND_TOTAL: amount, "province": None} for amount in ("100", "102.6")]
    )
    tables = originals, candidates, build.lookup(), build.alias_table()
    matches_df = match_second_office(*map(spark.createDataFrame, tables)).orderBy(
        "row_id"
    )
    assert build.values(matches_df, "original_row_id") == [1, 1]


def test_approximate_values_match_when_other_fields_agree(spark):
    matching = [
        {"area_partially_damaged_ha": "-"},
        {TOTAL_AREA: "3.01"},
        {GRAND_TOTAL: "1,300"},
        {"date_range_str": "July 2021", "disaster_name": "Strom A"},
        {"date_range_str": "Summer", "disaster_name": None},
        {GRAND_TOTAL: "1,300", "farmers_affected": "31", "volume_loss_mt": None},
        {GRAND_TOTAL: "inf"},
    ]
    non_matching = [
        {TOTAL_AREA: "3.2"},
        {GRAND_TOTAL: "1,400"},
        {GRAND_TOTAL: "1,300", "farmers_affected": "40"},
    ]
    # Use a different year per case to prevent transitive matches through other cases.
    originals = [
        {
            "year_original": str(year),
            "date_range_str": f"July 5-9, {year}",
            GRAND_TOTAL: "1256",
        }
        for year in (2018, 2019, 2020, 2021, 2022, 2023, 2024, 2015, 2016, 2017)
    ]
    candidates = [
        row | override
        for row, override in zip(originals, matching + non_matching, strict=True)
    ]
    tables = (
        build.raw_rows(*originals),
        build.raw_rows(*candidates),
        build.lookup(),
        build.alias_table(),
    )
    matches_df = match_second_office(*map(spark.createDataFrame, tables)).orderBy(
        "row_id"
    )
    assert build.values(matches_df, "original_row_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("broadcast_bytes", [distribution.BROADCAST_BYTES, 0])
def test_matching_does_not_write_or_shuffle_one_row_per_blocking_key(
    spark, monkeypatch, broadcast_bytes
):
    unrelated = [
        {TOTAL_AREA: str(area), GRAND_TOTAL: str(area)} for area in range(10, 1010)
    ]
    rows = build.raw_rows({}, {}, *DUPLICATE_REPORTS, *unrelated)
    original_write = DataFrameWriter.parquet
    write_counts = []
    shuffle_counts = []

    def write_with_metrics(writer, path):
        execution = writer._df._jdf.queryExecution()
        write_counts.append(execution.toRdd().count())
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
        plan = execution.explainString(mode)
        shuffle_counts.extend(
            map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", broadcast_bytes)
    input_dfs = map(
        spark.createDataFrame,
        (rows, build.lookup(), build.alias_table(("Old Alda", "Alda"))),
    )
    matches_df = match_retyped(*input_dfs).orderBy("row_id")

    expected = [(row_id, 1) for row_id in range(1, len(DUPLICATE_REPORTS) + 3)]
    assert build.values(matches_df, "row_id", "match_id") == expected
    assert max(write_counts) < 2 * len(rows) and max(shuffle_counts) < 2 * len(rows)


def test_matches_synthetic_duplicates_with_high_recall_and_precision(spark, data_dir):
    # The synthetic duplicates are deliberately corrupted copies of the source rows.
    rows = pq.read_table(f"{data_dir}/loss_rows.parquet")
    originals_by_id = {row["row_id"]: row for row in rows.to_pylist()}
    sanitized = connect(data_dir).sql(render_sql("sanitized_rows")).order("row_id")
    valid_rows = sanitized.filter(
        f"error_reason = '' AND {TOTAL_AREA} > 0"
    ).to_arrow_table()
    rng, synthetic_rows = random.Random(8), []
    for clean_row in rng.sample(valid_rows.to_pylist(), 300):
        municipality = clean_row["municipality"]
        start = clean_row[START_DATE]
        end = clean_row[END]
        corruption = rng.choice(
            [
                {GRAND_TOTAL: f"{float(f'{clean_row[GRAND_TOTAL]:.3g}'):,.0f}"},
                {"disaster_name": "see attached"},
                {
                    GRAND_TOTAL: f"{clean_row[GRAND_TOTAL]:.1e}",
                    "farmers_affected": str(clean_row["farmers_affected"] + 1),
                    "volume_loss_mt": None,
                },
                {"date_range_str": f"{start:%B %Y}"},
            ]
        )
        overrides = {
            "row_id": -clean_row["row_id"],
            "municipality": (municipality[:2] + municipality[3:]).lower(),
            "native_date": None,
            "date_range_str": f"{start:%d %b %Y} \N{EN DASH} {end:%d %b %Y}",
        }
        synthetic_rows.append(
            {**originals_by_id[clean_row["row_id"]], **overrides, **corruption}
        )
    all_rows = pa.concat_tables(
        [rows, pa.Table.from_pylist(synthetic_rows, rows.schema)]
    )
    lookup_dfs = map(Dataset(spark, data_dir).table, ("code_lookup", "place_aliases"))

    matches = match_retyped(spark.createDataFrame(all_rows), *lookup_dfs).collect()

    match_ids = {row.row_id: row.match_id for row in matches}
    true_positives = [
        row_id
        for row_id in match_ids
        if row_id < 0 and match_ids[row_id] == match_ids.get(-row_id)
    ]
    assert len(true_positives) >= 0.9 * len(synthetic_rows)

    def get_original_values(row_id):
        return [originals_by_id[abs(row_id)][name] for name in LOSS_SHEET_COLUMNS]

    false_positives = [
        row
        for row in matches
        if get_original_values(row.row_id) != get_original_values(row.match_id)
    ]
    assert len(false_positives) <= 0.01 * len(matches)

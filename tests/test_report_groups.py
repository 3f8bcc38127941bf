import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fieldtoll.analytics.report_groups import group_reports
from fieldtoll.queries import quality
from fieldtoll.queries.sql import render_sql
from fieldtoll.schemas import (
    AREA_COLUMNS,
    GRAND_TOTAL,
    LOSS_COLUMNS,
    MEASURE_COLUMNS,
    LOSS_SHEET_COLUMNS,
    START_DATE,
    TOTAL_AREA,
)
from tests.support import build
from tests.support.compare import run_named_sql

SOURCE_TABLES = ("loss_rows", "retyped_rows")
NO_CONFLICT_CONDITION = """
    (a.psgc_code != b.psgc_code OR a.commodity != b.commodity OR a.month != b.month) IS NOT TRUE"""


def compute_recall_and_precision(data_dir, groups):
    """Return the fraction of definite duplicates grouped and of grouped pairs that are plausible.

    Any five matching measures include an exact match, so blocking on the exact-match measures
    misses no definite duplicate.
    """

    def read_parquet(name):
        return pq.read_table(f"{data_dir}/{name}.parquet")

    lookups = {name: read_parquet(name) for name in ("code_lookup", "place_aliases")}
    sanitized_tables = {
        name: run_named_sql("sanitized_rows", loss_rows=read_parquet(name), **lookups)
        for name in SOURCE_TABLES
    }
    tagged_tables = [
        table.append_column("source", [[name] * len(table)])
        for name, table in sanitized_tables.items()
    ]
    connection = duckdb.connect()
    connection.register("sanitized", pa.concat_tables(tagged_tables)).register(
        "grouped", groups
    )
    tolerances = {name: f"0.05 * greatest(a.{name}, b.{name})" for name in LOSS_COLUMNS}
    tolerances["farmers_affected"] = 1
    measure_matches_sql = ", ".join(
        f"CASE WHEN least(a.{name}, b.{name}) > 0"
        f" THEN abs(a.{name} - b.{name}) <= {tolerances.get(name, 0)} END"
        for name in MEASURE_COLUMNS
    )
    edit_distance_sql = render_sql("edit_distance").replace(
        "{value}", "[a.municipality, b.municipality]"
    )
    return connection.sql(f"""
        WITH reports AS (
            SELECT *, source || row_id AS id, group_source || group_row_id AS leader,
                date_trunc('month', {START_DATE}) AS month
            FROM sanitized JOIN grouped USING (source, row_id)),
        exact AS (SELECT *, unnest([{", ".join(AREA_COLUMNS)}, volume_loss_mt]) AS value FROM reports),
        candidates AS (
            SELECT a.id AS one, b.id AS other FROM exact a JOIN exact b USING (value)
            WHERE value > 0 AND one < other AND {NO_CONFLICT_CONDITION}
            UNION SELECT a.id, b.id FROM reports a JOIN reports b USING (leader) WHERE a.id < b.id),
        pairs AS (
            SELECT a.leader = b.leader AS together, [{measure_matches_sql}] AS votes,
                len([vote FOR vote IN votes IF vote]) AS agreeing,
                len([vote FOR vote IN votes IF NOT vote]) AS disagreeing,
                {NO_CONFLICT_CONDITION} AND agreeing >= 3 AND disagreeing <= 1 AS plausible,
                CASE WHEN plausible AND agreeing >= 5 AND disagreeing = 0
                    AND (a.commodity = b.commodity OR a.month = b.month)
                    THEN a.psgc_code = b.psgc_code OR ({edit_distance_sql}) <= 2 END AS sure
            FROM candidates JOIN reports a ON a.id = one JOIN reports b ON b.id = other)
        SELECT avg(together::INT) FILTER (sure), avg(plausible::INT) FILTER (together) FROM pairs
    """).fetchall()[0]


def test_groups_near_duplicates_but_not_conflicting_reports(spark):
    rounded_row = {GRAND_TOTAL: "104", "farmers_affected": "31"}
    sparse_row = dict.fromkeys(MEASURE_COLUMNS[2:], "-")
    first_rows = [
        {},
        {"municipality": "Alba"},
        sparse_row,
        sparse_row,
        dict.fromkeys(LOSS_SHEET_COLUMNS),
    ]
    second_rows = [
        rounded_row,
        rounded_row
        | {
            "volume_loss_mt": None,
            "date_range_str": "July 2021",
            "municipality": "Aldaxx",
        },
        {GRAND_TOTAL: "inf", "commodity": None},
        {"municipality": "Alxa"},
        {"commodity": "Corn"},
        {"commodity": "Corn"},
        {"date_range_str": "July 5, 2020"},
        {TOTAL_AREA: "3.1"},
    ]
    tables = {
        "first": build.raw_rows(*first_rows),
        "second": build.raw_rows(*second_rows, *[{}] * 2000),
    }
    source_dfs = {name: spark.createDataFrame(table) for name, table in tables.items()}
    lookup = build.lookup(("North", "Alda", "001"), ("North", "Alba", "002"))

    groups_df = group_reports(
        source_dfs, *map(spark.createDataFrame, (lookup, build.alias_table()))
    )

    group_keys = build.values(
        groups_df.orderBy("source", "row_id"), "group_source", "group_row_id"
    )
    assert group_keys[:4] == [("first", 1), ("first", 2), ("first", 3), ("first", 4)]
    assert group_keys[8:12] == [
        ("second", 5),
        ("second", 5),
        ("second", 7),
        ("second", 8),
    ]
    assert group_keys[4:8] + group_keys[12:] == [("first", 1)] * 2004


def test_near_duplicate_matching_meets_recall_and_precision_thresholds(spark, data_dir):
    groups = quality.match_near_duplicate_reports(spark, data_dir).toArrow()
    recall, precision = compute_recall_and_precision(data_dir, groups)
    assert recall >= 0.98 and precision >= 0.98, (recall, precision)

"""Test that dashboard filters use partition pruning and predicate pushdown without changing results."""

import random
import re
import shutil
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from fieldtoll.core import distribution
from fieldtoll.core.storage import fingerprint
from fieldtoll.core.workspace import materialize
from fieldtoll.operators.filters import LossFilter
from fieldtoll.operators.listings import latest_first
from fieldtoll.plans import dashboard, importing, upkeep
from fieldtoll.schemas import END, SEARCH_KEYS, START_DATE
from fieldtoll.sources.tables import append_table, read_table
from tests.support import build

NORTH_PUSHED_FILTER = "EqualTo(province_upper,NORTH)"


def random_records(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        start = date(2016, 1, 1) + timedelta(rng.randrange(6 * 365))
        yield {
            "year": rng.choice([start.year, 2010, None]),
            START_DATE: rng.choice([start] * 9 + [None]),
            END: start + timedelta(rng.choice([-400, 0, 5, 900])),
            "province": rng.choice(["North", "south", "Straße", None]),
            "commodity": rng.choice(["rice", "Rice", " rice", "CORN", None]),
        }


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Build a loss table with an initial import, an append and a merge, and return its path."""
    folder = tmp_path_factory.mktemp("skipping")
    jobs = importing.import_records, importing.import_records, importing.merge_records
    for seed, job in enumerate(jobs):
        text = build.csv_text(*random_records(seed, 150))
        files = build.packed_inbox(("a.csv", text), first_id=seed)
        job(
            spark,
            build.append_parquet(files, folder / "inbox.parquet"),
            f"{folder}/losses",
        )
    return f"{folder}/losses"


def get_scan_filters(df, capsys):
    """Return the `start_year` partition bounds and pushed filters of the loss table scan."""
    df.explain("formatted")
    scan_match = re.search(
        r"PartitionFilters: (.*)\nPushedFilters: (.*)", capsys.readouterr().out
    )
    return (
        sorted(re.findall(r"start_year#\d+ ([<>]= \d+)", scan_match[1])),
        scan_match[2],
    )


def capture_materialized_plans(module, monkeypatch):
    plans = []
    monkeypatch.setattr(
        module, "materialize", lambda df: plans.append(df) or materialize(df)
    )
    return plans


@pytest.mark.parametrize("by", [LossFilter.by_period, LossFilter.by_start])
@pytest.mark.parametrize(
    "filters",
    [
        LossFilter(province="straße", commodity="RICE"),
        LossFilter(commodity=" Rice", year=2018),
        LossFilter(start_date="2018-12-31", end_date="2020-01-01", quarter=1),
        LossFilter(start_date="2021-06-01"),
    ],
)
def test_data_skipping_does_not_change_results(spark, table, filters, by):
    records_df = read_table(spark, table)
    baseline_ids, optimized_ids = (
        sorted(build.values(records_df.filter(condition), "record_id"))
        for condition in (by(filters), by(filters, records_df.columns))
    )
    assert baseline_ids and baseline_ids == optimized_ids


def test_latest_export_prunes_later_years(spark, table, tmp_path, monkeypatch, capsys):
    plans = capture_materialized_plans(dashboard, monkeypatch)
    filters = LossFilter(province="north", end_date="2018-03-01")
    exported_df = dashboard.export_latest_records(
        spark, table, None, f"{tmp_path}/list.json", filters
    )
    year_bounds, pushed_filters = get_scan_filters(plans[0], capsys)
    assert year_bounds == ["<= 2018"] and NORTH_PUSHED_FILTER in pushed_filters
    assert not set(exported_df.columns) & {"start_year", *SEARCH_KEYS.values()}


@pytest.mark.parametrize(
    "filters, limit, opened",
    [
        (LossFilter(), 20, {"2021"}),
        (LossFilter(end_date="2019-01-05"), 30, {"2018", "2019"}),
        (LossFilter(start_date="2020-01-01", year=2010), 1000, None),
    ],
)
def test_latest_export_scans_only_partitions_needed_for_limit(
    spark, table, tmp_path, filters, limit, opened
):
    filtered_df = read_table(spark, table).filter(filters.by_period())
    expected_ids = build.values(
        filtered_df.orderBy(*latest_first()).limit(limit), "record_id"
    )
    copy_path = shutil.copytree(table, tmp_path / "copy")
    for file in copy_path.glob("start_year=*/*.parquet"):
        if opened and file.parent.name.partition("=")[2] not in opened:
            file.write_bytes(b"corrupted on purpose for the test")
    output_path = f"{tmp_path}/list.json"
    exported_df = dashboard.export_latest_records(
        spark, str(copy_path), None, output_path, filters, limit
    )
    assert build.values(exported_df, "record_id") == expected_ids


def test_costliest_export_prunes_years_outside_date_range(
    spark, table, tmp_path, monkeypatch, capsys
):
    plans = capture_materialized_plans(dashboard, monkeypatch)
    filters = LossFilter(
        province="north", start_date="2017-05-01", end_date="2018-03-01"
    )
    dashboard.export_costliest_records(
        spark, table, None, f"{tmp_path}/list.json", filters
    )
    year_bounds, pushed_filters = get_scan_filters(plans[0], capsys)
    assert (
        year_bounds == ["<= 2018", ">= 2017"] and NORTH_PUSHED_FILTER in pushed_filters
    )


def test_start_year_filter_scans_single_partition(spark, table, tmp_path):
    copy_df = importing.replace_loss_table(read_table(spark, table), f"{tmp_path}/copy")
    expected_count = copy_df.filter(f"year({START_DATE}) = 2019").count()
    for file in (tmp_path / "copy").glob("start_year=*/*.parquet"):
        if file.parent.name != "start_year=2019":
            file.write_bytes(b"corrupted on purpose for the test")
    assert (
        copy_df.filter(LossFilter(year=2019).by_start(copy_df.columns)).count()
        == expected_count
        > 0
    )


def test_search_keys_track_source_columns_and_are_never_partially_populated(
    spark, table, tmp_path
):
    padded_df = spark.createDataFrame(build.records({"province": " north "}))
    importing.replace_loss_table(padded_df, f"{tmp_path}/padded")
    trimmed_df = upkeep.store_by_year(
        spark, f"{tmp_path}/padded", f"{tmp_path}/trimmed"
    )
    assert build.values(trimmed_df, "province_upper") == ["NORTH"]
    table_without_keys = build.append_parquet(build.records({}), tmp_path / "old")
    append_table(read_table(spark, table).drop("start_year"), table_without_keys)
    assert "province_upper" not in read_table(spark, table_without_keys).columns


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, tmp_path
):
    table = f"{tmp_path}/losses"
    fragmented_rows = [{"province": "b"}, {START_DATE: None}]
    initial_df = spark.createDataFrame(
        build.records(*fragmented_rows, {START_DATE: date(2015, 1, 1)})
    )
    stored_df = importing.replace_loss_table(initial_df, table)
    append_table(
        stored_df.filter("start_year IS DISTINCT FROM 2015").replace("b", "a"), table
    )
    rows_before = set(read_table(spark, table).collect())
    fingerprint_before = fingerprint(spark, f"{table}/start_year=2015")

    report = upkeep.compact_table(spark, table, spare_files=1)

    assert set(report.collect()) == {
        (None, 2, 2, True),
        (2015, 1, 1, False),
        (2021, 2, 2, True),
    }
    compacted_df = read_table(spark, table)
    assert (
        compacted_df.count(),
        set(compacted_df.collect()),
        len(compacted_df.inputFiles()),
    ) == (5, rows_before, 3)
    assert build.values(compacted_df.filter("start_year = 2021"), "province_upper") == [
        "A",
        "B",
    ]
    assert fingerprint(spark, f"{table}/start_year=2015") == fingerprint_before


def test_large_table_is_clustered_and_sorted_by_province_with_bloom_filters(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(distribution, "SMALL_WRITE_BYTES", 0)
    records_df = session.range(20_000).selectExpr(
        f"date'2020-01-01' AS {START_DATE}",
        "'p' || id % 40 AS province",
        "md5(string(id)) municipality",
    )
    importing.replace_loss_table(records_df, f"{tmp_path}/large")

    files = list(Path(tmp_path, "large").glob("*/*.parquet"))
    provinces_per_file = [
        pq.ParquetFile(file).read()["province_upper"].to_pylist() for file in files
    ]
    assert len(files) > 4 and all(
        provinces == sorted(provinces) for provinces in provinces_per_file
    )
    assert sum(len(set(provinces)) for provinces in provinces_per_file) == 40
    probe = f"parquet_bloom_probe('{files[0]}', 'municipality_upper', '8 NOWHERE')"
    assert duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe}").fetchall() == [
        (True,)
    ]

"""Test streaming jobs across multiple micro-batches, with a mid-batch failure and restart."""

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from fieldtoll.plans import importing, registry
from fieldtoll.plans.quarantine import release_quarantined_rows
from fieldtoll.schemas import (
    GRAND_TOTAL,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    LOSS_SHEET_COLUMNS,
    START_DATE,
)
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import read_table
from fieldtoll.streaming import loading, runtime, totals
from tests.support import build
from tests.support.compare import assert_tables_equal, run_named_sql
from tests.support.faults import stopping_after

ONE_FILE_PER_BATCH = runtime.TriggerConfig(files_per_batch=1)
EDGE_CASE_FIELDS = {
    GRAND_TOTAL: math.nan,
    "province": None,
    "psgc_code": "002",
    "volume_loss_mt": 0.0,
}
RECORD_BATCHES = [
    build.records(
        {}, {}, EDGE_CASE_FIELDS, {"municipality": "BRAY", START_DATE: date(2019, 1, 1)}
    ),
    build.records(
        {},
        {**EDGE_CASE_FIELDS, "volume_loss_mt": -0.0},
        {START_DATE: date(2010, 1, 3)},
        first_id=10,
    ),
    build.records(
        {"province": " north"}, {START_DATE: None, "psgc_code": "003"}, first_id=20
    ),
]
ALL_RECORDS = pa.concat_tables(RECORD_BATCHES)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source.parquet"


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/table"


def feed(source, batches, start_query, injected_failure):
    """Process the first batch, fail during the second, then restart to process it and the rest."""
    first_batch, second_batch, *remaining_batches = batches
    build.append_parquet(first_batch, source)
    start_query().awaitTermination()
    build.append_parquet(second_batch, source)
    with injected_failure:
        start_query().awaitTermination()
    for batch in remaining_batches:
        build.append_parquet(batch, source)
    start_query().awaitTermination()


def test_files_are_imported_exactly_once(spark, source, table):
    valid_file = ("a.csv", build.csv_text({}, {}))
    malformed_file = ("b.csv", '"open')
    batches = [
        build.packed_inbox(valid_file, malformed_file, first_id=first_id)
        for first_id in (30, 10, 20)
    ]

    def start_query():
        return loading.stream_import_records(
            spark, str(source), table, ONE_FILE_PER_BATCH
        )

    feed(source, batches, start_query, stopping_after(importing, "append_table"))
    start_query().awaitTermination()

    assert sorted(build.values(read_table(spark, table), "file_id")) == [
        10,
        10,
        20,
        20,
        30,
        30,
    ]
    ledger_entries = build.values(
        Ledger(spark, table).history(), "status", "rows_loaded"
    )
    assert sorted(ledger_entries) == [("loaded", 2)] * 3 + [("malformed", 0)] * 3


def test_streams_csv_files_from_directory(spark, tmp_path, table):
    for name in ("a.csv", "b é.csv"):
        inbox = build.deliver(tmp_path / "inbox", name, build.csv_text({}))
        loading.stream_import_records(spark, inbox, table).awaitTermination()
    assert read_table(spark, table).count() == 2
    assert importing.import_records(spark, inbox, table).processed == 0


def test_brackets_in_file_name_do_not_cause_duplicate_imports(spark, tmp_path, table):
    for name in ("plain.csv", "50% a+b.csv", "copy [1].csv"):
        inbox = build.deliver(tmp_path / "inbox", name, build.csv_text({}))
    loading.stream_import_records(spark, inbox, table).awaitTermination()
    assert read_table(spark, table).count() == 3


def test_failure_between_sink_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, source, table
):
    lookup_path = build.append_parquet(build.lookup(), tmp_path / "codes.parquet")
    quarantine_path = f"{tmp_path}/q"
    invalid_row = {"province": None}
    blank_row = dict.fromkeys(LOSS_SHEET_COLUMNS)
    batches = [
        build.raw_rows({}, blank_row),
        build.raw_rows({}, invalid_row, first_id=10),
        build.raw_rows(invalid_row, first_id=20),
    ]

    def start_query():
        return loading.stream_sanitize_reports(
            spark, str(source), lookup_path, table, quarantine_path
        )

    feed(source, batches, start_query, stopping_after(loading, "write_batch"))

    assert sorted(build.values(read_table(spark, table), "record_id")) == [1, 10]
    assert sorted(build.values(read_table(spark, quarantine_path), "row_no")) == [
        11,
        20,
    ]


def test_rows_quarantined_by_stream_can_be_released(spark, tmp_path, source, table):
    old_lookup_path = build.append_parquet(build.lookup(), tmp_path / "old.parquet")
    new_lookup_path = build.append_parquet(
        build.lookup(("North", "Bray", "002")), tmp_path / "new.parquet"
    )
    raw_path = build.append_parquet(
        build.raw_rows({"municipality": "Bray"}, {"province": None}), source
    )
    quarantine_path = f"{tmp_path}/quarantine"
    loading.stream_sanitize_reports(
        spark, raw_path, old_lookup_path, table, quarantine_path
    ).awaitTermination()

    result = release_quarantined_rows(
        spark, quarantine_path, new_lookup_path, f"{tmp_path}/released"
    )

    assert [row["psgc_code"] for row in build.read_csv_rows(result.inbox)] == ["002"]
    assert build.values(read_table(spark, quarantine_path), "row_no") == [2]


def test_processing_time_trigger_picks_up_new_files(spark, source, table):
    first_batch, *remaining_batches = RECORD_BATCHES
    trigger = runtime.TriggerConfig(every="1 second")
    query = totals.stream_weekly_losses(
        spark, build.append_parquet(first_batch, source), table, trigger
    )
    try:
        for batch in remaining_batches:
            query.processAllAvailable()
            build.append_parquet(batch, source)
        query.processAllAvailable()
    finally:
        query.stop()
    weekly_df = read_table(spark, table).drop("shard")
    assert_tables_equal(
        weekly_df.toArrow(), run_named_sql("weekly_losses", disasters=ALL_RECORDS)
    )


def test_older_workbook_does_not_overwrite_newer_one(spark, tmp_path, source):
    initial_registry = build.registry(("NORTH", "OLD", 1, 1.0), ("EAST", "OLD", 1, 1.0))
    table = build.append_parquet(initial_registry, tmp_path / "registry")
    batches = [
        build.packed_inbox(build.registry_file("North", (name, 1, 1)), first_id=file_id)
        for name, file_id in (("MIDDLE", 2), ("NEWEST", 3), ("OLDEST", 1))
    ]

    def start_query():
        return loading.stream_registry_refresh(spark, str(source), table)

    feed(source, batches, start_query, stopping_after(registry, "replace_partitions"))

    result_df = read_table(spark, table).orderBy("province")
    assert build.values(result_df, "municipality", "file_id") == [
        ("OLD", None),
        ("NEWEST", 3),
    ]


def test_deduplicates_across_restarts(spark, source, table):
    def start_query():
        return loading.stream_new_records(spark, str(source), table)

    feed(source, RECORD_BATCHES, start_query, stopping_after(loading, "write_batch"))

    deduplicated_df = read_table(spark, table).select(*RECORD_COLUMNS)
    assert_tables_equal(
        deduplicated_df.toArrow(),
        run_named_sql("distinct_records", disasters=ALL_RECORDS),
    )


def test_late_records_update_weekly_totals(spark, source, table):
    def start_query():
        return totals.stream_weekly_losses(spark, str(source), table)

    feed(source, RECORD_BATCHES, start_query, stopping_after(runtime, "upsert"))

    weekly_df = read_table(spark, table).drop("shard")
    assert_tables_equal(
        weekly_df.toArrow(), run_named_sql("weekly_losses", disasters=ALL_RECORDS)
    )


def test_totals_stream_fails_after_merge_and_rebuilds_on_restart(
    spark, tmp_path, table
):
    def write_inbox(file_id, *overrides):
        files = build.packed_inbox(
            ("a.csv", build.csv_text(*overrides)), first_id=file_id
        )
        return build.append_parquet(files, tmp_path / "inbox.parquet")

    def read_weekly_totals():
        return build.values(read_table(spark, table), "record_count", "total_loss_php")

    losses_path = f"{tmp_path}/losses"
    importing.import_records(
        spark, write_inbox(1, {GRAND_TOTAL: 5}, {"commodity": "CORN"}), losses_path
    )
    query = totals.stream_weekly_losses(
        spark, losses_path, table, runtime.TriggerConfig(every="1 second")
    )
    try:
        query.processAllAvailable()
        importing.merge_records(spark, write_inbox(2, {GRAND_TOTAL: 6}), losses_path)
        with pytest.raises(Exception, match="has been rewritten"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert read_weekly_totals() == [(2, 105)]

    totals.stream_weekly_losses(spark, losses_path, table).awaitTermination()
    assert read_weekly_totals() == [(2, 106)]


def test_psgc_code_with_multiple_geometries_counts_each_record_once(
    spark, tmp_path, source, table
):
    shapes = [
        ("001", build.square(0)),
        ("001", build.square(1)),
        ("002", build.square(2)),
    ]
    geojson = build.feature_collection(
        *[("N", "A", *shape) for shape in [*shapes, ("003", None)]]
    )
    boundaries_path = build.deliver(tmp_path / "boundaries", "map.geojson", geojson)

    def start_query():
        return totals.stream_boundary_totals(spark, str(source), boundaries_path, table)

    feed(source, RECORD_BATCHES, start_query, stopping_after(runtime, "upsert"))

    result_df = read_table(spark, table).drop("shard").orderBy("psgc_code")
    assert result_df.collect() == [("001", 600, 6), ("002", None, 2)]


def test_alerts_once_per_group_and_keeps_updating_total(spark, tmp_path, source, table):
    registry_rows = build.registry(
        ("North", "Alda", 450, 1.0), ("NORTH", "BRAY", 0, 1.0)
    )
    registry_path = build.append_parquet(registry_rows, tmp_path / "registry")
    alerts_path = f"{tmp_path}/alerts"

    def start_query():
        return totals.stream_farmer_alerts(
            spark, str(source), registry_path, table, alerts_path
        )

    feed(source, RECORD_BATCHES, start_query, stopping_after(totals, "append_table"))

    columns = ("municipality", "start_year", "farmers_affected")
    assert build.values(read_table(spark, alerts_path), *columns) == [
        ("ALDA", 2021, 90)
    ]
    assert build.values(read_table(spark, table), *columns) == [("ALDA", 2021, 120)]


@pytest.mark.parametrize("stop", ["write_batch", "replace_table"])
def test_error_files_are_counted_once_without_rewriting_earlier_batches(
    spark, source, table, stop
):
    def build_batch(first_id, *reasons):
        text = build.csv_text(
            *[{"error_reason": r} for r in reasons], columns=REJECT_COLUMNS
        )
        return build.packed_inbox(
            ("errors.csv", text), ("broken.csv", '"open'), first_id=first_id
        )

    def start_query():
        first_batch_files.extend(map(str, Path(table).glob("batch_id=0/*.parquet")))
        return totals.stream_quarantine_counts(
            spark, str(source), table, roll_up_every=2
        )

    first_batch_files = []
    batches = [
        build_batch(20, "a", "a", "b", "c"),
        build_batch(10, "a", ""),
        build_batch(30, "a"),
    ]
    feed(source, batches, start_query, stopping_after(totals, stop))

    assert first_batch_files and all(Path(file).exists() for file in first_batch_files)
    result_df = totals.read_reason_counts(spark, table).orderBy("error_reason")
    select_exprs = [
        "error_reason",
        "row_count",
        "file_count",
        "day(first_seen)",
        "day(last_seen)",
    ]
    assert result_df.selectExpr(*select_exprs).collect() == [
        ("Unknown", 1, 1, 11, 11),
        ("a", 4, 3, 11, 31),
        ("b", 1, 1, 21, 21),
        ("c", 1, 1, 21, 21),
    ]

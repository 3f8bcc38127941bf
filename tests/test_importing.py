import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from fieldtoll.core.storage import fingerprint
from fieldtoll.errors import MissingInputError
from fieldtoll.operators.filters import LossFilter
from fieldtoll.plans import dashboard, importing
from fieldtoll.plans.upkeep import store_for_merging
from fieldtoll.schemas import END, GRAND_TOTAL, RECORD_COLUMNS, START_DATE
from fieldtoll.sources import ledger
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.tables import append_table, read_table
from tests.support import build
from tests.support.faults import stopping_after

REQUIRED_COLUMNS = ["year", START_DATE, "province", "municipality", GRAND_TOTAL]


def make_totals_csv(*totals, columns=RECORD_COLUMNS):
    return build.csv_text(*[{GRAND_TOTAL: total} for total in totals], columns=columns)


def read_totals(spark, table):
    return sorted(build.values(read_table(spark, table), GRAND_TOTAL))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def table(tmp_path):
    return build.append_parquet(build.records({}, first_id=500), tmp_path / "losses")


def test_import_raises_on_missing_inbox_or_invalid_mode(spark, inbox, table):
    with pytest.raises(MissingInputError):
        importing.import_records(spark, str(inbox), table)
    with pytest.raises(ValueError, match="mode"):
        importing.import_records(
            spark, build.deliver(inbox, "a.csv", ""), table, "upsert"
        )


def test_precreated_directories_are_treated_as_empty(spark, inbox, tmp_path):
    table = tmp_path / "new"
    table.mkdir()
    inbox.mkdir()
    with pytest.raises(MissingInputError):
        read_table(spark, str(table))
    assert importing.import_records(spark, str(inbox), str(table)).processed == 0

    build.deliver(inbox / "archive", "old.csv", make_totals_csv(1))
    importing.import_records(
        spark, build.deliver(inbox, "a.csv", make_totals_csv(2)), str(table)
    )
    assert read_totals(spark, str(table)) == [2]


def test_files_load_once_and_failed_files_are_retried(spark, inbox, table, caplog):
    build.deliver(inbox, "good é.csv", make_totals_csv(1, 1), at=datetime(2022, 1, 1))
    build.deliver(inbox, "short.csv", make_totals_csv(2, columns=REQUIRED_COLUMNS[1:]))
    build.deliver(inbox, "zero.csv", "")
    build.deliver(inbox, "draft.csv.tmp", make_totals_csv(3))

    first_run = importing.import_records(spark, str(inbox), table)
    second_run = importing.import_records(spark, str(inbox), table)
    build.deliver(inbox, "good é.csv", make_totals_csv(4, 4), at=datetime(2022, 1, 2))
    third_run = importing.import_records(spark, str(inbox), table)

    run_metrics = [
        (run.processed, run.failed, run.rows_loaded)
        for run in (first_run, second_run, third_run)
    ]
    assert run_metrics == [(2, 1, 2), (0, 1, 0), (1, 1, 2)]
    assert "short.csv | missing_columns | year" in caplog.text
    assert first_run.files.count() == len(list(inbox.iterdir())) == 4
    assert read_totals(spark, table) == [1, 1, 4, 4, 100]
    record_ids = build.values(read_table(spark, table), "record_id")
    assert len(set(record_ids)) == 5 and min(record_ids) == 500


def test_import_accepts_fallback_date_format(spark, inbox, tmp_path):
    text = build.csv_text(
        *[{START_DATE: day} for day in ("7/5/2021", "2021-07-06", "2/30/2021", "7/5")]
    )
    table = f"{tmp_path}/new"
    importing.import_records(
        spark, build.deliver(inbox, "a.csv", text), table, "append", "M/d/y"
    )
    start_dates = build.values(read_table(spark, table).orderBy("row_no"), START_DATE)
    assert start_dates == [date(2021, 7, 5), date(2021, 7, 6), None, None]


def test_new_files_are_selected_by_join_above_listing_limit(
    spark, inbox, table, monkeypatch
):
    importing.import_records(
        spark, build.deliver(inbox, "a.csv", make_totals_csv(1)), table
    )
    files_df = read_inbox(spark, build.deliver(inbox, "b.csv", make_totals_csv(2)))
    monkeypatch.setattr(ledger, "MAX_LISTED_FILES", 0)
    assert build.values(
        ledger.Ledger(spark, table).unconsumed(files_df), "file_name"
    ) == ["b.csv"]


def test_import_recovers_from_partial_write(spark, inbox, table, monkeypatch):
    def append_partial(df, path, **options):
        append_table(df.filter("row_no = 2"), path, **options)

    build.deliver(inbox, "a.csv", make_totals_csv(1, 2, 3))
    with monkeypatch.context() as patch:
        patch.setattr(importing, "append_table", append_partial)
        with stopping_after(importing, "append_table"):
            importing.import_records(spark, str(inbox), table)
    assert read_totals(spark, table) == [2, 100]

    importing.import_records(
        spark, build.deliver(inbox, "b.csv", make_totals_csv(4, 5)), table
    )

    assert read_totals(spark, table) == [1, 2, 3, 4, 5, 100]


def test_overwrite_requires_valid_file_and_adopts_its_schema(spark, inbox, table):
    build.deliver(inbox, "broken.csv", 'year\n"open', at=datetime(2022, 1, 1))
    importing.import_records(spark, str(inbox), table, "overwrite")
    assert read_totals(spark, table) == [100]

    file_columns = [*REQUIRED_COLUMNS, "office"]
    build.deliver(
        inbox,
        "z.csv",
        make_totals_csv(1, columns=file_columns),
        at=datetime(2022, 1, 2),
    )
    build.deliver(inbox, "a.csv", make_totals_csv(2), at=datetime(2022, 1, 3))
    build.deliver(
        inbox,
        "m.csv",
        make_totals_csv(3, columns=file_columns[::-1]),
        at=datetime(2022, 1, 4),
    )
    with stopping_after(importing, "replace_table"):
        importing.import_records(spark, str(inbox), table, "overwrite")
    report = importing.import_records(spark, str(inbox), table, "overwrite")

    assert report.files_by_status == {"loaded": 2, "malformed": 1, "schema_mismatch": 1}
    assert read_totals(spark, table) == [1, 3]
    derived_columns = ["start_year", "province_upper", "municipality_upper"]
    assert read_table(spark, table).columns[4:] == [*file_columns, *derived_columns]

    rerun_report = importing.import_records(spark, str(inbox), table, "overwrite")
    assert (rerun_report.failed, read_totals(spark, table)) == (2, [1, 3])


def test_schema_mismatch_fails_append_but_allows_overwrite(spark, inbox, table):
    build.deliver(inbox, "a.csv", make_totals_csv(1, columns=REQUIRED_COLUMNS))
    assert importing.import_records(spark, str(inbox), table).failed == 1
    importing.import_records(spark, str(inbox), table, "overwrite")
    assert read_totals(spark, table) == [1]


def test_lenient_import_fills_defaults_and_evolves_schema(spark, inbox, table):
    text = f"{START_DATE},{END},province,commodity,{GRAND_TOTAL},year,Ref. `no`\nsoon,,,,n/a,12.5,7\n"
    importing.import_records_lenient(spark, build.deliver(inbox, "A.CSV", text), table)

    existing_row, new_row = (
        read_table(spark, table).orderBy("record_id").toArrow().to_pylist()
    )
    assert existing_row.items() >= {**build.DEFAULT_RECORD, "Ref. `no`": None}.items()
    expected = {
        "province": "UNKNOWN",
        "municipality": "UNKNOWN",
        "commodity": "Unknown",
    }
    expected.update({GRAND_TOTAL: 0, "year": 12, "Ref. `no`": "7"})
    assert new_row.items() >= {**dict.fromkeys(RECORD_COLUMNS), **expected}.items()


def test_lenient_import_accepts_arbitrary_column_names(spark, inbox, table):
    extra_fields = {
        name: name for name in ("${spark.app.name}", "a, 'b'\n", "*", "fields", "piece")
    }
    text = build.csv_text(extra_fields, columns=[START_DATE, END, *extra_fields])
    importing.import_records_lenient(spark, build.deliver(inbox, "a.csv", text), table)
    _, new_row = read_table(spark, table).orderBy("record_id").toArrow().to_pylist()
    assert new_row.items() >= extra_fields.items()


@pytest.mark.parametrize("by_year", [False, True])
def test_merge_upserts_exactly_once_after_interruption(spark, tmp_path, by_year):
    other_year = {START_DATE: date(2015, 1, 1), GRAND_TOTAL: 4}
    existing_rows = [
        {GRAND_TOTAL: 1},
        {GRAND_TOTAL: 2, "commodity": " rice"},
        other_year,
    ]
    unnamed = {GRAND_TOTAL: 3, "disaster_name": None}
    table = build.append_parquet(
        build.records(*existing_rows, unnamed), tmp_path / "losses"
    )
    if by_year:
        store_for_merging(spark, table, table)
        fingerprint_before = fingerprint(spark, f"{table}/start_year=2015")
    newer_csv = build.csv_text(
        {GRAND_TOTAL: 6}, {GRAND_TOTAL: 7}, unnamed, unnamed, {START_DATE: None}
    )
    files = build.packed_inbox(("old.csv", make_totals_csv(5)), ("new.csv", newer_csv))
    inbox = build.append_parquet(files, tmp_path / "inbox.parquet")

    with stopping_after(
        importing, "replace_partitions" if by_year else "replace_table"
    ):
        importing.merge_records(spark, inbox, table)
    importing.merge_records(spark, inbox, table)

    merged_df = read_table(spark, table).orderBy(GRAND_TOTAL, "replaced_records")
    expected = [(3, None), (3, 0), (3, 0), (4, None), (7, 2), (100, 0)]
    assert build.values(merged_df, GRAND_TOTAL, "replaced_records") == expected
    if by_year:
        assert fingerprint(spark, f"{table}/start_year=2015") == fingerprint_before

    fingerprint_before = fingerprint(spark, f"{table}/start_year=2015")
    later_csv = build.csv_text({GRAND_TOTAL: 8}, {"commodity": "CORN"})
    build.append_parquet(
        build.packed_inbox(("later.csv", later_csv), first_id=3), Path(inbox)
    )
    report = importing.merge_records(spark, inbox, table)
    assert (report.kept, report.updated, report.inserted) == (5, 1, 1)
    assert fingerprint(spark, f"{table}/start_year=2015") == fingerprint_before


def test_imports_merge_and_exports_end_to_end(spark, tmp_path):
    table = f"{tmp_path}/losses"
    output_path = tmp_path / "list.json"
    early_record = {START_DATE: date(2015, 1, 1), GRAND_TOTAL: 1, "Ref. no": "7"}
    wide_csv = build.csv_text(early_record, columns=[*RECORD_COLUMNS, "Ref. no"])
    importing.import_records_lenient(
        spark, build.deliver(tmp_path / "a", "a.csv", wide_csv), table
    )
    fingerprint_before = fingerprint(spark, f"{table}/start_year=2015")
    importing.import_records(
        spark, build.deliver(tmp_path / "b", "b.csv", make_totals_csv(2)), table
    )
    revision_inbox = build.deliver(tmp_path / "c", "c.csv", make_totals_csv(3))
    merge_report = importing.merge_records(spark, revision_inbox, table)

    assert (merge_report.kept, merge_report.updated, merge_report.inserted) == (1, 1, 0)
    assert fingerprint(spark, f"{table}/start_year=2015") == fingerprint_before
    assert not list(tmp_path.glob("_losses.*.old"))
    for export in (dashboard.export_latest_records, dashboard.export_costliest_records):
        export(spark, table, None, str(output_path), LossFilter())
        exported_rows = [
            (row[GRAND_TOTAL], row["Ref. no"])
            for row in json.loads(output_path.read_text())
        ]
        assert exported_rows == [(3, None), (1, "7")]


def test_file_with_over_1000_columns_loads_alongside_other_files(spark, inbox, table):
    extra_fields = {f"extra {i}": i for i in range(1000)}
    build.deliver(
        inbox,
        "wide.csv",
        build.csv_text(extra_fields, columns=[START_DATE, END, *extra_fields]),
    )
    build.deliver(inbox, "usual.csv", make_totals_csv(5))
    assert importing.import_records_lenient(spark, str(inbox), table).loaded == 2
    stored_rows = build.values(read_table(spark, table), GRAND_TOTAL, "extra 999")
    assert set(stored_rows) == {(100, None), (5, None), (None, "999")}


@pytest.mark.parametrize("mode", importing.MODES)
def test_import_reads_each_file_once(spark, table, mode):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda content: read_count.add(1) or content, "binary"
    ).asNondeterministic()
    files_df = spark.createDataFrame(
        build.packed_inbox(("a.csv", make_totals_csv(1)), ("b.csv", '"open'))
    )
    report = importing.import_files(
        files_df.withColumn("content", counting_udf("content")), table, mode
    )
    assert (report.loaded, report.failed, read_count.value) == (1, 1, 2)


def test_ledger_compaction_preserves_file_history(spark, inbox, table, monkeypatch):
    monkeypatch.setattr(ledger, "RUNS_PER_ROLL_UP", 2)
    for i in range(4):
        build.deliver(inbox, f"{i}.csv", make_totals_csv(i))
        assert importing.import_records(spark, str(inbox), table).processed == 1
    assert len(list(Path(f"{table}_ledger/finished").iterdir())) == 2
    assert ledger.Ledger(spark, table).history().count() == 4

from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtoll.core import reporting
from fieldtoll.errors import LayoutError
from fieldtoll.operators.registry import RegistryLayout
from fieldtoll.plans.registry import load_registry
from fieldtoll.plans.sanitizing import (
    DEFAULT_WORKBOOK_LAYOUT,
    WorkbookLayout,
    check_workbook_layouts,
    read_loss_workbooks,
    sanitize_workbooks,
)
from fieldtoll.queries import loading, streams
from fieldtoll.schemas import GRAND_TOTAL, REGISTRY_COLUMNS
from fieldtoll.sources.tables import read_table
from fieldtoll.sources.workbooks import SheetSpec, scan_workbooks, stream_workbooks
from tests.support import build, plain_xlsx
from tests.support.compare import assert_tables_equal, run_named_sql

SHEET = SheetSpec(["day", "note"], {"When": "day", "What": "note"}, "Data", 1, "day")


def scan_workbook_contents(spark, *contents):
    inbox = build.packed_inbox(*[("made-up.xlsx", content) for content in contents])
    sheets_df = scan_workbooks(spark.createDataFrame(inbox), SHEET)
    return sheets_df.orderBy("file_id").collect()


@pytest.fixture(scope="module")
def many_workbooks(datasets):
    return str(datasets / "sf0.1")


def test_reads_each_cell_type_as_text(spark):
    expected_by_cell_xml = {
        '<c t="s"><v>0</v></c>': " rich & plain ",
        '<c t="s"><v>1</v></c>': "a\rb_x000D_",
        "<c><f>1+1</f><v>2.50</v></c>": "2.50",
        '<c t="str"><f>A1</f><v>computed</v></c>': "computed",
        '<c t="b"><v>1</v></c>': "TRUE",
        '<c t="e"><v>#DIV/0!</v></c>': "#DIV/0!",
        '<c s="1"><v>44000</v></c>': "44000",
        '<c s="1"/>': None,
    }
    shared_strings = [
        "<r><t> rich </t></r><r><rPr><b/></rPr><t>&amp; plain </t></r><rPh><t>hint</t></rPh>",
        "<t>a_x000D_b_x005F_x000D_</t>",
    ]
    rows = [["When", "\xa0What "], *[["x", cell] for cell in expected_by_cell_xml]]
    (sheet,) = scan_workbook_contents(
        spark, build.workbook({"Data": rows}, shared_strings)
    )
    assert [row.note for row in sheet.sheet_rows] == list(expected_by_cell_xml.values())


def test_parses_native_dates_in_1900_and_1904_date_systems(spark):
    iso_date_cell = '<c t="d"><v>2021-07-05T10:00:00</v></c>'
    rows = [
        ["When"],
        [date(2021, 7, 5)],
        [iso_date_cell],
        [44382],
        ['<c s="1"><v>1e99</v></c>'],
    ]
    workbooks = [
        build.workbook({"Data": rows}, from_1904=use_1904) for use_1904 in (False, True)
    ]
    for sheet in scan_workbook_contents(spark, *workbooks):
        assert sheet.absent == ["note"]
        assert [(row.native_date, row.day) for row in sheet.sheet_rows] == [
            (date(2021, 7, 5), None),
            (date(2021, 7, 5), None),
            (None, "44382"),
            (None, "1e99"),
        ]


def test_preserves_row_numbers_and_skips_rows_without_values_in_named_columns(spark):
    rows = [
        ["What", None, "Extra", "What"],
        [],
        [None, "stray"],
        [None, None, 1],
        ["a", 0, 0, "b"],
    ]
    (sheet,) = scan_workbook_contents(spark, build.workbook({"Data": rows}))
    assert [(row.source_row_number, row.note) for row in sheet.sheet_rows] == [
        (4, None),
        (5, "a"),
    ]


def test_scan_isolates_errors_per_workbook(spark):
    # Synthetic files, deliberately corrupted for this test.
    valid_workbook = build.workbook({"Data": [["What"], ["a"]]})
    sheets = scan_workbook_contents(
        spark,
        valid_workbook[: len(valid_workbook) // 2],
        b"",
        build.workbook({"Data": [["What"], ["a"], ["<c><broken>"]]}),
        build.workbook({"Data": [["What"], ['<c t="s"><v>9</v></c>']]}),
        build.workbook({"Other": [["What"], ["a"]]}),
        build.workbook({"Data": [["What"]]}),
        valid_workbook,
    )
    assert [sheet.problem for sheet in sheets] == ["unreadable"] * 4 + [
        "no_sheet",
        "empty",
        None,
    ]
    assert [len(sheet.sheet_rows or []) for sheet in sheets] == [0] * 6 + [1]


def test_logs_every_unreadable_workbook_and_excludes_its_rows(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(reporting, "LINES_PER_MESSAGE", 50)
    # Synthetic files, deliberately corrupted for this test.
    partially_corrupt_workbook = build.loss_workbook(
        *[{}] * 3000, {"province": "<c><broken>"}
    )
    files = [
        ("halfway.xlsx", partially_corrupt_workbook),
        ("good.xlsx", build.loss_workbook({})),
    ]
    files += [(f"bad {i}.xlsx", b"no workbook") for i in range(60)]
    inbox = build.append_parquet(build.packed_inbox(*files), tmp_path / "inbox.parquet")

    streamed_df = stream_workbooks(
        read_table(spark, inbox).filter("file_id = 1"), DEFAULT_WORKBOOK_LAYOUT.sheet()
    )
    assert streamed_df.count() > 2900
    assert build.values(read_loss_workbooks(spark, inbox), "file_id") == [2]
    assert [name for name, _ in files if f"{name} | unreadable" not in caplog.text] == [
        "good.xlsx"
    ]


def test_validates_and_sanitizes_workbooks_with_custom_layout(spark, tmp_path):
    columns = [
        "year_original",
        "date_range_str",
        "province",
        "municipality",
        GRAND_TOTAL,
    ]
    headers = ["Yr", "When", "Prov", "Town", "Loss"]
    row = [build.DEFAULT_RAW_ROW[name] for name in columns]
    layout = WorkbookLayout(
        "Data", 1, {**dict(zip(headers, columns)), " City ": "municipality"}
    )
    sheets = [
        [headers, row, row],
        [["Yr", "When", "Prov\xa0", "City", "Loss", "b", "B", "b ", " "], row],
        [headers[:2], row],
        [headers[1:], [None] * 5 + ["stray"]],
    ]
    workbooks = [
        *(build.workbook({"Data": rows}) for rows in sheets),
        build.loss_workbook({}),
        b"",
    ]
    files = build.packed_inbox(*[("a.xlsx", workbook) for workbook in workbooks])
    inbox = build.append_parquet(files, tmp_path / "in.parquet")

    findings_df = check_workbook_layouts(spark, inbox, f"{tmp_path}/findings", layout)
    assert [row[2:] for row in findings_df.orderBy("file_id").collect()] == [
        ("ok", [], [], 2),
        ("ok", [], ["B", "b"], 1),
        ("incomplete", [GRAND_TOTAL, "municipality", "province"], [], 1),
        ("empty", ["year_original"], [], 0),
        ("no_sheet", None, None, 0),
        ("unreadable", None, None, 0),
    ]
    report = sanitize_workbooks(spark, inbox, None, f"{tmp_path}/out", layout)
    assert (report.clean_rows, report.rejected_rows) == (3, 1)
    with pytest.raises(LayoutError, match="town"):
        read_loss_workbooks(spark, inbox, WorkbookLayout(headers={"Town": "town"}))


def test_registry_headers_and_patterns_are_configurable(spark, tmp_path):
    headers = {"Place": "place_name", "Farmers": "farmer_count", "Area": "rice_area"}
    workbook = build.workbook(
        {"Any": [list(headers), ["* Alda", 5, 2.5], ["VILLAGE", 1, 1]]}
    )
    inbox = build.deliver(tmp_path / "in", "farmers-north.xlsx", workbook)
    table_path = f"{tmp_path}/table"
    load_registry(
        spark, inbox, table_path, layout=RegistryLayout(headers, r"-(\w+)", r"\A\*")
    )
    stored_rows = build.values(read_table(spark, table_path), *REGISTRY_COLUMNS)
    assert stored_rows == [("NORTH", "* Alda", 5, 2.5)]


def test_registry_load_modes_match_reference_implementation(spark, many_workbooks):
    tables = dict(
        read_parquet_tables(many_workbooks),
        registry_sheets=plain_xlsx.registry_sheets(many_workbooks),
    )
    expected_reset = run_named_sql("edition_rows", **tables).select(REGISTRY_COLUMNS)
    expected_append = pa.concat_tables([tables["farmer_registry"], expected_reset])
    expected_refresh = run_named_sql("registry_with_newest_sheets", **tables)
    assert_tables_equal(
        loading.reset_registry(spark, many_workbooks).toArrow(), expected_reset
    )
    assert_tables_equal(
        loading.load_registry(spark, many_workbooks).toArrow(), expected_append
    )
    streamed_df = streams.stream_registry_refresh(spark, many_workbooks).drop("file_id")
    assert_tables_equal(streamed_df.toArrow(), expected_refresh)


def test_registry_file_report_matches_reference_implementation(spark, many_workbooks):
    sheets = plain_xlsx.registry_sheets(many_workbooks)
    sheets_by_file_id = {sheet["file_id"]: sheet for sheet in sheets.to_pylist()}
    row_counts = Counter(
        run_named_sql("edition_rows", registry_sheets=sheets)["file_id"].to_pylist()
    )
    for file_report in loading.registry_file_report(spark, many_workbooks).collect():
        sheet = sheets_by_file_id.get(file_report.file_id, {})
        status_conditions = {
            "unreadable": not sheet,
            "empty": not sheet.get("sheet_rows"),
            "no_province": file_report.province is None,
            "missing_columns": not sheet.get("complete"),
            "no_municipalities": not row_counts[file_report.file_id],
            "loaded": True,
        }
        assert file_report.status == next(
            status for status, matches in status_conditions.items() if matches
        )
        assert file_report.rows_loaded == row_counts[file_report.file_id]


def read_parquet_tables(data_dir):
    table_names = ("code_lookup", "place_aliases", "farmer_registry")
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names}

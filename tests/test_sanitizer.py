from datetime import date

import pytest

from fieldtoll.operators.places import resolve_current_municipalities
from fieldtoll.plans.importing import import_records
from fieldtoll.plans.quarantine import load_quarantine
from fieldtoll.plans.sanitizing import sanitize_table, sanitize_workbooks
from fieldtoll.schemas import (
    AREA_COLUMNS,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    LOSS_SHEET_COLUMNS,
)
from fieldtoll.sources.lookups import read_code_lookup_if_usable
from fieldtoll.sources.tables import read_table
from tests.support import build


def build_area_fields(*values):
    return dict(zip(AREA_COLUMNS, values))


VALIDATION_CASES = [
    ({}, ""),
    ({"losses_php_grand_total": "-5"}, ""),
    (build_area_fields("1", "2", "3.005"), ""),
    (build_area_fields("0", "-", "9"), ""),
    (build_area_fields("1", "2", "0"), ""),
    (
        {"province": " nan", "losses_php_grand_total": "-"},
        "Missing essential field (province).; Missing or zero Grand Total for PHP loss.",
    ),
    ({"municipality": "\xa0"}, "Missing essential field (municipality)."),
    (
        {"year_original": " CY 21%"},
        "Original Year column is not a valid number: ' CY 21%'",
    ),
    (
        {"year_original": None, "date_range_str": None},
        "Original Year column is not a valid number: 'nan'; Unparseable date: 'nan'",
    ),
    (
        {"date_range_str": "July-9 "},
        "Unparseable date: 'July-9 ' (Ambiguous range (Month to Day))",
    ),
    (
        {"date_range_str": None, "native_date": date(2010, 1, 2)},
        "Unparseable date: '2010-01-02 00:00:00' "
        "(Year in Excel date (2010) differs significantly from Year column (2021).)",
    ),
    (
        {"municipality": "Nowhere"},
        "PSGC code not found for province/municipality: 'NORTH' / 'NOWHERE'.",
    ),
    (
        {"date_range_str": "July 20-10, 2021"},
        "Date range invalid: Start date (2021-07-20) is after end date (2021-07-10).",
    ),
    (
        build_area_fields("1.5", "2", "20,000,000"),
        "Area inconsistency: Partial(1.5) + Totally(2.0) != Total(20000000.0).",
    ),
]


def test_resolves_long_alias_chains_and_detects_cycles(spark):
    chain = [(f"N{step}", f"N{step + 1}") for step in range(70)]
    cycle = [("A", "B"), ("B", "C"), ("C", "A"), ("Feeder", "A")]
    aliases = build.alias_table(
        *chain, *cycle, ("Same", "Other"), ("same", "SAME"), ("Near", "Same")
    )
    names = ["n0", "N69", "N70", "B", "Feeder", "Same", "Near", None]
    rows = build.raw_rows(*[{"municipality": name} for name in names])
    resolved_df = resolve_current_municipalities(
        *map(spark.createDataFrame, (rows, aliases))
    )
    assert build.values(
        resolved_df.orderBy("row_id"), "current_name", "hops", "circular"
    ) == [
        ("N70", 70, False),
        ("N70", 1, False),
        (None, None, True),
        (None, None, True),
        ("SAME", 1, False),
    ]


@pytest.mark.parametrize(
    "content", [None, "", "province_name,psgc_code\nNorth,001\n", '"open']
)
def test_missing_or_invalid_lookup_logs_warning(spark, tmp_path, caplog, content):
    if content is not None:
        build.deliver(tmp_path, "codes.csv", content)
    assert read_code_lookup_if_usable(spark, f"{tmp_path}/codes.csv") is None
    assert "lookup is unusable" in caplog.text


def test_sanitized_workbook_outputs_are_loadable(spark, tmp_path, caplog):
    inbox = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    blank_row = dict.fromkeys(LOSS_SHEET_COLUMNS)
    columns_without_volume = [
        name for name in reversed(LOSS_SHEET_COLUMNS) if name != "volume_loss_mt"
    ]
    build.deliver(
        inbox,
        "a.xlsx",
        build.loss_workbook({}, blank_row, {"date_range_str": 'a "b"\nc'}),
    )
    build.deliver(
        inbox, "b é.xlsx", build.loss_workbook({}, cells=columns_without_volume)
    )
    build.deliver(inbox, "zero.xlsx", b"")
    build.deliver(inbox, "other.xlsx", build.workbook({"Sheet1": [["x"]]}))
    lookup_csv = (
        "psgc_code,province_name,municipality_name\n001,North,Alda\n002,NORTH,ALDA\n"
    )
    build.deliver(tmp_path, "codes.csv", lookup_csv.encode("utf-8-sig"))

    report = sanitize_workbooks(spark, str(inbox), f"{tmp_path}/codes.csv", output_dir)

    assert (report.loaded_rows, report.clean_rows, report.rejected_rows) == (3, 2, 1)
    assert (
        "zero.xlsx | unreadable" in caplog.text
        and "other.xlsx | no_sheet" in caplog.text
    )
    import_records(spark, f"{output_dir}/clean", f"{tmp_path}/losses")
    losses_df = read_table(spark, f"{tmp_path}/losses").orderBy("volume_loss_mt")
    assert losses_df.select(*RECORD_COLUMNS).toArrow().to_pylist() == [
        {**build.DEFAULT_RECORD, "volume_loss_mt": None},
        build.DEFAULT_RECORD,
    ]
    load_quarantine(spark, f"{output_dir}/rejects", f"{tmp_path}/quarantine")
    rejected_df = read_table(spark, f"{tmp_path}/quarantine")
    assert build.values(rejected_df, "source_row_number", "error_reason") == [
        (5, """Unparseable date: 'a "b"\nc' (Invalid start month name)""")
    ]


def test_rerun_overwrites_outputs_and_missing_lookup_skips_psgc_validation(
    spark, tmp_path
):
    table = build.append_parquet(
        build.raw_rows({"municipality": "Nowhere"}), tmp_path / "rows"
    )
    lookup_path = build.append_parquet(build.lookup(), tmp_path / "codes.parquet")
    assert sanitize_table(spark, table, lookup_path, str(tmp_path)).rejected_rows == 1

    assert (
        sanitize_table(spark, table, f"{tmp_path}/gone.csv", str(tmp_path)).clean_rows
        == 1
    )

    assert [row["psgc_code"] for row in build.read_csv_rows(tmp_path / "clean")] == [""]
    (rejects_file,) = (tmp_path / "rejects").glob("*.csv")
    assert rejects_file.read_bytes() == (",".join(REJECT_COLUMNS) + "\n").encode(
        "utf-8-sig"
    )

import re
from datetime import date

from fieldtoll.plans.importing import import_records
from fieldtoll.plans.quarantine import load_quarantine
from fieldtoll.plans.rescue import rescue_rejected_rows
from fieldtoll.schemas import GRAND_TOTAL, LOSS_SHEET_COLUMNS, START_DATE
from fieldtoll.sources.tables import read_table
from tests.support import build
from tests.support.compare import connect

MISSING_TOTAL_ERROR = "Missing or zero Grand Total for PHP loss."
PSGC_NOT_FOUND_ERROR = "PSGC code not found for province/municipality: 'NORTH' / '{}'."
# Each case is (raw row overrides, expected repairs, expected remaining error).
CASES = [
    ({"date_range_str": "Jul. 5-9, 2021"}, ["date"], ""),
    ({"date_range_str": "September 28-2, 2021"}, ["date"], ""),
    (
        {"date_range_str": "5/7/2021"},
        [],
        "Unparseable date: '5/7/2021' (Invalid start month name)",
    ),
    ({"year_original": "CY 2021"}, ["year"], ""),
    ({"municipality": "Oldest"}, ["alias"], ""),
    ({"municipality": "Brey"}, ["spelling"], ""),
    ({"municipality": "Alxa"}, [], PSGC_NOT_FOUND_ERROR.format("ALXA")),
    ({"municipality": "Codeles"}, [], PSGC_NOT_FOUND_ERROR.format("CODELES")),
    ({"municipality": "Circle"}, [], PSGC_NOT_FOUND_ERROR.format("ROUND")),
    ({"municipality": "Brey", GRAND_TOTAL: "-"}, ["spelling"], MISSING_TOTAL_ERROR),
    (
        {
            "year_original": "CY 2020",
            "date_range_str": "5 Jul",
            "municipality": "Oldest",
        },
        ["date", "year", "alias"],
        "",
    ),
]


def test_rejected_rows_are_repaired_logged_and_loadable(spark, tmp_path):
    municipalities = [
        ("Alda", "001"),
        ("Alba", "002"),
        ("Bray", "003"),
        ("Codeless", None),
    ]
    codes = build.lookup(*[("North", *municipality) for municipality in municipalities])
    lookup_path = build.append_parquet(codes, tmp_path / "codes.parquet")
    alias_pairs = [
        ("Oldest", "Older"),
        ("Older", "Alda"),
        ("Circle", "Round"),
        ("Round", "Circle"),
    ]
    aliases_path = build.append_parquet(
        build.alias_table(*alias_pairs), tmp_path / "aliases.parquet"
    )
    overrides = [*[case[0] for case in CASES], {}, dict.fromkeys(LOSS_SHEET_COLUMNS)]
    raw_path = build.append_parquet(build.raw_rows(*overrides), tmp_path / "raw")
    output_dir = tmp_path / "rescued"
    build.deliver(
        output_dir / "released", "from an earlier run.csv", build.csv_text({})
    )

    result = rescue_rejected_rows(
        spark, raw_path, lookup_path, str(output_dir), aliases_path
    )

    rows = build.values(
        result.rows.orderBy("row_id"), "changes.repair", "error_reason", "released"
    )
    assert rows == [(repairs, reason, not reason) for _, repairs, reason in CASES]
    assert result.repairs.filter("row_id = 11").drop("row_id").collect() == [
        ("date", "5 Jul", "2020-07-05/2020-07-05"),
        ("year", "CY 2020", "2020"),
        ("alias", "OLDER", "ALDA"),
    ]
    assert sorted(result.summary.collect()) == [
        ("alias", 2, 2, 200),
        ("date", 3, 3, 300),
        ("spelling", 2, 1, 100),
        ("year", 2, 2, 200),
    ]
    assert len(build.read_csv_rows(output_dir / "clean")) == 1
    assert (
        import_records(
            spark, f"{output_dir}/released", f"{tmp_path}/losses"
        ).rows_loaded
        == 6
    )
    earliest = read_table(spark, f"{tmp_path}/losses").orderBy(START_DATE).first()
    assert (earliest.year, earliest[START_DATE], earliest.psgc_code) == (
        2020,
        date(2020, 7, 5),
        "001",
    )
    assert (
        load_quarantine(
            spark, f"{output_dir}/rejects", f"{tmp_path}/q"
        ).load.rows_loaded
        == 5
    )

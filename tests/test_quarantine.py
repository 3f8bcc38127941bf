from fieldtoll.plans import quarantine
from fieldtoll.plans.importing import import_records
from fieldtoll.schemas import (
    QUARANTINE_REQUIRED_COLUMNS,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
)
from fieldtoll.sources.tables import read_table
from tests.support import build
from tests.support.faults import stopping_after

PSGC_NOT_FOUND_ERROR = (
    "PSGC code not found for province/municipality: 'NORTH' / 'ALDAH'."
)


def build_error_csv(*overrides, columns=REJECT_COLUMNS):
    return build.csv_text(*overrides, columns=columns)


def test_each_run_with_new_files_overwrites_quarantine_table(spark, tmp_path, caplog):
    inbox = tmp_path / "errors"
    table_path = f"{tmp_path}/quarantine"
    sparse_row = {
        "error_reason": "",
        "year": "1,999",
        "farmers_affected": "inf",
        "province": " n ",
    }
    build.deliver(
        inbox, "a.csv", build_error_csv(sparse_row, columns=QUARANTINE_REQUIRED_COLUMNS)
    )
    build.deliver(
        inbox, "b.csv", build_error_csv({"error_reason": "x"}, {"error_reason": "x"})
    )
    build.deliver(inbox, "c.csv", build_error_csv({}, columns=RECORD_COLUMNS))

    with stopping_after(quarantine, "replace_table"):
        quarantine.load_quarantine(spark, str(inbox), table_path)
    quarantine.load_quarantine(spark, str(inbox), table_path)
    noop_result = quarantine.load_quarantine(spark, str(inbox), table_path)

    assert dict(noop_result.reasons.collect()) == {"Unknown": 1, "x": 2}
    assert "c.csv | missing_columns | source_row_number,error_reason" in caplog.text
    row = read_table(spark, table_path).filter("error_reason = 'Unknown'").first()
    assert (row.year, row.farmers_affected, row.province) == (None, 0, " n ")
    assert (row.disaster_type_raw, row.sanitation_remarks) == (None, None)

    build.deliver(inbox, "d.csv", build_error_csv())
    assert quarantine.load_quarantine(spark, str(inbox), table_path).reasons.isEmpty()


def test_rows_are_released_once_and_can_be_imported(spark, tmp_path):
    misspelt_row = {
        "municipality": "ALDAH",
        "psgc_code": None,
        "error_reason": PSGC_NOT_FOUND_ERROR,
    }
    error_csv = build_error_csv(
        misspelt_row,
        {
            **misspelt_row,
            "error_reason": f"{PSGC_NOT_FOUND_ERROR}; Area inconsistency: Partial(1.0)",
        },
        {
            **misspelt_row,
            "error_reason": f"Unparseable date: 'x'; {PSGC_NOT_FOUND_ERROR}",
        },
        {**misspelt_row, "municipality": "STILL UNKNOWN"},
    )
    table_path = f"{tmp_path}/quarantine"
    quarantine.load_quarantine(
        spark, build.deliver(tmp_path / "errors", "a.csv", error_csv), table_path
    )
    lookup_path = build.append_parquet(build.lookup(), tmp_path / "codes.parquet")
    aliases_path = build.deliver(
        tmp_path / "aliases", "a.csv", "variant_name,canonical_name\nAldah,Alda"
    )

    def release():
        return quarantine.release_quarantined_rows(
            spark, table_path, lookup_path, f"{tmp_path}/out", aliases_path
        )

    with stopping_after(quarantine, "write_csv"):
        release()
    resumed_result = release()
    rerun_result = release()

    assert rerun_result.inbox is None
    assert len(list((tmp_path / "out").glob("*/inbox/*.csv"))) == 1
    assert sorted(build.values(read_table(spark, table_path), "row_no")) == [2, 3, 4]
    import_records(spark, resumed_result.inbox, f"{tmp_path}/losses")
    imported_df = read_table(spark, f"{tmp_path}/losses").select(*RECORD_COLUMNS)
    assert imported_df.toArrow().to_pylist() == [
        {**build.DEFAULT_RECORD, "volume_loss_mt": None}
    ]

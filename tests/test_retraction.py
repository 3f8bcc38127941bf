"""Test that stored rows are traceable to source files and that files can be safely retracted."""

from datetime import datetime

import pytest

from fieldtoll.core.storage import fingerprint
from fieldtoll.plans import importing, retraction
from fieldtoll.schemas import GRAND_TOTAL, RECORD_COLUMNS, START_DATE
from fieldtoll.sources import tables
from fieldtoll.sources.tables import (
    append_table,
    read_table,
    delete_rows,
    replace_table,
)
from tests.support import build
from tests.support.faults import stopping_after


def build_reports_csv(*amounts_and_years, **options):
    rows = [
        {GRAND_TOTAL: amount, START_DATE: year and f"{year}-03-01"}
        for amount, year in amounts_and_years
    ]
    return build.csv_text(*rows, **options)


def read_grand_totals(spark, table):
    return sorted(build.values(read_table(spark, table), GRAND_TOTAL))


def write_files_parquet(tmp_path, first_id, *csv_texts):
    files = build.packed_inbox(
        *[("a.csv", text) for text in csv_texts], first_id=first_id
    )
    return build.append_parquet(files, tmp_path / f"from-{first_id}.parquet")


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/losses"


def test_duplicate_files_are_retracted_and_not_reimported(spark, tmp_path, table):
    inbox = tmp_path / "inbox"
    reports = [(1, 2020), (1, 2020), (2, None)]
    build.deliver(inbox, "a.csv", build_reports_csv(*reports), at=datetime(2022, 1, 1))
    build.deliver(inbox, "longer.csv", build_reports_csv(*reports, (3, 2015)))
    importing.import_records(spark, str(inbox), table)
    build.deliver(inbox, "a.csv", build_reports_csv(*reports), at=datetime(2023, 1, 1))
    build.deliver(
        inbox,
        "reordered.csv",
        build_reports_csv(*reports, columns=RECORD_COLUMNS[::-1]),
    )
    duplicate_files_df = importing.import_records(spark, str(inbox), table).files
    version_before = tables.get_table_version(spark, table)
    other_partition = f"{table}/start_year=2015"
    fingerprint_before = fingerprint(spark, other_partition)

    retracted_df = retraction.retract_repeated_files(spark, table)

    assert set(retracted_df.collect()) == set(
        duplicate_files_df.select(*retracted_df.columns).collect()
    )
    assert importing.import_records(spark, str(inbox), table).processed == 0
    assert read_grand_totals(spark, table) == [1, 1, 1, 1, 2, 2, 3]
    assert read_grand_totals(spark, f"{table}_retracted") == [1, 1, 1, 1, 2, 2]
    assert (
        fingerprint(spark, other_partition) == fingerprint_before
        and tables.get_table_version(spark, table) != version_before
    )


def test_interrupted_retraction_recovers_and_audit_reports_all_discrepancies(
    spark, tmp_path, table, caplog
):
    csv_texts = (
        build_reports_csv((1, 2020)),
        build_reports_csv((2, 2020)),
        build_reports_csv((3, 2020), (3, 1999)),
    )
    importing.import_records(
        spark,
        write_files_parquet(tmp_path, 1, *csv_texts, build_reports_csv((4, 2019))),
        table,
    )
    with stopping_after(tables, "_overwrite_partitions"):
        retraction.retract_file(spark, table, 3)
    retraction.retract_file(spark, table, 2)
    assert (
        read_grand_totals(spark, table),
        read_grand_totals(spark, f"{table}_retracted"),
    ) == ([1, 4], [2, 3, 3])

    importing.merge_records(
        spark, write_files_parquet(tmp_path, 5, build_reports_csv((5, 2019))), table
    )
    for file_id, expected_error in {5: "was merged", 77: "never loaded"}.items():
        with pytest.raises(ValueError, match=expected_error):
            retraction.retract_file(spark, table, file_id)
    first_file_df = read_table(spark, table).filter("file_id = 1")
    append_table(first_file_df.union(first_file_df.replace(1, 9, "file_id")), table)

    audit_df = retraction.audit_imports(spark, table, f"{tmp_path}/audit")

    assert sorted(
        build.values(audit_df, "file_id", "rows_loaded", "rows_stored", "finding")
    ) == [
        (1, 1, 2, "doubled"),
        (2, 1, 0, "retracted"),
        (3, 2, 0, "retracted"),
        (4, 1, 0, "reduced"),
        (5, 1, 1, "complete"),
        (9, 0, 1, "unrecorded"),
    ]
    assert "does not account for (2)" in caplog.text


@pytest.mark.parametrize("partition_by, kind", [([], "parquet"), (["place"], "orc")])
def test_deletes_rows_from_partitioned_and_unpartitioned_tables(
    spark, table, partition_by, kind
):
    rows = [(1, "a/b: 5%"), (1, None), (1, ""), (2, ""), (None, "c d"), (1, "c d")]
    df = spark.createDataFrame(build.table({"key": "bigint", "place": "string"}, rows))
    replace_table(df.select("place", "key"), table, partition_by, table_format=kind)
    delete_rows(spark.sql("SELECT 1L AS key"), table)
    assert sorted(read_table(spark, table).collect()) == [("", 2), ("c d", None)]

import json
import math
from datetime import date, datetime
from pathlib import Path

import pytest

from fieldtoll.core.storage import fingerprint
from fieldtoll.errors import LayoutError, ReconciliationError
from fieldtoll.operators.filters import LossFilter
from fieldtoll.plans import dashboard, importing, migration
from fieldtoll.plans.registry import load_registry
from fieldtoll.schemas import GRAND_TOTAL, START_DATE
from fieldtoll.sources import tables
from fieldtoll.streaming.loading import stream_sanitize_reports
from fieldtoll.streaming.totals import stream_weekly_losses
from tests.support import build
from tests.support.faults import stopping_after

EDGE_CASE_RECORDS = build.records(
    {},
    {},
    {
        "province": "",
        "commodity": None,
        GRAND_TOTAL: math.nan,
        "volume_loss_mt": -math.inf,
    },
    {
        START_DATE: date(1, 1, 1),
        "loaded_at": datetime(2022, 3, 4, 5, 6, 7, 891011),
        "year": 2**62,
    },
    {"sanitation_remarks": ' "a",\r\n\\ ñ\x00', GRAND_TOTAL: 0.1 + 0.2},
)


def places(spark, *rows):
    return spark.createDataFrame(
        build.table({"farmers": "bigint", "province": "string"}, rows)
    )


def get_part_file_suffixes(folder):
    return {file.suffix for file in Path(folder).rglob("part-*")}


def write_record_inbox(folder, file_id):
    files = build.packed_inbox(
        ("a.csv", build.csv_text({GRAND_TOTAL: file_id})), first_id=file_id
    )
    return build.append_parquet(files, folder / "inbox.parquet")


@pytest.mark.parametrize(
    "kind, by_connector", [("orc", False), ("json", False), ("orc", True)]
)
def test_append_partition_overwrite_and_full_overwrite(
    spark, tmp_path, monkeypatch, kind, by_connector
):
    if by_connector:
        monkeypatch.setattr(tables, "FOLDER_FORMATS", ("parquet",))
    table = f"{tmp_path}/table"
    explicit_format = kind if by_connector else None

    def read_rows():
        return sorted(tables.read_table(spark, table, explicit_format).collect())

    tables.append_table(
        places(spark, (1, "A"), (2, "LA UNIÓN")), table, ["province"], kind
    )
    tables.append_table(
        places(spark, (3, "A"), (4, None)), table, table_format=explicit_format
    )
    tables.replace_partitions(
        places(spark, (5, "A")), table, "province", explicit_format
    )
    assert read_rows() == [(2, "LA UNIÓN"), (4, None), (5, "A")]
    with pytest.raises(ReconciliationError):
        tables.replace_table(
            places(spark, (6, "B")),
            table,
            expected_rows=2,
            table_format=explicit_format,
        )
    assert len(read_rows()) == 3
    tables.replace_table(places(spark, (7, "B")), table, table_format=explicit_format)
    assert read_rows() == [(7, "B")]
    assert (
        get_part_file_suffixes(table) == {f".{kind}"}
        and Path(table, "_layout").exists() != by_connector
    )


@pytest.mark.parametrize("kind", ["no_such_format", "csv"])
def test_unsupported_format_fails_before_writing(spark, tmp_path, kind):
    source = build.append_parquet(EDGE_CASE_RECORDS, tmp_path / "source")
    inbox = write_record_inbox(tmp_path, 1)
    with pytest.raises(ValueError, match=kind):
        importing.import_records(spark, inbox, f"{tmp_path}/new", table_format=kind)
    with pytest.raises(ValueError, match=kind):
        migration.migrate_table(spark, source, f"{tmp_path}/new", kind)
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "inbox.parquet",
        "source",
    ]


def test_jobs_support_externally_written_orc_tables(spark, tmp_path):
    table = f"{tmp_path}/losses"
    registry_path = f"{tmp_path}/registry"
    output_path = tmp_path / "out.json"
    spark.createDataFrame(build.records({})).write.orc(table)
    initial_registry = build.registry(("NORTH", "OLD", 1, 1.0), ("EAST", "OLD", 1, 1.0))
    spark.createDataFrame(initial_registry).write.partitionBy("province").orc(
        registry_path
    )
    workbooks = build.packed_inbox(build.registry_file("North", ("ALDA", 120, 1)))
    workbooks = build.append_parquet(workbooks, tmp_path / "books.parquet")

    importing.import_records(
        spark, write_record_inbox(tmp_path, 7), table, table_format="orc"
    )
    load_registry(
        spark, workbooks, registry_path, "dynamic_overwrite", table_format="orc"
    )

    dashboard.export_province_summary(
        spark, table, registry_path, str(output_path), "orc"
    )
    (summary,) = json.loads(output_path.read_text())
    assert (summary["total_losses_php"], summary["pct_farmers_affected"]) == (107, 50)
    dashboard.export_costliest_records(
        spark, table, registry_path, str(output_path), LossFilter(), 5, "orc"
    )
    assert [row[GRAND_TOTAL] for row in json.loads(output_path.read_text())] == [100, 7]
    assert (
        get_part_file_suffixes(table)
        == get_part_file_suffixes(registry_path)
        == {".orc"}
    )


def test_migration_preserves_schema_and_data_across_formats(spark, tmp_path):
    source = build.append_parquet(EDGE_CASE_RECORDS, tmp_path / "source")
    original_df = tables.read_table(spark, source)
    for table_format in ("orc", "json", "parquet"):
        migrated_df = migration.migrate_table(
            spark, source, f"{tmp_path}/{table_format}", table_format
        )
        assert migrated_df.dtypes == original_df.dtypes and get_part_file_suffixes(
            tmp_path / table_format
        ) == {f".{table_format}"}
        source = f"{tmp_path}/{table_format}"
    assert migrated_df.count() == 5 and migrated_df.exceptAll(original_df).isEmpty()


def test_imports_continue_after_migration_and_rerun_preserves_new_rows(spark, tmp_path):
    old_table, new_table, new_registry = (
        f"{tmp_path}/{name}" for name in ("old", "new", "new_registry")
    )
    old_registry = build.append_parquet(
        build.registry(("", "A", 1, 1.0), ("É", "B", 2, None)), tmp_path / "r"
    )
    importing.import_records(spark, write_record_inbox(tmp_path, 1), old_table)
    fingerprint_before = fingerprint(spark, old_table)

    def migrate():
        migration.migrate_tables(
            spark, old_table, old_registry, new_table, new_registry, "orc"
        )

    with stopping_after(migration, "replace_table"):
        migrate()
    migrate()
    importing.import_records(spark, write_record_inbox(tmp_path, 2), new_table)
    migrate()

    assert sorted(build.values(tables.read_table(spark, new_table), GRAND_TOTAL)) == [
        1,
        2,
    ]
    assert tables.partition_columns(spark, new_registry) == ["province"]
    assert fingerprint(
        spark, old_table
    ) == fingerprint_before and get_part_file_suffixes(new_table) == {".orc"}
    stream_weekly_losses(spark, new_table, f"{tmp_path}/weeks").awaitTermination()
    assert build.values(
        tables.read_table(spark, f"{tmp_path}/weeks"), "total_loss_php"
    ) == [3]
    with pytest.raises(LayoutError, match="stored as orc"):
        importing.import_records(
            spark, write_record_inbox(tmp_path, 3), new_table, table_format="parquet"
        )


def test_migration_rejects_lossy_copy_modified_source_and_invalid_target(
    spark, tmp_path, monkeypatch
):
    source = build.append_parquet(EDGE_CASE_RECORDS, tmp_path / "source")
    target = tmp_path / "target"
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        # Without the format options, JSON timestamps lose microsecond precision.
        patch.setattr(tables, "format_options", lambda *_: {})
        migration.migrate_table(spark, source, str(target), "json")
    assert not target.exists()
    migration.migrate_table(spark, source, str(target), "json")
    build.append_parquet(build.records({}), tmp_path / "source")
    with pytest.raises(ReconciliationError, match="as that is now"):
        migration.migrate_table(spark, source, str(target), "json")
    with pytest.raises(LayoutError, match="already holds"):
        migration.migrate_table(
            spark,
            source,
            build.append_parquet(EDGE_CASE_RECORDS, tmp_path / "other"),
            "orc",
        )
    with pytest.raises(ValueError, match="apart"):
        migration.migrate_table(spark, source, f"{source}/inside", "orc")


def test_profile_columns_counts_rows_nulls_and_distinct_values(spark):
    schema = {"name": "string", "amount": "double"}
    rows = [
        ("a", 0.0),
        ("A", -0.0),
        ("a ", math.nan),
        ("", math.nan),
        (None, None),
        ("a", 1.0),
    ]
    df = spark.createDataFrame(build.table(schema, rows))
    profile = sorted(migration.profile_columns(df, {**schema, "day": "date"}).collect())
    assert profile == [("amount", 6, 1, 3), ("day", 6, 6, 0), ("name", 6, 1, 4)]
    empty_profile = sorted(migration.profile_columns(df.limit(0), schema).collect())
    assert empty_profile == [("amount", 0, 0, 0), ("name", 0, 0, 0)]

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from fieldtoll.analytics import editions
from fieldtoll.plans import registry
from fieldtoll.schemas import REGISTRY_COLUMNS, REGISTRY_SHEET_HEADERS
from fieldtoll.sources.tables import read_table, replace_table
from tests.support import build
from tests.support.compare import assert_tables_equal, run_named_sql
from tests.support.faults import stopping_after

EXISTING_ROWS = [
    ("LA UNIÓN", "OLD", 1, 1.0),
    ("La Unión", "OLD", 2, 2.0),
    ("SOUTH", "OLD", 3, 3.0),
]
FIRST_BATCH_ROWS = [("LA UNIÓN", "ALDA", 5, 5.0)]
SECOND_BATCH_ROWS = [
    ("LA UNIÓN", "DUEÑAS", 2, 30.5),
    ("LA UNIÓN", "E. B. SAN-TO", 0, 0.0),
]


def read_registry_rows(spark, table):
    return sorted(build.values(read_table(spark, table), *REGISTRY_COLUMNS))


@pytest.fixture
def table(spark, tmp_path):
    path = f"{tmp_path}/registry"
    replace_table(
        spark.createDataFrame(build.registry(*EXISTING_ROWS)), path, ["province"]
    )
    return path


@pytest.fixture
def useless_files(tmp_path):
    inbox = tmp_path / "inbox"
    build.deliver(inbox, *build.registry_file("South", ("Village", 1, 1)))
    build.deliver(inbox, "RSBSA South Rice Farmers (2).xlsx", b"")
    build.deliver(
        inbox, "South farmers.xlsx", build.registry_file("South", ("A", 1, 1))[1]
    )
    return inbox


@pytest.mark.parametrize(
    ("mode", "write", "expected"),
    [
        (
            "append",
            "append_table",
            EXISTING_ROWS + FIRST_BATCH_ROWS + SECOND_BATCH_ROWS,
        ),
        ("overwrite", "replace_table", FIRST_BATCH_ROWS + SECOND_BATCH_ROWS),
        (
            "dynamic_overwrite",
            "replace_partitions",
            EXISTING_ROWS[1:] + SECOND_BATCH_ROWS,
        ),
    ],
)
def test_retry_after_interruption_is_idempotent_in_each_write_mode(
    spark, table, useless_files, mode, write, expected
):
    older_file = build.registry_file(" la unión ", ("ALDA", 5, 5))
    newer_file = build.registry_file(
        "La Unión",
        ("\xa0DUEÑAS ", 2.5, " 30.5"),
        ("Poblacion", 40, 20),
        ("E. B. SAN-TO", "1,200", "no data"),
        ("BALETE", None, 10),
        ("---", 1, 1),
        ("O'NEIL", 1, 1),
    )
    build.deliver(useless_files, *older_file, at=datetime(2022, 1, 1))
    inbox = build.deliver(useless_files, *newer_file, at=datetime(2022, 1, 2))

    with stopping_after(registry, write):
        registry.load_registry(spark, inbox, table, mode)
    report = registry.load_registry(spark, inbox, table, mode)

    assert (report.processed, report.failed) == (3, 2)
    assert read_registry_rows(spark, table) == sorted(expected)


def test_aliases_apply_only_when_provided(spark, tmp_path):
    inbox = build.deliver(
        tmp_path / "inbox", *build.registry_file("North", ("CADIZ", 5, 5))
    )
    aliases_path = build.append_parquet(
        build.alias_table(("Cadiz", "Alda")), tmp_path / "aliases.parquet"
    )
    registry.load_registry(spark, inbox, f"{tmp_path}/plain")
    registry.load_registry(spark, inbox, f"{tmp_path}/renamed", aliases=aliases_path)
    assert read_registry_rows(spark, f"{tmp_path}/plain") == [("NORTH", "CADIZ", 5, 5)]
    assert read_registry_rows(spark, f"{tmp_path}/renamed") == [("NORTH", "ALDA", 5, 5)]


def test_overwrite_without_valid_rows_preserves_existing_data(
    spark, table, useless_files
):
    registry.load_registry(spark, str(useless_files), table, "overwrite")
    assert read_registry_rows(spark, table) == EXISTING_ROWS


def test_edition_reports_match_sql_with_clustered_arrival_dates(spark):
    rng = random.Random(3)
    names = ["ALDA", "BRAY ", "Village", "Grand Total", None]
    counts = ["1", "2", "1,200", None]

    def random_sheet(file_id):
        cells = [
            (rng.choice(names), rng.choice(counts), "1")
            for _ in range(rng.randint(0, 6))
        ]
        return {
            "file_id": file_id,
            "file_name": f"RSBSA {rng.choice(['North', 'south'])} Rice Farmers.xlsx",
            "arrived_at": datetime(2021, 2, 1)
            + timedelta(hours=rng.randint(0, 7) ** 4),
            "sheet_rows": [dict(zip(REGISTRY_SHEET_HEADERS, row)) for row in cells],
        }

    sheets = pa.Table.from_pylist([random_sheet(file_id) for file_id in range(80)])
    periods = [build.event_period(day, day) for day in range(200)]
    records = build.records(*periods, {"event_date_start": None}, {"province": "East"})
    input_tables = {"registry_sheets": sheets, "disasters": records}
    sheets = spark.createDataFrame(sheets)
    records = spark.createDataFrame(records)
    for name, result_df in {
        "subtotal_checks": editions.check_subtotals(sheets),
        "edition_changes": editions.edition_changes(sheets),
        "shares_as_of": editions.share_affected_as_of(records, sheets),
    }.items():
        assert_tables_equal(result_df.toArrow(), run_named_sql(name, **input_tables))

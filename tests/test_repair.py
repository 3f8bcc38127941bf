import pyarrow as pa
import pytest

from fieldtoll.core import distribution
from fieldtoll.core.storage import fingerprint
from fieldtoll.errors import ReconciliationError
from fieldtoll.plans import repair
from fieldtoll.queries.sql import render_sql
from fieldtoll.queries.upkeep import repair_loss_table
from fieldtoll.schemas import GRAND_TOTAL
from fieldtoll.sources.tables import replace_table
from tests.support import build
from tests.support.compare import assert_tables_equal, connect
from tests.support.faults import stopping_after
from tests.support.usage import usage_of

RECORDS = build.records(
    {"psgc_code": "1.0"},
    {"psgc_code": None},
    {GRAND_TOTAL: -5.0},
    {"municipality": "BRAY", "psgc_code": " "},
    {"municipality": "NOWHERE", "psgc_code": None},
)


@pytest.fixture
def run(spark, tmp_path):
    places = [
        ("North", "Alda", "001", build.square(0)),
        ("North", "Bray", "002", build.square(1)),
    ]
    boundaries_path = build.deliver(
        tmp_path / "map", "a.geojson", build.feature_collection(*places)
    )
    codes = build.lookup(("North", "Alda", "001"), ("North", "Bray", "outdated"))
    lookup_path = build.append_parquet(codes, tmp_path / "codes.parquet")
    return lambda table_path, output_path: repair.repair_loss_table(
        spark, table_path, boundaries_path, lookup_path, output_path
    )


def test_repair_routes_each_record_to_one_table_and_is_idempotent(spark, tmp_path, run):
    table_path = build.append_parquet(RECORDS, tmp_path / "losses")
    output_path = f"{tmp_path}/repaired"
    source_fingerprint = fingerprint(spark, table_path)
    with stopping_after(repair, "replace_table"):
        run(table_path, output_path)
    result = run(table_path, output_path)

    first, second, _, fourth, _ = RECORDS.to_pylist()
    expected_valid = [{**second, "psgc_code": "001"}, {**fourth, "psgc_code": "002"}]
    expected_archived = {**first, "psgc_code": "001", "current_record_id": 2}
    assert result.kept.orderBy("record_id").toArrow().to_pylist() == expected_valid
    assert result.archive.toArrow().to_pylist() == [expected_archived]
    violations = build.values(result.quarantine, "record_id", "broken_rules")
    assert sorted(violations) == [(3, ["negative"]), (5, ["code"])]
    expected_changes = [(1, "1.0", "001"), (2, None, "001"), (4, " ", "002")]
    assert sorted(result.code_changes.collect()) == expected_changes
    assert fingerprint(spark, table_path) == source_fingerprint

    rerun_result = run(f"{output_path}/kept", f"{tmp_path}/again")
    assert (
        rerun_result.kept.orderBy("record_id").toArrow().to_pylist() == expected_valid
    )
    with pytest.raises(ValueError, match="must not hold"):
        run(f"{output_path}/kept", output_path)


def test_nothing_is_published_if_a_record_is_dropped(tmp_path, run, monkeypatch):
    def drop_record_on_write(df, *args):
        return replace_table(df.filter("record_id != 3"), *args)

    monkeypatch.setattr(repair, "replace_table", drop_record_on_write)
    with pytest.raises(ReconciliationError, match="Read 5 records"):
        run(build.append_parquet(RECORDS, tmp_path / "losses"), f"{tmp_path}/repaired")
    assert not (tmp_path / "repaired").exists()


def test_repair_scans_records_fewer_than_ten_times(spark, tmp_path, run, monkeypatch):
    # Force lookups to be materialized instead of recomputed, as they are at production scale.
    monkeypatch.setattr(distribution, "RECOMPUTED_BYTES", 0)
    valid_records = build.records(
        *[{"disaster_name": f"STORM {n}"} for n in range(2000)], first_id=6
    )
    table_path = build.append_parquet(
        pa.concat_tables([RECORDS, valid_records]), tmp_path / "losses"
    )
    with usage_of(spark) as usage:
        run(table_path, f"{tmp_path}/repaired")
    assert 2000 < usage.rows_read < 10 * 2000


def test_repair_handles_null_names_null_ids_and_empty_table(tmp_path, run):
    overrides = (
        {"record_id": None, "psgc_code": None},
        {"province": None},
        {"commodity": None},
    )
    rows = build.records(*overrides, {"commodity": None})
    rows = rows.append_column("new_code", pa.array("abcd"))
    result = run(
        build.append_parquet(rows, tmp_path / "losses"), f"{tmp_path}/repaired"
    )
    first, second, *others = rows.to_pylist()
    assert result.kept.orderBy("record_id").toArrow().to_pylist() == [first, *others]
    assert result.quarantine.toArrow().to_pylist() == [
        {**second, "broken_rules": ["province"]}
    ]
    assert result.code_changes.collect() == [(None, None, "001")]

    result = run(
        build.append_parquet(build.records(), tmp_path / "empty"), f"{tmp_path}/nothing"
    )
    assert result.all_records().isEmpty() and result.code_changes.isEmpty()


def test_valid_records_with_duplicate_ids_are_retained(tmp_path, run):
    table_path = build.append_parquet(
        build.records({}, {"record_id": 1}), tmp_path / "losses"
    )
    assert run(table_path, f"{tmp_path}/repaired").kept.count() == 2


@pytest.mark.parametrize("namesake", [{"commodity": "CORN"}, {GRAND_TOTAL: -5.0}])
def test_nothing_is_published_if_a_superseded_record_has_a_duplicate_id(
    tmp_path, run, namesake
):
    table_path = build.append_parquet(
        build.records({}, {}, {"record_id": 1, **namesake}), tmp_path / "losses"
    )
    with pytest.raises(ReconciliationError):
        run(table_path, f"{tmp_path}/repaired")
    assert not (tmp_path / "repaired").exists()


def test_repair_matches_four_sql_stages_applied_in_order(spark, data_dir):
    connection = connect(data_dir)
    connection.execute("CREATE TABLE stored AS FROM disasters")
    for stage, code_column in [
        ("backfilled_codes", "psgc_code"),
        ("misplaced_codes", "proposed_code"),
    ]:
        connection.execute(f"""CREATE TABLE {stage} AS
            SELECT d.* REPLACE (coalesce(found.{code_column}, d.psgc_code) AS psgc_code)
            FROM disasters AS d LEFT JOIN ({render_sql(stage)}) AS found USING (record_id);
            CREATE OR REPLACE VIEW disasters AS FROM {stage}""")
    connection.execute(f"""CREATE TABLE broken AS {render_sql("broken_records")};
        CREATE OR REPLACE VIEW disasters AS
        FROM misplaced_codes ANTI JOIN broken USING (record_id)""")
    expected = connection.sql(
        f"""SELECT record_id,
            CASE WHEN broken_rules IS NOT NULL THEN 'quarantine'
                WHEN current_record_id IS NOT NULL THEN 'archive' ELSE 'kept' END AS destination,
            d.psgc_code, d.psgc_code IS DISTINCT FROM stored.psgc_code AS code_changed,
            coalesce(broken_rules, []) AS broken_rules, current_record_id
        FROM misplaced_codes AS d JOIN stored USING (record_id) LEFT JOIN broken USING (record_id)
        LEFT JOIN ({render_sql("superseded_versions")}) USING (record_id)"""
    ).to_arrow_table()
    assert_tables_equal(repair_loss_table(spark, data_dir).toArrow(), expected)

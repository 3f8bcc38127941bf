import json
import logging
from pathlib import Path

from fieldtoll.plans import refresh
from fieldtoll.queries.dashboard import full_refresh
from fieldtoll.queries.sql import render_sql
from fieldtoll.schemas import LOSS_SHEET_NAME, RECORD_COLUMNS, LOSS_SHEET_COLUMNS
from fieldtoll.sources.tables import read_table
from tests.support import build, plain_xlsx
from tests.support.compare import assert_tables_equal, connect
from tests.support.faults import stopping_after


def test_full_refresh_summary_matches_chained_sql_steps(spark, data_dir):
    connection = connect(data_dir)
    connection.register("registry_sheets", plain_xlsx.registry_sheets(data_dir))
    for view, query in {
        "code_lookup": f"SELECT 1 AS line_no, * FROM ({render_sql('derived_code_lookup')})",
        "losses": f"FROM ({render_sql('sanitized_rows')}) WHERE error_reason = ''",
        "registry": render_sql("edition_rows"),
    }.items():
        connection.execute(f"CREATE OR REPLACE VIEW {view} AS {query}")
    expected = connection.sql(render_sql("ranked_groups")).to_arrow_table()
    assert_tables_equal(full_refresh(spark, data_dir).toArrow(), expected)


def test_interrupted_refresh_resumes_and_reprocesses_changed_inputs(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fieldtoll")
    geojson_text = build.feature_collection(("North", "Alda", "001", build.square(0)))
    boundaries_path = build.deliver(
        tmp_path / "boundaries", "map.geojson", geojson_text
    )
    raw_rows = build.raw_rows(
        {}, {"municipality": "Nowhere"}, dict.fromkeys(LOSS_SHEET_COLUMNS)
    )
    rows_path = build.append_parquet(raw_rows, tmp_path / "rows")
    inbox = build.deliver(
        tmp_path / "inbox", *build.registry_file("North", ("ALDA", 120, 5))
    )
    paths = refresh.RefreshPaths(f"{tmp_path}/store")

    def run_refresh():
        caplog.clear()
        refresh.full_refresh(spark, boundaries_path, rows_path, inbox, paths.root)
        return [entry.args[0] for entry in caplog.records if "up to date" in entry.msg]

    with stopping_after(refresh, "replace_table"):
        run_refresh()
    assert run_refresh() == ["lookup"]
    losses_df = read_table(spark, paths.losses).select(*RECORD_COLUMNS)
    assert losses_df.toArrow().to_pylist() == [build.DEFAULT_RECORD]
    assert read_table(spark, paths.quarantine).count() == 1

    build.append_parquet(build.raw_rows({}, first_id=9), tmp_path / "rows")
    assert run_refresh() == ["lookup", "registry"]
    (group,) = json.loads(Path(paths.summary).read_text())
    (feature,) = json.loads(Path(paths.base_map).read_text())["features"]
    assert (group["pct_farmers_affected"], feature["properties"]["incident_count"]) == (
        50,
        2,
    )


def test_refresh_accepts_workbook_input(spark, tmp_path):
    geojson_text = build.feature_collection(("North", "Alda", "001", build.square(0)))
    boundaries_path = build.deliver(
        tmp_path / "boundaries", "map.geojson", geojson_text
    )
    workbook = build.loss_workbook({}, {"municipality": "Nowhere"}, {})
    sheets_path = build.deliver(tmp_path / "sheets", "losses.xlsx", workbook)
    inbox = build.deliver(
        tmp_path / "inbox", *build.registry_file("North", ("ALDA", 120, 5))
    )
    paths = refresh.RefreshPaths(f"{tmp_path}/store")

    summary_df = refresh.full_refresh(
        spark,
        boundaries_path,
        sheets_path,
        inbox,
        paths.root,
        sheet_name=LOSS_SHEET_NAME,
    )

    assert build.values(summary_df, "total_losses_php", "pct_farmers_affected") == [
        (200, 50)
    ]
    assert build.values(read_table(spark, paths.quarantine), "source_row_number") == [4]

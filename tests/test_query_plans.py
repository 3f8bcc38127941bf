"""Test the physical plan properties required to run at scale."""

import re

import pytest

from fieldtoll.analytics import audits, trends
from fieldtoll.core import distribution
from fieldtoll.core.workspace import materialize
from fieldtoll.operators.filters import LossFilter
from fieldtoll.operators.listings import get_latest_records
from fieldtoll.operators.quarantine import check_error_files, parse_quarantine_rows
from fieldtoll.operators.ranking import top_values
from fieldtoll.operators.registry import with_registry_figures
from fieldtoll.operators.requests import map_answers
from fieldtoll.queries.dataset import Dataset
from fieldtoll.schemas import GRAND_TOTAL
from fieldtoll.sources import csv_files
from tests.support import build


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_csv_files_are_split_once_without_a_shuffle(data, plan, monkeypatch):
    files_df = materialize(data.table("error_files").repartition(64))
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    plan_text = "".join(
        map(plan, [parse_quarantine_rows(check_error_files(files_df)), *captured_dfs])
    )
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert plan_text.count("AS lines") == 1


def test_latest_records_pushes_down_date_filter_and_avoids_global_sort(data, plan):
    latest_df = get_latest_records(
        data.records(), None, LossFilter(start_date="2020-01-01")
    )
    plan_text = plan(latest_df, "formatted")
    assert "GreaterThanOrEqual(event_date_end,2020-01-01)" in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_requests_are_matched_to_records_with_an_equi_join(data, plan):
    plan_text = plan(map_answers(data.table("dashboard_requests"), data.records()))
    assert (
        "HashJoin" in plan_text
        and "NestedLoop" not in plan_text
        and "Cartesian" not in plan_text
    )
    assert re.search(
        r"Generate explode.*own_province.*\n.*HashAggregate.*\n.*Exchange", plan_text
    ), plan_text


def test_top_n_threshold_does_not_shuffle_by_amount(data, plan):
    plan_text = plan(top_values(data.records(), GRAND_TOTAL, 100))
    assert "hashpartitioning" not in plan_text and "rangepartitioning" not in plan_text


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, plan):
    compressed_df = materialize(
        spark.range(0, 1000, 1, 1).selectExpr("id", "repeat('x', 100000) AS note")
    )
    assert (
        distribution.estimate_size_bytes(compressed_df) < distribution.RECOMPUTED_BYTES
    )
    assert "Broadcast" not in plan(
        spark.range(10**9).join(distribution.prepare_lookup_side(compressed_df), "id")
    )


def test_report_prunes_unused_columns(data, plan):
    plan_text = plan(trends.compute_reporting_delay(data.records()), "formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan_text)
    assert read_schema.count(":") == 4


def test_audit_sample_applies_group_limit_before_shuffle(data, plan):
    assert re.search(
        "WindowGroupLimit .*Partial", plan(audits.draw_audit_sample(data.records()))
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan, monkeypatch):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    monkeypatch.setattr(distribution, "RECOMPUTED_BYTES", 0)
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 1000)
    records_df = session.range(30_000, numPartitions=8).selectExpr(
        "'NORTH' AS province",
        "string(if(id % 3 > 0, 0, id)) AS municipality",
        "id AS farmers_affected",
        "md5(string(id)) AS sanitation_remarks",
    )
    registry = build.registry(
        *[("NORTH", str(municipality), 7, 1.0) for municipality in range(0, 30_000, 3)]
    )
    joined_df = with_registry_figures(records_df, session.createDataFrame(registry))
    assert [row.registered_rice_farmers for row in joined_df.collect()] == [7] * 30_000
    plan_text = plan(joined_df)
    assert "skew=true" in plan_text and "Broadcast" not in plan_text, plan_text

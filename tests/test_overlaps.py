"""Compare overlap counts with a brute-force reference and check their shuffle volume."""

import random
from collections import Counter

import pytest

from fieldtoll.analytics.audits import count_overlapping_reports
from fieldtoll.core import distribution
from fieldtoll.schemas import END, START_DATE
from tests.support import build
from tests.support.usage import usage_of


def make_reports(hot_key_count: int):
    """Build records for 50 municipalities plus a hot key, with duplicates, shared IDs and nulls."""
    rng = random.Random(3)

    def random_record(municipality):
        start_day = rng.randint(0, 20)
        return {
            **build.event_period(start_day, start_day + rng.choice([-1, 0, 0, 1, 5])),
            "record_id": rng.choice([None, *range(100)]),
            "municipality": municipality,
            "disaster_name": rng.choice(["STORM A", "STORM B", "", None]),
        }

    municipalities = [None, *map(str, range(50))] * 10 + ["CROWDED"] * hot_key_count
    base_records = list(map(random_record, municipalities))
    return build.records(
        *base_records, *rng.choices(base_records, k=50), {START_DATE: None}, {END: None}
    )


def brute_force_overlaps(table) -> Counter:
    dated_rows = [
        row
        for row in table.to_pylist()
        if row[START_DATE] and row[END] and row[START_DATE] <= row[END]
    ]
    rows = [row for row in dated_rows if row["municipality"] is not None]
    overlaps = Counter()
    for row in rows:
        overlapping_names = [
            other["disaster_name"]
            for other in rows
            if other is not row and other["municipality"] == row["municipality"]
            if other[START_DATE] <= row[END] and row[START_DATE] <= other[END]
        ]
        if overlapping_names:
            same_name_count = (
                0
                if row["disaster_name"] is None
                else overlapping_names.count(row["disaster_name"])
            )
            overlaps[row["record_id"], len(overlapping_names), same_name_count] += 1
    return overlaps


@pytest.mark.parametrize("in_one_place", [0, 300])
def test_overlap_counts_match_brute_force_with_and_without_skew(
    spark, tmp_path, in_one_place
):
    table = make_reports(in_one_place)
    records_df = spark.read.parquet(build.append_parquet(table, tmp_path / "losses"))
    assert Counter(
        map(tuple, count_overlapping_reports(records_df).collect())
    ) == brute_force_overlaps(table)


def test_records_are_shuffled_once_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    table = make_reports(0)
    records_df = spark.read.parquet(build.append_parquet(table, tmp_path / "losses"))
    with usage_of(spark) as usage:
        count_overlapping_reports(records_df).collect()
    assert 0 < usage.rows_shuffled <= len(table)


def test_hot_key_records_are_not_shuffled_to_one_partition(spark, tmp_path):
    table = make_reports(20_000)
    records_df = spark.read.parquet(build.append_parquet(table, tmp_path / "losses"))
    with usage_of(spark) as usage:
        assert len(count_overlapping_reports(records_df).collect()) > len(table) / 2
    assert usage.rows_shuffled < len(table) / 10

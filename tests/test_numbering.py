"""Row numbers are the same for single-partition and distributed sorts."""

import pytest

from fieldtoll.core import distribution


@pytest.mark.parametrize("few_bytes", [distribution.SMALL_WRITE_BYTES, -1])
def test_row_numbers_follow_sort_order_without_gaps(spark, monkeypatch, few_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(distribution, "SMALL_WRITE_BYTES", few_bytes)
    df = session.range(3000).selectExpr(
        "if(id % 3 = 0, 0, hash(id)) AS task", "id AS before"
    )

    numbered_df = distribution.with_row_number(df, ["task", "before"], "place")

    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted(df.collect()), 1)
    ]
    assert (
        numbered_df.columns == ["task", "before", "place"]
        and sorted(numbered_df.collect()) == expected
    )
    assert distribution.with_row_number(
        df.filter("before < 0"), ["task"], "place"
    ).isEmpty()

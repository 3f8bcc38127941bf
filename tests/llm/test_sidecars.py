import pytest

from fieldtoll.core import distribution
from fieldtoll.llm import sidecars
from fieldtoll.llm.jaccard import jaccard_join
from fieldtoll.llm.line_dedup import apply_keep_bitmaps, with_keep_bitmaps
from fieldtoll.session import default_settings
from tests.llm.support import table

SCHEMA = "doc_id bigint, text string"


@pytest.fixture(autouse=True)
def large_findings(monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(sidecars, "ROWS_PER_BLOCK", 2)


@pytest.fixture
def store(spark, tmp_path):
    def write_and_read_parquet(rows):
        conflicting = [
            "0 AS block",
            "0 AS key",
            "0 AS value",
            "0 AS document",
            "0 AS _metadata",
        ]
        path = str(tmp_path / "two words é")
        table(spark, rows, SCHEMA).selectExpr("*", *conflicting).repartition(
            2
        ).write.parquet(path)
        return spark.read.parquet(path)

    return write_and_read_parquet


def test_only_direct_parquet_scans_have_file_metadata(spark, store):
    documents = store([(1, "a")])
    assert sidecars.has_file_metadata(documents.filter("doc_id > 0").select("text"))
    assert not sidecars.has_file_metadata(documents.repartition(2))
    assert not sidecars.has_file_metadata(documents.union(documents))
    assert not sidecars.has_file_metadata(spark.range(3))


def test_applies_bitmaps_without_shuffle_regardless_of_scan_partitioning(spark, store):
    rows = [
        (1, "menu\na"),
        (2, "b\nMenu"),
        (2, "b\nMenu"),
        (None, "menu"),
        (3, None),
        (4, ""),
    ]
    unique_rows = [(n, f"own {n}") for n in range(5, 15)]
    cleaned = apply_keep_bitmaps(
        with_keep_bitmaps(store(rows + unique_rows), min_documents=3)
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        result = cleaned.select("doc_id", "text", "n_dropped")
        actual = sorted(map(tuple, result.collect()), key=lambda row: row[0] or 0)

    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert actual[:4] == [(None, "", 1), (1, "a", 1), (2, "b", 1), (2, "b", 1)]
    assert actual[4:] == [
        (3, None, 0),
        (4, "", 0),
        *((n, text, 0) for n, text in unique_rows),
    ]


def test_attaches_component_ids_without_shuffle(store):
    text = " ".join(f"w{n}" for n in range(40))
    documents = store(
        [(1, text), (2, f"{text} more"), (3, "other words"), (4, None), (5, text)]
    )
    deduplicated = jaccard_join(documents).documents.filter("is_first")

    assert {row.doc_id: row.n_shingles for row in deduplicated.collect()} == {
        1: 36,
        3: 1,
        4: 0,
    }
    assert deduplicated.columns == [
        *documents.columns,
        "n_shingles",
        "component_id",
        "is_first",
    ]
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_table_has_no_sidecars(store):
    assert with_keep_bitmaps(store([])).collect() == []

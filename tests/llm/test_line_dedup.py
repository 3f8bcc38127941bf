import random
from collections import defaultdict

import pytest

from fieldtoll.llm import queries
from fieldtoll.llm.line_dedup import apply_keep_bitmaps, with_keep_bitmaps
from fieldtoll.llm.sql import get_statement
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)
from tests.support.compare import assert_tables_equal, connect


def run_line_dedup(spark, texts, **options):
    marked = with_keep_bitmaps(make_corpus(spark, texts), **options).selectExpr(
        "*", "text AS original"
    )
    return apply_keep_bitmaps(marked).orderBy("doc_id", "original").collect()


def brute_force(texts, min_documents, keep_first):
    occurrences_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.encode().strip().lower()].append(
                (doc_id, position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if key and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    return [
        "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in dropped
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (4, True), (1, True)]
)
def test_deduplicates_across_ranges_and_batches(
    spark, small_tasks, min_documents, keep_first
):
    rng = random.Random(min_documents)
    lines = (
        ["Hot"] * 30 + [" hOT\r", "", " ", "É", "é"] + [f"line {n}" for n in range(55)]
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 16))) for _ in range(110)]
    rows = run_line_dedup(
        spark, texts, min_documents=min_documents, keep_first=keep_first
    )
    assert [row.text for row in rows] == brute_force(texts, min_documents, keep_first)


def test_bitmaps_store_only_run_boundaries(spark):
    texts = ["a\nb\nmenu\nMENU\n menu\nc", "menu", "x\nok\nmenu", "ok\nok"]
    rows = run_line_dedup(spark, texts, min_documents=2, min_chars=3)
    assert [row.keep_flips for row in rows] == [[2, 5], [0, 1], [2, 3], []]
    assert [(row.n_lines, row.n_dropped) for row in rows] == [
        (6, 3),
        (1, 1),
        (3, 1),
        (2, 0),
    ]
    assert [row.text for row in rows] == ["a\nb\nc", "", "x\nok", "ok\nok"]


def test_null_empty_duplicate_and_very_long_rows(spark):
    unique = [f"line {n}" for n in range(60_000)]
    texts = [
        (None, "menu\nx"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "z\nmenu"),
    ]
    rows = run_line_dedup(
        spark, [*texts, (4, "\nmenu\n".join(unique))], min_documents=2
    )
    assert [row.text for row in rows] == [
        "x",
        None,
        "",
        "twice",
        "twice",
        "z",
        "\n".join(unique),
    ]
    assert [row.n_lines for row in rows[1:3]] == [1, 1]


def test_empty_tables_and_conflicting_columns(spark):
    assert run_line_dedup(spark, []) == []
    documents = with_conflicting_columns(
        make_corpus(spark, ["a\n\nb"]), "keep_flips", "n_lines"
    )
    result = apply_keep_bitmaps(with_keep_bitmaps(documents, min_documents=1))
    assert_conflicting_columns_preserved(result)
    assert result.select("text", "n_lines", "keep_flips").first() == (
        "",
        3,
        [0, 1, 2, 3],
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = connect(data_dir).sql(get_statement("unshared_lines")).to_arrow_table()
    assert any(expected["n_dropped"].to_pylist())
    assert_tables_equal(queries.line_dedup(spark, data_dir).toArrow(), expected)

import random
import re

import pytest

from fieldtoll.core import distribution
from fieldtoll.llm import queries
from fieldtoll.llm.decontamination import Winnowing, find_contamination
from fieldtoll.llm.sql import get_statement
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_tables_equal, connect

BENCHMARK_TEXT = prose(1, 13)


def search(spark, texts, items, **options):
    benchmark = make_corpus(spark, items).toDF("item_id", "text")
    result = find_contamination(make_corpus(spark, texts), benchmark, **options)
    return result.orderBy("doc_id", "text").collect()


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        size = min(len(item), 13)
        ngrams = {
            tuple(item[n : n + size]) for n in range(len(item) - size + 1) if item
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [distribution.BROADCAST_BYTES, 0])
def test_finds_all_matching_ngrams_for_any_item_length(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [prose(size, size, 40) for size in range(20)]
    items += ["la " * 14, "x y " * 9, prose(5, 40, 2)]
    texts = ["la " * 60, "x y " * 40 + "x", prose(6, 3000, 2)]
    for n in range(60):
        excerpts = [rng.choice(items).split()[rng.randrange(3) :] for _ in range(3)]
        texts.append(
            f" {prose(n + 50, n % 9, 40)} ".join(" ".join(words) for words in excerpts)
        )
    for row, text in zip(search(spark, texts, items), texts, strict=True):
        hit_positions = [
            n for span in row.hit_spans for n in range(span.start, span.stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force(text, items)
        assert row.n_hit == len(hit_positions)


def test_text_normalization_and_contamination_threshold(spark):
    texts = [
        BENCHMARK_TEXT.upper().replace(" ", "_,\n"),
        f"{prose(2, 247)} {BENCHMARK_TEXT}",
        f"{prose(2, 248)} {BENCHMARK_TEXT}",
        BENCHMARK_TEXT.rpartition(" ")[0],
        "ÉTÉ 😀",
        "éTé 😀",
        f"{prose(3, 200_000)} {BENCHMARK_TEXT} {BENCHMARK_TEXT}",
    ]
    rows = search(spark, texts, [BENCHMARK_TEXT, "été 😀"])
    assert [row.n_hit for row in rows] == [13, 13, 13, 0, 0, 2, 26]
    assert [row.contaminated for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert rows[-1].hit_spans == [(200_000, 200_026)]


def test_null_empty_and_duplicate_rows(spark):
    texts = [
        (None, BENCHMARK_TEXT),
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, BENCHMARK_TEXT),
        (3, BENCHMARK_TEXT),
        (4, "no name"),
    ]
    items = [
        (7, BENCHMARK_TEXT),
        (7, BENCHMARK_TEXT),
        (8, None),
        (9, "?!"),
        (None, "no name"),
    ]
    rows = [
        (row.n_words, row.n_hit, row.item_ids) for row in search(spark, texts, items)
    ]
    matched, empty = (13, 13, [7]), (0, 0, [])
    assert rows == [matched, empty, empty, (1, 0, []), matched, matched, (2, 2, [])]


def test_empty_tables_and_conflicting_columns(spark):
    assert search(spark, [], [BENCHMARK_TEXT]) == []
    documents = with_conflicting_columns(
        make_corpus(spark, [BENCHMARK_TEXT]), "n_hit", "item_id"
    )
    benchmark = with_conflicting_columns(
        make_corpus(spark, []).toDF("item_id", "text"), "length"
    )
    result = find_contamination(documents, benchmark)
    assert_conflicting_columns_preserved(result)
    assert result.select("n_words", "n_hit", "contaminated").first() == (13, 0, False)


def test_selecting_only_counts_prunes_text_before_join(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", 0)
    benchmark = make_corpus(spark, [BENCHMARK_TEXT]).toDF("item_id", "text")
    counts = find_contamination(
        make_corpus(spark, [BENCHMARK_TEXT, "clean"]), benchmark
    )["n_words", "n_hit"]
    join = counts._jdf.queryExecution().optimizedPlan().children().head().child()
    assert join.nodeName() == "Join" and "text" not in list(
        join.left().schema().fieldNames()
    )
    assert sorted(counts.collect()) == [(1, 0), (13, 13)]


def test_winnowing_selects_about_a_quarter_of_hashes(spark):
    fingerprints = Winnowing(13).fingerprints(
        "transform(sequence(1, 20000), n -> xxhash64(n))"
    )
    assert (
        4700
        < spark.sql(f"SELECT size(array_compact({fingerprints}))").first()[0]
        < 5300
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_decontamination(spark, data_dir)
    expected = (
        connect(data_dir).sql(get_statement("benchmark_overlap")).to_arrow_table()
    )
    assert any(expected["contaminated"].to_pylist())
    assert_no_python_udfs(result)
    assert_tables_equal(result.toArrow(), expected)

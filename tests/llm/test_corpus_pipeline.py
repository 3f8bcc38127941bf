import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.bpe import decode_tokens
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    prose,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = prose(0, 20)


def write_benchmark(folder):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        folder / "benchmark.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, vocabulary):
    expected_texts = {doc_id: prose(doc_id, 80) for doc_id in range(1, 11)} | {
        11: prose(11, 50_000),
        None: prose(12, 80),
    }
    texts = [
        (doc_id, f"Accept our cookies\n{text}")
        for doc_id, text in expected_texts.items()
    ]
    texts += [
        texts[0],
        (20, None),
        (21, ""),
        (22, "too short"),
        (23, f"{expected_texts[2]} and more"),
    ]
    texts += [(24, f"{prose(24, 80)} {BENCHMARK_TEXT}")]
    write_benchmark(tmp_path)
    docs_df = table(
        spark, [(doc_id, text, None, None, None) for doc_id, text in texts], SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "row", "n_words", "component_id"
    )
    input_columns, row_counts = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        row_counts.append(docs_df.count())

    assert row_counts == [15, 15, 13, 12, 12]
    assert_conflicting_columns_preserved(docs_df)
    rows = decode_tokens(docs_df, vocabulary).collect()
    expected_texts[None] = f"Accept our cookies\n{expected_texts[None]}"
    assert {row.doc_id: row.decoded.decode() for row in rows} == expected_texts
    assert all(
        row.n_chars == len(expected_texts[row.doc_id]) and row.kept == "kept"
        for row in rows
    )


def test_exact_and_near_duplicate_groups_each_keep_one_intact_document(
    spark, tmp_path, vocabulary
):
    exact_text, near_text = (
        "\n".join(prose(seed + line, 30) for line in range(9)) for seed in (100, 200)
    )
    texts = [exact_text] * 20 + [f"{near_text}\ncopy {i}" for i in range(20)]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(tmp_path)
    rows = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), vocabulary
    ).collect()
    actual = sorted((row.doc_id, row.decoded.decode()) for row in rows)
    assert actual == [(0, exact_text), (20, texts[20])]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4]),
        ("line_dedup", [1, 2, 3, 3, 4]),
        ("ngram_jaccard_join", [1, 2, 3, 4]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4]),
        ("byte_pair_encoding", [1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_cases_without_metadata_columns(
    spark, tmp_path, name, kept
):
    texts = [
        (1, None),
        (2, ""),
        (3, prose(3, 60)),
        (3, prose(3, 60)),
        (4, prose(4, 30_000)),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, texts), "token_ids", "n_tokens", "n_dropped", "row"
    )
    write_benchmark(tmp_path)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == kept
    assert_conflicting_columns_preserved(result_df)
    if name == "byte_pair_encoding":
        assert [row.n_tokens for row in rows] == [
            0,
            0,
            *[len(row.token_ids) for row in rows[2:]],
        ]
    else:
        assert result_df.columns == docs_df.columns and set(rows) <= set(
            docs_df.collect()
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_benchmark(tmp_path)
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result_df.count() == 0

"""Corpus pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage without
truncating texts. Only `doc_id` and `text` are required. Every stage except the last preserves the
columns of `docs`, including extra columns with any name. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from fieldtoll.core.distribution import spread
from fieldtoll.core.storage import StoragePath
from fieldtoll.core.workspace import (
    materialize,
    create_scratch_folder,
    temporary_workspace,
)
from fieldtoll.llm.bpe import Vocabulary, encode_texts
from fieldtoll.llm.decontamination import find_contamination
from fieldtoll.llm.jaccard import drop_near_duplicates
from fieldtoll.llm.line_dedup import apply_keep_bitmaps, with_keep_bitmaps
from fieldtoll.llm.quality import ABUSE_RULE, MIN_WORDS, PROSE_RULES, evaluate_quality
from fieldtoll.queries.dataset import Dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the abuse or prose quality rules, including null and empty texts.

    Duplicate rows get the same result. Language-specific rules are skipped when `lang` is missing.
    """
    language = col("row.lang") if "lang" in docs.columns else lit(None)
    evaluated = evaluate_quality(
        _to_operator_input(docs).withColumn("lang", language),
        (*PROSE_RULES, ABUSE_RULE),
    )
    return evaluated.filter("kept").select("row.*")


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping them in the one with the lowest id.

    This leaves one copy of a heavily duplicated text intact. A document is dropped if removing lines
    takes it below the quality rules' minimum length, and `n_chars` is recomputed if present. Null and
    empty texts are kept. Rows with the same id and text count as one document and get the same result.
    """
    stripped = apply_keep_bitmaps(
        with_keep_bitmaps(_to_operator_input(docs), keep_first=True)
    )
    has_min_words = col("text").rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("bigint"))
    filtered = stripped.filter((col("n_dropped") == 0) | has_min_words)
    return filtered.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id in each cluster.

    Texts without words, including null and empty ones, are never clustered and are always kept.
    """
    return drop_near_duplicates(_to_operator_input(docs)).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts have no overlap and are kept. Duplicate rows get the same result.
    """
    evaluated = find_contamination(
        _to_operator_input(docs), Dataset(spark, sf_dir).table("benchmark")
    )
    return evaluated.filter("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting those columns if they exist.

    Null and empty texts have no tokens. Duplicate rows are encoded identically.
    """
    encoded = encode_texts(spread(docs), Vocabulary.load())
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate result is kept in the shared folder until the next one has been written. The
    final result remains there.
    """
    docs = Dataset(spark, sf_dir).table("documents")
    scratch_dir = StoragePath(spark, create_scratch_folder(spark))
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in filter_stages:
            with cleanup_stack.pop_all(), temporary_workspace(spark):
                path = str(
                    cleanup_stack.enter_context(scratch_dir.temporary_child()) / "rows"
                )
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        return materialize(final_stage(spark, docs, sf_dir))


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects all input columns from name collisions."""
    return spread(docs).select("doc_id", "text", struct("*").alias("row"))

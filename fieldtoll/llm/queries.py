"""Queries that run each operator on the full tables of a dataset, with digests of the output."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.distribution import spread
from fieldtoll.functions.text import literal_array
from fieldtoll.llm.bpe import Vocabulary, decode_tokens, encode_texts
from fieldtoll.llm.decontamination import find_contamination
from fieldtoll.llm.jaccard import jaccard_join
from fieldtoll.llm.line_dedup import apply_keep_bitmaps, with_keep_bitmaps
from fieldtoll.llm.piece_model import PieceModel
from fieldtoll.llm.quality import ABUSE_RULE, BASE_RULES, PROSE_RULES, evaluate_quality
from fieldtoll.llm.resampling import resample_documents, fit_importance
from fieldtoll.llm.search import search
from fieldtoll.llm.sentence_pieces import decode_pieces, encode_pieces
from fieldtoll.llm.surrogates import replace_personal_data
from fieldtoll.llm.training_order import (
    read_shard_layout,
    read_training_shards,
    write_training_shards,
)
from fieldtoll.queries.dataset import Dataset

log = logging.getLogger(__name__)

SHUFFLE_KEY = "first epoch"
SURROGATE_KEY_SETTING = "spark.fieldtoll.surrogate.secret"


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matched items."""
    dataset = Dataset(spark, data_dir)
    sorted_item_ids = "sort_array(CAST(item_ids AS array<string>))"
    return find_contamination(
        spread(dataset.table("documents")), dataset.table("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2(array_join({sorted_item_ids}, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts, violated rules and `kept` flag."""
    base_metrics = literal_array(rule.measure for rule in BASE_RULES)
    return evaluate_quality(
        _read_documents(spark, data_dir), (*PROSE_RULES, ABUSE_RULE)
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"arrays_overlap(broken_rules, {base_metrics}) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS reasons",
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled training shards, then read back one row per slot."""
    vocabulary = Vocabulary.load()
    output_dir = Dataset(spark, data_dir).output("shards")
    write_training_shards(
        _read_documents(spark, data_dir),
        output_dir,
        SHUFFLE_KEY,
        vocabulary.end_of_document,
        content_column="text",
        vocabulary=vocabulary,
    )
    layout = read_shard_layout(spark, output_dir)
    sequence_length = layout.sequence_length
    sequences_per_shard = layout.sequences_per_shard
    return read_training_shards(spark, output_dir).selectExpr(
        "slot",
        f"slot DIV {sequences_per_shard} AS shard",
        f"slot % {sequences_per_shard} * {layout.stride} AS byte_offset",
        "sequence_no",
        f"least({sequence_length}, {layout.n_tokens}L - sequence_no * {sequence_length}) AS n_tokens",
        "sha2(data, 256) AS data_sha256",
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of the ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded_df = encode_texts(_read_documents(spark, data_dir), vocabulary)
    return decode_tokens(encoded_df, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    clustered_df = jaccard_join(_read_documents(spark, data_dir)).documents
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates and report the entity count and types.

    The key is read from `SURROGATE_KEY_SETTING` in the session config. If it is unset, each run
    generates a random key.
    """
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, "")):
        log.warning(
            "Without %s, no other run gives these surrogates.", SURROGATE_KEY_SETTING
        )
        key = secrets.token_hex()
    return replace_personal_data(_read_documents(spark, data_dir), key).selectExpr(
        "doc_id",
        "text",
        "bigint(size(entities)) AS n_entities",
        "array_join(sort_array(array_distinct(entities.kind)), ',') AS kinds",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a digest of the rest."""
    deduplicated_df = apply_keep_bitmaps(
        with_keep_bitmaps(_read_documents(spark, data_dir))
    )
    digest = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return deduplicated_df.selectExpr("doc_id", "n_lines", "n_dropped", digest)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return search(
        _read_documents(spark, data_dir), Dataset(spark, data_dir).table("benchmark")
    )


def sentence_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of the ids and decoded text."""
    model = PieceModel.load()
    return decode_pieces(
        encode_pieces(_read_documents(spark, data_dir), model), model
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in the 5% sample."""
    documents = _read_documents(spark, data_dir)
    resampled_df = resample_documents(
        documents,
        fit_importance(documents, Dataset(spark, data_dir).table("benchmark")),
    )
    return resampled_df.selectExpr(
        "document.id AS doc_id", "n_features", "weight", "score", "rank"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Dataset(spark, data_dir).table("documents"))

"""Importance resampling: sample documents from a corpus to match a target distribution.

The corpus and the target are modelled as bags of hashed word n-grams (Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023). A document's weight is its log-likelihood
ratio under the two models. Adding Gumbel noise and taking the top scores samples by that ratio
without replacement. Weights and scores are integers in thousandths of a nat, so results do not
depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from fieldtoll.core.columns import quoted
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.arrays import limit_arrow_batch_size
from fieldtoll.llm.expressions import text_or_empty
from fieldtoll.llm.frames import (
    document_key,
    temp_column_name,
    with_findings,
    with_offsets,
)
from fieldtoll.llm.ngram_buckets import hash_ngrams

# Capped because every task holds one value per bucket in memory.
MAX_BUCKETS = 2**22

# Maps scores monotonically to fewer than 23,000 bins.
_SCORE_BIN_SQL = "int(signum(score) * floor(256 * log1p(abs(double(score)))))"


@dataclass(frozen=True)
class Features:
    """ASCII-lowercased word n-grams of length 1 to `longest`, hashed into `buckets` buckets."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need a positive length and 1 to {MAX_BUCKETS} buckets."
            )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (`gains`) that each feature adds to a document's weight."""

    features: Features
    gains: np.ndarray


def fit_importance(
    documents: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    text_column: str = "text",
) -> ImportanceModel:
    """Fit an importance model on the feature counts of both tables, with add-one smoothing.

    Every row is counted, including duplicates. Null and empty texts contribute nothing, and either
    table may be empty.
    """
    target_counts = bucket_counts(target, features, text_column) + 1
    source_counts = bucket_counts(documents, features, text_column) + 1
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return ImportanceModel(features, np.floor(1000 * np.log(ratios)).astype(np.int64))


def bucket_counts(
    df: DataFrame, features: Features, text_column: str = "text"
) -> np.ndarray:
    """Count the features per hash bucket across all texts, pre-aggregating within each task."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for ngrams in hash_ngrams(batch[0], features.longest, features.buckets):
                counts += np.bincount(
                    ngrams.buckets[ngrams.indices], minlength=features.buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "found": counts[counts > 0]}
        )

    limit_arrow_batch_size(df.sparkSession)
    partial_counts_df = df.selectExpr(text_or_empty(text_column)).mapInArrow(
        count_features, "bucket long, found long"
    )
    aggregated = (
        partial_counts_df.groupBy("bucket").agg(F.sum("found").alias("found")).toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[aggregated["bucket"].to_numpy()] = aggregated["found"].to_numpy()
    return totals


def with_importance(
    df: DataFrame, model: ImportanceModel, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` for each full text; all 0 for null or empty text."""
    field_names = ("n_words", "n_features", "weight")
    features = model.features

    @arrow_udf(", ".join(f"{name} bigint" for name in field_names))
    def compute_weights(texts: pa.Array) -> pa.Array:
        counts, weights = [], []
        for ngrams in hash_ngrams(texts, features.longest, features.buckets):
            counts.append(np.diff(ngrams.offsets))
            weights.append(ngrams.sums(model.gains))
        return pa.StructArray.from_arrays(
            [counts[0], sum(counts), sum(weights)], field_names
        )

    limit_arrow_batch_size(df.sparkSession)
    struct_column = temp_column_name()
    weighted_df = df.withColumn(
        struct_column, compute_weights(expr(text_or_empty(text_column)))
    )
    return weighted_df.withColumns(
        {name: col(struct_column)[name] for name in field_names}
    ).drop(struct_column)


def resample_documents(
    documents: DataFrame,
    model: ImportanceModel,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample the top-scoring `percent` (rounded down) of documents with at least `min_words` words.

    Returns one row per input row, with its `document` key, the `with_importance` columns, its
    `score` and a 1-based `rank` that is null for unsampled rows. The noise in the score depends
    only on the seed and the id; a null id is treated as an empty string. Ties are broken by
    ascending id, nulls last. Duplicate rows are sampled individually and get consecutive ranks.
    Other columns are ignored, and empty input returns no rows.

    Text is never shuffled. Only scores in or above the cutoff bin are sorted, and that sort is
    distributed across tasks.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be between 0 and 100, not {percent}.")
    digest = f"sha2(concat_ws(':', '{seed:d}', coalesce(string(document.id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    keyed_df = documents.select(
        document_key(id_column, text_column), col(quoted(text_column))
    )
    scored_df = materialize(
        with_importance(keyed_df.toDF("document", "text"), model).selectExpr(
            "* EXCEPT (text)",
            f"weight + floor(-1000 * ln(-ln({uniform}))) AS score",
            "monotonically_increasing_id() AS row",
        )
    )
    is_eligible = col("n_words") >= min_words
    sample_size, meets_cutoff = _compute_score_cutoff(
        scored_df.filter(is_eligible), percent
    )
    candidates_df = scored_df.filter(is_eligible & meets_cutoff)
    excluded_df = scored_df.filter(~(is_eligible & meets_cutoff))
    sort_key = (
        "struct(-score AS cost, document.id IS NULL AS unnamed, document, row) AS place"
    )
    ranked_df = with_offsets(
        candidates_df.selectExpr("*", sort_key, "1L AS one"), "place", "one"
    )
    rank = when(col("offset") < sample_size, col("offset") + 1).alias("rank")
    unranked_df = excluded_df.withColumn("rank", lit(None).cast("bigint"))
    return ranked_df.select(*scored_df.columns, rank).union(unranked_df).drop("row")


def _compute_score_cutoff(scored_df: DataFrame, percent: int) -> tuple[int, Column]:
    """Return the sample size and a score filter all sampled rows pass, from an exact histogram."""
    histogram = sorted(
        scored_df.groupBy(expr(_SCORE_BIN_SQL)).count().collect(), reverse=True
    )
    sample_size = sum(count for _, count in histogram) * percent // 100
    if not sample_size:
        return 0, lit(False)
    cutoff_bin, _ = histogram[
        np.searchsorted(np.cumsum([count for _, count in histogram]), sample_size)
    ]
    return sample_size, expr(_SCORE_BIN_SQL) >= cutoff_bin


def select_sampled_documents(
    documents: DataFrame,
    resampled_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows sampled by `resample_documents`, adding or overwriting `rank`.

    If a duplicated row was sampled, all of its copies are returned with their minimum rank.
    """
    ranks_df = (
        resampled_df.filter("rank IS NOT NULL")
        .groupBy("document")
        .agg(F.min("rank").alias("rank"))
    )
    join_key = document_key(id_column, text_column)
    ranked_df = with_findings(
        documents, join_key, ranks_df, lambda matched: {"rank": f"{matched}.rank"}
    )
    return ranked_df.filter("rank IS NOT NULL")

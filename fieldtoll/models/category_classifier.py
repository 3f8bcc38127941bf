"""Predict the disaster category from damage type, season and province.

The model is naive Bayes, which needs only counts. It is stored as a table with one row per
observed pair of feature value and category, so it supports any number of categories. Training is
one aggregation, and scoring is a join and an argmax for each distinct feature combination.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import deterministic_max_by, to_aliased_columns, sums
from fieldtoll.functions.text import known_label, label
from fieldtoll.models.holdout import Evaluation, split_label_sql
from fieldtoll.schemas import END, START_DATE
from fieldtoll.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

_PRIOR = "prior"
_PREDICTION_COLUMNS = ("predicted_category", "confidence")


class _Feature(NamedTuple):
    """A feature's SQL expression, weight and pseudocount for smoothing toward the prior."""

    value: str
    weight: float
    smoothing: float


# Records from the same disaster share season, duration and region, so these features are much
# weaker evidence than their record counts suggest.
_FEATURES = {
    "damage_type": _Feature(label("disaster_type_raw"), 1.0, 0.5),
    "start_month": _Feature(f"string(month({START_DATE}))", 0.3, 50.0),
    "length_class": _Feature(
        f"string(floor(log2(datediff({END}, {START_DATE}) + 1)))", 0.3, 50.0
    ),
    "province_label": _Feature(label("province"), 0.3, 50.0),
}


def train_category_classifier(records_df: DataFrame, model_path: str) -> Evaluation:
    """Fit and save the model, and predict every record's category.

    The score is accuracy on the test set. The baseline predicts the most frequent training
    category for each damage type.
    """
    dataset_df = derive(
        _with_features(records_df),
        {"category": known_label("disaster_category")},
        {"subset": split_label_sql("category IS NOT NULL")},
    )
    # Aggregate records with identical features into count-weighted rows for training and testing.
    cases_df = materialize(dataset_df.groupBy("subset", "category", "features").count())
    counts_df = materialize(
        _explode_features(cases_df.filter("subset = 'train'"))
        .groupBy("evidence", "category")
        .agg(*sums("count"))
    )
    predictions_df = _predict_distinct_cases(
        cases_df, replace_table(_compute_feature_scores(counts_df), model_path)
    )
    baseline_df = (
        counts_df.filter("evidence.feature = 'damage_type'")
        .groupBy("evidence")
        .agg(deterministic_max_by("category", by="count").alias("favourite"))
    )
    accuracy_exprs = [
        f"sum(if({prediction_column} = category, count, 0)) / sum(count)"
        for prediction_column in ("predicted_category", "favourite")
    ]
    accuracy, baseline = (
        cases_df.filter("subset = 'test'")
        .join(predictions_df, "features")
        .join(
            prepare_lookup_side(baseline_df),
            expr("features.damage_type <=> evidence.value"),
            "left",
        )
        .selectExpr(*accuracy_exprs)
        .first()
    )
    log.info("Accuracy on test records: %s; baseline: %s.", accuracy, baseline)
    scored_df = dataset_df.join(predictions_df, "features").select(
        "record_id", "subset", *_PREDICTION_COLUMNS
    )
    return Evaluation(scored_df, accuracy, baseline)


def predict_categories(records_df: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_category` and its probability, `confidence`, using a saved model."""
    features_df = _with_features(records_df)
    predictions_df = _predict_distinct_cases(
        features_df, read_table(records_df.sparkSession, model_path)
    )
    return features_df.join(predictions_df, "features").select(
        *map(quoted, records_df.columns), *_PREDICTION_COLUMNS
    )


def _with_features(records_df: DataFrame) -> DataFrame:
    feature_columns = to_aliased_columns(
        **{name: feature.value for name, feature in _FEATURES.items()}
    )
    return records_df.withColumn("features", struct(*feature_columns))


def _explode_features(cases_df: DataFrame) -> DataFrame:
    """Explode each row into one `evidence` row per feature, plus one for the prior."""
    values = {_PRIOR: "''", **{name: f"features.{name}" for name in _FEATURES}}
    struct_exprs = [
        f"struct('{name}' AS feature, {value} AS value)"
        for name, value in values.items()
    ]
    return cases_df.selectExpr(
        "*", f"explode(array({', '.join(struct_exprs)})) AS evidence"
    )


def _compute_feature_scores(counts_df: DataFrame) -> DataFrame:
    """Compute each category's `prior` and each feature value's contribution to its log odds.

    `boost` is relative to categories never observed with that value, so those need no row. The
    most frequent category also gets a row for the prior, so it is always a candidate.
    """
    category_counts_df = counts_df.filter(f"evidence.feature = '{_PRIOR}'")
    total, majority_category = category_counts_df.agg(
        F.sum("count"), deterministic_max_by("category", by="count")
    ).first()
    if not total:
        raise ValueError("Training needs records that have a category.")
    priors_df = category_counts_df.selectExpr("category", f"count / {total} AS prior")
    boost_clauses = " ".join(
        f"WHEN '{name}' THEN {weight} * log1p(count / ({smoothing} * prior))"
        for name, (_, weight, smoothing) in _FEATURES.items()
    )
    return (
        counts_df.filter(
            (col("evidence.feature") != _PRIOR) | (col("category") == majority_category)
        )
        .join(prepare_lookup_side(priors_df), "category")
        .withColumn("boost", expr(f"CASE evidence.feature {boost_clauses} ELSE 0 END"))
        .drop("count")
    )


def _predict_distinct_cases(features_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Build a lookup table of the most likely category for each distinct `features` value.

    A category with no boost keeps its prior, so the normalizing constant is 1 plus the total
    increase in odds from the boosts.
    """
    return prepare_lookup_side(
        materialize(
            _explode_features(features_df.select("features").distinct())
            .join(prepare_lookup_side(scores_df), "evidence")
            .groupBy("features", "category", "prior")
            .agg(*to_aliased_columns(odds="prior * exp(sum(boost))"))
            .groupBy("features")
            .agg(
                deterministic_max_by("category", by="odds").alias("predicted_category"),
                *to_aliased_columns(
                    confidence="least(1, max(odds) / (1 + sum(odds - prior)))"
                ),
            )
        )
    )

"""Estimate monetary loss from reported physical damage.

The model is a log-log ridge regression: loss follows a power law in area and farmer count, scaled
by commodity, category and year. Categorical features are hashed, so no vocabulary is built and
unseen values are handled safely. The normal equations are solved from a single pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.storage import replacing, require_path
from fieldtoll.functions.numbers import is_positive, zero_if_null
from fieldtoll.functions.text import label
from fieldtoll.models.holdout import Evaluation, split_label_sql
from fieldtoll.schemas import GRAND_TOTAL, START_DATE

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1024
_RIDGE_PENALTY = 1e-3

_PHYSICAL_INPUTS = {
    "partial": "area_partially_damaged_ha",
    "destroyed": "area_totally_damaged_ha",
    "stated": "area_total_affected_ha",
    "farmers": "farmers_affected",
}
_NUMERIC_FEATURES = {
    "log_area": "ln(area)",
    "no_area": "double(area IS NULL)",
    "destroyed_share": "try_divide(destroyed, parts)",
    "log_farmers": "ln(farmers)",
    "no_farmers": "double(farmers IS NULL)",
    "log_farmers_without_area": "if(area IS NULL, ln(farmers), 0)",
}
_LABEL_FEATURES = {
    "commodity_label": label("commodity"),
    "category_label": label("disaster_category"),
    "year_label": f"string(year({START_DATE}))",
}


def train_loss_estimator(records_df: DataFrame, model_path: str) -> Evaluation:
    """Fit and save the model, and estimate every record's loss.

    The score is the mean absolute error of ln(loss) on the test set. The baseline always predicts
    the geometric mean of the training totals.
    """
    target_exprs = {
        "subset": split_label_sql(is_positive(GRAND_TOTAL)),
        "log_loss": f"ln({GRAND_TOTAL})",
    }
    dataset_df = derive(_with_features(records_df), target_exprs)
    train_df = dataset_df.filter("subset = 'train'")
    target_mean = train_df.selectExpr("avg(log_loss)").first()[0]
    if target_mean is None:
        raise ValueError("No record has a positive grand total to learn from.")
    model = _build_pipeline().fit(train_df)
    with replacing(records_df.sparkSession, model_path) as staging_path:
        model.save(str(staging_path))
    scored_df = _with_estimated_loss(model, dataset_df)
    mae_exprs = [
        "avg(abs(ln(estimated_loss_php) - log_loss))",
        f"avg(abs({target_mean}D - log_loss))",
    ]
    mae, baseline = scored_df.filter("subset = 'test'").selectExpr(*mae_exprs).first()
    log.info(
        "Mean absolute log error on test records: %s; baseline: %s.", mae, baseline
    )
    return Evaluation(
        scored_df.select("record_id", "subset", "estimated_loss_php"), mae, baseline
    )


def estimate_losses(records_df: DataFrame, model_path: str) -> DataFrame:
    """Add `estimated_loss_php` using a saved model."""
    require_path(records_df.sparkSession, model_path)
    scored_df = _with_estimated_loss(
        PipelineModel.load(model_path), _with_features(records_df)
    )
    return scored_df.select(*map(quoted, records_df.columns), "estimated_loss_php")


def _with_features(records_df: DataFrame) -> DataFrame:
    def positive_or_null(value: str) -> str:
        return f"if({is_positive(value)}, {value}, NULL)"

    return derive(
        records_df,
        {name: positive_or_null(column) for name, column in _PHYSICAL_INPUTS.items()},
        {"parts": f"{zero_if_null('partial')} + {zero_if_null('destroyed')}"},
        {"area": f"coalesce(stated, {positive_or_null('parts')})"},
        {
            **{name: zero_if_null(value) for name, value in _NUMERIC_FEATURES.items()},
            **_LABEL_FEATURES,
        },
    )


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(_LABEL_FEATURES),
                outputCol="hashed",
                numFeatures=_HASHED_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"
            ),
            LinearRegression(
                labelCol="log_loss", regParam=_RIDGE_PENALTY, solver="normal"
            ),
        ]
    )


def _with_estimated_loss(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    # Clamp estimates to between one centavo and one quadrillion pesos, regardless of the inputs.
    estimate_sql = "least(greatest(exp(prediction), 1e-2), 1e15)"
    return derive(model.transform(features_df), {"estimated_loss_php": estimate_sql})

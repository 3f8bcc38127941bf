"""Train/test splitting and model evaluation results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

TEST_EVERY = 5


@dataclass(frozen=True)
class Evaluation:
    """Predictions for every row, with test-set scores for the model and a naive baseline."""

    rows: DataFrame
    score: float | None
    baseline: float | None


def split_label_sql(has_label: str) -> str:
    """Return SQL for the split: `missing` if unlabelled, `test` for every fifth id, else `train`."""
    return (
        f"if({has_label}, if(record_id % {TEST_EVERY} = 0, 'test', 'train'), 'missing')"
    )

"""Logging for the files, features and requests that a job skipped."""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame

LINES_PER_MESSAGE = 1000


def log_findings(logger: logging.Logger, subject: str, findings_df: DataFrame) -> None:
    """Log all findings as warnings, sorted. Large results are fetched one partition at a time."""
    sorted_df = findings_df.orderBy(*findings_df.columns)
    rows = sorted_df.take(LINES_PER_MESSAGE)
    total = len(rows)
    if total == LINES_PER_MESSAGE:
        rows = sorted_df.toLocalIterator()
        total = findings_df.count()
    for batch in batched(rows, LINES_PER_MESSAGE):
        lines = [
            " | ".join(str(value) for value in row if value is not None)
            for row in batch
        ]
        logger.warning("%s (%d):\n  %s", subject, total, "\n  ".join(lines))

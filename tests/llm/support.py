"""Test helpers for building small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "document words lines line position start source found size node bucket token part offset"
    " phrase hashes key value a.b x`y"
).split()


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions, via Arrow so scans need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def make_corpus(
    spark: SparkSession, texts: list[str | None] | list[tuple]
) -> DataFrame:
    """Create a corpus from (id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))

"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.storage import StoragePath
from fieldtoll.session import default_settings

# With one open writer per output partition, tasks skip the sort before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_temporary_folder: ContextVar[StoragePath | None] = ContextVar(
    "temporary_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="fieldtoll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new shared scratch path that is deleted when the application or workspace exits."""
    if workspace := _temporary_folder.get():
        return f"{workspace}/{uuid.uuid4().hex}"
    return str(
        StoragePath(spark, get_shared_folder(spark)).absolute().new_scratch_folder()
    )


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit so that streams do not accumulate them."""
    with StoragePath(
        spark, get_shared_folder(spark)
    ).absolute().temporary_child() as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage and preserving row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize `rows`, partitioned by a column with only two or three distinct values.

    Filters on that column then benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with default_settings(spark, _CONCURRENT_WRITER_CONF):
        rows.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

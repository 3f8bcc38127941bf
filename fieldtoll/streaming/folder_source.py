"""Streaming source that tracks the files in a folder by name, modification time and size.

Spark's file source tracks files by path, so it misses a new file that reuses an existing name. This
source uses a digest of the folder listing as its offset. It emits the full listing as a micro-batch
whenever the digest changes, and once on every start. The target table's ledger determines which
files still need processing, so the stream itself is stateless.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from fieldtoll.core.storage import StoragePath, require_path
from fieldtoll.core.task_files import LISTING_SCHEMA, is_reachable, list_folder
from fieldtoll.sources.inbox import with_file_ids

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream one full folder listing per micro-batch, with the same schema as `read_inbox`."""
    require_path(spark, path, may_be_empty=True)
    folder = str(StoragePath(spark, path).absolute())
    if not is_reachable(folder):
        raise ValueError(f"Tasks cannot list {folder}; stream a packed inbox instead.")
    spark.dataSource.register(_FolderListingDataSource)
    reader = spark.readStream.format(_FolderListingDataSource.name())
    return with_file_ids(reader.options(folder=folder, start=uuid.uuid4().hex).load())


class _FolderListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_listings"

    def schema(self) -> StructType:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"], self.options["start"])


class _ListingReader(DataSourceStreamReader):
    """Folder listing reader. A replayed batch lists the folder again and may include more files."""

    def __init__(self, folder: str, start: str) -> None:
        self._folder, self._start = folder, start

    def initialOffset(self) -> dict:
        return {"listing": "0"}

    def latestOffset(self) -> dict:
        digest = 0
        for batch in list_folder(self._folder):
            for file_metadata in batch["stored"].to_pylist():
                digest ^= int.from_bytes(
                    hashlib.sha256(repr(file_metadata).encode()).digest()
                )
        return {"listing": f"{digest:x}", "start": self._start}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._folder)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return list_folder(partition.value)

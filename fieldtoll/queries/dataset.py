"""Access to a dataset's input tables and a scratch folder for outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fieldtoll.core.distribution import spread
from fieldtoll.core.workspace import create_scratch_folder
from fieldtoll.sources.geojson import read_boundaries
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.tables import read_table, replace_table


class Dataset:
    """Read access to the tables in `data_dir`, and a scratch folder for one run's outputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name))

    def records(self) -> DataFrame:
        return self.table("disasters")

    def raw_rows(self) -> DataFrame:
        return spread(self.table("loss_rows"))

    def inbox(self, name: str) -> DataFrame:
        return read_inbox(self._spark, self.path(name))

    def boundaries(self) -> DataFrame:
        return read_boundaries(self._spark, self.path("boundary_files"))

    def output(self, name: str) -> str:
        """Return a path in this run's scratch folder."""
        return f"{self._scratch}/{name}"

    def working_copy(self, name: str, partition_by: Sequence[str] = ()) -> str:
        """Create a scratch copy of the table that a job can safely modify, and return its path."""
        replace_table(self.table(name), self.output(name), partition_by)
        return self.output(name)

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self._spark)

"""Table storage formats and their data-skipping options."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

PARQUET = "parquet"
# These formats store a table as a plain directory of files. Others are handled by their connector.
FOLDER_FORMATS = (PARQUET, "orc", "json", "avro")

# Built-in Spark data sources that do not round-trip every value.
_LOSSY_FORMATS = ("csv", "text", "xml", "binaryfile", "console", "noop")
# A Bloom filter for this many distinct names takes about 32 KB.
_NAMES_PER_ROW_GROUP = 20_000


def validate_table_format(spark: SparkSession, table_format: str | None) -> None:
    """Raise `ValueError` if the format is set and is lossy or unavailable in this session."""
    if table_format is None or table_format == PARQUET:
        return
    if table_format.lower() in _LOSSY_FORMATS:
        raise ValueError(f"The format {table_format} cannot hold a table without loss.")
    data_source = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.DataSource"
    )
    try:
        data_source.lookupDataSource(
            table_format, spark._jsparkSession.sessionState().conf()
        )
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError(
            f"The format {table_format} is not available; install its connector."
        ) from error


def format_options(
    table_format: str, bloom_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Return the format's options for lossless storage and Bloom filters on `bloom_columns`."""
    if table_format == PARQUET:
        ndv_option = "parquet.bloom.filter.expected.ndv"
        return {
            f"{ndv_option}#{column}": str(_NAMES_PER_ROW_GROUP)
            for column in bloom_columns
        }
    if table_format == "orc" and bloom_columns:
        return {"orc.bloom.filter.columns": ",".join(bloom_columns)}
    if table_format == "json":
        ntz_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        return {"timestampNTZFormat": ntz_format, "timestampFormat": f"{ntz_format}XXX"}
    return {}

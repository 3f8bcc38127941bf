"""Sources, triggers and idempotent sinks shared by the streaming jobs."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from fieldtoll.core.distribution import with_row_number
from fieldtoll.core.storage import StoragePath, is_present, archive_output
from fieldtoll.core.workspace import cached, is_local, materialize, temporary_workspace
from fieldtoll.errors import RewrittenSourceError
from fieldtoll.session import default_settings
from fieldtoll.sources.archive import archive_consumed_files, validate_archive_path
from fieldtoll.sources.formats import FOLDER_FORMATS
from fieldtoll.sources.inbox import is_packed, total_size
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import (
    resolve_table_format,
    overwrite_partition,
    read_table,
    replace_partitions,
    replace_table,
    restore_partitions,
    get_table_version,
)
from fieldtoll.streaming.folder_source import stream_folder

log = logging.getLogger(__name__)

# Each load reads the ledger and adds files to the table. A full task per core amortizes that cost.
PORTION_BYTES_PER_CORE = 128 * 2**20

_TABLE_FILES_PER_BATCH = 1000
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog, and skip the key lookup before each write.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A cluster may have only a few executors when a stream first starts.
_MIN_CLUSTER_PARTITIONS = 200
_UNLIMITED_FILE_AGE = "36500d"

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size for a stream.

    `every` is a processing-time interval such as `"5 minutes"`. Without it, the stream processes
    all available data and stops. Without `files_per_batch`, tables are read 1,000 files at a time,
    and unpacked inbox files, which may be tiny, are batched by total size.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_table(spark: SparkSession, path: str, pace: TriggerConfig) -> DataFrame:
    """Read an append-only table as a stream."""
    table_path = StoragePath(spark, path)
    table_format = resolve_table_format(spark, path)
    reader = _create_stream_reader(spark, pace).format(table_format)
    if table_format in FOLDER_FORMATS:
        reader = reader.schema(read_table(spark, path).schema)
    if table_path.is_folder():
        return reader.load(path)
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.load(f"{table_path.parent}/{{{re.escape(table_path.name)}}}")


def start(writer: DataStreamWriter, table: str, pace: TriggerConfig) -> StreamingQuery:
    """Start the query that writes to `table`, checkpointing to `<table>_checkpoint`."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", _progress(table)).trigger(**trigger).start()
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    table: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_workspace(batch_df.sparkSession):
            handler(batch_df, batch_id)

    restore_partitions(stream_df.sparkSession, table)
    with default_settings(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        return start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            table,
            pace,
        )


def for_each_file_batch(
    spark: SparkSession,
    inbox: str,
    load: Callable[[DataFrame], object],
    table: str,
    pace: TriggerConfig,
    processed: str | None = None,
) -> StreamingQuery:
    """Start a query over new inbox files. `load` must record them in the ledger of `table`.

    Unpacked files are loaded in arrival order, and a new file may reuse an earlier name. Rejected
    files are retried once they change. Files that could not be opened are retried on every start
    and whenever the folder changes. If `processed` is set, consumed files are archived there.
    """
    validate_archive_path(spark, inbox, processed)
    if is_packed(inbox):
        packed_df = stream_table(spark, inbox, pace)
        return for_each_batch(
            packed_df, lambda batch_df, _: load(batch_df), table, pace
        )

    def load_in_batches(listing_df: DataFrame, _: int) -> None:
        session = listing_df.sparkSession
        files_df = materialize(listing_df)
        for batch_df in _iter_file_batches(
            Ledger(session, table).unjudged(files_df), pace
        ):
            with temporary_workspace(session):
                load(batch_df)
        if processed:
            archive_consumed_files(files_df, table, processed)

    return for_each_batch(stream_folder(spark, inbox), load_in_batches, table, pace)


def for_each_aggregate_update(
    totals_df: DataFrame,
    source: str,
    write_updates: Callable[[DataFrame], object],
    table: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming aggregation over the table `source`, passing updated rows to `write_updates`.

    A file stream would treat rewritten rows as new and double-count them, so the query fails if a
    merge or any other job rewrites the source. On restart, it archives the output table and the
    checkpoint and recomputes the aggregate from scratch.
    """
    spark = totals_df.sparkSession
    source_version = get_table_version(spark, source)
    version_file = StoragePath(spark, _progress(table)) / "edition"
    if version_file.exists() and version_file.read_text() != source_version:
        log.warning("%s has been rewritten, so %s is built anew.", source, table)
        archive_output(spark, table)
        archive_output(spark, _progress(table))
    if not version_file.exists():
        version_file.publish_text(source_version)

    def check_version_and_write(changed: DataFrame, _: int) -> None:
        if get_table_version(changed.sparkSession, source) != source_version:
            raise RewrittenSourceError(
                f"{source} has been rewritten; restart to rebuild {table}."
            )
        write_updates(changed)

    return for_each_batch(totals_df, check_version_and_write, table, pace, "update")


def write_batch(
    rows: DataFrame, batch_id: int, table: str, table_format: str | None = None
) -> None:
    """Write a micro-batch idempotently by overwriting its `batch_id` partition."""
    overwrite_partition(rows, table, "batch_id", batch_id, table_format)


def upsert_streaming_totals(
    totals_df: DataFrame,
    source: str,
    keys: Sequence[str],
    shard: Column,
    table: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table`. Spark emits full totals, so replays are idempotent."""
    write_updates = partial(upsert, keys=keys, shard=shard, table=table)
    return for_each_aggregate_update(totals_df, source, write_updates, table, pace)


def upsert(changed: DataFrame, keys: Sequence[str], shard: Column, table: str) -> None:
    """Upsert rows by key, rewriting only the affected partitions.

    `shard` derives the partition value from the keys. It must be non-null and have low cardinality.
    """
    updates_df = changed.withColumn("shard", shard)
    if not is_present(changed.sparkSession, table):
        replace_table(updates_df.repartition("shard"), table, ["shard"])
        return
    with cached(updates_df):
        affected_shards = [
            value for (value,) in updates_df.select("shard").distinct().collect()
        ]
        if not affected_shards:
            return
        existing_df = read_table(changed.sparkSession, table).filter(
            col("shard").isin(affected_shards)
        )
        join_condition = [existing_df[key].eqNullSafe(updates_df[key]) for key in keys]
        merged_df = existing_df.join(
            updates_df, join_condition, "left_anti"
        ).unionByName(updates_df)
        replace_partitions(merged_df.repartition("shard"), table, "shard")


def hash_shard(key: str, num_shards: int) -> Column:
    """Return a hash-based `shard` expression for keys with no useful ordering."""
    return pmod(F.hash(key), lit(num_shards))


def _iter_file_batches(
    pending_df: DataFrame, pace: TriggerConfig
) -> Iterator[DataFrame]:
    """Yield the pending files in arrival order, in batches sized according to `pace`."""
    numbered_df = materialize(
        with_row_number(pending_df, ["arrived_at", "file_id"], "place")
    )
    if not (file_count := numbered_df.count()):
        return
    target_bytes = (
        PORTION_BYTES_PER_CORE
        * numbered_df.sparkSession.sparkContext.defaultParallelism
    )
    batch_size = pace.files_per_batch or math.ceil(
        file_count / (total_size(numbered_df) // target_bytes + 1)
    )
    for batch_start in range(1, file_count + 1, batch_size):
        yield numbered_df.filter(
            col("place").between(batch_start, batch_start + batch_size - 1)
        ).drop("place")


def _progress(table: str) -> str:
    return f"{table.rstrip('/')}_checkpoint"


def _create_stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    max_files = pace.files_per_batch or _TABLE_FILES_PER_BATCH
    return spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_UNLIMITED_FILE_AGE
    )


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, which the session can override.

    Without watermarks state never expires, so it is kept in RocksDB instead of the executor heap.
    State gets one partition per core, and the partition count is fixed for the checkpoint's lifetime.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    return {
        **_ROCKSDB_STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }

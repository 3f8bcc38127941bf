"""Load provincial workbooks into the farmer registry, which is partitioned by province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.storage import is_present
from fieldtoll.core.workspace import cached
from fieldtoll.operators.places import normalize_places
from fieldtoll.operators.ranking import last_per_key
from fieldtoll.operators.registry import (
    DEFAULT_REGISTRY_LAYOUT,
    RegistryLayout,
    check_registry_files,
    filter_registry_snapshots,
    extract_registry_rows,
)
from fieldtoll.sources.archive import draining
from fieldtoll.sources.ledger import Ledger, LoadReport
from fieldtoll.sources.lookups import read_aliases
from fieldtoll.sources.tables import (
    append_table,
    resolve_table_format,
    read_table_if_exists,
    replace_partitions,
    replace_table,
)

MODES = ("append", "overwrite", "dynamic_overwrite")
PARTITION_COLUMN = "province"
_ARRIVAL_ORDER = ("arrived_at", "file_id")


def load_registry(
    spark: SparkSession,
    inbox: str,
    table: str,
    mode: str = "append",
    aliases: str | None = None,
    layout: RegistryLayout = DEFAULT_REGISTRY_LAYOUT,
    processed: str | None = None,
    table_format: str | None = None,
) -> LoadReport:
    """Load the municipality rows of new workbooks into the registry.

    `append` adds all rows, `overwrite` replaces the table, and `dynamic_overwrite` replaces only
    the incoming provinces' partitions, each with its latest file. A run with no input rows deletes
    nothing. Municipality names are normalized only if `aliases` is given. If `processed` is set,
    consumed files are moved to that folder after the load.
    """
    aliases_df = read_aliases(spark, aliases) if aliases else None
    with draining(spark, inbox, table, processed) as files:
        return load_registry_files(files, table, mode, aliases_df, layout, table_format)


def load_registry_files(
    files: DataFrame,
    table: str,
    mode: str,
    aliases: DataFrame | None = None,
    layout: RegistryLayout = DEFAULT_REGISTRY_LAYOUT,
    table_format: str | None = None,
) -> LoadReport:
    """Load a DataFrame of files, such as a streaming micro-batch. See `load_registry`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}.")
    spark = files.sparkSession
    fmt = resolve_table_format(spark, table, table_format)
    ledger = Ledger(spark, table, fmt)
    checked_files = check_registry_files(ledger.unconsumed(files), layout)
    with cached(checked_files), ledger.run(checked_files, mode) as report:
        if report.loaded or not is_present(spark, table):
            incoming = filter_registry_snapshots(checked_files)
            if mode == "append":
                rows = ledger.not_yet_stored(_rows(incoming, aliases), report)
                append_table(rows, table, [PARTITION_COLUMN], fmt)
            elif mode == "overwrite":
                replace_table(
                    _rows(incoming, aliases),
                    table,
                    [PARTITION_COLUMN],
                    table_format=fmt,
                )
            else:
                latest = _select_latest_snapshots(
                    incoming, read_table_if_exists(spark, table, fmt)
                )
                replace_partitions(_rows(latest, aliases), table, PARTITION_COLUMN, fmt)
    return report


def _rows(incoming: DataFrame, aliases: DataFrame | None) -> DataFrame:
    rows = extract_registry_rows(incoming)
    return rows if aliases is None else normalize_places(rows, aliases)


def _select_latest_snapshots(
    incoming: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Each province's last edition, unless the table already holds one that arrived later."""
    latest = last_per_key(incoming, [PARTITION_COLUMN], _ARRIVAL_ORDER)
    if stored is None or "arrived_at" not in stored.columns:
        return latest
    arrival_key = struct(*_ARRIVAL_ORDER)
    latest_stored = stored.groupBy(col(PARTITION_COLUMN).alias("held_province")).agg(
        F.max(arrival_key).alias("held")
    )
    is_superseded = [
        col(PARTITION_COLUMN) == col("held_province"),
        col("held") > arrival_key,
    ]
    return latest.join(prepare_lookup_side(latest_stored), is_superseded, "left_anti")

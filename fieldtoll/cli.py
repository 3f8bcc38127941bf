"""Command-line interface. Each subcommand runs one job and exposes its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtoll.errors import MissingInputError, ReconciliationError
from fieldtoll.plans import (
    dashboard,
    draining,
    importing,
    maps,
    migration,
    modelling,
    quarantine,
    refresh,
    registry,
    repair,
    rescue,
    retraction,
    sanitizing,
    update,
    upkeep,
)
from fieldtoll.queries.catalogue import all_queries
from fieldtoll.session import get_session
from fieldtoll.sources.tables import replace_table
from fieldtoll.streaming import loading, totals


def store_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run the named query on a dataset directory and save the result as a table."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}."
        )
    return replace_table(queries[name](spark, data_dir), output)


COMMANDS = {
    "refresh": refresh.full_refresh,
    "update": update.update_from_inboxes,
    "drain": draining.drain_inboxes,
    "migrate": migration.migrate_tables,
    "migrate-table": migration.migrate_table,
    "rescue": rescue.rescue_rejected_rows,
    "repair": repair.repair_loss_table,
    "check-workbooks": sanitizing.check_workbook_layouts,
    "feature-lines": maps.convert_feature_lines,
    "build-lookup": maps.build_code_lookup,
    "sanitize-workbooks": sanitizing.sanitize_workbooks,
    "sanitize-table": sanitizing.sanitize_table,
    "import": importing.import_records,
    "import-lenient": importing.import_records_lenient,
    "merge": importing.merge_records,
    "audit-imports": retraction.audit_imports,
    "retract": retraction.retract_file,
    "retract-repeats": retraction.retract_repeated_files,
    "load-quarantine": quarantine.load_quarantine,
    "release": quarantine.release_quarantined_rows,
    "load-registry": registry.load_registry,
    "store-boundaries": maps.store_boundaries,
    "base-map": maps.export_base_map,
    "filtered-map": maps.export_filtered_map,
    "province-maps": maps.export_province_maps,
    "latest": dashboard.export_latest_records,
    "costliest": dashboard.export_costliest_records,
    "summary": dashboard.export_province_summary,
    "relate-to-registry": dashboard.store_records_with_registry,
    "cube": dashboard.store_loss_cube,
    "export-csv": upkeep.export_records_csv,
    "export-json": upkeep.export_records_json,
    "adopt": upkeep.adopt_table,
    "store-by-year": upkeep.store_by_year,
    "store-for-merging": upkeep.store_for_merging,
    "compact": upkeep.compact_table,
    "remove-repeats": upkeep.remove_repeated_records,
    "backfill-codes": upkeep.backfill_place_codes,
    "train-loss-model": modelling.train_loss_model,
    "estimate-losses": modelling.store_loss_estimates,
    "train-category-model": modelling.train_category_model,
    "propose-categories": modelling.store_category_proposals,
    "stream-import": loading.stream_import_records,
    "stream-sanitize": loading.stream_sanitize_reports,
    "stream-registry": loading.stream_registry_refresh,
    "stream-new-records": loading.stream_new_records,
    "stream-reasons": totals.stream_quarantine_counts,
    "stream-map-totals": totals.stream_boundary_totals,
    "stream-weekly": totals.stream_weekly_losses,
    "stream-alerts": totals.stream_farmer_alerts,
    "query": store_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. For streaming jobs, block until the query catches up or is stopped."""
    parser = argparse.ArgumentParser(prog="fieldtoll")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldtoll").setLevel(logging.INFO)
    try:
        result = _call_with_options(
            COMMANDS[options["command"]], {**options, "spark": get_session()}
        )
    except (MissingInputError, ReconciliationError, ValueError) as exc:
        raise SystemExit(f"fieldtoll {options['command']}: {exc}") from exc
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function, eval_str=True).parameters.values())


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclasses (e.g. filters) to one per field."""
    for parameter in _get_parameters(function):
        annotation = parameter.annotation
        required = parameter.default is parameter.empty
        if is_dataclass(annotation):
            _add_options(parser, annotation)
        elif annotation is not SparkSession:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_get_option_parser(annotation, *get_args(annotation)),
                required=required,
                default=None if required else parameter.default,
                help="required" if required else "default: %(default)s",
            )


def _get_option_parser(*types: type) -> Callable[[str], object]:
    """Return the parser for an option of the given types. Mappings are parsed as JSON objects."""
    return int if int in types else json.loads if Mapping[str, str] in types else str


def _call_with_options(function: Callable, options: dict) -> object:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        is_nested = is_dataclass(parameter.annotation)
        return (
            _call_with_options(parameter.annotation, options)
            if is_nested
            else options[parameter.name]
        )

    return function(*map(resolve_argument, _get_parameters(function)))

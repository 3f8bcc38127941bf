"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from fieldtoll.queries.sql import render_sql

JSON_COLUMNS = ("geometry_geojson", "collection", "properties_json", "geometry_json")


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if actual_row[name] != expected_row[name]
            and not _cells_equal(name, actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = [
        field
        for field in table.schema
        if field.name not in JSON_COLUMNS and not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _cells_equal(name: str, ours: object, theirs: object) -> bool:
    if name in JSON_COLUMNS and ours and theirs:
        return _values_equal(json.loads(ours), json.loads(theirs))
    return _values_equal(ours, theirs)


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return ours.keys() == theirs.keys() and all(
            _values_equal(ours[k], theirs[k]) for k in ours
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return (
            ours == theirs
            or len(ours) == len(theirs)
            and all(map(_values_equal, ours, theirs))
        )
    return ours == theirs


def run_named_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL statement in DuckDB against the given tables."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name, rows in tables.items():
        connection.from_arrow(rows).create(table_name)
    return connection.sql(render_sql(name)).to_arrow_table()

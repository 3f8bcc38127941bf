"""Helpers to derive, validate, fill and cast DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldtoll.errors import LayoutError
from fieldtoll.functions.dates import parse_date_with_fallback
from fieldtoll.functions.numbers import finite_or_null, nearest_integer, to_number
from fieldtoll.functions.text import literal


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def derive(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions. Each step can reference earlier steps."""
    for step in filter(None, steps):
        df = df.withColumns(
            {name: expr(expression) for name, expression in step.items()}
        )
    return df


def add_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on expensive columns by passing them through a one-row generator.

    Catalyst pushes a filter below a projection by inlining the projection's expressions. Across
    several steps this duplicates work and can overwhelm the planner, but Catalyst does not inline
    through a generator. The lambda also breaks up whole-stage codegen, whose output would
    otherwise exceed the JVM's JIT method size limit and run at half the speed.
    """
    column_list = ", ".join(names)
    single_row_array = f"filter(array(struct({column_list})), _ -> true)"
    barrier_df = df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline({single_row_array})"
    )
    return barrier_df.select(*map(quoted, df.columns))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `LayoutError` listing any required columns missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise LayoutError(f"Missing columns: {', '.join(missing)}.")


def add_missing_columns(df: DataFrame, **types: str) -> DataFrame:
    """Add any of the given columns that are missing from `df` as typed nulls."""
    missing = [name for name in types if name not in df.columns]
    return derive(df, {name: f"CAST(NULL AS {types[name]})" for name in missing})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since JSON and spreadsheets cannot represent them."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return derive(df, {name: finite_or_null(quoted(name)) for name in float_columns})


def cast_text_columns(
    df: DataFrame, types: Mapping[str, str], date_format: str | None = None
) -> DataFrame:
    """Cast machine-generated strings to date and numeric `types`. Invalid values become null."""
    parsers = {
        "date": lambda text: parse_date_with_fallback(text, date_format),
        "double": to_number,
        "bigint": lambda text: nearest_integer(to_number(text)),
    }
    to_cast = [name for name in df.columns if types.get(name) in parsers]
    return add_pushdown_barrier(
        derive(df, {name: parsers[types[name]](name) for name in to_cast}), *to_cast
    )


def fill_null_defaults(df: DataFrame, defaults: Mapping[str, str | int]) -> DataFrame:
    """Fill nulls with defaults, except in columns listed in the row's `absent` array."""
    fill_exprs = {}
    for name, default in defaults.items():
        value = literal(default) if isinstance(default, str) else default
        if "absent" in df.columns:
            value = f"if(array_contains(absent, {literal(name)}), NULL, {value})"
        fill_exprs[name] = f"coalesce({name}, {value})"
    return derive(df, fill_exprs)


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, this pushes down to the scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in names))

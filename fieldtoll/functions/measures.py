"""Shared grouping keys and aggregates that keep totals consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fieldtoll.functions.numbers import finite_or_null, zero_if_null
from fieldtoll.functions.text import known_label, label
from fieldtoll.schemas import GRAND_TOTAL, START_DATE

# A record's loss in pesos: its grand total, or 0 if that is null or not finite.
LOSS = zero_if_null(finite_or_null(GRAND_TOTAL))
DISASTER_KEY_COLUMNS = ("disaster_name", "start_year")


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, aliased by their keyword names."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def labels(*names: str) -> list[Column]:
    """Trim and uppercase each column, keeping its name."""
    return to_aliased_columns(**{name: label(name) for name in names})


def disaster_key() -> list[Column]:
    """Return a disaster's grouping key, which includes the start year because names are reused."""
    return to_aliased_columns(
        disaster_name=known_label("disaster_name"), start_year=f"year({START_DATE})"
    )


def record_count() -> Column:
    """Count records, including duplicates."""
    return expr("count(*) AS record_count")


def total_loss(alias: str = "total_loss_php") -> Column:
    """Return the sum of `LOSS`."""
    return expr(f"sum({LOSS}) AS {alias}")


def total_farmers() -> Column:
    """Sum `farmers_affected`, returning 0 if there are no non-null values."""
    return expr("coalesce(sum(farmers_affected), 0) AS farmers_affected")


def sums(*names: str) -> list[Column]:
    """Sum each column, keeping its name."""
    return to_aliased_columns(**{name: f"sum({name})" for name in names})


def finite_sums(*names: str) -> list[Column]:
    """Sum each column, ignoring NaN and infinities. A sum is null if no finite values remain."""
    return to_aliased_columns(
        **{name: f"sum({finite_or_null(name)})" for name in names}
    )


def deterministic_max_by(value: str, by: str) -> Column:
    """Return the non-null `value` with the largest `by`, breaking ties by the smallest value."""
    sort_key = (
        f"if({value} IS NULL, NULL, struct(-{by} AS shortfall, {value} AS value))"
    )
    return expr(f"min({sort_key}).value")

"""The nine dashboard filters for loss records."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from fieldtoll.schemas import (
    END,
    PLACE_COLUMNS,
    SEARCH_KEYS,
    START_DATE,
    START_YEAR,
    TEXT_FILTER_COLUMNS,
)

QUARTER_BOUNDS = (1, 4)
YEAR_BOUNDS = (1900, 2100)


def check_bounds(name: str, value: int | None, bounds: tuple[int, int]) -> None:
    """Raise ValueError if `value` is set and outside the inclusive bounds."""
    low, high = bounds
    if value is not None and not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, not {value}.")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


@dataclass(frozen=True)
class LossFilter:
    """Filter settings. None and `""` disable a filter; null values never match an active filter.

    Text is compared upper-cased but untrimmed. Dates may be given as `yyyy-MM-dd`.

    Given the `columns` of a stored loss table, predicates use its partition columns and search
    keys. They match the same rows, but enable partition pruning and file skipping.
    """

    province: str | None = None
    municipality: str | None = None
    disaster_category: str | None = None
    disaster_name: str | None = None
    commodity: str | None = None
    quarter: int | None = None
    year: int | None = None
    start_date: date | str | None = None
    end_date: date | str | None = None

    def __post_init__(self) -> None:
        for name, value in list(vars(self).items()):
            if value == "":
                object.__setattr__(self, name, None)
            elif name.endswith("_date") and isinstance(value, str):
                object.__setattr__(self, name, date.fromisoformat(value))
        check_bounds("quarter", self.quarter, QUARTER_BOUNDS)
        check_bounds("year", self.year, YEAR_BOUNDS)

    def by_period(self, columns: Collection[str] = ()) -> Column:
        """Build a predicate for events that overlap the date range and match on the `year` column.

        Only `end_date` prunes partitions: event duration is unbounded, and the `year` column may
        hold any year.
        """
        conditions = self._text_and_quarter(columns) + _start_date_conditions(
            None, self.end_date, columns
        )
        if self.year:
            conditions.append(col("year") == self.year)
        if self.start_date:
            conditions.append(col(END) >= self.start_date)
        return all_of(conditions)

    def by_start(self, columns: Collection[str] = ()) -> Column:
        """Build a predicate for events that start within the date range and year."""
        conditions = _start_date_conditions(self.start_date, self.end_date, columns)
        if self.year:
            conditions += _start_date_conditions(
                date(self.year, 1, 1), date(self.year, 12, 31), columns
            )
        return all_of(self._text_and_quarter(columns) + conditions)

    def on_features(self) -> Column:
        """Build a predicate for map features using only the province and municipality filters."""
        return all_of(
            self._text_matches({name: upper(f"{name}_name") for name in PLACE_COLUMNS})
        )

    def _text_and_quarter(self, columns: Collection[str]) -> list[Column]:
        computed_keys = {name: upper(name) for name in TEXT_FILTER_COLUMNS}
        stored_keys = {
            name: col(key) for name, key in SEARCH_KEYS.items() if key in columns
        }
        conditions = self._text_matches(computed_keys | stored_keys)
        if self.quarter:
            conditions.append(F.quarter(START_DATE) == self.quarter)
        return conditions

    def _text_matches(self, keys: dict[str, Column]) -> list[Column]:
        filter_values = {name: getattr(self, name) for name in keys}
        return [
            keys[name] == upper(lit(text))
            for name, text in filter_values.items()
            if text
        ]


def _start_date_conditions(
    min_date: date | None, max_date: date | None, columns: Collection[str]
) -> list[Column]:
    """Build inclusive range predicates on the event start date, skipping unset bounds."""
    conditions = []
    for compare, bound in ((operator.ge, min_date), (operator.le, max_date)):
        if bound:
            conditions.append(compare(col(START_DATE), bound))
            if START_YEAR in columns:
                conditions.append(compare(col(START_YEAR), bound.year))
    return conditions

"""Batch evaluation of a table of saved dashboard requests.

Records with the same filterable values are pre-aggregated, and identical requests are deduplicated.
The join size therefore grows with the number of distinct value combinations, not the record count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, struct

from fieldtoll.core.columns import derive
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import to_aliased_columns, sums
from fieldtoll.functions.text import null_if_in, upper_cased
from fieldtoll.operators.filters import QUARTER_BOUNDS, YEAR_BOUNDS
from fieldtoll.operators.listings import LATEST_LIMIT, LATEST_LIMIT_BOUNDS, latest_first
from fieldtoll.operators.maps import across_commodities, map_sums
from fieldtoll.operators.ranking import top_rows_per_key
from fieldtoll.schemas import (
    END,
    MAP_MEASURE_COLUMNS,
    PLACE_COLUMNS,
    START_DATE,
    TEXT_FILTER_COLUMNS,
)

MAP_BOUNDS = {"quarter": QUARTER_BOUNDS, "year": YEAR_BOUNDS}
DETAIL_BOUNDS = {**MAP_BOUNDS, "row_limit": LATEST_LIMIT_BOUNDS}

# Equality filters, ordered from most to least selective.
_EQUALITY_FILTERS = (
    "disaster_name",
    "municipality",
    "province",
    "year",
    "commodity",
    "disaster_category",
    "quarter",
)
_ROW_FILTER_VALUES = {
    **{f"own_{name}": upper_cased(name) for name in TEXT_FILTER_COLUMNS},
    "own_year": "bigint(year)",
    "own_quarter": f"quarter({START_DATE})",
}
# Requests with no equality filter join to every row, so salt their join key to avoid skew.
_WILDCARD_SALT_BUCKETS = 64


def out_of_bounds(bounds: dict[str, tuple[int, int]]) -> str:
    """Return SQL listing a request's out-of-range settings, or an empty string if it is valid."""
    checks = [
        f"if({name} < {low} OR {name} > {high}, '{name}', NULL)"
        for name, (low, high) in bounds.items()
    ]
    return f"concat_ws(', ', {', '.join(checks)})"


def invalid_requests(
    requests: DataFrame, bounds: dict[str, tuple[int, int]]
) -> DataFrame:
    """Return the rejected requests, with their out-of-range setting names in `settings`."""
    checked = requests.selectExpr("request_id", f"{out_of_bounds(bounds)} AS settings")
    return checked.filter("settings != ''")


def map_answers(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Compute `place_totals` over the records matching each valid request's filters."""
    valid_requests = _normalize_requests(
        requests.withColumn("row_limit", lit(LATEST_LIMIT)), MAP_BOUNDS
    )
    aggregated = records.groupBy(
        *to_aliased_columns(**_ROW_FILTER_VALUES), START_DATE, END, "commodity"
    ).agg(*map_sums())
    place_columns = to_aliased_columns(
        **{name: f"own_{name}" for name in PLACE_COLUMNS}
    )
    matches = _match_queries(_distinct_queries(valid_requests), aggregated).groupBy(
        "question", *place_columns, "commodity"
    )
    totals = across_commodities(matches.agg(*sums(*MAP_MEASURE_COLUMNS)), ["question"])
    return _fan_out_results(totals, valid_requests)


def detail_answers(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return each valid request's latest matching records, up to its limit and ranked by `row_no`.

    A running count of matches by start date gives the earliest date each request needs. Only
    records from that cutoff onward are read in full, and only their matches are shuffled.
    """
    valid_requests = _normalize_requests(requests, DETAIL_BOUNDS)
    aggregated = records.groupBy(
        *to_aliased_columns(**_ROW_FILTER_VALUES), START_DATE, END
    ).count()
    newest_first = Window.partitionBy("question").orderBy(desc_nulls_last(START_DATE))
    cutoffs = (
        _match_queries(_distinct_queries(valid_requests), aggregated)
        .groupBy("question", "row_limit", START_DATE)
        .agg(*sums("count"))
        .withColumn("through", F.sum("count").over(newest_first))
        .filter("through - count < row_limit")
        .groupBy("question")
        .agg(
            *to_aliased_columns(
                candidates="max(through)", earliest=f"max_by({START_DATE}, through)"
            )
        )
    )
    queries = materialize(_distinct_queries(valid_requests).join(cutoffs, "question"))
    min_date = queries.selectExpr(
        "if(every(earliest IS NOT NULL), min(earliest), NULL)"
    ).first()[0]
    recent = derive(
        records.filter(col(START_DATE) >= min_date) if min_date else records,
        _ROW_FILTER_VALUES,
    )
    candidates = _match_queries(queries, recent).filter(
        f"earliest IS NULL OR {START_DATE} >= earliest"
    )
    top_rows = top_rows_per_key(
        candidates, "question", latest_first(), "row_limit", "candidates", "record_id"
    )
    return _fan_out_results(
        top_rows.select("question", "row_no", "record_id", START_DATE, *PLACE_COLUMNS),
        valid_requests,
    )


def _normalize_requests(
    requests: DataFrame, bounds: dict[str, tuple[int, int]]
) -> DataFrame:
    """Return valid requests with normalized `settings`. Duplicates share a query ID, `question`."""
    exprs = {
        f"wanted_{name}": upper_cased(null_if_in(name, ""))
        for name in TEXT_FILTER_COLUMNS
    }
    exprs.update(wanted_year="bigint(year)", wanted_quarter="int(quarter)")
    exprs.update(row_limit=f"coalesce(row_limit, {LATEST_LIMIT})")
    settings = struct("start_date", "end_date", *to_aliased_columns(**exprs)).alias(
        "settings"
    )
    valid = requests.filter(f"{out_of_bounds(bounds)} = ''").select(
        "request_id", settings
    )
    query_ids = valid.groupBy("settings").agg(F.min("request_id").alias("question"))
    return materialize(valid.join(query_ids, "settings"))


def _distinct_queries(valid_requests: DataFrame) -> DataFrame:
    return valid_requests.filter("request_id = question").select(
        "question", "settings.*"
    )


def _fan_out_results(results: DataFrame, valid_requests: DataFrame) -> DataFrame:
    joined = results.join(
        prepare_lookup_side(valid_requests.drop("settings")), "question"
    )
    return joined.select("request_id", *results.drop("question").columns)


def _match_queries(queries: DataFrame, df: DataFrame) -> DataFrame:
    """Join each record or pre-aggregated row to every query whose filters it satisfies.

    A query's join key (`anchor`) comes from its most selective equality filter. Each row joins only
    to queries keyed on one of its values and to wildcard queries; all filters are then applied.
    """
    when_clauses = " ".join(
        f"WHEN wanted_{name} IS NOT NULL THEN array({_filter_join_key(name, 'wanted')})"
        for name in _EQUALITY_FILTERS
    )
    keyed_queries = queries.selectExpr(
        "*",
        f"explode(CASE {when_clauses} ELSE sequence(0L, {_WILDCARD_SALT_BUCKETS - 1}) END) AS anchor",
    )
    join_keys = [_filter_join_key(name, "own") for name in _EQUALITY_FILTERS]
    join_keys.append(
        f"pmod(xxhash64({START_DATE}, {END}, {', '.join(_ROW_FILTER_VALUES)}), {_WILDCARD_SALT_BUCKETS})"
    )
    predicates = {
        f"wanted_{name}": f"own_{name} = wanted_{name}" for name in _EQUALITY_FILTERS
    }
    predicates.update(
        start_date=f"{END} >= start_date", end_date=f"{START_DATE} <= end_date"
    )
    return (
        df.selectExpr("*", f"explode(array({', '.join(join_keys)})) AS anchor")
        .join(prepare_lookup_side(keyed_queries), "anchor")
        .filter(
            " AND ".join(
                f"({setting} IS NULL OR {predicate})"
                for setting, predicate in predicates.items()
            )
        )
    )


def _filter_join_key(name: str, prefix: str) -> str:
    """Return SQL for a filter's join key. It cannot collide with other filters' or salted keys."""
    return f"({(_EQUALITY_FILTERS.index(name) + 1) << 32}L + hash({prefix}_{name}))"

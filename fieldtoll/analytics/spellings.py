"""Find raw place names that are missing from the lookup and suggest corrections.

Rows are first aggregated to distinct spellings, which greatly reduces the data to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from fieldtoll.core.columns import derive, add_pushdown_barrier, filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import deterministic_max_by, sums
from fieldtoll.functions.text import sheet_label
from fieldtoll.operators.graph import with_components
from fieldtoll.operators.places import build_place_lookup, normalize_places
from fieldtoll.operators.ranking import first_per_key
from fieldtoll.operators.spelling import fuzzy_match_names, one_edit_edges
from fieldtoll.schemas import PLACE_COLUMNS


def suggest_aliases(
    rows: DataFrame, lookup: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Apply aliases to raw rows and run `find_nearest_known_names`, with `row_count` per place."""
    place_counts = _count_rows_by_place(
        normalize_places(rows, aliases, sheet_label)
    ).select(*PLACE_COLUMNS, "row_count")
    return find_nearest_known_names(place_counts, lookup, max_distance)


def find_nearest_known_names(
    places: DataFrame, lookup: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest the closest municipality name in the same province for each unknown place.

    `places` must be distinct. `tied_names` counts the known names at the minimum edit distance; the
    first in sort order is suggested.
    """
    known_places = filter_not_null(
        build_place_lookup(lookup, sheet_label), *PLACE_COLUMNS
    ).select(*PLACE_COLUMNS)
    unknown_places = materialize(
        places.join(prepare_lookup_side(known_places), list(PLACE_COLUMNS), "left_anti")
    )
    by_distance = (
        fuzzy_match_names(unknown_places, known_places, *PLACE_COLUMNS, max_distance)
        .groupBy(*PLACE_COLUMNS, "distance")
        .agg(F.min("candidate").alias("suggested_name"), count("*").alias("tied_names"))
    )
    nearest = first_per_key(by_distance, PLACE_COLUMNS, ["distance"])
    suggestions = unknown_places.join(nearest, list(PLACE_COLUMNS), "left").fillna(
        0, ["tied_names"]
    )
    return suggestions.select(
        *places.columns, "suggested_name", "distance", "tied_names"
    )


def spelling_families(rows: DataFrame) -> DataFrame:
    """Cluster each province's spellings by single-edit links; the most frequent is `usual_name`."""
    spellings = materialize(_count_rows_by_place(_clean_place_names(rows)))
    edges = one_edit_edges(spellings, *PLACE_COLUMNS, "first_row")
    members = with_components(spellings, "first_row", edges)
    clusters = members.groupBy("component").agg(
        deterministic_max_by("municipality", by="row_count").alias("usual_name"),
        count("*").alias("family_size"),
    )
    return members.join(prepare_lookup_side(clusters), "component").select(
        *PLACE_COLUMNS, "row_count", "usual_name", "family_size"
    )


def find_frequent_unknown_places(
    rows: DataFrame, lookup: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return spellings that account for at least `min_share` of all rows with an unknown place.

    Exact counts cost no more than an approximate sketch here, so `estimated_rows` is exact.
    """
    known_places = prepare_lookup_side(
        build_place_lookup(lookup).select(*PLACE_COLUMNS)
    )
    unknown_places = materialize(
        _count_rows_by_place(_clean_place_names(rows)).join(
            known_places, list(PLACE_COLUMNS), "left_anti"
        )
    )
    unknown_row_count = unknown_places.agg(*sums("row_count")).first()[0] or 0
    return unknown_places.filter(
        try_divide("row_count", lit(unknown_row_count)) >= min_share
    ).select(
        *PLACE_COLUMNS,
        col("row_count").alias("estimated_rows"),
        lit(unknown_row_count).cast("bigint").alias("unknown_rows"),
    )


def _clean_place_names(rows: DataFrame) -> DataFrame:
    return derive(rows, {name: sheet_label(name) for name in PLACE_COLUMNS})


def _count_rows_by_place(cleaned: DataFrame) -> DataFrame:
    by_place = filter_not_null(
        add_pushdown_barrier(cleaned, *PLACE_COLUMNS), *PLACE_COLUMNS
    ).groupBy(*PLACE_COLUMNS)
    return by_place.agg(
        count("*").alias("row_count"), F.min("row_id").alias("first_row")
    )

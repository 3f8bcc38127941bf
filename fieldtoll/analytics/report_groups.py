"""Group rows from multiple offices' sheets that report the same damage.

Labels and dates are entered inconsistently, but a report's eight measures rarely all coincide by
chance. Rows are therefore linked by the number of matching measures; place, commodity and month
only need to be compatible. Rows are first deduplicated into profiles, and each profile is compared
only with its nearest neighbours by amount within each block, so the cost is linear in the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from fieldtoll.core.distribution import prepare_lookup_side, spread
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.functions.text import literal_array
from fieldtoll.operators.graph import with_components
from fieldtoll.operators.neighbours import neighbour_pairs
from fieldtoll.operators.sanitizer import HAS_CELLS, sanitize
from fieldtoll.schemas import (
    AREA_COLUMNS,
    LOSS_COLUMNS,
    MEASURE_COLUMNS,
    LOSS_SHEET_COLUMNS,
    START_DATE,
)

PESO_TOLERANCE = 0.05
FARMER_TOLERANCE = 1
MAX_NAME_EDIT_DISTANCE = 2
# Minimum matching measures when place, commodity and month are all equal, and when they are not.
FEWEST_MEASURES, MEASURES_IN_DOUBT = 3, 5
NEIGHBOURS = 8

_SUBJECT_KEYS = ("psgc_code", "commodity", "month")
_AMOUNT = f"coalesce({', '.join(reversed(LOSS_COLUMNS))}, 1)"
_EXTENT = f"coalesce({', '.join(reversed(AREA_COLUMNS))}, volume_loss_mt)"
_MAGNITUDE = f"floor(ln({_AMOUNT}))"
# All subject keys plus one exact measure, followed by fallbacks for incomplete subject keys.
_BLOCKING_KEYS = (
    *[(*_SUBJECT_KEYS, measure) for measure in (*AREA_COLUMNS, "volume_loss_mt")],
    (_EXTENT, "commodity", "month"),
    (_EXTENT, "municipality", "month"),
    (_EXTENT, "municipality", "commodity", _MAGNITUDE),
    (_EXTENT, "month", _MAGNITUDE),
    (_EXTENT, "commodity", "farmers_affected", _MAGNITUDE),
)


def group_reports(
    sources: Mapping[str, DataFrame], lookup: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Map each non-blank raw row's `source` and `row_id` to those of its group's first row.

    Rows are ordered by position in `sources`, then by id. Two rows are linked if no measure
    conflicts, PSGC code, commodity and start month are each equal or null, and enough measures
    match: three if all three keys are equal, otherwise five, provided that commodity or month is
    equal and the places share a code or have names at most two edits apart. Groups are connected
    components, split so that none has multiple codes, commodities or months. A row with fewer than
    three measures forms its own group.
    """
    tagged_sources = [
        df.select(
            lit(office_index).alias("office"),
            "row_id",
            "native_date",
            *LOSS_SHEET_COLUMNS,
        )
        for office_index, df in enumerate(sources.values())
    ]
    raw_rows = spread(reduce(DataFrame.union, tagged_sources)).filter(HAS_CELLS)
    row_profiles = materialize(
        _build_match_profiles(sanitize(raw_rows, lookup, aliases))
    )
    by_profile = row_profiles.filter("digest IS NOT NULL").groupBy("digest", "profile")
    profiles = materialize(
        by_profile.agg(F.min("origin").alias("first")).selectExpr(
            "monotonically_increasing_id() AS node", "digest", "first", "profile.*"
        )
    )
    pairs = neighbour_pairs(
        profiles.drop("digest"), _BLOCKING_KEYS, [_AMOUNT, "first"], NEIGHBOURS
    )
    matched_pairs = pairs.filter(_match_condition())
    edges = materialize(
        matched_pairs.selectExpr("this.node AS one", "that.node AS other")
    )
    leaders = _select_group_leaders(
        materialize(with_components(profiles, "node", edges))
    )
    source_names = literal_array(sources)
    return (
        row_profiles.join(prepare_lookup_side(leaders), "digest", "left")
        .withColumn("leader", coalesce("leader", "origin"))
        .selectExpr(
            f"{source_names}[origin.office] AS source",
            "origin.row_id",
            f"{source_names}[leader.office] AS group_source",
            "leader.row_id AS group_row_id",
        )
    )


def count_matching_measures() -> str:
    """Return SQL that counts matching measures in structs `this` and `that`, or 0 on any conflict.

    A measure is compared only if it is positive in both structs.
    """
    tolerances = {
        name: f"{PESO_TOLERANCE}D * greatest(this.{name}, that.{name})"
        for name in LOSS_COLUMNS
    }
    tolerances["farmers_affected"] = FARMER_TOLERANCE
    score_exprs = [
        f"""CASE WHEN (this.{name} > 0 AND that.{name} > 0) IS NOT TRUE THEN 0
        WHEN abs(this.{name} - that.{name}) <= {tolerances.get(name, 0)} THEN 1
        ELSE -{len(MEASURE_COLUMNS)} END""" for name in MEASURE_COLUMNS
    ]
    return f"greatest({' + '.join(score_exprs)}, 0)"


def _build_match_profiles(sanitized: DataFrame) -> DataFrame:
    """Return each row's `origin`, match `profile` and `digest` (null with too few measures)."""
    measures_sql = ", ".join(
        f"if({name} > 0, {name}, NULL) AS {name}" for name in MEASURE_COLUMNS
    )
    subject_sql = (
        f"psgc_code, municipality, commodity, trunc({START_DATE}, 'month') AS month"
    )
    measure_count = " + ".join(f"int({name} > 0)" for name in MEASURE_COLUMNS)
    return sanitized.selectExpr(
        "struct(office, row_id) AS origin",
        f"struct({subject_sql}, {measures_sql}) AS profile",
        f"if({measure_count} >= {FEWEST_MEASURES}, unhex(md5(to_json(profile))), NULL) AS digest",
    )


def _match_condition() -> str:
    same_code, same_commodity, same_month = key_conditions = [
        f"this.{name} = that.{name}" for name in _SUBJECT_KEYS
    ]
    is_compatible = " AND ".join(
        f"({condition}) IS NOT FALSE" for condition in key_conditions
    )
    similar_name = f"levenshtein(this.municipality, that.municipality, {MAX_NAME_EDIT_DISTANCE}) >= 0"
    min_matches = (
        f"if({' AND '.join(key_conditions)}, {FEWEST_MEASURES}, {MEASURES_IN_DOUBT})"
    )
    return f"""{is_compatible} AND {count_matching_measures()} >= {min_matches}
        AND ({same_commodity} OR {same_month}) AND ({same_code} OR {similar_name})"""


def _select_group_leaders(members: DataFrame) -> DataFrame:
    """Return the first row of each profile's group as its `leader`.

    A profile with null keys can link conflicting profiles, so components are split by subject keys.
    Each null key is filled from the component's first profile that has a value for it.
    """
    first_non_null = {
        name: f"min_by({name}, if({name} IS NULL, NULL, first))"
        for name in _SUBJECT_KEYS
    }
    defaults = members.groupBy("component").agg(
        struct(*to_aliased_columns(**first_non_null)).alias("usual")
    )
    filled_keys = to_aliased_columns(
        **{name: f"coalesce({name}, usual.{name})" for name in _SUBJECT_KEYS}
    )
    assignments = members.join(prepare_lookup_side(defaults), "component").select(
        "digest", "first", struct("component", *filled_keys).alias("part")
    )
    leaders = assignments.groupBy("part").agg(F.min("first").alias("leader"))
    return assignments.join(prepare_lookup_side(leaders), "part").select(
        "digest", "leader"
    )

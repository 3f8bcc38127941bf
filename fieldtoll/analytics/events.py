"""Spatial and temporal clustering of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, isnotnull, struct

from fieldtoll.core.columns import filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.measures import (
    DISASTER_KEY_COLUMNS,
    disaster_key,
    labels,
    deterministic_max_by,
    to_aliased_columns,
    record_count,
    total_loss,
)
from fieldtoll.functions.text import code_digits, label
from fieldtoll.operators.graph import with_components
from fieldtoll.operators.intervals import (
    HAS_PERIOD,
    join_starts_within_periods,
    with_episode_start,
)
from fieldtoll.operators.maps import neighbours
from fieldtoll.operators.places import normalize_places
from fieldtoll.schemas import END, PLACE_COLUMNS, START_DATE


def compute_disaster_footprints(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Group the municipalities affected by each named disaster into contiguous footprints.

    Each footprint is a connected component identified by its lowest PSGC code. Its size is bounded
    by the number of municipalities in `boundaries`.
    """
    affected_places = materialize(
        _filter_to_known_boundaries(
            filter_not_null(records, START_DATE, "disaster_name"), boundaries
        )
        .groupBy(*disaster_key(), "psgc_code")
        .agg(record_count(), F.min("record_id").alias("node"))
        .filter(isnotnull("disaster_name"))
    )
    neighbour_nodes = affected_places.selectExpr(
        *DISASTER_KEY_COLUMNS, "psgc_code AS neighbour", "node AS other"
    )
    edges = (
        affected_places.join(prepare_lookup_side(neighbours(boundaries)), "psgc_code")
        .join(neighbour_nodes, [*DISASTER_KEY_COLUMNS, "neighbour"])
        .select("node", "other", *DISASTER_KEY_COLUMNS)
    )
    footprint_window = Window.partitionBy("component")
    return with_components(affected_places, "node", edges).select(
        *DISASTER_KEY_COLUMNS,
        "psgc_code",
        "record_count",
        F.min("psgc_code").over(footprint_window).alias("footprint_code"),
        count("*").over(footprint_window).alias("footprint_size"),
    )


def find_unreported_places(
    records: DataFrame,
    boundaries: DataFrame,
    aliases: DataFrame,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return municipalities with no report for a named disaster that most of their neighbours report.

    At least `min_neighbours` must report it. Their mean loss is a rough estimate of the missing loss.
    Since codes are often missing or wrong, a place is unreported only if no record matches it by
    code, name or alias. In the neighbour totals, each record counts once, for its best-matching place.
    """
    candidates = _find_candidate_codes(records, boundaries, aliases)
    affected_places = (
        candidates.groupBy("report")
        .agg(deterministic_max_by("psgc_code", by="fit").alias("psgc_code"))
        .groupBy(
            *to_aliased_columns(
                **{name: f"report.{name}" for name in DISASTER_KEY_COLUMNS}
            ),
            "psgc_code",
        )
        .agg(*to_aliased_columns(loss_php="sum(report.loss_php)"))
    )
    reported_places = candidates.select(
        *[f"report.{name}" for name in DISASTER_KEY_COLUMNS], "psgc_code"
    )
    neighbour_count = count("*").over(Window.partitionBy("neighbour"))
    adjacency = _symmetrize_pairs(neighbours(boundaries)).withColumn(
        "neighbours", neighbour_count
    )
    return (
        affected_places.join(prepare_lookup_side(adjacency), "psgc_code")
        .groupBy(
            *DISASTER_KEY_COLUMNS,
            *to_aliased_columns(psgc_code="neighbour"),
            "neighbours",
        )
        .agg(
            *to_aliased_columns(
                neighbours_hit="count(*)", neighbour_loss_php="avg(loss_php)"
            )
        )
        .filter(
            f"neighbours_hit >= {min_neighbours} AND 2 * neighbours_hit > neighbours"
        )
        .join(reported_places, [*DISASTER_KEY_COLUMNS, "psgc_code"], "left_anti")
    )


def assign_event_ids(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each record's event id (the event's lowest `record_id`) and the event's record count.

    Records in the same category are linked if their periods overlap in the same or neighbouring
    municipalities; an event is a connected component of that graph. A municipality's overlapping
    records are first merged into one episode, so hot keys do not inflate the graph.
    """
    keys = ["disaster_category", "psgc_code"]
    valid_records = filter_not_null(records, "disaster_category").filter(HAS_PERIOD)
    valid_records = _filter_to_known_boundaries(valid_records, boundaries).select(
        "record_id", *labels("disaster_category"), "psgc_code", START_DATE, END
    )
    daily_periods = valid_records.groupBy(*keys, START_DATE).agg(
        F.max(END).alias(END), F.min("record_id").alias("first_record"), record_count()
    )
    episode_window = Window.partitionBy(*keys, "episode_start")
    daily_periods = materialize(
        with_episode_start(daily_periods, keys, max_gap_days=0).withColumns(
            {
                "node": F.min("first_record").over(episode_window),
                END: F.max(END).over(episode_window),
            }
        )
    )
    episodes = daily_periods.filter(f"{START_DATE} = episode_start").select(
        *keys, "node", START_DATE, END
    )
    adjacency = prepare_lookup_side(_symmetrize_pairs(neighbours(boundaries)))
    neighbour_episodes = episodes.join(adjacency, "psgc_code").withColumn(
        "psgc_code", col("neighbour")
    )
    overlaps = join_starts_within_periods(neighbour_episodes, episodes, keys)
    edges = overlaps.select("point", "period", "disaster_category", "month")
    component_members = with_components(daily_periods, "node", edges)
    events = component_members.groupBy("component").agg(
        F.min("node").alias("event_id"), F.sum("record_count").alias("event_records")
    )
    event_lookup = component_members.join(
        prepare_lookup_side(events), "component"
    ).select(*keys, START_DATE, "event_id", "event_records")
    return valid_records.join(
        prepare_lookup_side(event_lookup), [*keys, START_DATE]
    ).select("record_id", "event_id", "event_records")


def _find_candidate_codes(
    records: DataFrame, boundaries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return every candidate `psgc_code` for each `report` (a named disaster and place as stored).

    `fit` is the match score: 1 for a code match (even if malformed), 2 for a name match, 3 for both.
    """
    digits = to_aliased_columns(digits=code_digits("psgc_code"))
    reports = materialize(
        filter_not_null(records, START_DATE, "disaster_name")
        .groupBy(*disaster_key(), *labels(*PLACE_COLUMNS), *digits)
        .agg(total_loss("loss_php"))
        .filter(isnotnull("disaster_name"))
    ).withColumn("report", struct("*"))
    name_cols = to_aliased_columns(
        **{name: label(f"{name}_name") for name in PLACE_COLUMNS}
    )
    places = prepare_lookup_side(
        filter_not_null(boundaries, "psgc_code").select(
            "psgc_code", *name_cols, *digits
        )
    )
    code_matches = reports.join(places, "digits").selectExpr(
        "report", "psgc_code", "1 AS fit"
    )
    name_matches = reports.union(normalize_places(reports, aliases)).join(
        places, list(PLACE_COLUMNS)
    )
    candidates = code_matches.union(name_matches.selectExpr("report", "psgc_code", "2"))
    return materialize(
        candidates.groupBy("report", "psgc_code").agg(bit_or("fit").alias("fit"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, psgc_code, neighbour, neighbour, psgc_code) AS (psgc_code, neighbour)"
    )
    return pairs.selectExpr(stack_expr)


def _filter_to_known_boundaries(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    return records.join(
        prepare_lookup_side(boundaries.select("psgc_code")), "psgc_code", "left_semi"
    )

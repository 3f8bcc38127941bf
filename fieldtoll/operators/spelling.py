"""Exact edit-distance matching using equi-joins on shared text instead of all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    sha2,
    substring,
    when,
)

from fieldtoll.operators.graph import star_edges

_MAX_UNHASHED_KEY_LENGTH = 64


def one_edit_edges(
    names: DataFrame, group_col: str, name_col: str, node_col: str
) -> DataFrame:
    """Return edges connecting the distinct names in each group that are one edit apart.

    Each name is expanded into patterns with a wildcard that either replaces one character or is
    inserted at any position. Two names are one edit apart if and only if they share a pattern.
    """
    text = col(name_col)
    position = col("gap")
    width = col("width")
    remainder = overlay(text, lit(""), position, width)
    # Hash long patterns to keep the shuffle size linear in the name length.
    pattern = when(
        F.length(remainder) <= _MAX_UNHASHED_KEY_LENGTH, remainder
    ).otherwise(sha2(remainder, 512))
    patterns = (
        names.withColumn("width", explode(lit([0, 1])))
        .withColumn("gap", explode(sequence(lit(1), F.length(text) + 1 - width)))
        .select(group_col, node_col, position, pattern.alias("pattern"))
    )
    return star_edges(patterns, node_col, [group_col, "gap", "pattern"])


def fuzzy_match_names(
    names: DataFrame,
    reference: DataFrame,
    group_col: str,
    name_col: str,
    max_distance: int,
) -> DataFrame:
    """Match each name to every reference `candidate` in its group within `max_distance` edits.

    Reference names are split into `max_distance + 1` segments, so a match must contain one segment
    unchanged near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    num_segments = max_distance + 1
    length = col("length")
    segment = col("piece")
    shift = col("shift")

    def explode_range(low: int, high: int) -> Column:
        return explode(sequence(lit(low), lit(high)))

    def extract_segment(text_col: str, offset: Column) -> Column:
        start, end = (
            floor(index * length / num_segments).cast("int")
            for index in (segment, segment + 1)
        )
        return when(
            start + offset >= 0, substring(text_col, start + offset + 1, end - start)
        )

    indexed = (
        reference.select(
            group_col,
            col(name_col).alias("candidate"),
            F.length(name_col).alias("length"),
        )
        .withColumn("piece", explode_range(0, max_distance))
        .withColumn("text", extract_segment("candidate", lit(0)))
    )
    # A shift costs that many edits before the segment; the remaining length difference costs edits after it.
    probes = (
        names.select(group_col, name_col)
        .withColumn("surplus", explode_range(-max_distance, max_distance))
        .withColumn("shift", explode_range(-max_distance, max_distance))
        .filter(F.abs(shift) + F.abs(col("surplus") - shift) <= max_distance)
        .withColumn("length", F.length(name_col) - col("surplus"))
        .withColumn("piece", explode_range(0, max_distance))
        .withColumn("text", extract_segment(name_col, shift))
    )
    distance = levenshtein(name_col, "candidate", max_distance).alias("distance")
    return (
        probes.join(indexed, [group_col, "length", "piece", "text"])
        .select(group_col, name_col, "candidate", distance)
        .filter("distance >= 0")
        .distinct()
    )

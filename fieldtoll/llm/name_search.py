"""Detect the words that make up person names in each document.

A regex extracts spans of capitalized words (the `run` column). A name starts after a title or at a
known given name and extends to the end of the span. Given names are looked up with a join, so the
lookup table can be any size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, count_if, expr, lower

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.text import literal_array
from fieldtoll.llm.entities import (
    FAMILY_NAME,
    FEMALE_NAME,
    GIVEN_NAME,
    MALE_NAME,
    NAME_WORD,
    WORD_END,
    WORD_START,
)
from fieldtoll.llm.expressions import all_matches
from fieldtoll.llm.person_names import (
    FUNCTION_WORDS,
    PARTICLES,
    TITLES,
    VERB_NAMES,
    VERB_OBJECTS,
)

_ALL_TITLES = " ".join(TITLES.values()).split()
_TITLE_PATTERN = (
    rf"(?:(?:{'|'.join(_ALL_TITLES)})\.?|(?:{'|'.join(_ALL_TITLES).upper()})\.) "
)
_NAME_PART_PATTERN = rf"(?!(?i:{'|'.join([*FUNCTION_WORDS, *_ALL_TITLES])}){WORD_END}){NAME_WORD}{WORD_END}"
_NAME_CONNECTOR_PATTERN = rf"(?:(?:{'|'.join(PARTICLES)})[ -]|\p{{Lu}}\. ){{0,3}}"

# Matches a title and a word, or two or more words. The upper bound only limits regex stack depth.
NAME_SPAN_PATTERN = (
    rf"(?=\p{{Lu}}[\p{{L}}']{{1,34}}+\.?[ -]{_NAME_CONNECTOR_PATTERN}\p{{Lu}}){WORD_START}"
    rf"(?:(?:{_TITLE_PATTERN}){{1,3}}|{_NAME_PART_PATTERN}[ -]){_NAME_CONNECTOR_PATTERN}{_NAME_PART_PATTERN}(?:[ -]{_NAME_CONNECTOR_PATTERN}{_NAME_PART_PATTERN}){{0,40}}"
)
# Matches a possible single-word name mention, unless it starts a sentence like `Will you come?`.
SINGLE_NAME_PATTERN = (
    rf"(?=\p{{Lu}})(?!(?<!\p{{L}} )(?:{'|'.join(VERB_NAMES)}) (?:{'|'.join(VERB_OBJECTS)})\b)"
    + NAME_WORD
)


def classify_name_words(
    spans: DataFrame, common: Iterable[str], extra_names: DataFrame | None
) -> DataFrame:
    """Map (`document`, `run`) spans to (`document`, `word`, `kind`) rows of lowercased name words.

    A word has the same kind in all documents. A word in neither `common` nor `extra_names` is
    classified as a female or male given name if it follows a title of that gender more often than
    it ends a name.
    """
    words = materialize(
        _extract_name_words(spans.select("run").distinct(), common, extra_names)
    )
    title_counts = {
        kind: f"count_if(titled_as = '{kind}')"
        for kind in (FEMALE_NAME.name, MALE_NAME.name)
    }
    female_count, male_count = title_counts.values()
    inferred_kind_sql = f"""CASE WHEN greatest({female_count}, {male_count}) <= count_if(is_last) THEN '{FAMILY_NAME.name}'
        WHEN {female_count} >= {male_count} THEN '{FEMALE_NAME.name}' ELSE '{MALE_NAME.name}' END"""
    word_kinds = words.groupBy("word").agg(
        expr(f"coalesce(min(known_as), {inferred_kind_sql}) AS kind")
    )
    span_words = words.select("run", "word").join(
        prepare_lookup_side(word_kinds), "word"
    )
    return (
        spans.join(prepare_lookup_side(span_words), "run")
        .select("document", "word", "kind")
        .distinct()
    )


def _extract_name_words(
    spans: DataFrame, common: Iterable[str], extra_names: DataFrame | None
) -> DataFrame:
    """Return one row per name word in each span.

    In all-caps spans, such as headlines, a name ends at its first word that is not a known name.
    """
    strip_titles_sql = f"regexp_replace(run, r'\\A(?:{_TITLE_PATTERN})+', '')"
    particles_sql = literal_array(PARTICLES)
    words_sql = (
        f"transform({all_matches(strip_titles_sql, NAME_WORD)}, word -> lower(word))"
    )
    exploded = spans.selectExpr(
        "run",
        f"run != {strip_titles_sql} AS is_titled",
        f"{words_sql} AS words",
        f"{_title_gender_sql()} AS title",
    ).selectExpr("*", "posexplode(words) AS (position, word)")
    running_window = Window.partitionBy("run").orderBy("position")
    starts_name = expr("is_titled OR known_as IS NOT NULL AND NOT is_last")
    ends_name = expr(
        "has_begun AND known_as IS NULL AND position > 0 AND run = upper(run)"
    )
    return (
        exploded.selectExpr("* EXCEPT (words)", "position + 1 = size(words) AS is_last")
        .filter(f"is_last OR NOT array_contains({particles_sql}, word)")
        .join(
            prepare_lookup_side(_build_name_lookup(spans, common, extra_names)),
            "word",
            "left",
        )
        .withColumn("has_begun", bool_or(starts_name).over(running_window))
        .withColumn(
            "closed", count_if(ends_name).over(running_window) - ends_name.cast("int")
        )
        .filter("has_begun AND closed = 0")
        .withColumn("titled_as", expr("if(position = 0 AND NOT is_last, title, NULL)"))
        .select("run", "word", "known_as", "is_last", "titled_as")
    )


def _title_gender_sql() -> str:
    """Build SQL for the given-name kind implied by a gendered title in `run`, or null if none."""
    cases = [
        rf"WHEN run RLIKE r'\A(?:{_TITLE_PATTERN})*(?i:{'|'.join(TITLES[gender].split())})\b'"
        f" THEN '{kind.name}'"
        for gender, kind in (("female", FEMALE_NAME), ("male", MALE_NAME))
    ]
    return f"CASE {' '.join(cases)} END"


def _build_name_lookup(
    spans: DataFrame, common: Iterable[str], extra_names: DataFrame | None
) -> DataFrame:
    """Build a lookup of each lowercased `word` to one `known_as` kind, preferring common names."""
    common_names_sql = f"SELECT explode({literal_array(common)}) AS word, '{GIVEN_NAME.name}' AS known_as"
    common_lookup = spans.sparkSession.sql(common_names_sql)
    if extra_names is None:
        return common_lookup
    kind_sql = f"""CASE lower(left(gender, 1)) WHEN 'f' THEN '{FEMALE_NAME.name}'
        WHEN 'm' THEN '{MALE_NAME.name}' ELSE '{FAMILY_NAME.name}' END"""
    extra_lookup = extra_names.groupBy(lower("name").alias("word")).agg(
        expr(f"min({kind_sql})")
    )
    return common_lookup.union(extra_lookup.join(common_lookup, "word", "left_anti"))

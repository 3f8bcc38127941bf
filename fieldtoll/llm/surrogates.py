"""Pseudonymize PII with synthetic values of the same kind, consistently across a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from fieldtoll.core.columns import derive, quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.text import literal, literal_array, matches
from fieldtoll.llm.entities import (
    GIVEN_NAME,
    ENTITY_KINDS,
    PATTERN_KINDS,
    WORD_END,
    WORD_START,
    EntityKind,
)
from fieldtoll.llm.expressions import all_matches, let, text_or_empty
from fieldtoll.llm.frames import document_key, with_findings
from fieldtoll.llm.name_search import (
    SINGLE_NAME_PATTERN,
    NAME_SPAN_PATTERN,
    classify_name_words,
)
from fieldtoll.llm.person_names import GIVEN_NAMES, build_given_name_mapping

# A format is considered exhausted for an entity when this many draws in one pass all collide.
MAX_DRAWS = 256

_MAX_RANGE_EXPANSIONS = 16
_PATTERNS = "|".join(kind.pattern for kind in PATTERN_KINDS)


def replace_personal_data(
    df: DataFrame,
    key: str,
    given_names: Iterable[str] = GIVEN_NAMES,
    id_column: str = "doc_id",
    text_column: str = "text",
    more_names: DataFrame | None = None,
) -> DataFrame:
    """Replace PII with surrogates and list each replacement's `kind` and `surrogate` in `entities`.

    Detects email and IP addresses; phone, card, bank and social security numbers; secrets; and
    names that start with a title, one of `given_names` or an entry in `more_names` (`name`,
    `gender`). Once a name is detected, its parts are also replaced wherever they appear alone in
    that document. Surrogates preserve format, check digit validity, script and gender, which may be
    inferred from a title.

    The mapping is one-to-one across the table, regardless of how an entity is formatted.
    `given_names` are permuted among themselves; no other surrogate equals a real entity in the
    table. Collisions are retried. An entity gets a longer, still valid surrogate only if its format
    is exhausted. Anyone with `key` or this job's query plan can test guesses at the original
    values, so keep both secret.

    Texts of any length are scanned in full, in time linear in the number of mentions. Null, empty
    and PII-free texts are unchanged, and duplicate rows get identical results. Any existing
    `entities` column is overwritten.
    """
    name_mapping = {
        old.lower(): new.lower()
        for old, new in build_given_name_mapping(key, given_names).items()
    }
    join_key = document_key(id_column, text_column)
    texts_df = df.select(join_key, expr(text_or_empty(text_column)).alias("text"))
    mentions_df = materialize(
        _extract_mentions(
            materialize(_find_candidates(texts_df)), name_mapping, more_names
        )
    )
    detected_kinds = {
        name for (name,) in mentions_df.select("kind").distinct().collect()
    }
    kinds = [
        kind
        for kind in ENTITY_KINDS
        if kind.name in detected_kinds or kind is GIVEN_NAME
    ]
    mentions_df = materialize(_normalize_mentions(mentions_df, kinds))
    entities_df = materialize(mentions_df.select("kind", "identity").distinct())
    formatted_sql = _case_by_kind(
        kinds, lambda kind: f"concat(lead, {kind.written}, trail)"
    )
    replacements_df = (
        mentions_df.join(
            prepare_lookup_side(
                _assign_surrogates(entities_df, kinds, key, name_mapping)
            ),
            ["kind", "identity"],
        )
        .selectExpr(
            "document",
            "has_runs",
            f"struct(position, kind, {formatted_sql} surrogate) entity",
        )
        .groupBy("document", "has_runs")
        .agg(sort_array(collect_list("entity")).alias("entities"))
    )

    def build_output_columns(result_column: str) -> dict[str, str]:
        text = quoted(text_column)
        entities = f"{result_column}.entities"
        gaps = _with_candidate_pattern(
            f"{result_column}.has_runs", f"split({text}, {{}}, -1)"
        )
        originals = _with_candidate_pattern(
            f"{result_column}.has_runs", f"regexp_extract_all({text}, {{}}, 0)"
        )
        padding = f"array_repeat(NULL, one.position - nvl(get({entities}, i - 1).position, -1) - 1)"
        surrogates = f"flatten(transform({entities}, (one, i) -> concat({padding}, array(one.surrogate))))"
        replaced = f"zip_with({surrogates}, {originals}, (drawn, mention) -> coalesce(drawn, mention))"
        segments = f"zip_with({gaps}, {replaced}, (kept, mention) -> concat_ws('', kept, mention))"
        to_struct = (
            "entity -> named_struct('kind', entity.kind, 'surrogate', entity.surrogate)"
        )
        return {
            text_column: f"if({result_column} IS NULL, {text}, array_join({segments}, ''))",
            "entities": f"coalesce(transform({entities}, {to_struct}), array())",
        }

    return with_findings(df, join_key, replacements_df, build_output_columns)


def _with_candidate_pattern(has_runs: str, sql_template: str) -> str:
    """Substitute the PII candidate regex for the last `{}` in `sql_template`.

    Capitalized words are candidates only in texts with a run of them, which may be a name.
    """
    prefix, _, suffix = sql_template.rpartition("{}")
    with_names, without_names = (
        prefix + literal(f"{WORD_START}(?:{pattern}){WORD_END}") + suffix
        for pattern in (f"{_PATTERNS}|{SINGLE_NAME_PATTERN}", _PATTERNS)
    )
    return f"if({has_runs}, {with_names}, {without_names})"


def _find_candidates(texts_df: DataFrame) -> DataFrame:
    """Return one row per document with PII candidates: its ordered `candidates` and its `runs`."""
    search_sql = let(
        "if(size(found) > 0, array(named_struct('runs', runs, 'candidates', found)), NULL)",
        runs=f"array_distinct({all_matches('text', NAME_SPAN_PATTERN)})",
        found=_with_candidate_pattern(
            "size(runs) > 0", "regexp_extract_all(text, {}, 0)"
        ),
    )
    return texts_df.selectExpr("document", f"inline({search_sql})").distinct()


def _extract_mentions(
    matches_df: DataFrame, common: Iterable[str], more_names: DataFrame | None
) -> DataFrame:
    """Return the candidates that are PII, with their `kind` and `position` among all candidates."""
    cases = " ".join(
        f"WHEN {matches('mention', rf'\A(?:{kind.pattern})\z')} THEN '{kind.name}'"
        for kind in PATTERN_KINDS
    )
    candidates_df = matches_df.selectExpr(
        "document",
        "size(runs) > 0 AS has_runs",
        "posexplode(candidates) AS (position, mention)",
    )
    is_plain_word = matches("mention", r"\A\p{Lu}\p{Ll}++\z")
    classified_df = derive(
        candidates_df, {"kind": f"CASE WHEN {is_plain_word} THEN NULL {cases} END"}
    )
    mentions_df = classified_df.filter("kind IS NOT NULL")
    spans_df = matches_df.selectExpr("document", "explode(runs) AS run")
    if spans_df.isEmpty():
        return mentions_df
    names_df = prepare_lookup_side(classify_name_words(spans_df, common, more_names))
    words_df = (
        classified_df.filter("kind IS NULL")
        .drop("kind")
        .withColumn("word", lower("mention"))
    )
    return mentions_df.unionByName(
        words_df.join(names_df, ["document", "word"]).drop("word")
    )


def _normalize_mentions(
    mentions_df: DataFrame, kinds: Sequence[EntityKind]
) -> DataFrame:
    """Replace `mention` with its `lead`, `core` and `trail` parts and a normalized `identity`."""
    pattern = _case_by_kind(
        kinds, lambda kind: literal(rf"(?s)\A({kind.lead}|)(.+?)({kind.trail}|)\z")
    )
    return derive(
        mentions_df,
        {
            name: f"regexp_extract(mention, {pattern}, {group})"
            for group, name in enumerate(("lead", "core", "trail"), 1)
        },
        {"identity": _case_by_kind(kinds, lambda kind: kind.identity)},
    ).drop("mention")


def _assign_surrogates(
    entities_df: DataFrame,
    kinds: Sequence[EntityKind],
    key: str,
    name_mapping: Mapping[str, str],
) -> DataFrame:
    """Assign each entity a `surrogate`, retrying collisions with more draws on each pass."""
    lookup_sql = f"map_from_arrays({literal_array(name_mapping)}, {literal_array(name_mapping.values())})[identity]"
    is_given_name = col("kind") == GIVEN_NAME.name
    assigned_df = entities_df.filter(is_given_name).selectExpr(
        "kind", f"{lookup_sql} AS surrogate", "identity"
    )
    pending_df = entities_df.filter(~is_given_name).selectExpr(
        "*", "1 AS draws", "0 AS width"
    )
    secret = hashlib.sha256(key.encode()).hexdigest()
    entity_keys = ["kind", "identity"]
    for attempt in count():
        max_width = pending_df.agg(F.max("width")).first()[0]
        if max_width is None:
            return assigned_df
        if max_width > _MAX_RANGE_EXPANSIONS:
            raise ValueError(
                "A format of fixed length has fewer free values than entities."
            )
        draws_df = derive(
            pending_df.selectExpr("*", "explode(sequence(1, draws)) AS draw"),
            {
                "seed": f"sha2(concat_ws(' ', '{secret} {attempt}', draw, kind, identity), 384)"
            },
            {
                "surrogate": _case_by_kind(kinds, lambda kind: kind.surrogate),
                "lot": "xxhash64(seed)",
            },
        )
        reserved_df = entities_df.union(assigned_df.select("kind", "surrogate")).toDF(
            "kind", "surrogate"
        )
        resolved_df = materialize(
            _resolve_collisions(
                draws_df.select(*entity_keys, "surrogate", "lot"), reserved_df
            )
        )
        assigned_df = assigned_df.unionByName(
            resolved_df.filter("surrogate IS NOT NULL")
        )
        joined_df = pending_df.join(
            resolved_df.withColumn("saw_free", lit(True)), entity_keys, "left"
        )
        pending_df = materialize(
            joined_df.filter("surrogate IS NULL").selectExpr(
                *entity_keys,
                f"least(16 * draws, {MAX_DRAWS}) AS draws",
                f"width + int(saw_free IS NULL AND draws = {MAX_DRAWS}) AS width",
            )
        )


def _resolve_collisions(draws_df: DataFrame, reserved_df: DataFrame) -> DataFrame:
    """Return one row per entity that drew an unreserved value, breaking ties by lowest `lot`.

    `surrogate` is null if the entity lost the tie-break for every such value.
    """
    join_keys = ["kind", "surrogate"]
    available_df = materialize(draws_df.join(reserved_df, join_keys, "left_anti"))
    winners_df = available_df.groupBy(join_keys).agg(
        F.min(struct("lot", "identity")).identity.alias("winner")
    )
    winning_draw = when(col("identity") == col("winner"), struct("lot", "surrogate"))
    draws_by_entity = available_df.join(winners_df, join_keys).groupBy(
        "kind", "identity"
    )
    return draws_by_entity.agg(F.min(winning_draw).surrogate.alias("surrogate"))


def _case_by_kind(
    kinds: Sequence[EntityKind], expression: Callable[[EntityKind], str]
) -> str:
    cases = " ".join(f"WHEN '{kind.name}' THEN {expression(kind)}" for kind in kinds)
    return f"CASE kind {cases} END"

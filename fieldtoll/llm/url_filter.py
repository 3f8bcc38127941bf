"""Allow or block pages by URL, using a large blocklist and a few manual override rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    expr,
    length,
    struct,
    transform,
)

from fieldtoll.core.columns import derive
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.text import literal, literal_array, regex_replace
from fieldtoll.llm.bloom import allow_lambda_subqueries
from fieldtoll.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from fieldtoll.llm.expressions import ascii_lower, index_range, let, text_or_empty
from fieldtoll.llm.frames import with_findings

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Mapping[str, str] | None = None,
    url_column: str = "url",
    entry_column: str = "entry",
    cascade_bytes: int | None = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add or overwrite the `host`, `path`, `rule`, `listed` and `verdict` columns.

    `rules` maps a host and path prefix, such as `example.com/en/`, to `allow` or `block`. The
    longest matching rule sets the verdict, with ties going to the longer host. If no rule matches,
    a page is blocked when it matches the blocklist; `listed` holds the longest matching entry. An
    entry is a host, a directory such as `example.com/ads/`, or a single page. Rules and entries
    also match all subdomains. Entry matching ignores a host's userinfo, port and trailing dot.

    The blocklist is compiled into a Bloom filter cascade that is exact for all lookup keys of
    these pages, which avoids a join. Every task holds the cascade, so the job fails if it would
    exceed `cascade_bytes`. Set `cascade_bytes` to None to join against the blocklist instead.

    A null or empty URL, or one without `://`, has an empty host and path and is allowed. There is
    no URL length limit, and duplicate rows get the same verdict. Null, blank and duplicate
    blocklist entries have no effect.
    """
    rules = rules or {}
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule's verdict is either allow or block.")
    url = text_or_empty(url_column)
    host = ascii_lower(f"regexp_extract({url}, '{_HOST_AND_PATH}', 1)")
    path = f"regexp_extract({url}, '{_HOST_AND_PATH}', 2)"
    entries_df = materialize(_normalize_blocklist(blocklist_df, entry_column))
    block_rules = literal_array(
        rule for rule, verdict in rules.items() if verdict == "block"
    )
    is_blocked = (
        f"if(rule IS NULL, listed IS NOT NULL, array_contains({block_rules}, rule))"
    )
    return derive(
        _with_blocklist_match(
            pages_df,
            expr(url),
            _url_lookup_keys(host, path, entries_df),
            entries_df,
            cascade_bytes,
        ),
        {"host": host, "path": path},
        {"rule": _matching_rule_sql(rules)},
        {"verdict": f"if({is_blocked}, 'block', 'allow')"},
    )


def _normalize_blocklist(blocklist_df: DataFrame, column: str) -> DataFrame:
    key_sql = let(
        f"concat({ascii_lower('host')}, substr(entry, length(host) + 1))",
        entry=f"trim({text_or_empty(column)})",
        host="substring_index(entry, '/', 1)",
    )
    return blocklist_df.selectExpr(f"{key_sql} AS key").filter(
        "key != '' AND NOT startswith(key, '/')"
    )


def _url_lookup_keys(host: str, path: str, entries_df: DataFrame) -> Column:
    """Build a URL's candidate lookup keys, up to the blocklist's maximum domain and path depth."""
    max_dots, max_slashes = entries_df.selectExpr(
        "coalesce(max(regexp_count(substring_index(key, '/', 1), '[.]')), 0)",
        "coalesce(max(regexp_count(key, '/')), 0)",
    ).first()
    domain_depths = f"sequence(1, 1 + least({max_dots}, regexp_count(url.host, '[.]')))"
    path_depths = index_range(
        "1", f"1 + least({max_slashes}, regexp_count(url.path, '/'))"
    )
    hostname = regex_replace(host, r"(?s)\A.*@|\.?(?::[0-9]*+)?\z")
    return expr(
        let(
            "flatten(transform(domains, domain -> transform(ends, tail -> concat(domain, tail))))",
            url=f"named_struct('host', {hostname}, 'path', coalesce(nullif({path}, ''), '/'))",
            domains=f"transform({domain_depths}, n -> substring_index(url.host, '.', -n))",
            folders=f"transform({path_depths}, n -> concat(substring_index(url.path, '/', n), '/'))",
            ends="concat(array('', url.path), folders)",
        )
    )


def _with_blocklist_match(
    pages_df: DataFrame,
    url: Column,
    keys: Column,
    entries_df: DataFrame,
    cascade_bytes: int | None,
) -> DataFrame:
    def build_sort_key(key: Column) -> Column:
        return struct(length(key), key.alias("key"))

    lookup_keys_df = pages_df.select(url.alias("document"), explode(keys).alias("key"))
    if cascade_bytes is not None:
        cascade = build_cascade(entries_df, lookup_keys_df.select("key"), cascade_bytes)
        matched_keys = F.filter(keys, lambda key: cascade.contains(key))
        with allow_lambda_subqueries(pages_df.sparkSession):
            return pages_df.withColumn(
                "listed", array_max(transform(matched_keys, build_sort_key)).key
            )
    matches_df = lookup_keys_df.join(
        prepare_lookup_side(entries_df), "key", "left_semi"
    )
    longest_match_df = matches_df.groupBy("document").agg(
        F.max(build_sort_key(col("key"))).key.alias("key")
    )
    return with_findings(
        pages_df, url, longest_match_df, lambda finding: {"listed": f"{finding}.key"}
    )


def _matching_rule_sql(rules: Mapping[str, str]) -> str:
    when_clauses = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]), rule)
    ):
        host, slash, path = rule.partition("/")
        host_matches = (
            f"endswith(concat('.', host), {ascii_lower(literal('.' + host))})"
        )
        rule_matches = f"{host_matches} AND startswith(path, {literal(slash + path)})"
        when_clauses.append(f"WHEN {rule_matches} THEN {literal(rule)}")
    return (
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS string)"
    )

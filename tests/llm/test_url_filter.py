import random
import re

import pytest
from pyspark.sql.functions import col, expr, isnotnull

from fieldtoll.llm import bloom_cascade
from fieldtoll.llm.bloom import allow_lambda_subqueries
from fieldtoll.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from fieldtoll.llm.url_filter import classify_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

# All URLs in this file are synthetic test data.
BLOCKLIST_ENTRIES = [
    "Bad.test",
    "bad.test",
    " fine.test/ads/ ",
    "fine.test/a/Page",
    "x.bad.test/",
    None,
    "",
]
RULES = {"bad.test/ok": "allow", "test/no/": "block", "y.test/n": "allow"}
LONG_HOST = "a." * 50_000 + "fine.test"
LONG_PATH = "/ads" * 50_000
CASES = [
    ("http://BAD.test", "bad.test", "", None, "bad.test", "block"),
    ("https://w.x.bad.test?q=/ok", "w.x.bad.test", "", None, "x.bad.test/", "block"),
    ("http://me@bad.test.:80/", "me@bad.test.:80", "/", None, "bad.test", "block"),
    ("http://notbad.test/#http://bad.test", "notbad.test", "/", None, None, "allow"),
    ("http://bad.test/okay", "bad.test", "/okay", "bad.test/ok", "bad.test", "allow"),
    (
        "http://fine.test/ads/1?x",
        "fine.test",
        "/ads/1",
        None,
        "fine.test/ads/",
        "block",
    ),
    (
        "http://fine.test/ads/1?x",
        "fine.test",
        "/ads/1",
        None,
        "fine.test/ads/",
        "block",
    ),
    ("http://fine.test/adsorb", "fine.test", "/adsorb", None, None, "allow"),
    (
        "http://fine.test/a/Page",
        "fine.test",
        "/a/Page",
        None,
        "fine.test/a/Page",
        "block",
    ),
    ("http://fine.test/a/page", "fine.test", "/a/page", None, None, "allow"),
    ("http://É.test/no/\nx", "É.test", "/no/\nx", "test/no/", None, "block"),
    ("http://y.test/no/", "y.test", "/no/", "y.test/n", None, "allow"),
    (
        f"http://{LONG_HOST}{LONG_PATH}",
        LONG_HOST,
        LONG_PATH,
        None,
        "fine.test/ads/",
        "block",
    ),
    ("bad.test/no/", "", "", None, None, "allow"),
    ("", "", "", None, None, "allow"),
    (None, "", "", None, None, "allow"),
]


def make_string_column_df(spark, name, values):
    return table(spark, list(enumerate(values)), f"n int, {name} string")


def test_cascade_is_compact_and_exact_on_key_universe(spark):
    universe_df = spark.range(300_000).selectExpr("string(id % 200000) AS key")
    members_df = spark.range(0, 260_000, 13).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df)
    is_misclassified = cascade.contains(col("key")) != expr("int(key) % 13 = 0")
    with allow_lambda_subqueries(spark):
        assert universe_df.union(members_df).filter(is_misclassified).count() == 0
    assert (
        len(cascade.levels) >= 3
        and sum(level.size for level in cascade.levels) < 2 * 20_000
    )


@pytest.mark.parametrize("room", [MAX_CASCADE_BYTES, None])
def test_classifies_known_urls_with_cascade_and_join(spark, room):
    pages_df = with_conflicting_columns(
        make_string_column_df(spark, "url", [case[0] for case in CASES]), "host", "rule"
    )
    classified_df = classify_urls(
        pages_df,
        make_string_column_df(spark, "entry", BLOCKLIST_ENTRIES),
        RULES,
        cascade_bytes=room,
    )
    rows = (
        classified_df.orderBy("n")
        .select("url", "host", "path", "rule", "listed", "verdict")
        .collect()
    )
    assert list(map(tuple, rows)) == CASES
    assert_conflicting_columns_preserved(classified_df)
    assert_no_python_udfs(classified_df)
    assert ("Join" not in get_physical_plan(classified_df)) == bool(room)


def classify_url_reference(url, entries, rules):
    def find_longest_match(patterns, matches_path):
        matches = [
            (len(pattern), len(domain), pattern)
            for pattern in patterns
            if f".{host}".endswith("." + (domain := pattern.partition("/")[0]))
            and matches_path(pattern.removeprefix(domain))
        ]
        return max(matches)[2] if matches else None

    def matches_blocklist_path(entry_path):
        # Blocklist matching treats an empty URL path as the root path.
        return path == entry_path or (
            entry_path[-1:] in ("", "/") and (path or "/").startswith(entry_path)
        )

    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    rule = find_longest_match(rules, path.startswith)
    is_listed = bool(find_longest_match(entries, matches_blocklist_path))
    return (
        host,
        path,
        rule,
        is_listed,
        rules.get(rule, "block" if is_listed else "allow"),
    )


def test_random_urls_match_brute_force_reference(spark):
    rng = random.Random(8)

    def make_random_address(num_labels, num_segments):
        labels = rng.choices(["www", "example", "myexample", "a", "é"], k=num_labels)
        path = "".join(
            rng.choices(["/en", "/es", "/fr", "/EN", "/", "x"], k=num_segments)
        )
        return ".".join([*labels, rng.choice(["com", "net", "org"])]) + path

    rules = dict.fromkeys(["com/", "www.example.com/en/"], "allow")
    rules |= dict.fromkeys(["example.com/en/", "net/es/", "net/fr/"], "block")
    entries = [
        make_random_address(rng.randint(1, 2), rng.randrange(4)) for _ in range(60)
    ]
    prefixes, suffixes = ["http://", "https://WWW.", "ftp://", ""], [
        "",
        "",
        "?u=http://a.net/es/",
        "#/",
    ]
    urls = [None, ""] + [
        rng.choice(prefixes)
        + make_random_address(rng.randrange(4), rng.randrange(5))
        + rng.choice(suffixes)
        for _ in range(5000)
    ]

    classified_df = classify_urls(
        make_string_column_df(spark, "url", urls),
        make_string_column_df(spark, "entry", entries),
        rules,
    )

    actual_df = classified_df.orderBy("n").select(
        "host", "path", "rule", isnotnull("listed"), "verdict"
    )
    expected = [classify_url_reference(url, entries, rules) for url in urls]
    assert actual_df.collect() == expected
    assert {(rule, False) for rule in rules} | {(None, True)} <= {
        row[2:4] for row in expected
    }


def test_large_cascade_avoids_join_and_is_not_inlined_in_plan(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "best_size", lambda keys, hashes: 20 * 2**20)
    pages_df = spark.range(100_000).selectExpr(
        "id", "concat('http://site', id, '.test/a') AS url"
    )
    blocklist_df = spark.range(0, 100_000, 7).selectExpr(
        "concat('site', id, '.test') AS entry"
    )
    classified_df = classify_urls(pages_df, blocklist_df)
    assert classified_df.filter("(verdict = 'block') != (id % 7 = 0)").count() == 0
    assert (
        "Join" not in get_physical_plan(classified_df)
        and len(get_physical_plan(classified_df)) < 100_000
    )
    with pytest.raises(ValueError, match="bytes"):
        classify_urls(pages_df, blocklist_df, cascade_bytes=2**20)


def test_empty_inputs_and_invalid_rules(spark):
    pages_df = make_string_column_df(spark, "url", ["http://bad.test/"])
    blocklist_df = make_string_column_df(spark, "entry", BLOCKLIST_ENTRIES)
    assert classify_urls(pages_df.limit(0), blocklist_df).count() == 0
    assert classify_urls(pages_df, blocklist_df.limit(0)).first().verdict == "allow"
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, blocklist_df, {"test/": "maybe"})

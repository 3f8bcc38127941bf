"""Test distributed algorithms against brute force, using low limits to hit large-input paths."""

import math
import random
from collections import defaultdict
from statistics import median_low

import pytest

from fieldtoll.analytics.spellings import spelling_families, suggest_aliases
from fieldtoll.operators.graph import with_components
from fieldtoll.operators.ranking import (
    prefilter_top_candidates,
    median_per_key,
    top_rows,
)
from tests.support import build
from tests.support.compare import assert_tables_equal, run_named_sql


def components_by_merging(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_for_chains_stars_and_isolated_nodes(
    spark, edges_per_task
):
    rng = random.Random(2)
    nodes = rng.sample(range(-(2**60), 2**60), 600)
    chain_edges = list(zip(nodes[:200], nodes[1:200]))
    star_edges = [(nodes[200], leaf) for leaf in nodes[200:400]]
    random_edges = [tuple(rng.choices(nodes[400:], k=2)) for _ in range(90)]
    edges = build.table(
        {"one": "bigint", "other": "bigint"}, chain_edges + star_edges + random_edges
    )
    nodes_df = spark.createDataFrame(
        build.table({"node": "bigint"}, [(node,) for node in nodes])
    )

    components_df = with_components(
        nodes_df, "node", spark.createDataFrame(edges), edges_per_task
    )

    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    expected = components_by_merging(nodes, chain_edges + star_edges + random_edges)
    assert set(map(frozenset, nodes_by_component.values())) == expected


@pytest.mark.parametrize("rows_per_task", [1, 10_000])
def test_medians_are_exact_across_distributions(spark, rows_per_task):
    rng = random.Random(4)
    groups = {
        "spread": [rng.lognormvariate(0, 20) for _ in range(501)],
        "crowded": [1 + rng.random() * 1e-13 for _ in range(400)],
        "tied": [2.0] * 99 + [1.0, 3.0],
        "pair": [1.0, 2.0],
        "zero": [0.0, 0.0, 5.0],
        "overflowed": [1.0, math.inf, math.inf],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rates_df = spark.createDataFrame(
        build.table({"key": "string", "rate": "double"}, rows)
    )
    medians_df = median_per_key(rates_df, "key", "rate", rows_per_task)
    assert dict(medians_df.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    ("limit", "survivors"), [(1, 1), (2, 101), (150, 150), (160, 171)]
)
def test_candidate_prefilter_preserves_top_rows(spark, limit, survivors):
    values = [999, *[500] * 100, *range(50, 0, -1), *[None] * 20]
    table = build.table({"position": "bigint", "value": "bigint"}, enumerate(values, 1))
    df = spark.createDataFrame(table).repartition(6)
    candidates_df = prefilter_top_candidates(df, "value", limit, rows_per_task=1)
    top_df = top_rows(
        candidates_df, [candidates_df.value.desc_nulls_last(), "position"], limit
    )
    assert candidates_df.count() == survivors
    assert build.values(top_df, "row_no", "position") == [
        (n, n) for n in range(1, limit + 1)
    ]


def test_fuzzy_matching_agrees_with_all_pairs_comparison(spark):
    # Synthetic place names, deliberately garbled.
    rng = random.Random(6)

    def make_random_place():
        name = "".join(rng.choices("ABÑ\N{EAR OF RICE}", k=rng.randint(1, 9)))
        return rng.choice(["NORTH", "SOUTH"]), name

    long_names = [("NORTH", "X" * 90 + suffix) for suffix in ("", "A", "B", "AAA")]
    places = (
        [make_random_place() for _ in range(300)]
        + long_names
        + [("NORTH", None), (None, "A")]
    )
    rows = build.raw_rows(*[{"province": p, "municipality": m} for p, m in places])
    lookup = build.lookup(
        *[(*make_random_place(), "1") for _ in range(60)], (*long_names[1], "2")
    )
    aliases = build.alias_table(("a", "AB"))
    input_tables = {"loss_rows": rows, "code_lookup": lookup, "place_aliases": aliases}

    suggestions_df = suggest_aliases(
        *map(spark.createDataFrame, (rows, lookup, aliases))
    )
    assert_tables_equal(
        suggestions_df.toArrow(), run_named_sql("alias_suggestions", **input_tables)
    )
    clusters_df = spelling_families(spark.createDataFrame(rows))
    assert_tables_equal(
        clusters_df.toArrow(), run_named_sql("spelling_families", **input_tables)
    )

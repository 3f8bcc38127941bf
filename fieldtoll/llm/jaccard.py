"""Cluster near-duplicate documents by the Jaccard similarity of their word n-gram sets."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import IntegralType

from fieldtoll.core.columns import quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.expressions import text_or_empty
from fieldtoll.llm.frames import document_key
from fieldtoll.llm.shingles import map_shared_shingles, profile_shingle_sets
from fieldtoll.llm.sidecars import join_results_via_sidecars
from fieldtoll.llm.tiles import SET_SCHEMA, describe_sets, find_similarity_edges
from fieldtoll.operators.graph import with_components


class JaccardJoin(NamedTuple):
    """The annotated input rows (`documents`) and the similarity edges that group them (`links`)."""

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
    every_link: bool = False,
) -> JaccardJoin:
    """Link documents with Jaccard similarity of at least `percent` and find connected components.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingles are all sequences of
    `shingle_words` consecutive words, or the whole text if it is shorter. The join is exact, with
    no false positives or false negatives, barring 64-bit hash collisions.

    Adds or replaces the columns `n_shingles`, `component_id` (the minimum id in the component) and
    `is_first` (true for the one document per component with that id). `links` has the columns
    `one_id`, `other_id` and `similarity`. It holds enough edges to connect each component, with
    the minimum id representing all documents that have the same shingle set. `every_link` returns
    all similar pairs of distinct sets instead: up to n * n / 2 for a cluster of n near-duplicates.

    Text that is null or has no words has no shingles and is never linked. Text is never truncated,
    and the threshold is inclusive. Duplicate rows get identical results. Rows with a null id are
    linked as usual; a component containing only such rows has a null `component_id`.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("A shingle needs a word, and percent must be from 1 to 100.")
    node_id = _node_id(documents, id_column, text_column)
    texts = documents.select(
        node_id.alias("node"),
        col(quoted(id_column)).alias("id"),
        expr(text_or_empty(text_column)).alias("text"),
    )
    profiles = profile_shingle_sets(texts, shingle_words)
    ranked = profiles.selectExpr(
        "*", "struct(id IS NULL AS nameless, id, node) AS rank"
    )
    shingle_sets = materialize(
        ranked.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("node").alias("node"),
            F.min("rank").alias("first"),
            expr("count(*) copies"),
        )
    )
    describe = partial(describe_sets, percent=percent)
    candidates = map_shared_shingles(
        texts, profiles, shingle_sets, shingle_words, describe, SET_SCHEMA
    )
    links = find_similarity_edges(materialize(candidates), percent, every_link)

    assignments = (
        ranked.join(
            prepare_lookup_side(_min_rank_per_component(shingle_sets, links)),
            ["digest", "size"],
            "left",
        )
        .selectExpr("node AS document", "size", "coalesce(least, rank) AS first")
        .selectExpr("document", "size", "first.id", "first.node = document AS is_first")
    )
    clustered = join_results_via_sidecars(
        documents,
        node_id,
        assignments.distinct(),
        lambda result: {
            "n_shingles": f"{result}.size",
            "component_id": f"{result}.id",
            "is_first": f"{result}.is_first",
        },
    )
    for endpoint in ("one", "other"):
        links = links.join(
            shingle_sets.selectExpr(
                f"node AS {endpoint}", f"first.id AS {endpoint}_id"
            ),
            endpoint,
        )
    return JaccardJoin(clustered, links.select("one_id", "other_id", "similarity"))


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one row for each component's first document, with the columns `jaccard_join` adds."""
    clustered = jaccard_join(
        documents, id_column=id_column, text_column=text_column
    ).documents
    representatives = clustered.filter("is_first")
    if _has_unique_integer_ids(documents, id_column):
        return representatives
    return representatives.dropDuplicates([id_column, text_column])


def _has_unique_integer_ids(documents: DataFrame, id_column: str) -> bool:
    """Return whether every row has a unique, non-null integer id."""
    ids = documents.select(col(quoted(id_column)).alias("id"))
    is_integer = isinstance(ids.schema["id"].dataType, IntegralType)
    return is_integer and ids.selectExpr("count(DISTINCT id) = count(*)").first()[0]


def _node_id(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """Return a numeric node id for each document.

    Unique integer ids are preferred because they compress well and avoid reading the text.
    """
    if _has_unique_integer_ids(documents, id_column):
        return col(quoted(id_column)).cast("bigint")
    return xxhash64(document_key(id_column, text_column))


def _min_rank_per_component(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `size` and minimum component rank (`least`) per duplicated or linked set."""
    # Edges are partitioned by their first endpoint, so it must not be a cluster's hub (data skew).
    edges = links.select("other", "one")
    connected = materialize(
        with_components(shingle_sets, "node", edges, connected_only=True)
    )
    min_ranks = connected.groupBy("component").agg(F.min("first").alias("least"))
    node_ranks = connected.join(prepare_lookup_side(min_ranks), "component").select(
        "node", "least"
    )
    clustered = shingle_sets.join(node_ranks, "node", "left").filter(
        "copies > 1 OR least IS NOT NULL"
    )
    return clustered.selectExpr("digest", "size", "coalesce(least, first) AS least")

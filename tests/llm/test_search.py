import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldtoll.llm import queries
from fieldtoll.llm.search import TERM_PATTERN, Bm25, search
from fieldtoll.llm.sql import get_statement
from fieldtoll.llm.term_sharing import TermSharingGraph
from tests.llm.support import make_corpus, prose, table, with_conflicting_columns
from tests.support.compare import assert_tables_equal, connect


def tokenize(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force(documents, items, top=50, k1=200, b=50):
    term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if tokenize(text)
    ]
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    query_terms, hits = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score(tf, terms):
        length_norm = 100 - b + b * tf.total() * n_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm // 10))
            for term in terms & tf.keys()
        )

    for item_id, terms in query_terms.items():
        scored = sorted(
            (-score(tf, terms), n is None, n or 0, n) for n, tf in term_freqs
        )[:top]
        ranked = enumerate(scored, 1)
        hits += [
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, _, _, n) in ranked
            if neg_score < 0
        ]
    return Counter(hits)


def run_search(spark, documents, items, **options):
    items_df = table(spark, items, "item_id bigint, text string")
    return Counter(
        map(tuple, search(make_corpus(spark, documents), items_df, **options).collect())
    )


@pytest.mark.parametrize("seed", range(20))
def test_graph_scores_match_item_term_membership(seed):
    rng = random.Random(seed)
    items = [rng.sample(range(30), rng.randint(1, 20)) for _ in range(seed * 3)]
    items.append(list(range(30)))
    terms = np.arange(30)
    membership = TermSharingGraph(items).scores(terms, terms, np.ones(30, np.int64), 30)
    assert membership.tolist() == [
        [int(term in item) for term in terms] for item in items
    ]


def test_shared_term_set_is_summed_once():
    single_term_items = [[term] for term in range(16)]
    graph = TermSharingGraph(
        single_term_items + [[*range(16), 16 + i] for i in range(100)]
    )
    assert sum(map(len, graph.levels)) == 15 + 100


def test_identical_items_share_root_node():
    graph = TermSharingGraph([[0, 1, 2], [0, 1, 2], [1, 3], [2]])
    assert graph.roots[0] == graph.roots[1] != graph.roots[2]


def test_tied_scores_across_tasks_and_blocks(spark, small_tasks):
    texts = [
        prose(0 if n % 3 == 0 else n, 30 if n % 3 == 0 else n % 40, 60)
        for n in range(300)
    ]
    documents = list(enumerate(texts))
    random.Random(1).shuffle(documents)
    items = [(n, prose(n, 1 + n % 12, 70)) for n in range(24)]
    assert run_search(
        spark, documents, items, top=5, terms_per_block=70
    ) == brute_force(documents, items, 5)


def test_edge_case_rows_with_custom_bm25_parameters(spark):
    documents = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (4, "Été ÉTÉ x_y 漢字 a1\x00B"),
        (5, "x"),
        (5, "x"),
        (None, "x"),
        (-7, "X"),
        (6, "y" * 300_000 + " " + "x b " * 100_000),
        (8, "y"),
    ]
    items = [
        (1, "x X x"),
        (1, "b"),
        (None, "Été"),
        (2, None),
        (3, ""),
        (4, "xy été"),
        (5, "漢字"),
    ]
    expected = brute_force(documents, items, k1=125, b=75)
    assert run_search(spark, documents, items, scoring=Bm25(125, 75)) == expected
    assert {item_id for item_id, *_ in expected} == {1, None, 5}


def test_term_in_every_document_returns_no_hits(spark):
    assert not run_search(spark, list(enumerate(["the"] * 600)), [(1, "the")])


@pytest.mark.parametrize("documents, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, documents, items):
    assert not run_search(spark, documents, items)


def test_custom_column_names_string_ids_and_conflicting_columns(spark):
    rows = [("b", "red fox"), ("a", "red fox"), ("c", "dog")]
    documents = table(spark, rows, "id string, text string")
    documents = with_conflicting_columns(
        documents.toDF("my.id", "my.text"), "doc_id", "text", "score"
    )
    items = table(spark, [("q", "fox")], "item_id string, text string")
    items = with_conflicting_columns(items, "item", "terms", "block")
    hits = search(documents, items, id_column="my.id", text_column="my.text").collect()
    assert sorted(hit[:3] for hit in hits) == [("q", 1, "a"), ("q", 2, "b")]


def test_query_matches_brute_force_and_reference_sql(spark, data_dir):
    hits = queries.ranked_search(spark, data_dir).toArrow()
    assert_tables_equal(
        hits, connect(data_dir).sql(get_statement("best_matches")).to_arrow_table()
    )
    documents, items = (
        list(
            zip(
                *pq.read_table(f"{data_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    assert Counter(zip(*hits.to_pydict().values())) == brute_force(documents, items)

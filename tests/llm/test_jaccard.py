import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtoll.llm import parcels, queries, shingles, tiles
from fieldtoll.llm.jaccard import jaccard_join
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    prose,
    with_conflicting_columns,
)


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(1, len(words) - size + 1))
        if words
    }


def brute_force(texts, size=5, percent=75):
    """Return each text's index, shingle count and component ID using exact pairwise Jaccard.

    The component ID is the smallest index in the text's connected component.
    """
    sets = [shingle_set(text, size) for text in texts]
    inverted_index = defaultdict(list)
    component_ids = np.arange(len(texts))
    for i, doc_set in enumerate(sets):
        for j, overlap in Counter(
            n for shingle in doc_set for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= percent * (len(doc_set) + len(sets[j]) - overlap):
                low, high = sorted(component_ids[[i, j]])
                component_ids[component_ids == high] = low
        for shingle in doc_set:
            inverted_index[shingle].append(i)
    return [(n, len(doc_set), component_ids[n]) for n, doc_set in enumerate(sets)]


def apply_random_edits(text, rng, n_edits, vocabulary=30):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        inserted = [f"x{rng.randrange(vocabulary)}"] * rng.randrange(2)
        words[pos : pos + rng.randrange(2)] = inserted
    return " ".join(words)


def collect_results(joined):
    return sorted(
        joined.documents.select("doc_id", "n_shingles", "component_id").collect()
    )


@pytest.mark.parametrize("size, percent", [(5, 75), (1, 60)])
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(tiles, "TILE_SIDE", 16)
    monkeypatch.setattr(tiles, "CROWD", 20)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 3000)
    monkeypatch.setattr(shingles, "MOST_COMMON", 50)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rng, texts = random.Random(size), []
    for cluster, (n_docs, n_words) in enumerate(
        [(150, 70), (40, 130), *[(4, 64)] * 25]
    ):
        texts += [
            apply_random_edits(prose(cluster, n_words), rng, n % 5)
            for n in range(n_docs)
        ]
    texts += [" ".join(prose(100, 400).split()[n : n + 60]) for n in range(0, 340, 7)]
    texts += [f"{prose(101, 60)} {prose(200 + n, n % 25)}" for n in range(90)]
    texts += [prose(n, n % 12, 14) for n in range(120)]
    rng.shuffle(texts)

    joined = jaccard_join(make_corpus(spark, texts), size, percent)
    assert collect_results(joined) == brute_force(texts, size, percent)
    for left_id, right_id, similarity in joined.links.collect():
        left = shingle_set(texts[left_id], size)
        right = shingle_set(texts[right_id], size)
        assert similarity == len(left & right) / len(left | right) >= percent / 100


def test_every_link_option_returns_all_similar_pairs(spark):
    rng = random.Random(3)
    texts = list(
        dict.fromkeys(apply_random_edits(prose(1, 70), rng, n % 4) for n in range(120))
    )
    similar_pairs = {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(map(shingle_set, texts)), 2
        )
        if 4 * len(left & right) >= 3 * len(left | right)
    }
    edges = jaccard_join(make_corpus(spark, texts), every_link=True).links.collect()
    assert len(similar_pairs) > 500
    assert sorted(tuple(sorted(edge[:2])) for edge in edges) == sorted(similar_pairs)


def test_large_cluster_emits_one_edge_per_near_duplicate(spark):
    texts = [f"{prose(1, 60)} ending {n}" for n in range(3000)] + [prose(2, 60)] * 1500
    joined = jaccard_join(make_corpus(spark, texts))
    assert Counter(row.component_id for row in collect_results(joined)) == {
        0: 3000,
        3000: 1500,
    }
    assert joined.links.count() == 2999


def test_null_empty_duplicate_tied_and_very_long_rows(spark):
    long_text = prose(1, 150_000)
    words = prose(2, 30).split()
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "", 0, 3),
        (4, "Two\tWORDS ", 1, 4),
        (5, "two words", 1, 4),
        (5, "two words", 1, 4),
        (5, "two wörds", 1, 5),
        (6, "two wÖrds", 1, 6),
        (None, "two words", 1, 4),
        (None, "nameless", 1, None),
        (7, " ".join(words[:7]), 3, 7),
        (8, " ".join(words[:8]), 4, 7),
        (9, " ".join(words[:10]), 6, 9),
        (10, long_text, 149_996, 10),
        (11, f"{long_text} and more", 149_998, 10),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, [case[:2] for case in cases]), "n_shingles"
    )
    result = jaccard_join(documents).documents
    assert_conflicting_columns_preserved(result)
    rows = result.select("doc_id", "text", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, rows)) == Counter(cases)


def test_empty_table(spark):
    joined = jaccard_join(make_corpus(spark, []))
    assert joined.documents.count() == joined.links.count() == 0


def test_bitmap_filter_keeps_all_similar_pairs_and_prunes_most_dissimilar_pairs():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000)
    sets = [
        hashes[start : start + size]
        for size in (500, 520, 640)
        for start in range(0, 400, 5)
    ]
    signatures = pa.table(
        {
            "size": list(map(len, sets)),
            "n_shared": list(map(len, sets)),
            "signature": [
                tiles._build_signature(hash_set, len(hash_set)) for hash_set in sets
            ],
        }
    )
    candidates = set(
        tiles._SignatureBitmaps(signatures, 75).possible_partners(
            0, np.arange(len(sets))
        )
    )
    for n, other in enumerate(sets):
        similarity = len(np.intersect1d(sets[0], other)) / len(
            np.union1d(sets[0], other)
        )
        assert (
            n in candidates
            if similarity >= 0.75
            else similarity > 0.68 or n not in candidates
        )


def test_query_matches_brute_force(spark, data_dir):
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert sorted(queries.ngram_jaccard_join(spark, data_dir).collect()) == brute_force(
        texts
    )

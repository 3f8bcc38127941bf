import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtoll.llm import queries
from fieldtoll.llm.ngram_buckets import hash_ngrams
from fieldtoll.llm.resampling import (
    Features,
    resample_documents,
    select_sampled_documents,
    fit_importance,
    with_importance,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    prose,
    with_conflicting_columns,
)


def buckets_of(text, length, buckets=10_000):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    starts = range(len(words) - length + 1)
    return [
        zlib.crc32(b" ".join(words[start : start + length])) % buckets
        for start in starts
    ]


def extract_features(text):
    return [bucket for length in (1, 2, 3) for bucket in buckets_of(text, length)]


def brute_force(documents, target, percent=5, min_words=20):
    raw_counts = Counter(
        bucket for _, text in documents for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in extract_features(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * raw_total
                / ((raw_counts[n] + 1) * target_total)
            )
        )
        for n in range(10_000)
    ]
    rows, eligible_rows = [], []
    for doc_id, text in documents:
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        features = extract_features(text)
        weight = sum(log_ratios[bucket] for bucket in features)
        rows.append([doc_id, len(features), weight, weight + gumbel_noise, None])
        if len(buckets_of(text, 1)) >= min_words:
            eligible_rows.append(rows[-1])
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible_rows[: percent * len(eligible_rows) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def run_resampling(spark, documents, target, **options):
    corpus = make_corpus(spark, documents)
    result = resample_documents(
        corpus, fit_importance(corpus, make_corpus(spark, target)), **options
    )
    projected = result.select("document.id", "n_features", "weight", "score", "rank")
    return Counter(map(tuple, projected.collect()))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("aAbZ9é漢🙂 _\n\x00.", max_size=30) | st.text(max_size=9), max_size=6
    )
)
def test_buckets_match_crc32_of_ngram_text(texts):
    for length, ngrams in enumerate(
        hash_ngrams(pa.array(texts, pa.string()), 4, 2**22), 1
    ):
        buckets = ngrams.buckets[ngrams.indices].tolist()
        per_text = [
            buckets[start:end] for start, end in zip(ngrams.offsets, ngrams.offsets[1:])
        ]
        assert per_text == [buckets_of(text, length, 2**22) for text in texts]


def test_many_tasks_and_tied_scores(spark, small_tasks):
    documents = [(n, prose(n % 3 and n, 19 + (n % 3 == 0) + n % 2)) for n in range(900)]
    expected = brute_force(documents, [prose(0, 25)], percent=60)
    assert run_resampling(spark, documents, [prose(0, 25)], percent=60) == expected
    scores = [score for *_, score, rank in expected if rank]
    assert len(set(scores)) < len(scores)


def test_edge_case_rows(spark):
    text = prose(1, 30)
    documents = [
        (1, None),
        (2, ""),
        (3, " ?"),
        (4, text),
        (4, text),
        (None, text),
        (4, "One"),
    ]
    documents += [(-5, "x" * 200_000 + " " + prose(2, 50_000))]
    target = [text, None, ""]
    options = {"percent": 80, "min_words": 1}
    assert run_resampling(spark, documents, target, **options) == brute_force(
        documents, target, **options
    )


@pytest.mark.parametrize(
    "documents, target", [([], ["a b"]), ([(1, prose(1, 30))], [])]
)
def test_empty_tables(spark, documents, target):
    assert run_resampling(spark, documents, target) == brute_force(documents, target)


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    texts = [prose(n, 40, 30 if n % 10 == 0 else 5000) for n in range(200)]
    corpus = with_conflicting_columns(
        make_corpus(spark, texts), "rank", "weight", "score", "row"
    )
    model = fit_importance(corpus, make_corpus(spark, [prose(-1, 20_000, 30)]))
    sampled = select_sampled_documents(
        corpus, resample_documents(corpus, model, percent=10)
    )
    assert sorted(row.doc_id for row in sampled.collect()) == list(range(0, 200, 10))
    assert sorted(row["rank"] for row in sampled.collect()) == list(range(1, 21))
    assert_conflicting_columns_preserved(sampled)
    assert_conflicting_columns_preserved(with_importance(corpus, model))


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError, match="buckets"):
        Features(buckets=2**30)


def test_query_matches_brute_force(spark, data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    target = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected = brute_force(list(zip(documents["doc_id"], documents["text"])), target)
    assert (
        Counter(map(tuple, queries.importance_resampling(spark, data_dir).collect()))
        == expected
    )

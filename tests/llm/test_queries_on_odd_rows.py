"""Check query digests and counts against pure-Python references on a small edge-case corpus."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtoll.llm import queries
from fieldtoll.llm.bpe import Encoder
from fieldtoll.llm.training_order import permute
from tests.llm.support import prose

BENCHMARK_ITEMS = {
    2: prose(2, 30),
    10: prose(10, 15).upper(),
    3: "Just: three words",
    4: None,
    5: "?",
}


def make_synthetic_texts():
    rng = random.Random(6)
    lines = [
        *filter(None, BENCHMARK_ITEMS.values()),
        " Shared line\t",
        "shared LINE",
        "",
        "#1 <é> a|b",
    ]
    lines += ["again and again " * 20, BENCHMARK_ITEMS[2][:70]]
    texts = [
        "\n".join(
            [prose(100 + n, rng.choice([3, 60, 400])), *rng.choices(lines, k=n % 5)]
        )
        for n in range(80)
    ]
    return dict(enumerate([None, "", " \n", *texts, texts[-1]]))


TEXTS = make_synthetic_texts()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents = {
        "doc_id": list(TEXTS),
        "text": list(TEXTS.values()),
        "lang": ["xx"] * len(TEXTS),
    }
    pq.write_table(pa.table(documents), path / "documents.parquet")
    items = {"item_id": list(BENCHMARK_ITEMS), "text": list(BENCHMARK_ITEMS.values())}
    pq.write_table(pa.table(items), path / "benchmark.parquet")
    return str(path)


def assert_rows_match(result, compute_expected):
    expected = [
        (doc_id, *compute_expected(text or "")) for doc_id, text in TEXTS.items()
    ]
    assert sorted(row[: len(expected[0])] for row in result.collect()) == expected


def test_benchmark_decontamination(spark, folder):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def compute_expected(text):
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for item_id, item in zip(
            BENCHMARK_ITEMS, map(tokenize, BENCHMARK_ITEMS.values())
        ):
            size = min(13, len(item))
            ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in ngrams
            ):
                hits.update(range(start, start + size))
                item_ids.add(str(item_id))
        is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
        return (
            len(words),
            len(hits),
            len(item_ids),
            digest(",".join(sorted(item_ids))),
            is_contaminated,
        )

    assert_rows_match(
        queries.benchmark_decontamination(spark, folder), compute_expected
    )


def test_quality_rules(spark, folder):
    def compute_expected(text):
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            i + n
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for n in range(3)
        }
        return (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated),
            len(words) < 50 or 2 * len(repeated) > len(words),
        )

    assert_rows_match(queries.quality_rules(spark, folder), compute_expected)


def test_line_dedup(spark, folder):
    def normalize(line):
        return line.encode().strip().lower()

    keys_per_doc = [
        set(map(normalize, (text or "").split("\n"))) for text in TEXTS.values()
    ]
    doc_freq = Counter(key for keys in keys_per_doc for key in keys if key)

    def compute_expected(text):
        lines = text.split("\n")
        retained_lines = [line for line in lines if doc_freq[normalize(line)] < 10]
        return (
            len(lines),
            len(lines) - len(retained_lines),
            digest("\n".join(retained_lines)),
        )

    assert_rows_match(queries.line_dedup(spark, folder), compute_expected)


def test_training_order(spark, folder, vocabulary):
    encoded = (
        Encoder(vocabulary).encode(pa.array(TEXTS.values()).fill_null("")).to_pylist()
    )
    stream = [token for ids in encoded for token in (*ids, vocabulary.end_of_document)]
    stream += [vocabulary.end_of_document] * (-len(stream) % 2048)
    sequences = np.array(stream, "<u2").reshape(-1, 2048)
    slots = permute(np.arange(len(sequences)), len(sequences), queries.SHUFFLE_KEY)
    expected = {
        slot: hashlib.sha256(tokens).hexdigest()
        for slot, tokens in zip(slots, sequences)
    }
    assert (
        dict(queries.training_order(spark, folder)["slot", "data_sha256"].collect())
        == expected
    )

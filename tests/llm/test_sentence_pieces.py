import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtoll.llm import queries
from fieldtoll.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from fieldtoll.llm.prefix_table import PrefixTable
from fieldtoll.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a▁b ▁",
    "<s> </s><unk><0x41>",
    "if (x) {\r\n\treturn;\r\n}\x00",
    "漢字 🙂 naïve é � 2024",
    "a" * 100_001,
    " " * 5_003 + "x",
    "thereitisandthenitwent" * 10_000,
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def apply_merges(word, scores):
    parts = list(word)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        pos = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(40))
def test_last_pieces_match_naive_bpe_with_tied_or_unordered_scores(seed):
    rng = random.Random(seed)
    pieces = ["".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)]
    scores = {piece: float(rng.randrange(4)) for piece in pieces}
    prefixes = PrefixTable(PieceModel({}, scores, {}, []))
    for _ in range(10):
        word = "".join(rng.choices("aaabbbc", k=30))
        expected = [apply_merges(word[: end + 1], scores)[-1] for end in range(30)]
        assert prefixes.last_pieces(word) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(max_size=40) | st.text(" ▁eth.=-\r\n", max_size=80), max_size=5)
)
def test_encoding_arbitrary_text_matches_sentencepiece(encoder, library, texts):
    expected = [library.encode(text) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoding_each_piece_in_context_matches_sentencepiece(model, encoder, library):
    rng, pieces = random.Random(3), list(model.ids)
    texts = [
        rng.choice(pieces) + piece + rng.choice(pieces).strip() for piece in pieces
    ]
    texts += [
        " " * count + suffix for count in range(70) for suffix in ("", "the", "漢")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_edge_case_and_duplicate_texts_round_trip(spark, small_tasks, model, library):
    documents = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS * 2), "token_ids", "decoded"
    )
    result = decode_pieces(encode_pieces(documents, model), model)
    rows = result.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert_conflicting_columns_preserved(result)
    assert "Exchange" not in get_physical_plan(result)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(5)
    pool = [
        0,
        1,
        2,
        *model.byte_ids.values(),
        *[model.ids[p] for p in (" ", "  ", " a", "a")] * 30,
    ]
    sequences = [
        rng.choices(pool + [0, 1, 2] * 20, k=rng.randint(1, 6)) for _ in range(2000)
    ]
    tokens_df = table(spark, [(ids,) for ids in sequences], "token_ids array<int>")
    for row in decode_pieces(tokens_df, model).collect():
        assert row.decoded == library.decode(row.token_ids)


def test_invalid_ids_invalid_utf8_and_empty_input(spark, model, library):
    rows = [(None,), ([],), ([None, -1, 32_000, 2**40, model.ids[" a"]],)]
    decoded = decode_pieces(table(spark, rows, "token_ids array<bigint>"), model)
    assert [row.decoded for row in decoded.collect()] == ["", "", "a"]
    # The input is deliberately invalid UTF-8.
    encoded = encode_pieces(spark.sql("SELECT string(X'61FF62') AS text"), model)
    assert encoded.first().token_ids == library.encode("a�b")
    assert (
        decode_pieces(encode_pieces(make_corpus(spark, []), model), model).collect()
        == []
    )


def test_model_settings_are_applied_or_rejected(model_file, tmp_path):
    patched = tmp_path / "changed.model"
    # In protobuf, a field appended to a message overrides its earlier value.
    without_leading_space = b"\x1a\x02\x18\x00"
    unigram = b"\x12\x02\x18\x01"
    patched.write_bytes(model_file.read_bytes() + without_leading_space)
    texts = ["the end", " the end"]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(patched)).encode(
        texts
    )
    assert (
        PieceEncoder(PieceModel.load(patched)).encode(pa.array(texts)).to_pylist()
        == expected
    )
    patched.write_bytes(model_file.read_bytes() + unigram)
    with pytest.raises(ValueError, match="does not merge"):
        PieceModel.load(patched)


def test_query_matches_sentencepiece(spark, data_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "")
        ids_csv = ",".join(map(str, ids))
        decoded = library.decode(ids) or ""
        expected.append((row["doc_id"], len(ids), digest(ids_csv), digest(decoded)))
    assert sorted(queries.sentence_piece_encoding(spark, data_dir).collect()) == sorted(
        expected
    )

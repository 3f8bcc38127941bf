import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fieldtoll.llm import queries
from fieldtoll.llm.arrays import BATCH_BYTES, limit_arrow_batch_size
from fieldtoll.llm.bpe import (
    PIECE_PATTERN,
    Encoder,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    table,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "own", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoding(vocabulary).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aesT t'.,1٣é語😀\n\t\r\x1c\x85\xa0 ́\0", max_size=30), max_size=30
    )
)
def test_encoding_matches_tiktoken(encoder, expected_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert list(encoder.count(pa.array(texts, pa.string()))) == list(map(len, encoded))


def test_merges_lowest_rank_first_then_leftmost():
    vocabulary = Vocabulary(
        {**BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    token_ids = (
        Encoder(vocabulary).encode(pa.array(["abc", "aaa", "xyz", "xyzz"])).to_pylist()
    )
    assert token_ids == [[97, 256], [258, 97], [259], list(b"xyzz")]


@pytest.mark.parametrize("seed", range(4))
def test_encoding_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    vocabulary = Vocabulary(
        {**BYTE_RANKS, **{token: 256 + i for i, token in enumerate(tokens)}}
    )
    texts = [
        "".join(rng.choices("abc", k=size)) for size in [*range(70)] * 5 + [1023, 1024]
    ]
    expected = make_tiktoken_encoding(vocabulary).encode_ordinary_batch(texts)
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected


def test_null_empty_duplicate_and_very_long_texts_round_trip(
    spark, vocabulary, expected_ids
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "ab" * 20_000,
        "many words " * 100_000,
    ]
    decoded_df = decode_tokens(
        encode_texts(make_corpus(spark, texts), vocabulary), vocabulary
    )
    for row, text in zip(decoded_df.orderBy("doc_id").collect(), texts, strict=True):
        assert row.token_ids == expected_ids(text or "")
        assert row.decoded == (text or "").encode()


def test_decode_skips_null_invalid_and_special_token_ids(
    spark, vocabulary, expected_ids
):
    rows = [
        (None,),
        ([None, -1, 10**6, vocabulary.end_of_document, *expected_ids("ok")],),
    ]
    decoded_df = decode_tokens(table(spark, rows, "token_ids array<int>"), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [b"", b"ok"]


def test_encode_handles_empty_input_conflicting_columns_and_invalid_utf8(
    spark, vocabulary, expected_ids
):
    assert encode_texts(make_corpus(spark, []), vocabulary).collect() == []
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_df = with_conflicting_columns(
        spark.sql("SELECT string(x'61ff') AS text"), "token_ids"
    )
    result_df = encode_texts(invalid_df, vocabulary)
    assert_conflicting_columns_preserved(result_df)
    assert result_df.first().token_ids == expected_ids("a�")


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_arrow_batch_size_is_limited_for_long_texts(spark):
    limit_arrow_batch_size(spark)
    batch_size_udf = arrow_udf(
        lambda texts: pa.repeat(texts.nbytes, len(texts)), "bigint"
    )
    texts_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    assert (
        texts_df.select(F.max(batch_size_udf("text"))).first()[0]
        < BATCH_BYTES + 1_100_000
    )


def test_bpe_query_matches_tiktoken(spark, data_dir, expected_ids):
    expected = set()
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        token_ids = expected_ids(row["text"])
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, token_ids)), row["text"])
        )
        expected.add((row["doc_id"], len(token_ids), *digests))
    assert set(queries.byte_pair_encoding(spark, data_dir).collect()) == expected

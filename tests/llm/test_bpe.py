import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm import vocabularies
from casewright.llm.bpe import BytePairCodec, byte_pair_encode
from casewright.llm.perfect_hash import MinimalPerfectHash
from casewright.llm.vocabularies import (
    SPLIT_PATTERN,
    TOKEN_IDS_TYPE,
    TokenCache,
    parse_ranks,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_PROSE,
    make_documents_df,
    make_edge_case_rows,
    generate_random_prose,
    sort_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(read_vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@settings(deadline=None, max_examples=50)
@given(
    st.sets(st.binary(max_size=5), min_size=1, max_size=60),
    st.sets(st.binary(max_size=5)),
)
def test_perfect_hash_is_bijective_and_rejects_unknown_keys(keys, other_keys):
    hash_table = MinimalPerfectHash(list(keys))
    assert sorted(hash_table.find(pa.array(keys, pa.binary()))) == list(
        range(len(keys))
    )
    assert set(hash_table.find(pa.array(other_keys - keys, pa.binary()))) <= {-1}


@settings(deadline=None)
@given(piece=st.text("aehinst", min_size=1, max_size=40))
def test_merges_are_ordered_by_rank_then_position(ranks, library, piece):
    assert byte_pair_encode(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_full_token_cache_still_encodes_every_word(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 6)
    cache = TokenCache(
        lambda words: pa.array(
            [list(word) for word in words.to_pylist()], TOKEN_IDS_TYPE
        )
    )
    for words in ([b"ab", b"cde", b"ab", b"fgh"], [], [b"fgh", b"ab", b"z"]):
        assert cache(pa.array(words, pa.binary())).to_pylist() == [
            list(word) for word in words
        ]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, library):
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            SAMPLE_PROSE,
            "ab" * 10_000,
            generate_random_prose(random.Random(1), 450_000),
            "end",
        ]
    )
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    round_trip_df = docs.select("doc_id", codec.round_trip().alias("coded")).select(
        "doc_id", "coded.*"
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(round_trip_df.collect()) == sort_rows(expected)


def test_pretokenization_matches_tiktoken_for_unicode_planes_0_to_3(
    spark, codec, library
):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # A contraction is a separate pre-token after a letter or digit, but not after any other character.
    texts = [
        "'s ".join(characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    encoded_rows = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", codec.encode())
        .collect()
    )
    assert len(encoded_rows) == len(texts)
    assert [
        doc_id
        for doc_id, ids in encoded_rows
        if ids != library.encode_ordinary(texts[doc_id])
    ] == []


def test_separate_encode_and_decode_calls_round_trip(spark, codec):
    decoded_df = make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", codec.decode(codec.encode())
    )
    assert [text for _, text in sorted(decoded_df.collect())] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


def test_custom_split_pattern_is_applied_to_full_text(spark, ranks):
    pattern = r"\S+\s*|\s+"
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (ids,) = (
        make_documents_df(spark, [(1, SAMPLE_PROSE)])
        .select(BytePairCodec(ranks, pattern).encode())
        .first()
    )
    assert ids == reference_encoding.encode_ordinary(SAMPLE_PROSE)


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark, codec):
    ids_df = spark.createDataFrame(
        [([64],), ([64, 50_256],), ([-1],), ([None],), ([],), (None,)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        b"a",
        None,
        None,
        None,
        b"",
        b"",
    ]


def test_invalid_utf8_is_read_as_replacement_character(spark, codec):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert invalid_df.select(codec.round_trip()["decoded"]).first()[0] == "a�b".encode()


def test_empty_input_returns_no_rows(spark, codec):
    assert make_documents_df(spark, []).select(codec.round_trip()).collect() == []

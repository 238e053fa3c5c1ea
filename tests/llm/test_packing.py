import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casewright.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from casewright.llm.vocabularies import split_words, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_PROSE,
    make_documents_df,
    make_edge_case_rows,
    generate_random_prose,
    sort_rows,
    add_conflicting_columns,
)

BYTE_BPE_TOKENIZER_FILE = "byte_bpe_50k.json"


def load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(read_vocabulary(name).decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(BYTE_BPE_TOKENIZER_FILE)


def compute_expected_pieces(tokenizer: Tokenizer, rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def get_validated_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece["offset"]):
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    assert pack_best_fit([5, 7, 3, 5, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text("a's1.é  \n\t  　\x85я", max_size=12), min_size=1, max_size=4
    )
)
def test_word_splitting_preserves_tokenization(tokenizer, texts):
    words, bounds = split_words(pa.array(["unused", *texts])[1:], at_punctuation=True)
    for text, start, end in zip(texts, bounds, bounds[1:]):
        ids_per_word = [
            tokenizer.encode(word.decode()).ids for word in words[start:end].to_pylist()
        ]
        assert sum(ids_per_word, []) == tokenizer.encode(text).ids


@pytest.mark.parametrize("vocabulary", [BYTE_BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_assembled_sequences_match_packing_plan(spark, vocabulary):
    boundary_texts = [" the" * count for count in (62, 63, 64, 127)]
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            generate_random_prose(random.Random(2), 30_000),
            SAMPLE_PROSE,
        ]
    )
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(make_documents_df(spark, rows)),
        vocabulary,
        end_id=0,
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    packed_rows = packed_df.collect()
    assert sort_rows(piece[:5] for piece in packed_rows) == sort_rows(
        compute_expected_pieces(load_tokenizer(vocabulary), rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        get_validated_sequence_lengths(packed_rows, 64)
    )
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in packed_rows
    )


def test_merges_underfilled_bins_across_groups(unhelpful_spark):
    pieces_df = unhelpful_spark.range(2000).selectExpr(
        "id AS item", "1 + id % 9 AS length", "'stale' AS offset"
    )
    packed_rows = pack_pieces(pieces_df, capacity=1000, group_items=20).collect()
    assert sorted(piece.item for piece in packed_rows) == list(range(2000))
    lengths = get_validated_sequence_lengths(packed_rows, 1000)
    assert len(lengths) <= 1.4 * math.ceil(sum(lengths) / 1000)


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack_pieces(
        spark.range(300).selectExpr("6 AS length"), capacity=10, group_items=20
    )
    assert get_validated_sequence_lengths(packed_df.collect(), 10) == [6] * 300


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 1 to 10"):
        pack_pieces(spark.range(1).selectExpr("11 AS length"), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, []), BYTE_BPE_TOKENIZER_FILE, end_id=0
        )
    ).isEmpty()

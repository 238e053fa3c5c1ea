"""Byte-level BPE encoding and decoding as column functions. No shuffle is required.

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash resolves pre-tokens that are
already in the vocabulary. The rest are merged from their bytes using a linked list and a min-heap of pair ranks,
so an n-byte pre-token takes O(n log n) time even for large n. Each task caches the words it has encoded, so most
are split and looked up only once.
"""

import sys
from collections.abc import Iterator, Mapping
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from casewright.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    to_list_array,
    concat_lists,
    iter_text_slices,
)
from casewright.llm.corpus import text_or_empty
from casewright.llm.perfect_hash import MinimalPerfectHash
from casewright.llm.vocabularies import (
    SPLIT_PATTERN,
    TokenCache,
    split_words,
    parse_ranks,
    read_vocabulary,
)

# A code point that is unassigned in every Unicode version.
NONCHARACTER = 0x10FFFF


@cache
def _build_unicode_compat_table() -> dict[int, int]:
    """Build a translation table that masks letters and digits recognized by ``regex`` but not yet by tiktoken.

    Rank files are used with tiktoken, which treats these characters as unassigned, so splitting here must match.
    """
    letters_and_digits = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    non_alnum_encoding = tiktoken.Encoding(
        "others",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return dict.fromkeys(
        map(
            ord,
            non_alnum_encoding.decode(
                non_alnum_encoding.encode_ordinary(letters_and_digits)
            ),
        ),
        NONCHARACTER,
    )


def byte_pair_encode(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token ids by merging adjacent pairs, lowest rank first and leftmost on ties."""
    size, get_rank = len(pretoken), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle == size or next_pos[middle] != end:
            continue
        # Point the merged right-hand part past the end to invalidate the heap entries that start with it.
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class BytePairCodec:
    """A BPE encoder and decoder over ranked byte strings. Special tokens are treated as ordinary text.

    Rows are processed independently, so duplicates are preserved and other columns are ignored. Null or empty
    text encodes to an empty array, and a null or empty id array decodes to empty bytes.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._recent = _build_unicode_compat_table()
        self._whole_tokens = MinimalPerfectHash(list(ranks))
        self._id_in_slot = np.array(
            [ranks[token] for token in self._whole_tokens.keys.to_pylist()], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        return cls(parse_ranks(read_vocabulary(rank_file)), pattern)

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token ids."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encode_batches(batches)

        return bpe_encode(text_or_empty(text_col))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to bytes. Rows with a null or out-of-vocabulary id decode to null."""

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(pc.list_value_length(id_lists)):
                    yield self._spell(id_lists[row_slice])

        return bpe_decode(ids)

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and then decode in a single Python UDF call, returning the struct ``(ids, decoded)``."""

        @arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode_batches(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._spell(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(text_or_empty(text_col))

    def _encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encode_words = TokenCache(self._encode_texts)
        for texts in iter_text_slices(batches):
            if self._pattern.pattern == SPLIT_PATTERN:
                words, offsets = split_words(texts, at_punctuation=True)
                yield concat_lists(encode_words(words), offsets)
            else:
                yield self._encode_texts(texts)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or (masked_text := text.translate(self._recent)) == text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        pretoken_lists = pa.array(
            map(self._split, texts.cast(pa.string()).to_pylist()), pa.list_(pa.binary())
        )
        pretokens = pretoken_lists.values.dictionary_encode()
        return concat_lists(
            self._look_up(pretokens.dictionary).take(pretokens.indices),
            pretoken_lists.offsets.to_numpy(),
        )

    def _look_up(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        slots = self._whole_tokens.find(pretokens)
        in_vocab = slots >= 0
        merged_ids = [
            byte_pair_encode(pretoken, self._ranks)
            for pretoken in pretokens.filter(~in_vocab).to_pylist()
        ]
        sizes = np.ones(len(pretokens), np.int64)
        sizes[~in_vocab] = [len(ids) for ids in merged_ids]
        ids = np.repeat(self._id_in_slot[slots], sizes)
        ids[np.repeat(~in_vocab, sizes)] = np.fromiter(
            chain.from_iterable(merged_ids), np.int32
        )
        return to_list_array(ids, sizes_to_offsets(sizes))

    def _spell(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, sizes_to_offsets(sizes)), b"")

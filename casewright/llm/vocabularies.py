"""Load public tokenizer vocabularies and cache token ids so that a task tokenizes each distinct word only once.

Vocabulary files are read on the driver and serialized with the tasks, so executors do not need a local copy.
"""

import base64
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.batches import from_byte_buffer, to_byte_buffer

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The published pre-tokenization regex used by the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible UTF-8 leading bytes of a control or whitespace character.
MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# Maximum total size, in bytes, of the distinct words cached per task.
MEMO_BYTES = 3 * 1024 * 1024


def read_vocabulary(name: str) -> bytes:
    """Read a vocabulary file. Relative names are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64-encoded token followed by its rank, which is also its id."""
    fields = content.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


def split_words(
    texts: pa.Array, at_punctuation: bool = False
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each single space that precedes a word. Return the words and each text's offset into them.

    No SentencePiece token or ``SPLIT_PATTERN`` match spans these boundaries. With that pattern it is also safe to
    split at punctuation that follows a letter (``at_punctuation``), which produces fewer distinct words.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_boundary[1:-2] = (
        is_space[1:-1] & ~is_space[:-2] & ~MAY_START_WHITESPACE[data[2:]]
    )
    is_boundary[offsets[offsets > 0] - 1] = False
    if at_punctuation:
        is_boundary[1:-1] |= IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets), np.searchsorted(word_offsets, offsets)


class TokenCache:
    """Memoizes a function from words to token ids, so that it is only called on words the task has not cached."""

    def __init__(self, encode: Callable[[pa.BinaryArray], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[num_cached:])]
        )
        # Frequent words tend to appear early, so cache the earliest words up to the size limit.
        num_to_cache = np.searchsorted(
            np.cumsum(pc.binary_length(dict_encoded.dictionary).to_numpy()), MEMO_BYTES
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:num_to_cache],
            ids[:num_to_cache],
        )
        return ids.take(dict_encoded.indices[num_cached:])

"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
UINT64_MASK = 2**64 - 1


def _compute_slots(hashes, displacement, num_slots: int):
    """Map hashes to slots for a given displacement. Accepts Python integers or uint64 arrays."""
    return (
        (((hashes ^ (displacement * HASH_MULTIPLIER)) * HASH_MULTIPLIER) & UINT64_MASK)
        >> 32
    ) % num_slots


class MinimalPerfectHash:
    """Maps each of n distinct byte strings to a unique slot from 0 to n - 1. ``keys`` lists them in slot order.

    Keys are hashed into n buckets. In descending order of size, each bucket gets the first displacement that maps
    all its keys to free slots. A single-key bucket stores a remaining free slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        self._size = size = len(keys)
        hashes = set(map(xxh3_64_intdigest, keys))
        if not keys or len(hashes) < size:
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        buckets = defaultdict(list)
        for key_hash in sorted(hashes):
            buckets[key_hash % size].append(key_hash)

        free_slots = set(range(size))
        self._displacements = np.zeros(size, np.int64)
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            if len(bucket_hashes) == 1:
                self._displacements[bucket] = ~free_slots.pop()
                continue
            for displacement in count():
                slots = {
                    _compute_slots(key_hash, displacement, size)
                    for key_hash in bucket_hashes
                }
                if len(slots) == len(bucket_hashes) and slots <= free_slots:
                    self._displacements[bucket] = displacement
                    free_slots -= slots
                    break
        self.keys = pa.array(keys, pa.binary()).take(np.argsort(self._slots(keys)))

    def _slots(self, words: Sequence[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        displacements = self._displacements[hashes % self._size]
        displaced_slots = _compute_slots(
            hashes, displacements.astype(np.uint64), self._size
        ).astype(np.int64)
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def find(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's slot, or -1 if it is not a key. Each lookup takes one probe and one comparison."""
        slots = self._slots(words.to_pylist())
        return np.where(
            pc.equal(self.keys.take(slots), words).to_numpy(zero_copy_only=False),
            slots,
            -1,
        )

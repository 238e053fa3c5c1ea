"""Per-task nearest neighbour search using adaptive dimension sampling (Gao and Long, "ADSampling", 2023).

After a random rotation, the first d of D coordinates are a random projection, so the squared distance over them,
scaled by D / d, estimates the full squared distance. A candidate is pruned as soon as that estimate rejects the
hypothesis that it could still be among a query's nearest neighbours. Vectors are normalized for the comparison; a
candidate's norm then converts the bound on its distance into a bound on its inner product.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_DIMENSIONS = 16
QUERY_BATCH_SIZE = 256
VECTOR_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 8192

# While more than this fraction of pairs is active, a dense matrix product is cheaper than gathering those pairs.
DENSE_FRACTION = 1 / 16

# Upper bound on the single-precision rounding error in the cosine of two unit vectors.
ROUNDING_TOLERANCE = 1e-4


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _split_column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    split_points = range(BLOCK_DIMENSIONS, rotated.shape[1], BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(block) for block in np.split(rotated, split_points, axis=1)
    ]


def compute_pruned_cosines(
    query_blocks: list[np.ndarray],
    vector_blocks: list[np.ndarray],
    min_cosines: np.ndarray,
    caution: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate cosines block by block, pruning pairs that are unlikely to reach ``min_cosines``.

    Returns a mask of the unpruned pairs and the cosine matrix, which is only valid where the mask is true.
    """
    total_dims = sum(block.shape[1] for block in query_blocks)
    scanned_dims = 0
    max_sq_distance = (
        2 - 2 * np.clip(min_cosines, -2, 2) + 2 * ROUNDING_TOLERANCE
    ).astype(np.float32)
    active = max_sq_distance > 0
    cosines = np.zeros(min_cosines.shape, np.float32)
    query_sq_norms = vector_sq_norms = 0
    for query_block, vector_block in zip(query_blocks, vector_blocks):
        if np.count_nonzero(active) > DENSE_FRACTION * active.size:
            cosines += query_block @ vector_block.T
        else:
            rows, columns = np.nonzero(active)
            cosines[rows, columns] += np.einsum(
                "ij,ij->i", query_block[rows], vector_block[columns]
            )
        scanned_dims += query_block.shape[1]
        query_sq_norms += np.square(query_block).sum(axis=1, keepdims=True)
        vector_sq_norms += np.square(vector_block).sum(axis=1)
        threshold_scale = min(
            1.0, scanned_dims / total_dims * (1 + caution / scanned_dims**0.5) ** 2
        )
        active &= (
            query_sq_norms + vector_sq_norms - 2 * cosines
            <= max_sq_distance * threshold_scale
        )
    return active, cosines


class IndexShard:
    """A subset of the index's inverted lists, with the rotated vectors stored as column blocks."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        self._ids, self._norms, list_ids = (
            rows[name].to_numpy() for name in ("vec_id", "norm", "list")
        )
        self._vectors = as_matrix(rows["vector"])
        self._blocks = _split_column_blocks(as_matrix(rows["rotated"]))
        self._runs = [
            (
                list_ids[start],
                slice(batch_start, min(batch_start + VECTOR_BATCH_SIZE, end)),
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(list_ids, prepend=-1)), len(list_ids)]
            )
            for batch_start in range(start, end, VECTOR_BATCH_SIZE)
        ]

    def search(
        self, queries: pa.Table, k: int, caution: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k hits in the ``lists`` it probes, scored exactly on the original vectors."""
        for batch in (
            queries.sort_by("vec_id").combine_chunks().to_batches(QUERY_BATCH_SIZE)
        ):
            rows, columns = self._finalists(batch, k, caution)
            query_vectors = as_matrix(batch["vector"])
            scores = np.empty(len(rows))
            for start in range(0, len(rows), PAIR_BATCH_SIZE):
                pairs = slice(start, start + PAIR_BATCH_SIZE)
                scores[pairs] = (
                    query_vectors[rows[pairs]] * self._vectors[columns[pairs]]
                ).sum(axis=1)
            order = np.lexsort((self._ids[columns], -scores, rows))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
            ]
            hit_columns = [
                batch["vec_id"].take(rows[top_k]),
                self._ids[columns[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(hit_columns, ["query_id", "vec_id", "score"])

    def _finalists(
        self, queries: pa.RecordBatch, k: int, caution: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) indices of unpruned pairs that are in the top k within rounding error."""
        query_ids = queries["vec_id"].to_numpy()
        query_blocks = _split_column_blocks(as_matrix(queries["rotated"]))
        probe_list_ids = queries["lists"].flatten().to_numpy()
        probe_query_rows = np.repeat(
            np.arange(len(queries)), queries["lists"].value_lengths().to_numpy()
        )
        # Lower bounds on each normalized query's top k scores so far. Column 0 is the pruning threshold.
        top_scores = np.full((len(queries), k), -np.inf)
        candidates = []
        for list_id, vector_slice in self._runs:
            query_rows, norms = (
                probe_query_rows[probe_list_ids == list_id],
                self._norms[vector_slice],
            )
            active, cosines = compute_pruned_cosines(
                [block[query_rows] for block in query_blocks],
                [block[vector_slice] for block in self._blocks],
                top_scores[query_rows, :1] / norms,
                caution,
            )
            active &= query_ids[query_rows, None] != self._ids[vector_slice]
            lower_bounds = np.where(
                active, (cosines - ROUNDING_TOLERANCE) * norms, -np.inf
            )
            top_scores[query_rows] = np.partition(
                np.hstack([top_scores[query_rows], lower_bounds]), -k, axis=1
            )[:, -k:]
            upper_bounds = lower_bounds + 2 * ROUNDING_TOLERANCE * norms
            rows, columns = np.nonzero(
                active & (upper_bounds >= top_scores[query_rows, :1])
            )
            candidates.append(
                (
                    query_rows[rows],
                    columns + vector_slice.start,
                    upper_bounds[rows, columns],
                )
            )
        rows, columns, upper_bounds = map(np.concatenate, zip(*candidates))
        meets_threshold = upper_bounds >= top_scores[rows, 0]
        return rows[meets_threshold], columns[meets_threshold]

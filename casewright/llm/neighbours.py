"""Approximate nearest neighbour search by inner product over an inverted file (IVF) index of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid by cosine similarity. The lists are concatenated
and split into equal-sized shards, so a skewed list with a third of all rows simply spans many shards. Each query is
routed to the shards of the lists it probes, where ``dimension_scan`` prunes most candidates early.

The number of lists to probe depends on how clustered the data is, so it is calibrated: a bounded sample of the
queries is searched by brute force against all rows, and enough lists are probed to meet the target recall.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    row_number,
    size,
    xxhash64,
)

from casewright.llm.batches import sizes_to_offsets, to_list_array
from casewright.llm.dimension_scan import QUERY_BATCH_SIZE, IndexShard, as_matrix
from casewright.operators.joins import skew_join
from casewright.operators.sizing import estimate_task_count
from casewright.scratch import Workspace, materialize

# Maximum sample sizes: vectors for fitting the centroids, and queries for estimating the number of probes.
SAMPLE_VECTORS = 32_768
SAMPLE_QUERIES = 256

TARGET_RECALL = 0.96
SHARD_VECTORS = 8192
QUERIES_PER_TASK = 8192
SAMPLES_PER_LIST = 16
K_MEANS_ITERATIONS = 8
SEED = 42

# A small index uses smaller shards so that hash partitioning still balances them across cores.
SHARDS_PER_CORE = 4
MIN_SHARD_VECTORS = 256

# Margin by which an estimated distance must exceed the threshold to prune a candidate (epsilon in the ADSampling
# paper). Infinity makes pruning lossless.
PRUNING_SAFETY_FACTOR = 2.1

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class Quantizer(NamedTuple):
    """A coarse quantizer: a random rotation and unit-length centroids in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit vectors and the original norms."""
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True) * max_abs
        return (vectors / norms @ self.rotation).astype(np.float32), norms[:, 0]

    def nearest_list(self, directions: np.ndarray) -> np.ndarray:
        chunks = np.split(directions, range(1024, len(directions), 1024))
        return np.concatenate(
            [(chunk @ self.centroids.T).argmax(axis=1) for chunk in chunks]
        )

    def lists_in_order(self, directions: np.ndarray) -> np.ndarray:
        return np.argsort(
            -(directions.astype(float) @ self.centroids.T), axis=1, kind="stable"
        )


class VectorIndex(NamedTuple):
    """An IVF index. ``rows`` is a materialized table of ``(vec_id, vector, rotated, norm, list)``."""

    rows: DataFrame
    quantizer: Quantizer
    list_sizes: np.ndarray


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _resize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    resized = f"slice(concat(vector, array_repeat(0D, {dimensions})), 1, {dimensions})"
    return vectors.selectExpr(
        "vec_id", f"if(size(vector) = {dimensions}, vector, {resized}) AS vector"
    )


def _sample_by_hash(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most ``max_rows`` rows deterministically by id hash. Only the ids go through the Spark sort."""
    sampled_ids = (
        vectors.select("vec_id").orderBy(xxhash64("vec_id"), "vec_id").limit(max_rows)
    )
    return vectors.join(broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _fit_quantizer(sample: np.ndarray, num_lists: int) -> Quantizer:
    """Fit the centroids by running spherical k-means on a sample."""
    rng = np.random.default_rng(SEED)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2)).Q
    directions, _ = Quantizer(rotation, sample[:0]).directions(sample)
    quantizer = Quantizer(rotation, rng.choice(directions, num_lists, replace=False))
    for _ in range(K_MEANS_ITERATIONS):
        sums = np.zeros_like(quantizer.centroids)
        np.add.at(sums, quantizer.nearest_list(directions), directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=quantizer.centroids, where=norms > 0)
    return quantizer


def _assign_to_lists(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        directions, norms = quantizer.directions(as_matrix(batch["vector"]))
        new_columns = [
            _matrix_to_list_array(directions),
            norms,
            quantizer.nearest_list(directions),
        ]
        yield pa.record_batch(
            [*batch.columns, *new_columns],
            ["vec_id", "vector", "rotated", "norm", "list"],
        )


def build_index(
    embeddings: DataFrame, sample_vectors: int = SAMPLE_VECTORS
) -> VectorIndex:
    """Index every valid ``(vec_id, embedding)`` row, fitting the centroids on at most ``sample_vectors`` of them.

    Rows are dropped if the id is null, or if the vector is null, empty or zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Other columns are ignored.
    """
    with Workspace() as workspace:
        valid_vectors = workspace.store(_get_valid_vectors(embeddings))
        count, dimensions = valid_vectors.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        valid_vectors = _resize_vectors(valid_vectors, dimensions)
        sample = (
            as_matrix(_sample_by_hash(valid_vectors, sample_vectors)["vector"])
            if count
            else np.ones((1, 1))
        )
        quantizer = _fit_quantizer(
            sample, max(1, min(math.isqrt(count), len(sample) // SAMPLES_PER_LIST))
        )
        schema = "vec_id long, vector array<double>, rotated array<float>, norm double, list long"
        rows = materialize(
            valid_vectors.mapInArrow(
                partial(_assign_to_lists, quantizer=quantizer), schema
            )
        )
    sizes = dict(rows.groupBy("list").count().collect())
    return VectorIndex(
        rows,
        quantizer,
        np.array(
            [sizes.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
        ),
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _estimate_num_probes(
    index: VectorIndex, sample: pa.Table, k: int, target_recall: float
) -> int:
    """Return the minimum number of lists to probe to reach ``target_recall`` on the sampled queries."""
    if target_recall >= 1 or not len(sample):
        return len(index.list_sizes)
    query_ids = sample["vec_id"].to_numpy()
    queries = as_matrix(sample["vector"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ as_matrix(batch["vector"]).T
            # Take k + 1 because a query may match itself.
            top_n = min(k + 1, len(batch))
            columns = np.argpartition(scores, -top_n, axis=1)[:, -top_n:].ravel()
            rows = np.repeat(np.arange(len(queries)), top_n)
            hit_columns = [
                query_ids[rows],
                scores[rows, columns],
                *batch.select(["vec_id", "list"]).take(columns).columns,
            ]
            yield pa.record_batch(hit_columns, ["query_id", "score", "vec_id", "list"])

    schema = "query_id long, score double, vec_id long, list long"
    hits = (
        index.rows.select("vec_id", "vector", "list")
        .mapInArrow(brute_force_search, schema)
        .filter("query_id != vec_id")
    )
    ground_truth = _select_top_k(hits, k).toArrow()
    list_ranks = np.argsort(
        index.quantizer.lists_in_order(index.quantizer.directions(queries)[0]), axis=1
    )
    hit_list_ranks = list_ranks[
        np.searchsorted(query_ids, ground_truth["query_id"].to_numpy()),
        ground_truth["list"].to_numpy(),
    ]
    return (
        int(np.quantile(hit_list_ranks, target_recall, method="higher")) + 1
        if len(ground_truth)
        else 1
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, num_probes: int, k: int, shard_vectors: int
) -> DataFrame:
    """Return one row per query and target shard, with the ``lists`` to probe in that shard."""
    quantizer = index.quantizer
    sizes = index.list_sizes
    list_offsets = sizes_to_offsets(sizes)
    first_shard = list_offsets[:-1] // shard_vectors
    shards_spanned = np.where(
        sizes > 0, (list_offsets[1:] - 1) // shard_vectors - first_shard + 1, 0
    )

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        directions, _ = quantizer.directions(as_matrix(batch["vector"]))
        order = quantizer.lists_in_order(directions)
        # Probe additional lists until they cover at least k vectors besides the query itself.
        probe_masks = (np.arange(len(sizes)) < num_probes) | (
            np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        )
        for row, (list_ids, probe_mask) in enumerate(zip(order, probe_masks)):
            list_ids = np.sort(list_ids[probe_mask])
            spans = shards_spanned[list_ids]
            shards = np.repeat(
                first_shard[list_ids] - sizes_to_offsets(spans)[:-1], spans
            ) + np.arange(spans.sum())
            shards, counts = np.unique(shards, return_counts=True)
            route_fields = [
                shards,
                to_list_array(np.repeat(list_ids, spans), sizes_to_offsets(counts)),
            ]
            route = to_list_array(
                pa.StructArray.from_arrays(route_fields, ["shard", "lists"]),
                np.array([0, len(shards)]),
            )
            columns = [
                *batch[row : row + 1].columns,
                _matrix_to_list_array(directions[row : row + 1]),
                route,
            ]
            yield pa.record_batch(columns, ["vec_id", "vector", "rotated", "route"])

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                yield pa.concat_batches(
                    list(route_batch(batch[start : start + QUERY_BATCH_SIZE]))
                )

    route_ddl = "route array<struct<shard: long, lists: array<long>>>"
    routed = queries.mapInArrow(
        route_partition,
        f"vec_id long, vector array<double>, rotated array<float>, {route_ddl}",
    )
    return materialize(routed).select("vec_id", "vector", "rotated", inline("route"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = TARGET_RECALL,
    caution: float = PRUNING_SAFETY_FACTOR,
    sample_queries: int = SAMPLE_QUERIES,
    shard_vectors: int = SHARD_VECTORS,
    task_queries: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return the approximate top k by inner product for each query, as ``(query_id, rank, vec_id, score)``.

    Queries are ``(vec_id, embedding)`` rows and are cleaned as in ``build_index``. Scores are exact, computed in
    double precision on the original vectors, and ties are broken by the smaller id. A query never matches its own
    id, and gets all candidates if there are fewer than k. The result is empty if there are no valid queries or the
    index is empty. ``target_recall=1`` with infinite ``caution`` (the pruning safety factor) gives an exact search.
    A task holds at most about ``shard_vectors`` vectors and ``task_queries`` queries at a time.
    """
    spark = index.rows.sparkSession
    queries = materialize(
        _resize_vectors(_get_valid_vectors(queries), len(index.quantizer.rotation))
    )
    num_probes = _estimate_num_probes(
        index, _sample_by_hash(queries, sample_queries), k, target_recall
    )
    sizes = index.list_sizes
    num_cores = spark.sparkContext.defaultParallelism
    shard_vectors = min(
        shard_vectors,
        max(MIN_SHARD_VECTORS, int(sizes.sum()) // (SHARDS_PER_CORE * num_cores)),
    )
    routed_queries = _route_queries(index, queries, num_probes, k, shard_vectors)

    layout = spark.createDataFrame(
        pa.table(
            {
                "list": range(len(sizes)),
                "first": sizes_to_offsets(sizes)[:-1],
                "size": sizes,
            }
        )
    )
    shard = expr(f"(first + pmod(xxhash64(vec_id), size)) div {shard_vectors}")
    vectors = index.rows.join(broadcast(layout), "list").select(
        *index.rows.columns, shard.alias("shard")
    )

    # Replicate hot shards and salt their queries to spread the load across the replicas.
    replica_counts = materialize(
        routed_queries.groupBy("shard").agg(
            ceil(F.count("*") / task_queries).alias("copies")
        )
    )
    replicated_vectors = vectors.join(replica_counts, "shard").withColumn(
        "copy", expr("explode(sequence(0L, copies - 1))")
    )
    salted_queries = skew_join(
        routed_queries, replica_counts, ["shard"], spread_by=["vec_id"]
    )
    salted_queries = salted_queries.withColumn(
        "copy", expr("pmod(xxhash64(vec_id), copies)")
    )

    def search_shard(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                IndexShard(rows).search(query_rows, k, caution)
                if len(rows) and len(query_rows)
                else []
            ),
            HITS_SCHEMA,
        )

    num_partitions = estimate_task_count(index.rows, growth=num_probes)
    keys = ["shard", "copy"]
    grouped = [
        df.drop("copies").repartition(num_partitions, *keys).groupBy(*keys)
        for df in (replicated_vectors, salted_queries)
    ]
    hits = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    return _select_top_k(hits, k).select("query_id", "rank", "vec_id", "score")

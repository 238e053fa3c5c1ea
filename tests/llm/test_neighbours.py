import math

import numpy as np
import pytest

from casewright.llm.dimension_scan import compute_pruned_cosines
from casewright.llm.neighbours import PRUNING_SAFETY_FACTOR, build_index, search
from tests.llm.support import add_conflicting_columns


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def group_hits_by_query(hits_df) -> dict[int, list]:
    hits_by_query = {}
    for hit in sorted(hits_df.collect()):
        hits_by_query.setdefault(hit.query_id, []).append(hit)
    return hits_by_query


@pytest.mark.parametrize("clusters", [0, 25])
def test_recall_is_at_least_90_percent_on_clustered_and_unclustered_data(
    spark, clusters
):
    rng = np.random.default_rng(clusters)
    vectors = rng.standard_normal((3000, 48))
    if clusters:
        vectors += (
            2 * rng.standard_normal((clusters, 48))[rng.integers(clusters, size=3000)]
        )
    vectors = (vectors * rng.lognormal(0, 0.4, (3000, 1))).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, sample_vectors=1000)
    hits_by_query = group_hits_by_query(
        search(
            index,
            embeddings_df.filter("vec_id % 10 = 0"),
            20,
            sample_queries=60,
            shard_vectors=700,
        )
    )

    assert index.list_sizes.sum() == 3000 and len(hits_by_query) == 300
    overlap_counts = [
        len({hit.vec_id for hit in hits} & {*find_exact_neighbours(vectors, q, 20)})
        for q, hits in hits_by_query.items()
    ]
    assert np.mean(overlap_counts) / 20 >= 0.9
    for query_id, hits in hits_by_query.items():
        assert [hit.rank for hit in hits] == list(range(1, 21))
        exact_scores = (
            vectors[[hit.vec_id for hit in hits]].astype(float) @ vectors[query_id]
        )
        assert [hit.score for hit in hits] == pytest.approx(
            sorted(exact_scores, reverse=True), rel=1e-12
        )


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_id(
    unhelpful_spark,
):
    vectors = np.random.default_rng(2).standard_normal((600, 20)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(
        unhelpful_spark, list(enumerate(vectors.tolist()))
    )
    exact_search_options = {
        "target_recall": 1,
        "caution": math.inf,
        "shard_vectors": 64,
        "task_queries": 16,
    }
    hits_by_query = group_hits_by_query(
        search(
            build_index(embeddings_df),
            embeddings_df.filter("vec_id % 10 = 0"),
            20,
            **exact_search_options
        )
    )
    assert {
        query_id: [hit.vec_id for hit in hits]
        for query_id, hits in hits_by_query.items()
    } == {
        query_id: find_exact_neighbours(vectors, query_id, 20)
        for query_id in range(0, 600, 10)
    }


def test_distant_candidates_are_pruned_before_last_block():
    vectors = np.random.default_rng(3).standard_normal((500, 128)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    blocks = np.split(vectors, 8, axis=1)
    active_mask, cosines = compute_pruned_cosines(
        [block[:1] for block in blocks],
        blocks,
        np.full((1, 500), 0.9),
        PRUNING_SAFETY_FACTOR,
    )
    assert np.flatnonzero(active_mask).tolist() == [0]
    assert np.isclose(cosines[0], vectors @ vectors[0], atol=1e-6).sum() < 5


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 3)])
    hits_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (1, 2)"), 20
    )
    assert sorted(hits_df.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, -3.0)]


def test_empty_index_returns_no_hits(spark):
    assert search(
        build_index(make_embeddings_df(spark, [])),
        make_embeddings_df(spark, [(1, [1.0])]),
        20,
    ).isEmpty()


def test_empty_query_set_returns_no_hits(spark):
    assert search(
        build_index(make_embeddings_df(spark, [(1, [1.0])])),
        make_embeddings_df(spark, []),
        20,
    ).isEmpty()

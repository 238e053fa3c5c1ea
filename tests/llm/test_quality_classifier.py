import random

import pytest

from casewright.llm.quality_classifier import (
    CompressionModel,
    fit_classifier,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_random_prose,
    sort_rows,
    add_conflicting_columns,
)


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def generate_synthetic_text(doc_id: int) -> str:
    """Generate random prose, uppercased and filled with exclamation marks for every fifth document."""
    rng = random.Random(doc_id)
    text = generate_random_prose(rng, rng.randrange(30, 300))
    return text if doc_id % 5 else text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        make_documents_df(
            spark, [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(500)]
        )
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_classifier(
        docs,
        make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(300)]),
        sample_documents=50,
    )


def test_classifies_held_out_documents_with_calibrated_scores(docs, model):
    scored = score_quality(docs.filter("doc_id >= 300"), model).collect()
    assert sum(row.predicted == (row.doc_id % 5 > 0) for row in scored) >= 0.95 * len(
        scored
    )
    assert sum(row.score for row in scored) / len(scored) == pytest.approx(
        0.8, abs=0.05
    )


def test_model_is_unaffected_by_invalid_labels_duplicates_and_row_order(
    spark, docs, model
):
    valid_labels = [(n, int(n % 5 > 0)) for n in range(300)]
    invalid_labels = [(None, 1), (301, None), (302, 0), (302, 1), (303, 7), (9999, 0)]
    assert (
        fit_classifier(
            docs.union(docs),
            make_labels_df(spark, invalid_labels + valid_labels[::-1] + valid_labels),
            sample_documents=50,
        )
        == model
    )


def test_scores_every_row_using_only_its_text(spark, model):
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_synthetic_text(1) * 3000,
            generate_synthetic_text(5),
            generate_synthetic_text(5),
        ]
    )
    scored = score_quality(make_documents_df(spark, rows), model).collect()
    assert sort_rows(row[:1] for row in scored) == sort_rows(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        len(
            {
                row.score
                for row in scored
                if row.doc_id in (len(EDGE_CASE_TEXTS) + 1, len(EDGE_CASE_TEXTS) + 2)
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "known, score",
    [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 0.8), ([(1, 1), (5, 0)], 0.5)],
)
def test_insufficient_labels_yield_constant_score(spark, docs, known, score):
    scored = (
        score_quality(docs, fit_classifier(docs, make_labels_df(spark, known)))
        .select("score")
        .distinct()
        .collect()
    )
    assert [row.score for row in scored] == [pytest.approx(score)]


def test_score_at_threshold_predicts_positive_class(docs):
    assert (
        score_quality(docs, CompressionModel(b"", b""), threshold=0.5).first().predicted
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, fit_classifier(empty_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )

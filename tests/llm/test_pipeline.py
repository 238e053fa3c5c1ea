import random

import corpus_pipeline
from casewright.scratch import materialize
from tests.llm.support import (
    SAMPLE_PROSE,
    make_documents_df,
    generate_random_prose,
    add_conflicting_columns,
)
from tests.llm.test_packing import get_validated_sequence_lengths


def test_each_stage_processes_previous_stage_output(unhelpful_spark):
    rng = random.Random(8)
    article, other_article, null_id_article = (
        generate_random_prose(rng, 3000) for _ in range(3)
    )
    rewrapped_article = article.replace(" the ", "\nthe ", 1)
    # The password is a fake test value.
    rows = [
        (1, f"{SAMPLE_PROSE}\nSubscribe to our newsletter, issue 12."),
        (
            2,
            f"{other_article} password=k3Jx9QmZ2w\nSubscribe to our newsletter, issue 47.",
        ),
        (3, article),
        (3, article),
        (4, rewrapped_article),
        (5, SAMPLE_PROSE),
        (6, "spam " * 500),
        (7, None),
        (8, ""),
        (None, null_id_article),
    ]
    docs = input_df = add_conflicting_columns(
        make_documents_df(unhelpful_spark, rows, "lang", "source")
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(unhelpful_spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs.orderBy("doc_id").collect()
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 3, 3, 4, 5],
        "line_dedup": [None, 1, 2, 3, 3, 4],
        "simhash_near_dedup": [None, 1, 2, 3],
        "secret_scans": [None, 1, 2, 3],
    }
    assert (
        docs.filter("doc_id = 2").first().text == f"{other_article} password=[REDACTED]"
    )
    packed_rows = corpus_pipeline.STAGES[-1][1](unhelpful_spark, docs, "").collect()
    assert {piece.doc_id for piece in packed_rows} == {
        None,
        1,
        2,
        3,
    } and get_validated_sequence_lengths(packed_rows, 2048)


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_documents_df(spark, [], "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

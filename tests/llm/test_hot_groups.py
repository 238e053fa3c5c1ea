"""Test that a hot key holding a third of all rows is salted without changing the results."""

import pytest

from casewright.llm import neighbours
from casewright.llm.line_dedup import cluster_similar_lines
from casewright.llm.secret_scan import find_secrets
from casewright.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from casewright.llm.warc import build_page_index, read_archives, write_archives
from casewright.operators import joins
from casewright.scratch import materialize
from casewright.session import derive_session
from tests.llm.support import group_members_by_root, sort_rows

NUM_ROWS = 300


@pytest.fixture(scope="module")
def session(unhelpful_spark):
    """Disable auto-broadcast and AQE skew joins, and lower the rows per salt so small tables trigger salting."""
    settings = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        joins.ROWS_PER_SALT_SETTING: "20",
    }
    return derive_session(unhelpful_spark, settings)


@pytest.fixture
def salted_keys(monkeypatch) -> set[str]:
    """Record the key columns of every join in which a hot key was salted."""
    salted_columns = set()
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(df, on, rows_per_salt):
        hot_keys = original_hot_keys(df, on, rows_per_salt)
        salted_columns.update(on if hot_keys else ())
        return hot_keys

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    return salted_columns


@pytest.fixture(scope="module")
def docs(session):
    """Build documents where every third one duplicates the first. The digests act as fake credentials."""
    text_expr = "repeat(sha2(string(if(id % 3 = 0, 0, id)), 256) || ' ', 2) AS text"
    return materialize(
        session.range(NUM_ROWS).selectExpr(
            "id AS doc_id", text_expr, "string(id % 7) AS source"
        )
    )


def test_salts_duplicate_documents(docs, salted_keys):
    expected = [(n, n, 1) if n % 3 else (n, 0, NUM_ROWS // 3) for n in range(NUM_ROWS)]
    assert sort_rows(
        find_near_duplicate_groups(docs).drop("fingerprint").collect()
    ) == sort_rows(expected)
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == sorted(
        {row[1] for row in expected}
    )
    assert "fingerprint" in salted_keys


def test_salts_duplicate_secrets(docs, salted_keys):
    status_counts = (
        find_secrets(docs).groupBy("status", "n_owners", "n_repositories").count()
    )
    assert sort_rows(status_counts.collect()) == [
        ("example", 7, NUM_ROWS // 3, 2 * NUM_ROWS // 3),
        ("live", 1, 1, 4 * NUM_ROWS // 3),
    ]
    assert "secret_hash" in salted_keys


def test_distributes_duplicate_pages_across_archives(
    session, docs, salted_keys, tmp_path
):
    no_coalesce_session = derive_session(
        session, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    pages = no_coalesce_session.read.parquet(*docs.inputFiles()).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html"
    )
    index = build_page_index(
        read_archives(write_archives(pages, str(tmp_path)))
    ).collect()
    expected = [(n, None if n % 3 or not n else 0) for n in range(NUM_ROWS)]
    assert sort_rows((page.page_id, page.refers_to) for page in index) == sort_rows(
        expected
    )
    assert len({page.path for page in index if page.record_type == "revisit"}) > 4
    assert {"digest", "response_id"} <= salted_keys


def test_salts_lines_sharing_a_segment(session, salted_keys):
    line_expr = (
        "concat(repeat('the same start ', 3), md5(string(id div 2)), id % 2) AS line"
    )
    roots = cluster_similar_lines(
        materialize(session.range(NUM_ROWS).selectExpr("id AS node", line_expr)),
        tile_rows=8,
    )
    assert group_members_by_root(roots.collect()) == {
        frozenset([n, n + 1]) for n in range(0, NUM_ROWS, 2)
    }
    assert {"bucket", "origin"} <= salted_keys


def test_salts_shard_probed_by_every_query(session, salted_keys):
    vectors = session.range(NUM_ROWS).selectExpr(
        "id AS vec_id", "array(id + 1, 1) AS embedding"
    )
    hits = neighbours.search(
        neighbours.build_index(vectors),
        vectors,
        k=1,
        target_recall=1,
        caution=float("inf"),
    )
    expected = [(n, NUM_ROWS - 1 - (n == NUM_ROWS - 1)) for n in range(NUM_ROWS)]
    assert sort_rows(hits.select("query_id", "vec_id").collect()) == sort_rows(expected)
    assert "shard" in salted_keys

"""Test the named corpus jobs on the sample tables against reference implementations."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from casewright.llm import queries
from casewright.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary
from tests.llm.support import find_connected_components, sort_rows, split_words
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_packing import (
    load_tokenizer,
    compute_expected_pieces,
    get_validated_sequence_lengths,
)
from tests.llm.test_quality_rules import compute_expected_counts
from tests.llm.test_simhash import are_near, compute_expected_fingerprint
from tests.llm.test_url_filters import matches_rule


@pytest.fixture(scope="module")
def result(unhelpful_spark, sample_dir):
    """Provide a function that returns a job's rows. All jobs are submitted up front and run concurrently."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(lambda job=job: job(unhelpful_spark, sample_dir).collect())
            for job in queries.JOBS
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(table):
    return {row["doc_id"]: row["text"] for row in table("documents").to_pylist()}


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_token_digests_match_tiktoken(result, texts):
    ranks = parse_ranks(read_vocabulary(queries.RANK_FILE))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {
        doc_id: reference_encoding.encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    expected = [
        (
            i,
            len(token_ids[i]),
            sha256_hex(" ".join(map(str, token_ids[i]))),
            sha256_hex(text),
        )
        for i, text in texts.items()
    ]
    assert sort_rows(result(queries.bpe_round_trip)) == sort_rows(expected)


def test_archived_pages_match_reference_sql(result, table):
    connection = duckdb.connect().register("pages", table("pages"))
    assert sort_rows(result(queries.warc_round_trip)) == sort_rows(
        connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    )


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(result, texts):
    rows = result(queries.deduplicated_lines)
    output_lines = [
        line for row in rows for line in row.text.split("\n") if split_words(line)
    ]
    distinct_lines = {
        line
        for text in texts.values()
        for line in text.split("\n")
        if split_words(line)
    }
    assert (
        len(rows) == len(texts)
        and len(output_lines) == len(set(output_lines))
        and set(output_lines) < distinct_lines
    )
    assert len(output_lines) > 0.95 * len(distinct_lines)


def test_neighbour_recall(result, table):
    vectors = np.array(table("embeddings").sort_by("vec_id")["embedding"].to_pylist())
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in find_exact_neighbours(vectors, query_id, 20)
    }
    actual = {(hit.query_id, hit.vec_id) for hit in result(queries.nearest_neighbours)}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_packing_wastes_under_one_percent(result, texts):
    expected_pieces = compute_expected_pieces(
        load_tokenizer(queries.TOKENIZER_FILE), texts.items(), 2048
    )
    packed_rows = result(queries.packed_sequences)
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    assert np.mean(get_validated_sequence_lengths(packed_rows, 2048)) > 0.99 * 2048


def test_url_verdicts_use_longest_matching_rule(result, table):
    rows = result(queries.url_verdicts)
    assert len(rows) == len(table("pages"))
    for row in rows:
        matching_rules = [
            rule
            for rule in queries.SITE_RULES
            if matches_rule(rule, row.host, row.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.text), default=None
        )
        assert (row.rule, row.verdict) == (
            (longest_rule.text, longest_rule.verdict)
            if longest_rule
            else (None, row.verdict)
        )


def test_simhash_groups_match_connected_components(result, texts):
    fingerprints = {
        doc_id: compute_expected_fingerprint(text) for doc_id, text in texts.items()
    }
    components = find_connected_components(fingerprints.values(), are_near)
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sort_rows(row[:3] for row in result(queries.simhash_groups)) == sort_rows(
        expected
    )


def test_quality_rules_match_expected_counts_and_keep_good_documents(
    result, texts, table
):
    rows = result(queries.quality_verdicts)
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        (i, *compute_expected_counts(text)) for i, text in texts.items()
    )
    good_doc_ids = {
        row["doc_id"] for row in table("labels").to_pylist() if row["quality"] == 1
    }
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if row.doc_id in good_doc_ids and not row.base_failed
            ]
        )
        > 0.98
    )


def test_held_out_accuracy(result, texts, table):
    rows = result(queries.quality_scores)
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts
    }
    quality_labels = {
        row["doc_id"]: row["quality"] for row in table("labels").to_pylist()
    }
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and quality_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.8 * len(predictions)

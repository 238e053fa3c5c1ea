import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm.edit_distance import is_within_edit_distance
from casewright.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    cluster_similar_lines,
)
from tests.llm.support import (
    find_connected_components,
    make_documents_df,
    group_members_by_root,
    generate_random_prose,
    sort_rows,
    add_conflicting_columns,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "c"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def assert_links_match_all_pairs(spark, lines, max_edits, chars_per_edit, tile_rows):
    lines = sorted(set(lines))
    all_pairs_sql = """
        SELECT a, b FROM (SELECT unnest($1) AS a), (SELECT unnest($1) AS b)
        WHERE a < b AND levenshtein(a, b) <= least($2, least(length(a), length(b)) // $3)
    """
    similar_pairs = set(
        duckdb.execute(all_pairs_sql, [lines, max_edits, chars_per_edit]).fetchall()
    )
    expected = {
        group
        for group in find_connected_components(
            lines, lambda *pair: pair in similar_pairs
        ).values()
        if len(group) > 1
    }
    lines_df = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    roots = cluster_similar_lines(
        lines_df, max_edits, chars_per_edit, tile_rows
    ).collect()
    assert (
        len(expected) > 5
        and group_members_by_root((lines[node], root) for node, root in roots)
        == expected
    )


@settings(deadline=None, max_examples=1000)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 4))
def test_banded_edit_distance_matches_full_matrix(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


@pytest.mark.parametrize("max_edits, chars_per_edit", [(2, 10), (3, 6)])
def test_segment_join_matches_brute_force(spark, max_edits, chars_per_edit):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abc", k=rng.randrange(5, 40))) for _ in range(200)
    ]
    lines = base_lines + [
        apply_random_edits(rng, base_line, rng.randrange(1, 6))
        for base_line in base_lines
    ]
    assert_links_match_all_pairs(spark, lines, max_edits, chars_per_edit, tile_rows=256)


def test_splitting_and_tiling_skewed_buckets_matches_brute_force(unhelpful_spark):
    rng = random.Random(7)
    codes = ["".join(rng.choices("abcdef", k=12)) for _ in range(150)]
    lines = [
        f"This page was last saved as {code} by the night shift of the archive."
        for code in codes
    ]
    lines += [apply_random_edits(rng, line, rng.randrange(1, 4)) for line in lines]
    assert_links_match_all_pairs(unhelpful_spark, lines, 2, 10, tile_rows=4)


@pytest.mark.parametrize("max_edits, chars_per_edit", [(2, 10), (4, 35)])
def test_finds_pairs_across_and_within_length_buckets(spark, max_edits, chars_per_edit):
    rng = random.Random(max_edits)
    lengths = [*range(28, 42), *range(68, 74), *range(103, 109), *range(124, 148)] * 150
    pairs = []
    for length in lengths:
        original = edited = "".join(rng.choices("abcdefghé", k=length))
        for _ in range(min(max_edits, length // chars_per_edit)):
            edited = apply_random_edits(rng, edited, 1)
        if original != edited and len(edited) >= len(original):
            pairs.append((original, edited))
    lines_df = spark.createDataFrame(
        list(enumerate(line for pair in pairs for line in pair)),
        "node long, line string",
    )
    roots = cluster_similar_lines(lines_df, max_edits, chars_per_edit).collect()
    assert group_members_by_root(roots) == {
        frozenset([2 * i, 2 * i + 1]) for i in range(len(pairs))
    }


def test_skewed_buckets_with_mixed_line_lengths_match_brute_force(spark):
    rng = random.Random(11)
    prefix = generate_random_prose(rng, 30)[:80]
    lines = [
        prefix + "".join(rng.choices("abcdef", k=rng.randrange(44, 68)))
        for _ in range(120)
    ]
    lines += [
        prefix + apply_random_edits(rng, line.removeprefix(prefix), rng.randrange(1, 4))
        for line in lines
    ]
    assert_links_match_all_pairs(spark, lines, 2, 10, tile_rows=4)


def test_keeps_only_first_line_of_each_cluster(spark):
    long_text = generate_random_prose(random.Random(3), 40_000)
    notice = "Copyright 2019 by the owners."
    cases = [
        (1, f"{notice}\nYes.\n\nYes.\nÜber café", f"{notice}\nYes.\n\nÜber café"),
        (2, "Yet.\nCopyright 2021 by the owners.\n \nNew here", "Yet.\n \nNew here"),
        (3, "Copyright 2021 by thé ownér5.\nCopyright 2021 by thé ownérs.", ""),
        (4, "Copyright 1888 by the owners.", "Copyright 1888 by the owners."),
        (4, "Copyright 1888 by the owners.", "Copyright 1888 by the owners."),
        (4, "Another text\nYes.", "Another text"),
        (None, "New here\nOnly without an id", "Only without an id"),
        (5, None, None),
        (6, "", ""),
        (7, "\n \n", "\n \n"),
        (8, long_text, long_text),
        (9, "😀" + long_text[:-1] + "\nlast\n", "last\n"),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    ).selectExpr("*", "0L AS n_chars")
    result = dedup_lines(docs).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )
    assert {row.doc_id: row[2:] for row in result if row.doc_id in (1, 3, 7)} == {
        1: (4, 1),
        3: (2, 2),
        7: (0, 0),
    }

    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(
        deduped_df.select("doc_id", "text", "n_chars", "lines").collect()
    ) == sort_rows(
        (doc_id, text, len(text or ""), "my lines")
        for doc_id, _, text in cases
        if doc_id != 3
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()

import random
import re

from xxhash import xxh64_intdigest

from casewright.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    group_members_by_root,
    make_edge_case_rows,
    generate_random_prose,
    sort_rows,
    add_conflicting_columns,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def are_near(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(5)
    originals = [generate_random_prose(rng, 400) for _ in range(10)]
    near_duplicates = [
        text.upper() + " and more" * repeats
        for text in originals
        for repeats in range(4)
    ]
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            "a b c d e",
            generate_random_prose(rng, 70_000),
            *near_duplicates,
            *originals,
            "told twice",
        ]
    )
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    group_by_fingerprint = find_connected_components(fingerprints, are_near)
    assert any(len(group) > 1 for group in group_by_fingerprint.values())
    ids_by_group = {
        group: [row[0] for row, bits in zip(rows, fingerprints) if bits in group]
        for group in group_by_fingerprint.values()
    }
    min_id_by_group = {
        group: min(set(doc_ids) - {None}, default=None)
        for group, doc_ids in ids_by_group.items()
    }
    expected = [
        (
            row[0],
            bits,
            min_id_by_group[group_by_fingerprint[bits]],
            len(ids_by_group[group_by_fingerprint[bits]]),
        )
        for row, bits in zip(rows, fingerprints)
    ]

    docs = add_conflicting_columns(make_documents_df(spark, rows))
    assert sort_rows(find_near_duplicate_groups(docs).collect()) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(deduped_df.select("doc_id", "root").collect()) == sort_rows(
        (i, "my root") for i in min_id_by_group.values()
    )


def test_splitting_and_tiling_skewed_blocks_matches_brute_force(unhelpful_spark):
    rng = random.Random(11)
    clear_first_block_mask = sum(1 << bit for bit in range(64) if bit % 5)
    seeds = [rng.getrandbits(64) & clear_first_block_mask for _ in range(200)]

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    dense_cluster = [flip_random_bits(seeds[0], 3) for _ in range(150)]
    fingerprints = {
        to_signed_int64(bits)
        for bits in [
            *seeds,
            *dense_cluster,
            *(flip_random_bits(seed, rng.randrange(3, 7)) for seed in seeds),
        ]
    }
    fingerprints_df = unhelpful_spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    expected = {
        group
        for group in find_connected_components(fingerprints, are_near).values()
        if len(group) > 1
    }
    assert (
        group_members_by_root(
            cluster_fingerprints(fingerprints_df, tile_rows=4).collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()

"""Near-duplicate detection with 64-bit SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints that differ in at most d bits must match on at least one of any d + 1 disjoint bit blocks. Distinct
fingerprints are therefore bucketed by block, and the Hamming distance is verified within each bucket. The search
reads each text once and never shuffles it, and exact duplicates collapse to a single fingerprint.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from casewright.llm.buckets import (
    split_skewed_buckets,
    join_buckets,
    filter_candidate_buckets,
    find_spanning_edges,
)
from casewright.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    to_keyed_documents,
    text_or_empty,
    join_document_results,
)
from casewright.operators.components import connected_components, find_component_roots
from casewright.operators.joins import skew_join
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import Workspace, materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 65_535
TILE_ROWS = 1024


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def simhash_fingerprint(
    text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of the XXH64 hashes of its word shingles.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_compute_simhash(text.as_py(), shingle_words) for text in texts],
                pa.int64(),
            )

    return simhash(text_or_empty(text_col).cast("binary"))


def _bucket_by_block(entries: DataFrame, masks: Column) -> DataFrame:
    exploded = entries.select("*", posexplode(masks).alias("block", "mask"))
    bucket = xxhash64("bucket", "block", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.withColumn("bucket", bucket).drop("block", "mask")


def _split_buckets(crowded: DataFrame, blocks: int) -> DataFrame:
    """Split oversized buckets by assigning the bits that vary within each bucket to new blocks, round-robin."""
    varying_bits = crowded.groupBy("bucket").agg(
        expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    )
    bits_sql = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> varying & bit != 0)"
    mask_sql = f"aggregate(filter({bits_sql}, (bit, n) -> n % {blocks} = block), 0L, (mask, bit) -> mask | bit)"
    bucket_masks = varying_bits.selectExpr(
        "bucket", f"transform(sequence(0, {blocks - 1}), block -> {mask_sql}) AS masks"
    )
    return _bucket_by_block(
        join_buckets(crowded, materialize(bucket_masks)), col("masks")
    ).drop("masks")


def _link_tile(
    fingerprints: pa.Array, probes: np.ndarray, targets: np.ndarray, max_distance: int
) -> np.ndarray:
    bits = fingerprints.to_numpy().view(np.uint64)
    probe_indices, target_indices = np.nonzero(
        np.bitwise_count(bits[probes, None] ^ bits[targets]) <= max_distance
    )
    return find_component_roots(
        len(bits), probes[probe_indices], targets[target_indices]
    )


def cluster_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each distinct fingerprint with a near match. Each cluster shares a root."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    n_blocks = max_distance + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ],
        np.uint64,
    )
    nodes = distinct_fingerprints.selectExpr(
        "0L AS bucket", "fingerprint AS node", "fingerprint", "true AS indexed"
    )
    with Workspace() as workspace:
        candidates = filter_candidate_buckets(
            workspace.store(
                _bucket_by_block(nodes, lit(masks.view(np.int64).tolist()))
            ),
            workspace,
        )
        candidates = split_skewed_buckets(
            candidates, partial(_split_buckets, blocks=n_blocks), workspace, tile_rows
        )
        edges = find_spanning_edges(
            candidates,
            "fingerprint",
            partial(_link_tile, max_distance=max_distance),
            tile_rows,
        )
        return connected_components(edges, "node", "partner").withColumnRenamed(
            "node", "fingerprint"
        )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    return texts.select(
        *document_key_columns(),
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    )


def _assign_cluster_roots(
    doc_fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document, row count (``copies``) and cluster ``root``."""
    first_doc = F.min(struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)).alias(
        "first"
    )
    distinct_fingerprints = workspace.store(
        doc_fingerprints.groupBy("fingerprint").agg(
            first_doc, count("*").alias("copies")
        )
    )
    roots = cluster_fingerprints(distinct_fingerprints, max_distance)
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    A group is a connected component of documents whose fingerprints are linked when they differ by at most
    ``max_distance`` bits. Its ``component_id`` is its smallest ``doc_id``, or null if all its IDs are null. Null and
    empty texts have fingerprint 0 and are grouped like any other. Each duplicate row counts towards ``group_size``.
    Other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    group_aggs = F.min("first.doc_id").alias("component_id"), F.sum("copies").alias(
        "group_size"
    )
    with Workspace() as workspace:
        clustered = workspace.store(
            _assign_cluster_roots(doc_fingerprints, max_distance, workspace)
        )
        groups = workspace.store(clustered.groupBy("root").agg(*group_aggs))
        fingerprint_groups = materialize(
            skew_join(clustered.select("fingerprint", "root"), groups, ["root"]).drop(
                "root"
            )
        )
    return skew_join(doc_fingerprints, fingerprint_groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID in each ``find_near_duplicate_groups`` group, with all its columns.

    Ties between different texts with the same ID are broken by text hash. Duplicate rows are reduced to one.
    """
    with Workspace() as workspace:
        groups = _assign_cluster_roots(
            workspace.store(_fingerprint_documents(docs, shingle_words)),
            max_distance,
            workspace,
        ).groupBy("root")
        canonical_keys = materialize(
            groups.agg(F.min("first").alias("first")).select(
                "first.doc_id", "first.text_hash"
            )
        )
    return join_document_results(
        to_keyed_documents(docs).dropDuplicates(["key"]), canonical_keys, "left_semi"
    ).select("document.*")

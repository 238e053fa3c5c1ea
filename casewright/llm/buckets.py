"""Find all matches within the buckets of a pigeonhole similarity join, even when buckets are heavily skewed.

An *entry* assigns a ``node`` to a ``bucket`` and probes the ``indexed`` entries of that bucket for matches.
Candidate pairs are never materialized as rows. A skewed bucket is repeatedly split by applying the operator's own
pigeonhole rule to the parts its entries do not share, as long as that lowers the cost. The resulting buckets are
partitioned into bounded-size tiles, each emitting only a spanning forest of its matches. No candidate is dropped.

Bucket sizes are always computed with partial aggregation, and joins on the bucket salt the entries by node.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from casewright.llm.batches import iter_sorted_groups
from casewright.operators.joins import skew_join, union_all
from casewright.scratch import Workspace

# Splitting a bucket replicates each entry several times, so only try it when tiling would replicate more.
SPLIT_REPLICATION_THRESHOLD = 8
EDGES_PER_BATCH = 50_000


def _count_bucket_sizes(entries: DataFrame, *extra_keys: str) -> DataFrame:
    counts = count("*").alias("entries"), count_if("indexed").alias("targets")
    return (
        entries.groupBy("bucket", *extra_keys)
        .agg(*counts)
        .filter("entries > 1 AND targets > 0")
    )


def join_buckets(
    entries: DataFrame, buckets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join entries to a table with one row per bucket, salting skewed buckets. Both inputs must be materialized."""
    return skew_join(entries, buckets, ["bucket"], how, spread_by=["node"])


def filter_candidate_buckets(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep the materialized entries whose bucket can contain a match, adding ``entries`` and ``targets`` counts."""
    return join_buckets(entries, workspace.store(_count_bucket_sizes(entries)))


def _num_tile_splits(size_col: str, tile_rows: int) -> Column:
    return ceil(col(size_col) / tile_rows)


def _tiled_row_count(tile_rows: int) -> Column:
    """Return the number of rows produced by tiling a bucket."""
    num_entries = col("entries").cast("double")
    num_targets = col("targets").cast("double")
    return num_entries * _num_tile_splits("targets", tile_rows) + num_targets * (
        _num_tile_splits("entries", tile_rows) - 1
    )


def split_skewed_buckets(
    entries: DataFrame,
    split_fn: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    tile_rows: int,
) -> DataFrame:
    """Split skewed buckets from ``filter_candidate_buckets`` into sub-buckets where that yields fewer tiled rows.

    ``split_fn`` reassigns entries to sub-buckets. It must keep matching nodes co-located and preserve all columns.
    """
    entries = workspace.store(entries)
    cost = _tiled_row_count(tile_rows)
    is_skewed = cost > SPLIT_REPLICATION_THRESHOLD * col("entries")
    result_dfs = [entries.filter(~is_skewed)]
    while not (skewed_entries := entries.filter(is_skewed)).isEmpty():
        with_origin = skewed_entries.withColumns(
            {"origin": col("bucket"), "origin_cost": cost}
        ).drop("entries", "targets")
        split_entries = workspace.store(split_fn(with_origin))
        split_sizes = workspace.store(
            _count_bucket_sizes(split_entries, "origin", "origin_cost")
        )
        split_costs = split_sizes.groupBy("origin", "origin_cost").agg(
            F.sum(cost).alias("cost")
        )
        rejected_splits = workspace.store(
            split_costs.filter("cost >= origin_cost").select("origin")
        )
        result_dfs.append(
            join_buckets(skewed_entries, rejected_splits.toDF("bucket"), "left_semi")
        )
        accepted_splits = workspace.store(
            skew_join(split_sizes, rejected_splits, ["origin"], "left_anti").drop(
                "origin_cost"
            )
        )
        accepted_entries = skew_join(
            split_entries, accepted_splits, ["bucket", "origin"], spread_by=["node"]
        )
        entries = workspace.store(accepted_entries.select(*entries.columns))
        workspace.discard(split_entries, split_sizes, accepted_splits)
        result_dfs.append(entries.filter(~is_skewed))
    return union_all(result_dfs)


def _assign_tiles(entries: DataFrame, payload_col: str, tile_rows: int) -> DataFrame:
    """Partition each bucket into a grid of tiles, hashing entries to grid rows and targets to grid columns."""
    num_rows = _num_tile_splits("entries", tile_rows)
    num_cols = _num_tile_splits("targets", tile_rows)
    with_position = entries.withColumns(
        {
            "own_row": pmod(xxhash64("node"), num_rows),
            "own_column": pmod(xxhash64("node"), num_cols),
        }
    )
    # Replicate each entry to every tile in its row, and each target also to the other tiles in its column.
    num_replicas = num_cols + when(col("indexed"), num_rows - 1).otherwise(0)
    replica_id = col("copy")
    row = when(replica_id < num_cols, col("own_row")).otherwise(
        (col("own_row") + 1 + replica_id - num_cols) % num_rows
    )
    column = when(replica_id < num_cols, replica_id).otherwise(col("own_column"))
    return with_position.withColumn(
        "copy", explode(sequence(lit(0), num_replicas - 1))
    ).select(
        xxhash64("bucket", row, column).alias("tile"),
        "node",
        payload_col,
        (replica_id < num_cols).alias("is_probe"),
        (col("indexed") & (column == col("own_column"))).alias("is_target"),
    )


def find_spanning_edges(
    entries: DataFrame,
    payload_col: str,
    find_components: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray],
    tile_rows: int,
) -> DataFrame:
    """Return ``(node, partner)`` edges with the same connected components as all matches within the buckets.

    ``find_components`` receives a tile's ``payload_col`` values and the indices of its probes and targets. For each
    row it returns the index of its component's representative.
    """

    def emit_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, partners = [], []
        for tile in iter_sorted_groups(batches, "tile"):
            role_indices = (
                np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
                for role in ("is_probe", "is_target")
            )
            node_ids = tile["node"].to_numpy()
            roots = node_ids[find_components(tile[payload_col], *role_indices)]
            nodes += node_ids[node_ids != roots].tolist()
            partners += roots[node_ids != roots].tolist()
            if len(nodes) >= EDGES_PER_BATCH:
                yield pa.record_batch({"node": nodes, "partner": partners})
                nodes, partners = [], []
        if nodes:
            yield pa.record_batch({"node": nodes, "partner": partners})

    tiles = (
        _assign_tiles(entries, payload_col, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(emit_tile_edges, "node long, partner long")

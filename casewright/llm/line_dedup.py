"""Corpus-wide deduplication of exact and near-duplicate lines.

Two lines match if their edit distance, in code points, is at most ``max_edits`` and at most one per
``chars_per_edit`` characters of the shorter line. Short lines must therefore match exactly: "Yes." is not a duplicate
of "Yet.". Each connected component of matching lines forms a cluster, and only the first occurrence of a cluster in
the corpus is kept.

Matches are found with a segment-partition similarity join (Li, Deng, Wang and Feng, "Pass-Join", 2011). A line that
allows k edits is split into k + 1 segments, which are indexed by the line's length. Any line within k edits contains
one of those segments unchanged at a nearby position, so each line probes the index with a few substrings for each
possible length of a shorter match. Lengths are rounded down slightly, so those matches usually share segment
boundaries and one probe covers them all. Exact duplicates are merged first, and the join shuffles hashes, not text.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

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
    replace_document_text,
)
from casewright.llm.edit_distance import shared_prefix, is_within_edit_distance
from casewright.operators.components import connected_components
from casewright.operators.sizing import broadcast_if_small
from casewright.scratch import Workspace, materialize

MAX_EDITS = 2
CHARS_PER_EDIT = 10
TILE_ROWS = 256
WHITESPACE = " \t\n\x0b\x0c\r"

# Number of bins in a line's character histogram. One edit changes the histogram by an L1 distance of at most two.
NUM_CHARACTER_CLASSES = 64


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITESPACE)) != ""


def _round_length(size: Column) -> Column:
    """Round a length down for indexing and segmentation. Short strings need every character and are not rounded."""
    return size - size % when(size >= 128, 16).when(size >= 32, 4).otherwise(1)


def _build_probes(max_edits: int) -> Column:
    """Enumerate the positions where a line may contain a segment of a match that is ``surplus`` characters shorter.

    At least one matching segment has no more edits than segments on either side of it, which bounds its ``shift``.
    ``repeats`` flags a probe that selects the same substring as a probe with ``surplus - 1`` whenever both candidate
    lengths have the same segment boundaries.
    """

    def get_shifts(edits: int, length_diff: int, segment: int) -> range:
        return range(
            max(-segment, length_diff - edits + segment),
            min(segment, length_diff + edits - segment) + 1,
        )

    probe_exprs = [
        f"named_struct('edits', {edits}, 'surplus', {length_diff}, 'segment', {segment}, 'shift', {shift}, "
        f"'repeats', {length_diff > 0 and (segment == edits or shift in get_shifts(edits, length_diff - 1, segment))})"
        for edits in range(max_edits + 1)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in get_shifts(edits, length_diff, segment)
    ]
    return expr(f"array({', '.join(probe_exprs)})")


def _probe_bounds(probe: Column) -> tuple[Column, Column]:
    """Return the zero-based start and end offsets of a probe's substring in a string of ``size`` characters.

    The remainder from length rounding belongs to the candidate's last segment, of which only the suffix is compared.
    """
    candidate_size = (col("size") - probe["surplus"]).cast("long")
    rounded = _round_length(candidate_size)
    start, end = (
        call_function("div", rounded * (probe["segment"] + step), probe["edits"] + 1)
        for step in (0, 1)
    )
    shift = probe["shift"] + when(
        probe["segment"] == probe["edits"], candidate_size - rounded
    ).otherwise(0)
    return (start + shift).cast("int"), (end + shift).cast("int")


def _bucket_by_segment(
    strings: DataFrame, max_edits: int, should_probe: Callable[[Column, Column], Column]
) -> DataFrame:
    """Emit a bucket entry for each probe of the ``rest`` column that satisfies ``should_probe(edits, surplus)``."""
    probe = col("way")
    candidate_size = col("size") - probe["surplus"]
    same_boundaries = _round_length(candidate_size) == _round_length(candidate_size + 1)
    is_redundant = (
        probe["repeats"]
        & same_boundaries
        & should_probe(probe["edits"], probe["surplus"] - 1)
    )
    with_size = strings.withColumn("size", length("rest"))
    exploded = with_size.select(
        "*", posexplode(_build_probes(max_edits)).alias("way_number", "way")
    )
    start, end = _probe_bounds(probe)
    segment = substring("rest", start + 1, end - start)
    entry_columns = {
        "bucket": xxhash64(
            "bucket",
            _round_length(candidate_size),
            probe["edits"],
            probe["segment"],
            segment,
        ),
        "indexed": col("indexed") & (probe["surplus"] == 0) & (probe["shift"] == 0),
        "probe": col("way_number"),
    }
    is_required = (
        should_probe(probe["edits"], probe["surplus"])
        & ~is_redundant
        & (start >= 0)
        & (end <= col("size"))
    )
    return (
        exploded.filter(is_required)
        .withColumns(entry_columns)
        .drop("way", "way_number")
    )


def _split_buckets(crowded: DataFrame, max_edits: int) -> DataFrame:
    """Re-bucket the lines of skewed buckets after removing each bucket's common segment, prefix and suffix."""

    @arrow_udf("int")
    def common_prefix_length(min_strings: pa.Array, max_strings: pa.Array) -> pa.Array:
        return pa.array(
            map(shared_prefix, min_strings.to_pylist(), max_strings.to_pylist()),
            pa.int32(),
        )

    prev_probe = _build_probes(max_edits)[col("probe")]
    start, end = _probe_bounds(prev_probe)
    remainders = crowded.withColumn(
        "rest", concat(left("rest", start), substr("rest", end + 1))
    )
    affix_lengths = remainders.groupBy("bucket").agg(
        common_prefix_length(F.min("rest"), F.max("rest")).alias("head"),
        common_prefix_length(F.min(reverse("rest")), F.max(reverse("rest"))).alias(
            "tail"
        ),
        F.min(length("rest")).alias("shortest"),
    )
    middle = expr(
        "substring(rest, head + 1, length(rest) - least(head + tail, shortest))"
    )
    trimmed = (
        join_buckets(remainders, materialize(affix_lengths))
        .withColumn("rest", middle)
        .select(*crowded.columns)
    )

    def targets_same_candidates(edits: Column, length_diff: Column) -> Column:
        return (edits == prev_probe["edits"]) & length_diff.between(
            prev_probe["surplus"], col("most_surplus")
        )

    with_max_diff = trimmed.withColumn(
        "most_surplus", col("size") - _round_length(col("size") - prev_probe["surplus"])
    )
    return _bucket_by_segment(with_max_diff, max_edits, targets_same_candidates).drop(
        "most_surplus"
    )


def _link_tile(
    tile: pa.Array,
    probes: np.ndarray,
    targets: np.ndarray,
    max_edits: int,
    chars_per_edit: int,
) -> np.ndarray:
    """Verify a tile's candidate pairs and return each line's component root.

    Skips pairs that are already connected or whose character histograms differ too much.
    """
    lines = tile.to_pylist()
    char_classes = (
        np.frombuffer(line.encode("utf-32-le"), "<i4") % NUM_CHARACTER_CLASSES
        for line in lines
    )
    histograms = np.array(
        [
            np.bincount(classes, minlength=NUM_CHARACTER_CLASSES)
            for classes in char_classes
        ],
        np.int32,
    )
    roots = np.arange(len(lines))
    for target in targets:
        unconnected = probes[roots[probes] != roots[target]]
        for probe in unconnected[
            np.abs(histograms[unconnected] - histograms[target]).sum(axis=1)
            <= 2 * max_edits
        ]:
            target_line = lines[target]
            probe_line = lines[probe]
            allowed_edits = min(
                max_edits, min(len(target_line), len(probe_line)) // chars_per_edit
            )
            if roots[probe] != roots[target] and is_within_edit_distance(
                target_line, probe_line, allowed_edits
            ):
                roots[roots == roots[probe]] = roots[target]
    return roots


def cluster_similar_lines(
    lines: DataFrame,
    max_edits: int = MAX_EDITS,
    chars_per_edit: int = CHARS_PER_EDIT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster distinct ``(node, line)`` rows by edit distance.

    Returns ``(node, root)`` for each line that has a near-duplicate. Lines in the same cluster share a root.
    """
    if max_edits < 0 or chars_per_edit < 1:
        raise ValueError("max_edits must be at least 0, and chars_per_edit at least 1.")

    def matches_edit_limit(edits: Column, length_diff: Column) -> Column:
        limit_by_length = call_function(
            "div", col("size") - length_diff, lit(chars_per_edit)
        )
        return (edits > 0) & (edits == least(lit(max_edits), limit_by_length))

    full_lines = lines.selectExpr(
        "0L AS bucket", "node", "true AS indexed", "line AS rest"
    )
    link_tile = partial(_link_tile, max_edits=max_edits, chars_per_edit=chars_per_edit)
    with Workspace() as workspace:
        entries = workspace.store(
            _bucket_by_segment(full_lines, max_edits, matches_edit_limit).select(
                "bucket", "node", "indexed", "probe"
            )
        )
        candidates = workspace.store(
            filter_candidate_buckets(entries, workspace), replacing=entries
        )
        members = lines.select("node", "line").join(
            broadcast_if_small(candidates), "node"
        )
        members = members.withColumns({"rest": col("line"), "size": length("line")})
        members = split_skewed_buckets(
            members, partial(_split_buckets, max_edits=max_edits), workspace, tile_rows
        )
        return connected_components(
            find_spanning_edges(members, "line", link_tile, tile_rows),
            "node",
            "partner",
        )


def find_first_occurrences(
    docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """Return each document's zero-based ``line_numbers`` that are the first occurrence of their cluster.

    Documents with no such lines are omitted.
    """
    texts = docs.select(*document_key_columns(), text_or_empty().alias("text"))
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    position = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "number")
    distinct_lines = (
        lines.groupBy("line")
        .agg(F.min(position).alias("place"))
        .filter(_is_non_blank(col("line")))
    )
    with Workspace() as workspace:
        # Materialize the generated ids before use so that task retries cannot produce inconsistent values.
        nodes = workspace.store(
            distinct_lines.withColumn("node", monotonically_increasing_id())
        )
        roots = cluster_similar_lines(nodes, max_edits, chars_per_edit)
        singletons = nodes.join(roots, "node", "left_anti").select("place")
        representatives = (
            nodes.join(roots, "node")
            .groupBy("root")
            .agg(F.min("place").alias("place"))
            .select("place")
        )
        grouped_by_doc = (
            singletons.unionByName(representatives)
            .select("place.*")
            .groupBy(*DOCUMENT_KEY)
        )
        return materialize(
            grouped_by_doc.agg(collect_list("number").alias("line_numbers"))
        )


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return each ``document`` with its ``new_text`` and its non-blank line counts before and after deduplication."""
    joined = join_document_results(
        to_keyed_documents(docs),
        find_first_occurrences(docs, max_edits, chars_per_edit),
    )
    with_lines = joined.select(
        "document",
        coalesce("line_numbers", array()).alias("firsts"),
        split(text_or_empty("document.text"), "\n").alias("lines"),
    )
    blank_indices = array_compact(
        transform("lines", lambda line, index: when(~_is_non_blank(line), index))
    )
    retained_lines = transform(
        sort_array(concat("firsts", "blanks")), lambda index: col("lines")[index]
    )
    return with_lines.withColumn("blanks", blank_indices).select(
        "document",
        when(isnotnull("document.text"), array_join(retained_lines, "\n")).alias(
            "new_text"
        ),
        (F.size("lines") - F.size("blanks")).cast("long").alias("n_lines"),
        F.size("firsts").cast("long").alias("n_kept"),
    )


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Lines are delimited by line feeds. The first occurrence is chosen by ascending ``doc_id`` (nulls last), then by
    position in the text. Blank lines are always kept and are not counted, so null, empty and blank texts are returned
    unchanged. Lines are compared in full regardless of length. Duplicate rows get the same result, other columns are
    ignored, and empty input returns no rows.
    """
    deduplicated = _remove_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, chars_per_edit
    )
    return deduplicated.selectExpr(
        "document.doc_id",
        "new_text AS text",
        "n_lines",
        "n_lines - n_kept AS n_removed",
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, keeping all columns and dropping documents that lose every line."""
    deduplicated = _remove_duplicate_lines(docs, max_edits, chars_per_edit)
    return replace_document_text(
        deduplicated.filter(
            (col("n_kept") > 0) | ~_is_non_blank(text_or_empty("document.text"))
        ),
        docs.columns,
    )

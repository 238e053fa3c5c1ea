"""Pack tokenized documents into training sequences (after Ding et al., "Fewer Truncations", 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of bounded size, and each
group is bin-packed with best-fit decreasing. Nearly full bins are final. Underfull bins become items at the next level
of a tree of groups and are packed again. Bin packing uses only item ids and lengths, so it never shuffles token ids.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from casewright.llm.batches import (
    slice_by_size,
    sizes_to_offsets,
    from_byte_buffer,
    to_list_array,
    concat_lists,
)
from casewright.llm.corpus import text_or_empty
from casewright.llm.vocabularies import (
    TOKEN_IDS_TYPE,
    TokenCache,
    split_words,
    read_vocabulary,
)
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import Workspace, materialize

SEQUENCE_TOKENS = 2048
ITEMS_PER_GROUP = 25_000
FAN_IN = 8
FULL_BIN_THRESHOLD = 0.99
WORDS_PER_CALL = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")


def _supports_per_word_encoding(tokenizer_config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer_config["normalizer"]
        and all(token["special"] for token in tokenizer_config["added_tokens"])
    )


def _build_text_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    @TokenCache
    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = (
                words[start : start + WORDS_PER_CALL].cast(pa.string()).to_pylist()
            )
            encoded = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(encoded.word_ids, minlength=len(word_batch))
            chunks.append(
                to_list_array(
                    np.array(encoded.ids, np.int32), sizes_to_offsets(token_counts)
                )
            )
        return pa.concat_arrays(chunks)

    def encode(texts: pa.Array) -> pa.ListArray:
        if by_word:
            words, offsets = split_words(texts, at_punctuation=True)
            return concat_lists(encode_words(words), offsets)
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            TOKEN_IDS_TYPE,
        )

    return encode


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype(TOKEN_ID_DTYPE)
    piece_counts = token_counts // capacity + 1
    first_length = token_counts % capacity + 1
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    length = np.where(piece_index == 0, first_length[doc_index], capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length[doc_index] + piece_index * capacity - length,
            "length": length,
            "ids": from_byte_buffer(
                tokens.view(np.uint8),
                sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize,
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers. Every
    piece of a document except the first is exactly ``capacity`` tokens long. Special token strings are encoded as
    ordinary text. A null or empty text produces only ``end_id``. Every row produces its own pieces, including
    duplicate rows and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = read_vocabulary(tokenizer_file).decode()
    by_word = _supports_per_word_encoding(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_text_encoder(tokenizer_json, by_word)
            for rows in slice_by_size(pc.binary_length(batch["text"])):
                yield _split_into_pieces(
                    batch["doc_id"][rows], encode(batch["text"][rows]), end_id, capacity
                )

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")), "doc_id"
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin that can hold it.

    Returns each item's bin and its offset in that bin. A bin is identified by the index of its first item.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        # Bit r of ``free_space_mask`` is set if some bin has exactly r free slots.
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id, free_space = item, capacity
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack ``(group, item, size)`` rows within each group. A ``bin`` is identified by the id of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].fill_null(0).to_numpy()
        if not 0 < sizes.min() <= sizes.max() <= capacity:
            raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        bin_loads = np.bincount(bins, sizes).astype(np.int64)[bins]
        columns = [
            group["group"],
            group["item"],
            group["item"].take(bins),
            offsets,
            bin_loads,
        ]
        return pa.table(columns, ["group", "item", "bin", "offset", "filled"])

    return items.groupBy("group").applyInArrow(
        pack_group, "group long, item long, bin long, offset long, filled long"
    )


def _assign_bins(items: DataFrame, capacity: int, group_items: int) -> DataFrame:
    """Return ``(item, bin, offset)`` assignments for a materialized table of ``(item, size)``."""
    num_groups = max(1, math.ceil(items.count() / group_items))
    items = items.withColumn("group", pmod(xxhash64("item"), lit(num_groups)))
    with Workspace() as workspace:
        levels = [workspace.store(_pack_groups(items, capacity))]
        while num_groups > 1:
            underfull = levels[-1].filter(
                (col("item") == col("bin"))
                & (col("filled") < FULL_BIN_THRESHOLD * capacity)
            )
            num_parent_groups = max(
                math.ceil(num_groups / FAN_IN),
                math.ceil(underfull.count() / group_items),
            )
            if num_parent_groups >= num_groups:
                # Few bins can be merged, so stop. At most one bin per group is half full or less.
                break
            num_groups = num_parent_groups
            items = underfull.select(
                (col("group") % num_groups).alias("group"),
                "item",
                col("filled").alias("size"),
            )
            levels.append(workspace.store(_pack_groups(items, capacity)))

        assignments = levels.pop()
        for level in reversed(levels):
            parent_assignments = assignments.selectExpr(
                "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
            )
            assignments = level.join(parent_assignments, "bin", "left").selectExpr(
                "item",
                "coalesce(outer_bin, bin) AS bin",
                "offset + coalesce(outer_offset, 0) AS offset",
            )
        return materialize(assignments.select("item", "bin", "offset"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = ITEMS_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``.

    Pieces in a sequence are contiguous from offset 0. Every row, including duplicates, is assigned exactly once, and
    pieces of equal length are processed in stored order. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows. A length that is null or not
    between 1 and ``capacity`` raises an error.
    """
    # Materialize the generated ids before use so that task retries cannot produce inconsistent values.
    item_id = monotonically_increasing_id().alias("item")
    with_ids = materialize(
        pieces.drop("sequence_id", "offset").select(item_id, struct("*").alias("piece"))
    )
    assignments = _assign_bins(
        with_ids.select("item", col("piece.length").cast("long").alias("size")),
        capacity,
        group_items,
    )
    return with_ids.join(assignments, "item").select(
        "piece.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )

"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad. A text's *margin* is its compressed size with the bad
dictionary minus its compressed size with the good one, divided by its uncompressed size. The full text is compressed
in short blocks, since back-references within a long text would otherwise outweigh the dictionary. Platt scaling
(Platt, 1999), fitted on labelled texts held out from dictionary training, converts the margin to a probability.
Scoring requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from casewright.llm.corpus import text_or_empty
from casewright.operators.joins import union_all
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import Workspace

BAD, GOOD = 0, 1
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 1024
SCORE_THRESHOLD = 0.7

# Per-class training limits: total labelled documents, and bytes of untruncated text used to train the dictionary.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 8 * 1024 * 1024


class CompressionModel(NamedTuple):
    bad_dictionary: bytes
    good_dictionary: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def margin(self, text_col: str = "text") -> Column:
        """Return the fraction of a text's bytes that the good dictionary saves over the bad one (0 if empty)."""
        dictionaries = self.bad_dictionary, self.good_dictionary

        @arrow_udf("double")
        def compression_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bad_compressor, good_compressor = (
                zstandard.ZstdCompressor(
                    COMPRESSION_LEVEL,
                    zstandard.ZstdCompressionDict(dictionary),
                    write_dict_id=False,
                )
                for dictionary in dictionaries
            )

            def compute_margin(text: bytes) -> float:
                blocks = (
                    text[start : start + BLOCK_BYTES]
                    for start in range(0, len(text), BLOCK_BYTES)
                )
                return sum(
                    len(bad_compressor.compress(block))
                    - len(good_compressor.compress(block))
                    for block in blocks
                ) / (len(text) or 1)

            for texts in batches:
                yield pa.array(
                    [compute_margin(text.as_py()) for text in texts], pa.float64()
                )

        return compression_margin(text_or_empty(text_col).cast("binary"))


def _train_dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, texts, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough data to train on, so fall back to using the raw text as the dictionary.
        return b"".join(texts)[-DICTIONARY_BYTES:]


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the logistic slope and intercept, reweighting the sample to match the true class proportions."""
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all() or not margins.std():
        return 0.0, float(np.log((class_sizes[GOOD] + 1) / (class_sizes[BAD] + 1)))
    # Label smoothing keeps the slope finite when the classes are separable.
    targets = np.where(
        labels == GOOD,
        (sample_counts[GOOD] + 1) / (sample_counts[GOOD] + 2),
        1 / (sample_counts[BAD] + 2),
    )
    weights = (class_sizes / class_sizes.sum() / sample_counts)[labels]
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        newton_step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probabilities))
        )[0]
        coefficients = min(
            (coefficients + newton_step / 2**halvings for halvings in range(8)),
            key=log_loss,
        )
        if np.abs(newton_step).max() < 1e-8:
            break
    return float(coefficients[0]), float(coefficients[1])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> CompressionModel:
    """Train a classifier from ``labels`` (``doc_id``, and ``quality`` 0 or 1), using text as the only feature.

    Up to ``sample_documents`` documents per class are sampled by ID hash. Every second distinct text is used for
    dictionary training, up to ``sample_bytes``; the rest are used for calibration. Null labels, conflicting labels
    and labels with no matching document are dropped, and duplicate labels count once. If either class has too few
    examples, every text is scored with the proportion of good labels, or 0.5 if there are no labels.
    """
    labels_by_doc = labels.filter(col("quality").isin(BAD, GOOD)).groupBy("doc_id")
    label_ranges = labels_by_doc.agg(
        F.min("quality").cast("int").alias("label"), F.max("quality").alias("highest")
    )
    with Workspace() as workspace:
        valid_labels = workspace.store(
            label_ranges.filter("label = highest").join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
        )
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        sampled_labels = union_all(
            valid_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(sample_documents)
            for label in (BAD, GOOD)
        )
        labelled_texts = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        distinct_texts = (
            labelled_texts.groupBy("doc_id", "label")
            .agg(F.max(text_or_empty()).alias("text"))
            .drop("doc_id")
            .distinct()
        )

        label_window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
        is_train_candidate = (col("turn") % 2 == 1) & (
            octet_length("text") <= sample_bytes
        )
        cumulative_bytes = F.sum(
            when(is_train_candidate, octet_length("text")).otherwise(0)
        ).over(label_window)
        numbered_texts = distinct_texts.withColumn(
            "turn", row_number().over(label_window)
        )
        sample = workspace.store(
            numbered_texts.withColumn(
                "teaches", is_train_candidate & (cumulative_bytes <= sample_bytes)
            )
        )

        train_rows = sorted(
            sample.filter("teaches").select("turn", "label", "text").collect()
        )
        dictionaries = [
            _train_dictionary(
                [row.text.encode() for row in train_rows if row.label == label]
            )
            for label in (BAD, GOOD)
        ]
        margin = CompressionModel(*dictionaries).margin()
        holdout = np.array(
            sorted(sample.filter("NOT teaches").select(margin, "label").collect())
        ).reshape(-1, 2)
    class_sizes = np.array([class_counts.get(BAD, 0), class_counts.get(GOOD, 0)])
    return CompressionModel(
        *dictionaries,
        *_calibrate(holdout[:, 0], holdout[:, 1].astype(int), class_sizes),
    )


def score_quality(
    docs: DataFrame, model: CompressionModel, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the full-text ``margin`` and ``score``, and ``predicted`` (0 or 1) for each input row.

    Scores at or above ``threshold`` predict 1. Null or empty text is scored with a margin of 0. Rows are scored
    independently, so duplicates are preserved and empty input returns no rows. Other columns are ignored.
    """
    margins = repartition_if_small(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", model.margin().alias("margin")
    )
    scored = margins.withColumn(
        "score", 1 / (1 + exp(-(model.slope * col("margin") + model.intercept)))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

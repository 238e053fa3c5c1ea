"""Rule-based quality filtering using metrics from public tokenizers.

The vocabularies were trained on ordinary prose, so markup, noise and all-caps text split into many short tokens,
corrupted text triggers byte fallback, and spam has low token entropy. Typical values vary by script and language,
so two sets of bounds apply: wide, fixed bounds per script, and narrower per-language bounds computed from the whole
corpus. Computing those shuffles only metrics, never text.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from casewright.llm.batches import slice_by_size, concat_lists
from casewright.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    to_keyed_documents,
    optional_text_column,
    text_or_empty,
    join_document_results,
)
from casewright.llm.vocabularies import (
    SPLIT_PATTERN,
    TOKEN_IDS_TYPE,
    TokenCache,
    split_words,
    parse_ranks,
    read_vocabulary,
)
from casewright.operators.joins import skew_join
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\x0b\x0c\r"

# Entropy is normalized by the maximum entropy of this many tokens, or of the text's token count if that is smaller.
ENTROPY_TOKENS = 256

# The byte-level tokenizer is quadratic in word length, so long words are split into chunks of at most this size.
WORD_PART_CHARS = 1024


class QualityBounds(NamedTuple):
    """Expected ranges of the tokenizer metrics for ordinary prose."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy_share: float = 0.6


# Keyed by Unicode script or "language-Script". "Other" covers texts whose letters are in none of the listed scripts.
# Scripts with poorer vocabulary coverage get wider bounds.
DEFAULT_QUALITY_BOUNDS = {
    "Latin": QualityBounds(1.9, 7.0, 0.10),
    "vi-Latin": QualityBounds(1.2, 7.0, 0.35),
    "Cyrillic": QualityBounds(1.4, 6.0, 0.15),
    "Greek": QualityBounds(0.9, 6.0, 0.30, 0.5),
    "Arabic": QualityBounds(0.8, 6.0, 0.40, 0.45),
    "Hebrew": QualityBounds(0.8, 6.0, 0.40, 0.45),
    "Devanagari": QualityBounds(0.5, 5.0, 0.60, 0.45),
    "Thai": QualityBounds(0.5, 5.0, 0.60, 0.45),
    "Hangul": QualityBounds(0.5, 4.0, 0.75, 0.5),
    "Han": QualityBounds(0.5, 4.0, 0.75, 0.5),
    "Hiragana": QualityBounds(0.5, 4.0, 0.60, 0.5),
    "Katakana": QualityBounds(0.5, 4.0, 0.60, 0.5),
    "Other": QualityBounds(0.3, 7.0, 1.00, 0.3),
}


class QualityRules(NamedTuple):
    """Filter settings: a SentencePiece model with byte fallback, a byte-level rank file, and bounds tuned to both.

    Per-language bounds apply once ``min_language_texts`` distinct texts in a language pass the fixed rules. A text
    is rejected if a metric is below the language median by more than ``spreads`` interquartile ranges and by more
    than the fraction ``least_shortfall``. Texts with fewer than ``steady_words`` words get a larger tolerance
    because their metrics have higher variance.
    """

    piece_model: str = "piece_bpe_32k.model"
    rank_file: str = "byte_bpe_multi_50k.tiktoken"
    bands: Mapping[str, QualityBounds] = DEFAULT_QUALITY_BOUNDS
    min_language_texts: int = 50
    spreads: float = 3.0
    least_shortfall: float = 0.06
    steady_words: int = 200


ASSESSMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            pa.int64(),
        ),
        "base_failed": pa.bool_(),
        **dict.fromkeys(["reason", "band"], pa.string()),
        **dict.fromkeys(
            ["chars_per_token", "fallback_share", "token_entropy", "entropy_share"],
            pa.float64(),
        ),
    }
)


def _compute_word_stats(text: str) -> dict:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        n_repeat_words = int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(data) + len(data.translate(None, WHITESPACE)),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < MIN_WORDS
        or 100 * n_repeat_words > MAX_REPEATED_PERCENT * len(words),
    }


class _FertilityScorer:
    """Computes fertility metrics using both tokenizers. Each task creates its own instance."""

    def __init__(self, piece_model: bytes, rank_file: bytes):
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        ranks = parse_ranks(rank_file)
        self._bytes = tiktoken.Encoding(
            "fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._memos = TokenCache(self._piece_ids), TokenCache(self._byte_ids)
        # Exclude whitespace: line breaks and tabs also use byte fallback, but do not indicate low quality.
        fallback_ids = [
            self._pieces.piece_to_id(f"<0x{value:02X}>")
            for value in range(256)
            if value not in WHITESPACE
        ]
        self._is_fallback = np.isin(np.arange(len(self._pieces)), fallback_ids)

    def _piece_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        stripped_words = [
            word.removeprefix(" ") for word in words.cast(pa.string()).to_pylist()
        ]
        return pa.array(
            self._pieces.encode(stripped_words, num_threads=1), TOKEN_IDS_TYPE
        )

    def _byte_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        def encode(word: str) -> list[int]:
            if len(word) <= WORD_PART_CHARS:
                return self._bytes.encode_ordinary(word)
            return encode(word[: len(word) // 2]) + encode(word[len(word) // 2 :])

        return pa.array(
            map(encode, words.cast(pa.string()).to_pylist()), TOKEN_IDS_TYPE
        )

    def measure(self, texts: pa.Array) -> Iterator[dict]:
        words, offsets = split_words(texts)
        pieces, byte_tokens = (
            concat_lists(cache(words), offsets) for cache in self._memos
        )
        # Use the lower token count so that a coverage gap in one vocabulary does not penalize the text.
        min_token_counts = pc.min_element_wise(
            pc.list_value_length(pieces), pc.list_value_length(byte_tokens)
        ).to_numpy()
        ratios = pc.utf8_length(texts).to_numpy() / np.maximum(min_token_counts, 1)
        all_ids = pieces.values.to_numpy()
        for ratio, (start, end) in zip(
            ratios.tolist(), pairwise(pieces.offsets.to_pylist())
        ):
            ids, counts = np.unique(all_ids[start:end], return_counts=True)
            frequencies = counts / max(end - start, 1)
            entropy = abs(float(frequencies @ np.log2(frequencies)))
            yield {
                "chars_per_token": ratio,
                "fallback_share": float(frequencies[self._is_fallback[ids]].sum()),
                "token_entropy": entropy,
                "entropy_share": entropy
                / math.log2(min(max(end - start, 2), ENTROPY_TOKENS)),
            }


def _build_script_lookup(scripts: list[str]) -> np.ndarray:
    """Map each code point in Unicode planes 0-3 to its 1-based index in ``scripts``, or 0 for non-letters."""
    characters = "".join(map(chr, range(0x40000)))
    lookup = np.zeros(len(characters), np.uint8)
    for script_id, script in enumerate(scripts, 1):
        letter_pattern = (
            r"\p{L}+"
            if script == "Other"
            else rf"(?V1)[\p{{L}}&&\p{{Script={script}}}]+"
        )
        for match in regex.finditer(letter_pattern, characters):
            segment = lookup[match.start() : match.end()]
            segment[segment == 0] = script_id
    return lookup


def _get_rejection_reason(metrics: dict, bounds: QualityBounds) -> str | None:
    """Return the name of the first fixed rule that the text violates, or None if it passes."""
    violations = {
        "too_few_words": metrics["n_words"] < MIN_WORDS,
        "repeated_words": metrics["base_failed"],
        "byte_fallback": metrics["fallback_share"] > bounds.max_fallback_share,
        "short_tokens": metrics["chars_per_token"] < bounds.min_chars_per_token,
        "long_tokens": metrics["chars_per_token"] > bounds.max_chars_per_token,
        "low_entropy": metrics["entropy_share"] < bounds.min_entropy_share,
    }
    return next(filter(violations.get, violations), None)


def _build_assessment_column(rules: QualityRules) -> Column:
    vocabularies = read_vocabulary(rules.piece_model), read_vocabulary(rules.rank_file)
    bounds_by_key = {"Other": DEFAULT_QUALITY_BOUNDS["Other"], **rules.bands}
    scripts = [
        *(name for name in bounds_by_key if "-" not in name and name != "Other"),
        "Other",
    ]
    script_lookup = _build_script_lookup(scripts)

    def assess_text(text: str, language: str | None, token_metrics: dict) -> dict:
        script_ids = script_lookup.take(
            np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
        )
        script = scripts[np.bincount(script_ids, minlength=2)[1:].argmax()]
        bounds_key = (
            f"{language}-{script}"
            if f"{language}-{script}" in bounds_by_key
            else script
        )
        metrics = _compute_word_stats(text) | token_metrics
        return metrics | {
            "reason": _get_rejection_reason(metrics, bounds_by_key[bounds_key]),
            "band": bounds_key,
        }

    @arrow_udf(from_arrow_type(ASSESSMENT_TYPE))
    def assess(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scorer = None
        for texts, languages in batches:
            scorer = scorer or _FertilityScorer(*vocabularies)
            for row_slice in slice_by_size(pc.binary_length(texts)):
                token_metrics = scorer.measure(texts[row_slice])
                yield pa.array(
                    map(
                        assess_text,
                        texts[row_slice].to_pylist(),
                        languages[row_slice].to_pylist(),
                        token_metrics,
                    ),
                    ASSESSMENT_TYPE,
                )

    return assess("text", "lang")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Apply the fixed and per-language rules, returning each row's document key, ``lang`` and assessment fields."""
    texts = docs.select(
        *document_key_columns(),
        optional_text_column(docs, "lang").alias("lang"),
        text_or_empty().alias("text"),
    )
    assessed = repartition_if_small(texts, "doc_id").withColumn(
        "assessment", _build_assessment_column(rules)
    )
    doc_metrics = materialize(assessed.select(*DOCUMENT_KEY, "lang", "assessment.*"))

    language_keys = ["lang", "band"]
    reason_by_metric = {
        "chars_per_token": "short_tokens_for_language",
        "entropy_share": "low_entropy_for_language",
    }
    # Rounding limits cardinality, so quartiles over the whole corpus are computed from small histograms.
    quartiles = [
        percentile(F.round(metric, 3), [0.25, 0.5, 0.75]).alias(f"usual_{metric}")
        for metric in reason_by_metric
    ]
    passing_docs = (
        doc_metrics.where("reason IS NULL")
        .select(*language_keys, "text_hash", *reason_by_metric)
        .distinct()
    )
    language_stats = passing_docs.groupBy(*language_keys).agg(
        count("*").alias("texts"), *quartiles
    )
    language_stats = materialize(
        language_stats.where(col("texts") >= rules.min_language_texts)
    )

    def is_low_outlier(metric: str) -> Column:
        q1, median, q3 = (col(f"usual_{metric}")[i] for i in range(3))
        tolerance = greatest(rules.spreads * (q3 - q1), rules.least_shortfall * median)
        short_text_factor = sqrt(
            greatest(try_divide(lit(rules.steady_words), "n_words"), lit(1))
        )
        return col(metric) < median - tolerance * short_text_factor

    rejection_reason = coalesce(
        "reason",
        *[
            when(is_low_outlier(metric), reason)
            for metric, reason in reason_by_metric.items()
        ],
    )
    results = skew_join(
        doc_metrics, language_stats, language_keys, "left", spread_by=DOCUMENT_KEY
    ).withColumn("reason", rejection_reason)
    return results.withColumn("kept", isnull("reason"))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``ASSESSMENT_TYPE`` fields computed on the full text, and ``kept`` for each input row.

    ``base_failed`` means the text has fewer than 50 words, or over half of its words are in repeated trigrams.
    ``kept`` also requires the metrics to be within the bounds for the dominant script (named in ``band``) and for
    the language; ``reason`` gives the failed rule. If scripts tie or the text has no letters, the first listed
    script is used. A null or missing ``lang`` is treated as its own language. Null or empty text has all metrics 0
    and is rejected. Duplicate rows are preserved but count once towards the per-language bounds. Other columns are
    ignored, and empty input returns no rows.
    """
    reason_index = ASSESSMENT_TYPE.get_field_index("reason")
    return _apply_quality_rules(docs, rules).select(
        "doc_id",
        *ASSESSMENT_TYPE.names[:reason_index],
        "kept",
        *ASSESSMENT_TYPE.names[reason_index:],
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns unchanged."""
    rejected = (
        _apply_quality_rules(docs, rules)
        .where("NOT kept")
        .select(*DOCUMENT_KEY, "lang")
        .distinct()
    )
    return join_document_results(
        to_keyed_documents(docs, ["lang"]), materialize(rejected), "left_anti"
    ).select("document.*")

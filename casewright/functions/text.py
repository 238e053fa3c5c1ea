"""Tokenize free text into numbers, words and sentences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from casewright.functions.common import ColumnOrName, let, empty_string_array

# Matches numbers as formatted in reports: up to three digits, thousands separators, optional decimals.
NUMBER_PATTERN = r"\b\d{1,3}(?:,\d{3})*(?:\.\d+)?\b"
# Also matches long digit sequences without separators, such as years.
STRICT_NUMBER_PATTERN = r"\b(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?\b"

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def build_number_regex(strict: bool = False) -> str:
    """Build the Unicode-aware number regex for the JVM.

    Word boundaries are explicit because Java's would treat '²' as punctuation and a combining accent as a letter.
    """
    body = (STRICT_NUMBER_PATTERN if strict else NUMBER_PATTERN).replace(r"\b", "")
    # Java lookbehind counts UTF-16 code units, and a supplementary character takes two.
    return rf"(?U)(?=\d)(?<!{WORD_CHARACTER}{{1,2}}){body}(?!{WORD_CHARACTER})"


def matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all regex matches from left to right, or an empty array for null text."""
    return coalesce(regexp_extract_all(text, lit(pattern), group), empty_string_array())


def number_tokens(text: ColumnOrName, strict: bool = False) -> Column:
    """Extract all numbers in order, removing thousands separators but otherwise preserving their formatting."""
    return transform(
        matches(text, build_number_regex(strict)),
        lambda number: replace(number, lit(",")),
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase alphanumeric words."""
    return transform(matches(text, LETTER_OR_DIGIT + "+"), lambda word: lower(word))


def split_sentences(text: ColumnOrName) -> Column:
    """Split the text on whitespace that follows '.', '!' or '?'."""
    return split(text, r"(?U)(?<=[.!?])\s+")


def strip_space(text: ColumnOrName) -> Column:
    """The text without leading and trailing Unicode white space; ``trim`` only knows the plain space."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def _squared_norm(bag: Column) -> Column:
    """Sum the squared counts of an array's distinct elements in a single pass over the sorted array."""

    def accumulate(state: Column, word: Column) -> Column:
        increment = when(state["word"] == word, state["odd"] + 2).otherwise(1)
        return struct(
            word.alias("word"),
            increment.alias("odd"),
            (state["total"] + increment).alias("total"),
        )

    # The first k odd numbers sum to k squared.
    initial_state = expr(
        "named_struct('word', CAST(NULL AS string), 'odd', 0L, 'total', 0L)"
    )
    return aggregate(sort_array(bag), initial_state, accumulate)["total"].cast("double")


def cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the cosine similarity of two word arrays' term frequencies, or null if either array is empty.

    The dot product is derived from |a + b|² = |a|² + |b|² + 2ab, which avoids pairwise word comparisons.
    """

    def cosine_from_norms(squared_norms: Column) -> Column:
        left_sq = squared_norms[0]
        right_sq = squared_norms[1]
        combined_sq = squared_norms[2]
        return try_divide(
            (combined_sq - left_sq - right_sq) / 2, sqrt(left_sq * right_sq)
        )

    return let(
        transform(array(left, right, concat(left, right)), _squared_norm),
        cosine_from_norms,
    )

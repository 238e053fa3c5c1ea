"""Validate what the basic number check does not cover: percentages, reaction names and misattributed counts.

No step builds a group larger than the contents of one draft.
"""

import re
from bisect import bisect_left
from decimal import Decimal
from fractions import Fraction
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat,
    desc,
    exists,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from casewright.functions.common import with_column_evaluated_once
from casewright.functions.packets import (
    evidence_numbers,
    extract_integer_members,
    extract_packet_integers,
    extract_packet_keys,
    extract_packet_literals,
)
from casewright.functions.text import (
    NUMBER_PATTERN,
    cosine_similarity,
    matches,
    build_number_regex,
    words,
)
from casewright.operators.dictionary import REACTION_KINDS
from casewright.operators.joins import skew_join
from casewright.scratch import materialize

# A number is attributed to the preceding reaction if it starts within this many characters.
MAX_CLAIM_DISTANCE = 20

# Maximum combined digits of a percentage and its base that can be compared using 64-bit integers.
MAX_LONG_DIGITS = 16


def _is_derived_percentage(token: str, base: str, integers: list[str]) -> bool:
    """Check whether any count, as a percentage of ``base``, is within half a unit of the token's last digit."""
    total = int(Decimal(base))
    ratio = Fraction(Decimal(token)) / 100
    tolerance = Fraction(1, 200 * 10 ** len(token.partition(".")[2]))
    min_count = max(0, ceil((ratio - tolerance) * total))
    max_count = min(total, floor((ratio + tolerance) * total))
    return any(min_count <= int(Decimal(count)) <= max_count for count in integers)


def _find_derived_arbitrary_precision(oversized: pa.Array) -> pa.Array:
    """Return the derived tokens of each ``(tokens, base, integers)``. Nearly all rows are null and are skipped."""
    derived = [
        [
            token
            for token in draft["tokens"]
            if _is_derived_percentage(token, draft["base"], draft["integers"])
        ]
        for draft in oversized.drop_null().to_pylist()
    ]
    is_valid = oversized.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(derived, pa.list_(pa.string())).take(
        pa.array(is_valid.cumsum() - 1, mask=~is_valid)
    )


def _is_derived_long_arithmetic(token: Column) -> Column:
    """Build the column equivalent of ``_is_derived_percentage``, cross-multiplied to use only integer arithmetic."""
    base = col("base").cast("long")
    digits = replace(token, lit(".")).cast("long")
    scale = concat(
        lit("100"), repeat(lit("0"), length(regexp_extract(token, r"\.(.*)", 1)))
    ).cast("long")
    counts = transform("integers", lambda count: count.try_cast("long"))
    return exists(
        counts,
        lambda n: when(
            n.between(0, base), 2 * F.abs(scale * n - digits * base) <= base
        ),
    )


def check_percentages(drafts: DataFrame) -> DataFrame:
    """Label each percentage in a draft 'derived' if it matches a packet count over total cases, otherwise 'wrong'.

    The verdict is 'no_base' if the packet has no total. The arithmetic is exact and runs in the JVM, falling back
    to Python for values that would overflow a long.
    """
    totals = F.filter(
        extract_integer_members("evidence_packet", "case_volume"),
        lambda member: member["name"] == "total_cases",
    )
    extracted = struct(
        regexp_extract(
            try_element_at(totals, lit(-1))["count"], r"\A[1-9]\d*", 0
        ).alias("base"),
        extract_packet_integers("evidence_packet").alias("integers"),
        transform(
            matches("generated_text", build_number_regex() + "%?"),
            lambda n: replace(n, lit(",")),
        ).alias("all"),
    )
    with_percent = drafts.filter(col("generated_text").contains("%"))
    parsed = with_column_evaluated_once(with_percent, "read", extracted).select(
        "draft_id", "read.*"
    )

    def fits_in_long(token: Column) -> Column:
        return length(token) + length("base") <= MAX_LONG_DIGITS

    has_base = col("base") != ""
    checkable = F.filter(
        array_distinct("all"),
        lambda raw_token: has_base & raw_token.rlike(r"\A[0-9.]++%"),
    )
    tokens = transform(checkable, lambda raw_token: replace(raw_token, lit("%")))
    oversized_tokens = F.filter(tokens, lambda token: ~fits_in_long(token))
    oversized = when(
        size(oversized_tokens) > 0,
        struct(oversized_tokens.alias("tokens"), "base", "integers"),
    )
    derived_cols = {
        "short": F.filter(
            tokens,
            lambda token: when(
                fits_in_long(token), _is_derived_long_arithmetic(token)
            ).eqNullSafe(True),
        ),
        "long": arrow_udf(_find_derived_arbitrary_precision, "array<string>")(
            oversized
        ),
    }
    token = replace("written", lit("%"))
    is_derived = array_contains("short", token) | array_contains("long", token)
    verdict = when(is_derived, "derived").when(has_base, "wrong").otherwise("no_base")
    return (
        parsed.withColumns(derived_cols)
        .select(
            "draft_id",
            "base",
            *derived_cols,
            posexplode("all").alias("place", "written"),
        )
        .filter(col("written").endswith("%"))
        .select(
            "draft_id",
            (col("place") + 1).alias("token_ord"),
            token.alias("token"),
            verdict.alias("verdict"),
        )
    )


def find_term_mentions(drafts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(draft_id, term)`` for each mention of a reaction, excluding those nested in a longer term.

    Each word is first joined to the terms' first words, which prunes most positions and gives the candidate phrase
    lengths for the rest.
    """
    tokenized = dictionary.filter(col("term_kind").isin(*REACTION_KINDS)).select(
        words("term_name").alias("words")
    )
    terms = materialize(tokenized.filter("size(words) > 0").distinct())
    max_words = terms.agg(F.max(size("words"))).first()[0] or 1
    first_words = terms.selectExpr(
        "words[0] AS word", "size(words) AS length"
    ).distinct()
    positions = (
        with_column_evaluated_once(drafts, "words", words("generated_text"))
        .select("draft_id", "words", posexplode("words").alias("start", "word"))
        .select(
            "draft_id",
            "start",
            "word",
            F.slice("words", col("start") + 1, max_words).alias("ahead"),
        )
    )
    phrases = (
        skew_join(positions, first_words, ["word"])
        .filter("length <= size(ahead)")
        .selectExpr(
            "draft_id",
            "start",
            "start + length AS stop",
            "array_join(slice(ahead, 1, length), ' ') AS term",
        )
    )
    matched = skew_join(
        phrases,
        terms.select(array_join("words", " ").alias("term")),
        ["term"],
        "left_semi",
    )
    preceding = (
        Window.partitionBy("draft_id")
        .orderBy("start", desc("stop"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = matched.withColumn("covered", F.max("stop").over(preceding)).filter(
        "covered IS NULL OR covered < stop"
    )
    return outermost.select("draft_id", "term")


def find_unsupported_terms(drafts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find reactions that a draft mentions but that match no key in its packet, with the number of ``mentions``."""
    mention_counts = (
        find_term_mentions(drafts, dictionary)
        .groupBy("draft_id", "term")
        .agg(F.count("*").alias("mentions"))
    )
    keys = transform(
        extract_packet_keys("evidence_packet"), lambda key: array_join(words(key), " ")
    )
    # Force a sort-merge join: Spark estimates an array at a few bytes and would broadcast far too many drafts' keys.
    supported = drafts.select("draft_id", keys.alias("supported")).hint("merge")
    return (
        mention_counts.join(supported, "draft_id")
        .filter("NOT array_contains(supported, term)")
        .drop("supported")
    )


def compute_text_similarity(drafts: DataFrame) -> DataFrame:
    """Compute the bag-of-words cosine similarity between each draft and its packet, along with both word counts."""

    def tokenize(text: Column) -> Column:
        return words(regexp_replace(text, r"(?U),(?<=\d{1,2},)(?=\d)", ""))

    word_bags = struct(
        tokenize(col("generated_text")).alias("text"),
        tokenize(array_join(extract_packet_literals("evidence_packet"), " ")).alias(
            "evidence"
        ),
    )
    return with_column_evaluated_once(drafts, "bags", word_bags).select(
        "draft_id",
        size("bags.text").cast("long").alias("text_words"),
        size("bags.evidence").cast("long").alias("evidence_words"),
        cosine_similarity("bags.text", "bags.evidence").alias("similarity"),
    )


def _extract_claims(text: str, reactions: list[str]) -> list[tuple[str, str]]:
    """Return distinct ``(reaction, number)`` pairs of a mention and the next number within ``MAX_CLAIM_DISTANCE``."""
    mentions = []
    for reaction in filter(None, reactions):
        start = -1
        while (start := text.find(reaction, start + 1)) >= 0:
            stop = start + len(reaction)
            if not (
                text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum()
            ):
                mentions.append((start, stop, reaction))
    numbers = list(re.finditer(NUMBER_PATTERN, text)) if mentions else []
    claims, max_stop = set(), 0
    for _, stop, reaction in sorted(
        mentions, key=lambda mention: (mention[0], -mention[1])
    ):
        next_idx = bisect_left(numbers, stop, key=re.Match.start)
        if (
            stop > max_stop
            and next_idx < len(numbers)
            and numbers[next_idx].start() < stop + MAX_CLAIM_DISTANCE
        ):
            claims.add((reaction, numbers[next_idx][0].replace(",", "")))
        max_stop = max(max_stop, stop)
    return sorted(claims)


def _extract_claims_batch(texts: pa.Array, reactions: pa.Array) -> pa.Array:
    claim_type = pa.struct({"reaction": pa.string(), "claim": pa.string()})
    return pa.array(
        map(_extract_claims, texts.to_pylist(), reactions.to_pylist()),
        pa.list_(claim_type),
    )


def _sort_numerically(integers: Column) -> Column:
    """Deduplicate an array of integer strings and sort it by numeric value."""
    keyed = transform(
        array_distinct(integers), lambda n: struct(n.cast("double"), n.alias("text"))
    )
    return sort_array(keyed)["text"]


def misattributed_counts(drafts: DataFrame) -> DataFrame:
    """Find claims where the number following a reaction's name is not that reaction's count.

    ``passes_number_check`` marks those the basic check misses because the number appears elsewhere in the packet.
    Spark's regex functions don't return the offset of each match, so a Python UDF pairs mentions with numbers.
    No shuffle is required.
    """
    members = extract_integer_members(
        "evidence_packet", "top_reactions", "top_serious_reactions"
    )
    reactions = array_distinct(transform("members.name", lambda name: lower(name)))
    claims_udf = arrow_udf(
        _extract_claims_batch, "array<struct<reaction: string, claim: string>>"
    )
    counts = F.filter(
        "members", lambda member: lower(member["name"]) == col("reaction")
    )["count"]
    return (
        with_column_evaluated_once(
            drafts.filter("generated_text IS NOT NULL"), "members", members
        )
        .filter("size(members) > 0")
        .withColumn("claims", claims_udf(lower("generated_text"), reactions))
        .select("draft_id", "evidence_packet", "members", inline_outer("claims"))
        .filter(isnotnull("claim") & ~array_contains(counts, col("claim")))
        .select(
            "draft_id",
            "reaction",
            "claim",
            array_join(_sort_numerically(counts), ",").alias("expected"),
            array_contains(evidence_numbers("evidence_packet"), col("claim")).alias(
                "passes_number_check"
            ),
        )
    )

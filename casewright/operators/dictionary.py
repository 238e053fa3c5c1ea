"""Reaction dictionary lookups. Synonyms map to preferred terms, which roll up through groupings to an organ class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    posexplode,
    sha2,
    size,
    split,
    struct,
    trim,
    unhex,
    when,
)

from casewright.columns import CASE_ID, ROW_SEQ
from casewright.operators.joins import skew_join
from casewright.scratch import materialize

UNCLASSIFIED = "Unclassified"

# Term kinds that can appear as a reaction in a sheet or a draft.
REACTION_KINDS = ("preferred", "synonym")

# Each pass multiplies the hierarchy depth searched from each term by this factor.
POINTER_JUMPS_PER_PASS = 4


def resolve_organ_classes(dictionary: DataFrame) -> DataFrame:
    """Return ``(term_code, term_name, organ_class)``. The class is null if the parent chain ends or cycles first.

    Uses pointer jumping: each term tracks its furthest known ancestor and follows that ancestor's pointer, so the
    number of passes is logarithmic in the depth. Iteration stops when no class is found at the current depth limit,
    since none can then be deeper. Cycles need no special handling.
    """
    is_class = col("term_kind") == "organ_class"
    terms = dictionary.select(
        "term_code",
        "term_name",
        when(is_class, col("term_name")).alias("organ_class"),
        when(~is_class, col("parent_code")).alias("next_code"),
        lit(1).cast("long").alias("seen"),
    )
    depth_limit = 1
    while True:
        ancestors = terms.select(
            col("term_code").alias("next_code"),
            struct("organ_class", "next_code", "seen").alias("above"),
        )
        for _ in range(POINTER_JUMPS_PER_PASS - 1):
            terms = skew_join(terms, ancestors, ["next_code"], "left").selectExpr(
                "term_code",
                "term_name",
                "coalesce(organ_class, above.organ_class) AS organ_class",
                "above.next_code",
                "seen + coalesce(above.seen, 0) AS seen",
            )
        terms = materialize(terms)
        depth_limit = depth_limit * POINTER_JUMPS_PER_PASS
        if terms.filter(
            isnotnull("organ_class") & (col("seen") == depth_limit)
        ).isEmpty():
            return terms.select("term_code", "term_name", "organ_class")


def _normalized_name(column: str) -> Column:
    return lower(trim(column)).alias("name")


def count_by_organ_class(
    events: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, serious rows and cases per scope and organ class.

    Reactions match dictionary names ignoring case and surrounding spaces. Duplicate names resolve to the lowest code.
    """
    classes = resolve_organ_classes(dictionary).groupBy(_normalized_name("term_name"))
    classes = classes.agg(min_by("organ_class", "term_code").alias("organ_class"))
    reported = events.dropna(subset="reaction").select(
        *by, CASE_ID, ROW_SEQ, "is_serious", _normalized_name("reaction")
    )
    return (
        skew_join(reported, classes, ["name"], "left")
        .fillna({"organ_class": UNCLASSIFIED})
        .groupBy(*by, "organ_class")
        .agg(
            count("*").alias("row_count"),
            count_if("is_serious").alias("serious_rows"),
            (count_distinct(CASE_ID) + F.max(isnull(CASE_ID).cast("int"))).alias(
                "cases"
            ),
        )
    )


def _deletion_keys(column: str) -> Column:
    """Explode a name into itself and its single-character deletions. Names at edit distance 1 share a key."""
    deletions = f"transform(sequence(0, length({column})), i -> left({column}, i) || substr({column}, i + 2))"
    return explode(array_distinct(expr(deletions))).alias("key")


def suggest_spellings(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pair each reported ``spelling`` missing from the dictionary with every dictionary name at edit distance 1.

    A misspelt term is counted separately from the correct one and has no organ class. Candidates are joined on
    shared deletion keys to avoid a cross join.
    """
    names = dictionary.groupBy(_normalized_name("term_name")).agg(
        F.min("term_code").alias("term_code")
    )
    max_length = names.agg(F.max(length("name"))).scalar()
    reported = (
        events.dropna(subset="reaction")
        .groupBy(_normalized_name("reaction"))
        .agg(count("*").alias("row_count"))
    )
    unmatched = reported.filter(length("name") <= max_length + 1).join(
        names, "name", "left_anti"
    )
    spellings = materialize(unmatched.withColumnRenamed("name", "spelling")).select(
        "*", _deletion_keys("spelling")
    )
    return (
        skew_join(
            spellings, materialize(names.select("*", _deletion_keys("name"))), ["key"]
        )
        .filter(levenshtein("spelling", "name", 1) == 1)
        .selectExpr("spelling", "row_count", "name AS suggestion", "term_code")
        .distinct()
    )


def _parse_reaction_cells(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parse distinct ``(cell, reaction)`` rows into ``(cell, items)``, where ``cell`` is a hash of the text."""
    entries = dictionary.filter(col("term_kind").isin(*REACTION_KINDS)).groupBy(
        _normalized_name("term_name")
    )
    terms = materialize(
        entries.agg(F.min(struct("term_code", "term_name")).alias("term"))
    )
    max_tokens = terms.agg(F.max(size(split("name", ",")))).first()[0] or 1
    ngrams = (
        cells.select("cell", split("reaction", ",").alias("pieces"))
        .selectExpr("*", "posexplode(pieces) AS (start, piece)")
        .filter("trim(piece) != ''")
        .selectExpr(
            "*",
            f"explode(sequence(start + 1, least(start + {max_tokens}, size(pieces)))) AS stop",
        )
        .selectExpr(
            "cell",
            "start",
            "stop",
            "trim(array_join(slice(pieces, start + 1, stop - start), ',')) AS text",
        )
    )
    matched = skew_join(
        ngrams.select("*", _normalized_name("text")), terms, ["name"], "left"
    )
    candidates = matched.filter("term IS NOT NULL OR stop = start + 1").groupBy("cell")
    longest_first = expr(
        "sort_array(collect_list((start, -stop AS shortness, stop, text, term))) AS candidates"
    )
    # Accumulate only the indices of candidates that overlap an earlier item, since most cells have none.
    overlapping_indices = """
        aggregate(
            sequence(0, size(candidates) - 1),
            (0 AS stop, CAST(array() AS array<int>) AS numbers),
            (used, n) -> if(
                candidates[n].start < used.stop,
                (used.stop AS stop, array_append(used.numbers, n) AS numbers),
                (candidates[n].stop AS stop, used.numbers AS numbers)
            )
        ).numbers
    """
    items = f"transform(array_except(sequence(0, size(candidates) - 1), {overlapping_indices}), n -> candidates[n]) AS items"
    return candidates.agg(longest_first).selectExpr("cell", items)


def split_reactions(
    events: DataFrame, dictionary: DataFrame, *columns: str
) -> DataFrame:
    """Explode each comma-separated reaction cell into one row per reaction, keeping the given columns.

    Tokens are matched to dictionary terms left to right, longest match first, so terms containing commas stay
    intact. Any other non-blank token becomes an item with a null term. Each distinct cell is parsed once.
    """
    reported = events.dropna(subset="reaction").withColumn(
        "cell", unhex(sha2("reaction", 256))
    )
    parsed_cells = materialize(
        _parse_reaction_cells(
            reported.select("cell", "reaction").distinct(), dictionary
        )
    )
    rows = skew_join(reported.select(*columns, "cell"), parsed_cells, ["cell"])
    return rows.select(*columns, posexplode("items").alias("place", "item")).select(
        *columns,
        (col("place") + 1).alias("item_ord"),
        col("item.text").alias("reaction"),
        "item.term.*",
    )

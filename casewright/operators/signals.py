"""Safety signal detection. A case has a reaction if any of its rows reports that reaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    expr,
    isnotnull,
    least,
    size,
    sqrt,
    when,
)

from casewright.columns import CASE_ID
from casewright.operators.joins import PAIR_ROWS_PER_SALT, skew_join
from casewright.operators.ranking import rank_within_group
from casewright.scratch import materialize
from casewright.session import run_concurrently

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# Cases with more reactions than this are "wide": costly enough to consider excluding from the self-join.
WIDE_CASE_THRESHOLD = 10


def _distinct_case_reactions(events: DataFrame) -> DataFrame:
    return (
        events.filter("reaction IS NOT NULL")
        .select("product", CASE_ID, "reaction")
        .distinct()
    )


def compute_disproportionality(events: DataFrame, min_cases: int = 3) -> DataFrame:
    """Compute the proportional reporting ratio (PRR) and reporting odds ratio (ROR) per product and reaction.

    In the 2x2 contingency table, ``a`` and ``b`` count the product's cases with and without the reaction, and ``c``
    and ``d`` do the same for all other products. A pair is a signal if the lower confidence limit of its ROR is
    above 1. Only ``a`` is aggregated per pair; the other cells are derived from the marginal totals.
    """
    case_reactions = _distinct_case_reactions(events)
    cases = case_reactions.select("product", CASE_ID).distinct()
    pair_counts, product_totals = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            case_reactions.groupBy("product", "reaction").agg(count("*").alias("a"))
        ),
        lambda: materialize(
            cases.groupBy("product").agg(count("*").alias("of_product"))
        ),
    )
    reaction_totals = pair_counts.groupBy("reaction").agg(
        F.sum("a").alias("with_reaction")
    )
    total_cases = product_totals.agg(F.sum("of_product")).scalar()
    marginals = skew_join(
        skew_join(
            pair_counts.filter(col("a") >= min_cases), product_totals, ["product"]
        ),
        reaction_totals,
        ["reaction"],
    )
    contingency_table = marginals.select(
        "product",
        "reaction",
        "a",
        expr("of_product - a AS b"),
        expr("with_reaction - a AS c"),
        (total_cases - expr("of_product + with_reaction - a")).alias("d"),
    )
    a, b, c, d = (col(cell).cast("double") for cell in "abcd")
    all_cells_positive = least(b, c, d) > 0
    odds_ratio = a * d / (b * c)
    ratios = {
        "prr": when(c > 0, (a / (a + b)) / (c / (c + d))),
        "ror": when(all_cells_positive, odds_ratio),
        "ror_lower": when(
            all_cells_positive,
            odds_ratio * exp(-Z_95 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)),
        ),
    }
    return contingency_table.withColumns(ratios).withColumn(
        "is_signal", (col("ror_lower") > 1).eqNullSafe(True)
    )


def find_co_reported_reactions(events: DataFrame, min_cases: int = 3) -> DataFrame:
    """Return reaction pairs that co-occur in at least ``min_cases`` of a product's cases, with their lift.

    Two lossless pruning steps limit the quadratic self-join on cases with many reactions. First, reactions with
    fewer than ``min_cases`` cases are dropped. Second, a qualifying pair must also occur outside the product's
    ``min_cases - 1`` widest cases, so those are excluded from candidate generation and only added to the counts
    of candidate pairs from other cases.
    """
    case_reactions = materialize(
        _distinct_case_reactions(events).filter(isnotnull(CASE_ID))
    )
    case_widths = case_reactions.groupBy("product", CASE_ID).agg(
        count("*").alias("width")
    )
    wide_cases = case_widths.filter(col("width") > WIDE_CASE_THRESHOLD)
    widest_cases = rank_within_group(
        wide_cases, ["product"], [desc("width"), CASE_ID], min_cases - 1
    )
    product_stats = materialize(
        case_widths.groupBy("product")
        .agg(count_if(col("width") > 0).alias("all_cases"))
        .join(
            widest_cases.groupBy("product").agg(collect_list(CASE_ID).alias("widest")),
            "product",
            "left",
        )
    )
    is_wide = array_contains("widest", col(CASE_ID)).eqNullSafe(True)
    flagged_rows = (
        skew_join(case_reactions, product_stats, ["product"])
        .withColumn("is_wide", is_wide)
        .drop("widest")
    )
    frequent_reactions = materialize(
        flagged_rows.groupBy("product", "reaction", "all_cases")
        .agg(
            count("*").alias("cases"),
            expr(f"collect_list({CASE_ID}) FILTER (WHERE is_wide) AS wide"),
        )
        .filter(col("cases") >= min_cases)
    )
    narrow_rows = flagged_rows.filter("NOT is_wide").select(*case_reactions.columns)
    candidates = skew_join(
        narrow_rows,
        frequent_reactions.select("product", "reaction"),
        ["product", "reaction"],
        "left_semi",
    )
    candidates = materialize(candidates)

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("reaction", "cases", "wide")}
        )

    pairs = materialize(
        skew_join(
            add_suffix(candidates, "a"),
            add_suffix(candidates, "b"),
            ["product", CASE_ID],
            rows_per_salt=PAIR_ROWS_PER_SALT,
        )
        .filter("reaction_a < reaction_b")
        .groupBy("product", "reaction_a", "reaction_b")
        .agg(count("*").alias("in_narrow"))
    )
    pairs = skew_join(
        pairs, add_suffix(frequent_reactions, "a"), ["product", "reaction_a"]
    )
    pairs = skew_join(
        pairs,
        add_suffix(frequent_reactions, "b").drop("all_cases"),
        ["product", "reaction_b"],
    )
    return (
        pairs.withColumn(
            "cases_both", col("in_narrow") + size(array_intersect("wide_a", "wide_b"))
        )
        .filter(col("cases_both") >= min_cases)
        .withColumn(
            "lift", expr("double(cases_both) * all_cases / (double(cases_a) * cases_b)")
        )
        .select(
            "product",
            "reaction_a",
            "reaction_b",
            "cases_both",
            "cases_a",
            "cases_b",
            "lift",
        )
    )

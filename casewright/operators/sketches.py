"""Approximate portfolio-wide aggregations using mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    year,
)

from casewright.columns import CASE_ID, ROW_SEQ
from casewright.functions.fields import age_band, to_utc_date
from casewright.operators.cases import case_key, get_first_rows

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

ALL_YEARS = "all"

# A frequent-items sketch tracking m items over n rows has a count error of at most FREQUENT_ITEMS_ERROR * n / m.
FREQUENT_ITEMS_ERROR = 3.5
FREQUENT_ITEMS_SKETCHES = 32


def build_yearly_case_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of case IDs per reaction and UTC load year."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(CASE_ID), HLL_LOG_REGISTERS)
    return (
        events.dropna(subset=[CASE_ID, "reaction"])
        .groupBy("reaction", year(to_utc_date("loaded_at")).alias("year"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_case_counts(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct cases per reaction, both per year and across all years."""
    period = explode(array(col("year").cast("string"), lit(ALL_YEARS)))
    approx_cases = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", period)
        .groupBy("reaction", "period")
        .agg(F.sum("row_count").alias("row_count"), approx_cases.alias("approx_cases"))
    )


def estimate_age_quartiles(
    events: DataFrame, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Estimate case age quartiles per scope to within ``rank_error``, excluding missing and implausible ages."""
    cases = get_first_rows(events.select(*case_key(by), ROW_SEQ, "age"), by).filter(
        age_band("age").isNotNull()
    )
    quartiles = percentile_approx("age", [0.25, 0.5, 0.75], ceil(1 / rank_error))
    quartile_cols = [
        quartiles[i].alias(name)
        for i, name in enumerate(("age_q1", "age_median", "age_q3"))
    ]
    return cases.groupBy(*by).agg(count("*").alias("cases"), *quartile_cols)


def find_frequent_reactions(
    events: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every reaction with at least ``share`` of the rows, and none with less than ``share - tolerance``.

    Memory use is constant regardless of cardinality. Reactions are hash-partitioned across several sketches so
    that no single task has to merge all the partial results.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError(
            "tolerance must be positive and below share, and share at most 1"
        )
    max_error = tolerance / 2
    top_k = ceil(1 / (share - tolerance))
    max_items_tracked = max(top_k, ceil(FREQUENT_ITEMS_ERROR / max_error))
    return (
        events.filter("reaction IS NOT NULL")
        .groupBy(pmod(xxhash64("reaction"), lit(FREQUENT_ITEMS_SKETCHES)))
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k(reaction, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .agg(
            F.sum("row_count").alias("total_rows"),
            flatten(collect_list("leaders")).alias("leaders"),
        )
        .select(inline("leaders").alias("reaction", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= (share - max_error) * col("total_rows"))
    )

"""Ordered deduplication, ranking and range splitting."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, row_number

from casewright.functions.common import quoted

FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_types = {quoted(name): dtype for name, dtype in df.dtypes if name not in key}
    sort_key = f"({', '.join(map(quoted, order))})"
    if len(order) == 1 and FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        # Separate fixed-width columns allow hash aggregation. Other types force sort aggregation, where one struct is faster.
        deduped = df.groupBy(*key).agg(
            *extra_aggs,
            *[
                expr(f"{agg_func}_by({name}, {sort_key}) AS {name}")
                for name in value_types
            ],
        )
    else:
        row_struct = expr(
            f"{agg_func}_by(struct({', '.join(value_types)}), {sort_key}) AS _row"
        )
        deduped = df.groupBy(*key).agg(*extra_aggs, row_struct).select("*", "_row.*")
    return deduped.selectExpr(
        *map(
            quoted,
            [*df.columns, *deduped.columns[len(key) : len(key) + len(extra_aggs)]],
        )
    )


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order`` and adding ``extra_aggs`` over all of the key's rows.

    The last column of ``order`` must be a non-null tiebreaker; in the others, nulls sort first. Partial
    aggregation means each task shuffles only one row per key, regardless of skew.
    """
    return _deduplicate_by_key(df, key, order, "min", extra_aggs)


def keep_last(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate like ``keep_first``, but keep the last row by ``order``."""
    return _deduplicate_by_key(df, key, order, "max", extra_aggs)


def rank_within_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order: Sequence[Column | str],
    top: int | None = None,
) -> DataFrame:
    """Add ``ord``, a 1-based row number within each group, optionally keeping only the first ``top`` rows.

    Intended for aggregated data. With ``top``, Spark applies the per-group limit before the shuffle.
    """
    ranked = df.withColumn(
        "ord", row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    )
    return ranked if top is None else ranked.filter(col("ord") <= top)


def build_range_predicates(
    df: DataFrame, value: Column, max_ranges: int
) -> list[Column]:
    """Build predicates that split a non-null integer column into at most ``max_ranges`` ascending ranges of similar row count.

    Every row matches exactly one predicate. At least two are returned if ``max_ranges`` allows and the values differ.
    """
    probabilities = [i / max_ranges for i in range(1, max_ranges)]
    if not probabilities:
        return [lit(True)]
    low, high, quantiles = df.agg(
        F.min(value),
        F.max(value),
        percentile_approx(value, probabilities, 20 * max_ranges),
    ).first()
    if low == high:
        return [lit(True)]
    boundaries = sorted({min(quantile, high - 1) for quantile in quantiles})
    inner_ranges = [
        (value > lower) & (value <= upper) for lower, upper in pairwise(boundaries)
    ]
    return [value <= boundaries[0], *inner_ranges, value > boundaries[-1]]

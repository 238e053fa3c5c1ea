"""Aggregations over the windows of a reporting calendar.

A window is ``(window_id, *by, start_date, end_date)``. Both bounds are inclusive, and a null end is unbounded.
Windows may overlap or repeat; identical ones are computed once. Rows are pre-aggregated into daily running totals
and each window needs only a few lookups, so its cost is independent of its length and of the other windows.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from casewright.columns import ROW_SEQ
from casewright.operators.cases import case_key, get_first_rows
from casewright.operators.joins import null_safe_join, skew_join
from casewright.operators.sizing import fits_broadcast
from casewright.scratch import materialize

# Sentinel bounds, in days since the Unix epoch, that enclose every date with a four-digit year.
FIRST_DAY, LAST_DAY = -(2**20), 2**22
DAY_BITS = (LAST_DAY - FIRST_DAY).bit_length()

# Range joins use bins of 8, 64, 512, ... days. At the coarsest level, one bin covers the whole date range.
BITS_PER_LEVEL = 3
LEVELS = 8

PERIOD_COLUMNS = ("first_day", "last_day")


def _with_period_bounds(windows: DataFrame) -> DataFrame:
    first_day = greatest(unix_date("start_date"), lit(FIRST_DAY))
    return windows.withColumns(
        {
            "first_day": first_day,
            "last_day": least(unix_date("end_date"), lit(LAST_DAY)),
        }
    )


def _get_distinct_periods(windows: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        _with_period_bounds(windows)
        .filter("first_day <= last_day")
        .select(*by, *PERIOD_COLUMNS)
        .distinct()
    )


def _sum_columns(count_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in count_cols]


def _range_join(spans: DataFrame, points: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each span ``(low, high)`` to every ``point`` it contains, using an equi-join on time bins.

    A span is binned at the finest level where it overlaps at most two bins; a point is binned at every level.
    Spark's size estimates ignore this fan-out, so neither side may be broadcast, however small it appears.
    """

    def bin_expr(day_col: str) -> str:
        return f"shiftright({day_col} - ({FIRST_DAY}), {BITS_PER_LEVEL} * level)"

    level = f"CAST(ceil(length(bin(high - low)) / {BITS_PER_LEVEL}) AS int) AS level"
    span_bins = spans.selectExpr("*", level).selectExpr(
        "*", f"explode(sequence({bin_expr('low')}, {bin_expr('high')})) AS cell"
    )
    point_bins = points.selectExpr("*", f"explode(sequence(1, {LEVELS})) AS level")
    point_bins = point_bins.selectExpr("*", f"{bin_expr('point')} AS cell")
    return null_safe_join(
        span_bins, point_bins.hint("merge"), [*on, "level", "cell"]
    ).filter("point BETWEEN low AND high")


def _get_boundary_totals(
    daily: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    series_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return the signed running totals at each period's boundaries, for every series with a ``day`` in the period.

    Each period and series gets up to two rows, whose ``count_cols`` sum to the period's counts. The ``is_end`` row
    has the running totals on the last day. The other has the negated totals on the day before the period, if the
    series had started by then. Both are looked up in the same totals, valid from one day of a series until its next.
    """
    series_window = Window.partitionBy(*by, *series_cols).orderBy("day")
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = daily.select(
        *by,
        *series_cols,
        col("day").alias("low"),
        (lead("day", 1, LAST_DAY + 1).over(series_window) - 1).alias("high"),
        *[F.sum(name).over(running_window).alias(name) for name in count_cols],
    )
    boundaries = periods.selectExpr(
        "*", "explode(array(first_day - 1, last_day)) AS point"
    )
    joined = _range_join(materialize(running_totals), boundaries, by).withColumn(
        "is_end", expr("point = last_day")
    )
    active = joined.filter("if(is_end, low >= first_day, high < last_day)")
    signed_counts = [
        expr(f"if(is_end, {name}, -{name}) AS {name}") for name in count_cols
    ]
    return active.select(*by, *PERIOD_COLUMNS, *series_cols, "is_end", *signed_counts)


def _sum_contained_spans(
    spans: DataFrame, periods: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` over the spans ``(low, high)`` fully contained in each period, without a pairwise join.

    ``low > first_day - 1`` holds if ``low`` has a 1 at the highest bit where the two differ. Spans are therefore
    binned by each of their 1 bits and periods by each of their 0 bits, together with the higher-order prefix. Such
    a span and period share exactly one bin, where a running total by last day excludes spans that end too late.
    """

    def bin_by_prefix(df: DataFrame, day_expr: str, bit: int) -> DataFrame:
        levels = df.withColumn("level", explode(sequence(lit(0), lit(DAY_BITS - 1))))
        prefix = f"shiftright({day_expr} - ({FIRST_DAY - 1}), level)"
        return levels.filter(f"{prefix} % 2 = {bit}").withColumn(
            "cell", expr(f"shiftleft({prefix} | 1, level)")
        )

    span_bins = bin_by_prefix(spans, "low", 1).select(
        *by, "cell", col("high").alias("last_day"), *count_cols
    )
    period_bins = bin_by_prefix(periods, "first_day - 1", 0).select(
        *by, "cell", *PERIOD_COLUMNS
    )
    running_window = Window.partitionBy("cell", *by).orderBy("last_day")
    running_totals = span_bins.unionByName(
        period_bins, allowMissingColumns=True
    ).withColumns({name: F.sum(name).over(running_window) for name in count_cols})
    return (
        running_totals.filter("first_day IS NOT NULL")
        .groupBy(*by, *PERIOD_COLUMNS)
        .agg(*_sum_columns(count_cols))
    )


def _find_nearest_preceding_days(days: list[dict]) -> list[int | None]:
    """For each day, find the nearest preceding day in the list that also comes earlier in sheet order."""
    nearest, stack = [], []
    for entry in days:
        while stack and stack[-1]["turn"] > entry["turn"]:
            stack.pop()
        nearest.append(stack[-1]["day"] if stack else None)
        stack.append(entry)
    return nearest


def _find_neighbour_days(cases: pa.Array) -> pa.Array:
    """Return ``(before, after)`` for each day of each case, using one pass per direction. Null cases are skipped."""
    neighbours = [
        list(
            zip(
                _find_nearest_preceding_days(days),
                reversed(_find_nearest_preceding_days(days[::-1])),
            )
        )
        for days in cases.drop_null().to_pylist()
    ]
    is_valid = cases.is_valid().to_numpy(zero_copy_only=False)
    pair_type = pa.struct({"before": pa.int32(), "after": pa.int32()})
    return pa.array(neighbours, pa.list_(pair_type)).take(
        pa.array(is_valid.cumsum() - 1, mask=~is_valid)
    )


def _build_case_days(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each case's days, with the nearest days ``before`` and ``after`` that come earlier in sheet order.

    The list collected per case is bounded by the number of calendar days, however many rows the case has.
    """
    dated = events.select(
        *case_key(by), unix_date("received_on").alias("day"), ROW_SEQ, "is_serious"
    )
    days = get_first_rows(dated, [*by, "day"], count("*").alias("row_count"))
    ranked = days.withColumn(
        "turn", row_number().over(Window.partitionBy(*case_key(by)).orderBy(ROW_SEQ))
    )
    entry = when(isnotnull("day"), struct("day", "turn", "is_serious", "row_count"))
    cases = ranked.groupBy(*case_key(by)).agg(
        sort_array(collect_list(entry)).alias("days")
    )
    neighbours = arrow_udf(
        _find_neighbour_days, "array<struct<before: int, after: int>>"
    )(when(size("days") > 1, col("days")))
    with_neighbours = cases.withColumn("rivals", coalesce(neighbours, array()))
    return with_neighbours.select(*by, inline(arrays_zip("days", "rivals"))).select(
        *by, "days.*", "rivals.*"
    )


def count_cases_per_window(
    events: DataFrame, windows: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count rows, cases and serious cases per window, treating each window as an independent extract.

    Cases are deduplicated once, not once per window. A day represents its case in windows that contain the day but
    neither of its neighbours, the nearest days that come earlier in sheet order. By inclusion-exclusion, it counts
    +1 if a window contains the day, -1 for each neighbour it also contains, and +1 if it contains both.
    """
    count_cols = ("row_count", "total_cases", "serious_cases")
    terms_expr = """
        stack(
            4,
            day, day, row_count, 1,
            before, day, 0L, -1,
            day, after, 0L, -1,
            before, after, 0L, 1
        ) AS (low, high, row_count, total_cases)
    """
    signed_spans = (
        _build_case_days(events, by)
        .selectExpr(*by, "is_serious", terms_expr)
        .dropna(subset=["low", "high"])
    )
    spans = signed_spans.withColumn(
        "serious_cases", expr("if(is_serious, total_cases, 0)")
    ).groupBy(*by, "low", "high")
    period_counts = materialize(
        _sum_contained_spans(
            spans.agg(*_sum_columns(count_cols)),
            _get_distinct_periods(windows, by),
            by,
            count_cols,
        )
    )
    window_counts = skew_join(
        _with_period_bounds(windows), period_counts, [*by, *PERIOD_COLUMNS], "left"
    )
    return window_counts.select(
        "window_id", *by, *[coalesce(name, lit(0)).alias(name) for name in count_cols]
    )


def count_interval_and_cumulative(
    events: DataFrame, windows: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each reaction reported in a window, count its rows within the window and cumulatively up to its end."""
    # Rows in a scope with no windows are never counted, so filter them out early if that needs no shuffle.
    if by and fits_broadcast(scopes := windows.select(*by).distinct()):
        events = null_safe_join(events, broadcast(scopes), by, "left_semi")
    daily = (
        events.filter("reaction IS NOT NULL AND received_on IS NOT NULL")
        .groupBy(*by, "reaction", unix_date("received_on").alias("day"))
        .agg(count("*").alias("rows"), count_if("is_serious").alias("serious"))
    )
    count_cols = ("rows", "serious")
    period_counts = materialize(
        _get_boundary_totals(
            daily, _get_distinct_periods(windows, by), by, ["reaction"], count_cols
        )
        .groupBy(*by, *PERIOD_COLUMNS, "reaction")
        .agg(
            *[F.sum(name).alias(f"interval_{name}") for name in count_cols],
            *[
                F.sum(when(col("is_end"), col(name))).alias(f"cumulative_{name}")
                for name in count_cols
            ],
        )
    )
    calendar = _with_period_bounds(windows).select("window_id", *by, *PERIOD_COLUMNS)
    # Calendar files compress so well that Spark would broadcast even a large calendar.
    if not fits_broadcast(calendar):
        period_counts = period_counts.hint("merge")
    return skew_join(calendar, period_counts, [*by, *PERIOD_COLUMNS]).drop(
        *PERIOD_COLUMNS
    )

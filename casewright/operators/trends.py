"""Time series trends in cases and reactions per scope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    month,
    sequence,
    trunc,
    year,
)

from casewright.columns import ROW_SEQ
from casewright.operators.cases import case_key, get_first_rows
from casewright.operators.joins import skew_join
from casewright.operators.ranking import rank_within_group
from casewright.scratch import materialize


def count_monthly_cases(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count cases per scope and month, with month-over-month change and a running total.

    Gaps between a scope's first and last month are filled with zeros.
    """
    month_start = trunc("received_on", "month").alias("month_start")
    cases = get_first_rows(
        events.select(*case_key(by), ROW_SEQ, "is_serious", month_start), by
    )
    monthly_counts = (
        cases.filter("month_start IS NOT NULL")
        .groupBy(*by, "month_start")
        .agg(count("*").alias("cases"), count_if("is_serious").alias("serious_cases"))
    )
    month_window = Window.partitionBy(*by).orderBy("month_start")
    month_index = year("month_start") * 12 + month("month_start")
    gap_months = coalesce(
        lead(month_index).over(month_window) - month_index - 1, lit(0)
    )
    return (
        monthly_counts.withColumn("gap", gap_months)
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            *by,
            expr("add_months(month_start, step) AS month_start"),
            expr("if(step = 0, cases, 0) AS cases"),
            expr("if(step = 0, serious_cases, 0) AS serious_cases"),
        )
        .select(
            "*",
            (col("cases") - lag("cases").over(month_window)).alias("case_change"),
            F.sum("cases").over(month_window).alias("cumulative_cases"),
        )
    )


def emerging_reactions(
    events: DataFrame, by: Sequence[str] = (), top: int = 5, period_days: int = 365
) -> DataFrame:
    """Return the reactions with the largest period-over-period increase in rows, as of each scope's latest date."""
    latest_dates = materialize(
        events.groupBy(*by).agg(F.max("received_on").alias("latest"))
    )
    reaction_rows = events.filter("reaction IS NOT NULL").select(
        *by, ROW_SEQ, "reaction", "received_on"
    )
    days_before_latest = datediff("latest", "received_on")
    counts = (
        skew_join(reaction_rows, latest_dates, by)
        .filter(days_before_latest < 2 * period_days)
        .groupBy(*by, "reaction")
        .agg(
            count_if(days_before_latest < period_days).alias("recent_rows"),
            count_if(days_before_latest >= period_days).alias("prior_rows"),
        )
        .withColumn("increase", col("recent_rows") - col("prior_rows"))
    )
    ranked = rank_within_group(
        counts.filter("increase > 0"), by, [desc("increase"), "reaction"], top
    )
    return ranked.select(
        *by, "ord", "reaction", "recent_rows", "prior_rows", "increase"
    )

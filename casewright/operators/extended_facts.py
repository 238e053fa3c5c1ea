"""Expedited reporting, trend and organ class analyses that any report spec can reference."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, desc, expr, inline

from casewright.operators.cases import check_expedited_reporting
from casewright.operators.dictionary import count_by_organ_class
from casewright.operators.facts import STANDARD_ANALYSES, Analysis, Catalogue
from casewright.operators.ranking import rank_within_group
from casewright.operators.trends import emerging_reactions, count_monthly_cases

EXPEDITED_STATUSES = ("on_time", "late", "inconsistent", "undated")


def _cases_by_status(
    events: DataFrame, scopes: DataFrame, by: Sequence[str]
) -> DataFrame:
    cases = check_expedited_reporting(events, by).select(*by, "status")
    status_structs = [
        f"({position} AS ord, '{status}' AS label, count_if(status = '{status}') AS value_long)"
        for position, status in enumerate(EXPEDITED_STATUSES, 1)
    ]
    grouped = cases.unionByName(scopes.select(*by), allowMissingColumns=True).groupBy(
        *by
    )
    return grouped.agg(expr(f"array({', '.join(status_structs)}) AS lines")).select(
        *by, inline("lines")
    )


def _cases_by_month(
    events: DataFrame, scopes: DataFrame, by: Sequence[str]
) -> DataFrame:
    monthly_counts = rank_within_group(
        count_monthly_cases(events, by), by, ["month_start"]
    )
    return monthly_counts.withColumns(
        {"label": date_format("month_start", "yyyy-MM"), "value_long": col("cases")}
    )


def _rising_reactions(
    events: DataFrame, scopes: DataFrame, by: Sequence[str]
) -> DataFrame:
    return emerging_reactions(events, by).withColumnsRenamed(
        {"reaction": "label", "increase": "value_long"}
    )


def _rows_by_organ_class(
    events: DataFrame, scopes: DataFrame, by: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    ranked = rank_within_group(
        count_by_organ_class(events, dictionary, by),
        by,
        [desc("row_count"), "organ_class"],
    )
    return ranked.withColumnsRenamed(
        {"organ_class": "label", "row_count": "value_long"}
    )


def build_extended_catalogue(dictionary: DataFrame) -> Catalogue:
    """Return the standard catalogue plus four analyses. The organ class tabulation uses the reaction dictionary."""
    return {
        **STANDARD_ANALYSES,
        "fifteen_day_alerts": Analysis(compute=_cases_by_status),
        "monthly_case_trend": Analysis(compute=_cases_by_month),
        "emerging_reactions": Analysis(compute=_rising_reactions),
        "organ_class_tabulation": Analysis(
            compute=partial(_rows_by_organ_class, dictionary=dictionary)
        ),
    }

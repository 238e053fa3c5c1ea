"""Standard analyses for a safety report. Note that some count cases while others count reaction rows.

Counts that depend on a column missing from the source sheet are omitted rather than reported as zero.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from casewright.columns import AGE, COUNTRY, CRITERIA, OUTCOME, ROW_SEQ, SEX
from casewright.functions.fields import AGE_BANDS, format_report_date
from casewright.operators.cases import case_key, get_first_rows
from casewright.operators.cleaning import get_missing_columns, meets
from casewright.operators.ranking import rank_within_group
from casewright.operators.tallies import (
    CASES,
    ROWS,
    CountSpec,
    case_count_spec,
    label_sort_order,
    row_summary_spec,
    compute_counts,
    compute_count,
    count_spec_attribute,
)

AGE_GROUPS = CountSpec(
    CASES,
    "age_group",
    always=tuple(band[0] for band in AGE_BANDS),
    subkey="age_groups",
    needs=AGE,
)
SEXES = CountSpec(CASES, "sex", subkey="sex", needs=SEX)
COUNTRIES = CountSpec(
    CASES,
    "country",
    "country IS NOT NULL",
    top=5,
    subkey="top_countries",
    needs=COUNTRY,
)
REACTIONS = CountSpec(ROWS, "reaction", "reaction IS NOT NULL", top=5)
SERIOUS_REACTIONS = CountSpec(
    ROWS, "reaction", "reaction IS NOT NULL AND is_serious", top=5
)
OUTCOMES = CountSpec(
    ROWS, "outcome", "outcome IS NOT NULL", subkey="outcomes", needs=OUTCOME
)

DEMOGRAPHICS = (AGE_GROUPS, SEXES, COUNTRIES)
CRITERIA_TOTALS = tuple(
    case_count_spec(name, meets(name), needs=name) for name in CRITERIA
)
VOLUME_TOTALS = (
    case_count_spec("total_cases"),
    case_count_spec("serious_cases", "is_serious"),
    case_count_spec("non_serious_cases", "NOT is_serious"),
)
PERIOD_BOUNDS = (
    row_summary_spec(
        "start_date", "received_on", lambda dates: format_report_date(F.min(dates))
    ),
    row_summary_spec(
        "end_date", "received_on", lambda dates: format_report_date(F.max(dates))
    ),
)


def _filter_available_tallies(
    specs: Sequence[CountSpec], events: DataFrame
) -> list[CountSpec]:
    missing_columns = get_missing_columns(events)
    return [spec for spec in specs if spec.needs not in missing_columns]


def _build_tally_listing(
    events: DataFrame,
    spec: CountSpec,
    by: Sequence[str],
    label_col: str,
    count_col: str,
) -> DataFrame:
    counts = compute_count(events, spec, by).withColumnsRenamed(
        {"label": label_col, "n": count_col}
    )
    return counts if _filter_available_tallies([spec], events) else counts.limit(0)


def _aggregate_case_totals(
    cases: DataFrame, specs: Sequence[CountSpec], by: Sequence[str]
) -> DataFrame:
    return cases.groupBy(*by).agg(
        *[expr(f"count_if({spec.where})").alias(spec.null_label) for spec in specs]
    )


def reporting_period(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest received dates, both as dates and as strings formatted for reports."""
    date_range = events.groupBy(*by).agg(
        F.min("received_on").alias("first_date"),
        F.max("received_on").alias("last_date"),
    )
    return date_range.withColumns(
        {
            "start_date": format_report_date("first_date"),
            "end_date": format_report_date("last_date"),
        }
    )


def case_volume(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, serious and non-serious cases."""
    return _aggregate_case_totals(
        get_first_rows(events.select(*case_key(by), ROW_SEQ, "is_serious"), by),
        VOLUME_TOTALS,
        by,
    )


def serious_criteria(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count cases meeting each seriousness criterion. A case can meet several, and non-serious cases are included."""
    flags = events.select(*case_key(by), ROW_SEQ, *map(meets, CRITERIA))
    stack_args = ", ".join(
        f"{position}, '{name}', {name}" for position, name in enumerate(CRITERIA, 1)
    )
    totals = _aggregate_case_totals(get_first_rows(flags, by), CRITERIA_TOTALS, by)
    unpivoted = totals.select(
        *by, expr(f"stack({len(CRITERIA)}, {stack_args}) AS (ord, criterion, cases)")
    )
    return unpivoted.filter(~col("criterion").isin(get_missing_columns(events)))


def age_distribution(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count cases per age band, largest first. Empty bands are included; the null band appears only if it has cases."""
    return _build_tally_listing(events, AGE_GROUPS, by, "age_group", "cases")


def sex_distribution(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count cases per recorded sex, largest first, treating null as its own group."""
    return _build_tally_listing(events, SEXES, by, "sex", "cases")


def top_countries(events: DataFrame, by: Sequence[str] = (), top: int = 5) -> DataFrame:
    """Return the top countries by case count."""
    return _build_tally_listing(
        events, replace(COUNTRIES, top=top), by, "country", "cases"
    )


def summarize_demographics(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the age, sex and country breakdowns together, deduplicating cases only once."""
    counts = compute_counts(events, DEMOGRAPHICS, by)
    ranked = rank_within_group(counts, [*by, "tally"], label_sort_order(lit(False)))
    breakdown = count_spec_attribute(DEMOGRAPHICS, "subkey", "string").alias(
        "breakdown"
    )
    summary = ranked.select(*by, breakdown, "ord", "label", col("n").alias("cases"))
    return summary.filter(
        col("breakdown").isin(
            [spec.subkey for spec in _filter_available_tallies(DEMOGRAPHICS, events)]
        )
    )


def outcome_distribution(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per recorded outcome, largest first."""
    return _build_tally_listing(events, OUTCOMES, by, "outcome", "row_count")


def top_reactions(
    events: DataFrame, by: Sequence[str] = (), top: int = 10
) -> DataFrame:
    """Return the top reaction terms by row count. Each value is treated as a single term and is never split."""
    return _build_tally_listing(
        events, replace(REACTIONS, top=top), by, "reaction", "row_count"
    )


def top_serious_reactions(
    events: DataFrame, by: Sequence[str] = (), top: int = 10
) -> DataFrame:
    """Like ``top_reactions``, but count only rows that are individually flagged as serious."""
    return _build_tally_listing(
        events, replace(SERIOUS_REACTIONS, top=top), by, "reaction", "row_count"
    )

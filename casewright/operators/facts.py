"""The fact table: analysis results for all scopes in long format, keyed by the evidence keys used in report specs.

A *catalogue* maps evidence keys to analyses. To make a new analysis available to specs, pass an extended
catalogue; routing, evidence packets, generation and validation need no changes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    when,
)

from casewright.columns import MISSING_COLUMNS, OUTCOME
from casewright.functions.common import typed_literal
from casewright.operators import analyses
from casewright.operators.cleaning import get_missing_columns, clean_events
from casewright.operators.joins import null_safe_join, union_all
from casewright.operators.ranking import rank_within_group
from casewright.operators.tallies import (
    CASES,
    ROWS,
    CountSpec,
    case_count_spec,
    compute_counts,
    count_spec_attribute,
)

FACT_COLUMNS = ("evidence_key", "ord", "subkey", "label", "value_long", "value_str")

# Common schema for analysis results. Facts are ranked by ``part``, then ``weight`` descending, then label.
PART_TYPES = {
    "evidence_key": "string",
    "part": "int",
    "weight": "bigint",
    "subkey": "string",
    "label_number": "double",
    "label": "string",
    "value_long": "bigint",
    "value_str": "string",
}


@dataclass(frozen=True)
class Analysis:
    """Defines how to compute the facts for one evidence key, using either ``tallies`` or ``compute``.

    Attributes:
        tallies: count specs, in output order. All count specs in a catalogue share the same scans.
        compute: a custom function of ``(events, scopes, by)`` that returns the ``by`` columns,
            ``ord``, ``label``, and ``value_long`` or ``value_str``.
        bare: whether packets serialize the analysis's single count as a scalar instead of an object.
        needs: a required source column. If it is missing, packets contain an empty object with no subkeys.
    """

    tallies: tuple[CountSpec, ...] = ()
    compute: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] | None = None
    bare: bool = False
    needs: str | None = None

    def __post_init__(self) -> None:
        if bool(self.tallies) == bool(self.compute):
            raise ValueError("An analysis has either tallies or a compute function")
        if len({spec.subkey is None for spec in self.tallies}) > 1:
            raise ValueError(
                "Either every tally of an analysis has a subkey, or none has"
            )

    @property
    def subkeys(self) -> list[str]:
        return list(
            dict.fromkeys(
                spec.subkey for spec in self.tallies if spec.subkey is not None
            )
        )


Catalogue = Mapping[str, Analysis]


STANDARD_ANALYSES: Catalogue = {
    "reporting_period": Analysis(analyses.PERIOD_BOUNDS),
    "case_volume": Analysis(analyses.VOLUME_TOTALS),
    "demographics": Analysis(analyses.DEMOGRAPHICS),
    "top_reactions": Analysis((analyses.REACTIONS,)),
    "top_serious_reactions": Analysis((analyses.SERIOUS_REACTIONS,)),
    "outcomes": Analysis((analyses.OUTCOMES,), needs=OUTCOME),
    "serious_cases_count": Analysis((case_count_spec(None, "is_serious"),), bare=True),
    "serious_criteria": Analysis(analyses.CRITERIA_TOTALS),
}

TREND_ANALYSES: Catalogue = {
    "cases_by_year": Analysis(
        (
            CountSpec(
                CASES,
                "year(received_on)",
                "received_on IS NOT NULL",
                in_label_order=True,
            ),
        )
    ),
    "fatal_reactions": Analysis(
        (
            CountSpec(
                ROWS,
                "reaction",
                "reaction IS NOT NULL AND lower(outcome) = 'fatal'",
                top=5,
            ),
        )
    ),
}


def with_missing_columns(scopes: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``missing_columns``, listing any core columns absent from ``rows``, unless ``scopes`` already has it."""
    missing_columns = get_missing_columns(rows)
    if not missing_columns or MISSING_COLUMNS in scopes.columns:
        return scopes
    return scopes.withColumn(
        MISSING_COLUMNS, typed_literal(missing_columns, "array<string>")
    )


def _compute_count_facts(
    events: DataFrame, scopes: DataFrame | None, by: Sequence[str], catalogue: Catalogue
) -> DataFrame:
    keys, count_specs = zip(
        *[
            (key, spec)
            for key, analysis in catalogue.items()
            for spec in analysis.tallies
        ]
    )
    counts = compute_counts(events, count_specs, by, scopes)
    required_column = count_spec_attribute(count_specs, "needs", "string")
    if scopes is not None and MISSING_COLUMNS in scopes.columns:
        missing_by_scope = scopes.select(*by, explode(MISSING_COLUMNS).alias("needs"))
        counts = null_safe_join(
            counts.withColumn("needs", required_column),
            missing_by_scope,
            [*by, "needs"],
            "left_anti",
        )
    elif missing_columns := get_missing_columns(events):
        counts = counts.filter(~required_column.isin(missing_columns).eqNullSafe(True))
    return counts.withColumns(
        {
            "evidence_key": get(typed_literal(keys, "array<string>"), "tally"),
            "part": col("tally"),
            "weight": when(
                ~count_spec_attribute(count_specs, "in_label_order", "boolean"),
                col("n"),
            ),
            "subkey": count_spec_attribute(count_specs, "subkey", "string"),
            "value_long": col("n"),
            "value_str": col("summary"),
        }
    )


def _conform_to_schema(df: DataFrame, by: Sequence[str]) -> DataFrame:
    columns = df.columns
    cast_exprs = [
        f"CAST({name if name in columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in PART_TYPES.items()
    ]
    return df.select(*by, *map(expr, cast_exprs))


def build_fact_table(
    rows: DataFrame,
    by: Sequence[str] = (),
    scopes: DataFrame | None = None,
    catalogue: Catalogue = STANDARD_ANALYSES,
) -> DataFrame:
    """Build ``(*by, evidence_key, ord, subkey, label, value_long, value_str)`` from raw sheet rows.

    Every scope in ``rows`` or ``scopes`` gets a complete set of facts, defaulting to zeros and unknown dates.
    ``scopes`` may list each scope's absent source columns in ``missing_columns``, since a missing column is treated
    differently from an empty one. All count specs share two scans: one at row level and one at case level.
    """
    events = clean_events(rows)
    resolved_scopes = (
        events.groupBy(*by).count().drop("count") if scopes is None else scopes
    )
    results = [
        analysis.compute(events, resolved_scopes, by).withColumns(
            {"evidence_key": lit(key), "part": col("ord")}
        )
        for key, analysis in catalogue.items()
        if analysis.compute
    ]
    if any(analysis.tallies for analysis in catalogue.values()):
        results.append(_compute_count_facts(events, scopes, by, catalogue))
    facts = union_all(
        _conform_to_schema(df, by) for df in results or [resolved_scopes.limit(0)]
    )
    # Each scope has few facts, so partition by scope once for both the ranking and the downstream packet aggregation.
    partitioned = facts.repartition(*by) if by else facts
    order = [
        "part",
        desc("weight"),
        asc_nulls_last("label_number"),
        asc_nulls_last("label"),
    ]
    ranked = rank_within_group(partitioned, [*by, "evidence_key"], order)
    return ranked.select(*by, *FACT_COLUMNS)

"""Declarative case and row counts by label, computed individually or batched into a shared scan."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, get, lit, when
from pyspark.sql.types import NumericType

from casewright.columns import ROW_SEQ
from casewright.functions.common import typed_literal, quoted
from casewright.operators.cases import case_key, get_first_rows
from casewright.operators.joins import union_all
from casewright.operators.ranking import rank_within_group

CASES = "cases"
ROWS = "rows"

# Label expression for an ungrouped total.
NO_LABEL = "NULL"


class SummarySpec(NamedTuple):
    """A per-scope text summary, computed by applying the aggregate ``describe`` to the SQL expression ``value``."""

    value: str
    describe: Callable[[Column], Column]


@dataclass(frozen=True)
class CountSpec:
    """Definition of a grouped count and its output ordering.

    Attributes:
        counts: the grain to count at, ``CASES`` or ``ROWS``.
        label: SQL expression over the cleaned event columns to group by.
        where: SQL predicate that selects the cases or rows to count.
        top: maximum number of labels to return.
        always: labels to include even when their count is 0.
        in_label_order: sort by label rather than by count. Ties are always broken by label, nulls last.
        null_label: display name for the null label.
        subkey: key under which these counts are nested in an evidence packet.
        needs: required source column. If missing, the counts are omitted from the facts rather than reported as zeros.
        summary: text summary returned instead of a count for the ``always`` labels.
    """

    counts: str
    label: str
    where: str = "true"
    top: int | None = None
    always: tuple[str | None, ...] = ()
    in_label_order: bool = False
    null_label: str | None = None
    subkey: str | None = None
    needs: str | None = None
    summary: SummarySpec | None = None

    def __post_init__(self) -> None:
        if self.counts not in (CASES, ROWS):
            raise ValueError(
                f"A tally counts {CASES!r} or {ROWS!r}, not {self.counts!r}"
            )


def case_count_spec(
    name: str | None, where: str = "true", needs: str | None = None
) -> CountSpec:
    """Build a spec for a single count of the cases matching ``where``, included even when it is 0."""
    return CountSpec(
        CASES, NO_LABEL, where, always=(None,), null_label=name, needs=needs
    )


def row_summary_spec(
    name: str, value: str, describe: Callable[[Column], Column]
) -> CountSpec:
    """Build a spec for an always-included text summary of all rows, computed in the same aggregation as row counts."""
    return CountSpec(
        ROWS,
        NO_LABEL,
        always=(None,),
        null_label=name,
        summary=SummarySpec(value, describe),
    )


def label_sort_order(in_label_order: Column) -> list[Column]:
    """Return the sort order for a spec's ``(label, label_number, n)`` rows. Numeric labels sort by value."""
    return [
        when(~in_label_order, col("n")).desc(),
        asc_nulls_last("label_number"),
        asc_nulls_last("label"),
    ]


def _numeric_label_sql(df: DataFrame, label_col: str | None, value_sql: str) -> str:
    """Build SQL for ``label_number``: ``value_sql`` cast to double if ``label_col`` is numeric, otherwise null."""
    is_numeric = label_col and isinstance(df.schema[label_col].dataType, NumericType)
    return f"TRY_CAST({value_sql if is_numeric else 'NULL'} AS double) AS label_number"


def _select_count_input(
    events: DataFrame, specs: Sequence[CountSpec], by: Sequence[str]
) -> DataFrame:
    """Return the input for specs of one grain: all rows, or deduplicated cases pruned to the required columns."""
    if specs[0].counts == ROWS:
        return events
    spec_sql = " ".join(f"{spec.label} {spec.where}" for spec in specs).lower()
    key_cols = [*case_key(by), ROW_SEQ]
    referenced_cols = [
        name
        for name in events.columns
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", spec_sql)
    ]
    return get_first_rows(
        events.selectExpr(*map(quoted, dict.fromkeys([*key_cols, *referenced_cols]))),
        by,
    )


def compute_count(
    events: DataFrame, spec: CountSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ranked counts for one spec, returning ``(*by, ord, label, n)``."""
    if spec.always or spec.null_label is not None:
        counts = compute_counts(events, [spec], by)
    else:
        input_df = (
            _select_count_input(events, [spec], by)
            .filter(spec.where)
            .select(*by, expr(spec.label).alias("label"))
        )
        output_exprs = [
            "CAST(label AS string) AS label",
            _numeric_label_sql(input_df, "label", "label"),
            "count AS n",
        ]
        counts = (
            input_df.groupBy(*by, "label")
            .count()
            .selectExpr(*map(quoted, by), *output_exprs)
        )
    ranked = rank_within_group(
        counts, by, label_sort_order(lit(spec.in_label_order)), spec.top
    )
    return ranked.select(*by, "ord", "label", "n")


def count_spec_attribute(
    specs: Sequence[CountSpec], name: str, data_type: str
) -> Column:
    """Look up attribute ``name`` of each row's spec, using the ``tally`` column as an index into ``specs``."""
    return get(
        typed_literal([getattr(spec, name) for spec in specs], f"array<{data_type}>"),
        "tally",
    )


def _sql_string_literal(text: str | None) -> str:
    return (
        "CAST(NULL AS string)"
        if text is None
        else f"CAST(X'{text.encode().hex()}' AS string)"
    )


def _count_entries_sql(
    idx: int, spec: CountSpec, label_col: str | None, is_total_sql: str, df: DataFrame
) -> list[str]:
    """Build SQL for the structs that an aggregated row contributes to a spec. Entries that do not apply are null.

    The ``always`` labels are counted in the scope's total row, identified by ``is_total_sql``, which exists even
    if those labels never occur. Every other label has its own group.
    """
    label_sql = f"CAST({label_col or 'NULL'} AS string)"

    def build_entry(
        condition: str, name: str, count: str, summary: str = "NULL"
    ) -> str:
        number_sql = _numeric_label_sql(df, label_col, name)
        fields = f"{idx} AS tally, coalesce({name}, {_sql_string_literal(spec.null_label)}) AS label, {number_sql}"
        return f"if({condition}, ({fields}, CAST({count} AS long) AS n, CAST({summary} AS string) AS summary), NULL)"

    always_labels = list(map(_sql_string_literal, spec.always))
    entries = [
        build_entry(
            is_total_sql,
            name,
            *(
                ("NULL", f"_summary_{idx}")
                if spec.summary
                else (f"_n_{idx}_{label_idx}",)
            ),
        )
        for label_idx, name in enumerate(always_labels)
    ]
    if label_col:
        conditions = [
            f"_by{label_col}",
            f"_n_{idx} > 0",
            *(f"NOT {label_sql} <=> {name}" for name in always_labels),
        ]
        entries.append(build_entry(" AND ".join(conditions), label_sql, f"_n_{idx}"))
    elif None not in spec.always:
        entries.append(
            build_entry(f"{is_total_sql} AND _n_{idx} > 0", label_sql, f"_n_{idx}")
        )
    return entries


def _aggregate_grouping_sets(
    events: DataFrame,
    specs: dict[int, CountSpec],
    by: Sequence[str],
    scopes: DataFrame | None,
) -> DataFrame:
    """Aggregate same-grain specs, keyed by index, with one grouping set per label expression and one for scope totals."""
    label_exprs = dict.fromkeys(
        spec.label for spec in specs.values() if spec.label != NO_LABEL
    )
    label_cols = {
        expression: f"_label_{label_idx}"
        for label_idx, expression in enumerate(label_exprs)
    }
    input_df = _select_count_input(events, list(specs.values()), by).selectExpr(
        *map(quoted, by),
        *[
            f"({expression}) AS {label_col}"
            for expression, label_col in label_cols.items()
        ],
        *[
            f"({spec.summary.value if spec.summary else spec.where}) AS _unit_{idx}"
            for idx, spec in specs.items()
        ],
    )
    if scopes is not None:
        # Add an uncounted placeholder row per scope so that empty scopes still produce a group.
        input_df = input_df.unionByName(scopes.select(*by), allowMissingColumns=True)

    agg_exprs = [
        expr(f"grouping({label_col}) = 0 AS _by{label_col}")
        for label_col in label_cols.values()
    ]
    for idx, spec in specs.items():
        if spec.summary:
            agg_exprs.append(
                spec.summary.describe(col(f"_unit_{idx}")).alias(f"_summary_{idx}")
            )
            continue
        agg_exprs.append(expr(f"count_if(_unit_{idx}) AS _n_{idx}"))
        for label_idx, name in enumerate(spec.always):
            matches_label = f"CAST({label_cols.get(spec.label, 'NULL')} AS string) <=> {_sql_string_literal(name)}"
            agg_exprs.append(
                expr(
                    f"count_if(_unit_{idx} AND {matches_label}) AS _n_{idx}_{label_idx}"
                )
            )

    grouping_sets = [[*by, label_col] for label_col in label_cols.values()]
    if any(spec.always or spec.label == NO_LABEL for spec in specs.values()):
        grouping_sets.append(list(by))
    grouped = (
        input_df.groupingSets(grouping_sets, *by, *label_cols.values())
        if label_cols
        else input_df.groupBy(*by)
    )
    is_total_sql = (
        " AND ".join(f"NOT _by{label_col}" for label_col in label_cols.values())
        or "true"
    )
    entries = [
        sql
        for idx, spec in specs.items()
        for sql in _count_entries_sql(
            idx, spec, label_cols.get(spec.label), is_total_sql, input_df
        )
    ]
    exploded = grouped.agg(*agg_exprs).selectExpr(
        *map(quoted, by), f"inline(array({', '.join(entries)}))"
    )
    return exploded.filter("tally IS NOT NULL")


def compute_counts(
    events: DataFrame,
    specs: Sequence[CountSpec],
    by: Sequence[str],
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``(*by, tally, label, label_number, n, summary)`` for many specs, where ``tally`` indexes ``specs``.

    All row-level specs share one scan and aggregation. All case-level specs share another, after a single
    deduplication. The ``always`` labels are returned for every scope that has rows or appears in ``scopes``.
    If ``by`` is empty there is a single global scope, even when the input is empty.
    """
    scopes = scopes if by else events.sparkSession.range(1).select()
    specs_by_grain = [
        {idx: spec for idx, spec in enumerate(specs) if spec.counts == grain}
        for grain in (CASES, ROWS)
    ]
    counts = union_all(
        _aggregate_grouping_sets(events, batch, by, scopes)
        for batch in specs_by_grain
        if batch
    )
    return _keep_top_labels(counts, specs, by)


def _keep_top_labels(
    counts: DataFrame, specs: Sequence[CountSpec], by: Sequence[str]
) -> DataFrame:
    limits = [spec.top for spec in specs if spec.top is not None]
    if not limits:
        return counts
    spec_limit = count_spec_attribute(specs, "top", "int")
    # Only a constant rank limit is pushed down before the shuffle. For specs without a limit, each label gets its
    # own window partition and ranks first, so one constant limit works for all specs.
    partition_cols = [*by, "tally", when(spec_limit.isNull(), col("label"))]
    sort_order = label_sort_order(
        count_spec_attribute(specs, "in_label_order", "boolean")
    )
    ranked = rank_within_group(counts, partition_cols, sort_order, max(1, *limits))
    return ranked.filter(spec_limit.isNull() | (col("ord") <= spec_limit)).drop("ord")

"""Batch report pipeline: compute facts, route them to sections, then generate and validate drafts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    first,
    isnotnull,
    sort_array,
    struct,
    when,
)

from casewright.columns import MISSING_COLUMNS, PRODUCT_KEY, ROW_SEQ
from casewright.functions.grounding import evaluate
from casewright.operators import evidence
from casewright.operators.cleaning import normalize_columns
from casewright.operators.facts import (
    STANDARD_ANALYSES,
    Catalogue,
    build_fact_table,
    with_missing_columns,
)
from casewright.operators.generation import Generator, generate, with_prompts
from casewright.operators.joins import prefilter_by_keys, skew_join, union_all
from casewright.operators.sizing import estimate_task_count
from casewright.scratch import ScratchFolder, materialize
from casewright.session import run_concurrently

# Fields stored for each section of a report. The first field is the sort key.
SECTION_FIELDS = (
    "section_ord",
    "section_id",
    "section_title",
    "evidence_packet",
    "generated_text",
    "generation_error",
    "evaluation",
)

# Approximate ratio of a generated report's size to the size of its request.
REPORT_EXPANSION_FACTOR = 100


@dataclass(frozen=True)
class ReportFlow:
    """Pipeline that transforms raw rows into validated reports.

    Every stage operates on distinct (scope, report type) pairs, so each report is analysed and generated once
    regardless of how often it is requested. ``per_request`` then joins the result back to the requests.

    Attributes:
        rows: raw sheet rows with ``row_seq`` and the ``by`` columns.
        requests: one row per requested report, with the ``by`` columns and ``report_id``.
        specs: report type definitions.
        generator: generates the section text; defaults to the offline narrator.
        max_concurrent_calls: maximum number of concurrent calls to ``generator``.
        by: grouping columns that define a scope.
        catalogue: analyses that specs can reference.
        strict: also validate numbers of four or more digits that have no thousands separators.
        generator_for: generator overrides, keyed by ``report_id``.
    """

    rows: DataFrame
    requests: DataFrame
    specs: DataFrame
    generator: Generator | None = None
    max_concurrent_calls: int | None = None
    by: Sequence[str] = PRODUCT_KEY
    catalogue: Catalogue = field(default_factory=lambda: STANDARD_ANALYSES)
    strict: bool = False
    generator_for: Mapping[str, Generator] = field(default_factory=dict)

    def only(self, report_id: str) -> "ReportFlow":
        """Return a copy of this flow filtered to one report type."""
        matches_report = col("report_id") == report_id
        return replace(
            self,
            requests=self.requests.filter(matches_report),
            specs=self.specs.filter(matches_report),
        )

    @property
    def report_key(self) -> list[str]:
        return [*self.by, "report_id"]

    @cached_property
    def _scopes(self) -> DataFrame:
        """Distinct requested scopes with their ``report_ids``. The array size is bounded by the number of specs."""
        requests = with_missing_columns(
            evidence.filter_with_spec(self.requests, self.specs), self.rows
        )
        extra_aggs = (
            [first(MISSING_COLUMNS).alias(MISSING_COLUMNS)]
            if MISSING_COLUMNS in requests.columns
            else []
        )
        scopes = requests.groupBy(*self.by).agg(
            collect_set("report_id").alias("report_ids"), *extra_aggs
        )
        # The result is cached on the flow, so it must outlive any scratch scope that is active on first access.
        return ScratchFolder(scopes.sparkSession).store(scopes)

    def _sections(self, keep_empty: bool = False) -> DataFrame:
        unique_requests = self._scopes.withColumn(
            "report_id", explode("report_ids")
        ).drop("report_ids")
        return evidence.expand_requests(unique_requests, self.specs, keep_empty)

    def _facts(self, also: Sequence[str] = ()) -> tuple[DataFrame, Catalogue]:
        """Return the requested scopes' facts and the analyses used: only those referenced by a spec or in ``also``."""
        referenced_keys, scopes = run_concurrently(
            self.specs.sparkSession,
            lambda: evidence.get_referenced_analyses(self.specs, self.catalogue),
            lambda: self._scopes.drop("report_ids"),
        )
        analyses = {
            key: analysis
            for key, analysis in self.catalogue.items()
            if key in referenced_keys or key in also
        }
        rows = normalize_columns(self.rows)
        if self.by:
            rows = prefilter_by_keys(rows, scopes.select(*self.by), spread_by=[ROW_SEQ])
        return build_fact_table(rows, self.by, scopes, analyses), analyses

    def routed_facts(self) -> DataFrame:
        """Return one row per section, evidence key and fact."""
        facts, analyses = self._facts()
        return evidence.join_facts_to_sections(
            self._sections(), facts, self.by, analyses
        )

    def _prompts(self, keep_empty: bool, also: Sequence[str] = ()) -> DataFrame:
        facts, analyses = self._facts(also)
        return with_prompts(
            evidence.with_evidence_packets(
                self._sections(keep_empty), facts, self.by, analyses
            )
        )

    def prompts(self) -> DataFrame:
        """Return one row per section, with its ``evidence_packet``, ``system_message`` and ``user_message``."""
        return self._prompts(keep_empty=False)

    def _draft(self, prompts: DataFrame) -> DataFrame:
        prompts = materialize(prompts) if self.generator_for else prompts
        prompts = prompts.repartition(
            estimate_task_count(self._scopes, REPORT_EXPANSION_FACTOR),
            "report_id",
            *self.by
        )
        report_id = col("report_id")
        batches = [
            (prompts.filter(~report_id.isin(*self.generator_for)), self.generator)
        ]
        batches += [
            (prompts.filter(report_id == name), override)
            for name, override in self.generator_for.items()
        ]
        drafts = union_all(
            generate(batch, generator, self.max_concurrent_calls)
            for batch, generator in batches
        )
        return drafts.withColumn(
            "evaluation", evaluate("generated_text", "evidence_packet", self.strict)
        )

    def sections(self) -> DataFrame:
        """Return the ``prompts`` rows with ``generated_text``, ``generation_error`` and ``evaluation`` added."""
        return self._draft(self.prompts())

    def reports(self, also: Sequence[str] = ()) -> DataFrame:
        """Return one row per report: ``report_title``, ordered ``sections`` and the scope's ``evidence`` as JSON by key.

        ``also`` lists additional analyses to include in ``evidence`` even if no section references them.
        """
        section = when(isnotnull("section_ord"), struct(*SECTION_FIELDS))
        return (
            self._draft(self._prompts(keep_empty=True, also=also))
            .groupBy(*self.report_key)
            .agg(
                first("report_title").alias("report_title"),
                first("evidence").alias("evidence"),
                sort_array(collect_list(section)).alias("sections"),
            )
        )

    def per_request(self, stage_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Materialize the given columns of a stage's output once and join them to every matching request."""
        return self.serve(materialize(stage_df.select(*self.report_key, *columns)))

    def serve(self, materialized_df: DataFrame) -> DataFrame:
        """Join a stage's materialized output to every matching request."""
        # The requests table is small, so without repartitioning a few tasks would write all the reports.
        requests = self.requests.repartition(
            estimate_task_count(self.requests, REPORT_EXPANSION_FACTOR),
            *self.requests.columns
        )
        return skew_join(requests, materialized_df, self.report_key)

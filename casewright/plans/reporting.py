"""Jobs that run a report flow and write its documents and audit trail.

Each run replaces the previous output in its folder. Use ``casewright.sinks.versions.get_current_output_path`` to
locate the current output, which contains:

* ``reports/``: one Markdown file per request, listed in ``index/`` (see ``casewright.sinks.documents``),
* ``audit/``: JSON Lines with each section's evidence packet, text and full evaluation,
* ``results/``: JSON Lines with one record per report, including nested section verdicts,
* ``warnings/``: JSON Lines with each failed section's error and each ungrounded section's unsupported numbers,
* ``quarantine/``: the requests or files that could not be processed, with the reason.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    get_json_object,
    inline,
    isnull,
    size,
    struct,
    transform,
    when,
)

from casewright.functions.markdown import (
    CLOSING_SECTIONS,
    FixedSections,
    render_periodic_document,
    render_plain_document,
)
from casewright.operators.cleaning import normalize_columns
from casewright.operators.evidence import expand_requests, without_spec
from casewright.operators.generation import Generator
from casewright.operators.joins import skew_join
from casewright.plans.flow import ReportFlow
from casewright.scratch import materialize
from casewright.session import run_concurrently
from casewright.sinks.documents import write_markdown
from casewright.sinks.files import write_json
from casewright.sinks.versions import FULL, replacing_output

log = logging.getLogger(__name__)

PERIODIC = "PERIODIC"
SNAPSHOT = "SNAPSHOT"
FAULT_INJECTION_REPORT_ID = "PLANTED"

# Returned for every prompt during fault injection. The number is fabricated, so the grounding check must flag it.
INJECTED_TEXT = "The period saw 99,999 unlisted events."

MAX_LOGGED_WARNINGS = 100


def section_verdicts(sections_col: str = "sections") -> Column:
    """Project each of a report's sections to its ID, text and grounding verdict."""
    return transform(
        sections_col,
        lambda section: struct(
            section["section_id"].alias("section_id"),
            section["generated_text"].alias("generated_text"),
            section["evaluation"]["is_grounded"].alias("is_grounded"),
            section["evaluation"]["unsupported_numbers"].alias("unsupported_numbers"),
        ),
    )


def flagged_sections() -> Column:
    """Count a report's ``sections`` that are not grounded."""
    return (
        size(array_remove("sections.evaluation.is_grounded", True))
        .cast("long")
        .alias("flagged_sections")
    )


def generation_status() -> Column:
    """Return 'complete' if none of a report's ``sections`` failed to generate, 'failed' if all did, else 'partial'."""
    failure_count = size(array_compact("sections.generation_error"))
    status = (
        when(failure_count == 0, "complete")
        .when(failure_count == size("sections"), "failed")
        .otherwise("partial")
    )
    return status.alias("status")


def _log_warnings(audit: DataFrame, folder: str, key_cols: Sequence[str]) -> None:
    invalid_sections = audit.filter(
        "generation_error IS NOT NULL OR NOT evaluation.is_grounded"
    )
    fields = [
        "section_ord",
        "section_id",
        "generation_error",
        "evaluation.unsupported_numbers",
    ]
    warnings = write_json(invalid_sections.select(*key_cols, *fields), folder)
    if warnings_to_log := warnings.orderBy(
        isnull("generation_error"), *key_cols, "section_ord"
    ).take(MAX_LOGGED_WARNINGS):
        lines = "\n".join(str(warning.asDict()) for warning in warnings_to_log)
        log.warning(
            "Sections failed, or state numbers that their evidence lacks. All are in %s:\n%s",
            folder,
            lines,
        )


def publish_run(
    reports: DataFrame,
    rejected: DataFrame,
    output: str,
    key_cols: Sequence[str],
    filename_cols: Sequence[str] | None = None,
    *,
    label: str = FULL,
    changed: Column | None = None,
) -> None:
    """Write a run's documents, logs and quarantined records.

    ``key_cols`` identifies a report in the logs. ``filename_cols`` determines its file name and defaults to the
    first key column. ``changed`` is passed to ``write_markdown``.

    The generated text in ``reports`` must be materialized so that documents and logs are consistent. Failed or
    ungrounded text is published with a warning; blocking it is the publish gate's responsibility.
    """
    spark = reports.sparkSession
    audit = reports.select(*key_cols, inline("sections"))
    results = reports.select(
        *key_cols, generation_status(), section_verdicts().alias("sections")
    )
    with replacing_output(spark, output, label) as folder:
        run_concurrently(
            spark,
            lambda: write_markdown(
                reports, folder, key_cols, filename_cols or key_cols[:1], changed
            ),
            lambda: write_json(audit, f"{folder}/audit"),
            lambda: write_json(results, f"{folder}/results"),
            lambda: _log_warnings(audit, f"{folder}/warnings", key_cols),
            lambda: write_json(rejected, f"{folder}/quarantine"),
        )


def _publish_requests(flow: ReportFlow, reports: DataFrame, output: str) -> DataFrame:
    publish_run(
        reports,
        without_spec(flow.requests, flow.specs),
        output,
        ["request_id", *flow.report_key],
    )
    return reports


def build_plain_reports(flow: ReportFlow) -> DataFrame:
    """Return one row per request that has a spec, with its evaluated ``sections`` and rendered ``markdown``."""
    reports = flow.per_request(flow.reports(), "report_title", "sections")
    return reports.withColumn(
        "markdown", render_plain_document("report_title", "sections")
    )


def build_periodic_reports(
    flow: ReportFlow, closing_sections: FixedSections = CLOSING_SECTIONS
) -> DataFrame:
    """Like ``build_plain_reports``, but use the periodic layout and add reporting period and case volume columns."""

    def extract_fact(key: str, label: str, data_type: str) -> Column:
        return (
            get_json_object(col("evidence")[key], f"$.{label}")
            .cast(data_type)
            .alias(label)
        )

    reports = flow.per_request(
        flow.reports(also=("reporting_period", "case_volume")),
        extract_fact("reporting_period", "start_date", "string"),
        extract_fact("reporting_period", "end_date", "string"),
        extract_fact("case_volume", "total_cases", "long"),
        extract_fact("case_volume", "serious_cases", "long"),
        "report_title",
        "sections",
    )
    markdown = render_periodic_document(
        "report_title", "start_date", "end_date", "sections", closing_sections
    )
    return reports.withColumn("markdown", markdown)


def run_reports(
    rows: DataFrame,
    requests: DataFrame,
    specs: DataFrame,
    output: str,
    generator: Generator | None = None,
    report_id: str | None = None,
    **options,
) -> DataFrame:
    """Write and return the requested reports, built solely from their specs and optionally limited to one type.

    Requests for unknown types are quarantined. ``options`` are passed to ``ReportFlow``.
    """
    flow = ReportFlow(rows, requests, specs, generator, **options)
    flow = flow if report_id is None else flow.only(report_id)
    return _publish_requests(flow, build_plain_reports(flow), output)


def run_periodic_reports(
    rows: DataFrame,
    requests: DataFrame,
    specs: DataFrame,
    output: str,
    generator: Generator | None = None,
    report_id: str = PERIODIC,
    closing_sections: FixedSections = CLOSING_SECTIONS,
    **options,
) -> DataFrame:
    """Write and return all requested periodic safety reports."""
    flow = ReportFlow(rows, requests, specs, generator, **options).only(report_id)
    return _publish_requests(
        flow, build_periodic_reports(flow, closing_sections), output
    )


def plant_figure(system_message: str, user_message: str) -> str:
    """Return ``INJECTED_TEXT`` regardless of the prompt. Used as the generator for fault injection."""
    return INJECTED_TEXT


def run_fault_injection(
    rows: DataFrame,
    requests: DataFrame,
    specs: DataFrame,
    output: str,
    report_id: str = FAULT_INJECTION_REPORT_ID,
) -> DataFrame:
    """Exercise the grounding check by running the normal pipeline with a generator that fabricates a number."""
    return run_reports(rows, requests, specs, output, plant_figure, report_id)


def run_nil_reports(
    rows: DataFrame,
    requests: DataFrame,
    specs: DataFrame,
    output: str,
    generator: Generator | None = None,
    **options,
) -> DataFrame:
    """Write reports for the requested scopes that have no rows, since regulators still require them."""
    flow = ReportFlow(rows.limit(0), requests, specs, generator, **options)
    non_empty_scopes = materialize(
        normalize_columns(rows).groupBy(*flow.by).count().filter("count > 0")
    )
    flow = replace(
        flow, requests=skew_join(requests, non_empty_scopes, flow.by, "left_anti")
    )
    return _publish_requests(flow, build_plain_reports(flow), output)


def plan_work(requests: DataFrame, specs: DataFrame, output: str) -> DataFrame:
    """Return the sections that a run would draft. Requests for unknown types are written to ``quarantine/``."""
    with replacing_output(requests.sparkSession, output) as folder:
        write_json(without_spec(requests, specs), f"{folder}/quarantine")
    return expand_requests(requests, specs)

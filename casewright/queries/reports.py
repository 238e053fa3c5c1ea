"""Jobs that generate the requested reports, either end to end or one pipeline stage at a time."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, flatten, inline, lit, size, struct

from casewright.functions.common import sorted_distinct
from casewright.functions.fields import utc_midnight
from casewright.models.chat import ChatModel
from casewright.models.stand_ins import TimeoutGenerator, list_evidence
from casewright.operators import evidence
from casewright.operators.extended_facts import build_extended_catalogue
from casewright.operators.facts import TREND_ANALYSES
from casewright.operators.generation import Generator
from casewright.plans import reporting
from casewright.plans.flow import ReportFlow
from casewright.plans.resumable import REQUEST_SECTION_KEY, ResumableRun
from casewright.queries.inputs import output_folder, read_report_inputs, read_spec_table
from casewright.scratch import materialize
from casewright.sinks.versions import get_current_output_path
from casewright.sources.specs import specs_from_mapping
from casewright.sources.tables import read_table

REQUEST_COLUMNS = ("request_id", "product", "report_id")
SECTION_COLUMNS = ("section_ord", "section_id")
DRAFT_COLUMNS = (*SECTION_COLUMNS, "evidence_packet", "generated_text")

EXTENDED_REVIEW_SPEC = {
    "title": "Extended Safety Review",
    "system_prompt": "You write drug-safety reviews. State only the figures in the evidence, with thousands commas.",
    "sections": [
        {"id": key, "title": key, "evidence_keys": [key], "instructions": instructions}
        for key, instructions in {
            "fifteen_day_alerts": "Say how many serious cases reached the regulator in time, and how many did not.",
            "monthly_case_trend": "Give the number of cases for each month.",
            "emerging_reactions": "Name the reactions that rose most, each with its increase.",
            "organ_class_tabulation": "Give the number of reactions in each organ class.",
        }.items()
    ],
}


def _build_flow(spark: SparkSession, data_dir: str) -> ReportFlow:
    return ReportFlow(*read_report_inputs(spark, data_dir))


def _read_requested_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.expand_requests(
        read_table(spark, data_dir, "report_requests"), read_spec_table(spark, data_dir)
    )


def _explode_sections(reports_df: DataFrame) -> DataFrame:
    return reports_df.select(*REQUEST_COLUMNS, inline("sections")).select(
        *REQUEST_COLUMNS,
        *DRAFT_COLUMNS,
        "evaluation.is_grounded",
        array_join("evaluation.evidence_numbers_found", ",").alias("evidence_numbers"),
        array_join("evaluation.unsupported_numbers", ",").alias("unsupported_numbers"),
    )


def periodic_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Run the analyses for each requested periodic safety report, then draft, validate and write it."""
    output_dir = output_folder(spark, output, "periodic-reports")
    reports_df = reporting.run_periodic_reports(
        *read_report_inputs(spark, data_dir), output_dir, generator
    )
    summary_columns = ("start_date", "end_date", "total_cases", "serious_cases")
    section_count = size("sections").cast("long").alias("sections")
    return reports_df.select(
        "request_id",
        "product",
        *summary_columns,
        section_count,
        reporting.flagged_sections(),
        "markdown",
    )


def configured_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Write every requested report, of any type, using only its spec, and return the status of each request."""
    rows_df, requests_df, specs_df = read_report_inputs(spark, data_dir)
    reports_df = reporting.run_reports(
        rows_df,
        requests_df,
        specs_df,
        output_folder(spark, output, "reports"),
        generator,
    )
    evidence_numbers = sorted_distinct(
        flatten("sections.evaluation.evidence_numbers_found")
    )
    written_df = reports_df.select(
        *REQUEST_COLUMNS,
        lit("written").alias("status"),
        array_join("sections.section_id", ",").alias("section_ids"),
        array_join(evidence_numbers, ",").alias("evidence_numbers"),
        reporting.flagged_sections(),
        "markdown",
    )
    rejected_df = evidence.without_spec(requests_df, specs_df).select(
        *REQUEST_COLUMNS, col("reason").alias("status")
    )
    return written_df.unionByName(rejected_df, allowMissingColumns=True)


def signal_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Write the short internal memo on a product's top serious reactions and return its evaluated sections."""
    output_dir = output_folder(spark, output, "memos")
    reports_df = reporting.run_reports(
        *read_report_inputs(spark, data_dir), output_dir, generator, reporting.SNAPSHOT
    )
    return _explode_sections(reports_df).select(
        "request_id", "product", *DRAFT_COLUMNS, "is_grounded", "unsupported_numbers"
    )


def adversarial_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fault-injection reports, whose generator fabricates a figure, to verify the grounding check flags it."""
    reports_df = reporting.run_fault_injection(
        *read_report_inputs(spark, data_dir), output_folder(spark, output, "drill")
    )
    verdict_columns = ("evidence_numbers", "unsupported_numbers", "is_grounded")
    return _explode_sections(reports_df).select(
        "request_id", "product", *DRAFT_COLUMNS, *verdict_columns
    )


def empty_input_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write complete nil reports for the requested products that have no rows, and return the evaluated sections."""
    output_dir = output_folder(spark, output, "nil-reports")
    reports_df = reporting.run_nil_reports(
        *read_report_inputs(spark, data_dir), output_dir
    )
    return _explode_sections(reports_df).select(
        *REQUEST_COLUMNS, *DRAFT_COLUMNS, "is_grounded"
    )


def report_run_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draft all requested sections in two attempts: the first stops halfway and the second resumes from saved state."""
    flow = _build_flow(spark, data_dir)
    output_dir = output_folder(spark, output, "resumable-run")
    ResumableRun(flow, output_dir).attempt(waves=2, stop_after=1)
    resumed_run = ResumableRun(flow, output_dir)
    resumed_run.attempt(waves=1)
    return resumed_run.sections().select(
        "request_id", *DRAFT_COLUMNS, "evaluation.is_grounded", "attempt"
    )


def generation_outage_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an outage in which some model calls time out and emit warnings, then retry only the failed sections."""
    flow = _build_flow(spark, data_dir)
    output_dir = output_folder(spark, output, "outage-recovery")
    outage_run = ResumableRun(
        replace(
            flow, generator=TimeoutGenerator(list_evidence, "top_serious_reactions")
        ),
        output_dir,
    )
    outage_run.attempt(waves=1)
    published_path = get_current_output_path(spark, outage_run.output)
    warnings_df = spark.read.json(
        f"{published_path}/warnings",
        "request_id long, section_ord int, generation_error string",
    )
    statuses_df = spark.read.json(
        f"{published_path}/results", "request_id long, status string"
    )
    first_attempt_df = outage_run.sections().selectExpr(
        *REQUEST_SECTION_KEY, "generated_text AS first_text", "generation_error"
    )

    recovery_run = ResumableRun(replace(flow, generator=list_evidence), output_dir)
    recovery_run.attempt(waves=1, retry_failed=True)
    return (
        recovery_run.sections()
        .join(
            first_attempt_df.withColumnRenamed("generation_error", "first_error"),
            REQUEST_SECTION_KEY,
        )
        .join(
            warnings_df.withColumnRenamed("generation_error", "warning"),
            REQUEST_SECTION_KEY,
            "left",
        )
        .join(statuses_df, "request_id")
        .selectExpr(
            "request_id",
            *SECTION_COLUMNS,
            "evidence_packet",
            "first_text",
            "first_error",
            "warning IS NOT NULL AS warned",
            "status AS first_status",
            "attempt AS drafted_in",
            "generated_text",
            "evaluation.is_grounded",
        )
    )


def stale_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_load_year: int = 2026,
) -> DataFrame:
    """Write reports from rows loaded before ``new_load_year``, then redraft only the sections that later rows affect."""
    flow = _build_flow(spark, data_dir)
    output_dir = output_folder(spark, output, "refreshed-reports")
    initial_rows_df = flow.rows.filter(col("loaded_at") < utc_midnight(new_load_year))
    initial_run = ResumableRun(replace(flow, rows=initial_rows_df), output_dir)
    initial_run.attempt(waves=1)
    previous_sections_df = initial_run.sections().select(
        *REQUEST_SECTION_KEY, struct(*DRAFT_COLUMNS, "attempt").alias("previous")
    )

    refresh_run = ResumableRun(flow, output_dir)
    previous_index_df = spark.read.json(
        f"{get_current_output_path(spark, initial_run.output)}/index",
        "request_id long, path string",
    )
    refresh_run.refresh(waves=1)
    current_index_df = spark.read.json(
        f"{get_current_output_path(spark, refresh_run.output)}/index",
        previous_index_df.schema,
    )
    return (
        refresh_run.sections()
        .join(previous_sections_df, REQUEST_SECTION_KEY)
        .join(previous_index_df.withColumnRenamed("path", "earlier_path"), "request_id")
        .join(current_index_df, "request_id")
        .join(flow.requests, "request_id")
        .selectExpr(
            "request_id",
            "product",
            *SECTION_COLUMNS,
            "previous.evidence_packet AS previous_packet",
            "evidence_packet",
            "if(attempt > previous.attempt, 'redrafted', 'kept') AS action",
            "previous.generated_text AS previous_text",
            "generated_text",
            "evaluation.is_grounded",
            "path != earlier_path AS report_rewritten",
        )
    )


def extended_analysis_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a review of expedited reporting, monthly cases, emerging reactions and organ classes for every product."""
    rows_df, requests_df, _ = read_report_inputs(spark, data_dir)
    products_df = materialize(
        rows_df.select("product").union(requests_df.select("product")).distinct()
    )
    reports_df = reporting.run_reports(
        rows_df,
        products_df.selectExpr(
            "product AS request_id", "product", "'EXTENDED' AS report_id"
        ),
        specs_from_mapping(spark, {"EXTENDED": EXTENDED_REVIEW_SPEC}),
        output_folder(spark, output, "extended-reviews"),
        catalogue=build_extended_catalogue(
            read_table(spark, data_dir, "reaction_terms")
        ),
    )
    return _explode_sections(reports_df).select(
        "product", *DRAFT_COLUMNS, "is_grounded"
    )


def section_fanout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand each request into its ordered sections. Requests for unknown report types are quarantined."""
    requests_df = read_table(spark, data_dir, "report_requests")
    specs_df = read_spec_table(spark, data_dir)
    work_items_df = reporting.plan_work(
        requests_df, specs_df, output_folder(spark, output, "work-list")
    )
    evidence_keys = array_join("evidence_keys", ",").alias("evidence_keys")
    return work_items_df.select(
        *REQUEST_COLUMNS,
        "report_title",
        *SECTION_COLUMNS,
        "section_title",
        evidence_keys,
        "instructions",
    )


def unknown_evidence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested sections that reference an unknown analysis, before any analysis runs."""
    return evidence.find_unknown_keys(_read_requested_sections(spark, data_dir)).select(
        *REQUEST_COLUMNS, *SECTION_COLUMNS, "evidence_key", "warning"
    )


def _per_request(flow: ReportFlow, stage_df: DataFrame, *columns: str) -> DataFrame:
    return flow.per_request(stage_df, *columns).select("request_id", *columns)


def route_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that each requested section may use as evidence."""
    flow = _build_flow(spark, data_dir)
    fact_columns = ("evidence_key", "ord", "subkey", "label", "value_long", "value_str")
    return _per_request(
        flow, flow.routed_facts(), "section_ord", "key_ord", *fact_columns
    )


def named_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the yearly case and fatal reaction analyses that specs reference by name through the standard flow."""
    flow = replace(_build_flow(spark, data_dir), catalogue=TREND_ANALYSES)
    entries_df = (
        flow.routed_facts().filter("ord > 0").withColumnRenamed("value_long", "n")
    )
    return _per_request(
        flow, entries_df, "section_ord", "evidence_key", "ord", "label", "n"
    )


def evidence_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each requested section's facts into the JSON evidence packet used by the generator and audit log."""
    flow = _build_flow(spark, data_dir)
    return flow.per_request(flow.prompts(), *SECTION_COLUMNS, "evidence_packet").select(
        *REQUEST_COLUMNS, *SECTION_COLUMNS, "evidence_packet"
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages of each requested section for batch generation."""
    flow = _build_flow(spark, data_dir)
    return _per_request(
        flow, flow.prompts(), *SECTION_COLUMNS, "system_message", "user_message"
    )


def generate_sections(
    spark: SparkSession,
    data_dir: str,
    generator: Generator | None = None,
    max_concurrent_calls: int | None = None,
) -> DataFrame:
    """Draft every requested section and materialize the texts once. Runs offline unless a generator is given."""
    flow = ReportFlow(
        *read_report_inputs(spark, data_dir), generator, max_concurrent_calls
    )
    return _per_request(flow, flow.sections(), *DRAFT_COLUMNS, "generation_error")


def hosted_model_narratives(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Draft and validate every requested section using concurrent, rate-limited calls to a hosted model.

    Uses ``model`` if given, otherwise the model configured by ``spark.casewright.writer.*``. The job fails if neither
    is set; use ``generate_sections`` to draft sections without a model.
    """
    model = model or ChatModel.from_settings(spark, "writer")
    flow = ReportFlow(*read_report_inputs(spark, data_dir), model, model.concurrency)
    verdict_columns = {
        "is_grounded": col("evaluation.is_grounded"),
        "unsupported_numbers": array_join("evaluation.unsupported_numbers", ","),
        "drafted_by": lit(model.model),
    }
    return _per_request(
        flow,
        flow.sections().withColumns(verdict_columns),
        *DRAFT_COLUMNS,
        "generation_error",
        *verdict_columns,
    )

"""Jobs that write output files from stored drafts. Each run replaces the previous output in its folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewright.columns import REPORT_KEY, SECTION_KEY
from casewright.operators import assembly
from casewright.operators.grounding import get_current_drafts, with_evaluation
from casewright.operators.retries import get_first_passing_texts
from casewright.scratch import materialize
from casewright.session import run_concurrently
from casewright.sinks.documents import write_markdown
from casewright.sinks.files import write_json, write_parquet
from casewright.sinks.versions import replacing_output


def write_audit_log(drafts: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Evaluate every draft, write the results to ``audit/`` as JSON Lines, and return the written log."""
    entries = drafts.select(
        "draft_id", *SECTION_KEY, "section_id", "evidence_packet", "generated_text"
    )
    with replacing_output(drafts.sparkSession, output) as folder:
        return write_json(with_evaluation(entries, strict), f"{folder}/audit")


def write_verdicts(drafts: DataFrame, output: str) -> DataFrame:
    """Write one JSON record per report, with nested section verdicts, to ``results/`` and return the written data."""
    with replacing_output(drafts.sparkSession, output) as folder:
        return write_json(assembly.nest_verdicts(drafts), f"{folder}/results")


def write_documents(drafts: DataFrame, specs: DataFrame, output: str) -> DataFrame:
    """Write each report from its current drafts to ``reports/<run>,<type>.md``, and return the written reports.

    Reports whose type has no spec are listed in ``without_spec/``.
    """
    spark = drafts.sparkSession
    sections = get_current_drafts(
        drafts.select(*SECTION_KEY, "draft_id", "generated_text")
    )
    reports = materialize(assembly.assemble_reports(sections, specs))
    documents = reports.filter("expected IS NOT NULL").select(
        *REPORT_KEY, expr("placed AS sections"), "markdown"
    )
    with replacing_output(spark, output) as folder:
        run_concurrently(
            spark,
            lambda: write_markdown(documents, folder, REPORT_KEY),
            lambda: write_json(
                reports.filter("expected IS NULL").select(*REPORT_KEY),
                f"{folder}/without_spec",
            ),
        )
    return documents


def publish_passing(drafts: DataFrame, specs: DataFrame, output: str) -> DataFrame:
    """Write complete, grounded reports to ``reports/`` and rejection reasons to ``held/``; return all verdicts.

    A report that passed in a previous run but now fails is omitted from the new output and listed in
    ``withdrawn/``.
    """
    spark = drafts.sparkSession
    reports = materialize(
        assembly.apply_publish_gate(
            get_current_drafts(assembly.screen_drafts(drafts)), specs
        )
    )
    verdicts = reports.select(
        *REPORT_KEY, "missing_sections", "failed_sections", "flagged_sections", "status"
    )
    with replacing_output(spark, output) as folder:
        run_concurrently(
            spark,
            lambda: write_markdown(
                reports.filter("status = 'published'"), folder, REPORT_KEY
            ),
            lambda: write_parquet(
                verdicts.filter("status != 'published'"), f"{folder}/held"
            ),
        )
    return verdicts


def resolve_redrafts(drafts: DataFrame, calls: DataFrame, output: str) -> DataFrame:
    """Write each draft's first passing text to ``outcomes/``, and list drafts for manual review in ``exhausted/``."""
    with replacing_output(drafts.sparkSession, output) as folder:
        outcomes = write_parquet(
            get_first_passing_texts(drafts, calls), f"{folder}/outcomes"
        )
        write_json(
            outcomes.filter("status = 'exhausted'").select("draft_id", "rounds"),
            f"{folder}/exhausted",
        )
    return outcomes

"""Jobs that validate, repair, review and publish stored drafts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, posexplode, when

from casewright.columns import REPORT_KEY
from casewright.functions.fields import utc_midnight
from casewright.functions.grounding import is_failed_draft, is_grounded
from casewright.models.chat import ChatModel
from casewright.models.rejection import rank_review_queue
from casewright.operators import claims, grounding, judging, retries, review, tracing
from casewright.plans import publishing
from casewright.plans.stores import DraftStore
from casewright.queries.inputs import (
    output_folder,
    read_drafts_to_check,
    read_spec_table,
)
from casewright.sources.tables import read_table


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every number stated in each draft, in order of appearance."""
    return grounding.extract_stated_numbers(read_drafts_to_check(spark, data_dir))


def evidence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbers supported by each draft's evidence packet, regardless of the packet's schema."""
    return grounding.extract_supported_numbers(read_drafts_to_check(spark, data_dir))


def grounding_verdict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each draft's numbers against its evidence packet and write the audit log."""
    audit_df = publishing.write_audit_log(
        read_drafts_to_check(spark, data_dir), output_folder(spark, output, "audit")
    )
    return audit_df.selectExpr(
        "draft_id",
        "evaluation.is_grounded",
        "array_join(evaluation.text_numbers_found, ',') AS text_numbers",
        "array_join(evaluation.evidence_numbers_found, ',') AS evidence_numbers",
        "array_join(evaluation.unsupported_numbers, ',') AS unsupported_numbers",
    )


def ungrounded_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unsupported number with the report and section in which it appears."""
    return grounding.find_ungrounded_numbers(
        read_drafts_to_check(spark, data_dir), *REPORT_KEY, "product", "section_id"
    )


def strict_grounding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drafts that the standard grounding check misclassifies because long numbers lack thousands separators."""
    return grounding.find_strict_mode_gaps(read_drafts_to_check(spark, data_dir))


def percentage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each draft's percentages against the evidence counts, since the grounding check flags them all."""
    return claims.check_percentages(read_drafts_to_check(spark, data_dir))


def term_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reaction terms that appear in a draft but not in its evidence packet."""
    terms_df = read_table(spark, data_dir, "reaction_terms")
    return claims.find_unsupported_terms(
        read_drafts_to_check(spark, data_dir), terms_df
    )


def evidence_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text similarity between each draft and its evidence."""
    return claims.compute_text_similarity(read_drafts_to_check(spark, data_dir))


def misattributed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that a draft attributes to the wrong reaction."""
    return claims.misattributed_counts(read_drafts_to_check(spark, data_dir))


def sentence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each number in each draft sentence to its supporting facts."""
    return tracing.trace_sentences(read_drafts_to_check(spark, data_dir))


def omitted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the evidence figures each draft omits, since a text with no numbers always passes the grounding check."""
    return tracing.find_omitted_facts(
        read_drafts_to_check(spark, data_dir), "report_id", "section_id"
    )


def draft_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault types found in each draft. Correct percentages are not counted as faults."""
    faults_df = judging.find_faults(
        read_drafts_to_check(spark, data_dir),
        read_table(spark, data_dir, "reaction_terms"),
    )
    return faults_df.select("draft_id", *REPORT_KEY, "section_id", *judging.FAULTS)


def second_model_review(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Use a second model to judge whether each draft is supported by its evidence.

    Uses ``model`` if given, otherwise the model configured by ``spark.casewright.judge.*``. The job fails if neither
    is set; use ``draft_faults`` to review drafts without a model.
    """
    model = model or ChatModel.from_settings(spark, "judge")
    verdicts_df = judging.judge_by_model(
        read_drafts_to_check(spark, data_dir), model, model.concurrency
    )
    return verdicts_df.withColumn("judged_by", lit(model.model))


def hallucination_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of numbers in each drafted report that its evidence does not support."""
    return grounding.compute_hallucination_scores(read_drafts_to_check(spark, data_dir))


def grounding_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed and ungrounded drafts by model, report type, section and month."""
    return grounding.build_dashboard(read_drafts_to_check(spark, data_dir))


def verdict_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON result per drafted report with nested section verdicts, then read back one row per section."""
    reports_df = publishing.write_verdicts(
        read_drafts_to_check(spark, data_dir), output_folder(spark, output, "verdicts")
    )
    return reports_df.select(
        *REPORT_KEY, posexplode("sections").alias("place", "section")
    ).selectExpr(
        *REPORT_KEY,
        "place + 1 AS list_ord",
        "section.section_id",
        "section.generated_text",
        "section.is_grounded",
        "array_join(section.unsupported_numbers, ',') AS unsupported_numbers",
    )


def assemble_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble the stored drafts, unmodified, into Markdown documents and write them out."""
    drafts_df = read_table(spark, data_dir, "draft_sections")
    specs_df = read_spec_table(spark, data_dir)
    return publishing.write_documents(
        drafts_df, specs_df, output_folder(spark, output, "documents")
    )


def publish_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the complete reports that have no failed or ungrounded section, and hold back the rest."""
    drafts_df = read_drafts_to_check(spark, data_dir)
    specs_df = read_spec_table(spark, data_dir)
    return publishing.publish_passing(
        drafts_df, specs_df, output_folder(spark, output, "published")
    )


def generation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section text generated by each logged model call, with a placeholder for failed calls."""
    return retries.with_generated_text(read_table(spark, data_dir, "retry_calls")).drop(
        "called_at"
    )


def draft_retry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist the drafts, update the failed ones from successful retries, and rerun the grounding check on all."""
    store = DraftStore(spark, output_folder(spark, output, "draft-store"))
    store.start_from(read_drafts_to_check(spark, data_dir))
    store.merge_retries(read_table(spark, data_dir, "retry_calls"))
    action = when(isnotnull("call_id"), "repaired").when(
        is_failed_draft("generated_text"), "still_failed"
    )
    grounded = is_grounded("generated_text", "evidence_packet").alias("is_grounded")
    return store.read().select(
        "draft_id",
        action.otherwise("kept").alias("action"),
        "call_id",
        "generated_text",
        grounded,
    )


def redraft_until_grounded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each draft's first logged text that passes validation, and list the drafts with no passing text."""
    drafts_df = read_table(spark, data_dir, "draft_sections")
    calls_df = read_table(spark, data_dir, "retry_calls")
    return publishing.resolve_redrafts(
        drafts_df, calls_df, output_folder(spark, output, "redrafts")
    )


def review_sample(
    spark: SparkSession, data_dir: str, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of whole reports for human review, with each text and its evidence."""
    drafts_df = read_table(spark, data_dir, "draft_sections").select(
        "draft_id",
        *REPORT_KEY,
        "product",
        "section_ord",
        "section_id",
        "generated_text",
        "evidence_packet",
    )
    return review.sample_reports(drafts_df, share, seed)


def approval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human review status of each drafted report: approved, rejected or pending."""
    decisions_df = read_table(spark, data_dir, "review_decisions")
    return review.compute_approval_status(
        read_table(spark, data_dir, "draft_sections"), decisions_df
    )


def checker_reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the grounding check and human review decisions, per report type and section."""
    decisions_df = read_table(spark, data_dir, "review_decisions")
    return review.compute_reviewer_agreement(
        read_drafts_to_check(spark, data_dir), decisions_df
    )


def draft_rejection_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: tuple[int, int] = (2025, 7),
) -> DataFrame:
    """Train and save a rejection model on drafts reviewed by humans, and score newer drafts.

    ``train_before`` is a (year, month) cutoff: earlier drafts are used for training and the rest are scored.
    """
    drafts_df = read_table(spark, data_dir, "draft_sections")
    decisions_df = read_table(spark, data_dir, "review_decisions")
    model_dir = output_folder(spark, output, "rejection-model")
    return rank_review_queue(
        drafts_df, decisions_df, utc_midnight(*train_before), model_dir
    )

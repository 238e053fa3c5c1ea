"""Streaming jobs, each run by replaying stored tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from casewright.columns import CASE_ID, REACTION, RECEIVED, ROW_SEQ, SERIOUS
from casewright.queries.inputs import output_folder, read_spec_table
from casewright.sources.tables import read_rows, read_table
from casewright.streaming.cases import (
    CaseVolumeMonitor,
    QuarterlyReactions,
    SeriousCaseAlerts,
    WorkbookIntake,
)
from casewright.streaming.drafts import (
    CallFailureMonitor,
    GroundingAlerts,
    PublishGate,
    ReviewTurnaround,
)
from casewright.streaming.job import ReplaySource, replay


def _row_replay_source(
    spark: SparkSession, data_dir: str, *columns: str
) -> ReplaySource:
    return ReplaySource(
        read_rows(spark, data_dir).select(
            ROW_SEQ, "product", CASE_ID, "loaded_at", *columns
        ),
        "loaded_at",
    )


def _draft_replay_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(read_table(spark, data_dir, "draft_sections"), "stored_at")


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives, and return the ingestion log."""
    job = WorkbookIntake(spark, output_folder(spark, output, "workbook-intake"))
    return replay(
        job, ReplaySource(read_table(spark, data_dir, "workbook_files"), "arrived_at")
    )


def stream_case_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running case counts per product, deduplicating cases across micro-batches."""
    job = CaseVolumeMonitor(spark, output_folder(spark, output, "case-volume"))
    return replay(job, _row_replay_source(spark, data_dir, SERIOUS))


def stream_serious_case_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per case as soon as any of its rows is flagged as serious."""
    job = SeriousCaseAlerts(spark, output_folder(spark, output, "serious-alerts"))
    return replay(job, _row_replay_source(spark, data_dir, SERIOUS, "seriousnessdeath"))


def stream_top_reactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top five reactions per product and quarter, including all late-arriving rows."""
    job = QuarterlyReactions(spark, output_folder(spark, output, "quarterly-reactions"))
    return replay(job, _row_replay_source(spark, data_dir, RECEIVED, REACTION))


def stream_grounding_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate drafts as they arrive and emit an alert for each failed or ungrounded draft."""
    return replay(
        GroundingAlerts(spark, output_folder(spark, output, "grounding-alerts")),
        _draft_replay_source(spark, data_dir),
    )


def stream_publish_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer sections as they arrive, and release or hold each report once it is complete."""
    job = PublishGate(
        spark,
        output_folder(spark, output, "publish-gate"),
        read_spec_table(spark, data_dir),
    )
    return replay(job, _draft_replay_source(spark, data_dir))


def stream_call_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor rate-limited and failed model calls per model and day."""
    job = CallFailureMonitor(spark, output_folder(spark, output, "call-failures"))
    return replay(
        job, ReplaySource(read_table(spark, data_dir, "retry_calls"), "logged_at")
    )


def stream_review_turnaround(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the review decision stream to the draft stream to track decisions made within a week."""
    drafts_df = read_table(spark, data_dir, "draft_sections").select(
        "draft_id", "report_id", "generated_at", "stored_at"
    )
    decisions_df = read_table(spark, data_dir, "review_decisions")
    job = ReviewTurnaround(spark, output_folder(spark, output, "review-turnaround"))
    return replay(
        job,
        ReplaySource(drafts_df, "stored_at"),
        ReplaySource(decisions_df, "decided_at"),
    )

"""Sample drafts for human review and aggregate reviewer decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from casewright.columns import REPORT_KEY, SECTION_KEY
from casewright.functions.grounding import is_grounded
from casewright.operators.grounding import get_current_drafts
from casewright.operators.ranking import keep_last
from casewright.operators.sizing import broadcast_if_small
from casewright.scratch import materialize


def is_final_decision() -> Column:
    """Return whether the decision is an approval or rejection. Deferrals do not change a draft's status."""
    return col("decision").isin("approve", "reject")


def sample_reports(drafts: DataFrame, share: float = 0.05, seed: int = 0) -> DataFrame:
    """Sample a fraction ``share`` of reports and return all of their current drafts.

    Sampling hashes the seed and report key, so it is deterministic and independent of other reports and of
    partitioning. The filter is applied before any shuffle.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    uniform_hash = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *REPORT_KEY), 11
    ) / float(2**53)
    return get_current_drafts(drafts.filter(uniform_hash < share))


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return ``(draft_id, decided_at, rejected)`` for each draft's latest approval or rejection."""
    final_decisions = decisions.filter(is_final_decision())
    outcomes = final_decisions.select(
        "draft_id", "decided_at", "review_id", expr("decision = 'reject' AS rejected")
    )
    return keep_last(outcomes, ["draft_id"], ["decided_at", "review_id"]).drop(
        "review_id"
    )


def compute_approval_status(drafts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute report status: 'rejected' if any current section is rejected, 'approved' if all are approved, else 'pending'."""
    sections = get_current_drafts(drafts.select(*SECTION_KEY, "draft_id"))
    latest_decisions = get_latest_decisions(decisions).withColumnRenamed(
        "rejected", "turned_down"
    )
    section_decisions = sections.join(latest_decisions, "draft_id", "left")
    counts = section_decisions.groupBy(*REPORT_KEY).agg(
        expr("count(*) AS sections"),
        expr("count_if(NOT turned_down) AS approved"),
        expr("count_if(turned_down) AS rejected"),
        expr("count_if(turned_down IS NULL) AS undecided"),
        expr("max(decided_at) AS last_decided_at"),
    )
    status = "CASE WHEN rejected > 0 THEN 'rejected' WHEN undecided = 0 THEN 'approved' ELSE 'pending' END AS status"
    return counts.selectExpr(*counts.columns[:-1], status, "last_decided_at")


def compute_reviewer_agreement(drafts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute the grounding check's confusion matrix, precision and recall per report type and section.

    Human rejections are treated as the ground truth.
    """
    flagged = (~is_grounded("generated_text", "evidence_packet")).alias("flagged")
    latest_decisions = materialize(get_latest_decisions(decisions).drop("decided_at"))
    return (
        drafts.join(broadcast_if_small(latest_decisions), "draft_id")
        .select("report_id", "section_id", "rejected", flagged)
        .groupBy("report_id", "section_id")
        .agg(
            expr("count_if(flagged AND rejected) AS flagged_rejected"),
            expr("count_if(flagged AND NOT rejected) AS flagged_approved"),
            expr("count_if(NOT flagged AND rejected) AS passed_rejected"),
            expr("count_if(NOT flagged AND NOT rejected) AS passed_approved"),
        )
        .selectExpr(
            "*",
            "try_divide(flagged_rejected, flagged_rejected + flagged_approved) AS flag_precision",
            "try_divide(flagged_rejected, flagged_rejected + passed_rejected) AS flag_recall",
        )
    )

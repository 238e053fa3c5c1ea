"""Streaming jobs that process incoming drafts, model calls and review decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    inline,
    lit,
    size,
    struct,
    when,
)

from casewright.columns import REPORT_KEY
from casewright.functions.fields import MICROS_PER_SECOND, to_utc_date
from casewright.functions.grounding import is_failed_draft
from casewright.operators.assembly import apply_publish_gate, screen_drafts
from casewright.operators.grounding import (
    NULL_DIMENSION_LABEL,
    get_current_drafts,
    with_evaluation,
)
from casewright.operators.retries import HTTP_RATE_LIMITED, call_succeeded
from casewright.operators.review import is_final_decision
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import materialized
from casewright.sinks.tables import AppendOnlyTable, UpsertTable
from casewright.streaming.job import (
    StreamJob,
    append_stateful_batch,
    deduplicate_stream,
)


class GroundingAlerts(StreamJob):
    """Writes every draft's evaluation to an audit table and raises an alert for each failed or ungrounded draft."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.audit = AppendOnlyTable(spark, f"{folder}/audit")
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts")

    def store(self, drafts: DataFrame, batch: str) -> None:
        evaluated = self.audit.add(
            with_evaluation(repartition_if_small(drafts, "draft_id")), batch
        )
        reason = when(is_failed_draft("generated_text"), "generation_error").when(
            ~col("evaluation.is_grounded"), "ungrounded"
        )
        unsupported_numbers = array_join("evaluation.unsupported_numbers", ",").alias(
            "unsupported_numbers"
        )
        alerts = evaluated.select(
            "draft_id",
            *REPORT_KEY,
            "section_id",
            reason.alias("reason"),
            unsupported_numbers,
        )
        self.alerts.add(alerts.filter("reason IS NOT NULL"), batch)

    def result(self) -> DataFrame:
        return self.alerts.read()


class PublishGate(StreamJob):
    """Tracks report status as sections arrive: 'waiting' until the report is complete, then 'released' or 'held'.

    The state store holds each report's latest sections. A batch re-evaluates only the reports that it updates, so a
    redrafted section can reverse a decision. The maximum section count in the specs must not change across restarts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, specs: DataFrame):
        super().__init__(spark, folder)
        self.specs = specs
        self.reports = UpsertTable(spark, f"{folder}/reports", REPORT_KEY)
        self._places = range(
            1, (specs.agg(F.max(size("sections"))).first()[0] or 1) + 1
        )

    def prepare(self, drafts: DataFrame) -> DataFrame:
        section_ord = col("section_ord")
        in_range = section_ord.between(self._places[0], self._places[-1])
        text = when(in_range, col("generated_text")).alias("generated_text")
        draft = struct("draft_id", "section_ord", "failed", "flagged", text)
        latest = array_compact(
            array(
                *[
                    F.max(when(section_ord == ordinal, draft))
                    for ordinal in self._places
                ]
            )
        )
        # A draft whose section ordinal is in no spec is never rendered, but its evaluation still affects the status.
        out_of_range = collect_set(when(~in_range, draft))
        return (
            screen_drafts(drafts)
            .groupBy(*REPORT_KEY)
            .agg(concat(latest, out_of_range).alias("drafts"))
        )

    def store(self, updated_reports: DataFrame, batch: str) -> None:
        with materialized(
            updated_reports.select(*REPORT_KEY, inline("drafts"))
        ) as drafts:
            reports = apply_publish_gate(get_current_drafts(drafts), self.specs).filter(
                "status != 'unknown_report'"
            )
            status = "CASE status WHEN 'incomplete' THEN 'waiting' WHEN 'published' THEN 'released' ELSE 'held' END"
            markdown = "if(status = 'published', markdown, NULL) AS markdown"
            self.reports.add(
                reports.selectExpr(
                    *REPORT_KEY, "sections", f"{status} AS status", markdown
                ),
                batch,
            )

    def result(self) -> DataFrame:
        return self.reports.read()


class CallFailureMonitor(StreamJob):
    """Maintains counts of successful, rate-limited and otherwise failed model calls per model and UTC day."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = UpsertTable(spark, f"{folder}/days", ["model_name", "call_day"])

    def prepare(self, calls: DataFrame) -> DataFrame:
        outcomes = calls.select(
            "call_id",
            coalesce("model_name", lit(NULL_DIMENSION_LABEL)).alias("model_name"),
            "called_at",
            call_succeeded().alias("ok"),
            col("status_code").eqNullSafe(HTTP_RATE_LIMITED).alias("limited"),
        )
        return (
            deduplicate_stream(outcomes, "call_id")
            .groupBy("model_name", to_utc_date("called_at").alias("call_day"))
            .agg(
                expr("count(*) AS calls"),
                expr("count_if(ok) AS succeeded"),
                expr("count_if(limited) AS rate_limited"),
                expr("count_if(NOT ok AND NOT limited) AS other_failures"),
                expr("min(if(limited, called_at, NULL)) AS first_limited_at"),
            )
        )

    def store(self, updated_days: DataFrame, batch: str) -> None:
        append_stateful_batch(self.days, updated_days, batch)

    def result(self) -> DataFrame:
        return self.days.read()


class ReviewTurnaround(StreamJob):
    """Joins each approval or rejection made within the time limit to its draft, regardless of arrival order.

    This is a stateful stream-stream join, so each pair is emitted once, in the batch where its second side arrives.
    Each draft is replicated across ``num_salts`` salt values to mitigate skew from drafts with many decisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_hours: int = 168,
        num_salts: int = 4,
    ):
        super().__init__(spark, folder)
        self.within_hours = within_hours
        self.salts = num_salts
        self.matches = AppendOnlyTable(spark, f"{folder}/matches")

    def prepare(self, drafts: DataFrame, decisions: DataFrame) -> DataFrame:
        salt_expr = f"explode(sequence(0L, {self.salts - 1})) AS salt"
        salted_drafts = drafts.selectExpr(
            "draft_id", "report_id", "unix_micros(generated_at) AS drafted", salt_expr
        )
        final_decisions = decisions.filter(is_final_decision()).selectExpr(
            "review_id",
            "draft_id",
            "reviewer",
            "decision",
            "unix_micros(decided_at) AS decided",
            f"pmod(xxhash64(review_id), {self.salts}) AS salt",
        )
        wait_micros = col("decided") - col("drafted")
        joined = deduplicate_stream(final_decisions, "review_id").join(
            salted_drafts, ["draft_id", "salt"]
        )
        within_limit = joined.filter(
            wait_micros.between(0, self.within_hours * 3_600 * MICROS_PER_SECOND)
        )
        wait_seconds = floor(wait_micros / MICROS_PER_SECOND).alias("wait_seconds")
        return within_limit.select(
            "review_id", "draft_id", "report_id", "reviewer", "decision", wait_seconds
        )

    def store(self, matched: DataFrame, batch: str) -> None:
        append_stateful_batch(self.matches, matched, batch)

    def result(self) -> DataFrame:
        return self.matches.read()

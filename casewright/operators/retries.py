"""Resolve draft retries from logged model calls. A call may be logged more than once but is only counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from casewright.functions.common import with_column_evaluated_once
from casewright.functions.grounding import (
    is_failed_draft,
    is_grounded,
    build_section_text,
)
from casewright.functions.text import strip_space
from casewright.operators.generation import NO_REPLY_ERROR
from casewright.operators.joins import skew_join
from casewright.operators.ranking import keep_last
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import materialize

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

CALL_ORDER = ["called_at", "call_id"]


def call_succeeded() -> Column:
    return col("status_code").eqNullSafe(HTTP_OK) & isnotnull("reply_text")


def with_generated_text(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and derive each one's ``generated_text`` and, if it failed, its ``generation_error``."""
    error = when(~call_succeeded(), coalesce("error_message", lit(NO_REPLY_ERROR)))
    unique_calls = calls.dropDuplicates(["call_id"]).withColumn(
        "generation_error", error
    )
    text = build_section_text("reply_text", "generation_error").alias("generated_text")
    return unique_calls.select(
        "call_id", "draft_id", "called_at", text, "generation_error"
    )


def find_orphan_calls(drafts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the deduplicated calls whose ``draft_id`` has no match in ``drafts``."""
    return skew_join(
        calls.dropDuplicates(["call_id"]),
        drafts.select("draft_id"),
        ["draft_id"],
        "left_anti",
    )


def get_successful_retries(drafts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return failed drafts that have a successful, non-empty retry, with the latest one's text and ``call_id``."""
    replies = calls.filter(call_succeeded()).select(
        "draft_id", *CALL_ORDER, strip_space("reply_text").alias("reply")
    )
    latest_replies = keep_last(replies.filter("reply != ''"), ["draft_id"], CALL_ORDER)
    retried_drafts = drafts.filter(is_failed_draft("generated_text")).join(
        latest_replies, "draft_id"
    )
    return retried_drafts.withColumn("generated_text", col("reply")).select(
        *drafts.columns, "call_id"
    )


def _with_pass_flag(df: DataFrame) -> DataFrame:
    passes = ~is_failed_draft("generated_text") & is_grounded(
        "generated_text", "evidence_packet"
    )
    return with_column_evaluated_once(df, "passes", passes)


def get_first_passing_texts(drafts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each draft's first successful, grounded text, checking the original and then its retries in call order.

    ``rounds`` is the number of calls needed. If no text passes, the status is 'exhausted' and all calls are counted.
    Replies are independent of earlier check results, so all calls are validated in one pass rather than iteratively.
    ``rounds`` is computed by counting the calls up to the first passing one, which avoids a sort.
    """
    originals = _with_pass_flag(
        repartition_if_small(
            drafts.select("draft_id", "evidence_packet", "generated_text"), "draft_id"
        )
    )
    failing_drafts = materialize(
        originals.filter("NOT passes").select("draft_id", "evidence_packet")
    )
    replies = repartition_if_small(
        with_generated_text(calls).drop("generation_error"), "call_id"
    )
    attempts = materialize(
        _with_pass_flag(skew_join(replies, failing_drafts, ["draft_id"])).select(
            "draft_id",
            struct(*CALL_ORDER).alias("call"),
            expr("if(passes, generated_text, NULL) AS text"),
        )
    )
    first_passing = (
        attempts.filter("text IS NOT NULL")
        .groupBy("draft_id")
        .agg(F.min("call").alias("winner"), min_by("text", "call").alias("text"))
    )
    attempt_counts = (
        skew_join(
            attempts.drop("text"), first_passing.drop("text"), ["draft_id"], "left"
        )
        .groupBy("draft_id")
        .agg(expr("count_if(winner IS NULL OR call <= winner) AS used"))
    )
    outcomes = failing_drafts.select("draft_id", lit(True).alias("redrafted"))
    outcomes = outcomes.join(first_passing, "draft_id", "left").join(
        attempt_counts, "draft_id", "left"
    )
    return drafts.join(outcomes, "draft_id", "left").selectExpr(
        "draft_id",
        "if(redrafted AND text IS NULL, 'exhausted', 'accepted') AS status",
        "CAST(coalesce(used, 0) AS int) AS rounds",
        "winner.call_id",
        "if(redrafted, text, generated_text) AS final_text",
    )

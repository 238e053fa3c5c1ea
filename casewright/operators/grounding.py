"""Numeric grounding checks for drafts, and report-level metrics derived from them.

A *draft* has a unique ``draft_id``, a ``generated_text`` and the ``evidence_packet`` it was generated from. A
*report* is keyed by ``(run_id, report_id)``; if a section was regenerated, only its highest ``draft_id`` is used.
Each draft is checked independently, so the checks run before the shuffle and only their results are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    format_string,
    lit,
    map_from_arrays,
    month,
    posexplode,
    size,
    struct,
    when,
    year,
)

from casewright.columns import REPORT_KEY, SECTION_KEY
from casewright.functions.common import with_column_evaluated_once
from casewright.functions.fields import to_utc_date
from casewright.functions.grounding import (
    evaluate,
    is_failed_draft,
    is_grounded,
    unsupported_numbers,
)
from casewright.functions.packets import evidence_numbers
from casewright.functions.text import number_tokens
from casewright.operators.ranking import keep_last

# Dashboard label for null dimension values.
NULL_DIMENSION_LABEL = "(none)"


def get_current_drafts(drafts: DataFrame) -> DataFrame:
    """Return the latest draft for each section of each report."""
    return keep_last(drafts, SECTION_KEY, ["draft_id"])


def with_evaluation(drafts: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``evaluation``: the verdict, the numbers in the text, the numbers in the packet, and the unsupported ones."""
    return with_column_evaluated_once(
        drafts, "evaluation", evaluate("generated_text", "evidence_packet", strict)
    )


def extract_stated_numbers(drafts: DataFrame) -> DataFrame:
    """Return ``(draft_id, token_ord, token)`` for every number in each draft's text, including duplicates."""
    tokens = drafts.select(
        "draft_id", posexplode(number_tokens("generated_text")).alias("place", "token")
    )
    return tokens.selectExpr("draft_id", "place + 1 AS token_ord", "token")


def extract_supported_numbers(drafts: DataFrame) -> DataFrame:
    """Return ``(draft_id, number)`` for every distinct number supported by a draft's evidence packet."""
    return drafts.select(
        "draft_id", explode(evidence_numbers("evidence_packet")).alias("number")
    )


def find_ungrounded_numbers(drafts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per draft and unsupported ``number``, with its ``occurrences`` in the text and the given columns."""
    return (
        drafts.withColumn("supported", evidence_numbers("evidence_packet"))
        .select(
            "draft_id",
            *columns,
            "supported",
            explode(number_tokens("generated_text")).alias("number"),
        )
        .filter("NOT array_contains(supported, number)")
        .groupBy("draft_id", *columns, "number")
        .agg(count("*").alias("occurrences"))
    )


def find_strict_mode_gaps(drafts: DataFrame) -> DataFrame:
    """Return the drafts whose unsupported numbers differ in strict mode, which also checks long numbers without commas."""
    unsupported_by_mode = struct(
        unsupported_numbers("generated_text", "evidence_packet").alias("standard"),
        unsupported_numbers("generated_text", "evidence_packet", strict=True).alias(
            "strict"
        ),
    )
    return (
        with_column_evaluated_once(drafts, "found", unsupported_by_mode)
        .filter("found.standard != found.strict")
        .selectExpr(
            "draft_id",
            "array_join(found.standard, ',') AS standard_unsupported",
            "array_join(found.strict, ',') AS strict_unsupported",
            "size(found.standard) = 0 AS newly_flagged",
        )
    )


def compute_hallucination_scores(drafts: DataFrame) -> DataFrame:
    """Compute the fraction of numbers in each report that its evidence does not support."""
    draft_counts = with_evaluation(drafts).select(
        *SECTION_KEY,
        "draft_id",
        size("evaluation.text_numbers_found").alias("found"),
        size("evaluation.unsupported_numbers").alias("wrong"),
    )
    by_report = get_current_drafts(draft_counts).groupBy(*REPORT_KEY)
    return by_report.agg(
        expr("count(*) AS sections"),
        expr("count_if(wrong > 0) AS flagged_sections"),
        expr("sum(found) AS numbers_found"),
        expr("sum(wrong) AS unsupported"),
        expr("try_divide(sum(wrong), sum(found)) AS score"),
    )


def _dashboard_dimensions() -> dict[str, Column]:
    generated_date = to_utc_date("generated_at")
    return {
        **{
            name: coalesce(name, lit(NULL_DIMENSION_LABEL))
            for name in ("model_name", "report_id", "section_id")
        },
        "month": format_string(
            "%04d-%02d", year(generated_date), month(generated_date)
        ),
        "all": lit("all"),
    }


def build_dashboard(drafts: DataFrame) -> DataFrame:
    """Count failed and ungrounded drafts by model, report type, section and month, and overall.

    Failed drafts are not also counted as flagged, so ``flagged_rate`` covers only successfully generated text.
    """
    outcome = when(is_failed_draft("generated_text"), "failed").when(
        ~is_grounded("generated_text", "evidence_packet"), "flagged"
    )
    dimensions = _dashboard_dimensions()
    dimension_map = map_from_arrays(lit(list(dimensions)), array(*dimensions.values()))
    return (
        with_column_evaluated_once(drafts, "outcome", outcome)
        .select("outcome", explode(dimension_map).alias("dimension", "value"))
        .groupBy("dimension", "value")
        .agg(
            expr("count(*) AS drafts"),
            expr("count_if(outcome = 'failed') AS failed"),
            expr("count_if(outcome = 'flagged') AS flagged"),
        )
        .withColumn("flagged_rate", expr("try_divide(flagged, drafts - failed)"))
    )

"""Assemble stored drafts into reports. Each report is one value, so its few sections are collected in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from casewright.columns import REPORT_KEY, SECTION_KEY
from casewright.functions.grounding import (
    is_failed_draft,
    is_grounded,
    unsupported_numbers,
)
from casewright.functions.markdown import render_plain_document
from casewright.operators.grounding import get_current_drafts
from casewright.operators.joins import skew_join


def assemble_reports(
    sections: DataFrame, specs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``sections`` (one draft per section) into one row per report, including any ``extra_aggs``.

    ``expected`` is the number of sections in the report's spec, ``placed`` is how many of those have a draft, and
    ``markdown`` is the rendered document. Without a spec, ``expected`` and ``markdown`` are null. Drafts whose
    position is not in the spec are not collected, so the spec bounds the size of every group.
    """
    outlines = specs.select(
        "report_id",
        col("title").alias("report_title"),
        col("sections.title").alias("titles"),
    )
    title = get("titles", greatest("section_ord", lit(0)) - 1)
    block = when(
        title.isNotNull(),
        struct("section_ord", title.alias("section_title"), "generated_text"),
    )
    reports = (
        skew_join(sections, outlines, ["report_id"], "left")
        .groupBy(*REPORT_KEY)
        .agg(
            first("report_title").alias("report_title"),
            first(array_size("titles")).cast("long").alias("expected"),
            sort_array(collect_list(block)).alias("blocks"),
            *extra_aggs,
        )
    )
    markdown = when(
        isnotnull("expected"), render_plain_document("report_title", "blocks")
    )
    reports = reports.withColumns(
        {"placed": size("blocks").cast("long"), "markdown": markdown}
    )
    return reports.drop("report_title", "blocks")


def screen_drafts(drafts: DataFrame) -> DataFrame:
    """Select the publish gate's inputs: each draft's section key, id, text, and ``failed`` and ``flagged`` flags."""
    return drafts.select(
        *SECTION_KEY,
        "draft_id",
        "generated_text",
        is_failed_draft("generated_text").alias("failed"),
        (~is_grounded("generated_text", "evidence_packet")).alias("flagged"),
    )


def apply_publish_gate(screened_sections: DataFrame, specs: DataFrame) -> DataFrame:
    """Assemble screened sections into reports and add a ``status``: 'published', or the first blocking reason."""
    reports = assemble_reports(
        screened_sections,
        specs,
        count("*").alias("sections"),
        count_if("failed").alias("failed_sections"),
        count_if("flagged").alias("flagged_sections"),
    ).withColumn("missing_sections", col("expected") - col("placed"))
    status = (
        when(isnull("expected"), "unknown_report")
        .when(col("missing_sections") > 0, "incomplete")
        .when(col("failed_sections") > 0, "generation_error")
        .when(col("flagged_sections") > 0, "ungrounded")
        .otherwise("published")
    )
    return reports.withColumn("status", status).drop("expected", "placed")


def nest_verdicts(drafts: DataFrame) -> DataFrame:
    """Return one row per report, with an ordered ``sections`` array of each section's id, text and verdict."""
    unsupported = unsupported_numbers("generated_text", "evidence_packet").alias(
        "unsupported_numbers"
    )
    current = get_current_drafts(
        drafts.select(
            *SECTION_KEY, "draft_id", "section_id", "generated_text", unsupported
        )
    )
    grounded = (size("unsupported_numbers") == 0).alias("is_grounded")
    verdict = struct(
        "section_id", "generated_text", grounded, "unsupported_numbers"
    ).alias("verdict")
    sorted_verdicts = sort_array(collect_list(struct("section_ord", verdict)))
    return current.groupBy(*REPORT_KEY).agg(
        sorted_verdicts["verdict"].alias("sections")
    )
